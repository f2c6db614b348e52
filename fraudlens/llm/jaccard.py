"""Near-duplicates: links documents whose sets of word shingles overlap enough.

The join is exact. It asks, for every set, which others share at least T of its shingles
(T-occurrence), in three steps:

1. Shingles are counted over all sets. A set in which too few shingles occur elsewhere can't
   reach T with any other and is done.
2. Sets that share one of their rarest shingles, of which a link needs one in common, go to
   the same search, so each search has whole sets and bounded memory.
3. A search keeps inverted lists. For each set, it merges the short lists with a heap and
   counts the overlap with what they yield by binary search, long lists included (DivideSkip).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fraudlens.llm.components import connected_components
from fraudlens.llm.packed import bucket_count, by_bucket, chunks, unpacked
from fraudlens.llm.tables import documents, stored
from fraudlens.llm.words import shingles, text_bytes

SHINGLE_WORDS = 5
PERCENT = 80  # least similarity, in percent
SEARCHED_SHINGLES = 4_000_000  # of all sets in one search
TRIED_FIRST = 8
PROBED_TOGETHER = 16  # lists, before sets that can't reach the required overlap are dropped
CHUNK_BYTES = 4 << 20  # of text that a task packs at a time; a shingle takes several times its share of the text
BUCKET_BYTES = 12 << 20  # of text whose shingles are counted together
OF_SET = {"sets": np.int64, "sizes": np.int32}


def required_overlap(size: int, percent: int = PERCENT) -> int:
    """The least number of its shingles that a set shares with any set it links with."""
    return -(-percent * size // 100)


def least_overlap(sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The least number of shingles that two linked sets share, given the sum of their sizes."""
    return -(-percent * sizes // (100 + percent))


def _set_key(found: np.ndarray) -> int:
    """Names a set: equal sets have equal keys."""
    return xxh3_64_intdigest(found.tobytes()) >> 1


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_key of each whole text; the key is null for an empty set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(data, SHINGLE_WORDS) for data in text_bytes(batch.column("text")))
            found = [(len(x), _set_key(x) if len(x) else None) for x in sets]
            columns = [batch.column("doc_id"), *(pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, set_key long")


def candidate_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The sets that may link with a different one.

    Returns set_key, n_shingles, ``shared`` (packed sorted hashes of the shingles that other
    sets have too) and ``rarest``: those of them that occur in the fewest sets, so many that
    a set with the required overlap must have one of them.
    """
    n = bucket_count(docs, BUCKET_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, key=None, size=CHUNK_BYTES):
            sets = {_set_key(x): x for x in (shingles(data, SHINGLE_WORDS) for _, data in rows) if len(x)}
            if sets:
                sizes = np.array([len(x) for x in sets.values()], np.int32)
                hashes = np.concatenate(list(sets.values()))
                owner = np.repeat(np.arange(len(sets)), sizes)
                about = {"sets": np.array(list(sets), np.int64), "sizes": sizes}
                yield from by_bucket((hashes % np.uint64(n)).astype(np.int32), {"hashes": hashes}, owner, about)

    def count(table: pa.Table) -> pa.Table:
        pairs = unpacked(table, OF_SET, hashes=np.uint64)
        order = np.lexsort((pairs["sets"], pairs["hashes"]))
        hashes, sets, sizes = (x[order] for x in pairs.values())
        new_hash = np.diff(hashes, prepend=~hashes[:1]) != 0
        once = new_hash | (np.diff(sets, prepend=-1) != 0)  # copies of a set count once
        hashes, sets, sizes, new_hash = hashes[once], sets[once], sizes[once], new_hash[once]
        starts = np.flatnonzero(new_hash)
        counts = np.diff(starts, append=len(hashes))
        among = np.repeat(counts, counts)
        several = np.flatnonzero(among > 1)
        several = several[np.argsort(sets[several], kind="stable")]
        hashes, sets, sizes = hashes[several], sets[several], sizes[several]
        new_set = np.diff(sets, prepend=-1) != 0
        pairs, about = {"hashes": hashes, "counts": among[several].astype(np.int32)}, {"sets": sets[new_set], "sizes": sizes[new_set]}
        found = list(by_bucket((sets % n).astype(np.int32), pairs, np.cumsum(new_set) - 1, about)) if len(several) else []
        return pa.Table.from_batches(found, _COUNTED)

    def choose(table: pa.Table) -> pa.Table:
        pairs = unpacked(table, OF_SET, hashes=np.uint64, counts=np.int32)
        order = np.lexsort((pairs["hashes"], pairs["counts"], pairs["sets"]))
        hashes, _, sets, sizes = (x[order] for x in pairs.values())
        starts = np.flatnonzero(np.diff(sets, prepend=-1))
        rows = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(sets)], strict=True):
            size = int(sizes[start])
            surplus = (end - start) - required_overlap(size, percent)
            if surplus >= 0:
                shared = hashes[start:end]
                rows.append((int(sets[start]), size, np.sort(shared).tobytes(), shared[: surplus + 1].view(np.int64)))
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, _CANDIDATES.types, strict=True)], _CANDIDATES)

    dealt = docs.select("text").mapInArrow(deal, "bucket int, hashes binary, runs binary, sets binary, sizes binary")
    counted = dealt.groupBy("bucket").applyInArrow(count, "bucket int, hashes binary, counts binary, runs binary, sets binary, sizes binary")
    return counted.groupBy("bucket").applyInArrow(choose, "set_key long, n_shingles int, shared binary, rarest array<long>")


_COUNTED = pa.schema([("bucket", pa.int32()), *((x, pa.binary()) for x in ("hashes", "counts", "runs", "sets", "sizes"))])
_CANDIDATES = pa.schema([("set_key", pa.int64()), ("n_shingles", pa.int32()), ("shared", pa.binary()), ("rarest", pa.list_(pa.int64()))])


class Groups:
    """Disjoint groups of numbered items; joining two relabels the smaller one."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.members = [[i] for i in range(n)]

    def join(self, i: int, j: int) -> None:
        small, large = sorted((int(self.label[i]), int(self.label[j])), key=lambda x: len(self.members[x]))
        if small != large:
            self.label[self.members[small]] = large
            self.members[large] += self.members[small]
            self.members[small] = []


class Terms:
    """Inverted lists over numbered sets of shingles.

    Shingles that occur in just the same sets, such as those of a passage that several texts
    share, make one term, which weighs as many as there are.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        owners = np.repeat(np.arange(self.n), [len(x) for x in sets])
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        owners, hashes = owners[order], hashes[order]
        starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        marks = np.random.default_rng(self.n).integers(1 << 63, size=self.n, dtype=np.uint64)
        # Sums of random marks name the sets of owners, as 64-bit hashes name the shingles.
        _, first, self.weights = np.unique(np.add.reduceat(marks[owners], starts), return_index=True, return_counts=True)
        self.lists = [owners[i:j] for i, j in zip(starts[first], np.append(starts, len(owners))[first + 1], strict=True)]
        self.lengths = np.array([len(x) for x in self.lists])
        terms, owners = np.repeat(np.arange(len(self.lists)), self.lengths), np.concatenate(self.lists)
        self.postings = terms * self.n + owners  # ascending, so one binary search finds a set in a list
        self.of_set = np.split(terms[np.argsort(owners, kind="stable")], np.cumsum(np.bincount(owners, minlength=self.n))[:-1])

    def shared(self, terms: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many shingles of ``terms`` each of the sets ``others`` has."""
        wanted = terms[:, None] * self.n + others
        at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
        return self.weights[terms] @ (self.postings[at] == wanted)


def search(sizes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Labels sets by group: sets have the same label where links lead from one to the other.

    ``sizes`` are the full sizes, in ascending order; ``sets`` the sorted shingles that may be
    shared. Sets that are already connected are not compared again.
    """
    terms, groups = Terms(sets), Groups(len(sets))

    def compare(i: int, others: np.ndarray, own: np.ndarray) -> None:
        """Connects ``i``, which has the terms ``own``, with those of ``others`` that it links with."""
        others = others[groups.label[others] != groups.label[i]]
        needed, found = least_overlap(sizes[i] + sizes[others].astype(np.int64), percent), np.zeros(len(others), np.int64)
        left = terms.weights[own].sum()
        for start in range(0, len(own), PROBED_TOGETHER):
            hopeful = found + left >= needed
            others, found, needed = others[hopeful], found[hopeful], needed[hopeful]
            if not len(others):
                return
            probed = own[start : start + PROBED_TOGETHER]
            found = found + terms.shared(probed, others)
            left -= terms.weights[probed].sum()
        for j in others[found >= needed].tolist():
            groups.join(i, j)

    for i, own in enumerate(terms.of_set):
        size = int(sizes[i])
        own = own[np.argsort(terms.lengths[own], kind="stable")]
        # A set that is first met in one list has at most the shingles of this and all longer
        # lists. So a list matters only for sets up to some size, and the longest for none.
        most = terms.weights[own][::-1].cumsum()[::-1]
        # Only smaller sets are looked for: the larger ones find this one.
        ends = np.minimum(np.searchsorted(sizes, (100 + percent) * most // percent - size, "right"), i)
        smallest = np.searchsorted(sizes, required_overlap(size, percent))
        short = [(terms.lists[t], end) for t, end in zip(own.tolist(), ends.tolist(), strict=True) if end > smallest]
        lists = [x[np.searchsorted(x, smallest) : np.searchsorted(x, end)] for x, end in short]
        if not lists:
            continue
        # A few from the longest list mostly connect this set to a large group, which is then passed over.
        compare(i, max(lists, key=len)[-TRIED_FIRST:], own)
        merged = heapq.merge(*(x[groups.label[x] != groups.label[i]].tolist() for x in lists))
        compare(i, np.array([j for j, _ in groupby(merged)], np.int64), own)
    return groups.label


def routed(members: DataFrame) -> DataFrame:
    """Adds ``other`` to the sets of pools with several blocks: each block that a set may have links in.

    Linked sets share a rarest shingle, so a set meets its own block and those that have one
    of its rarest shingles. How many those are depends on how common the shingles are, not on
    the size of the pool.
    """
    keyed = members.select("set_key", "component", "block", F.explode("rarest").alias("shingle"))
    places = keyed.select("component", "shingle", F.col("block").alias("other")).distinct()
    routes = keyed.join(places, ["component", "shingle"]).select("set_key", "other").distinct()
    return members.join(routes, "set_key")


def set_links(candidates: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between set keys that connect just what all links connect.

    Sets that share a rarest shingle, directly or through others, form a pool. Small pools are
    searched together. A pool with over ``SEARCHED_SHINGLES`` is cut into blocks. Two blocks
    are searched as one, with those of their sets that share a rarest shingle with the other
    block, so no task holds more than two blocks.
    """
    keyed = candidates.select("set_key", F.explode("rarest").alias("shingle"))
    least = keyed.groupBy("shingle").agg(F.min("set_key").alias("b"), F.count("*").alias("sets")).where("sets > 1")
    near = keyed.join(least, "shingle").where("set_key != b").select(F.col("set_key").alias("a"), "b").distinct()
    pools = connected_components(near)
    members = candidates.join(pools.withColumnRenamed("node", "set_key"), "set_key")
    members = stored(members.withColumn("weight", F.octet_length("shared") / 8), "pooled-sets")
    weights = members.groupBy("component").agg(F.ceil(F.sum("weight") / SEARCHED_SHINGLES).cast("int").alias("blocks"))
    partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = max(partitions, int((members.agg(F.sum("weight")).first()[0] or 0) // SEARCHED_SHINGLES))
    members = members.join(stored(weights, "pool-blocks"), "component")
    whole = members.where("blocks = 1").select(
        "set_key", "n_shingles", "shared", (-1 - F.pmod("component", F.lit(small))).alias("pool"), F.lit(0).alias("first"), F.lit(0).alias("second")
    )
    cut = members.where("blocks > 1").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    met = routed(cut).select(
        "set_key", "n_shingles", "shared", F.col("component").alias("pool"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )

    def connect(table: pa.Table) -> pa.Table:
        keys, sizes = table.column("set_key").to_numpy(), table.column("n_shingles").to_numpy()
        order = np.lexsort((keys, sizes))
        shared = table.column("shared").to_pylist()
        label = search(sizes[order], [np.frombuffer(shared[i], np.uint64) for i in order], percent)
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, label, keys[order])
        return pa.table({"a": pa.array(keys[order], pa.int64()), "b": pa.array(least[label], pa.int64())})

    return whole.unionByName(met).groupBy("pool", "first", "second").applyInArrow(connect, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two documents link when the shared part of their shingle sets is at least ``percent`` of
    the whole; component_id is the smallest doc_id that links lead to. Texts without words,
    null ones too, link with nothing and have their own id. Rows without an id are linked
    like others, but give no component its name. The ids may be of any type that can be compared.
    """
    sets = stored(shingle_sets(docs), "shingle-sets")
    links = set_links(stored(candidate_sets(docs, percent), "candidate-sets"), percent)
    groups = connected_components(links).withColumnRenamed("node", "set_key")
    keys = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least_id"))
    keys = keys.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    keys = stored(keys, "set-components")
    names = keys.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = keys.join(names, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(documents(spark, sf_dir, "doc_id", "text"))
