"""Web archives: WARC records, each compressed by itself with a dictionary that the file carries.

A file starts with a skippable Zstandard frame that holds a dictionary trained on the file's
own first records; every record follows as a frame of its own, so readers can start at any
record. Between records stands an empty skippable frame, which decoders pass over: Spark's
text writer puts one separator after each row, and this one leaves the file valid.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import join_narrow, stored
from fraudlens.session import scratch_path

DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 4 << 20  # of a file's first records, for its dictionary
LEAST_REVISITED_BYTES = 100  # smaller payloads are always stored whole
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
SEPARATOR = b"\x50\x2a\x4d\x18\0\0\0\0"  # a skippable frame without content
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Adds payload_digest, payload_bytes and refers_to to ``pages`` (page_id, url, html).

    Of the pages with equal payloads of at least ``LEAST_REVISITED_BYTES``, the one with the
    smallest page_id is stored; the others refer to it. A null payload counts as empty. A
    page without an id refers to nothing, and rows with the same id don't refer to each other.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("payload_digest"))
    prints = stored(pages.select("page_id", "payload_digest", F.octet_length("html").alias("n")), "payload-digests")
    firsts = (
        prints.where(F.col("n") >= LEAST_REVISITED_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    firsts = stored(firsts, "repeated-payloads")  # so that Spark can split the pages of a huge group in the join
    later = prints.join(firsts, "payload_digest").where("page_id > refers_to")
    later = stored(later.select("page_id", "payload_digest", "refers_to").distinct(), "revisits")
    return join_narrow(pages, later, ["page_id", "payload_digest"], "left").withColumn("payload_bytes", F.octet_length("html").cast("long"))


def _record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}').urn}>"


def _record(page: dict, captured_at: str) -> bytes:
    """One WARC record; a revisit has the HTTP head only."""
    revisit = page["refers_to"] is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + page["html"].encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": None if page["url"] is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        # Fields of our own, so that pages can be told without a second lookup.
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Payload-Length": page["payload_bytes"],
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on some records, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one file: the dictionary, if there is one, then each record."""
    samples: list[bytes] = []
    held = 0
    for record in records:
        samples.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    if not samples:
        return
    dictionary = _dictionary(samples)
    if dictionary:
        content = dictionary.as_bytes()
        yield DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, samples)
    samples.clear()
    yield from map(compressor.compress, records)


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for each row that ``mark_revisits`` returns, one file per input split."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, captured_at) for batch in batches for page in batch.to_pylist())
        for frame in compressed(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    # A limit of rows per file would part records from their dictionary.
    frames_of_files = pages.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    frames_of_files.write.option("maxRecordsPerFile", 0).text(path, lineSep=SEPARATOR.decode("ascii"))


def read_frames(data: bytes) -> Iterator[bytes]:
    """The records of a file, decompressed one at a time."""
    view = memoryview(data)
    decompressor = zstandard.ZstdDecompressor()
    at = 0
    while at < len(view):
        magic = bytes(view[at : at + 4])
        if magic != ZSTD_FRAME:  # a skippable frame, which states its size
            end = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            if magic == DICTIONARY_FRAME:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[at + 8 : end]))
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            at = end
            continue
        end = at + zstandard.frame_header_size(view[at : at + 18])
        last = False
        while not last:  # blocks: one bit for the last one, two for the kind, the rest is the size
            block = int.from_bytes(view[end : end + 3], "little")
            last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
            end += 3 + (1 if kind == 1 else size)
        end += 4 * (view[at + 4] >> 2 & 1)  # the checksum
        yield decompressor.decompress(view[at:end])
        at = end


def parse_record(record: bytes) -> dict:
    """A record's fields as ``RECORD_SCHEMA`` names them, and its payload (None for revisits)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return {
        "page_id": number("Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": number("Payload-Length") if revisit else len(payload),
        "payload": payload,
    }


def read_archive(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archive files under ``path``.

    Digest and length of a response are taken from its payload as read; a revisit, which has
    none, states them.
    """
    schema = f"{RECORD_SCHEMA}, payload binary" if with_payload else RECORD_SCHEMA
    names = [x.split()[0] for x in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[dict] = []
                for record in read_frames(content.as_py()):
                    found = parse_record(record)
                    rows.append({name: found[name] for name in names})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, _arrow_schema(with_payload))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _arrow_schema(with_payload))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def _arrow_schema(with_payload: bool) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [(name, kinds[kind]) for name, kind in map(str.split, RECORD_SCHEMA.split(", "))]
    return pa.schema(fields + [("payload", pa.binary())] * with_payload)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page of a data folder and lists the records as read back."""
    pages = spark.read.parquet(f"{sf_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    path = scratch_path(spark, "web-archive")
    write_archive(mark_revisits(pages), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
