"""Document fingerprints: the k smallest hashes of a text's word shingles.

Two fingerprints tell how much two texts have in common without the texts. The fingerprint of
a collection is that of its parts' merged hashes, so collections are fingerprinted in parallel.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.words import shingles

SHINGLE_WORDS = 5
KEPT_HASHES = 256  # likeness is then within about 0.06, nineteen times in twenty


def sketch(data: bytes, k: int = KEPT_HASHES) -> np.ndarray:
    """The k smallest shingle hashes in ascending order, or all if there are fewer."""
    return shingles(data, SHINGLE_WORDS)[:k].copy()


def merge(a: np.ndarray, b: np.ndarray, k: int = KEPT_HASHES) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = KEPT_HASHES) -> float:
    """Estimates which part of both texts' shingles they share; two empty texts are alike."""
    both = merge(a, b, k)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int = KEPT_HASHES) -> float:
    """Estimates which part of the first text's shingles the second one has too; 1 for an empty text."""
    reach = min((x[-1] for x in (a, b) if len(x) >= k), default=np.uint64(2**64 - 1))
    seen = a[a <= reach]
    return float(np.isin(seen, b, assume_unique=True).mean()) if len(seen) else float(not len(a))


def distinct_shingles(a: np.ndarray, k: int = KEPT_HASHES) -> float:
    """Estimates how many different shingles a text has; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[-1]) / 2.0**64)


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def from_text(text: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text or ""), "<u8")


def _column(measure, kind: str, *columns: str | Column) -> Column:
    """Applies a function of single values, batch by batch."""

    def apply(*values: pd.Series) -> pd.Series:
        return pd.Series([measure(*row) for row in zip(*values, strict=True)], dtype=object if kind == "string" else float)

    return F.pandas_udf(apply, kind)(*columns)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a whole text, as text; null counts as empty. Equal texts have equal ones."""
    return _column(lambda x: to_text(sketch((x or "").encode())), "string", text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The estimated resemblance (0 to 1) of two texts, from their fingerprints."""
    return _column(lambda x, y: resemblance(from_text(x), from_text(y)), "double", a, b)


def contained(a: str | Column, b: str | Column) -> Column:
    """The estimated part (0 to 1) of the first text's shingles that the second text has."""
    return _column(lambda x, y: containment(from_text(x), from_text(y)), "double", a, b)


def shingle_count(a: str | Column) -> Column:
    """The estimated number of different shingles in a text, from its fingerprint."""
    return _column(lambda x: distinct_shingles(from_text(x)), "double", a)


def merged_fingerprints(rows: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint for each value of ``key``: that of all its rows' texts together.

    The hashes are merged as rows: the k smallest distinct ones per key are kept, first in
    every task, so a key of any size sends k hashes per task.
    """

    def smallest(batches):
        found: dict = {}
        for batch in batches:
            for value, text in zip(batch[key], batch[column], strict=True):
                found[value] = merge(found.get(value, from_text("")), from_text(text))
        yield pd.DataFrame({key: list(found), column: [to_text(x) for x in found.values()]})

    kind = rows.schema[key].dataType.simpleString()
    partial = rows.select(key, column).mapInPandas(smallest, f"`{key}` {kind}, `{column}` string")
    together = lambda group: pd.DataFrame({key: group[key][:1], column: [to_text(_all(group[column]))]})
    return partial.groupBy(key).applyInPandas(together, f"`{key}` {kind}, `{column}` string")


def _all(texts: pd.Series) -> np.ndarray:
    total = from_text("")
    for text in texts:
        total = merge(total, from_text(text))
    return total
