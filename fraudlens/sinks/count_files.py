"""Count files: one text line per group, key, tab, count; no header and no quoting.

The rows are range-partitioned and sorted by key, so part files in name order hold the
keys in ascending byte order. Writing fails when the output folder exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_SEP = "\n"


def count_lines(counts: DataFrame, key_cols: Sequence[str], count_col: str) -> DataFrame:
    """The text of each count line; several key columns are joined by commas."""
    key = F.concat_ws(",", *[F.coalesce(F.col(k), F.lit("")) for k in key_cols])
    return counts.select(F.concat(key, F.lit("\t"), F.col(count_col).cast("string")).alias("value"))


def write_count_files(
    counts: DataFrame, path: str, key_cols: Sequence[str], count_col: str, mode: str = "errorifexists"
) -> None:
    """Writes the sorted count files; by default fails if ``path`` already exists."""
    ordered = counts.orderBy(*[F.col(k).asc() for k in key_cols])
    count_lines(ordered, key_cols, count_col).write.mode(mode).option("lineSep", LINE_SEP).text(path)
