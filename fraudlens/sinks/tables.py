"""Relational tables: the typed transaction history store.

A ``TableStore`` names where a table lives: a JDBC database (``url`` plus driver
properties, for example a MySQL server), a folder in a shared file system (``path``, any
file format), or the session catalog (neither). Writes append by default; the mode is a
parameter. A catalog table can be bucketed (``bucket_by``, ``buckets``): rows are stored
hashed and sorted by the key, so joins on that key read the table without shuffling it.
``replace`` swaps a table's rows for ones computed from it. A catalog table gets a new folder
and is switched to it once that is complete, so a failed write leaves the old rows in place.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fraudlens.session import scratch_path


@dataclass(frozen=True)
class TableStore:
    """A relational table: JDBC (``url``), a folder table (``path``) or a catalog table.

    A catalog table is used when ``catalog`` is set, when it is bucketed, or when neither
    ``url`` nor ``path`` is given; ``path`` then sets its location.
    """

    table: str
    url: str | None = None
    path: str | None = None
    format: str = "parquet"
    properties: dict[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 256
    catalog: bool = False

    def _in_catalog(self) -> bool:
        return self.catalog or self.bucket_by is not None or not (self.url or self.path)

    def write(self, df: DataFrame, mode: str = "append") -> None:
        if self.url:
            df.write.jdbc(self.url, self.table, mode=mode, properties=dict(self.properties))
            return
        writer = df.write.mode(mode).format(self.format).options(**self.properties)
        if not self._in_catalog():
            writer.save(self.path)
            return
        if self.bucket_by:
            writer = writer.bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by)
        if self.path:
            writer = writer.option("path", self.path)
        writer.saveAsTable(self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.url:
            return spark.read.jdbc(self.url, self.table, properties=dict(self.properties))
        if not self._in_catalog():
            return spark.read.format(self.format).options(**self.properties).load(self.path)
        return spark.table(self.table)

    def replace(self, df: DataFrame) -> None:
        """Makes ``df``, which may be derived from the table itself, the table's new rows.

        A catalog table is written to a folder beside its present one, then points there; the
        old folder stays for running readers, and whoever owns the table removes it later.
        Databases and plain folders can't be switched: the rows are stored in the shared
        scratch folder first, and an error while they are copied names that folder.
        """
        spark = df.sparkSession
        if not self._in_catalog():
            merged = scratch_path(spark, "replaced-table")
            df.write.parquet(merged)
            try:
                self.write(spark.read.schema(df.schema).parquet(merged), mode="overwrite")
            except Exception as error:
                raise RuntimeError(f"{self.table} may be incomplete; all its new rows are in {merged}") from error
            return
        version = uuid.uuid4().hex
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}")
        location = details.where("col_name = 'Location'").first()["data_type"].rstrip("/")
        new = TableStore(
            f"{self.table}_{version}",
            path=f"{re.sub('-[0-9a-f]{32}$', '', location)}-{version}",
            format=self.format,
            properties=self.properties,
            bucket_by=self.bucket_by,
            buckets=self.buckets,
            catalog=True,
        )
        new.write(df, mode="errorifexists")
        spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{new.path}'")
        spark.sql(f"DROP TABLE {new.table}")  # its files now belong to the table
