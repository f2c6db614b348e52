"""Document collections: rows appended as flat documents through any Spark data source.

Production writes go to a document database through its Spark connector (format
"mongodb", with the connection given as options, never embedded). File formats ("json",
"parquet") write one folder per collection under ``path`` and serve tests and local runs.
Writes are distributed: each task sends its own partition, nothing passes through the
Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FILE_FORMATS = ("json", "parquet", "orc", "csv")


@dataclass(frozen=True)
class DocumentStore:
    """Where collections live: a data source ``format`` plus its options or a base ``path``."""

    format: str = "mongodb"
    database: str | None = None
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _is_files(self) -> bool:
        return self.format in FILE_FORMATS

    def collection_path(self, collection: str) -> str:
        if not self.path:
            raise ValueError("a file-based document store needs a path")
        return f"{self.path.rstrip('/')}/{collection}"

    def write(self, docs: DataFrame, collection: str, mode: str = "append") -> None:
        """Appends (or with ``mode="overwrite"`` replaces) the documents of one collection."""
        writer = docs.write.mode(mode).options(**self.options)
        if self._is_files():
            writer.format(self.format).save(self.collection_path(collection))
            return
        if self.database:
            writer = writer.option("database", self.database)
        writer.format(self.format).option("collection", collection).save()

    def read(self, spark: SparkSession, collection: str, schema: str | None = None) -> DataFrame:
        reader = spark.read.options(**self.options)
        if schema:
            reader = reader.schema(schema)
        if self._is_files():
            return reader.format(self.format).load(self.collection_path(collection))
        if self.database:
            reader = reader.option("database", self.database)
        return reader.format(self.format).option("collection", collection).load()
