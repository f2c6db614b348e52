"""Publishing lines to a message topic.

Production publishes through Spark's Kafka data source: one message per row with ``key``
and ``value`` bytes, written by the tasks in parallel and acknowledged by all in-sync
replicas. A file format instead lands the messages in a folder per topic, for tests and
local runs. Broker addresses, topic and producer settings are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FILE_FORMATS = ("parquet", "json", "orc")


@dataclass(frozen=True)
class QueueTarget:
    """A message topic: Kafka brokers (``servers``) or, for file formats, a folder per topic."""

    topic: str
    servers: str | None = None
    format: str = "kafka"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def topic_path(self) -> str:
        if not self.path:
            raise ValueError("a file-based queue target needs a path")
        return f"{self.path.rstrip('/')}/{self.topic}"

    def publish(self, messages: DataFrame) -> None:
        """Writes every row as one message (columns key, value and optionally headers)."""
        if self.format in FILE_FORMATS:
            messages.write.mode("append").format(self.format).save(self.topic_path())
            return
        if not self.servers:
            raise ValueError("broker addresses are required")
        (
            messages.write.mode("append")
            .format(self.format)
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
            .option("kafka.acks", "all")
            .options(**self.options)
            .save()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format in FILE_FORMATS:
            return spark.read.format(self.format).load(self.topic_path())
        return (
            spark.read.format(self.format)
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("includeHeaders", "true")
            .options(**self.options)
            .load()
        )
