"""Streaming sources for message topics. Both return the same schema, so jobs can use either."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.errors import ConfigError
from tierhouse.functions.dates import to_utc_ntz
from tierhouse.sources.files import FileSource
from tierhouse.storage import Folder, escape_glob_path

MESSAGE_SCHEMA = "topic string, partition_no int, offset_no bigint, appended_at timestamp_ntz, msg_key string, payload string"

_START_MARKER = "start-position-set"


@dataclass(frozen=True)
class KafkaTopics:
    """A streaming source for Kafka topics. Requires Spark's Kafka connector on the classpath."""

    address: str
    topics: Sequence[str]
    options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def reader_options(self) -> dict[str, Any]:
        """Kafka reader options. The connector applies ``startingOffsets`` itself, and only for a new checkpoint."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.address,
            "subscribe": ",".join(self.topics),
        }

    def messages(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return as_messages(
            spark.readStream.format("kafka").options(**self.reader_options).load()
        )


@dataclass(frozen=True)
class MessageLog:
    """A file-based broker log, streamed from a folder of Parquet files with ``MESSAGE_SCHEMA``.

    As with Kafka, the ``startingOffsets`` option is ``earliest`` or ``latest`` (the default).
    """

    address: str
    topics: Sequence[str]
    options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ConfigError(
                f"a message log starts at earliest or latest, not at {self.start}"
            )

    @property
    def start(self) -> str:
        return self.options.get("startingOffsets", "latest")

    def messages(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the message stream for a checkpoint. The first call per checkpoint pins the starting position."""
        df = FileSource("parquet", self.address, self.options).stream(
            spark, MESSAGE_SCHEMA
        )
        if (
            backlog_df := self._backlog(spark, Folder.at(spark, checkpoint))
        ) is not None:
            df = (
                df.select("*", "_metadata.file_path")
                .join(backlog_df, "file_path", "left_anti")
                .drop("file_path")
            )
        return df.filter(F.col("topic").isin(*self.topics))

    def _backlog(self, spark: SparkSession, checkpoint: Folder) -> DataFrame | None:
        """Return the paths of the files skipped at first startup, or None if the stream started at ``earliest``.

        The list is persisted before any file is read, so restarts never add to it.
        """
        if not checkpoint.exists(_START_MARKER):
            backlog_folder = (
                checkpoint.fresh("backlog-") if self.start == "latest" else None
            )
            if backlog_folder:
                files_df = spark.read.load(
                    self.address, "binaryFile", recursiveFileLookup=True
                )
                files_df.select("_metadata.file_path").hint("rebalance").write.parquet(
                    backlog_folder.uri
                )
            checkpoint.write_once(
                _START_MARKER, backlog_folder.name if backlog_folder else ""
            )
        name = checkpoint.read_text(_START_MARKER)
        return (
            spark.read.schema("file_path string").parquet(
                escape_glob_path((checkpoint / name).uri)
            )
            if name
            else None
        )


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        to_utc_ntz(F.col("timestamp")).alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
