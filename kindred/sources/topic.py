"""Event topics backed by Kafka or by a directory of Parquet files.

Both accept ``(message_key, payload)`` rows and return :data:`kindred.schemas.MESSAGE_SCHEMA` rows.
"""

from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from kindred.schemas import (
    DEFAULT_COMPRESSION,
    DEFAULT_MESSAGES_PER_SEND,
    DEFAULT_TOPIC,
    MESSAGE_SCHEMA,
)
from kindred.sources.dataset import stream_parquet
from kindred.sources.files import HadoopFileSystem

KAFKA_SCHEME = "kafka://"

# Messages per micro-batch in normal operation and when catching up on a backlog.
MESSAGES_PER_BATCH = 25_000
MESSAGES_PER_CATCH_UP = 25_000_000
# Estimated message sizes: Kafka producer batches and file source batches are limited in bytes.
SENT_MESSAGE_BYTES = 10
STORED_MESSAGE_BYTES = 40


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    compression: str = DEFAULT_COMPRESSION
    messages_per_send: int = DEFAULT_MESSAGES_PER_SEND
    messages_per_batch: int = MESSAGES_PER_BATCH

    def sink_options(self) -> dict[str, str]:
        """Return Kafka sink options for producing large, compressed batches."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": self.compression,
            "kafka.batch.size": str(self.messages_per_send * SENT_MESSAGE_BYTES),
            "kafka.linger.ms": "100",
            "topic": self.name,
        }

    def source_options(self) -> dict[str, str]:
        """Return Kafka source options for reading bounded batches from the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish ``messages`` with UTF-8 encoded payloads."""
        records = messages.selectExpr(
            "message_key AS key", "encode(payload, 'UTF-8') AS value"
        )
        records.write.format("kafka").options(**self.sink_options()).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        # minPartitions lets multiple tasks read a hot Kafka partition.
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(reader.load(format="kafka", **self.source_options()))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to messages. ``arrived_at`` is the batch timestamp, stable on replay."""
    return records.selectExpr(
        "CAST(key AS string) AS message_key",
        "CAST(value AS string) AS payload",
        "topic",
        "CAST(partition AS bigint) AS partition_no",
        "offset AS offset_no",
        "timestamp AS sent_at",
        "current_timestamp() AS arrived_at",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. Each micro-batch reads files up to its size limit, but at least one."""

    path: str
    name: str = DEFAULT_TOPIC
    compression: str = DEFAULT_COMPRESSION
    messages_per_send: int = DEFAULT_MESSAGES_PER_SEND
    messages_per_batch: int = MESSAGES_PER_BATCH

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages``, using their ``partition_no`` and ``offset_no`` columns if present.

        Otherwise, each Spark partition is appended to the corresponding topic partition.
        """
        if "offset_no" not in messages.columns:
            exprs = (
                "spark_partition_id() partition_no",
                "monotonically_increasing_id() offset_no",
            )
            messages = messages.selectExpr("*", *exprs)
        records = messages.select(
            "message_key",
            "payload",
            lit(self.name).alias("topic"),
            col("partition_no").cast("bigint"),
            (col("offset_no") + self._end(messages.sparkSession)).alias("offset_no"),
            current_timestamp().alias("sent_at"),
            current_timestamp().alias("arrived_at"),
        )
        # Random keys compress poorly, so a higher compression level would only slow the write.
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer = writer.option("maxRecordsPerFile", self.messages_per_send)
        writer.parquet(self.path, mode="append", compression=self.compression)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        max_bytes = ceil(self.messages_per_batch * self._message_bytes(spark))
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, maxBytesPerTrigger=str(max_bytes)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def has_messages(self, spark: SparkSession) -> bool:
        """Return whether at least one write to the topic has been committed."""
        return HadoopFileSystem(spark, self.path).is_complete(self.path)

    def _message_bytes(self, spark: SparkSession) -> float:
        """Estimate bytes per message from the topic's first file, falling back to a default."""
        fs = HadoopFileSystem(spark, self.path)
        if not (paths := fs.exists(self.path) and self.read(spark).inputFiles()):
            return STORED_MESSAGE_BYTES
        first_file = unquote(min(paths))
        count = spark.read.schema(MESSAGE_SCHEMA).parquet(first_file).count()
        return fs.size(first_file) / count if count else STORED_MESSAGE_BYTES

    def _end(self, spark: SparkSession) -> int:
        if not self.has_messages(spark):
            return 0
        return self.read(spark).selectExpr("coalesce(max(offset_no) + 1, 0)").first()[0]


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, name: str = DEFAULT_TOPIC, **options: str | int) -> Topic:
    """Open topic ``name``. ``address`` is ``kafka://host:port[,host:port]`` or a directory."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(address.removeprefix(KAFKA_SCHEME), name, **options)
    return FolderTopic(f"{address}/{name}", name, **options)
