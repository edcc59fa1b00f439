"""Streaming ingestion of topic messages into raw, deduplicated and decoded tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kindred.functions.days import utc_date
from kindred.functions.numbers import hash_bucket
from kindred.operators.events import decode
from kindred.operators.relational import summarise
from kindred.runtime import shuffle_width, state_on_disk
from kindred.schemas import EVENT_SCHEMA, EVENT_COLUMNS, MESSAGE_SCHEMA
from kindred.sources.tables import PartitionedTable
from kindred.sources.warehouse import Warehouse
from kindred.streaming.runner import (
    read_parquet_sink,
    start_parquet_sink,
    start_foreach_batch,
)

MESSAGE_ID = "topic string, partition_no bigint, offset_no bigint"
DECODED_COLUMNS = ["readable", *EVENT_COLUMNS]
SENT_MESSAGE = {
    "topic": "string",
    "message_key": "string",
    "payload": "string",
    "sent_at": "timestamp",
}


def start_archive(messages: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that archives every message exactly once."""
    return start_parquet_sink(messages, warehouse, "message_archive")


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the messages written by :func:`start_archive`."""
    return read_parquet_sink(warehouse, "message_archive", MESSAGE_SCHEMA)


def build_offset_report(messages: DataFrame) -> DataFrame:
    """Report the message count, offset range and skipped offsets per topic partition."""
    return summarise(
        messages,
        ["topic", "partition_no"],
        message_count="count(*)",
        first_offset="min(offset_no)",
        last_offset="max(offset_no)",
        skipped_offsets="max(offset_no) - min(offset_no) + 1 - count(*)",
    )


def start_dropping_resends(messages: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Deduplicate resent messages, however late. Null-key messages are never treated as resends.

    The state store holds digests, not full messages. A salted first pass removes most duplicates,
    so a producer stuck in a retry loop cannot overload a single task.
    """
    null_key_position = "if(message_key IS NULL, array(partition_no, offset_no), NULL)"
    dedup_key = f"struct(topic, message_key, payload, unix_micros(sent_at), {null_key_position})"
    salt = hash_bucket("partition_no, offset_no", shuffle_width(warehouse.spark))
    deduplicated = (
        messages.withColumn("lane", salt)
        .selectExpr(
            *SENT_MESSAGE, "lane", f"unhex(sha2(to_json({dedup_key}), 256)) AS digest"
        )
        .dropDuplicates(["digest", "lane"])
        .dropDuplicates(["digest"])
    )
    with state_on_disk(messages.sparkSession):
        return start_parquet_sink(
            deduplicated.select(*SENT_MESSAGE), warehouse, "sent_messages"
        )


def read_deduplicated_messages(warehouse: Warehouse) -> DataFrame:
    """Read the messages written by :func:`start_dropping_resends`."""
    return read_parquet_sink(
        warehouse, "sent_messages", ", ".join(map(" ".join, SENT_MESSAGE.items()))
    )


def decoded_events(warehouse: Warehouse) -> PartitionedTable:
    """Return the decoded events table, a drop-in for the daily merge's batch-loaded input."""
    seq_type = "struct<event_time: timestamp, topic: string, partition_no: bigint, offset_no: bigint>"
    schema = f"{MESSAGE_ID}, readable boolean, {EVENT_SCHEMA}, seq {seq_type}, dt date, batch_id bigint"
    return warehouse.partitioned("decoded_events", schema, ["dt", "batch_id"])


def unreadable_messages(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table of undecodable messages and their raw payloads."""
    schema = f"{MESSAGE_ID}, dt date, payload string, batch_id bigint"
    return warehouse.partitioned("unreadable_messages", schema, ["batch_id"])


def start_decoding(messages: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Decode messages directly into :func:`decoded_events` and quarantine the unreadable ones."""
    events_table = decoded_events(warehouse)
    quarantine_table = unreadable_messages(warehouse)
    seq_expr = "struct(coalesce(sent_at, arrived_at) AS event_time, topic, partition_no, offset_no)"
    decoded = decode(messages).withColumn("dt", utc_date("arrived_at"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.selectExpr(
            "*", f"{seq_expr} AS seq", f"{batch_id}L AS batch_id"
        )
        events_table.write_partitions(output_df)
        quarantine_table.write_partitions(output_df.filter("NOT readable"))

    return start_foreach_batch(decoded, warehouse, "decoded_events", write_batch)
