"""Tests for topic message landing, decoding and offset reporting."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from kindred.plans.inputs import Inputs
from kindred.plans.streams import stream_drop_resends
from kindred.schemas import MESSAGE_SCHEMA
from kindred.sources.topic import FolderTopic, from_kafka_records, open_topic
from kindred.streaming import intake
from kindred.streaming.landing import start_landing
from tests.helpers import day_folder, payload, rows, write_parquet

NOON = datetime(2024, 3, 11, 12, tzinfo=UTC)


def make_topic(tmp_path, payloads):
    messages = [
        (None, text, "anime-events", 0, offset, None, NOON)
        for offset, text in enumerate(payloads)
    ]
    write_parquet(tmp_path / "0.parquet", reversed(messages), MESSAGE_SCHEMA)
    return FolderTopic(str(tmp_path))


def test_landing_resumes_in_order_after_failure_between_files(
    spark, tmp_path, settings
):
    payloads = [*map(str, range(22)), None, "two\nlines"]
    topic = make_topic(tmp_path, payloads)
    third_file = f"anime-events.{int(NOON.timestamp())}000.{0:010d}.{0:019d}.000002"
    blocking_dir = day_folder(settings, "24-03-11") / third_file
    blocking_dir.mkdir(parents=True)
    with pytest.raises(StreamingQueryException, match=third_file):
        start_landing(topic.subscribe(spark), settings, roll_count=2).awaitTermination()
    blocking_dir.rmdir()
    start_landing(topic.subscribe(spark), settings, roll_count=2).awaitTermination()

    paths = sorted(day_folder(settings, "24-03-11").glob("anime-events.*"))
    lines_per_file = [path.read_text().splitlines() for path in paths]
    assert max(map(len, lines_per_file)) == 2
    assert [line for lines in lines_per_file for line in lines] == [
        *payloads[:22],
        "",
        "two",
        "lines",
    ]


def test_folder_topic_micro_batches_approximate_configured_size(
    spark, tmp_path, warehouse
):
    for partition in range(6):
        messages = [
            (None, "text", "events", partition, offset, None, NOON)
            for offset in range(100)
        ]
        write_parquet(tmp_path / f"{partition}.parquet", messages, MESSAGE_SCHEMA)
    topic = FolderTopic(str(tmp_path), messages_per_batch=250)
    query = intake.start_archive(topic.subscribe(spark), warehouse)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [200] * 3


def test_backlog_is_deduplicated_in_one_batch_with_rocksdb_state(
    spark, tmp_path, monkeypatch
):
    for partition in range(3):
        messages = [
            (f"key{offset}", "text", "events", partition, offset, None, NOON)
            for offset in range(13_000)
        ]
        write_parquet(
            tmp_path / "topic_messages.parquet" / f"{partition}.parquet",
            messages,
            MESSAGE_SCHEMA,
        )
    original_start = intake.start_dropping_resends
    queries = []

    def start_and_record_query(messages, warehouse):
        queries.append(original_start(messages, warehouse))
        return queries[-1]

    monkeypatch.setattr(intake, "start_dropping_resends", start_and_record_query)
    assert stream_drop_resends(spark, str(tmp_path)).count() == 13_000
    [progress] = queries[0].recentProgress
    assert all(
        "rocksdbSstFileSize" in operator.customMetrics
        for operator in progress.stateOperators
    )


def test_offset_report_counts_missing_offsets(spark, odd_dir):
    messages_df = (
        Inputs(spark, odd_dir).table("topic_messages").filter("offset_no <= 450")
    )
    report_df = intake.build_offset_report(
        messages_df.selectExpr("topic", "0 AS partition_no", "offset_no")
    )
    assert rows(report_df) == [("anime-events", 0, 2, 50, 450, 399)]


def test_kafka_url_configures_compressed_writes_and_rate_limited_reads_from_earliest():
    topic = open_topic("kafka://one:9092,two:9092", "scores")
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.compression.type": "gzip",
        "kafka.batch.size": "1000000",
        "kafka.linger.ms": "100",
        "topic": "scores",
    }
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "scores",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "25000",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.createDataFrame(
        [(b"key", "zoë".encode(), "scores", 3, 70, NOON)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert ", ".join(map(" ".join, messages_df.dtypes)) == MESSAGE_SCHEMA
    assert rows(messages_df.drop("arrived_at")) == [
        ("key", "zoë", "scores", 3, 70, NOON)
    ]
