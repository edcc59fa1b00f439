"""Tests for read visibility and incremental writes across streaming micro-batches."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kindred.plans import streams_sql
from kindred.schemas import MESSAGE_SCHEMA, RATING_SCHEMA
from kindred.sources.dataset import TABLE_SCHEMAS, stream_parquet, table_path
from kindred.sources.warehouse import Warehouse
from kindred.streaming import activity, ratings
from tests.helpers import (
    assert_same_rows,
    make_df,
    payload,
    rows,
    run_sql,
    write_parquet,
)

MIDNIGHT = datetime(2024, 3, 11, tzinfo=UTC)


def message(offset, timestamp, *event):
    return None, payload(*event), "events", 0, offset, timestamp, MIDNIGHT


def stream_one_file_per_batch(spark, input_dir):
    return stream_parquet(spark, str(input_dir), MESSAGE_SCHEMA, maxFilesPerTrigger="1")


def test_each_batch_updates_catalog_table_and_rewrites_one_bucket(
    spark, tmp_path, warehouse
):
    expected = {(f"user{i}", 1): 5 for i in range(100)}
    warehouse.base().replace(
        make_df(spark, [(*key, 5) for key in expected], RATING_SCHEMA)
    )
    for i in range(6):
        event = message(i, MIDNIGHT, f"user{i}", 1 + i % 2, 9, 2)
        write_parquet(tmp_path / f"{i}.parquet", [event], MESSAGE_SCHEMA)
    snapshots = []

    def record_snapshot(changed_df):
        expected.update(
            {(user, title): score for user, title, score in changed_df.collect()}
        )
        table_df = spark.table(f"{warehouse.settings.database}.completed_list")
        is_current = rows(table_df) == sorted(
            (*key, score) for key, score in expected.items()
        )
        snapshots.append((is_current, set(table_df.inputFiles())))

    ratings.start_merging(
        stream_one_file_per_batch(spark, tmp_path), warehouse, record_snapshot
    ).awaitTermination()
    assert [is_current for is_current, _ in snapshots] == [True] * 6
    assert [
        len(after & before) for (_, before), (_, after) in zip(snapshots, snapshots[1:])
    ] == [7] * 5


def test_expires_superseded_partitions_from_same_run_only(spark, settings):
    warehouse = Warehouse(spark, replace(settings, kept_versions=1))
    warehouse.base().upsert(make_df(spark, [("a", 1, 0)], RATING_SCHEMA))
    base = warehouse.base()
    for score in range(1, 5):
        base.upsert(make_df(spark, [("a", 1, score)], RATING_SCHEMA))
    files = Path(settings.warehouse_root).rglob("part-*.parquet")
    assert sorted(pq.read_table(file)["score"][0].as_py() for file in files) == [
        0,
        3,
        4,
    ]


def test_upsert_finds_existing_table_with_new_database_and_bucket_count(
    spark, settings, warehouse
):
    warehouse.base().upsert(
        make_df(spark, [(user, 1, 5) for user in "abcd"], RATING_SCHEMA)
    )
    new_settings = replace(
        settings, database=f"{settings.database}_again", table_buckets=3
    )
    base = Warehouse(spark, new_settings).base()
    base.upsert(make_df(spark, [(user, 1, 6) for user in "abc"], RATING_SCHEMA))
    assert rows(base.read()) == [("a", 1, 6), ("b", 1, 6), ("c", 1, 6), ("d", 1, 5)]


def test_late_event_merges_sessions_without_rewriting_older_days(
    spark, tmp_path, warehouse
):
    def process_batch(batch_id, *minutes):
        timestamps = [MIDNIGHT + timedelta(minutes=minute) for minute in minutes]
        events = [
            message(batch_id, timestamp, "ann", batch_id, 7, 2)
            for timestamp in timestamps
        ]
        write_parquet(tmp_path / f"{batch_id}.parquet", events, MESSAGE_SCHEMA)
        activity.start_user_sessions(
            stream_one_file_per_batch(spark, tmp_path), warehouse
        ).awaitTermination()
        return activity.user_sessions(warehouse).read()

    before_df = process_batch(1, -9000, -50, -25, 25, 50)
    after_df = process_batch(2, 0)
    assert rows(before_df.select("event_count")) == [(1,), (2,), (2,)]
    assert rows(after_df.select("event_count", "title_count")) == [(1, 1), (5, 2)]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (
            ratings.start_suggesting,
            ratings.top_suggestions,
            streams_sql.STREAM_SUGGESTIONS,
        ),
        (
            activity.start_user_sessions,
            activity.user_sessions,
            streams_sql.STREAM_USER_SESSIONS,
        ),
    ],
    ids=["suggestions", "sessions"],
)
def test_multi_batch_run_matches_reference_sql(
    spark, tmp_path, odd_dir, warehouse, start, table, statement
):
    for name in ("completed_list", "my_completed_list"):
        warehouse.adopt(name, TABLE_SCHEMAS[name], table_path(odd_dir, name))
    messages = pq.read_table(table_path(odd_dir, "topic_messages"))
    for i in range(3):
        pq.write_table(messages[i::3], tmp_path / f"{i}.parquet")
    start(stream_one_file_per_batch(spark, tmp_path), warehouse).awaitTermination()
    assert_same_rows(table(warehouse).read(), run_sql(odd_dir, statement))
