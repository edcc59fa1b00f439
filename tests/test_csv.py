"""Tests for reading CSV files. All malformed lines are synthetic."""

import csv
import json
import uuid
from random import Random

import pyarrow.parquet as pq
import pytest

from kindred.jobs.dumps import (
    convert_dump,
    publish_dump,
    publish_with_quarantine,
    quarantine_dump,
)
from kindred.sources.csv_files import read_by_header, read_by_position
from kindred.sources.csv_splits import CsvRecords
from kindred.sources.topic import open_topic
from tests.helpers import (
    DUMP_HEADER,
    make_dump_line,
    recorded_stages,
    rows,
    write_lines,
)

COLUMNS = ["a", "b", "c"]


@pytest.fixture(params=[600, None])
def split_bytes(request, spark):
    """Run the test with input splits of a few lines and with the default split size."""
    if request.param:
        spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def dump(tmp_path):
    lines = [
        make_dump_line('"lee, jr"', 1, "+7", tags='"two\nlines, ""quoted"""'),
        make_dump_line("", 2, " 8", 4),
        "",
        "   ",
        "ann,3,12",
        make_dump_line("ann", 4, "oops"),
        make_dump_line("ann", 5, 9, tags="many," * 30_000),
    ]
    return write_lines(tmp_path / "my dump+1.csv", [DUMP_HEADER, *lines])


def collect_in_order(records_df):
    return [
        tuple(row) for row in records_df.orderBy("position").select(COLUMNS).collect()
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_record_order_across_splits(spark, tmp_path, split_bytes, line_end):
    rng = Random(0)
    values = [
        "x",
        " x ",
        "#",
        "a,b",
        'q"q',
        "\n",
        ",\n",
        '"\n"',
        "one\n\n1,2,3\nfour",
        "back\\",
    ]
    values += ["a,\rb", "a\r\nb"]
    expected = [tuple(rng.choices(values, k=3)) for _ in range(203)] + [
        ("x", "long\n" * 400, "x")
    ]
    for name, part in {
        "a small.csv": expected[:3],
        "b large+%41.csv": expected[3:],
    }.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows([COLUMNS, *part])

    records_df = read_by_position(spark, str(tmp_path), COLUMNS)
    assert collect_in_order(records_df) == expected
    split_count = (
        records_df.select("position.file", "position.block").distinct().count()
    )
    assert (split_count > 2) == bool(split_bytes)


def test_unbalanced_quote_does_not_corrupt_other_records(spark, tmp_path):
    lines = [
        "a,b",
        'x,5" disk',
        'y,"cut off',
        "z,plain",
        'w,"\ntwo lines"',
        "v,plain",
        'u,"open',
    ]
    records = CsvRecords(spark, write_lines(tmp_path / "dump.csv", lines))
    numbered_df = records.numbered(records.rows)
    assert rows(numbered_df.select("line_no", "line")) == list(enumerate(lines, 1))


def test_every_line_after_unbalanced_quote_is_published_or_rejected(
    spark, tmp_path, warehouse, split_bytes
):
    lines = [make_dump_line("ann", anime_id, 7) for anime_id in range(200)]
    lines[9] = make_dump_line("ann", 9, 7, tags='"oops')
    lines[19] = make_dump_line('o"neil', 9, 7, tags='"oops')
    lines[29], lines[39] = make_dump_line('"never closed', 9, 7), '"a","x7",1,,,"5",2'
    path = write_lines(tmp_path / "dump.csv", [DUMP_HEADER, *lines])
    topic = open_topic(str(tmp_path / "topics"))
    publish_with_quarantine(warehouse, path, topic)
    assert topic.read(spark).count() == 198
    rejected_df = warehouse.read("rejected_lines").select("line_no", "line")
    assert rows(rejected_df) == [(31, lines[29]), (41, lines[39])]


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    write_lines(tmp_path / "1.csv", ["a,b,c", "1,2,3"])
    write_lines(tmp_path / "2.csv", ['c,other,"a"', "6,x,4"])
    write_lines(tmp_path / "3.csv", [])
    records_df = read_by_header(spark, str(tmp_path), COLUMNS)
    assert collect_in_order(records_df) == [("1", "2", "3"), ("4", None, "6")]


def test_convert_nulls_invalid_fields_and_keeps_rows(warehouse, dump):
    converted_df = convert_dump(warehouse, dump)
    assert rows(converted_df.select("anime_id", "username", "my_score", "my_tags")) == [
        (1, "lee, jr", 7, 'two\nlines, "quoted"'),
        (2, None, None, None),
        (3, "ann", None, None),
        (4, "ann", None, None),
        (5, "ann", 9, "many"),
    ]
    assert rows(converted_df.select("file_name").distinct()) == [("my dump+1.csv",)]


def test_publishes_valid_lines_with_unique_keys(spark, tmp_path, dump, caplog):
    topic = open_topic(str(tmp_path / "topics"), "scores")
    assert publish_dump(spark, dump, topic, keep_order=True) == 2
    assert "Skipped 2 bad lines" in caplog.text

    messages = topic.read(spark).orderBy("offset_no").collect()
    assert [json.loads(message.payload) for message in messages] == [
        {"user_name": "lee, jr", "anime_id": 1, "score": 7, "status": 2},
        {"user_name": "", "anime_id": 2, "score": 8, "status": 4},
        {"user_name": "ann", "anime_id": 5, "score": 9, "status": 2},
    ]
    assert len({uuid.UUID(message.message_key) for message in messages}) == 3
    batches = map(pq.read_metadata, (tmp_path / "topics" / "scores").glob("*.parquet"))
    assert {batch.row_group(0).column(0).compression for batch in batches} == {"GZIP"}


def test_publish_needs_no_extra_scan_for_multiline_tags(spark, tmp_path):
    lines = [
        make_dump_line("ann", anime_id, 7, tags='"one\ntwo\nthree"')
        for anime_id in range(50)
    ]
    path = write_lines(tmp_path / "dump.csv", [DUMP_HEADER, *lines])
    topic = open_topic(str(tmp_path / "topics"))
    with recorded_stages(spark) as stages:
        publish_dump(spark, path, topic, keep_order=True)
    assert topic.read(spark).count() == 50
    assert sum(stage.inputRecords() for stage in stages) == 2 * 151


@pytest.mark.parametrize(
    "last",
    [
        "",
        make_dump_line('"two\nlines"', 1, 7),
        make_dump_line("ann", 1, 7, status='"2\n"'),
    ],
)
def test_published_events_match_full_record_parsing(
    spark, tmp_path, warehouse, split_bytes, last
):
    names = ["ann", "", '"lee, ""jr"""', "#", " a\rb "]
    tags = [
        '"\n"',
        '"a\r\n\r\nb"',
        '"""\n"""',
        f'"\n{make_dump_line("inner", 1, 1)}\n",x',
        '"open',
        "",
    ]
    lines = [
        make_dump_line(n, 1, s, tags=t)
        for n in names
        for s in (7, "", "x")
        for t in tags
    ]
    lines += ['ann,1,,,,7,2,"\n"', 'ann,1,,,,7,,"\n"', "ann,1"]
    path = write_lines(tmp_path / "dump.csv", [DUMP_HEADER, *lines, *lines, last])
    topics = [open_topic(str(tmp_path / name)) for name in ("needed", "whole")]
    bad_line_count = publish_dump(spark, path, topics[0], keep_order=True)
    publish_with_quarantine(warehouse, path, topics[1])

    actual, expected = (
        rows(topic.read(spark).select("offset_no", "payload")) for topic in topics
    )
    assert actual == expected
    assert len(actual) == 62 + bool(last)
    assert bad_line_count == warehouse.read("rejected_lines").count() == 124


def test_republishing_continues_from_last_offset(spark, tmp_path, dump):
    topic = open_topic(str(tmp_path / "topics"))
    for _ in range(2):
        publish_dump(spark, dump, topic)
    assert topic.read(spark).select("partition_no", "offset_no").distinct().count() == 6


def test_quarantines_bad_lines_with_rejection_reasons(warehouse, dump):
    assert rows(quarantine_dump(warehouse, dump)) == [
        ("my dump+1.csv", 6, "short_row", "ann,3,12"),
        ("my dump+1.csv", 7, "bad_score", make_dump_line("ann", 4, "oops")),
    ]
