"""Tests for the compaction, load, refresh and rebuild jobs. All malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from kindred.jobs.rebuild import backfill_base, bootstrap_from_dump
from kindred.schemas import EVENT_COLUMNS, RATING_SCHEMA
from tests.helpers import (
    DUMP_HEADER,
    day_folder,
    make_dump_line,
    make_df,
    payload,
    rows,
    write_lines,
)

DAY, NEXT_DAY = "24-03-05", "24-3-6"


def land(settings, day_key, file_number, lines):
    write_lines(
        day_folder(settings, day_key) / f"{settings.file_prefix}.{file_number}", lines
    )


def read_compacted_parts(settings, day_key):
    parts = sorted(day_folder(settings, day_key).glob("union/part-*"))
    return [part.read_bytes().decode() for part in parts]


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.base().replace(
        make_df(spark, [("bob", 1, 2), ("bob", 2, 10), ("bob", 3, 4)], RATING_SCHEMA)
    )
    warehouse.profiles().replace(
        make_df(spark, [("me", 1, 10), ("me", 2, 8)], RATING_SCHEMA)
    )
    return warehouse


def test_backfill_processes_only_new_and_changed_days(settings, warehouse, caplog):
    land(settings, "24-3-9", 1, [payload("a", 1, 3, 2), payload("a", 2, 5, 2)])
    land(settings, "24-3-8", 1, [payload("a", 2, 4, 2)])
    land(settings, "replay", 1, [payload("a", 1, 1, 2)])
    backfill_base(warehouse)
    assert "'replay'" in caplog.text

    land(settings, "24-3-9", 2, [payload("late", 1, 1, 2)])
    land(settings, "24-03-10", 1, [payload("a", 1, 8, 2), payload("a", 2, 1, 4)])
    expected = [("a", 1, 8, date(2024, 3, 10)), ("a", 2, 5, date(2024, 3, 9))]
    assert rows(backfill_base(warehouse)) == [
        *expected,
        ("late", 1, 1, date(2024, 3, 9)),
    ]
    days_dir = Path(settings.warehouse_root, "rebuilt_base", "days")
    writes_per_day = {
        day.name: len(list(day.rglob("_SUCCESS"))) for day in days_dir.iterdir()
    }
    assert writes_per_day == {"24-3-8": 1, "24-3-9": 2, "24-03-10": 1}


def test_bootstrap_preserves_dump_order_end_to_end(
    spark, tmp_path, settings, warehouse
):
    warehouse.profiles().replace(
        make_df(spark, [("me", 1, 10), ("me", 2, 8)], RATING_SCHEMA)
    )
    expected = {}
    for part in range(3):
        updates = [(i * 7 % 50, (part + i) % 11) for i in range(400 - 130 * part)]
        write_lines(
            tmp_path / f"{part}.csv",
            [DUMP_HEADER, *(make_dump_line("", *u) for u in updates)],
        )
        expected |= updates

    for _ in range(2):
        actual = dict(rows(bootstrap_from_dump(spark, settings, str(tmp_path))))
        assert actual == pytest.approx(
            {title: expected[title] for title in (0, *range(3, 50))}
        )
        assert warehouse.batches().read().count() == 810
