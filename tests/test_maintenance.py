"""Tests for migration, ledger-audited ingestion and purging. Names and bad lines are synthetic."""

from dataclasses import replace
from functools import partial

import pytest

from kindred.jobs import migration
from kindred.jobs.ingest import ingest_dump
from kindred.jobs.purge import purge_accounts
from kindred.jobs.rebuild import backfill_base
from kindred.schemas import EVENT_SCHEMA, PROFILE, RATING_SCHEMA, SUGGESTION_SCHEMA
from kindred.sources import tables
from kindred.sources.warehouse import Warehouse
from tests.helpers import (
    DUMP_HEADER,
    day_folder,
    make_dump_line,
    payload,
    recorded_stages,
    rows,
    write_lines,
)

TEXT_TABLES = {
    "completed_list": (
        RATING_SCHEMA,
        ["bob,1,2", "bob,2,10", "bob,3,4", "bob,4,5", ",,", ",,"],
    ),
    "my_completed_list": (PROFILE, ["1,10", "2,8"]),
    "suggestion": (SUGGESTION_SCHEMA, []),
    "user_score_240305": (EVENT_SCHEMA, ["bob,3,9,2", "bob,4,1,2", "bob,4,7,2"]),
    "user_score_240306": (EVENT_SCHEMA, ["bob,3,6,2", "new,3,6,2"]),
}
DAY, NEXT_DAY = "24-03-05", "24-03-06"


def stop(*_):
    raise OSError("stopped")


@pytest.fixture
def legacy(spark, tmp_path, warehouse):
    for name, (schema, lines) in TEXT_TABLES.items():
        write_lines(tmp_path / name / "data.csv", lines)
        table = f"{warehouse.settings.database}.{name}"
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING csv LOCATION '{tmp_path / name}'"
        )
    return warehouse


def test_migration_interrupted_during_table_swap_resumes_idempotently(
    legacy, monkeypatch
):
    original_set_aside = tables.set_aside
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            tables, "set_aside", lambda *args: stop(original_set_aside(*args))
        )
        migration.migrate(legacy)

    assert migration.migrate(legacy) == ["user_score_240305", "user_score_240306"]
    merged = [("bob", 1, 2), ("bob", 2, 10), ("bob", 3, 6), ("bob", 4, 7)]
    assert rows(legacy.read("completed_list")) == [(None, None, None)] * 2 + merged
    assert legacy.read("suggestion").collect() == [
        (4, pytest.approx(7)),
        (3, pytest.approx(6)),
    ]
    assert legacy.text_tables() == [f"{name}_original" for name in TEXT_TABLES]
    for name in ("my_completed_list", "user_score_240305"):
        assert legacy.read(name).dtypes == legacy.read(f"{name}_original").dtypes
        assert rows(legacy.read(name)) == rows(legacy.read(f"{name}_original"))

    files = legacy.read("completed_list").inputFiles()
    migration.migrate(legacy)
    assert legacy.read("completed_list").inputFiles() == files


def test_copy_that_fails_validation_does_not_replace_original_table(legacy):
    original_df = legacy.read("completed_list")
    with pytest.raises(ValueError, match="differs from its original"):
        legacy.base().convert(
            original_df.distinct(), partial(migration.require_same_rows, original_df)
        )
    assert legacy.base().read().count() == 6
    assert legacy.text_tables() == list(TEXT_TABLES)


def test_ledger_reconciles_line_counts_and_logs_stage_mismatch(
    spark, tmp_path, settings, caplog
):
    settings = replace(
        settings, union_folder="whole", compression="zstd", messages_per_send=1
    )
    warehouse = Warehouse(spark, settings)
    bad_line = '"a","x7",,,,5,2'
    lines = [
        make_dump_line("a", 1, 7, tags='"two\nlines"'),
        " ",
        bad_line,
        make_dump_line("a", 2, 300),
    ]
    dump = write_lines(tmp_path / "dump.csv", [DUMP_HEADER, *lines])
    assert rows(ingest_dump(warehouse, dump, "24-3-5")) == [
        ("compact", DAY, "stored", 2),
        ("land", DAY, "stored", 2),
        ("load", "user_score_240305", "out_of_range", 1),
        ("load", "user_score_240305", "stored", 1),
        ("publish", "dump.csv", "bad_anime_id", 1),
        ("publish", "dump.csv", "published", 2),
        ("publish", "dump.csv", "skipped", 2),
    ]
    assert rows(warehouse.read("rejected_lines_240305")) == [
        ("dump.csv", 4, "bad_anime_id", bad_line)
    ]
    assert (day_folder(settings, DAY) / "whole" / "_SUCCESS").exists()
    assert "were published" not in caplog.text

    write_lines(
        day_folder(settings, DAY) / "anime-events.other", [payload("b", 1, 1, 2)]
    )
    ingest_dump(warehouse, dump, DAY)
    assert "The land stage holds 3 lines, but 2 were published" in caplog.text


def test_ledger_scans_each_stage_output_once(spark, tmp_path, settings, warehouse):
    dump = write_lines(
        tmp_path / "dump.csv", [DUMP_HEADER, *[make_dump_line("a", 1, 7)] * 97]
    )
    write_lines(
        day_folder(settings, DAY) / "anime-events.other", ["", "{broken", "null"]
    )
    ledger = rows(ingest_dump(warehouse, dump, DAY))
    assert [row[3] for row in ledger] == [100, 100, 3, 97, 97, 1]

    # A rerun has nothing left to publish or write to the landing zone.
    with recorded_stages(spark) as stages:
        assert rows(ingest_dump(warehouse, dump, DAY)) == ledger
    assert [stage.inputRecords() for stage in stages].count(100) == 3


@pytest.mark.parametrize("has_folder", [False, True])
def test_ledger_omits_empty_stages(tmp_path, settings, warehouse, has_folder):
    if has_folder:
        day_folder(settings, DAY).mkdir(parents=True)
    ledger_df = ingest_dump(
        warehouse, write_lines(tmp_path / "dump.csv", [DUMP_HEADER, "a"]), DAY
    )
    assert rows(ledger_df) == [
        ("publish", "dump.csv", reason, 1) for reason in ("short_row", "skipped")
    ]
