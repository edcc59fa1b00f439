"""Tests for XML exports, checked by parsing each document with an independent parser."""

import re
import weakref
from datetime import UTC, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from kindred.jobs.exports import import_profiles
from kindred.plans.intake import import_profile, scan_profile_xml
from kindred.plans.merges import sync_exports_to_base
from kindred.plans.steps import filter_completed_label, last_score_per_item
from kindred.sources import xml_exports
from kindred.sources.dataset import TABLE_SCHEMAS
from tests.helpers import read_ratings_by_user, rows, fetch_sql_rows, write_parquet

LARGE_RANGE = range(2_000)


def find_children(node, name):
    return [child for child in node.childNodes if child.nodeName == name]


def get_child_text(entry, name):
    children = find_children(entry, name)
    return (
        children[-1].firstChild.data if children and children[-1].firstChild else None
    )


def get_child_int(entry, name):
    text = get_child_text(entry, name) or ""
    return int(text) if re.fullmatch(r"\s*[+-]?[0-9]{1,18}\s*", text) else None


def read_well_formed_exports(data_dir):
    """Yield ``(export_id, user_name, entries)`` for each well-formed export, oldest first."""
    sql = "FROM profile_exports ORDER BY exported_at, export_id"
    for export_id, user, _, text in fetch_sql_rows(data_dir, sql):
        try:
            root = minidom.parseString(text or "").documentElement
        except ExpatError:
            continue
        entries = [
            (
                get_child_int(e, "series_animedb_id"),
                get_child_int(e, "my_score"),
                get_child_text(e, "my_status"),
            )
            for e in find_children(root, "anime")
        ]
        yield export_id, user, entries


def kept(entries):
    return [
        entry[:2] for entry in entries if None not in entry and entry[2] == "Completed"
    ]


def read_latest_lists(data_dir):
    exports = read_well_formed_exports(data_dir)
    return {user: kept(entries) for _, user, entries in exports if user is not None}


def test_scan_reads_all_top_level_entries_of_well_formed_exports(spark, data_dir):
    assert rows(scan_profile_xml(spark, data_dir)) == sorted(
        (export_id, position, *entry)
        for export_id, _, entries in read_well_formed_exports(data_dir)
        for position, entry in enumerate(entries, 1)
    )


def test_filters_on_exact_completed_label_and_keeps_last_score_per_title(
    spark, odd_dir
):
    lists = {
        export_id: kept(entries)
        for export_id, _, entries in read_well_formed_exports(odd_dir)
    }
    completed_entries = sorted(
        (export_id, *entry) for export_id in lists for entry in lists[export_id]
    )
    assert (
        rows(filter_completed_label(spark, odd_dir).drop("entry_pos"))
        == completed_entries
    )
    last_scores = sorted(
        (key, *entry) for key in lists for entry in dict(lists[key]).items()
    )
    assert rows(last_score_per_item(spark, odd_dir)) == last_scores


def test_import_uses_latest_well_formed_export_per_user(spark, data_dir):
    lists = read_latest_lists(data_dir)
    expected = sorted((user, *entry) for user in lists for entry in lists[user])
    assert rows(import_profile(spark, data_dir)) == expected


def test_sync_replaces_all_ratings_for_users_with_exports(spark, data_dir):
    exported = {
        user: dict(entries) for user, entries in read_latest_lists(data_dir).items()
    }
    assert rows(sync_exports_to_base(spark, data_dir)) == sorted(
        (user, *rating, "export" if user in exported else "base")
        for user, scores in (read_ratings_by_user(data_dir) | exported).items()
        for rating in scores.items()
    )


def test_file_import_is_idempotent_and_logs_malformed_exports(
    tmp_path, warehouse, caplog
):
    document = (
        "<list><anime><series_animedb_id>5</series_animedb_id><my_score>0</my_score>"
        "<my_status>Completed</my_status></anime></list>"
    )
    declaration = '<?xml version="1.0" encoding="ISO-8859-1"?><!-- Zoë -->'
    (tmp_path / "ann lee.xml").write_text(declaration + document, "latin-1")
    # Simulate corrupt uploads.
    (tmp_path / "bob.xml").write_text(document[:-3])
    (tmp_path / "cy.xml").write_bytes(b"\xff\x00\xfe")
    for path in (str(tmp_path), f"{tmp_path}/*.xml"):
        assert rows(import_profiles(warehouse, path, "lists")) == [("ann lee", 5, 0)]
    assert "Skipped 2 broken exports, such as one by 'bob'" in caplog.text


def test_import_returns_empty_table_when_all_exports_are_malformed(
    tmp_path, warehouse, caplog
):
    (tmp_path / "bob.xml").write_text("<list>")
    assert rows(import_profiles(warehouse, str(tmp_path))) == []
    assert "Skipped 1 broken exports" in caplog.text


@pytest.fixture
def many_exports(tmp_path, monkeypatch):
    """Create a directory of synthetic exports; fail any worker holding over 100 parsed exports."""
    document = (
        "<list><anime><series_animedb_id>5</series_animedb_id><my_score>7</my_score>"
        "<my_status>Completed</my_status></anime></list>"
    )
    exported_at = datetime(2024, 3, 1, tzinfo=UTC)
    tables = {
        "profile_exports": [
            (n, f"user{n}", exported_at, document) for n in LARGE_RANGE
        ],
        "completed_list": [("other", 1, 2), ("user0", 1, 2)],
        "my_completed_list": [(1, 2)],
        "user_scores": [(1, exported_at.date(), "other", 1, 2, 2)],
    }
    for name, values in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", values, TABLE_SCHEMAS[name])
    original_parse = xml_exports._entries
    live_refs = []

    class Entries(list):
        """A list subclass that supports weak references."""

    def parse_with_limit(text):
        entries = Entries(original_parse(text))
        live_refs[:] = [weakref.ref(entries), *(ref for ref in live_refs if ref())]
        if len(live_refs) > 100:
            raise MemoryError("Too many parsed exports at once.")
        return entries

    monkeypatch.setattr(xml_exports, "_entries", parse_with_limit)
    return str(tmp_path)


def test_scan_uses_bounded_memory(spark, many_exports):
    assert rows(scan_profile_xml(spark, many_exports)) == [
        (n, 1, 5, 7, "Completed") for n in LARGE_RANGE
    ]


def test_import_uses_bounded_memory(spark, many_exports):
    assert rows(import_profile(spark, many_exports)) == sorted(
        (f"user{n}", 5, 7) for n in LARGE_RANGE
    )


def test_last_score_per_item_uses_bounded_memory(spark, many_exports):
    assert rows(last_score_per_item(spark, many_exports)) == [
        (n, 5, 7) for n in LARGE_RANGE
    ]


def test_sync_uses_bounded_memory(spark, many_exports):
    expected = [
        ("other", 1, 2, "base"),
        *((f"user{n}", 5, 7, "export") for n in LARGE_RANGE),
    ]
    assert rows(sync_exports_to_base(spark, many_exports)) == sorted(expected)
