"""Tests for parsing integers, dates and JSON events from untrusted text. All malformed input is synthetic."""

from datetime import UTC, date, datetime

from kindred.functions.days import (
    day_key_to_date,
    parse_iso_date,
    date_to_day_key,
    parse_day_key,
    utc_date,
)
from kindred.functions.numbers import parse_strict_int, parse_padded_bigint
from kindred.operators.events import decode, to_messages
from kindred.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from tests.helpers import make_df, payload, rows
from tests.odd_tables import MALFORMED_PAYLOADS, EDGE_CASE_NAMES

UNPARSEABLE_ROW = (False, None, None, None, None)


def evaluate_column(spark, texts, column):
    return dict(rows(make_df(spark, zip(texts), "text string").select("text", column)))


def decoded(spark, payloads):
    return {
        row[0]: row[1:]
        for row in rows(decode(make_df(spark, zip(payloads), "payload string")))
    }


def test_parse_strict_int_accepts_only_unpadded_32_bit_integers(spark):
    expected = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        [" 7", "7\n", "7.0", "7L", "1e2", "", "-", "٧", "2147483648", None]
    )
    assert evaluate_column(spark, expected, parse_strict_int("text")) == expected


def test_parse_padded_bigint_accepts_64_bit_integers_with_surrounding_whitespace(spark):
    expected = {" 7 ": 7, "\t-7\n": -7, "2147483648": 2**31}
    expected |= dict.fromkeys(["7 7", "7.5", " ", str(2**63), None])
    assert evaluate_column(spark, expected, parse_padded_bigint("text")) == expected


def test_day_key_parsing_is_consistent_between_python_and_spark(spark):
    expected = {"24-03-05": date(2024, 3, 5), "24-3-9": date(2024, 3, 9)}
    expected |= {"99-1-1": date(2099, 1, 1), "23-02-29": None, "24-13-01": None}
    expected |= dict.fromkeys(["2024-03-05", "240308", "24-03-06\n", "24-3"])
    assert {key: parse_day_key(key) for key in expected} == expected
    assert evaluate_column(spark, expected, day_key_to_date("text")) == expected


def test_parse_iso_date_accepts_only_complete_valid_dates(spark):
    expected = {"2020-02-29": date(2020, 2, 29)}
    expected |= dict.fromkeys(
        ["0000-00-00", "2019-00-00", "2019-02-29", "2020-1-5", "03/11/2020"]
    )
    assert evaluate_column(spark, expected, parse_iso_date("text")) == expected


def test_arrival_date_uses_utc(spark):
    timestamps_df = make_df(
        spark, [(datetime(2024, 3, 5, 23, 59, 59, 999_999, UTC),)], "at timestamp"
    )
    assert rows(timestamps_df.select(date_to_day_key(utc_date("at")))) == [
        ("24-03-05",)
    ]


def test_decode_coerces_compatible_scores_and_rejects_invalid_ones(spark):
    parseable_scores = {
        "7": 7,
        "7.9": 7,
        "-7.9": -7,
        '" 8 "': 8,
        "true": 1,
        "false": 0,
        "127.9": 127,
    }
    parseable_scores |= dict.fromkeys(["128", "-129", '"300"', "9" * 30])
    expected = {
        text: (True, "a", 1, score, 2) for text, score in parseable_scores.items()
    }
    expected |= dict.fromkeys(
        ["null", '"7.9"', '""', "[7]", "{}", "NaN"], UNPARSEABLE_ROW
    )
    template = payload("a", 1, "?", 2)
    expected_by_payload = {
        template.replace('"?"', text): event for text, event in expected.items()
    }
    assert decoded(spark, expected_by_payload) == expected_by_payload


def test_decode_converts_numeric_and_null_user_names_to_strings(spark):
    expected_by_payload = {
        payload(name, 1, 7, 2): (True, str(name), 1, 7, 2) for name in (5, 10**12, None)
    }
    assert decoded(spark, expected_by_payload) == expected_by_payload


def test_decode_requires_exactly_one_complete_json_object(spark):
    payloads = [*MALFORMED_PAYLOADS, None, payload("a", 1, 7, 2) + ",0] trailing"]
    assert decoded(spark, payloads) == dict.fromkeys(payloads, UNPARSEABLE_ROW)


def test_event_serialization_round_trip(spark):
    names = [
        *EDGE_CASE_NAMES,
        "back\\slash",
        "tab\tand\nbreak",
        '", "anime_id": 9',
        "x" * 20_000,
    ]
    events_df = make_df(
        spark, [(name, -(2**63), -128, 127) for name in names], EVENT_SCHEMA
    )
    events_df = events_df.union(
        make_df(spark, [(name, 2**63 - 1, 0, 2) for name in names], EVENT_SCHEMA)
    )
    assert rows(decode(to_messages(events_df)).select(EVENT_COLUMNS)) == rows(events_df)
