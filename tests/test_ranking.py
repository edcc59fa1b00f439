"""Tests that distributed ranking and previous-value lookups match a plain Python reference on skewed keys."""

from random import Random

import pytest
from pyspark.sql.functions import desc

from kindred.operators.ranking import rank_all, top_n_per_group
from kindred.operators.sequences import with_previous
from tests.helpers import make_df, rows

SCHEMA = "key string, id bigint, value bigint"


@pytest.fixture
def values():
    rng = Random(0)
    keys = rng.choices(["hot", "warm", "cold"], [90, 9, 1], k=5_000)
    return [
        (key, index - 100, rng.choice([None, *range(9)]))
        for index, key in enumerate(keys)
    ]


@pytest.fixture
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def compute_expected_ranks(records):
    for key in {key for key, _, _ in records}:
        group = [row for row in records if row[0] == key]
        group.sort(key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
        yield from ((*row, rank) for rank, row in enumerate(group, 1))


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group_matches_reference_ranking(spark, values, limit):
    top_df = top_n_per_group(
        make_df(spark, values, SCHEMA), ["key"], [desc("value"), "id"], limit
    )
    assert set(rows(top_df)) == {
        row for row in compute_expected_ranks(values) if row[-1] <= limit
    }


def test_rank_all_continues_across_partitions(spark, values, no_coalescing):
    result_df = rank_all(make_df(spark, values, SCHEMA), [desc("value"), "id"], ["key"])
    assert set(rows(result_df)) == set(compute_expected_ranks(values))


def test_with_previous_carries_last_non_null_value_across_chunks(spark, values):
    expected, last_value_by_key = set(), {}
    for key, row_id, value in values:
        expected.add((key, row_id, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    result_df = with_previous(
        make_df(spark, values, SCHEMA), ["key"], "id", "value", chunk_width=7
    )
    assert set(rows(result_df)) == expected
