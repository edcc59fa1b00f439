"""Tests for warehouse table management, including recovery and retries after failed writes."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from kindred.schemas import RATING_SCHEMA
from kindred.sources.warehouse import Warehouse
from tests.helpers import make_df, rows

BASE_RATINGS = [("a", 1, 5), ("a", 2, 7), ("a", 3, 4), ("a", 4, 8)]
EVENTS = [
    ("a", 1, 6, 2),
    ("a", 1, 9, 2),
    ("a", 2, 1, 4),
    ("a", 4, 3, 2),
    ("a", 4, None, 2),
    ("b", 1, 8, 2),
]


def test_missing_tables_are_created_empty(warehouse):
    table_names = ["completed_list", "my_completed_list", "suggestion", "user_score"]
    assert rows(warehouse.inventory()) == [(name, 0) for name in table_names]


def test_failed_overwrite_preserves_existing_rows_and_can_be_retried(spark, warehouse):
    warehouse.base().replace(make_df(spark, BASE_RATINGS, RATING_SCHEMA))
    failing_expr = "if(anime_id = 4, raise_error('stopped'), 0) AS score"
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.base().replace(
            warehouse.base().read().selectExpr("* EXCEPT (score)", failing_expr)
        )
    assert rows(warehouse.base().read()) == BASE_RATINGS
    assert (
        rows(warehouse.base().replace(warehouse.base().read().filter("anime_id = 1")))
        == BASE_RATINGS[:1]
    )


def test_new_catalog_recovers_existing_tables_from_storage(spark, settings, warehouse):
    warehouse.base().replace(make_df(spark, BASE_RATINGS, RATING_SCHEMA))
    table_spec = ("by_title", RATING_SCHEMA, ["anime_id"])
    warehouse.partitioned(*table_spec).write_partitions(
        make_df(spark, BASE_RATINGS, RATING_SCHEMA)
    )

    reopened = Warehouse(
        spark, replace(settings, database=f"{settings.database}_again")
    )
    assert rows(reopened.base().read()) == BASE_RATINGS
    assert reopened.partitioned(*table_spec).read().count() == len(BASE_RATINGS)


def test_unsafe_table_names_are_rejected(warehouse):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        warehouse.table("../other", RATING_SCHEMA)


def test_read_profile_filters_by_profile_owner(spark, settings):
    warehouse = Warehouse(spark, replace(settings, profile_owner="b"))
    warehouse.profiles().replace(
        make_df(spark, [*BASE_RATINGS, ("b", 9, 6)], RATING_SCHEMA)
    )
    assert rows(warehouse.read_profile()) == [(9, 6)]
