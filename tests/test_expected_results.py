"""Tests that each named query with a SQL equivalent matches its DuckDB reference result."""

import importlib
import importlib.util

import pytest

from kindred.plans.catalogue import get_named_queries
from tests.helpers import assert_same_tables, run_sql, started_ahead


def get_query_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, odd_dir):
    def run_spark_and_duckdb(query, tables):
        data_dir = {"sample": sample_dir, "odd": odd_dir}[tables]
        return query(spark, data_dir).toArrow(), run_sql(data_dir, get_query_sql(query))

    with started_ahead(request, run_spark_and_duckdb, "query", "tables") as futures:
        yield futures


@pytest.mark.parametrize(
    "query", [q for q in get_named_queries().values() if get_query_sql(q)]
)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(outcomes, query, tables):
    assert_same_tables(*outcomes[query, tables].result())
