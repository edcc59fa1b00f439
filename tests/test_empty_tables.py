"""Tests that queries with data-dependent sizing handle empty input tables."""

import pytest

from kindred.plans import (
    estimates,
    evaluations,
    insights,
    learned,
    streams,
    suggestions,
)
from kindred.sources.dataset import TABLE_SCHEMAS
from tests.helpers import started_ahead, write_parquet


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(empty_dir / f"{name}.parquet", [], schema)

    def run_query(query):
        return query(spark, str(empty_dir)).collect()

    with started_ahead(request, run_query, "query") as futures:
        yield futures


@pytest.mark.parametrize(
    "query",
    [
        suggestions.recommend_item_based,
        suggestions.recommend_random_walk,
        suggestions.recommend_all_users,
        evaluations.suggestions_by_day,
        insights.title_chart,
        insights.trending_titles,
        insights.frequent_title_sets,
        insights.copied_list_rings,
        estimates.approx_similar_lists,
        streams.stream_suggestions,
        learned.learned_score_prediction,
        learned.learned_taste_clusters,
        learned.learned_title_vectors,
    ],
)
def test_empty_input_returns_no_rows(outcomes, query):
    assert outcomes[(query,)].result() == []
