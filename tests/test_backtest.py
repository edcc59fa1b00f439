"""Tests for the backtest: detection of new completions and the number of ratings shuffles."""

import pytest

from kindred.operators.evaluation import new_completions
from kindred.plans.evaluations import backtest_suggestions
from kindred.runtime import shuffle_width
from kindred.schemas import RATING_SCHEMA
from kindred.sources.dataset import TABLE_SCHEMAS
from tests.helpers import make_df, recorded_stages, rows, write_parquet

TRAIN_RATINGS = [
    ("a", 1, 5),
    ("a", 1, 6),
    ("a", None, 1),
    ("", 2, 0),
    ("idle", 1, 5),
    (None, 1, 5),
]
HOLDOUT_RATINGS = [
    ("a", 1, 7),
    ("a", 2, 7),
    ("a", None, 7),
    ("", 1, 7),
    ("new", 1, 7),
    (None, 2, 7),
] * 2


@pytest.mark.parametrize(
    ("rated", "later", "expected"),
    [
        (TRAIN_RATINGS, HOLDOUT_RATINGS, [("", 1), ("a", None), ("a", 2)]),
        ([], HOLDOUT_RATINGS, []),
        (TRAIN_RATINGS, [], []),
    ],
)
def test_new_completions_with_nulls_duplicates_and_empty_tables(
    spark, rated, later, expected
):
    result_df = new_completions(
        make_df(spark, rated, RATING_SCHEMA), make_df(spark, later, RATING_SCHEMA)
    )
    assert rows(result_df) == expected


def test_clean_ratings_are_shuffled_by_user_once(spark, tmp_path, monkeypatch):
    # Simulate a cluster, where shards use the session's shuffle partition count.
    monkeypatch.setattr("kindred.operators.shards.task_count", shuffle_width)
    ratings = [(f"user {user}", title, 7) for user in range(101) for title in range(13)]
    holdout_events = [(user, None, f"user {user}", 99, 7, 2) for user in range(50)]
    for name, values in {
        "completed_list": ratings,
        "user_scores": holdout_events,
    }.items():
        write_parquet(tmp_path / f"{name}.parquet", values, TABLE_SCHEMAS[name])
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs

    initial_rdd_ids = set(get_persistent_rdds())
    with recorded_stages(spark) as stages:
        actual = rows(backtest_suggestions(spark, str(tmp_path)))

    assert actual == [(method, 50, 0, 0, 0, 0) for method in ("item_based", "popular")]
    # Expect two shuffles: one to clean the ratings and one to partition them by user.
    assert sum(stage.shuffleWriteRecords() >= len(ratings) for stage in stages) == 2
    assert set(get_persistent_rdds()) <= initial_rdd_ids
