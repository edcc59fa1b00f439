"""Tests for the user-based recommender, using a dataset small enough to verify by hand."""

from math import copysign

import pytest

from kindred.functions.similarity import COSINE, LOG_COSINE, LOG_OVERLAP, MEASURES
from kindred.jobs.suggest import suggest_from_csv, suggest_with_sql
from kindred.operators.neighbours import (
    select_candidates_per_profile,
    find_neighbours,
    find_neighbours_per_profile,
)
from kindred.operators.user_based import (
    select_top_titles,
    rate_titles,
    rate_titles_per_profile,
)
from kindred.plans.inputs import Inputs
from kindred.plans.inputs_sql import (
    PROFILE_CTE,
    PROFILES_CTE,
    RATINGS_CTE,
    build_recommender_ctes,
)
from kindred.schemas import PROFILE as PROFILE_SCHEMA
from tests.helpers import (
    DUMP_HEADER,
    assert_same_rows,
    make_dump_line,
    make_df,
    make_ratings_df,
    rows,
    run_sql,
    write_lines,
)

RATINGS_BY_USER = {
    "ann": {1: 10, 2: 8, 3: 9},
    "bob": {1: 2, 2: 10, 3: 4, 4: 10},
    "cy": {1: 5, 4: 6, 5: 7},
    "dee": {1: 0, 6: 10},
    "eve": {7: 10},
}
OVERLAP_RATINGS = {4: 0.202870, 3: 0.202758, 5: 0.078538, 6: None}


@pytest.fixture
def profile(spark):
    return make_df(spark, [(1, 10), (2, 8)], PROFILE_SCHEMA)


@pytest.fixture
def csv_paths(tmp_path):
    latest_lines = [
        make_dump_line(user, *rating)
        for user in RATINGS_BY_USER
        for rating in RATINGS_BY_USER[user].items()
    ]
    write_lines(tmp_path / "dump" / "1.csv", [DUMP_HEADER, make_dump_line("ann", 3, 1)])
    write_lines(
        tmp_path / "dump" / "2.csv",
        [DUMP_HEADER, *latest_lines, make_dump_line("ann", 3, 1, 4)],
    )
    profile_path = write_lines(
        tmp_path / "list.csv", ["anime_id,my_score", "1,3", "1,10", "2,8", "2,x"]
    )
    return str(tmp_path / "dump"), profile_path


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (LOG_OVERLAP, OVERLAP_RATINGS),
        (LOG_COSINE, {4: 10, 3: 4, 5: 0, 6: 0}),
        (COSINE, {4: 4.937999, 3: 4.361571, 5: 2.531000, 6: 0}),
    ],
)
def test_predicted_ratings_match_worked_example(spark, profile, measure, expected):
    top_titles_df = select_top_titles(
        rate_titles(make_ratings_df(spark, RATINGS_BY_USER), profile, measure)
    )
    predictions = dict(top_titles_df.orderBy("rank").drop("rank").collect())
    assert predictions == pytest.approx(expected, abs=1e-6)
    assert list(predictions) == list(expected)
    assert all(
        copysign(1, rating) == 1 for rating in predictions.values() if rating == 0
    )


def test_neighbour_ranking_breaks_ties_by_name_and_sorts_null_similarity_last(
    spark, profile
):
    ratings_by_user = {name: {1: 5} for name in (None, "b", "😀", "～", "B")} | {
        "A": {1: 0}
    }
    neighbours_df = find_neighbours(
        make_ratings_df(spark, ratings_by_user), profile
    ).select("rank", "user_name")
    assert rows(neighbours_df) == list(enumerate(["B", "b", "～", "😀", None, "A"], 1))


def test_log_cosine_rating_is_null_when_all_neighbours_match_perfectly(spark, profile):
    assert rows(
        rate_titles(make_ratings_df(spark, RATINGS_BY_USER), profile, LOG_COSINE, 1)
    ) == [(3, None)]


def test_extreme_scores_do_not_overflow(spark, profile):
    ratings_df = make_ratings_df(spark, {"ann": {1: 2**62, 2: 2**62, 3: 2**62}})
    assert rows(rate_titles(ratings_df, profile)) == [(3, pytest.approx(1 / 3))]


@pytest.mark.parametrize("formula", MEASURES)
def test_neighbour_limit_matches_reference_sql(spark, odd_dir, formula):
    inputs = Inputs(spark, odd_dir)
    statement = f"WITH {RATINGS_CTE}, {PROFILE_CTE}, {build_recommender_ctes(formula, '12')} FROM candidates"
    predictions_df = rate_titles(
        inputs.ratings(), inputs.profile(), MEASURES[formula], 12
    )
    assert_same_rows(predictions_df, run_sql(odd_dir, statement).drop("profile_id"))


@pytest.mark.parametrize("count", [5, 1_000])
def test_neighbour_limit_applies_per_profile(spark, sample_dir, count):
    inputs = Inputs(spark, sample_dir)
    statement = f"WITH {RATINGS_CTE}, {PROFILES_CTE}, {build_recommender_ctes(count=str(count))} FROM candidates"
    predictions_df = rate_titles_per_profile(inputs.ratings(), inputs.profiles(), count)
    assert_same_rows(predictions_df, run_sql(sample_dir, statement))


@pytest.mark.parametrize(("tied", "kept"), [(3, 3), (5, 5), (200, 5)])
def test_only_large_tie_groups_at_cutoff_are_pruned(spark, tied, kept):
    similarities = [9.0] * 4 + [5.0] * tied + [1.0] * 10
    users = [(1, f"{n:03d}", value, value) for n, value in enumerate(similarities)]
    schema = "profile_id bigint, user_name string, closeness double, similarity double"
    candidates_df = select_candidates_per_profile(
        spark.createDataFrame(users, schema), ["profile_id"], 5
    )
    assert rows(candidates_df) == users[: 4 + kept]


def test_query_plan_runs_in_jvm_and_pushes_down_filters(spark, odd_dir, capsys):
    inputs = Inputs(spark, odd_dir)
    rate_titles(inputs.ratings(), inputs.profile()).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PushedFilters: [IsNotNull(user_name), IsNotNull(anime_id), IsNotNull(score)]"
        in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_csv_job_uses_last_completed_score_in_dump_order(spark, csv_paths):
    predictions = dict(suggest_from_csv(spark, *csv_paths).collect())
    assert predictions == pytest.approx(OVERLAP_RATINGS, abs=1e-6)
    assert list(predictions) == list(OVERLAP_RATINGS)


def test_sql_job_matches_worked_example_and_registers_intermediate_views(
    spark, csv_paths
):
    predictions = dict(suggest_with_sql(spark, *csv_paths).collect())
    assert predictions == pytest.approx(OVERLAP_RATINGS, abs=1e-6)
    expected_counts = {"ratings": 13, "profile": 2, "neighbours": 4, "weights": 12}
    assert {
        view: spark.table(view).count() for view in expected_counts
    } == expected_counts


@pytest.mark.parametrize("job", [suggest_from_csv, suggest_with_sql])
def test_jobs_require_both_input_paths(spark, job):
    with pytest.raises(ValueError, match="Both"):
        job(spark, "scores.csv", "")


def test_multi_profile_neighbour_search_scans_ratings_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ratings_df = make_ratings_df(spark, {"ann": {1: 5, 2: 6}, "bob": {1: 7}})
    profiles_df = make_df(
        spark, [(1, 1, 5), (2, 2, 5)], f"profile_id bigint, {PROFILE_SCHEMA}"
    )
    neighbours_df = find_neighbours_per_profile(
        ratings_df.mapInArrow(count_rows_read, ratings_df.schema), profiles_df, count=1
    )
    assert rows(neighbours_df.select("profile_id", "user_name")) == [
        (1, "bob"),
        (2, "ann"),
    ]
    assert rows_read.value == 3
