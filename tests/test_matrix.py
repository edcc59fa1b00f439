"""Tests for operations on the sharded rating matrix, checked against brute force."""

from collections import defaultdict
from itertools import combinations
from math import log, sqrt
from random import Random

import pytest

from kindred.operators import all_users
from kindred.operators.all_users import suggest_for_all_users
from kindred.operators.item_based import similar_titles, suggest_similar
from kindred.operators.shards import Shards
from kindred.operators.title_pairs import compute_title_pairs
from kindred.plans.inputs import Inputs
from kindred.plans.suggestions import recommend_all_users
from kindred.plans.suggestions_sql import RECOMMEND_ITEM_BASED
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_ratings_df,
    read_ratings_by_user,
    rows,
    run_sql,
)


@pytest.fixture
def tiny_batches(spark):
    """Use Arrow batches small enough to split a user's ratings across batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def similarity(scores_a, scores_b):
    shared_titles = scores_a.keys() & scores_b.keys()
    dot = sum(scores_a[title] * scores_b[title] for title in shared_titles)
    sum_squares = sum(
        scores_a[title] ** 2 + scores_b[title] ** 2 for title in shared_titles
    )
    return log(dot / sqrt(sum_squares)) if dot > 0 and dot * dot > sum_squares else 0


@pytest.mark.parametrize("lanes", [1, 3])
def test_pair_sums_are_correct_with_user_and_title_skew(spark, tiny_batches, lanes):
    rng = Random(0)
    titles = [-5, 2**40, *range(40)]
    user_ratings = {
        f"user{i}": {
            title: rng.randint(-1, 10) for title in [0, *rng.sample(titles, 4)]
        }
        for i in range(150)
    } | {"bot": dict.fromkeys(titles, 10)}
    products = defaultdict(list)
    for scores in user_ratings.values():
        for low_id, high_id in combinations(sorted(scores), 2):
            products[low_id, high_id].append(scores[low_id] * scores[high_id])

    shards = Shards.of(make_ratings_df(spark, user_ratings), size=20)
    assert shards.packed.count() > shards.partitions
    assert shards.owner_count == len(user_ratings)
    pairs_df = compute_title_pairs(shards, 3, lanes).selectExpr(
        "least(anime_id, other_id)",
        "greatest(anime_id, other_id)",
        "common_users",
        "dot_sum",
    )
    assert rows(pairs_df) == sorted(
        (*p, len(v), sum(v)) for p, v in products.items() if len(v) >= 3
    )


def test_item_based_suggestions_are_independent_of_sharding(
    spark, tiny_batches, odd_dir
):
    shards = Shards.of(Inputs(spark, odd_dir).ratings(), size=10)
    suggestions_df = suggest_similar(shards, similar_titles(shards))
    assert_same_rows(suggestions_df, run_sql(odd_dir, RECOMMEND_ITEM_BASED))


def assert_suggestions_near_optimal(user_ratings, result):
    assert [user for user, _, _ in result] == sorted(user_ratings)

    actual_similarity = optimal_similarity = 0
    for user, neighbours, titles in result:
        similarities = {
            other: similarity(user_ratings[user], user_ratings[other])
            for other in user_ratings.keys() - {user}
        }
        assert len(set(neighbours)) == len(neighbours) <= 50
        assert all(similarities[neighbour] > 0 for neighbour in neighbours)
        actual_similarity += sum(map(similarities.get, neighbours))
        optimal_similarity += sum(sorted(similarities.values())[-50:])

        totals = defaultdict(float)
        for neighbour in neighbours:
            for title in user_ratings[neighbour].keys() - user_ratings[user].keys():
                totals[title] += (
                    user_ratings[neighbour][title] * similarities[neighbour]
                )
        assert (
            titles
            == sorted(totals, key=lambda title: (-round(totals[title], 9), title))[:15]
        )
    assert actual_similarity >= 0.9 * optimal_similarity


def test_all_users_get_near_optimal_neighbours_and_exact_title_rankings(
    spark, data_dir
):
    assert_suggestions_near_optimal(
        read_ratings_by_user(data_dir), rows(recommend_all_users(spark, data_dir))
    )


def test_neighbour_search_expands_beyond_top_ranked_candidates(spark):
    # The lower a rater ranks as a candidate, the more similar they are to the target user.
    user_ratings = {"asker": {0: 4}}
    for i in range(400):
        user_ratings[f"rater{i}"] = {0: 2 + i // 50} | dict.fromkeys(
            range(1, 401 - i), 10
        )
    target_user_df = make_df(spark, [("asker",)], "user_name string")
    [result] = suggest_for_all_users(
        make_ratings_df(spark, user_ratings), min_gain=0, users=target_user_df
    ).collect()
    assert result.neighbours == [f"rater{i}" for i in range(350, 400)]


def test_all_user_suggestions_are_independent_of_partitioning(
    spark, odd_dir, monkeypatch
):
    expected = rows(recommend_all_users(spark, odd_dir))
    monkeypatch.setattr(all_users, "task_count", lambda _: 11)
    assert (
        rows(suggest_for_all_users(Inputs(spark, odd_dir).ratings().repartition(7)))
        == expected
    )


def test_neighbour_search_prefers_duplicate_lists_over_longer_lists(spark):
    user_ratings = {f"copy{i}": dict.fromkeys(range(8), 7) for i in range(4_000)}
    for i in range(8 * 130):
        user_ratings[f"other{i}"] = dict.fromkeys([i % 8, *range(100, 120)], 10)
    result_df = suggest_for_all_users(make_ratings_df(spark, user_ratings)).filter(
        "user_name = 'copy0'"
    )
    assert [name[:4] for name in result_df.first().neighbours] == ["copy"] * 50


def test_users_without_any_positive_score_get_empty_lists(spark):
    ratings_df = make_ratings_df(spark, {"ann": {1: 0}, "bob": {1: 0, 2: 0}})
    assert rows(suggest_for_all_users(ratings_df)) == [("ann", [], []), ("bob", [], [])]


@pytest.mark.parametrize("odd_score", [-300, 10**6])
def test_suggestions_are_exact_for_extreme_ids_and_scores(spark, odd_score):
    rng, titles = Random(0), [-5, 2**40, *range(20)]
    user_ratings = {
        f"user{i}": {title: rng.randint(0, 10) for title in rng.sample(titles, 9)}
        for i in range(20)
    } | {"odd": {-5: odd_score, 2**40: 7}}
    result = rows(suggest_for_all_users(make_ratings_df(spark, user_ratings)))
    assert_suggestions_near_optimal(user_ratings, result)
    assert all(neighbours == sorted(neighbours) for _, neighbours, _ in result)


def test_list_replication_is_bounded_with_many_shuffle_partitions(spark, monkeypatch):
    original_search = all_users.nearest_nominees
    replica_count = spark.sparkContext.accumulator(0)

    def search_spy(target_users, candidates, *args):
        replica_count.add(len(candidates))
        return original_search(target_users, candidates, *args)

    monkeypatch.setattr(all_users, "nearest_nominees", search_spy)
    monkeypatch.setattr(all_users, "task_count", lambda _: 200)
    user_ratings = {f"user{i}": {1: 7, 2: 8} for i in range(56)}
    assert_suggestions_near_optimal(
        user_ratings, rows(suggest_for_all_users(make_ratings_df(spark, user_ratings)))
    )
    assert 0 < replica_count.value <= 20 * len(user_ratings)
