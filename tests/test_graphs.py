"""Tests for connected components and near-duplicate lists, checked against brute force."""

from itertools import combinations, pairwise
from math import ceil
from random import Random

import pytest

from kindred.operators import components
from kindred.operators.copied_lists import find_duplicate_list_rings
from kindred.operators.similar_lists import find_similar_list_pairs
from kindred.plans.estimates import approx_similar_lists
from tests.helpers import make_df, make_ratings_df, read_ratings_by_user, rows


def compute_pairwise_overlaps(user_ratings):
    eligible_lists = {
        user: set(titles)
        for user, titles in sorted(user_ratings.items())
        if len(titles) >= 10
    }
    for (user_a, titles_a), (user_b, titles_b) in combinations(
        eligible_lists.items(), 2
    ):
        shared_count = len(titles_a & titles_b)
        yield user_a, user_b, shared_count, shared_count / (
            len(titles_a) + len(titles_b) - shared_count
        )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset({a})) | component_by_node.get(
            b, frozenset({b})
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def test_connected_components_finds_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(200)),
        *((1_000, leaf) for leaf in range(1_001, 1_100)),
        (-1, -2),
    ]
    labels = rows(
        components.connected_components(make_df(spark, edges, "a bigint, b bigint"))
    )
    assert len(labels) == len(dict(labels))
    assert len({component for _, component in labels}) == 3
    assert find_connected_components(labels) == find_connected_components(edges)


@pytest.mark.parametrize("crowd", [4, 512])
def test_finds_all_duplicate_rings_regardless_of_bucket_size(spark, crowd):
    rng = Random(0)
    titles = {f"user{i}": rng.sample(range(21), rng.randint(9, 16)) for i in range(250)}
    titles |= {f"near copy {i}": [*range(100, 119), 200 + i] for i in range(60)}
    titles |= {f"copy {i}": range(300, 310) for i in range(60)}
    titles |= {
        "sixteen": range(400, 416),
        "twenty": range(400, 420),
        "thirteen": range(400, 413),
    }
    user_ratings = {user: dict.fromkeys(titles[user], 7) for user in titles}

    rings = find_connected_components(
        (a, b)
        for a, b, _, jaccard in compute_pairwise_overlaps(user_ratings)
        if jaccard >= 0.8
    )
    assert len(set(rings.values())) > 5
    expected = sorted((user, min(ring), len(ring)) for user, ring in rings.items())
    assert (
        rows(
            find_duplicate_list_rings(make_ratings_df(spark, user_ratings), crowd=crowd)
        )
        == expected
    )


def test_similar_lists_have_no_false_positives_and_high_recall(spark, data_dir):
    true_pairs = {
        pair
        for pair in compute_pairwise_overlaps(read_ratings_by_user(data_dir))
        if pair[-1] >= 0.5
    }
    actual_pairs = rows(approx_similar_lists(spark, data_dir))
    false_negatives = true_pairs.difference(actual_pairs)
    assert len(actual_pairs) + len(false_negatives) == len(true_pairs)
    assert len(false_negatives) <= ceil(len(true_pairs) / 10)
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def test_pairs_all_users_of_heavily_duplicated_list(spark):
    user_ratings = {f"copy{i}": dict.fromkeys(range(20), 7) for i in range(300)}
    user_ratings["longer"] = dict.fromkeys(range(21), 7)
    assert set(
        rows(find_similar_list_pairs(make_ratings_df(spark, user_ratings)))
    ) == set(compute_pairwise_overlaps(user_ratings))
