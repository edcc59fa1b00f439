"""Tests that models beat simple baselines on held-out data and handle edge-case rows."""

from collections import defaultdict
from itertools import combinations, product
from random import Random
from statistics import fmean

import numpy as np
import pytest

from kindred.jobs.models import load_taste
from kindred.learning.taste import LeastSquaresSolver, TasteModel, fit_taste, tune_taste
from kindred.learning.title_vectors import title_vectors
from kindred.operators.shards import TITLE_SUMS_SCHEMA, Shards
from kindred.plans import learned
from kindred.plans.suggestions_sql import RECOMMEND_POPULAR
from tests.helpers import (
    make_df,
    make_ratings_df,
    read_ratings_by_user,
    rows,
    fetch_sql_rows,
)


def make_polarized_ratings(disliked_count):
    """Generate ratings for users who score either even or odd titles high and the others low."""
    rng, user_ratings = Random(0), {}
    for i in range(200):
        liked = rng.sample(range(i % 2, 30, 2), 8)
        disliked = rng.sample(range(1 - i % 2, 30, 2), disliked_count)
        user_ratings[f"user{i}"] = dict.fromkeys(liked, 9) | dict.fromkeys(disliked, 3)
    return user_ratings


def compute_error_ratio(predictions, data_dir):
    scores = [
        score
        for titles in read_ratings_by_user(data_dir).values()
        for score in titles.values()
    ]
    mean = fmean(score for score in scores if 1 <= score <= 10)
    actual, predicted = np.array([row[2:] for row in predictions]).T
    return np.linalg.norm(predicted - actual) / np.linalg.norm(mean - actual)


@pytest.mark.parametrize(
    ("query", "least_rows", "ratio"),
    [
        (learned.learned_score_prediction, 1_000, 0.95),
        (learned.learned_new_profile_scores, 200, 0.9),
    ],
)
def test_predicted_scores_beat_mean_baseline(
    spark, sample_dir, query, least_rows, ratio
):
    predictions = rows(query(spark, sample_dir))
    assert len({row[:2] for row in predictions}) == len(predictions) >= least_rows
    assert all(1 <= row[3] <= 10 for row in predictions)
    assert compute_error_ratio(predictions, sample_dir) <= ratio


def test_saved_model_folds_in_new_users_and_falls_back_to_mean(spark, tmp_path):
    fit_taste(
        make_ratings_df(spark, make_polarized_ratings(8) | {"odd": {1: 85, 2: 0}})
    ).save(f"{tmp_path}/model")
    model = TasteModel.load(spark, f"{tmp_path}/model")
    new_ratings = [(1, title, 3 if title % 2 else 9) for title in range(10)] + [
        (2, 999, 5)
    ]
    new_ratings_df = make_df(
        spark, new_ratings, "list bigint, anime_id bigint, score bigint"
    )
    user_factors = model.fold_in(new_ratings_df, "list")
    pairs_df = make_df(
        spark, [(1, 20), (1, 21), (2, 998)], "list bigint, anime_id bigint"
    )
    liked, disliked, unknown = (
        row[-1] for row in rows(model.predict(pairs_df, user_factors))
    )
    assert liked > 8 and disliked < 4
    assert unknown == pytest.approx(6)


def test_solver_matches_ridge_regression():
    rng = np.random.default_rng(0)
    solver = LeastSquaresSolver(2, 0.5)
    fixed_factors = rng.normal(size=(30, 3))
    centered_scores = rng.normal(size=30)
    features = np.column_stack([np.ones(30), fixed_factors[:, 1:]])
    normal_matrix = features.T @ features + 0.5 * np.eye(3)
    expected = np.linalg.solve(
        normal_matrix, features.T @ (centered_scores - fixed_factors[:, 0])
    )
    [solution] = solver.solve(
        solver.sums(np.zeros(30, int), fixed_factors, centered_scores)
    )
    np.testing.assert_allclose(solution, expected)


def test_tuning_selects_hyperparameters_with_lowest_holdout_rmse(spark):
    report_df, model = tune_taste(
        make_ratings_df(spark, make_polarized_ratings(8)), [2], [1e6, 1.0], iterations=3
    )
    errors = {
        row.regularisation: (row.rmse, row.is_best) for row in report_df.collect()
    }
    assert errors == {
        1.0: (pytest.approx(0, abs=1), True),
        1e6: (pytest.approx(3, abs=0.1), False),
    }
    assert model.solver == LeastSquaresSolver(2, 1.0)


def test_tuning_candidates_share_data_passes_and_stay_independent(spark, monkeypatch):
    ratings_df = make_ratings_df(spark, make_polarized_ratings(8))
    original_apply = Shards.apply
    pass_schemas = []
    standalone_result = tune_taste(ratings_df, [3], [2.0], iterations=2)[0].first()

    def apply_spy(shards, titles, work, schema):
        pass_schemas.append(schema)
        return original_apply(shards, titles, work, schema)

    monkeypatch.setattr(Shards, "apply", apply_spy)
    report_df, _ = tune_taste(ratings_df, [1, 3], [1.0, 2.0], iterations=2)
    assert pass_schemas.count(TITLE_SUMS_SCHEMA) == 2 + 2
    assert report_df.collect()[-1][:4] == pytest.approx(standalone_result[:4])


def test_title_vectors_are_more_similar_within_taste_group(spark):
    result = rows(
        title_vectors(
            Shards.of(make_ratings_df(spark, make_polarized_ratings(1))), dimensions=3
        )
    )
    vectors = {title: np.array(vector) for title, _, vector in result}
    np.testing.assert_allclose(
        np.linalg.norm(list(vectors.values()), axis=1), 1, rtol=1e-6
    )
    similarities = defaultdict(list)
    for title_a, title_b in combinations(vectors, 2):
        similarities[title_a % 2 == title_b % 2].append(
            vectors[title_a] @ vectors[title_b]
        )
    assert fmean(similarities[True]) > fmean(similarities[False]) + 0.5


def test_every_title_gets_a_vector(spark, odd_dir):
    result = rows(learned.learned_title_vectors(spark, odd_dir))
    assert [row[0] for row in result] == sorted(
        set().union(*read_ratings_by_user(odd_dir).values())
    )
    assert np.isfinite([row[2] for row in result]).all()


def test_personalized_recommendations_fill_top_k_and_beat_popularity_baseline(
    spark, data_dir
):
    user_ratings = read_ratings_by_user(data_dir)
    result = rows(learned.learned_recommendations(spark, data_dir))
    assert [row[:2] for row in result] == list(
        product(sorted(user_ratings), range(1, 16))
    )
    personalized = {
        (user, title) for user, _, title, _ in result if title not in user_ratings[user]
    }
    assert len(personalized) == len(result)

    ground_truth = set(
        fetch_sql_rows(
            data_dir, "SELECT user_name, anime_id FROM user_scores WHERE status = 2"
        )
    )
    assert {
        (user, title) for user, _, title, completed in result if completed
    } == personalized & ground_truth
    if len(user_ratings) >= 1_000:
        popular = set(
            fetch_sql_rows(
                data_dir, f"SELECT user_name, anime_id FROM ({RECOMMEND_POPULAR})"
            )
        )
        assert len(personalized & ground_truth) >= len(popular & ground_truth)
        assert len({title for _, title in personalized}) > len(
            {title for _, title in popular}
        )


def test_completion_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, data_dir
):
    result = learned.learned_completion_chance(spark, data_dir).toArrow().to_pandas()
    assert len(result) and result.chance.between(0, 1).all()
    if len(result) >= 5_000:
        positives = result.completed.sum()
        negatives = (~result.completed).sum()
        rank_sum = result.chance.rank()[result.completed].sum()
        assert (
            rank_sum - positives * (positives + 1) / 2
        ) / positives / negatives >= 0.6
        assert result.chance.mean() == pytest.approx(result.completed.mean(), abs=0.05)


def test_taste_clusters_have_lower_inertia_than_single_cluster(spark, data_dir):
    user_ratings = read_ratings_by_user(data_dir)
    result = rows(learned.learned_taste_clusters(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (user, len(user_ratings[user])) for user in user_ratings
    )
    assignments = {
        (frozenset(user_ratings[user]), cluster) for user, _, cluster in result
    }
    assert len(dict(assignments)) == len(assignments)

    def compute_inertia(users):
        vector_sum = defaultdict(float)
        for user in users:
            for title in user_ratings[user]:
                vector_sum[title] += len(user_ratings[user]) ** -0.5
        return len(users) - sum(value**2 for value in vector_sum.values()) / len(users)

    if len(user_ratings) >= 1_000:
        clusters = [
            [user for user, _, cluster in result if cluster == i] for i in range(12)
        ]
        assert all(clusters)
        assert sum(map(compute_inertia, clusters)) <= 0.95 * compute_inertia(
            user_ratings
        )


def test_best_tuned_model_can_be_loaded_by_name(spark, odd_dir, warehouse):
    with pytest.raises(ValueError, match="No model named 'taste'"):
        load_taste(warehouse)
    best = (
        learned.learned_model_tuning(spark, odd_dir, warehouse).where("is_best").first()
    )
    model = load_taste(warehouse, "taste")
    assert model.solver == LeastSquaresSolver(best.factors, best.regularisation)
    pair_df = make_df(spark, [("nobody", 1)], "user_name string, anime_id bigint")
    assert 1 <= model.predict(pair_df).first().predicted <= 10
