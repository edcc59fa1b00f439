"""Queries that train models and evaluate them on held-out data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs import models
from kindred.learning import completion, holdout
from kindred.learning.clusters import cluster_users_by_taste
from kindred.learning.title_vectors import title_vectors
from kindred.operators.cleaning import completed
from kindred.operators.relational import summarise
from kindred.operators.shards import Shards
from kindred.plans.inputs import Inputs
from kindred.runtime import checkpoint
from kindred.schemas import RATING_KEY
from kindred.sources.warehouse import Warehouse

COMPLETION_TRAINING_ENDS = datetime(2023, 1, 1, tzinfo=UTC)


def learned_score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a taste model, then predict scores for titles that users completed later."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.stored_ratings()
    test_ratings = holdout.build_temporal_holdout(ratings, inputs.table("user_scores"))
    return models.train_taste(Warehouse.scratch(spark), ratings).predict(test_ratings)


def learned_new_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in the first 80% of each submitted list and predict scores for the held-out 20%."""
    inputs = Inputs(spark, data_dir)
    model = models.train_taste(Warehouse.scratch(spark), inputs.ratings())
    train_scores, test_scores = holdout.train_test_split_by_user(
        inputs.table("profile_scores")
    )
    return model.predict(test_scores, model.fold_in(train_scores, "profile_id"))


def learned_model_tuning(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the taste model's error per hyperparameter setting and store the best as "taste"."""
    ratings = Inputs(spark, data_dir).ratings()
    return models.train_best_taste(warehouse or Warehouse.scratch(spark), ratings)


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 15 personalised suggestions per user and flag those that were completed later."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.stored_ratings()
    shards = Shards.of(ratings)
    warehouse = Warehouse.scratch(spark)
    suggestions = models.train_affinity(warehouse, shards).suggest(ratings, shards)
    stored_suggestions = warehouse.store("user_suggestions", suggestions)
    completions = summarise(
        completed(inputs.table("user_scores")), RATING_KEY, events="count(*)"
    )
    return stored_suggestions.join(completions, RATING_KEY, "left").selectExpr(
        "user_name", "rank", "anime_id", "events IS NOT NULL AS later_completed"
    )


def learned_completion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict completion probability for entries from 2023 onward, training on earlier entries."""
    entries = checkpoint(
        completion.extract_completion_labels(
            Inputs(spark, data_dir).table("list_entries")
        )
    )
    is_train = entries.updated_at < int(COMPLETION_TRAINING_ENDS.timestamp())
    model = completion.fit_completion(entries.filter(is_train))
    return completion.predict_completion(
        model, entries.filter(~is_train).drop("updated_at")
    )


def learned_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of twelve taste clusters."""
    return cluster_users_by_taste(Inputs(spark, data_dir).shards())


def learned_title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store low-dimensional title embeddings in which related titles have a large dot product."""
    vectors = title_vectors(Inputs(spark, data_dir).shards())
    return Warehouse.scratch(spark).store("title_vectors", vectors)
