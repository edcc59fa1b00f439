"""Queries that evaluate and compare the recommenders."""

from pyspark.sql import DataFrame, SparkSession

from kindred.operators import evaluation
from kindred.operators.cleaning import completions
from kindred.operators.item_based import (
    similar_titles,
    suggest_popular,
    suggest_similar,
)
from kindred.operators.relational import matching
from kindred.operators.shards import Shards
from kindred.operators.title_stats import rank_by_popularity
from kindred.plans.inputs import Inputs
from kindred.runtime import checkpoint, kept_by


def neighbour_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 titles for neighbour counts from 10 to 10,000, for parameter tuning."""
    inputs = Inputs(spark, data_dir)
    return evaluation.sweep_neighbour_counts(inputs.ratings(), inputs.profile())


def compare_similarity_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate title's rank under the three similarity measures."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_measures(inputs.ratings(), inputs.profile())


def suggestions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how the profile's top 15 suggestions change as the daily batches are merged."""
    inputs = Inputs(spark, data_dir)
    base = inputs.table("completed_list")
    events = inputs.table("user_scores")
    return evaluation.suggestions_by_day(base, events, inputs.profile())


def evaluate_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each submitted profile's top-scored title and report its rank in the suggestions."""
    inputs = Inputs(spark, data_dir)
    return evaluation.leave_one_out(inputs.ratings(), inputs.profiles())


def backtest_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate item-based and popularity suggestions against the titles users completed later."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.stored_ratings()
    later_completions = completions(inputs.table("user_scores"))
    with kept_by(ratings, "user_name") as ratings_by_user:
        ground_truth = checkpoint(
            evaluation.new_completions(ratings_by_user, later_completions)
        )
        test_user_ratings = matching(ratings_by_user, ground_truth, ["user_name"])
        shards = Shards.of(ratings_by_user)
        suggestions_by_method = {
            "item_based": suggest_similar(shards, similar_titles(shards)),
            "popular": suggest_popular(
                test_user_ratings, rank_by_popularity(shards.titles())
            ),
        }
        return checkpoint(evaluation.backtest(suggestions_by_method, ground_truth))


def suggestion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how item-based suggestions are distributed between popular and long-tail titles."""
    shards = Inputs(spark, data_dir).shards()
    suggestions = suggest_similar(shards, similar_titles(shards))
    return evaluation.coverage(suggestions, rank_by_popularity(shards.titles()))
