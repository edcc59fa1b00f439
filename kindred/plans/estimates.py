"""Approximate queries that trade a small, documented error for much less computation."""

from pyspark.sql import DataFrame, SparkSession

from kindred.operators import sketches
from kindred.operators.similar_lists import find_similar_list_pairs
from kindred.plans.inputs import Inputs
from kindred.sources.warehouse import Warehouse


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day and use them to estimate daily, weekly and cumulative active users."""
    daily_sketches = sketches.build_daily_user_sketches(
        Inputs(spark, data_dir).table("user_scores")
    )
    return sketches.estimate_active_users(
        Warehouse.scratch(spark).store("daily_users", daily_sketches)
    )


def approx_list_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user list sizes and title audience sizes."""
    return sketches.estimate_size_quantiles(Inputs(spark, data_dir).dump_events())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users and titles (heavy hitters) in the dump."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).dump_events())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience intersection and union sizes for the 50 most completed titles."""
    return sketches.estimate_audience_overlap(Inputs(spark, data_dir).dump_events())


def approx_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users whose completed titles largely overlap."""
    return find_similar_list_pairs(Inputs(spark, data_dir).ratings())
