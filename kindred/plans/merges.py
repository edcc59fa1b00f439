"""Queries that merge daily batches and exports into the base table."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.daily import merge_days
from kindred.jobs.exports import sync_exports
from kindred.operators import merging
from kindred.plans.inputs import Inputs
from kindred.sources.warehouse import Warehouse


def window_last_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's change set: the latest completed score per user and title."""
    return merging.build_change_set(Inputs(spark, data_dir).table("user_scores"))


def merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the base table, updating only existing rows with scores from the daily batches."""
    return merge_days(Inputs(spark, data_dir).warehouse(), mode="update")


def upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the base table, upserting scores from the daily batches."""
    return merge_days(Inputs(spark, data_dir).warehouse(), mode="upsert")


def merge_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the base table, upserting scores and deleting entries that are no longer completed."""
    return merge_days(Inputs(spark, data_dir).warehouse(), mode="retract")


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys the update-only merge changes and the new ratings it drops, per day."""
    inputs = Inputs(spark, data_dir)
    return merging.audit_updates(
        inputs.table("completed_list"), inputs.table("user_scores")
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each rating with its validity period (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    history = merging.score_history(
        inputs.table("completed_list"), inputs.table("user_scores")
    )
    return Warehouse.scratch(spark).store("score_history", history)


def sync_exports_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the base table, replacing each exporting user's list with their export."""
    inputs = Inputs(spark, data_dir)
    return sync_exports(inputs.warehouse(), inputs.path("profile_exports"))
