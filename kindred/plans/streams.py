"""Queries that run a stream over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from kindred.plans.inputs import Inputs
from kindred.settings import Settings
from kindred.sources.landing import read_all_landed
from kindred.sources.warehouse import Warehouse
from kindred.streaming import activity, intake, ratings
from kindred.streaming.landing import ROLL_COUNT, build_roll_report, start_landing


def stream_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return the archived messages."""
    warehouse = Warehouse.scratch(spark)
    intake.start_archive(
        Inputs(spark, data_dir).messages(), warehouse
    ).awaitTermination()
    return intake.read_archive(warehouse)


def stream_land_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land message payloads as raw text, partitioned by topic and arrival day."""
    return _land_and_read_topic(spark, data_dir).drop("file_name")


def stream_roll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed lines per day and check that no file exceeds the roll count."""
    return build_roll_report(_land_and_read_topic(spark, data_dir), ROLL_COUNT)


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic directly into a daily batch table, quarantining malformed messages."""
    warehouse = Warehouse.scratch(spark)
    messages = Inputs(spark, data_dir).messages_to_parse()
    intake.start_decoding(messages, warehouse).awaitTermination()
    decoded = intake.decoded_events(warehouse).read()
    return decoded.select(
        "topic", "partition_no", "offset_no", "dt", *intake.DECODED_COLUMNS
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate messages caused by producer retries."""
    warehouse = Warehouse.scratch(spark)
    messages = Inputs(spark, data_dir).messages_to_parse()
    intake.start_dropping_resends(messages, warehouse).awaitTermination()
    return intake.read_deduplicated_messages(warehouse)


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic events into the base table and return the updated table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    ratings.start_merging(inputs.messages_to_parse(), warehouse).awaitTermination()
    return warehouse.base().read()


def stream_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the profile's top 15 suggestions after each micro-batch."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    ratings.start_suggesting(inputs.messages_to_parse(), warehouse).awaitTermination()
    suggestions = ratings.top_suggestions(warehouse).read()
    # No micro-batch runs if the topic has no input files, so refresh explicitly in that case.
    return (
        suggestions
        if suggestions.inputFiles()
        else ratings.refresh_top_suggestions(warehouse)
    )


def stream_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each active user's similarity to the profile as their scores arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    ratings.start_similarities(
        inputs.stream("user_scores"), warehouse
    ).awaitTermination()
    return ratings.similarities(warehouse).read()


def stream_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of events that modify a user's existing score."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    ratings.start_score_changes(
        inputs.stream("user_scores"), warehouse
    ).awaitTermination()
    return ratings.score_changes(warehouse).read().drop("batch_id")


def stream_title_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's activity and mean score over a one-day sliding window."""
    warehouse = Warehouse.scratch(spark)
    messages = Inputs(spark, data_dir).messages_to_parse()
    activity.start_title_windows(messages, warehouse).awaitTermination()
    return activity.title_windows(warehouse).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's events into list-editing sessions."""
    warehouse = Warehouse.scratch(spark)
    messages = Inputs(spark, data_dir).messages_to_parse()
    activity.start_user_sessions(messages, warehouse).awaitTermination()
    return activity.user_sessions(warehouse).read()


def stream_time_to_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watch-start event to the completion that follows within two days."""
    warehouse = Warehouse.scratch(spark)
    messages = Inputs(spark, data_dir).messages_to_parse()
    activity.start_completion_times(messages, warehouse).awaitTermination()
    return activity.completion_times(warehouse).read()


def _land_and_read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = Settings.scratch(spark)
    start_landing(Inputs(spark, data_dir).messages(), settings).awaitTermination()
    return read_all_landed(spark, settings)
