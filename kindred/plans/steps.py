"""Queries that expose a job's intermediate results, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kindred.functions.days import day_key_to_date, date_to_day_key, utc_date
from kindred.functions.similarity import LOG_COSINE, MEASURES
from kindred.jobs.suggest import preview
from kindred.operators import cleaning, events, merging, neighbours, user_based
from kindred.operators.exports import completed_entries
from kindred.operators.ranking import rank_all
from kindred.operators.relational import filter_not_null, scalar, summarise
from kindred.operators.sql_views import create_views
from kindred.plans.inputs import Inputs
from kindred.runtime import checkpoint, ensure_min_parallelism
from kindred.schemas import (
    COMPLETED,
    DUMP_CELLS,
    EVENT_COLUMNS,
    LIST_CELLS,
    RATING_COLUMNS,
)
from kindred.sources.csv_files import cast_numeric_cells
from kindred.sources.dataset import TABLE_SCHEMAS
from kindred.sources.warehouse import Warehouse
from kindred.sources.xml_exports import parse_exports


def csv_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid dump lines into events, with their source file and line number."""
    validated = events.validate_records(Inputs(spark, data_dir).dump_records())
    return events.filter_valid_records(validated).select(
        "file_name", "line_no", *EVENT_COLUMNS
    )


def encode_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the dump's events as JSON payloads for publishing."""
    return events.to_messages(csv_to_events(spark, data_dir)).select("payload")


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and distinct message keys produced from the dump."""
    messages = events.to_messages(csv_to_events(spark, data_dir))
    return messages.selectExpr(
        "count(*) AS message_count", "count(DISTINCT message_key) AS key_count"
    )


def cast_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the dump's events through JSON, casting to the batch table's narrower types."""
    return events.decode(encode_event_json(spark, data_dir)).select(EVENT_COLUMNS)


def decode_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into events, dropping malformed messages."""
    decoded = events.decode(
        ensure_min_parallelism(Inputs(spark, data_dir).table("topic_messages"))
    )
    return decoded.filter("readable").select(
        "topic", "partition_no", "offset_no", *EVENT_COLUMNS
    )


def parse_or_null_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed line into an event, with all four fields null for malformed lines."""
    lines = ensure_min_parallelism(Inputs(spark, data_dir).table("landed_lines"))
    return events.decode(lines, "line").select(
        "day_key", "file_name", "line_no", *EVENT_COLUMNS
    )


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic and landing day key, and parse each key back to a date."""
    day_key_col = date_to_day_key(utc_date("arrived_at")).alias("day_key")
    messages = Inputs(spark, data_dir).table("topic_messages")
    daily_counts = summarise(messages, ["topic", day_key_col], message_count="count(*)")
    return daily_counts.withColumn("dt", day_key_to_date("day_key"))


def filter_completed_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed entries from all XML exports."""
    exports = (
        Inputs(spark, data_dir).table("profile_exports").select("export_id", "xml_text")
    )
    return completed_entries(parse_exports(exports))


def last_score_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile from each XML export, keeping the last completed score per title."""
    entries = filter_completed_label(spark, data_dir)
    return cleaning.get_latest_scores(entries, ["export_id", "anime_id"], "entry_pos")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the list dump columns the recommenders use, renamed to match the event schema."""
    return Inputs(spark, data_dir).dump_events()


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list dump entries with a non-null user, title, score and status."""
    return filter_not_null(project_rename(spark, data_dir), *EVENT_COLUMNS)


def conditional_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count list dump entries per status and flag the completed status."""
    status_counts = summarise(
        project_rename(spark, data_dir), ["status"], entry_count="count(*)"
    )
    return status_counts.selectExpr("*", f"status <=> {COMPLETED} AS is_completed")


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter loaded events to the completions used as merge input."""
    return cleaning.completed(Inputs(spark, data_dir).table("user_scores"))


def last_score_per_user_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed score per user and title across all loaded days."""
    return cleaning.clean_ratings(Inputs(spark, data_dir).table("user_scores"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ratings in the daily change sets."""
    changes = merging.build_change_set(Inputs(spark, data_dir).table("user_scores"))
    return changes.select(RATING_COLUMNS).distinct()


def join_update_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the update-only merge, returning the merged rows without writing them."""
    inputs = Inputs(spark, data_dir)
    return merging.update_scores(
        inputs.table("completed_list"), inputs.table("user_scores")
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the four warehouse tables, creating any that are missing."""
    return Inputs(spark, data_dir).warehouse().inventory()


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the base table through the catalog."""
    return Inputs(spark, data_dir).warehouse().base().read()


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the base table with a deduplicated copy, keeping the highest score per key."""
    base = Inputs(spark, data_dir).warehouse().base()
    return base.replace(cleaning.deduplicate_by_max_score(base.read()))


def append_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded events to a table partitioned by day."""
    loaded_events = Inputs(spark, data_dir).table("user_scores")
    table = Warehouse.scratch(spark).partitioned(
        "daily_events", TABLE_SCHEMAS["user_scores"], ["dt"]
    )
    table.write_partitions(loaded_events)
    return table.read().select(loaded_events.columns)


def join_co_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned ratings to the profile's scores on title."""
    inputs = Inputs(spark, data_dir)
    return neighbours.join_co_ratings(inputs.ratings(), inputs.profile())


def join_left_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored base rows that match a stored profile row, including duplicates and nulls."""
    inputs = Inputs(spark, data_dir)
    return neighbours.join_co_ratings(
        inputs.table("completed_list"), inputs.table("my_completed_list")
    )


def co_rating_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user sums over co-rated titles used to calculate similarity."""
    return neighbours.compute_overlap_sums(
        join_co_rated(spark, data_dir), number="bigint"
    )


def log_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's similarity under all three measures, one column per measure."""
    users = co_rating_sums(spark, data_dir)
    for name, measure in MEASURES.items():
        similarities = neighbours.with_similarity(users, measure).drop("closeness")
        users = similarities.withColumnRenamed("similarity", name)
    return users.select("user_name", *MEASURES)


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose undefined log-cosine similarity defaults to a perfect match."""
    inputs = Inputs(spark, data_dir)
    base = inputs.table("completed_list")
    profile = inputs.table("my_completed_list")
    undefined = neighbours.compute_overlap_sums_with_duplicates(base, profile).filter(
        "coalesce(dot_sum, 0) <= 0"
    )
    return neighbours.with_similarity(undefined, LOG_COSINE).select(
        "user_name", "similarity"
    )


def join_neighbour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings by the profile's neighbours, with similarity and weight."""
    inputs = Inputs(spark, data_dir)
    nearest_neighbours = neighbours.find_neighbours(inputs.ratings(), inputs.profile())
    neighbour_ratings = neighbours.get_neighbour_ratings(
        inputs.ratings(), nearest_neighbours
    )
    return neighbour_ratings.select(*RATING_COLUMNS, "similarity", "weight")


def anti_join_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighbour ratings for titles that are not in the profile."""
    neighbour_ratings = join_neighbour_ratings(spark, data_dir)
    return user_based.filter_unseen(
        neighbour_ratings, Inputs(spark, data_dir).profile()
    )


def total_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main formula's denominator: the total weight of all neighbour ratings."""
    neighbour_ratings = join_neighbour_ratings(spark, data_dir)
    return summarise(
        neighbour_ratings, [], rating_count="count(*)", total_weight="sum(weight)"
    )


def total_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warehouse formula's denominator: the sum of neighbour similarities."""
    inputs = Inputs(spark, data_dir)
    base = inputs.table("completed_list")
    profile = inputs.table("my_completed_list")
    nearest_neighbours = neighbours.find_neighbours(base, profile, LOG_COSINE)
    return summarise(
        nearest_neighbours,
        [],
        neighbour_count="count(*)",
        total_similarity="sum(similarity)",
    )


def join_scalar_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's weight and the total weight used to normalise it."""
    title_weights = user_based.sum_title_weights(
        join_neighbour_ratings(spark, data_dir)
    )
    return title_weights.withColumn(
        "total_weight", scalar(title_weights, "sum(weight)")
    )


def item_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every unseen title with the main formula, using the cleaned warehouse tables."""
    inputs = Inputs(spark, data_dir)
    return user_based.rate_titles(inputs.ratings(), inputs.profile())


def sort_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unseen titles by rating, highest first."""
    rated_titles = checkpoint(item_rating(spark, data_dir))
    return rank_all(rated_titles, user_based.order_by_rating()).orderBy("rank")


def preview_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 suggestions that a job prints as a preview."""
    return preview(item_rating(spark, data_dir))


def top_n_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main job's top 15 titles from tables of raw dump and list lines."""
    inputs = Inputs(spark, data_dir)
    dump = cast_numeric_cells(inputs.dump_records(), DUMP_CELLS)
    ratings = cleaning.clean_ratings(
        cleaning.dump_events(dump, "struct(file_name, line_no)")
    )
    profile = cleaning.clean_list(
        cast_numeric_cells(inputs.list_records(), LIST_CELLS), "line_no"
    )
    return user_based.select_top_titles(
        user_based.rate_titles(checkpoint(ratings), profile)
    )


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the recommender's SQL views for each neighbour's total weight."""
    inputs = Inputs(spark, data_dir)
    dump = inputs.table("list_entries").withColumn("position", col("entry_no"))
    profile = cast_numeric_cells(inputs.list_records(), LIST_CELLS).withColumn(
        "position", col("line_no")
    )
    create_views(dump, profile)
    return spark.sql("""
        SELECT user_name, count(*) AS rating_count, sum(weight) AS weight
        FROM weights GROUP BY user_name
    """)
