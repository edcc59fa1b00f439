"""Convert parsed XML exports to list entries and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.functions.numbers import parse_padded_bigint
from kindred.operators.cleaning import get_latest_scores
from kindred.operators.relational import filter_not_null, summarise
from kindred.schemas import COMPLETED_LABEL, RATING_KEY


def flatten_entries(exports: DataFrame) -> DataFrame:
    """Return one row per entry of any status, numbered by ``entry_pos`` in document order."""
    export_columns = [column for column in exports.columns if column != "entries"]
    return exports.selectExpr(
        *export_columns, "posexplode(entries) AS (entry_index, entry)"
    ).select(
        *export_columns,
        expr("entry_index + 1 AS entry_pos"),
        parse_padded_bigint("entry.series_animedb_id").alias("anime_id"),
        parse_padded_bigint("entry.my_score").alias("score"),
        expr("nullif(entry.my_status, '') AS status_label"),
    )


def completed_entries(exports: DataFrame) -> DataFrame:
    """Return the entries that have a title and a score and exactly match the completed label."""
    entries = filter_not_null(flatten_entries(exports), "anime_id", "score")
    return entries.filter(f"status_label = '{COMPLETED_LABEL}'").drop("status_label")


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Return ``(user_name, entries)`` from each user's latest well-formed export."""
    return summarise(
        filter_not_null(exports, "user_name", "entries"),
        ["user_name"],
        entries="max_by(entries, struct(exported_at, export_id))",
    )


def replace_lists(ratings: DataFrame, latest_exports: DataFrame) -> DataFrame:
    """Replace all ratings of each user in ``latest_exports`` with their export, even if empty."""
    exported_ratings = get_latest_scores(
        completed_entries(latest_exports), RATING_KEY, "entry_pos"
    )
    return ratings.join(latest_exports, "user_name", "left_anti").unionByName(
        exported_ratings
    )
