"""Import XML list exports into the warehouse. Malformed exports are logged and skipped."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kindred.operators.cleaning import deduplicate_by_max_score
from kindred.operators.exports import (
    completed_entries,
    get_latest_exports,
    replace_lists,
)
from kindred.runtime import checkpoint
from kindred.sources.warehouse import Warehouse
from kindred.sources.xml_exports import parse_exports, read_exports

LOG = logging.getLogger(__name__)


def import_profiles(
    warehouse: Warehouse, path: str, table: str | None = None
) -> DataFrame:
    """Overwrite the profile table with the completed entries from each user's latest export."""
    entries_df = completed_entries(_read_latest_exports(warehouse.spark, path))
    return warehouse.profiles(table).replace(entries_df)


def sync_exports(warehouse: Warehouse, path: str) -> DataFrame:
    """Atomically replace the base table rows of every user who has an export.

    Returns the updated table, with the ``origin`` of each row: ``export`` or ``base``.
    """
    latest_df = _read_latest_exports(warehouse.spark, path)
    base_table = warehouse.base()
    updated_df = base_table.replace(
        replace_lists(deduplicate_by_max_score(base_table.read()), latest_df)
    )
    export_users_df = latest_df.selectExpr("user_name", "'export' AS origin")
    return updated_df.join(export_users_df, "user_name", "left").fillna(
        "base", "origin"
    )


def _read_latest_exports(spark: SparkSession, path: str) -> DataFrame:
    error_metrics = Observation()
    exports_df = parse_exports(read_exports(spark, path)).observe(
        error_metrics,
        expr("count_if(entries IS NULL) AS exports"),
        expr("min(if(entries IS NULL, user_name, NULL)) AS example"),
    )
    latest_df = checkpoint(get_latest_exports(exports_df))
    if error_metrics.get["exports"]:
        LOG.warning(
            "Skipped %(exports)d broken exports, such as one by %(example)r",
            error_metrics.get,
        )
    return latest_df
