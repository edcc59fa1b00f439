"""Generate suggestions directly from two CSV files: a ratings dump and one user's list."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kindred.functions.similarity import LOG_OVERLAP, SimilarityMeasure
from kindred.operators.cleaning import clean_list, clean_ratings, dump_events
from kindred.operators.neighbours import NEIGHBOUR_COUNT
from kindred.operators.sql_views import create_views
from kindred.operators.user_based import SUGGESTION_COUNT, order_by_rating, rate_titles
from kindred.runtime import checkpoint_for_joins, run_concurrently
from kindred.schemas import DUMP_CELLS, LIST_CELLS
from kindred.sources.csv_files import (
    read_by_header,
    read_by_position,
    cast_numeric_cells,
)

PREVIEW_ROWS = 25


def suggest_from_csv(
    spark: SparkSession,
    scores_path: str,
    list_path: str,
    neighbour_count: int = NEIGHBOUR_COUNT,
    measure: SimilarityMeasure = LOG_OVERLAP,
) -> DataFrame:
    """Return the top 15 titles the user has not scored, reading CSV columns by position."""
    dump_df, list_df = _read_inputs(spark, read_by_position, scores_path, list_path)
    # Parsing dominates the cost, so checkpoint the rows for reuse by every recommender step.
    ratings, profile = checkpoint_for_joins(
        clean_ratings(dump_events(dump_df, "position")), clean_list(list_df, "position")
    )
    return preview(
        rate_titles(ratings, profile, measure, neighbour_count), SUGGESTION_COUNT
    )


def suggest_with_sql(
    spark: SparkSession,
    scores_path: str,
    list_path: str,
    neighbour_count: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Rate all candidate titles as :func:`suggest_from_csv` does, reading CSV columns by header.

    Each step is registered as a view in the session; see :mod:`kindred.operators.sql_views`.
    """
    dump_df, list_df = _read_inputs(spark, read_by_header, scores_path, list_path)
    return create_views(dump_df, list_df, neighbour_count)


def preview(suggestions: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top ``limit`` rows of ``(anime_id, rating)``, highest rating first."""
    return suggestions.orderBy(*order_by_rating(suggestions.columns[-1])).limit(limit)


def print_suggestions(suggestions: DataFrame) -> None:
    """Print the top suggestions, highest rating first, without truncating values."""
    preview(suggestions).show(PREVIEW_ROWS, truncate=False)


def _read_inputs(
    spark: SparkSession,
    reader: Callable[..., DataFrame],
    scores_path: str,
    list_path: str,
) -> list[DataFrame]:
    def read_source(source: tuple[str, dict[str, str]]) -> DataFrame:
        path, column_types = source
        return cast_numeric_cells(reader(spark, path, list(column_types)), column_types)

    if not scores_path or not list_path:
        raise ValueError("Both the scores path and the list path are required")
    return run_concurrently(
        spark, read_source, [(scores_path, DUMP_CELLS), (list_path, LIST_CELLS)]
    )
