"""Relational helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def summarise(
    rows: DataFrame, keys: Sequence[str | Column], /, **agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute one column for each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def scalar(rows: DataFrame, agg_expr: str) -> Column:
    """Return a SQL aggregate over all ``rows`` as a scalar subquery."""
    return rows.selectExpr(agg_expr).scalar()


def matching(rows: DataFrame, other_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Semi-join ``rows`` to the distinct ``join_keys`` of ``other_df``."""
    return rows.join(other_df.select(join_keys).distinct(), join_keys, "left_semi")


def selective_join(rows: DataFrame, small_df: DataFrame, join_key: str) -> DataFrame:
    """Inner-join with a semi-join prefilter, for when only a small fraction of ``rows`` matches.

    The optimiser pushes a semi-join below an aggregation, but not an inner join. If ``rows`` still
    needs deduplication, only the matching rows are shuffled for it.
    """
    return rows.join(small_df, join_key, "left_semi").join(small_df, join_key)
