"""Skew-tolerant lag that avoids sorting all of a key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, last

from kindred.operators.relational import summarise
from kindred.runtime import force_shuffle_join


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, chunk_width: int
) -> DataFrame:
    """Add ``previous``: the last non-null ``value_col`` among preceding rows with the same key.

    ``order_col`` must be an integer column that is unique within a key. Each key's rows are split
    into chunks spanning ``chunk_width`` values of it, and the chunks are sorted independently. Only
    the last non-null value of each chunk is carried forward to later chunks.
    """
    chunk_keys = [*keys, "chunk"]
    chunked = df.selectExpr("*", f"{order_col} DIV {chunk_width} AS chunk")
    preceding_frame = (Window.unboundedPreceding, -1)
    chunk_window = (
        Window.partitionBy(*keys).orderBy("chunk").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(*chunk_keys).orderBy(order_col).rowsBetween(*preceding_frame)
    )

    last_value_expr = (
        f"max_by({value_col}, {order_col}) FILTER (WHERE {value_col} IS NOT NULL)"
    )
    carried_values = summarise(chunked, chunk_keys, closing=last_value_expr).select(
        *chunk_keys,
        last("closing", ignorenulls=True).over(chunk_window).alias("opening"),
    )
    previous = coalesce(last(value_col, ignorenulls=True).over(row_window), "opening")
    return chunked.join(force_shuffle_join(carried_values), chunk_keys).select(
        *df.columns, previous.alias("previous")
    )
