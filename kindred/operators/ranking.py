"""Consecutive 1-based ranks, computed so that no task sorts an unbounded number of rows.

Every ``order`` must end with a column that breaks all ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from kindred.functions.numbers import PARTITION_AND_ROW, rounded_sort_key, hash_bucket
from kindred.operators.relational import summarise
from kindred.runtime import broadcast_if_small, checkpoint, shuffle_width

Order = Sequence[Column | str]

TIE_DECIMALS = 9

# Below this limit, Spark's window group limit prunes each group within each task before the shuffle.
BUILT_IN_GROUP_LIMIT = 1_000
SALTS_PER_MERGE = 256


def order_descending(
    value: str, tie_breaker: str, decimals: int = TIE_DECIMALS
) -> Order:
    """Build a descending, nulls-last order on ``value``, compared to ``decimals`` places."""
    return [rounded_sort_key(value, decimals).desc_nulls_last(), tie_breaker]


def top_n(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. The limit is applied before the window."""
    return with_rank(df.orderBy(*order).limit(limit), [], order)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank`` per group, or overall if ``keys`` is empty.

    For large limits, each group is salted by a hash of its tie-breaker column. A row outside the
    limit in its salt bucket is also outside it overall, so only each bucket's top rows are merged.
    """
    if not keys:
        return top_n(df, order, limit)
    salt_count = shuffle_width(df.sparkSession) if limit >= BUILT_IN_GROUP_LIMIT else 1
    while salt_count > 1:
        df = with_rank(df, [*keys, hash_bucket(order[-1], salt_count)], order)
        df = df.filter(f"rank <= {limit}")
        salt_count //= SALTS_PER_MERGE
    return with_rank(df, keys, order).filter(f"rank <= {limit}")


def rank_all(df: DataFrame, order: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``rank`` within ``keys`` using a distributed sort.

    Range partitions are sorted in parallel, and each one's row numbers are offset by the total size
    of the preceding partitions.
    """
    indexed = checkpoint(df.orderBy(*keys, *order).selectExpr("*", *PARTITION_AND_ROW))
    sizes = dict(indexed.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1
    )
    ranked = indexed.selectExpr(
        "*", f"array({', '.join(map(str, offsets))})[part] + row AS rank"
    )
    if keys:
        first_ranks = summarise(ranked, keys, first_rank="min(rank)")
        ranked = ranked.join(broadcast_if_small(first_ranks), list(keys))
        ranked = ranked.withColumn("rank", expr("rank - first_rank + 1"))
    return ranked.selectExpr(*df.columns, "int(rank) AS rank")


def with_rank(df: DataFrame, keys: Order, order: Order) -> DataFrame:
    """Add each row's ``rank`` within ``keys``. Use only when the groups are known to be small."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
