"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from kindred.operators.cleaning import completed
from kindred.operators.ranking import top_n
from kindred.operators.relational import filter_not_null, summarise
from kindred.runtime import broadcast_if_within_limit, checkpoint
from kindred.schemas import RATING_KEY

PERMILLES = (100, 250, 500, 750, 900, 990, 999)
QUANTILE_ACCURACY = 10_000
# Per-task sketches are combined into this many buckets before the final merge.
SKETCH_MERGE_BUCKETS = 1_024

# 2^15 registers give a standard error of 0.6 percent. Names are hashed first because the sketch
# ignores empty strings.
USER_SKETCH = "hll_sketch_agg(if(user_name IS NULL, NULL, xxhash64(user_name)), 15)"


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return ``(dt, users)`` with one HyperLogLog sketch of active users per day."""
    return summarise(events, ["dt"], users=USER_SKETCH)


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users from the daily sketches."""
    union_template = (
        "hll_union_agg(users) OVER (ORDER BY unix_date(dt) RANGE {} PRECEDING)"
    )
    return sketches.selectExpr(
        "dt",
        "hll_sketch_estimate(users) AS day_users",
        f"hll_sketch_estimate({union_template.format(6)}) AS week_users",
        f"hll_sketch_estimate({union_template.format('UNBOUNDED')}) AS total_users",
    )


def estimate_size_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of the number of completed titles per user and of users per title."""
    unpivoted = _get_distinct_completions(events).selectExpr(
        """stack(2, 'titles_per_user', user_name, NULL, 'users_per_title', NULL, anime_id)
           AS (measure, user_name, anime_id)"""
    )
    probabilities = ", ".join(f"{permille / 1000}D" for permille in PERMILLES)
    quantiles = summarise(
        summarise(unpivoted, unpivoted.columns, size="count(*)"),
        ["measure"],
        population="count(*)",
        estimate=f"percentile_approx(size, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    return (
        quantiles.withColumn("permille", lit(list(PERMILLES)))
        .selectExpr("measure", "population", "inline(arrays_zip(permille, estimate))")
        .select("measure", "permille", "population", "estimate")
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all users and titles with at least ``min_share`` of events, and none below half that.

    The frequent-items sketch keeps enough counters to bound its error below ``min_share / 10``, so
    a threshold halfway between the two bounds satisfies both. Only sketches are shuffled, not keys.
    """
    threshold = 0.75 * min_share
    max_items_tracked = int(50 / min_share)
    subjects = events.selectExpr(
        "stack(2, 'user', user_name, 'title', string(anime_id)) AS (kind, subject)",
        f"spark_partition_id() % {SKETCH_MERGE_BUCKETS} AS lane",
    )
    partial_sketches = summarise(
        filter_not_null(subjects, "subject"),
        ["kind", "lane"],
        total="count(*)",
        sketch=f"approx_top_k_accumulate(subject, {max_items_tracked})",
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / min_share)})"
    top_k_by_kind = summarise(
        partial_sketches, ["kind"], total="sum(total)", leaders=top_k_expr
    )
    return (
        top_k_by_kind.selectExpr(
            "kind", "total", "inline(leaders) AS (subject, estimated_rows)"
        )
        .filter(f"estimated_rows >= {threshold}D * total")
        .drop("total")
    )


def estimate_audience_overlap(events: DataFrame, title_count: int = 50) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of the most completed titles."""
    completions = _get_distinct_completions(events)
    audience_sizes = summarise(completions, ["anime_id"], size="count(*)")
    top_titles = top_n(audience_sizes, [desc("size"), "anime_id"], title_count)
    top_title_users = completions.join(
        broadcast_if_within_limit(top_titles, title_count), "anime_id"
    )
    sketches = checkpoint(
        summarise(top_title_users, top_titles.columns, users=USER_SKETCH)
    )

    other_sketches = sketches.toDF(
        "other_id", "other_size", "other_rank", "other_users"
    )
    pairs = (
        sketches.filter("rank > 1")
        .selectExpr("*", "explode(sequence(1, rank - 1)) AS other_rank")
        .join(broadcast_if_within_limit(other_sketches, title_count), "other_rank")
    )
    # Clamp the union estimate to the bounds implied by the exact audience sizes.
    estimate_expr = "hll_sketch_estimate(hll_union(users, other_users))"
    union_size_expr = f"least(greatest({estimate_expr}, other_size), size + other_size) AS either_users"
    return pairs.selectExpr("*", union_size_expr).selectExpr(
        "least(anime_id, other_id) AS anime_id",
        "greatest(anime_id, other_id) AS other_id",
        "size + other_size - either_users AS both_users",
        "either_users",
    )


def _get_distinct_completions(events: DataFrame) -> DataFrame:
    return filter_not_null(completed(events), *RATING_KEY).select(RATING_KEY).distinct()
