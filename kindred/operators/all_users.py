"""Batch user-based recommendations for all users.

An all-pairs comparison is quadratic, so each title has a queue of candidate neighbours, split into
slices. Most of a slice is chosen by priority, which favours a high score and a long list (after the
champion lists of Manning, Raghavan and Schütze, 2008). The rest is sampled by hash, so that
users in a cluster of similar lists find each other. Exact similarities are computed against the
first slice of each of a user's titles, and the search depth doubles for as long as it yields nearer
neighbours. Queues are never truncated.

Users are hash-partitioned into groups, and each task handles one cell: a group paired with the
candidates of one slice. A title that everyone has rated therefore adds the same small load to every
task. A slice's candidates are computed once for all groups, and their lists are packed into a few
bytes per rating for the shuffle.
"""

from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, sort_array

from kindred.functions.list_products import (
    entry_dtype,
    top_weighted_titles,
    top_k_distinct_neighbours,
    nearest_nominees,
    pack_lists,
)
from kindred.functions.numbers import hash_bucket
from kindred.functions.scores import MAX_SCORE
from kindred.functions.similarity import LOG_OVERLAP
from kindred.operators.ranking import TIE_DECIMALS, rank_all
from kindred.operators.relational import matching, summarise
from kindred.operators.user_based import SUGGESTION_COUNT
from kindred.runtime import (
    force_shuffle_join,
    repartition_by_keys,
    task_count,
    materialise_to_parquet,
)

SLICE_BY_PROMISE = 56
SLICE_BY_LOT = 8
RATINGS_PER_GROUP = 1_000_000
NEIGHBOURS_PER_GROUP = 1_000_000
SMALL_GROUPS_PER_CORE = 3
MIN_GAIN = 0.02

# Positive scores signal similarity. A score above the scale is likely bad data, so it counts as 1.
LIKING = f"if(score > {MAX_SCORE}, 1, greatest(score, 0))"
NEAR = "struct<others: array<int>, closeness: array<double>>"


class _PackedLists(NamedTuple):
    """``rows`` are ``(other, user_name, packed)``, with ratings encoded as dtype ``layout``."""

    rows: DataFrame
    layout: np.dtype


def suggest_for_all_users(
    ratings: DataFrame,
    neighbour_count: int = 50,
    limit: int = SUGGESTION_COUNT,
    min_gain: float = MIN_GAIN,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return ``(user_name, neighbours, titles)`` with the best unrated titles first.

    A user's search converges when doubling its depth raises their neighbours' total similarity by
    no more than the fraction ``min_gain``. Given those neighbours, the titles are exact. ``users``
    restricts who gets suggestions, not who can be a neighbour.
    """
    lists = summarise(
        repartition_by_keys(ratings, "user_name"),
        ["user_name"],
        entries="collect_list(struct(anime_id, score))",
        liking=f"sum({LIKING})",
    )
    lists = materialise_to_parquet(
        rank_all(materialise_to_parquet(lists), ["user_name"]).withColumnRenamed(
            "rank", "user"
        )
    )
    target_users = lists if users is None else matching(lists, users, ["user_name"])
    packed_lists = _build_packed_lists(lists)
    user_neighbours = _search_neighbours(
        target_users,
        _build_candidate_queues(lists),
        packed_lists,
        neighbour_count,
        min_gain,
    )
    unmatched_users = user_neighbours.where("size(near.others) = 0").selectExpr(
        "user_name", "array()", "array()"
    )
    suggestions = _rank_titles(
        user_neighbours.where("size(near.others) > 0"), packed_lists, limit
    )
    return suggestions.withColumn("neighbours", sort_array("neighbours")).union(
        unmatched_users
    )


def _build_packed_lists(lists: DataFrame) -> _PackedLists:
    range_exprs = (
        f"array(min({column}), max({column}))" for column in ("anime_id", "score")
    )
    layout = entry_dtype(
        *lists.selectExpr("inline(entries)").selectExpr(*range_exprs).first()
    )

    @arrow_udf("binary")
    def pack(entries: pa.Array) -> pa.Array:
        return pack_lists(entries, layout)

    rows = lists.select("user", "user_name", pack("entries")).toDF(
        "other", "user_name", "packed"
    )
    return _PackedLists(materialise_to_parquet(rows), layout)


def _build_candidate_queues(lists: DataFrame) -> DataFrame:
    """Return ``(anime_id, slice, other)`` per positive rater, once by priority and once by hash."""
    raters = lists.selectExpr("user AS other", "liking", "inline(entries)").where(
        "score > 0"
    )
    priority = expr(f"{LIKING} * sqrt(liking)").desc()
    by_priority = rank_all(raters, [priority, "other"], ["anime_id"]).selectExpr(
        "anime_id", f"(rank - 1) DIV {SLICE_BY_PROMISE} AS slice", "other"
    )
    slice_counts = summarise(
        raters, ["anime_id"], slices=f"ceil(count(*) / {SLICE_BY_LOT})"
    )
    by_hash = raters.join(materialise_to_parquet(slice_counts), "anime_id").selectExpr(
        "anime_id", "pmod(xxhash64(anime_id, other), slices)", "other"
    )
    return materialise_to_parquet(by_priority.union(by_hash))


def _search_neighbours(
    target_users: DataFrame,
    queues: DataFrame,
    packed_lists: _PackedLists,
    count: int,
    min_gain: float,
) -> DataFrame:
    """Return ``(user, user_name, entries, near)`` per target user, nearest neighbours first."""

    @arrow_udf(NEAR)
    def select_nearest(neighbour_ids: pa.Array, closeness: pa.Array) -> pa.Array:
        return top_k_distinct_neighbours(neighbour_ids, closeness, count)

    def concat_neighbour_field(field: str) -> Column:
        return expr(f"concat(near.{field}, nvl(flatten(found.{field}), array()))")

    user_columns = ["user", "user_name", "entries"]
    merged = select_nearest(
        concat_neighbour_field("others"), concat_neighbour_field("closeness")
    ).alias("merged")
    has_improved = (
        f"{_total_similarity_sql('merged')} > before * {1 + min_gain}D AS gains"
    )
    active_users = target_users.selectExpr(
        *user_columns, f"CAST(struct(array(), array()) AS {NEAR}) AS near"
    )
    converged = [active_users.limit(0)]
    slices = range(1)
    while rating_count := active_users.selectExpr("sum(size(entries))").first()[0]:
        group_count = _group_count(
            target_users.sparkSession, rating_count / RATINGS_PER_GROUP, slices.stop
        )
        candidates = _nearest_in_slices(
            active_users, group_count, queues, slices, packed_lists, count
        )
        updated = materialise_to_parquet(
            active_users.join(force_shuffle_join(candidates), "user", "left")
            .select(
                *user_columns,
                expr(f"{_total_similarity_sql('near')} AS before"),
                merged,
            )
            .selectExpr(*user_columns, "merged AS near", has_improved)
        )
        converged.append(updated.where("NOT gains").drop("gains"))
        active_users = updated.where("gains").drop("gains")
        slices = range(slices.stop, 2 * slices.stop)
    return reduce(DataFrame.union, converged)


def _nearest_in_slices(
    target_users: DataFrame,
    group_count: int,
    queues: DataFrame,
    slices: range,
    packed_lists: _PackedLists,
    count: int,
) -> DataFrame:
    """Return ``(user, found)``: each slice's candidates for the user's nearest neighbours."""
    cell_count = group_count * len(slices)
    layout = packed_lists.layout
    rated_titles = target_users.selectExpr(
        "explode(entries.anime_id) AS anime_id"
    ).distinct()
    queued = queues.where(col("slice").between(slices[0], slices[-1]))
    candidates = summarise(
        rated_titles.join(force_shuffle_join(queued), "anime_id"),
        ["slice", "other"],
        nominated_for="collect_set(anime_id)",
    )
    first_cell = f"int(slice - {slices[0]}) * {group_count}"
    candidates = _join_packed_lists(candidates, packed_lists).selectExpr(
        f"explode(sequence({first_cell}, {first_cell} + {group_count - 1})) AS cell",
        "other",
        "nominated_for",
        "packed",
    )
    target_users = target_users.withColumn(
        "group", hash_bucket("user", group_count)
    ).selectExpr(
        f"explode(sequence(group, {cell_count - 1}, {group_count})) AS cell",
        "user",
        "entries",
        f"nvl(get(near.closeness, {count - 1}), 1) AS floor",
    )
    scored = _cogroup_by_cell(target_users, candidates, cell_count).applyInArrow(
        lambda ours, theirs: nearest_nominees(ours, theirs, count, layout),
        f"user int, found {NEAR}",
    )
    return summarise(scored, ["user"], found="collect_list(found)")


def _rank_titles(
    user_neighbours: DataFrame, packed_lists: _PackedLists, limit: int
) -> DataFrame:
    pair_count = user_neighbours.selectExpr("nvl(sum(size(near.others)), 0)").first()[0]
    layout = packed_lists.layout
    group_count = _group_count(
        user_neighbours.sparkSession, pair_count / NEIGHBOURS_PER_GROUP
    )
    grouped = user_neighbours.withColumn(
        "cell", hash_bucket("user", group_count)
    ).selectExpr(
        "cell",
        "user_name",
        "entries",
        "near.others",
        f"transform(near.closeness, closeness -> {LOG_OVERLAP.similarity}) AS similarities",
    )
    by_cell = grouped.select("cell", "others").repartitionById(group_count, "cell")
    neighbours = by_cell.selectExpr("cell", "explode(others) AS other").distinct()
    return _cogroup_by_cell(
        grouped, _join_packed_lists(neighbours, packed_lists), group_count
    ).applyInArrow(
        lambda ours, theirs: top_weighted_titles(
            ours, theirs, limit, TIE_DECIMALS, layout
        ),
        "user_name string, neighbours array<string>, titles array<bigint>",
    )


def _group_count(spark: SparkSession, min_groups: float, depth: int = 1) -> int:
    """Return the group count. Lists are replicated per group, so extras only fill idle cores."""
    target_tasks = min(
        task_count(spark), SMALL_GROUPS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return ceil(max(min_groups, target_tasks / depth))


def _join_packed_lists(neighbours: DataFrame, packed_lists: _PackedLists) -> DataFrame:
    return repartition_by_keys(neighbours, "other").join(
        force_shuffle_join(packed_lists.rows), "other"
    )


def _cogroup_by_cell(
    ours: DataFrame, theirs: DataFrame, cell_count: int
) -> PandasCogroupedOps:
    """Cogroup both DataFrames by ``cell``, with one partition per cell."""
    theirs = theirs.withColumnRenamed("cell", "their_cell").repartitionById(
        cell_count, "their_cell"
    )
    return (
        ours.repartitionById(cell_count, "cell")
        .groupBy("cell")
        .cogroup(theirs.groupBy("their_cell"))
    )


def _total_similarity_sql(column: str) -> str:
    return f"aggregate({column}.closeness, 0D, (sum, closeness) -> sum + {LOG_OVERLAP.similarity})"
