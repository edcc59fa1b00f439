"""Detect rings of accounts with near-duplicate lists, with no false negatives."""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from kindred.operators.components import connected_components
from kindred.operators.list_buckets import (
    BUCKET_MEMBERS_PER_SALT,
    SUMMARY_COLUMNS,
    deduplicate_lists,
    filter_shared_buckets,
    find_candidate_pairs,
    verify_candidate_pairs,
)
from kindred.operators.relational import summarise
from kindred.operators.title_stats import count_raters
from kindred.runtime import broadcast_if_small, checkpoint

# Oversized buckets are split until their members share this many titles.
MAX_BUCKET_TITLES = 4


def find_duplicate_list_rings(
    ratings: DataFrame,
    min_overlap: Fraction = Fraction(4, 5),
    min_titles: int = 10,
    crowd: int = 2 * BUCKET_MEMBERS_PER_SALT,
) -> DataFrame:
    """Return ``(user_name, ring_name, ring_size)`` for users linked by near-duplicate lists.

    A ring is a connected component, named after its first member in code-point order. Buckets with
    more than ``crowd`` lists skip the all-pairs comparison; this affects cost but not the result.
    """
    with_rater_counts = ratings.join(
        broadcast_if_small(count_raters(ratings)), "anime_id"
    )
    rarest_first = "sort_array(collect_list(struct(raters, anime_id))).anime_id"
    user_digests, lists = deduplicate_lists(with_rater_counts, rarest_first, min_titles)

    max_depth = min(MAX_BUCKET_TITLES, ceil(min_overlap * min_titles))
    edges = reduce(
        DataFrame.union, _find_spanning_edges(lists, min_overlap, max_depth, crowd)
    )
    components = connected_components(checkpoint(edges.select("list_id", "other_id")))
    labelled_lists = lists.join(
        components.toDF("list_id", "component"), "list_id", "left"
    )
    ring_lists = labelled_lists.filter(
        "component IS NOT NULL OR owners > 1"
    ).selectExpr(
        "digest", "owners", "first_owner", "coalesce(component, list_id) AS ring"
    )
    rings = summarise(
        ring_lists, ["ring"], ring_name="min(first_owner)", ring_size="sum(owners)"
    )
    rings_by_digest = ring_lists.join(rings.filter("ring_size > 1"), "ring")
    return user_digests.join(rings_by_digest, "digest").select(
        "user_name", "ring_name", "ring_size"
    )


def drop_duplicate_lists(ratings: DataFrame, rings: DataFrame) -> DataFrame:
    """Drop the ratings of all but the first member of each ring."""
    return ratings.join(
        rings.filter("user_name != ring_name"), "user_name", "left_anti"
    )


def _find_spanning_edges(
    lists: DataFrame, min_overlap: Fraction, max_depth: int, crowd: int
) -> Iterator[DataFrame]:
    """Yield enough edges between near-duplicate lists to preserve the connected components.

    Two near-duplicates differ in few titles, so their first n shared titles lie near the front of
    both lists (prefix filtering; Xiao et al., 2008). Buckets are keyed by those n titles, starting
    at n = 1. Small buckets are compared pairwise. Members of a large bucket are compared with one
    leader, which resolves the bucket if they all match; otherwise it is split by one more title.
    """
    # Near-duplicates have similar lengths, so they share at least one length bucket.
    length_buckets = (
        f"sequence(floor(log2(ceil(length * {min_overlap}))), floor(log2(length)))"
    )
    entries = lists.selectExpr(
        "*", f"explode({length_buckets}) AS bucket", "0 AS position"
    )
    for depth in range(1, max_depth + 1):
        entries = filter_shared_buckets(
            _extend_prefix_buckets(entries, min_overlap, depth)
        )
        small_buckets = entries.filter(f"members <= {crowd}")
        large_buckets = entries.filter(f"members > {crowd}")
        candidates = find_candidate_pairs(
            small_buckets, small_buckets, min_overlap
        ).filter("list_id < other_id")
        yield verify_candidate_pairs(candidates, lists, min_overlap)
        if large_buckets.isEmpty():
            return

        leader_pairs = large_buckets.withColumnRenamed("leader", "other_id")
        matched = checkpoint(verify_candidate_pairs(leader_pairs, lists, min_overlap))
        yield matched

        unmatched = checkpoint(
            leader_pairs.join(matched, ["list_id", "other_id"], "left_anti")
        )
        unmatched_counts = summarise(unmatched, ["bucket"], loose="count(*)")
        to_split = unmatched_counts.filter(f"loose > {crowd} AND {depth < max_depth}")
        remaining = unmatched.join(to_split, "bucket", "left_anti")
        yield verify_candidate_pairs(
            find_candidate_pairs(remaining, large_buckets, min_overlap),
            lists,
            min_overlap,
        )
        entries = large_buckets.join(to_split, "bucket", "left_semi").join(
            lists, SUMMARY_COLUMNS
        )


def _extend_prefix_buckets(
    entries: DataFrame, min_overlap: Fraction, depth: int
) -> DataFrame:
    """Explode each entry into one bucket per title that could be its ``depth``-th shared title."""
    prefix_length = f"int(length - ceil(length * {min_overlap})) + {depth}"
    return entries.selectExpr(
        "*", f"explode(sequence(position + 1, {prefix_length})) AS next"
    ).selectExpr(
        *SUMMARY_COLUMNS,
        "next AS position",
        "xxhash64(bucket, titles[next - 1]) AS bucket",
    )
