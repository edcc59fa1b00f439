"""Compare lists within shared buckets (blocking) to avoid an all-pairs comparison.

The *overlap* of two lists is the Jaccard similarity of their titles: intersection over union. An
*entry* is a list's :data:`SUMMARY_COLUMNS` together with a ``bucket`` it belongs to.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from kindred.functions.numbers import min_ratio_sql
from kindred.operators.relational import summarise
from kindred.runtime import (
    broadcast_if_small,
    checkpoint,
    force_shuffle_join,
    repartition_by_keys,
)

# Buckets are salted so that each salt holds about this many members.
BUCKET_MEMBERS_PER_SALT = 256

# Bitmap fingerprint: each title flips one bit in these words (Sandes, Teodoro and Melo, 2020).
FINGERPRINT_COLUMNS = ["bits_0", "bits_1", "bits_2", "bits_3"]
SUMMARY_COLUMNS = ["list_id", "length", *FINGERPRINT_COLUMNS]


def deduplicate_lists(
    ratings: DataFrame, titles_sql: str, min_titles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` of each user's list, and the distinct lists keyed by ``list_id``.

    ``titles_sql`` is the SQL aggregate that collects a list's titles in order. Identical lists are
    compared as one, however many users share them.
    """
    word_index = f"pmod(xxhash64(anime_id), {len(FINGERPRINT_COLUMNS)})"
    fingerprint = {
        name: f"bit_xor(if({word_index} = {index}, shiftleft(1L, hash(anime_id)), 0))"
        for index, name in enumerate(FINGERPRINT_COLUMNS)
    }
    users = summarise(
        repartition_by_keys(ratings, "user_name"),
        ["user_name"],
        titles=titles_sql,
        **fingerprint,
    )
    digest = "unhex(sha2(string(titles), 256)) AS digest"
    users = checkpoint(
        users.filter(f"size(titles) >= {min_titles}").selectExpr("*", digest)
    )
    lists = summarise(
        users,
        ["digest", "titles", *FINGERPRINT_COLUMNS],
        owners="count(*)",
        first_owner="min(user_name)",
    ).selectExpr(
        "*", "size(titles) AS length", "monotonically_increasing_id() AS list_id"
    )
    return users.select("user_name", "digest"), checkpoint(lists)


def filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each bucket's ``members`` count and ``leader``."""
    buckets = summarise(entries, ["bucket"], members="count(*)", leader="min(list_id)")
    return checkpoint(
        entries.join(broadcast_if_small(buckets.filter("members > 1")), "bucket")
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Return ``(list_id, other_id)`` for same-bucket pairs that may reach ``min_overlap``.

    The length difference and the Hamming distance between fingerprints are both lower bounds on the
    number of differing titles. That prunes nearly all pairs inside the join. Salting spreads a
    large bucket across many tasks.
    """
    salt_count = f"ceil(members / {BUCKET_MEMBERS_PER_SALT})"
    salted = left.selectExpr(
        "bucket", f"pmod(xxhash64(list_id), {salt_count}) AS lane", *SUMMARY_COLUMNS
    )
    replicated = right.selectExpr(
        "bucket",
        f"explode(sequence(0, {salt_count} - 1)) AS lane",
        *(f"{column} AS other_{column}" for column in SUMMARY_COLUMNS),
    )
    hamming_distance = " + ".join(
        f"bit_count({column} ^ other_{column})" for column in FINGERPRINT_COLUMNS
    )
    min_distance = f"greatest(abs(length - other_length), {hamming_distance})"
    total_length = "length + other_length"
    may_overlap = min_ratio_sql(
        f"{total_length} - {min_distance}",
        min_overlap,
        f"{total_length} + {min_distance}",
    )
    pairs = repartition_by_keys(salted, "bucket", "lane").join(
        force_shuffle_join(replicated), ["bucket", "lane"]
    )
    return pairs.filter(may_overlap).selectExpr("list_id", "other_list_id AS other_id")


def verify_candidate_pairs(
    candidates: DataFrame, lists: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Return ``(list_id, other_id, shared_titles, overlap)`` for pairs meeting ``min_overlap``."""
    pair_columns = ["list_id", "other_id"]
    list_titles = lists.select("list_id", "titles")
    union_size = "size(titles) + size(other_titles) - shared_titles"
    return (
        candidates.select(pair_columns)
        .distinct()
        .join(force_shuffle_join(list_titles), "list_id")
        .join(
            force_shuffle_join(list_titles.toDF("other_id", "other_titles")), "other_id"
        )
        .selectExpr(
            "*", "bigint(size(array_intersect(titles, other_titles))) AS shared_titles"
        )
        .filter(min_ratio_sql("shared_titles", min_overlap, union_size))
        .selectExpr(
            *pair_columns, "shared_titles", f"shared_titles / ({union_size}) AS overlap"
        )
    )
