"""Find pairs of users with similar title lists using banded MinHash LSH (Broder, 1997)."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kindred.functions.sparse import matrix_to_lists, encode
from kindred.operators.list_buckets import (
    BUCKET_MEMBERS_PER_SALT,
    SUMMARY_COLUMNS,
    deduplicate_lists,
    filter_shared_buckets,
    find_candidate_pairs,
    verify_candidate_pairs,
)
from kindred.runtime import checkpoint, repartition_by_keys


def find_similar_list_pairs(
    ratings: DataFrame,
    min_overlap: Fraction = Fraction(1, 2),
    min_titles: int = 10,
    band_count: int = 56,
    hashes_per_band: int = 4,
) -> DataFrame:
    """Find user pairs whose lists have a Jaccard similarity of at least ``min_overlap``.

    A few pairs may be missed, but the reported metrics are exact. A pair with similarity s is found
    with probability ``1 - (1 - s ** hashes_per_band) ** band_count``, regardless of the other rows.
    With the defaults that is 97% at s = 0.5, and identical lists are always found. More hashes per
    band produce fewer false-positive candidates but require more bands.
    """
    owners, lists = deduplicate_lists(
        ratings, "sort_array(collect_list(anime_id))", min_titles
    )
    bucketed = filter_shared_buckets(
        _assign_lsh_buckets(lists, band_count, hashes_per_band)
    )
    candidates = find_candidate_pairs(bucketed, bucketed, min_overlap).where(
        "list_id < other_id"
    )
    self_pairs = lists.where("owners > 1").selectExpr(
        "list_id", "list_id", "bigint(length)", "1D"
    )
    list_pairs = verify_candidate_pairs(candidates, lists, min_overlap).union(
        self_pairs
    )
    return _expand_to_user_pairs(list_pairs, owners, lists)


def _expand_to_user_pairs(
    list_pairs: DataFrame, owners: DataFrame, lists: DataFrame
) -> DataFrame:
    """Expand list pairs to user pairs, salting the join to avoid skew on lists with many owners."""
    salt_counts = lists.selectExpr(
        "digest", "list_id", f"ceil(owners / {BUCKET_MEMBERS_PER_SALT}) AS lanes"
    )
    users = owners.join(salt_counts, "digest")
    salted_right = users.selectExpr(
        "list_id AS other_id",
        "pmod(xxhash64(user_name), lanes) AS lane",
        "user_name AS other",
    )
    replicated_left = (
        list_pairs.join(
            salt_counts.selectExpr("list_id AS other_id", "lanes"), "other_id"
        )
        .join(users.select("list_id", "user_name"), "list_id")
        .selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
    )
    return (
        repartition_by_keys(replicated_left, "other_id", "lane")
        .join(salted_right, ["other_id", "lane"])
        .where("list_id != other_id OR user_name < other")
        .selectExpr(
            "least(user_name, other) AS user_a",
            "greatest(user_name, other) AS user_b",
            "shared_titles",
            "overlap",
        )
    )


def _assign_lsh_buckets(
    lists: DataFrame, band_count: int, hashes_per_band: int
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_band_keys(titles: pa.Array) -> pa.Array:
        ids, codes = encode(pa.chunked_array([titles.flatten()]))
        offsets = titles.offsets.to_numpy()[:-1] - titles.offsets[0].as_py()
        hashes = ids.to_numpy()
        keys = np.zeros((band_count, len(titles)), np.uint64)
        for band in np.arange(band_count).repeat(hashes_per_band):
            hashes = hash_array(hashes + 1)
            keys[band] = hash_array(
                keys[band] + np.minimum.reduceat(hashes[codes], offsets)
            )
        return matrix_to_lists(keys.view(np.int64).T)

    keyed = repartition_by_keys(lists, "list_id").select(
        *SUMMARY_COLUMNS, compute_band_keys("titles").alias("keys")
    )
    return checkpoint(keyed).selectExpr(*SUMMARY_COLUMNS, "explode(keys) AS bucket")
