"""Cluster users with k-means over their sets of completed titles.

A user's vector has weight 1/sqrt(n) for each of their n titles. Clusters use random-partition
initialisation. Seeding from single users, as MLlib does, yields singletons on data this sparse.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame

from kindred.functions.sparse import matrix_to_lists
from kindred.operators.shards import TITLE_SUMS_SCHEMA, Shard, Shards, sum_arrays
from kindred.runtime import cached, checkpoint

# Maps a shard and its title rows to a cluster ID for each user in the shard.
Assignment = Callable[[Shard, pa.Table], np.ndarray]


def cluster_users_by_taste(
    shards: Shards, k: int = 12, iterations: int = 6
) -> DataFrame:
    """Return ``(user_name, title_count, cluster_id)``. Identical lists always share a cluster."""

    def assign_by_hash(shard: Shard, _: pa.Table) -> np.ndarray:
        buckets = hash_array(shard.title_ids.to_numpy()) % k
        return np.bincount(shard.owners, buckets[shard.titles]).astype(int) % k

    def label_users(shard: Shard, shard_titles: pa.Table) -> pa.Table:
        cluster_ids = assign(shard, shard_titles).astype(np.int32)
        columns = [shard.owner_ids, np.bincount(shard.owners), cluster_ids]
        return pa.table(columns, ["user_name", "title_count", "cluster_id"])

    titles, assign = shards.titles(), assign_by_hash
    with cached(shards.placed()):
        for _ in range(iterations):
            titles, assign = _update_centroids(shards, titles, assign, k)
    return shards.apply(
        titles, label_users, "user_name string, title_count bigint, cluster_id int"
    )


def _update_centroids(
    shards: Shards, titles: DataFrame, assign: Assignment, k: int
) -> tuple[DataFrame, Assignment]:
    """Return each title's total weight per cluster and a nearest-centroid assignment function."""

    def compute_title_sums(shard: Shard, shard_titles: pa.Table) -> pa.Table:
        flat_indices = shard.titles * k + assign(shard, shard_titles)[shard.owners]
        size = len(shard.title_ids) * k
        weights = _normalized_weights(shard)
        sums = [
            np.bincount(flat_indices, w, size).reshape(-1, k)
            for w in (weights, weights**2)
        ]
        return pa.table(
            {"anime_id": shard.title_ids, "sums": matrix_to_lists(np.hstack(sums))}
        )

    partial_sums = shards.apply(titles, compute_title_sums, TITLE_SUMS_SCHEMA)
    sums = checkpoint(sum_arrays(partial_sums, ["anime_id"], 2 * k))
    # Each user's squared weights sum to 1, so their total over all titles is the cluster size.
    totals = sums.selectExpr(
        *(f"nvl(sum(pow(sums[{cluster}], 2)), 0)" for cluster in range(k)),
        *(f"greatest(sum(sums[{k + cluster}]), 1)" for cluster in range(k)),
    )
    squared_norms, sizes = np.reshape(totals.first(), (2, k))

    def assign_nearest_centroid(shard: Shard, shard_titles: pa.Table) -> np.ndarray:
        weights = _normalized_weights(shard)
        centroids = (shard.vectors_of(shard_titles) / sizes).T.copy()
        dot_products = [
            np.bincount(shard.owners, centroid[shard.titles] * weights)
            for centroid in centroids
        ]
        return (
            (squared_norms / sizes**2 - 2 * np.column_stack(dot_products))
            .round(12)
            .argmin(axis=1)
        )

    return (
        sums.selectExpr("anime_id", f"slice(sums, 1, {k}) AS vector"),
        assign_nearest_centroid,
    )


def _normalized_weights(shard: Shard) -> np.ndarray:
    return (np.bincount(shard.owners) ** -0.5)[shard.owners]
