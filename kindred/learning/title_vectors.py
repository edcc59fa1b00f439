"""Low-dimensional embeddings in which titles completed by the same users are close together.

The spectral embedding is computed by subspace iteration (Halko, Martinsson and Tropp, 2011).
Random vectors are repeatedly averaged from titles to users and back, until only the dominant
components remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kindred.functions.sparse import matrix_to_lists, lists_to_matrix
from kindred.operators.shards import TITLE_SUMS_SCHEMA, Shard, Shards, sum_arrays
from kindred.runtime import cached, checkpoint


def title_vectors(
    shards: Shards, dimensions: int = 16, iterations: int = 5, damping: int = 10
) -> DataFrame:
    """Return unit-length title embeddings as ``(anime_id, raters, vector)``.

    ``damping`` prevents small, isolated groups of titles from dominating a component.
    """
    noise = ", ".join(
        f"xxhash64(anime_id, {index}) / pow(2, 63)" for index in range(dimensions)
    )
    titles = shards.titles().selectExpr("anime_id", f"array({noise}) AS vector")
    mean_sql = f"transform(slice(sums, 2, {dimensions}), x -> x / (sums[0] + {damping})) AS vector"
    with cached(shards.placed()):
        for _ in range(iterations):
            partial_sums = shards.apply(
                titles, _aggregate_rater_vectors, TITLE_SUMS_SCHEMA
            )
            sums = sum_arrays(partial_sums, ["anime_id"], dimensions + 1)
            titles = checkpoint(
                sums.selectExpr("anime_id", "bigint(sums[0]) AS raters", mean_sql)
            )
    axes = _scaled_principal_axes(titles, dimensions)

    @arrow_udf("array<float>")
    def project_and_normalise(vectors: pa.Array) -> pa.Array:
        projected = lists_to_matrix(vectors) @ axes
        return matrix_to_lists(
            (projected / np.linalg.norm(projected, axis=1, keepdims=True)).astype(
                np.float32
            )
        )

    return titles.withColumn("vector", project_and_normalise("vector"))


def _aggregate_rater_vectors(shard: Shard, titles: pa.Table) -> pa.Table:
    """Return each title's rater count followed by the sum of its raters' mean title vectors."""
    title_counts = np.bincount(shard.owners)
    sums = [np.bincount(shard.titles)]
    for values in shard.vectors_of(titles).T.copy():
        user_means = np.bincount(shard.owners, values[shard.titles]) / title_counts
        sums.append(np.bincount(shard.titles, user_means[shard.owners]))
    return pa.table(
        {"anime_id": shard.title_ids, "sums": matrix_to_lists(np.column_stack(sums))}
    )


def _scaled_principal_axes(titles: DataFrame, dimensions: int) -> np.ndarray:
    """Return the principal axes, scaled so the first, shared by all titles, does not dominate."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = lists_to_matrix(batch["vector"])
            products = (vectors.T * batch["raters"].to_numpy()) @ vectors
            yield pa.record_batch(
                {"axis": np.arange(dimensions), "sums": matrix_to_lists(products)}
            )

    partial_sums = titles.mapInArrow(
        compute_second_moments, "axis bigint, sums array<double>"
    )
    matrix = [
        sums
        for _, sums in sorted(sum_arrays(partial_sums, ["axis"], dimensions).collect())
    ]
    eigenvalues, axes = np.linalg.eigh(matrix or np.eye(dimensions))
    return axes / np.sqrt(
        np.maximum(eigenvalues, max(np.median(eigenvalues), eigenvalues[-1] * 1e-12))
    )
