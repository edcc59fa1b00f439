"""Connected components using union-find within partitions and pointer jumping across them.

The two steps are the small-star and large-star operations of Kiveris et al. (2014), so the number
of iterations is logarithmic in the component size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from kindred.runtime import (
    broadcast_if_within_limit,
    materialise_to_parquet,
    materialise_for_join,
)

POINTER_SCHEMA = "id long, component long"


def find_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for ``(id, id)`` edges, labelling components by their smallest id.

    The smallest id has no row of its own. Pointers are partitioned by source id, so even a large
    component is distributed across all tasks. A small result gets a broadcast hint.
    """
    pointers = edges.toDF("id", "component").mapInArrow(
        _union_find_partition, POINTER_SCHEMA
    )
    while True:
        partitioned = pointers.distinct().repartition("id").sortWithinPartitions("id")
        pointers = materialise_to_parquet(
            partitioned.mapInArrow(_union_find_partition, POINTER_SCHEMA)
        )
        if _is_star_forest(pointers):
            return broadcast_if_within_limit(pointers, pointers.count())
        min_parents = (
            pointers.groupBy("id").agg(F.min("component")).toDF("component", "above")
        )
        with_grandparents = pointers.join(
            materialise_for_join(min_parents), "component", "left"
        )
        pointers = with_grandparents.select(
            "id", coalesce("above", "component").alias("component")
        )


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over ``range(num_nodes)`` and return the smallest node connected to each."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        ids, nodes = np.unique(edges, return_inverse=True)
        root_ids = ids[find_roots(len(ids), *nodes.reshape(2, -1))]
        pointers = np.stack([ids, root_ids])[:, ids != root_ids]
        # The last id may have more pointers in the next batch, so carry its pointer over.
        is_pending = pointers[0] == edges[0, -1]
        pending = pointers[:, is_pending]
        yield pa.record_batch(list(pointers[:, ~is_pending]), ["id", "component"])
    yield pa.record_batch(list(pending), ["id", "component"])


def _is_star_forest(pointers: DataFrame) -> bool:
    """Check that every node has either a single outgoing edge alone or only incoming edges."""
    endpoints = pointers.selectExpr("stack(2, id, 1, component, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("n")
    )
    return degrees.filter("outgoing > 0 AND n > 1").isEmpty()
