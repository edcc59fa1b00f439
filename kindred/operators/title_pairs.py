"""Pairwise title statistics, computed as a block product of the rating matrix with itself.

A self-join of ratings on the user would produce a row for every title pair in every list. Instead,
titles are partitioned into blocks. A *tile* receives the ratings of two blocks, shard by shard, and
accumulates their products in a fixed-size matrix, so it emits only aggregates. This also handles
skew: a very popular title is split across shards, and a very long list across blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.functions.numbers import PARTITION_AND_ROW
from kindred.functions.sparse import (
    GroupedArrays,
    deserialize_table,
    iter_run_slices,
    serialize_table,
)
from kindred.operators.relational import summarise
from kindred.operators.shards import Shard, Shards
from kindred.runtime import (
    broadcast_if_within_limit,
    checkpoint,
    limit_arrow_batch_size,
)

TITLES_PER_BLOCK = 2_048
MIN_BLOCKS = 3
MIN_RATINGS_PER_SALT = 20_000_000
PRODUCTS_PER_STEP = 250_000
PAIRS_PER_BATCH = 65_536

PAIR_SUMS_SCHEMA = (
    "place bigint, other_place bigint, common_users bigint, dot_sum double"
)


def compute_title_pairs(
    shards: Shards, min_common_users: int, num_salts: int | None = None
) -> DataFrame:
    """One row for each unordered pair ``(anime_id, other_id)`` with at least ``min_common_users``.

    Beside ``common_users`` and the ``dot_sum`` of their scores it has each title's own number of
    ``raters`` and sum of ``squares``; those of ``other_id`` start with ``other_``.
    ``lanes`` is the number of tasks that share a tile; by default it grows with data and cluster.
    """
    titles = _with_title_index(
        shards.titles().drop("total").filter(f"raters >= {min_common_users}")
    )
    index_size, num_ratings = titles.selectExpr(
        "nvl(max(place), 0) + 1", "nvl(sum(raters), 0)"
    ).first()
    num_blocks = max(MIN_BLOCKS, ceil(index_size / TITLES_PER_BLOCK))
    num_tiles = num_blocks * (num_blocks + 1) // 2
    num_salts = num_salts or max(
        1, min(ceil(shards.partitions / num_tiles), num_ratings // MIN_RATINGS_PER_SALT)
    )
    # A task can apply the threshold only if it sees all users, i.e. when tiles are not salted.
    layout = _Grid(
        num_blocks,
        ceil(index_size / num_blocks),
        min_common_users if num_salts == 1 else 1,
    )

    limit_arrow_batch_size(titles.sparkSession)
    schema = "tile int, low bigint, high bigint, lows binary, highs binary"
    tile_inputs = shards.apply(
        titles.select("anime_id", "place"), layout.cut, schema, index_size
    )
    salted_key = expr(f"tile + {num_tiles} * (spark_partition_id() % {num_salts})")
    partitioned = tile_inputs.withColumn("task", salted_key).repartitionById(
        num_tiles * num_salts, "task"
    )
    sums = partitioned.mapInArrow(layout.multiply, PAIR_SUMS_SCHEMA)
    if num_salts > 1:
        sums = summarise(
            sums,
            ["place", "other_place"],
            common_users="sum(common_users)",
            dot_sum="sum(dot_sum)",
        ).filter(f"common_users >= {min_common_users}")

    titles = broadcast_if_within_limit(titles, index_size)
    other_titles = titles.toDF(
        "other_id", "other_raters", "other_squares", "other_place"
    )
    return (
        sums.join(other_titles, "other_place")
        .join(titles, "place")
        .drop("place", "other_place")
    )


def _with_title_index(titles: DataFrame) -> DataFrame:
    """Add ``place``, a nearly contiguous zero-based index assigned round-robin across partitions."""
    numbered = checkpoint(titles.selectExpr("*", *PARTITION_AND_ROW))
    num_partitions = numbered.rdd.getNumPartitions()
    return numbered.selectExpr(
        *titles.columns, f"row * {num_partitions} + part AS place"
    )


@dataclass(frozen=True)
class _Grid:
    """Partitioning of titles into blocks of size ``slots``, where ``place = slot * blocks + block``."""

    blocks: int
    slots: int
    min_common_users: int

    def cut(self, shard: Shard, titles: pa.Table) -> pa.Table:
        """Split the shard's ratings into blocks and return one row per tile with its two blocks."""
        title_indices = np.full(len(shard.title_ids), -1, np.int32)
        title_indices[shard.index_of(titles["anime_id"])] = titles["place"]
        slot, block = np.divmod(title_indices[shard.titles], self.blocks)
        users, slot = shard.owners.astype(np.int32), slot.astype(np.int16)
        ratings = pa.table({"owner": users, "slot": slot, "score": shard.scores})
        payloads = [
            serialize_table(ratings.filter((block == b) & (slot >= 0)))
            for b in range(self.blocks)
        ]
        low, high = np.array(
            list(combinations_with_replacement(range(self.blocks), 2))
        ).T
        # Chunked arrays let all tiles that use a block share one copy of its ratings.
        chunks = [pa.array([payload]) for payload in payloads]
        block_columns = {
            name: pa.chunked_array([chunks[b] for b in block_ids])
            for name, block_ids in (("lows", low), ("highs", high))
        }
        tile_ids = np.arange(len(low), dtype=np.int32)
        return pa.table({"tile": tile_ids, "low": low, "high": high} | block_columns)

    def multiply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield co-rating counts and dot products per pair. All batches must belong to one tile."""
        counts = np.zeros(self.slots**2, np.int64)
        dot_sums = np.zeros(self.slots**2)
        low = high = 0
        for batch in batches:
            low = batch["low"][0].as_py()
            high = batch["high"][0].as_py()
            for low_data, high_data in zip(batch["lows"], batch["highs"], strict=True):
                for cells, products in self._products(
                    deserialize_table(low_data), deserialize_table(high_data)
                ):
                    np.add.at(counts, cells, 1)
                    np.add.at(dot_sums, cells, products)

        pair_mask = counts.reshape(self.slots, self.slots) >= self.min_common_users
        # Diagonal tiles contain mirrored pairs and self-pairs, so keep only the strict upper triangle.
        pair_mask = (np.triu(pair_mask, 1) if low == high else pair_mask).ravel()
        for start in range(0, len(pair_mask), PAIRS_PER_BATCH):
            cells = start + np.flatnonzero(pair_mask[start : start + PAIRS_PER_BATCH])
            row, column = np.divmod(cells, self.slots)
            index_columns = {
                "place": row * self.blocks + low,
                "other_place": column * self.blocks + high,
            }
            yield pa.record_batch(
                index_columns
                | {"common_users": counts[cells], "dot_sum": dot_sums[cells]}
            )

    def _products(
        self, low_block: pa.Table, high_block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Sort by slot for CPU cache locality: each step then touches only a few matrix rows.
        users, rows, scores = map(np.asarray, low_block.sort_by("slot").columns)
        high_users, *high_ratings = map(np.asarray, high_block.columns)
        high_by_user = GroupedArrays(
            high_users, users.max(initial=0) + 1, *high_ratings
        )
        row_offsets = rows.astype(np.intp) * self.slots
        for step in iter_run_slices(
            high_by_user.sizes[users].cumsum() // PRODUCTS_PER_STEP
        ):
            sizes, columns, high_scores = high_by_user.gather(users[step])
            yield row_offsets[step].repeat(sizes) + columns, scores[step].repeat(
                sizes
            ) * high_scores
