"""Shard the rating matrix by owner, for computations with large intermediate results.

Matrix products and model fits access each rating dozens of times. Doing that on arrays within a
task is far cheaper than generating a row per access. Spark still assigns owners to shards, routes
the required title data to each shard, and aggregates the per-shard results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kindred.functions.sparse import (
    lists_to_matrix,
    encode,
    deserialize_table,
    serialize_table,
)
from kindred.operators.relational import summarise
from kindred.runtime import broadcast_if_within_limit, checkpoint, task_count

# Processing a shard uses a few hundred bytes of Python worker memory per rating.
RATINGS_PER_SHARD = 320_000

TITLE_SUMS_SCHEMA = "anime_id bigint, sums array<double>"


class Shard(NamedTuple):
    """One shard's ratings, grouped by owner. ``owners`` and ``titles`` index the two ID arrays."""

    owner_ids: pa.Array
    owners: np.ndarray
    title_ids: pa.Array
    titles: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, ratings: pa.Table) -> Self:
        """Build a shard by dictionary-encoding the IDs in an ``(owner, anime_id, score)`` table."""
        scores = ratings["score"].to_numpy().astype(float)
        return cls(*encode(ratings["owner"]), *encode(ratings["anime_id"]), scores)

    def index_of(self, title_ids: pa.ChunkedArray) -> np.ndarray:
        """Return the shard-local index of each of ``title_ids``."""
        return pc.index_in(title_ids, self.title_ids).to_numpy()

    def vectors_of(self, titles: pa.Table) -> np.ndarray:
        """Return each title's ``vector`` in shard order, given one row per title in the shard."""
        return lists_to_matrix(titles["vector"])[
            np.argsort(self.index_of(titles["anime_id"]))
        ]


@dataclass(frozen=True)
class Shards:
    """Sharded ratings, materialised once.

    ``packed`` has one row per shard. ``contents`` has one row per shard and title, with the count
    (``raters``), sum (``total``) and sum of squares (``squares``) of its scores.
    """

    packed: DataFrame
    contents: DataFrame
    partitions: int

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        owner_col: str = "user_name",
        size: int = RATINGS_PER_SHARD,
    ) -> Self:
        """Split cleaned ratings into shards of about ``size`` rows.

        An owner's list is never split, but its length is bounded by the catalogue size.
        """
        partition_count = task_count(ratings.sparkSession)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, table in enumerate(_rebatch_by_owner(batches, size)):
                yield _pack_shard(
                    TaskContext.get().partitionId() + index * partition_count, table
                )

        owner_ratings = ratings.selectExpr(f"{owner_col} AS owner", "anime_id", "score")
        by_owner = owner_ratings.repartition(
            partition_count, "owner"
        ).sortWithinPartitions("owner")
        schema = """shard int, owners bigint, ratings binary, anime_id array<bigint>,
                    raters array<bigint>, total array<double>, squares array<double>"""
        packed = checkpoint(by_owner.mapInArrow(pack_partition, schema))
        contents = packed.selectExpr(
            "shard", "inline(arrays_zip(anime_id, raters, total, squares))"
        )
        return cls(
            packed.select("shard", "owners", "ratings"),
            checkpoint(contents),
            partition_count,
        )

    @cached_property
    def title_count(self) -> int:
        """The number of distinct titles."""
        return self.titles().count()

    @cached_property
    def owner_count(self) -> int:
        """The number of distinct owners."""
        return self.packed.selectExpr("nvl(sum(owners), 0)").first()[0]

    @cached_property
    def rating_count(self) -> int:
        """The number of ratings."""
        return self.contents.selectExpr("nvl(sum(raters), 0)").first()[0]

    def titles(self) -> DataFrame:
        """Return ``(anime_id, raters, total, squares)`` aggregated across all shards."""
        sum_exprs = {name: f"sum({name})" for name in ("raters", "total", "squares")}
        return summarise(self.contents, ["anime_id"], **sum_exprs)

    def placed(self) -> DataFrame:
        """Partition the shards for :meth:`apply`. Cache the result to avoid a shuffle per call."""
        return self.packed.repartitionById(self.partitions, "shard")

    def apply(
        self,
        titles: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
        max_rows: int | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard and the rows of ``titles`` that match it on ``anime_id``.

        ``titles`` must have at most ``max_rows`` rows; by default, at most one per title.
        """

        def process_shard(packed: pa.Table, shard_titles: pa.Table) -> pa.Table:
            return func(Shard.of(deserialize_table(packed["ratings"][0])), shard_titles)

        titles = broadcast_if_within_limit(
            titles, self.title_count if max_rows is None else max_rows
        )
        routed = self.contents.selectExpr("shard AS route", "anime_id").join(
            titles, "anime_id"
        )
        titles_by_shard = routed.repartitionById(self.partitions, "route").groupBy(
            "route"
        )
        return (
            self.placed()
            .groupBy("shard")
            .cogroup(titles_by_shard)
            .applyInArrow(process_shard, schema)
        )


def sum_arrays(
    partial_sums: DataFrame, keys: Sequence[str], array_length: int
) -> DataFrame:
    """Sum the ``sums`` arrays element-wise, grouped by ``keys``."""
    sum_exprs = ", ".join(f"sum(sums[{index}])" for index in range(array_length))
    return summarise(partial_sums, keys, sums=f"array({sum_exprs})")


def _rebatch_by_owner(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Regroup owner-sorted batches into tables of about ``size`` rows, never splitting an owner."""
    buffer, row_count = [], 0
    for batch in batches:
        row_count += len(batch)
        split_index = (
            batch["owner"].index(batch["owner"][-1]).as_py() if row_count >= size else 0
        )
        if split_index:
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer, row_count = [], len(batch) - split_index
        buffer.append(batch[split_index:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_shard(shard_id: int, table: pa.Table) -> pa.RecordBatch:
    ids = {
        name: table[name].combine_chunks().dictionary_encode()
        for name in ("owner", "anime_id")
    }
    ratings = pa.table(ids | {"score": table["score"].combine_chunks()})
    shard = Shard.of(ratings)
    row = {
        "owners": len(shard.owner_ids),
        "ratings": serialize_table(ratings),
        "anime_id": shard.title_ids.to_numpy(),
        "raters": np.bincount(shard.titles),
        "total": np.bincount(shard.titles, shard.scores),
        "squares": np.bincount(shard.titles, shard.scores**2),
    }
    columns = {name: [value] for name, value in row.items()}
    return pa.record_batch({"shard": pa.array([shard_id], pa.int32())} | columns)
