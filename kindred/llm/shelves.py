"""Document sharding and suffix prefiltering shared by the substring deduplication operators.

The corpus is shuffled once into *shards* that fit in a task's memory, and every later stage reuses
that shuffle. Most suffixes do not start a duplicate span, and the prefilter rules them out without
shuffling them. A window's *anchor* is the minimum hash of its shorter n-grams (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose anchor occurs once
in the corpus is unique. The prefilter can produce false positives, but never false negatives.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kindred.llm.arrays import (
    Ragged,
    deduplicate_by_rank,
    isin_sorted,
    mix64,
    run_starts,
    sliding_min,
    ragged_indices,
)
from kindred.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleRoute,
    group_by_partition_id,
)
from kindred.llm.texts import select_id_and_text, to_utf8_bytes
from kindred.runtime import broadcast_if_within_limit, checkpoint

SHARD_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 64
CHUNK_SYMBOLS = 1 << 16
# Sentinel that makes null ids sort last.
NULL_ID = np.iinfo(np.int64).max
# An anchor with more runs than this is a hot key, so its runs must not be partitioned by it alone.
HOT_ANCHOR_THRESHOLD = 1024


class DocumentShards:
    """Documents partitioned into shards of about ``shelf_bytes``, with ``carried`` passthrough columns.

    Exact duplicates go to the same shard and are searched once. To avoid skew, a duplicate group
    larger than an eighth of a shard is salted by document id and spread across all shards.
    """

    def __init__(
        self, docs: DataFrame, carried: Sequence[Column | str], shelf_bytes: int
    ):
        passthrough_cols = [struct(*carried).alias("carried")] if carried else []
        hashed_df = select_id_and_text(docs, *passthrough_cols).withColumn(
            "text_hash", xxhash64("text")
        )
        row_bytes = (
            coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
        )
        group_sizes = checkpoint(
            hashed_df.groupBy("text_hash").agg(F.sum(row_bytes).alias("group_bytes"))
        )
        self.total_bytes = group_sizes.agg(F.sum("group_bytes")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(parallelism, -(-self.total_bytes // shelf_bytes))

        hot_keys = group_sizes.filter(col("group_bytes") > shelf_bytes // 8)
        hashed_df = hashed_df.join(
            broadcast_if_within_limit(hot_keys, hot_keys.count()), "text_hash", "left"
        )
        salt = when(col("group_bytes").isNotNull(), col("doc_id"))
        shard_id = pmod(xxhash64("text_hash", salt), lit(self.count)).cast("int")
        self._rows = hashed_df.withColumn("shelf", shard_id).drop(
            "text_hash", "group_bytes"
        )

    def apply(
        self, func: Callable, schema: StructType | str, *block_dfs: DataFrame
    ) -> DataFrame:
        """Call ``func(shard)`` per shard, or ``func(shard, blocks)`` if shuffle blocks are given."""
        grouped_docs = group_by_partition_id(self._rows, "shelf", self.count)
        if not block_dfs:
            return grouped_docs.applyInArrow(
                lambda rows: func(DocumentShard(rows)), schema
            )
        grouped_blocks = group_by_partition_id(
            reduce(DataFrame.unionByName, block_dfs), "address", self.count
        )
        return grouped_docs.cogroup(grouped_blocks).applyInArrow(
            lambda rows, blocks: func(DocumentShard(rows), blocks), schema
        )

    def result_schema(self, columns_ddl: str) -> StructType:
        """Return the schema of :meth:`DocumentShard.result` for the given columns."""
        passthrough_fields = [
            field for field in self._rows.schema if field.name == "carried"
        ]
        return StructType(
            [*StructType.fromDDL(f"doc_id long, {columns_ddl}"), *passthrough_fields]
        )


class DocumentShard:
    """A single shard within a task, holding its distinct texts in a deterministic order."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        self.number = rows["shelf"][0].as_py()
        texts = rows["text"].cast(pa.large_string()).fill_null("").combine_chunks()
        ids = rows["doc_id"].fill_null(NULL_ID).to_numpy()
        ranks = pc.rank(texts, tiebreaker="dense").to_numpy()
        first_indices, self.text_of_row = deduplicate_by_rank(ranks, ids)
        self.data = to_utf8_bytes(texts.take(first_indices))
        self.first_ids = ids[first_indices]
        self.is_later_copy = ids > self.first_ids[self.text_of_row]

    def result(self, first: dict, later: dict) -> pa.Table:
        """Expand per-text columns to one row per document.

        The first occurrence of a text takes its values from ``first``, and duplicates from ``later``.
        """
        combined = pa.concat_tables([pa.table(first), pa.table(later)])
        output = combined.take(
            self.text_of_row + self.is_later_copy * len(self.first_ids)
        )
        output = output.add_column(0, "doc_id", self._rows["doc_id"])
        if "carried" in self._rows.column_names:
            return output.append_column("carried", self._rows["carried"])
        return output


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``starts`` are offsets into the shard."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class DuplicateWindowFilter:
    """Finds candidate duplicates among windows of ``window`` symbols.

    ``hash_grams(symbols, gram)`` hashes the n-gram of length ``gram`` starting at each position.
    """

    shelves: int
    window: int
    gram: int
    hash_grams: Callable[[np.ndarray, int], np.ndarray]

    @property
    def reach(self) -> int:
        """The number of n-grams per window, which is also the maximum number of windows per run."""
        return self.window - self.gram + 1

    def shared_anchors(
        self, shards: DocumentShards, to_symbols: Callable[[Ragged], Ragged]
    ) -> DataFrame:
        """Return shuffle blocks listing each shard's anchors that occur more than once in the corpus."""
        count_route = ShuffleRoute(
            "counted", self.shelves, ("shelf", "anchor", "count")
        )

        def count_anchors(shard: DocumentShard) -> pa.Table:
            anchor_arrays = []
            for chunk, gram_hashes, min_hashes in self._winnowed(
                to_symbols(shard.data)
            ):
                anchor_arrays += [
                    self._stretches(chunk, min_hashes).anchors,
                    self._periodic(gram_hashes, min_hashes),
                ]
            anchors, counts = np.unique(
                np.concatenate(anchor_arrays), return_counts=True
            )
            return count_route.pack(
                shard.number,
                bucket=anchors >> 32,
                shelf=shard.number,
                anchor=anchors,
                count=counts,
            )

        def merge_counts(records: np.ndarray) -> pa.Table:
            records = records[np.argsort(records["anchor"])]
            starts = run_starts(records["anchor"])
            totals = np.add.reduceat(records["count"], starts)
            totals = np.repeat(totals, np.diff(starts, append=len(records)))
            return self._shared.pack(
                records["bucket"][0],
                bucket=records["shelf"][totals > 1],
                anchor=records["anchor"][totals > 1],
                crowded=totals[totals > 1] > HOT_ANCHOR_THRESHOLD,
            )

        return self._shared.deliver(
            count_route.answer(
                shards.apply(count_anchors, SHUFFLE_BLOCK_SCHEMA), merge_counts
            )
        )

    def passed(
        self, symbols: Ragged, blocks: pa.Table
    ) -> tuple[AnchorRuns, np.ndarray]:
        """Return a shard's runs with a shared anchor, and a mask of those whose anchor is hot."""
        shared = self._shared.unpack(blocks)
        anchors = np.sort(shared["anchor"])
        parts = []
        offset = 0
        for chunk, _, min_hashes in self._winnowed(symbols):
            runs = self._stretches(chunk, min_hashes)
            is_shared = isin_sorted(runs.anchors, anchors)
            parts.append(
                (
                    runs.starts[is_shared] + offset,
                    runs.windows[is_shared],
                    runs.anchors[is_shared],
                )
            )
            offset += len(chunk.values)
        candidate_runs = AnchorRuns(*map(np.concatenate, zip(*parts, strict=True)))
        hot_anchors = np.sort(shared["anchor"][shared["crowded"] > 0])
        return candidate_runs, isin_sorted(candidate_runs.anchors, hot_anchors)

    @property
    def _shared(self) -> ShuffleRoute:
        return ShuffleRoute("shared", self.shelves, ("anchor", "crowded"))

    def _winnowed(
        self, symbols: Ragged
    ) -> Iterator[tuple[Ragged, np.ndarray, np.ndarray]]:
        """Yield chunks of texts with each position's n-gram hash and its window's minimum hash."""
        for chunk in symbols.chunks(CHUNK_SYMBOLS):
            gram_hashes = self.hash_grams(chunk.values, self.gram)
            yield chunk, gram_hashes, sliding_min(gram_hashes, self.reach)

    def _stretches(self, symbols: Ragged, min_hashes: np.ndarray) -> AnchorRuns:
        start_limits = np.maximum(
            symbols.bounds[1:] - self.window + 1, symbols.bounds[:-1]
        )
        is_boundary = np.ones(len(min_hashes) + 1, bool)
        is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
        is_boundary[symbols.bounds] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        in_bounds = boundaries[:-1] < np.repeat(
            start_limits, np.diff(np.searchsorted(boundaries, symbols.bounds))
        )
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]
        run_indices, split_indices = ragged_indices(-((starts - stops) // self.reach))
        starts = starts[run_indices] + split_indices * self.reach
        window_counts = np.minimum(stops[run_indices] - starts, self.reach)
        return AnchorRuns(starts, window_counts, self._anchors(min_hashes[starts]))

    def _periodic(self, gram_hashes: np.ndarray, min_hashes: np.ndarray) -> np.ndarray:
        """Return anchors that recur closely enough for two windows in the same run to be equal."""
        minimizers = gram_hashes[
            gram_hashes == ~sliding_min(~min_hashes[::-1], self.reach)[::-1]
        ]
        return self._anchors(
            np.unique(minimizers[1:][minimizers[1:] == minimizers[:-1]])
        )

    def _anchors(self, gram_hashes: np.ndarray) -> np.ndarray:
        """Map n-gram hashes to compact anchor ids. The high 32 bits are the aggregation bucket."""
        return (mix64(gram_hashes) % np.uint64(self.shelves << 32)).astype(np.int64)


def covered_spans(
    starts: np.ndarray, window_size: int, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge windows at ascending ``starts`` into maximal spans that never cross a text boundary."""
    text_indices = np.searchsorted(bounds, starts, "right")
    first_indices = run_starts(
        text_indices, np.cumsum(np.diff(starts, prepend=0) > window_size)
    )
    return (
        starts[first_indices],
        np.maximum.reduceat(starts, first_indices) + window_size,
    )
