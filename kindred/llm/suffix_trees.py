"""Word sequence deduplication, using a suffix tree partitioned to fit in memory.

The word-level suffix tree of the corpus is split into subtrees by variable-length prefix: a prefix
is extended one word at a time while too many suffixes start with it (Mansour et al., "ERA", 2011).

1. One pass counts prefixes and finds the hot ones.
2. The duplicate window filter in :mod:`kindred.llm.shelves` drops suffixes known to be unique.
3. The rest are deduplicated per shard and grouped by their shortest non-hot prefix.
4. Each group builds its subtrees to depth ``min_words``. An internal node at that depth is a
   repeat, and every leaf under it except the earliest is a duplicate.
5. Each shard merges consecutive matches into maximal repeats and removes them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from kindred.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_byte_strings,
    common_prefix_lengths,
    deduplicate_by_rank,
    isin_sorted,
    mix64,
    run_starts,
    build_struct_lists,
    ragged_indices,
    windows_at,
)
from kindred.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRoute
from kindred.llm.shelves import (
    NULL_ID,
    SHARD_BYTES,
    DocumentShard,
    DocumentShards,
    DuplicateWindowFilter,
    covered_spans,
)
from kindred.llm.texts import (
    gram_hashes,
    select_id_and_text,
    to_binary,
    to_utf8_bytes,
    remove_spans,
    word_hashes,
    word_spans,
)

REPEAT_SCHEMA = "struct<start: long, stop: long, source_id: long, source_start: long>"
RESULT_SCHEMA = (
    f"n_words long, n_removed long, repeats array<{REPEAT_SCHEMA}>, text string"
)
SYMBOL_DTYPE = np.dtype("<u2")
CHECKSUM_SYMBOLS = 4
GROUPS_PER_SHARD = 2
# A prefix is hot when its suffix count exceeds the average group size divided by this value.
PREFIXES_PER_GROUP = 8
# Caps the broadcast table at 32 MB. Omitting a hot prefix only makes its group larger.
MAX_HOT_PREFIXES = 4_000_000


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    carried: Sequence[Column | str] = (),
    shelf_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that also occur earlier in the corpus.

    Occurrences are ordered by document id, then by starting word offset. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, the ``repeats`` as word offsets with their source
    locations, the remaining ``text`` with its original whitespace and, if requested, a struct
    of the ``carried`` columns. Repeats may overlap.

    Matches are computed on the original input and never cross document boundaries. Null text is
    treated as empty and null ids sort last. Duplicate rows do not match each other and get
    identical results. Other columns are ignored. Each text is processed by a single task, which
    needs up to 100 times its size in memory.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    shards = DocumentShards(docs, carried, shelf_bytes)
    num_groups = GROUPS_PER_SHARD * shards.count
    hot_prefixes = find_hot_prefixes(docs, min_words, num_groups * PREFIXES_PER_GROUP)
    window_filter = DuplicateWindowFilter(
        shards.count, min_words, min_words - 2 * min_words // 5, gram_hashes
    )
    search = _SuffixTreeSearch(
        window_filter,
        num_groups,
        docs.sparkSession.sparkContext.broadcast(hot_prefixes),
    )

    anchors = window_filter.shared_anchors(shards, word_hashes)
    duplicates = search.outward.answer(
        shards.apply(search.send, SHUFFLE_BLOCK_SCHEMA, anchors), search.later_leaves
    )
    schema = shards.result_schema(RESULT_SCHEMA)
    return shards.apply(
        search.cut, schema, anchors, search.homeward.deliver(duplicates)
    )


def find_hot_prefixes(docs: DataFrame, depth: int, num_partitions: int) -> np.ndarray:
    """Return the sorted hashes of hot prefixes shorter than ``depth`` words.

    A prefix is hot if more than ``1 / num_partitions`` of all suffixes start with it. Each block of
    texts reports only its locally hot prefixes, which undercounts by less than that threshold. So
    every prefix at twice the threshold is found, with at most ``num_partitions`` per length.
    """

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in to_utf8_bytes(batch["text"]).chunks(SHARD_BYTES):
                yield from _find_local_hot_prefixes(
                    word_hashes(block), depth, num_partitions
                )

    counts = select_id_and_text(docs).mapInArrow(
        count_prefixes, "prefix long, suffixes long"
    )
    totals = counts.groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
    limit = min(1 + num_partitions * depth, MAX_HOT_PREFIXES)
    top_prefixes = totals.orderBy(desc("suffixes"), "prefix").limit(limit).toArrow()
    prefixes = top_prefixes["prefix"].to_numpy()
    suffix_counts = top_prefixes["suffixes"].to_numpy()
    # The empty prefix matches every suffix, so the largest count is the total.
    return np.sort(
        prefixes[suffix_counts > suffix_counts.max(initial=0) // num_partitions].view(
            np.uint64
        )
    )


def subtree_prefixes(paths: np.ndarray, hot_prefixes: np.ndarray) -> np.ndarray:
    """Return the hash of the shortest non-hot prefix of each row of word symbols."""
    prefixes = np.zeros(len(paths), np.uint64)
    active_rows = np.arange(len(paths))
    for symbols in paths.T:
        prefixes[active_rows] = _extend_prefix_hashes(
            prefixes[active_rows], symbols[active_rows]
        )
        active_rows = active_rows[isin_sorted(prefixes[active_rows], hot_prefixes)]
    return prefixes


class Subtrees:
    """Compact tries over rows of symbols, stored as sorted leaves and their branching depths."""

    def __init__(self, paths: np.ndarray):
        self.leaves = np.argsort(to_byte_strings(paths))
        self.branch_depths = common_prefix_lengths(paths[self.leaves])

    def deep_nodes(self, depth: int) -> Ragged:
        """Return the leaves under each topmost internal node at least ``depth`` symbols deep."""
        matches_previous = self.branch_depths >= depth
        has_match = matches_previous | np.roll(matches_previous, -1)
        node_starts = np.flatnonzero(~matches_previous[has_match])
        return Ragged(self.leaves[has_match], np.append(node_starts, has_match.sum()))


def _hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(SYMBOL_DTYPE)


def _extend_prefix_hashes(prefixes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(prefixes + symbols + GOLDEN_GAMMA)


def _find_local_hot_prefixes(
    words: Ragged, depth: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    text_indices, offsets = ragged_indices(np.maximum(words.lengths - depth + 1, 0))
    starts = words.bounds[text_indices] + offsets
    symbols = _hashes_to_symbols(words.values)
    prefixes = np.zeros(len(starts), np.uint64)
    threshold = len(starts) // num_partitions
    for length in range(depth):
        candidates, counts = np.unique(prefixes, return_counts=True)
        candidates = candidates[counts > threshold]
        counts = counts[counts > threshold]
        yield pa.record_batch({"prefix": candidates.view(np.int64), "suffixes": counts})
        is_hot = isin_sorted(prefixes, candidates)
        starts = starts[is_hot]
        prefixes = _extend_prefix_hashes(prefixes[is_hot], symbols[starts + length])


class _CandidateSuffixes:
    """A shard's suffixes that passed the filter. The earliest occurrence of each becomes a leaf.

    A path has one 16-bit symbol per word, followed by a 64-bit checksum of all its words to
    distinguish suffixes whose symbols collide.
    """

    def __init__(
        self,
        window_filter: DuplicateWindowFilter,
        shelf: DocumentShard,
        blocks: pa.Table,
    ):
        words = word_hashes(shelf.data)
        runs, _ = window_filter.passed(words, blocks)
        run_indices, offsets = ragged_indices(runs.windows)
        self.positions = runs.starts[run_indices] + offsets
        text_indices = np.searchsorted(words.bounds, self.positions, "right") - 1
        self.doc_ids, self.starts = (
            shelf.first_ids[text_indices],
            self.positions - words.bounds[text_indices],
        )
        paths = windows_at(
            _hashes_to_symbols(words.values),
            self.positions,
            window_filter.window + CHECKSUM_SYMBOLS,
        )
        checksums = gram_hashes(words.values, window_filter.window)[self.positions]
        paths[:, window_filter.window :] = checksums.view(SYMBOL_DTYPE).reshape(
            -1, CHECKSUM_SYMBOLS
        )
        self.leaves, self.leaf_of = deduplicate_by_rank(
            to_byte_strings(paths), self.doc_ids, self.starts
        )
        self.paths = paths[self.leaves]

    def later_ones(
        self, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of duplicate suffixes, with each one's source id and offset."""
        source_ids = self.doc_ids[self.leaves]
        source_starts = self.starts[self.leaves]
        source_ids[matches["ticket"]], source_starts[matches["ticket"]] = (
            matches["doc_id"],
            matches["start"],
        )
        source_ids = source_ids[self.leaf_of]
        source_starts = source_starts[self.leaf_of]
        is_duplicate = (source_ids != self.doc_ids) | (source_starts != self.starts)
        return (
            self.positions[is_duplicate],
            source_ids[is_duplicate],
            source_starts[is_duplicate],
        )


@dataclass(frozen=True)
class _SuffixTreeSearch:
    sieve: DuplicateWindowFilter
    groups: int
    crowded: Broadcast

    @property
    def outward(self) -> ShuffleRoute:
        fields = ("shelf", "ticket", "doc_id", "start")
        path_bytes = SYMBOL_DTYPE.itemsize * (self.sieve.window + CHECKSUM_SYMBOLS)
        return ShuffleRoute("leaf", self.groups, fields, path_bytes)

    @property
    def homeward(self) -> ShuffleRoute:
        return ShuffleRoute("source", self.sieve.shelves, ("ticket", "doc_id", "start"))

    def send(self, shelf: DocumentShard, blocks: pa.Table) -> pa.Table:
        """Partition a shard's leaves by prefix. ``ticket`` maps results back to leaves."""
        suffixes = _CandidateSuffixes(self.sieve, shelf, blocks)
        prefixes = subtree_prefixes(
            suffixes.paths[:, :-CHECKSUM_SYMBOLS], self.crowded.value
        )
        return self.outward.pack(
            shelf.number,
            bucket=prefixes % np.uint64(self.groups),
            shelf=shelf.number,
            ticket=np.arange(len(prefixes)),
            doc_id=suffixes.doc_ids[suffixes.leaves],
            start=suffixes.starts[suffixes.leaves],
            body=suffixes.paths.view(np.uint8),
        )

    def later_leaves(self, records: np.ndarray) -> pa.Table:
        """Map each duplicate leaf in a group to the earliest leaf under the same node."""
        paths = np.ascontiguousarray(records["body"]).view(SYMBOL_DTYPE)
        nodes = Subtrees(paths).deep_nodes(paths.shape[1])
        leaves, (node_indices, _) = nodes.values, ragged_indices(nodes.lengths)
        earliest, _ = deduplicate_by_rank(
            node_indices, records["doc_id"][leaves], records["start"][leaves]
        )
        sources = leaves[earliest][node_indices]
        leaves, sources = leaves[leaves != sources], sources[leaves != sources]
        return self.homeward.pack(
            records["bucket"][0],
            bucket=records["shelf"][leaves],
            ticket=records["ticket"][leaves],
            doc_id=records["doc_id"][sources],
            start=records["start"][sources],
        )

    def cut(self, shelf: DocumentShard, blocks: pa.Table) -> pa.Table:
        """Remove repeats from a shard's documents. Later duplicates of a text match in full."""
        window, (words, _) = self.sieve.window, word_spans(shelf.data)
        suffixes = _CandidateSuffixes(self.sieve, shelf, blocks)
        positions, source_ids, source_starts = suffixes.later_ones(
            self.homeward.unpack(blocks)
        )
        text_indices = np.searchsorted(words.bounds, positions, "right")
        first_indices = run_starts(
            text_indices,
            positions - np.arange(len(positions)),
            source_ids,
            source_starts - positions,
        )
        stops = np.maximum.reduceat(positions, first_indices) + window
        repeats = (
            positions[first_indices],
            stops,
            source_ids[first_indices],
            source_starts[first_indices],
        )
        removed_spans = covered_spans(positions, window, words.bounds)

        eligible_texts = np.flatnonzero(words.lengths >= window)
        full_spans = words.bounds[eligible_texts], words.bounds[eligible_texts + 1]
        full_repeats = (
            *full_spans,
            shelf.first_ids[eligible_texts],
            np.zeros_like(eligible_texts),
        )
        return shelf.result(
            first=_columns(shelf.data, words, repeats, removed_spans),
            later=_columns(shelf.data, words, full_repeats, full_spans),
        )


def _columns(data: Ragged, words: Ragged, repeats: tuple, removed_spans: tuple) -> dict:
    """Build the result columns. ``words`` holds byte offsets; spans use shard-wide word offsets."""
    starts, stops, source_ids, source_starts = repeats
    bounds = np.searchsorted(starts, words.bounds)
    text_offsets = np.repeat(words.bounds[:-1], np.diff(bounds))
    removed_starts, removed_stops = removed_spans
    text_ends = data.bounds[np.searchsorted(words.bounds, removed_starts, "right")]
    next_word_starts = np.append(words.values, len(data.values))[removed_stops]
    remaining = remove_spans(
        data, words.values[removed_starts], np.minimum(next_word_starts, text_ends)
    )
    return {
        "n_words": words.lengths,
        "n_removed": words.lengths
        - remove_spans(words, removed_starts, removed_stops).lengths,
        "repeats": build_struct_lists(
            bounds,
            start=starts - text_offsets,
            stop=stops - text_offsets,
            source_id=pa.array(source_ids, mask=source_ids == NULL_ID),
            source_start=source_starts,
        ),
        "text": to_binary(remaining).view(pa.string()),
    }
