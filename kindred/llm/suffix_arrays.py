"""Exact substring deduplication across documents, using longest-previous-factor arrays.

Among the suffixes of earlier documents, the one with the longest common prefix (LCP) with a given
suffix is its nearest predecessor or successor in suffix order (Crochemore and Ilie, 2008). That
prefix is the suffix's *longest previous factor*. Only factors of ``min_bytes`` or more matter, so
the suffix array can be built in independent buckets, provided that matching suffixes share one.

1. The duplicate window filter in :mod:`kindred.llm.shelves` drops suffixes known to be unique.
2. The rest are grouped into runs of consecutive suffixes, deduplicated per shard and partitioned
   by anchor. Runs with a hot anchor are split into single suffixes and partitioned by prefix.
3. Each bucket sorts its suffixes, compares their bytes, and returns those with a long factor.
4. Each shard removes the matched substrings from its texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kindred.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_byte_strings,
    common_prefix_lengths,
    deduplicate_by_rank,
    mix64,
    generate_seeds,
    build_struct_lists,
    ragged_indices,
    windows_at,
)
from kindred.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRoute
from kindred.llm.shelves import (
    SHARD_BYTES,
    DocumentShard,
    DocumentShards,
    DuplicateWindowFilter,
    covered_spans,
)
from kindred.llm.texts import (
    uint64_windows,
    is_character_start,
    to_binary,
    remove_spans,
)

RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
)
# A run's matched suffixes are stored in an int64 bitmask, so this must be less than 64.
MAX_RUN_SUFFIXES = 23
BUCKETS_PER_SHARD = 4


def remove_earlier_matches(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    carried: Sequence[Column | str] = (),
    shelf_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    UTF-8 byte offsets, the ``kept`` bytes and, if requested, a struct of the ``carried`` columns.
    With ``whole_characters``, spans shrink to character boundaries so that ``kept`` is valid UTF-8.

    Matches are computed on the original input and never cross document boundaries. Repeats within
    a document are kept. Null text is treated as empty and null ids sort last. Rows with the same id
    do not match each other, so duplicate rows get identical results. Other columns are ignored.
    Each text is processed by a single task, which needs about 100 times its size in memory.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16.")
    shards = DocumentShards(docs, carried, shelf_bytes)
    ngram_size = max(min_bytes // 2, min_bytes - MAX_RUN_SUFFIXES + 1)
    search = _SuffixArraySearch(
        DuplicateWindowFilter(shards.count, min_bytes, ngram_size, _hash_ngrams),
        whole_characters,
    )

    anchors = search.sieve.shared_anchors(shards, lambda data: data)
    matches = search.outward.answer(
        shards.apply(search.send, SHUFFLE_BLOCK_SCHEMA, anchors), search.match
    )
    schema = shards.result_schema(RESULT_SCHEMA)
    return shards.apply(search.cut, schema, anchors, search.homeward.deliver(matches))


def longest_previous_factors(
    doc_ranks: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each sorted suffix's maximum LCP with any suffix of a lower-ranked document.

    ``lcp`` holds each suffix's LCP with its predecessor. Lengths below ``min_length`` become 0.
    """
    previous_lcp = _lcp_with_previous_smaller(doc_ranks, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        doc_ranks[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(previous_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(
    doc_ranks: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix of a lower-ranked document.

    Uses a sparse table: level ``k`` holds the minimum rank and LCP of the last ``2**k`` rows.
    """
    levels = [(doc_ranks, lcp.astype(np.int32))]
    while (levels[-1][1] >= min_length).any():
        step = 1 << (len(levels) - 1)
        levels.append(
            tuple(np.minimum(column, np.roll(column, step)) for column in levels[-1])
        )

    factors = np.zeros(len(doc_ranks), np.int64)
    candidates = np.flatnonzero(lcp >= min_length)
    cursors = candidates - 1
    running_lcp = lcp[candidates]
    for level, (min_rank, min_lcp) in reversed(list(enumerate(levels))):
        can_skip = (min_rank[cursors] >= doc_ranks[candidates]) & (
            min_lcp[cursors] >= min_length
        )
        running_lcp = np.where(
            can_skip, np.minimum(running_lcp, min_lcp[cursors]), running_lcp
        )
        cursors = cursors - can_skip * (1 << level)
    factors[candidates] = np.where(
        doc_ranks[cursors] < doc_ranks[candidates], running_lcp, 0
    )
    return factors


def _hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    window_hashes = uint64_windows(values, ngram_size) * GOLDEN_GAMMA
    window_hashes ^= window_hashes >> np.uint64(32)
    hashes = np.zeros(len(values), np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), ngram_size - 8]:
        hashes += window_hashes[offset : offset + len(values)]
        hashes *= GOLDEN_GAMMA
    return hashes


class _DistinctRuns:
    """Deduplicated runs, each with the smallest document id it occurs in.

    A ``body`` holds a run's zero-padded bytes, with the suffix count in the last byte.
    """

    def __init__(self, bodies: np.ndarray, doc_ids: np.ndarray):
        self.firsts, self._numbers = deduplicate_by_rank(
            to_byte_strings(bodies), doc_ids
        )
        self.bodies, self.doc_ids = bodies[self.firsts], doc_ids[self.firsts]
        self.suffixes = self.bodies[:, -1].astype(np.int64)
        self._is_later = doc_ids > self.doc_ids[self._numbers]

    def suffix_bytes(self, run_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the bytes of the given runs starting at ``offsets``, padded to the body width."""
        width = self.bodies.shape[1]
        padded = np.pad(self.bodies[:, :-1], ((0, 0), (0, MAX_RUN_SUFFIXES)))
        return windows_at(
            padded.ravel(), run_indices * padded.shape[1] + offsets, width
        )

    def to_all(self, run_indices: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
        """Expand the match bitmasks of the distinct runs to all runs, including duplicates."""
        merged_masks = np.zeros(len(self.firsts), np.int64)
        np.bitwise_or.at(merged_masks, run_indices, match_masks)
        full_masks = (1 << self.suffixes) - 1
        return np.where(
            self._is_later, full_masks[self._numbers], merged_masks[self._numbers]
        )


class _ShardShuffleOutput:
    """A shard's shuffle records. Both passes over the shard build identical output."""

    def __init__(
        self,
        window_filter: DuplicateWindowFilter,
        shelf: DocumentShard,
        blocks: pa.Table,
    ):
        runs, is_hot = window_filter.passed(shelf.data, blocks)
        self._starts = runs.starts
        text_indices = np.searchsorted(shelf.data.bounds, runs.starts, "right") - 1
        bodies = windows_at(
            shelf.data.values, runs.starts, window_filter.window + window_filter.reach
        )
        bodies = self._trimmed(bodies, runs.windows, window_filter.window)
        self._whole = full_runs = _DistinctRuns(bodies, shelf.first_ids[text_indices])

        is_hot = is_hot[full_runs.firsts]
        self._sources, self._offsets = ragged_indices(
            np.where(is_hot, full_runs.suffixes, 1)
        )
        bodies = full_runs.suffix_bytes(self._sources, self._offsets)
        suffix_counts = np.where(is_hot, 1, full_runs.suffixes)[self._sources]
        bodies = self._trimmed(bodies, suffix_counts, window_filter.window)
        self.sent = _DistinctRuns(bodies, full_runs.doc_ids[self._sources])

        sources = self._sources[self.sent.firsts]
        self.keys = mix64(runs.anchors[full_runs.firsts[sources]].view(np.uint64))
        hot_bodies = self.sent.bodies[is_hot[sources]]
        self.keys[is_hot[sources]] = mix64(
            np.einsum("ij,j->i", hot_bodies, generate_seeds(hot_bodies.shape[1]))
        )

    def matched_starts(
        self, run_indices: np.ndarray, match_masks: np.ndarray
    ) -> np.ndarray:
        """Convert the match bitmasks of the shuffled runs to start offsets within the shard."""
        match_masks = self._whole.to_all(
            self._sources, self.sent.to_all(run_indices, match_masks) << self._offsets
        )
        flags = np.unpackbits(
            match_masks.astype("<i8").view(np.uint8), bitorder="little"
        )
        matched_runs, offsets = np.divmod(np.flatnonzero(flags), 64)
        return self._starts[matched_runs] + offsets

    @staticmethod
    def _trimmed(
        bodies: np.ndarray, suffix_counts: np.ndarray, window: int
    ) -> np.ndarray:
        bodies *= np.arange(bodies.shape[1]) < (suffix_counts + window - 1)[:, None]
        bodies[:, -1] = suffix_counts
        return bodies


@dataclass(frozen=True)
class _SuffixArraySearch:
    sieve: DuplicateWindowFilter
    whole_characters: bool

    @property
    def outward(self) -> ShuffleRoute:
        num_buckets = BUCKETS_PER_SHARD * self.sieve.shelves
        body_bytes = self.sieve.window + self.sieve.reach
        return ShuffleRoute(
            "stretch", num_buckets, ("shelf", "ticket", "doc_id"), body_bytes
        )

    @property
    def homeward(self) -> ShuffleRoute:
        return ShuffleRoute("match", self.sieve.shelves, ("ticket", "bits"))

    def send(self, shelf: DocumentShard, blocks: pa.Table) -> pa.Table:
        """Pack a shard's candidate runs for the shuffle. ``ticket`` maps results back to runs."""
        shuffle_output = _ShardShuffleOutput(self.sieve, shelf, blocks)
        return self.outward.pack(
            shelf.number,
            bucket=shuffle_output.keys % np.uint64(self.outward.buckets),
            shelf=shelf.number,
            ticket=np.arange(len(shuffle_output.keys)),
            doc_id=shuffle_output.sent.doc_ids,
            body=shuffle_output.sent.bodies,
        )

    def match(self, records: np.ndarray) -> pa.Table:
        """Find the suffixes in one bucket whose longest previous factor is at least one window."""
        distinct_runs = _DistinctRuns(records["body"], records["doc_id"])
        run_indices, offsets = ragged_indices(distinct_runs.suffixes)
        suffixes = distinct_runs.suffix_bytes(run_indices, offsets)
        suffix_array = np.argsort(to_byte_strings(suffixes))
        doc_ranks = np.unique(distinct_runs.doc_ids, return_inverse=True)[1].astype(
            np.int32
        )
        factors = longest_previous_factors(
            doc_ranks[run_indices[suffix_array]],
            common_prefix_lengths(suffixes[suffix_array]),
            self.sieve.window,
        )
        matched = suffix_array[factors >= self.sieve.window]
        match_masks = distinct_runs.to_all(run_indices[matched], 1 << offsets[matched])
        return self.homeward.pack(
            records["bucket"][0],
            bucket=records["shelf"][match_masks > 0],
            ticket=records["ticket"][match_masks > 0],
            bits=match_masks[match_masks > 0],
        )

    def cut(self, shelf: DocumentShard, blocks: pa.Table) -> pa.Table:
        """Remove matches from a shard's documents. Later duplicates of a text match in full."""
        data, window = shelf.data, self.sieve.window
        matches = self.homeward.unpack(blocks)
        shuffle_output = _ShardShuffleOutput(self.sieve, shelf, blocks)
        starts = shuffle_output.matched_starts(matches["ticket"], matches["bits"])
        meets_min_length = data.lengths >= window
        return shelf.result(
            first=self._columns(data, *covered_spans(starts, window, data.bounds)),
            later=self._columns(
                data,
                data.bounds[:-1][meets_min_length],
                data.bounds[1:][meets_min_length],
            ),
        )

    def _columns(self, data: Ragged, starts: np.ndarray, stops: np.ndarray) -> dict:
        if self.whole_characters:
            is_continuation = np.append(~is_character_start(data.values), False)
            while is_continuation[starts].any() or is_continuation[stops].any():
                starts = starts + is_continuation[starts]
                stops = stops - is_continuation[stops]
        bounds = np.searchsorted(starts, data.bounds)
        text_offsets = np.repeat(data.bounds[:-1], np.diff(bounds))
        return {
            "n_bytes": data.lengths,
            "spans": build_struct_lists(
                bounds, start=starts - text_offsets, stop=stops - text_offsets
            ),
            "kept": to_binary(remove_spans(data, starts, stops)),
        }
