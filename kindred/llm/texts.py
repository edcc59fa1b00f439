"""Utilities for processing texts as bytes, words and shingles.

Words are delimited by spaces and the control characters from tab to carriage return.
Null text is treated as empty. Within tasks, words and shingles are represented by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, coalesce, col, lit, split

from kindred.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    mix64,
    run_starts,
    ragged_indices,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Hash texts in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
LOWER_CASE = bytes(range(256)).lower()


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the columns that operators read, dropping the rest to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def words(text: Column) -> Column:
    """Split a text into an array of words."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE_CHARS}]"), "")


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text as a ragged array."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return Ragged(values, bounds - bounds[0])


def to_binary(data: Ragged) -> pa.Array:
    """Convert rows of bytes to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(data.bounds.astype(np.int32)),
        pa.py_buffer(data.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(data.bounds) - 1, buffers)


def translate_bytes(data: Ragged, table: bytes) -> Ragged:
    """Replace each byte with its entry in the translation ``table``."""
    return Ragged(
        np.frombuffer(data.values.tobytes().translate(table), np.uint8), data.bounds
    )


def is_character_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return values & 0xC0 != 0x80


def remove_spans(data: Ragged, starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Remove sorted, disjoint spans from the flat values. Spans must not cross row boundaries."""
    edges = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data.values)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    removed_before = lengths_to_offsets(stops - starts)[
        np.searchsorted(starts, data.bounds)
    ]
    return Ragged(data.values[keep_mask], data.bounds - removed_before)


def word_spans(data: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and stop offsets of each text's words in the flat byte array."""
    is_word_byte = (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[data.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, data.bounds)), stops


def uint64_windows(values: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return sliding 8-byte windows as uint64, with ``padding`` extra windows past the end."""
    padded = np.concatenate([values, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(values) + padding, "<u8", padded, strides=1)


def word_hashes(data: Ragged) -> Ragged:
    """Hash the words of each text."""
    parts = [_hash_words(chunk) for chunk in data.chunks(CHUNK_BYTES)]
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def gram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` symbols at each index. N-grams near the end are truncated."""
    hashes = symbols.copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += symbols[step:]
    return mix64(hashes)


def shingles(hashes: Ragged, width: int) -> Ragged:
    """Return each text's ``width``-word shingle hashes, in order. Shorter texts have none."""
    counts = np.maximum(hashes.lengths - width + 1, 0)
    text_indices, offsets = ragged_indices(counts)
    ngrams = gram_hashes(hashes.values, width)
    return Ragged(
        ngrams[hashes.bounds[text_indices] + offsets], lengths_to_offsets(counts)
    )


def distinct(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values in each row."""
    sorted_rows = Ragged(rows.values.copy(), rows.bounds)
    for index in np.flatnonzero(rows.lengths > 1):
        sorted_rows.row(index).sort()
    unique_indices = run_starts(
        sorted_rows.values, np.repeat(np.arange(len(rows.lengths)), rows.lengths)
    )
    return Ragged(
        sorted_rows.values[unique_indices], np.searchsorted(unique_indices, rows.bounds)
    )


def _hash_words(data: Ragged) -> Ragged:
    (starts, bounds), stops = word_spans(data)
    windows = uint64_windows(data.values)
    lengths = stops - starts

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.view(np.uint64)
        unused_bits = (8 - np.minimum(bytes_left, 8)) * 8
        return mix64(
            mix64(windows[positions] << unused_bits) + bytes_left * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    word_indices, block_indices = ragged_indices((lengths[long_words] - 1) // 8)
    word_indices = long_words[word_indices]
    offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return Ragged(hashes, bounds)
