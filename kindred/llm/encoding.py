"""Encode full texts as token ids and character spans using any ``tokenizers`` file.

A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. For these tokenizers, texts
are split at guaranteed boundaries and each distinct fragment is tokenized once. This produces the
same ids as encoding the whole text, at a fraction of the cost.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from kindred.llm.arrays import Ragged, lengths_to_offsets
from kindred.llm.texts import is_character_start, to_binary, translate_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BLOCK_BYTES = 4 << 20
MAX_CACHED_FRAGMENTS = 1_000_000

CLAUSE_MARKS = b".,;:!?"
# Byte classes used to find safe split points.
OTHER, ALPHANUMERIC, MARK, CONTROL, BLANK, NEWLINE = range(6)
BYTE_CLASSES = bytes(
    (
        {0x20: BLANK, 0x0A: NEWLINE}.get(byte, CONTROL)
        if byte <= 0x20
        else MARK * (byte in CLAUSE_MARKS) + ALPHANUMERIC * bytes([byte]).isalnum()
    )
    for byte in range(256)
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file, defaulting to the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast({"definition": file.read_text("utf-8")})


class Encoder:
    """A generic tokenizer wrapper that always disables truncation and padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    @staticmethod
    def of(tokenizer: Broadcast) -> "Encoder":
        """Return this worker's encoder, cached on the broadcast value for reuse by later tasks."""
        state = tokenizer.value
        if "encoder" not in state:
            is_byte_level = _uses_byte_level_pretokenizer(
                json.loads(state["definition"])
            )
            state["encoder"] = (ByteLevelEncoder if is_byte_level else Encoder)(
                state["definition"]
            )
        return state["encoder"]

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        ids = [np.array(encoding.ids, np.uint32) for encoding in self._encodings(texts)]
        return Ragged(
            np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))
        )

    def spans(self, texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return token starts, token stops and text bounds as cumulative character offsets.

        Each token spans at least one character, even if it covers only some or none of its bytes.
        """
        char_bounds = lengths_to_offsets(is_character_start(texts.values))[texts.bounds]
        offsets = [
            np.array(enc.offsets, np.int64).reshape(-1, 2)
            for enc in self._encodings(texts)
        ]
        counts = np.array(list(map(len, offsets)))
        starts, stops = np.concatenate(offsets).T + np.repeat(char_bounds[:-1], counts)
        starts = np.minimum(starts, np.repeat(char_bounds[1:], counts) - 1)
        return (
            Ragged(starts, lengths_to_offsets(counts)),
            np.maximum(stops, starts + 1),
            char_bounds,
        )

    def _encodings(self, texts: Ragged) -> Iterator[Encoding]:
        for text in to_binary(texts).view(pa.string()):
            yield self._tokenizer.encode(text.as_py(), add_special_tokens=False)


class ByteLevelEncoder(Encoder):
    """A byte-level BPE encoder with a bounded, non-evicting cache of token ids per fragment."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: Ragged) -> Ragged:
        split_points = _find_safe_split_points(texts)
        fragments = to_binary(Ragged(texts.values, split_points)).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(split_points, texts.bounds)]
        return Ragged(ids.values.to_numpy(), bounds.astype(np.int64))

    def spans(self, texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        ids = self.encode(texts)
        offsets = lengths_to_offsets(self._token_bytes[ids.values])
        char_pos = lengths_to_offsets(is_character_start(texts.values))
        return (
            Ragged(char_pos[offsets[:-1] + 1] - 1, ids.bounds),
            char_pos[offsets[1:]],
            char_pos[texts.bounds],
        )

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(cache_misses)
        )

        texts = cache_misses.view(pa.string()).to_pylist()
        new_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        all_ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        if len(all_ids) <= MAX_CACHED_FRAGMENTS:
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, cache_misses]),
                all_ids,
            )
        return all_ids.take(cache_indices)


def _find_safe_split_points(texts: Ragged) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokenization.

    Splits fall where whitespace begins, after a single newline, and between a word and clause
    punctuation.
    """
    values = texts.values
    classes = translate_bytes(texts, BYTE_CLASSES).values
    # Every non-ASCII whitespace character has a UTF-8 lead byte of 0xC2 or 0xE1 to 0xE3.
    two_byte_lead = values == 0xC2
    three_byte_lead = (values >= 0xE1) & (values <= 0xE3)
    ends_visible_char = classes < CONTROL
    ends_visible_char[1:] &= ~two_byte_lead[:-1]
    ends_visible_char[2:] &= ~three_byte_lead[:-2]

    is_split = np.zeros(len(values) + 1, bool)
    is_split[1:-1] = ends_visible_char[:-1] & (classes[1:] >= BLANK)
    is_split[1:-1] |= (
        is_split[:-2] & (classes[:-1] == NEWLINE) & (classes[1:] == ALPHANUMERIC)
    )
    is_split[1:-1] |= (classes[:-1] == ALPHANUMERIC) & (classes[1:] == MARK)
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    split_chars = set(f" \n{CLAUSE_MARKS.decode()}")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or split_chars & set(token["content"])
            for token in definition["added_tokens"]
        )
    )
