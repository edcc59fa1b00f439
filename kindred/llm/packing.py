"""Pack documents into fixed-length training sequences with sum-of-squares bin packing.

Let ``N[g]`` be the number of open sequences with a gap of ``g`` tokens. Each chunk is placed so as
to minimize the sum of all ``N[g] ** 2`` (Csirik et al., 2006). This keeps gaps of every size
available, so that later chunks can find an exact fit.

The original algorithm also opens sequences early to create more gaps. That helps on an unbounded
stream, but a finite corpus leaves them unfilled, so here a sequence is opened only when no other
has room.

Chunks are hash-partitioned into shards, which are packed independently. The algorithm is online, so
a task streams its shard and keeps only the open sequences in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from kindred.llm.arrays import Ragged, lengths_to_offsets, ragged_indices
from kindred.llm.encoding import BLOCK_BYTES, Encoder, broadcast_tokenizer
from kindred.llm.texts import select_id_and_text, to_binary, to_utf8_bytes
from kindred.runtime import limit_arrow_batch_size

SEQUENCE_TOKENS = 2048
CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SHARD_DOCUMENTS = 10_000
SEQUENCE_NUMBER_BITS = 32
# Exceeds the cost of any placement in an open sequence.
NEW_SEQUENCE_PENALTY = 2.0**52


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split into chunks of up to ``capacity``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` and ``length`` in
    tokens, and its ``ids`` as little-endian 32-bit integers. Only a document's first chunk can be
    shorter than ``capacity``. Null or empty text yields only the EOS token. Every row is tokenized;
    null and duplicate document ids pass through. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        for batch in batches:
            row_offset = 0
            for texts in to_utf8_bytes(batch["text"]).chunks(BLOCK_BYTES):
                tokens = encoder.encode(texts)
                ids = np.insert(tokens.values, tokens.bounds[1:], eos_token_id).astype(
                    "<u4", copy=False
                )
                doc_indices, chunk_indices = ragged_indices(
                    tokens.lengths // capacity + 1
                )
                stops = (
                    tokens.lengths[doc_indices] % capacity
                    + 1
                    + chunk_indices * capacity
                )
                lengths = np.minimum(stops, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": stops - lengths,
                        "length": lengths,
                        "ids": to_binary(
                            Ragged(ids.view(np.uint8), 4 * lengths_to_offsets(lengths))
                        ),
                    }
                )
                row_offset += len(texts.lengths)

    return select_id_and_text(docs).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack(
    chunks: DataFrame,
    num_documents: int,
    capacity: int = SEQUENCE_TOKENS,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, contiguously within each sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, and any existing assignment is overwritten. Each shard packs its longest chunks first,
    breaking ties by id. Duplicate rows are packed separately. Empty input returns no rows.

    ``num_documents`` determines the shard count, since each document has at most one partial chunk.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_shards = max(1, -(-num_documents // shard_documents))
    shard = pmod(xxhash64("doc_id", "piece", "length"), lit(num_shards)).cast("int")
    sharded_df = chunks.select(shard.alias("shard"), struct("*").alias("row"))
    sort_keys = "shard", desc("row.length"), "row.doc_id", "row.piece", "row"
    sharded_df = sharded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        *sort_keys
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            lengths = batch["row"].field("length").to_pylist()
            for shard, length in zip(batch["shard"].to_pylist(), lengths, strict=True):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity, stocks_up=False)
                sequence_index, offset = packer.place(length)
                sequence_ids.append(shard << SEQUENCE_NUMBER_BITS | sequence_index)
                offsets.append(offset)
            columns = {
                "row": batch["row"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
            yield pa.record_batch(columns)

    schema = (
        sharded_df.drop("shard").schema.add("sequence_id", "long").add("offset", "long")
    )
    return sharded_df.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class SumOfSquaresPacker:
    """Online bin packer that breaks ties by tightest fit, with a new sequence ranked last.

    If ``stocks_up`` is false, a new sequence is opened only when no open sequence has room.
    """

    def __init__(self, capacity: int, stocks_up: bool = True):
        self._capacity = capacity
        self._opened = 0
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a gap size loses or gains a sequence. Full and empty
        # sequences (gap 0 and gap ``capacity``) are excluded from the sum.
        self._leaving = np.append(
            np.full(capacity, np.inf), 0 if stocks_up else NEW_SEQUENCE_PENALTY
        )
        self._arriving = np.append(0, np.ones(capacity))

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(f"A piece of {length} tokens fits no sequence.")
        gap = length + int((self._leaving[length:] + self._arriving[:-length]).argmin())
        if gap == self._capacity:
            sequence_index, self._opened = self._opened, self._opened + 1
        else:
            sequence_index = self._with_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._with_gap[gap - length].append(sequence_index)
            self._recount(gap - length)
        return sequence_index, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else np.inf
        self._arriving[gap] = 1 + 2 * count
