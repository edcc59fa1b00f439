"""Tests for sequence packing: the placement heuristic, packing efficiency, and round trips."""

import random
from collections import Counter
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from kindred.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack,
)
from tests.helpers import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)


def cost(gaps):
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


def test_placement_minimizes_sum_of_squares():
    rng, packer, gaps = random.Random(0), SumOfSquaresPacker(20), []
    for length in rng.choices(range(1, 21), k=400):
        candidates = [
            [*gaps[:n], gap - length, *gaps[n + 1 :]]
            for n, gap in enumerate([*gaps, 20])
        ]
        min_cost = min(
            cost(candidate) for candidate in candidates if min(candidate) >= 0
        )
        sequence, offset = packer.place(length)
        assert offset == 20 - [*gaps, 20][sequence]
        gaps = candidates[sequence]
        assert min(gaps) >= 0 and cost(gaps) == min_cost


def test_picks_lowest_cost_open_sequence_when_stocks_up_is_false():
    rng, packer, gaps = random.Random(0), SumOfSquaresPacker(20, stocks_up=False), []
    for length in rng.choices(range(1, 21), k=400):
        candidates = {
            n: [*gaps[:n], gap - length, *gaps[n + 1 :]] for n, gap in enumerate(gaps)
        }
        candidates = {
            n: candidate for n, candidate in candidates.items() if candidate[n] >= 0
        }
        candidates = candidates or {len(gaps): [*gaps, 20 - length]}
        gaps = candidates[packer.place(length)[0]]
        assert cost(gaps) == min(map(cost, candidates.values()))


def test_equal_length_chunks_use_minimum_number_of_sequences(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "600L AS length"
    )
    assert pack(chunks_df, 3000).select("sequence_id").distinct().count() == 1000


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="fits no sequence"):
        SumOfSquaresPacker(20).place(length)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randrange(60))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, " long" * 50_000]
    docs = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    packed_df = pack(
        tokenize_and_chunk(make_docs_df(spark, docs), 64),
        len(docs),
        64,
        shard_documents=50,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64

    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "").ids, 0]
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -64))):
            expected.append(
                (doc_id, chunk_index, max(stop - 64, 0), ids[max(stop - 64, 0) : stop])
            )
    assert sort_rows(expected) == sort_rows(
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    )


def test_packing_is_near_optimal_and_ignores_partitioning_and_extra_columns(spark):
    rng = random.Random(2)
    chunks = [(n, 0, min(int(rng.lognormvariate(6, 1)) + 1, 2048)) for n in range(5000)]
    chunks_df = make_df(spark, chunks, "doc_id bigint, piece int, length bigint")
    placements = rows(pack(chunks_df, 5000))
    conflicting_df = (
        with_conflicting_columns(chunks_df)
        .drop("piece", "length")
        .join(chunks_df, "doc_id")
    )
    repacked_df = pack(conflicting_df.repartition(5), 5000)
    assert (
        rows(repacked_df.select("doc_id", "piece", "length", "sequence_id", "offset"))
        == placements
    )
    assert (
        len({row[3] for row in placements})
        <= ceil(sum(row[2] for row in placements) / 2048) + 1
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(pack(tokenize_and_chunk(make_docs_df(spark, [])), 0)).count()
        == 0
    )


def test_chunking_supports_custom_tokenizer_file(spark, word_tokenizer_path):
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    docs = list(enumerate([*EDGE_CASE_TEXTS, "Some Words " * 100]))
    chunks = rows(
        tokenize_and_chunk(make_docs_df(spark, docs), 64, 7, word_tokenizer_path)
    )
    for doc_id, text in docs:
        ids = np.frombuffer(
            b"".join(chunk[-1] for chunk in chunks if chunk[0] == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]
