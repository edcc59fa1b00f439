"""Tests for word-level substring deduplication, against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kindred.llm.arrays import windows_at
from kindred.llm.suffix_trees import (
    SYMBOL_DTYPE,
    Subtrees,
    find_hot_prefixes,
    remove_repeats,
    subtree_prefixes,
)
from kindred.llm.texts import to_utf8_bytes, word_hashes
from tests.helpers import rows
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    generate_words,
    rank,
    generate_repetitive_corpus,
    split_words,
)


def brute_force_word_dedup(docs, width=20):
    """Remove every occurrence of a ``width``-word n-gram after the first.

    Return ``(doc_id, n_words, n_removed, kept words)`` for each input row.
    """
    first_positions = {}
    for doc_id, text in docs:
        words = split_words(text)
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            position = (rank(doc_id), start)
            first_positions[ngram] = min(first_positions.get(ngram, position), position)
    results = []
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            if first_positions[tuple(words[start : start + width])] < (
                rank(doc_id),
                start,
            ):
                removed.update(range(start, start + width))
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return sort_rows(results)


def found(spark, docs, *args, **kwargs):
    result_df = remove_repeats(make_docs_df(spark, docs), *args, **kwargs).drop(
        "repeats"
    )
    return sort_rows(
        (*row[:3], " ".join(split_words(row[3]))) for row in rows(result_df)
    )


@pytest.mark.parametrize(
    ("width", "shelf_bytes"), [(20, 1 << 23), (20, 4000), (3, 20_000)]
)
def test_matches_brute_force_across_widths_and_shard_sizes(spark, width, shelf_bytes):
    docs = generate_repetitive_corpus(shelf_bytes)
    assert found(spark, docs, width, shelf_bytes=shelf_bytes) == brute_force_word_dedup(
        docs, width
    )


def test_frequent_passage_and_long_repetitive_document(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 30)
    texts = [
        generate_words(rng, 5) + passage * (n % 3 == 0) + generate_words(rng, 20)
        for n in range(1500)
    ]
    docs = list(enumerate([*map(" ".join, texts), "round and round " * 50_000]))
    assert found(spark, docs, shelf_bytes=100_000) == brute_force_word_dedup(docs)


def test_repeats_are_maximal_and_include_source_position(spark):
    docs = [(1, "a b c d e f"), (2, "x  y\nb c d e\tz"), (3, "a b c d e f")]
    result_df = remove_repeats(make_docs_df(spark, docs), 2, carried=["size"])
    assert [
        (row.text, row.repeats, row.carried) for row in sorted(result_df.collect())
    ] == [
        ("a b c d e f", [], ("clash",)),
        ("x  y\nz", [(2, 6, 1, 1)], ("clash",)),
        ("", [(0, 6, 1, 0)], ("clash",)),
    ]


def test_empty_input(spark):
    assert found(spark, []) == []


def test_hot_prefixes_are_extended_until_subtrees_are_small(spark):
    rng = random.Random(2)
    text = " ".join(f"once upon a time {rng.random()}" for _ in range(2000))
    hot_prefixes = find_hot_prefixes(make_docs_df(spark, [(1, text)]), 20, 50)
    symbols = word_hashes(to_utf8_bytes(pa.array([text]))).values.astype(SYMBOL_DTYPE)
    paths = windows_at(symbols, np.arange(len(symbols) - 19), 20)
    assert len(hot_prefixes) == 1 + 4 + 3 + 2 + 1
    # The random numbers share a subtree only when they hash to the same symbol.
    assert max(Counter(subtree_prefixes(paths, hot_prefixes)).values()) == max(
        Counter(symbols[4::5]).values()
    )


def test_deep_nodes_group_leaves_by_common_prefix():
    tree = Subtrees(
        np.array([[1, 2, 3], [4, 5, 6], [1, 2, 4], [1, 2, 3], [4, 6, 6]], np.uint8)
    )
    for depth, expected in {
        1: [{0, 2, 3}, {1, 4}],
        2: [{0, 2, 3}],
        3: [{0, 3}],
    }.items():
        nodes = tree.deep_nodes(depth)
        assert [
            set(nodes.row(index)) for index in range(len(nodes.lengths))
        ] == expected
