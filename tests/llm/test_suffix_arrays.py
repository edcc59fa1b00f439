"""Tests for cross-document byte substring deduplication, against a brute-force reference."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kindred.llm.suffix_arrays import longest_previous_factors, remove_earlier_matches
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    generate_words,
    rank,
    generate_repetitive_corpus,
)


def brute_force_byte_dedup(docs, width=50):
    """Remove every ``width``-byte substring that also occurs in an earlier document.

    Return ``(doc_id, n_bytes, removed spans, kept bytes)`` for each input row.
    """
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ranks = {}
    for doc_id, data in sorted(docs, key=lambda doc: rank(doc[0])):
        for start in range(len(data) - width + 1):
            first_doc_ranks.setdefault(data[start : start + width], rank(doc_id))
    results = []
    for doc_id, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_doc_ranks[data[start : start + width]] < rank(doc_id):
                duplicate_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return sort_rows(results)


def found(spark, docs, *args, **kwargs):
    return sort_rows(
        remove_earlier_matches(make_docs_df(spark, docs), *args, **kwargs).collect()
    )


@pytest.mark.parametrize(
    ("width", "shelf_bytes"), [(50, 1 << 23), (50, 6000), (17, 30_000)]
)
def test_matches_brute_force_across_widths_and_shard_sizes(spark, width, shelf_bytes):
    docs = generate_repetitive_corpus(shelf_bytes)
    assert found(spark, docs, width, shelf_bytes=shelf_bytes) == brute_force_byte_dedup(
        docs, width
    )


def test_frequent_phrase_and_long_repetitive_document(spark):
    rng = random.Random(1)
    phrase = "one phrase that is said in very many places"
    contexts = [
        (generate_words(rng, 3, "ab"), generate_words(rng, 3, "ab"))
        for _ in range(3000)
    ]
    texts = [" ".join([*before, phrase, *after]) for before, after in contexts]
    docs = list(enumerate([*texts, "a" * 60, "a" * 500_000 + " end"]))
    assert found(spark, docs, shelf_bytes=100_000) == brute_force_byte_dedup(docs)


def test_ignores_intra_document_repeats_and_matches_spanning_documents(spark):
    text = "".join(generate_words(random.Random(2), 30, "abcdef"))[:60]
    docs = [(1, text[:30]), (2, text[30:]), (3, text + text)]
    assert [row.spans for row in found(spark, docs)] == [[], [], []]


def test_whole_characters_option_respects_utf8_boundaries(spark):
    docs = [(1, "é" + "x" * 50 + "é"), (2, "©" + "x" * 50 + "è")]
    assert found(spark, docs)[1].spans == [(1, 53)]
    assert found(spark, docs, whole_characters=True)[1].kept.decode() == "©è"


def test_empty_input(spark):
    assert found(spark, []) == []


@given(
    st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 5))), st.integers(1, 3)
)
def test_factors_are_longest_matches_with_earlier_documents(suffixes, min_length):
    def lcp_length(left, right):
        return len(os.path.commonprefix([left, right]))

    suffixes.sort(key=lambda suffix: suffix[0])
    texts = [text for text, _ in suffixes]
    doc_ids = np.array([doc_id for _, doc_id in suffixes], int)
    lcp_array = np.array(list(map(lcp_length, ["", *texts], texts)), int)
    longest_matches = [
        max(
            (
                lcp_length(text, other_text)
                for other_text, other_id in suffixes
                if other_id < doc_id
            ),
            default=0,
        )
        for text, doc_id in suffixes
    ]
    factors = longest_previous_factors(doc_ids, lcp_array, min_length)
    assert factors.tolist() == [
        length * (length >= min_length) for length in longest_matches
    ]
