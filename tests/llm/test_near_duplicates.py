"""Test signatures, connected components and near-duplicates against reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kindred.llm.arrays import Ragged, lengths_to_offsets, mix64, generate_seeds
from kindred.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from kindred.llm.superminhash import FRACTION_BITS, EMPTY_SLOT, compute_signatures
from kindred.llm.union_find import find_components
from tests.helpers import make_df, rows
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    generate_words,
    generate_repetitive_corpus,
    split_words,
)


def find_component_ids(edges):
    components = defaultdict(set)
    for left, right in edges:
        if left not in components[right]:
            merged = components[left] | components[right] | {left, right}
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(docs):
    shingle_sets = []
    inverted_index = defaultdict(list)
    edges = []
    for index, (doc_id, text) in enumerate(docs):
        words = split_words((text or "").encode().lower().decode())
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        shingle_sets.append(shingles)
        if doc_id is not None:
            for other_index, overlap in Counter(
                i for shingle in shingles for i in inverted_index[shingle]
            ).items():
                if 100 * overlap >= 75 * (
                    len(shingles) + len(shingle_sets[other_index]) - overlap
                ):
                    edges.append((doc_id, docs[other_index][0]))
            for shingle in shingles:
                inverted_index[shingle].append(index)
    component_ids = find_component_ids(edges)
    return sort_rows(
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for (doc_id, _), shingles in zip(docs, shingle_sets, strict=True)
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    words = generate_words(rng, 400)
    sliding_windows = [words[start : start + 100] for start in range(0, 300, 10)]
    threshold_words = generate_words(rng, 45)
    texts = [
        *sliding_windows,
        threshold_words[:34],
        threshold_words[:44],
        threshold_words[11:],
    ]
    texts += [["Two", "WORDS"], ["two", "words"], ["É"], ["é"]]
    rng.shuffle(texts)
    docs = generate_repetitive_corpus(0) + list(enumerate(map(" ".join, texts), 1000))
    assert rows(
        near_duplicate_groups(make_docs_df(spark, docs))
    ) == brute_force_near_duplicates(docs)


def test_finds_pairs_among_many_docs_just_below_threshold(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 64)
    similar_texts = [
        passage + generate_words(rng, rng.randint(11, 22)) for _ in range(600)
    ]
    near_duplicates = [
        words[:-8] + generate_words(rng, 8) for words in similar_texts[:150]
    ]
    docs = list(
        enumerate(
            map(" ".join, similar_texts + near_duplicates + [similar_texts[0]] * 400)
        )
    )
    expected = brute_force_near_duplicates(docs)
    assert sum(is_canonical for *_, is_canonical in expected) < 700
    assert rows(near_duplicate_groups(make_docs_df(spark, docs))) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = [(2, "a b c"), (1, "A B C"), (1, "A B C"), (3, None), (None, "a b c")]
    docs_df = make_docs_df(spark, docs)
    deduplicated = drop_near_duplicates(docs_df, LshConfig(shingle_words=2))
    assert deduplicated.columns == docs_df.columns
    assert rows(deduplicated.select("doc_id", "text")) == [
        (None, "a b c"),
        (1, "A B C"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).count() == 0


def test_finds_components_of_long_path_and_large_star_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(-500, 500), 1000)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    rng.shuffle(edges)
    result = find_components(
        make_df(spark, edges, "a bigint, b bigint").repartition(16)
    )
    expected = find_component_ids(edges).items()
    assert rows(result) == sorted(
        (node, component_id) for node, component_id in expected if node != component_id
    )


def test_finds_components_with_one_edge_per_arrow_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        edges = make_df(spark, [(9, 1), (9, 2), (8, 2), (8, 3)], "a bigint, b bigint")
        assert rows(find_components(edges.repartition(4))) == [
            (2, 1),
            (3, 1),
            (8, 1),
            (9, 1),
        ]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("size", [0, 1, 5, 300])
def test_early_termination_matches_full_permutation_signature(size):
    elements = generate_seeds(size + 50)[50:]
    num_slots = 16
    expected = [EMPTY_SLOT] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank, hash_value in enumerate(
            mix64(element + generate_seeds(num_slots)).tolist()
        ):
            high_bits, fraction = divmod(hash_value, 1 << FRACTION_BITS)
            swap_index = rank + high_bits % (num_slots - rank)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[permutation[rank]] = min(
                expected[permutation[rank]], (rank << FRACTION_BITS) + fraction
            )
    assert compute_signatures(
        Ragged(elements, np.array([0, size])), num_slots
    ).tolist() == [expected]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 2000, 128
    unions = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, 40), dtype=np.uint64
    )
    left, right = (
        compute_signatures(
            Ragged(subsets.ravel(), lengths_to_offsets([30] * num_pairs)), num_slots
        )
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / num_slots
