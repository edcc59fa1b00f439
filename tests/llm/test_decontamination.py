"""Tests for containment search, checked against a brute-force all-pairs comparison."""

import random
import re
import string

import pytest

from kindred.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_leaks,
)
from tests.helpers import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sort_rows,
    generate_words,
    split_words,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text):
    unpunctuated = re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
    words = split_words(unpunctuated.encode().lower().decode())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_contamination(docs, items):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in sort_rows(set(items))
    ]
    results = []
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        leaks = [
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in shingled_items
            if item_shingles
            and 100 * len(item_shingles & doc_shingles) >= 70 * len(item_shingles)
        ]
        max_containment = max((containment for _, containment in leaks), default=0.0)
        results.append(
            (doc_id, bool(leaks), [item_id for item_id, _ in leaks], max_containment)
        )
    return sort_rows(results)


@pytest.fixture(scope="module")
def planted():
    """Generate items of varying size and docs containing them whole, in part or split in two."""
    rng = random.Random(0)
    items = [
        generate_words(rng, size) for size in (3, 5, 6, 8, 14, 20, 35, 36, 70, 300) * 3
    ]
    texts = []
    for item in items:
        midpoint = len(item) // 2
        partial_item = item[: rng.randint(len(item) // 2, len(item))]
        prefix = generate_words(rng, rng.randrange(900))
        suffix = generate_words(rng, rng.randrange(9))
        texts.append(prefix + item + suffix)
        texts.append(generate_words(rng, 40) + partial_item)
        texts.append(item[midpoint:] + generate_words(rng, 700) + item[:midpoint])
    texts += [
        items[4][:11],
        items[4][:10],
        generate_words(rng, 100_000) + items[5] + items[6],
    ]
    texts = [
        *map(" ".join, texts),
        ",\n".join(items[7]).encode().upper().decode(),
        *EDGE_CASE_TEXTS,
    ]
    docs = list(enumerate(texts))
    items = list(enumerate(map(" ".join, items)))
    return [*docs, docs[6], (None, texts[9])], [*items, items[4], (99, None), (98, "")]


def test_contamination_matches_brute_force(spark, planted):
    docs, items = planted
    result = find_contamination(
        make_docs_df(spark, docs),
        with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA)),
    )
    assert rows(result) == brute_force_contamination(docs, items)


def test_splitting_items_into_blocks_finds_same_leaks(spark, planted):
    docs, items = planted
    leaks = find_leaks(
        make_docs_df(spark, docs), make_df(spark, items, ITEM_SCHEMA), block_bytes=6000
    )
    expected = [
        (row[0], item_id)
        for row in brute_force_contamination(docs, items)
        for item_id in row[2]
    ]
    assert rows(leaks.select("doc_id", "item_id")) == sort_rows(expected)


def test_drops_only_contaminated_row_for_duplicate_doc_id(spark):
    docs = make_docs_df(spark, [(1, "a b c d e"), (1, "clean")])
    clean_docs = drop_contaminated(
        docs, make_df(spark, [(7, "a b c d e")], ITEM_SCHEMA)
    )
    assert rows(clean_docs) == rows(docs.filter("text = 'clean'"))


def test_plan_evaluates_search_udf_once(spark, capsys):
    find_leaks(
        make_docs_df(spark, [(1, "a")]), make_df(spark, [(7, "a b c d e")], ITEM_SCHEMA)
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_null_item_id_and_empty_inputs(spark):
    docs = make_docs_df(spark, [(1, "a b c d e")])
    items = make_df(spark, [(None, "a b c d e")], ITEM_SCHEMA)
    assert rows(find_contamination(docs, items)) == [(1, True, [None], 1.0)]
    assert rows(find_contamination(docs, items.limit(0))) == [(1, False, [], 0.0)]
    assert rows(find_contamination(docs.limit(0), items)) == []
