"""Tests for language identification: held-out accuracy, rejections and edge cases."""

from kindred.llm import queries
from kindred.llm.language_id import fit_dictionaries, identify_languages
from tests.helpers import make_df
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    generate_passage,
    stored,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = ("ka", "ze")


def fit_sample_dictionaries(spark, **options):
    rows = [
        (generate_passage(language, 50, seed), language)
        for language in LANGUAGES
        for seed in range(30)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("unlabelled", None), rows[0]]
    return fit_dictionaries(
        with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA)), **options
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    results = queries.language_id(spark, sample_dir).collect()
    held_out = [row for row in results if row.held_out]
    assert len(results) == len(labels) and 0.2 < len(held_out) / len(labels) < 0.3
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) < 0.03 * len(held_out)
    assert all(0 <= row.score <= 1 for row in results)


def test_fit_limits_dictionary_size_and_ignores_invalid_rows(spark):
    dictionaries = fit_sample_dictionaries(spark, sample_docs=5, dictionary_bytes=300)
    assert {
        language: len(dictionary) for language, dictionary in dictionaries.items()
    } == {"ka": 300, "ze": 300}


def test_handles_known_unknown_non_alphabetic_and_long_texts(spark):
    mostly_ze = (
        generate_passage("ka", 2000, 99) + " " + generate_passage("ze", 200_000, 99)
    )
    docs = [
        (None, generate_passage("ka", 20, 99)),
        (1, mostly_ze),
        (2, "日本語の文"),
        (3, None),
        (3, None),
    ]
    docs += [(4, ""), (5, "12 + 3 = 15 😀")]
    results = sort_rows(
        identify_languages(
            make_docs_df(spark, docs), fit_sample_dictionaries(spark)
        ).collect()
    )
    assert [(row.lang_pred, row.rejected) for row in results[:2]] == [
        ("ka", False),
        ("ze", False),
    ]
    assert results[2].lang_pred in LANGUAGES and results[2].rejected
    assert [row[1:] for row in results[3:]] == [("und", 0.0, True)] * 4


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    text = generate_passage("ka", 50)
    identical_dictionaries = {"second": text.encode(), "first": text.encode()}
    docs = make_docs_df(spark, [(1, text)])
    assert identify_languages(docs, identical_dictionaries).collect() == [
        (1, "second", 0.0, True)
    ]
    assert not identify_languages(docs, {"only": text.encode()}).first().rejected


def test_handles_empty_training_set_and_empty_input(spark):
    empty_dictionaries = fit_dictionaries(make_df(spark, [], LABELLED_SCHEMA))
    predictions = identify_languages(
        make_docs_df(spark, [(1, "word")]), empty_dictionaries
    )
    assert predictions.collect() == [(1, "und", 0, True)]
    assert identify_languages(make_docs_df(spark, []), {"ka": b"kalo"}).count() == 0
