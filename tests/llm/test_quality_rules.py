"""Tests for line filters (handwritten cases) and quality metrics (against a Python reference)."""

import re
from collections import Counter

from kindred.llm.quality_rules import apply_quality_rules
from tests.helpers import rows
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    generate_repetitive_corpus,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
SENTENCES = [
    "The river rose slowly through the night and covered the lower fields.",
    "By morning the farmers had moved their animals up to the old road.",
    "“Nobody was hurt,” the mayor said. “We were lucky this time.”",
]


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def run_quality_rules(spark, *texts):
    return sorted(
        apply_quality_rules(make_docs_df(spark, list(enumerate(texts)))).collect()
    )


def test_metrics_match_python_reference(spark):
    long_text = " ".join(str(number % 70_000) for number in range(100_000))
    docs = [
        *generate_repetitive_corpus(0),
        (900, "a|b\n\n<c>\na|b\n \n \na|b\r\n"),
        (901, long_text),
    ]
    result_df = apply_quality_rules(make_docs_df(spark, docs)).select(METRIC_COLUMNS)
    assert rows(result_df) == sort_rows(compute_expected_metrics(*doc) for doc in docs)


def test_line_filters_remove_only_matching_lines(spark):
    bad_lines = [
        "Home | News | Contact",
        "We use cookies.",
        "Read more",
        "buy$$$ now###.",
    ]
    lines = [
        bad_lines[0],
        SENTENCES[0],
        "",
        bad_lines[1],
        SENTENCES[1],
        bad_lines[2],
        SENTENCES[2],
        bad_lines[3],
    ]
    [row] = run_quality_rules(spark, "\n".join(lines))
    assert row.text == "\n".join([SENTENCES[0], "", *SENTENCES[1:]])
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (1, 1, 2)
    assert row.lost_chars == len("".join(bad_lines).replace(" ", ""))
    assert row.kept


def test_keeps_document_with_at_most_40_percent_of_characters_removed(spark):
    valid_line = "abcdef bcdefg cdefgh defghi efghij fghijk ghijkl hijklm ijklmn jklmn."
    at_limit, over_limit = run_quality_rules(
        spark, f"{valid_line}\n{'x' * 40}", f"{valid_line}\n{'x' * 41}"
    )
    assert at_limit.kept and not over_limit.kept and not over_limit.base_failed


def test_repetition_and_word_count_thresholds_are_inclusive(spark):
    def make_text(n_unique_words):
        return f"a b c d e {' '.join(map(str, range(n_unique_words)))} a b c d e"

    results = run_quality_rules(
        spark,
        make_text(40),
        make_text(39),
        "a b c d e f g h i j.",
        "a b c d e f g h i.",
    )
    assert [(row.base_failed, row.kept) for row in results] == [
        (False, True),
        (True, False),
    ] * 2


def test_null_text_empty_text_and_empty_input(spark):
    assert [(row.kept, row.text) for row in run_quality_rules(spark, None, "")] == [
        (False, "")
    ] * 2
    assert run_quality_rules(spark) == []


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    apply_quality_rules(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
