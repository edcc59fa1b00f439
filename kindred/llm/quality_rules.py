"""Line-level and document-level quality filters, built from native Spark expressions.

Each line is checked against the punctuation, navigation and boilerplate rules, and failing lines
are removed. A document is rejected if this removes too much of its text, or if it is too short or
too repetitive overall. Every check is row-local, so there is no shuffle and no skew from a large
source or group of duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kindred.llm.texts import WHITESPACE_CHARS, select_id_and_text, words

RULE_NAMES = ("boilerplate", "navigation", "punctuation")
SYMBOL_PATTERN = "[#*$%&|<>]"
# Sentence- or clause-ending punctuation, followed by any closing quotes and brackets.
SENTENCE_END_PATTERN = rf"""[.!?:;…。！？؟।]["'”’»)\]]*+[{WHITESPACE_CHARS}]*+\z"""
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = f"[|>»›•·](?<![^{WHITESPACE_CHARS}].)(?![^{WHITESPACE_CHARS}])"
# Common web page boilerplate, in lowercase.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. All ``min_`` and ``max_`` bounds are inclusive."""

    max_line_symbol_percent: int = 10
    max_menu_entry_words: int = 3
    max_boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A line with at least this many words counts as prose even without terminal punctuation.
    min_unpunctuated_words: int = 12
    max_lost_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove low-quality lines and flag the documents to keep. Returns one row per input row.

    Metrics on the original text: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated n-gram). ``base_failed`` flags text that is too short or repetitive.

    Line rule results: ``n_<rule>_lines`` counts each removed line under the first rule it fails,
    ``lost_chars`` counts the word characters removed, and ``text`` is the cleaned text. A document
    is ``kept`` unless it is ``base_failed`` or too much of it was removed.

    Blank lines are preserved. Null text is treated as empty, and so is too short. Rows of any length
    are evaluated independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    report = _bind_once(
        coalesce("text", lit("")), lambda text: _build_quality_report(text, thresholds)
    )
    metrics_df = select_id_and_text(docs).select("doc_id", inline(array(report)))
    metrics_df = metrics_df.select("doc_id", "of_words.*", "of_lines.*")
    too_short = col("n_words") < thresholds.min_words
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    within_loss_limit = 100 * col("lost_chars") <= thresholds.max_lost_percent * col(
        "word_chars"
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (too_short | too_repetitive).alias("base_failed"),
        (~too_short & ~too_repetitive & within_loss_limit).alias("kept"),
        *(f"n_{rule}_lines" for rule in RULE_NAMES),
        *("lost_chars", "text"),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), func)[0]


def _array_sum(items: Column, get_value: Callable[[Column], Column]) -> Column:
    return aggregate(
        items, lit(0).cast("long"), lambda acc, item: acc + get_value(item)
    )


def _build_quality_report(text: Column, thresholds: QualityThresholds) -> Column:
    def compute_word_metrics(doc_words: Column) -> Column:
        return struct(
            size(doc_words).cast("long").alias("n_words"),
            _count_repeated_words(doc_words, thresholds.repeat_window).alias(
                "n_repeat_words"
            ),
        )

    def build_report(lines: Column) -> Column:
        labeled_lines = transform(
            lines, lambda line: _apply_line_rules(line, thresholds)
        )
        return struct(
            _bind_once(flatten(lines["words"]), compute_word_metrics).alias("of_words"),
            _bind_once(labeled_lines, _tally).alias("of_lines"),
        )

    return _bind_once(transform(split(text, "\n"), _compute_line_metrics), build_report)


def _compute_line_metrics(line: Column) -> Column:
    return _bind_once(
        words(line),
        lambda line_words: struct(
            line.alias("text"),
            line_words.alias("words"),
            length(concat_ws("", line_words)).cast("long").alias("chars"),
            regexp_count(line, lit(SYMBOL_PATTERN)).cast("long").alias("symbols"),
        ),
    )


def _apply_line_rules(line: Column, thresholds: QualityThresholds) -> Column:
    """Return the line with ``failed`` set to the first rule it fails, or null if it passes all."""
    text = line["text"]
    n_words = size(line["words"])
    phrases = lit(list(thresholds.boilerplate_phrases)).cast("array<string>")
    has_phrase = _bind_once(
        lower(text), lambda lowered: exists(phrases, lambda p: lowered.contains(p))
    )
    is_menu = _bind_once(
        regexp_count(text, lit(MENU_SEPARATOR_PATTERN)),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= thresholds.max_menu_entry_words * (n_seps + 1)),
    )
    is_fragment = (n_words < thresholds.min_unpunctuated_words) & ~text.rlike(
        SENTENCE_END_PATTERN
    )
    is_symbol_heavy = (
        100 * line["symbols"] > thresholds.max_line_symbol_percent * line["chars"]
    )
    failed_rule = (
        when((n_words <= thresholds.max_boilerplate_words) & has_phrase, "boilerplate")
        .when(is_menu, "navigation")
        .when((n_words > 0) & (is_fragment | is_symbol_heavy), "punctuation")
    )
    return line.dropFields("words").withField("failed", failed_rule)


def _tally(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return size(F.filter(lines["failed"], lambda name: name == rule)).cast("long")

    non_blank = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    removed = F.filter(lines, lambda line: line["failed"].isNotNull())
    remaining = F.filter(lines, lambda line: line["failed"].isNull())
    return struct(
        _array_sum(lines, lambda line: line["chars"]).alias("word_chars"),
        _array_sum(lines, lambda line: line["symbols"]).alias("n_symbols"),
        (size(non_blank) - size(array_distinct(non_blank)))
        .cast("long")
        .alias("n_dup_lines"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in RULE_NAMES),
        _array_sum(removed, lambda line: line["chars"]).alias("lost_chars"),
        concat_ws("\n", remaining["text"]).alias("text"),
    )


def _count_repeated_words(doc_words: Column, ngram_size: int) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return _array_sum(increments, lambda increment: increment)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        n_repeated = _bind_once(
            _bind_once(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    start_words = F.slice(
        doc_words, 1, greatest(size(doc_words) - ngram_size + 1, lit(0))
    )
    ngrams = transform(
        start_words, lambda _, i: concat_ws(" ", F.slice(doc_words, i + 1, ngram_size))
    )
    return _bind_once(ngrams, count_from_ngrams)
