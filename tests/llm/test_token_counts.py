"""Tests for encoding and section token counts, against the tokenizer's full-text ids and offsets."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from kindred.llm.encoding import ByteLevelEncoder
from kindred.llm.texts import to_utf8_bytes
from kindred.llm.token_counts import (
    SECTIONS_SCHEMA,
    count_tokens,
    concat_fields_with_sections,
    lead_and_body_sections,
)
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sort_rows,
    with_conflicting_columns,
)

SNIPPETS = [
    *(
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x1c",
        "\x00",
        "\x7f",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ),
    *(
        "a",
        "The",
        "é",
        "à",
        "日本",
        "😀",
        "’",
        "7",
        "42",
        ".",
        ",",
        "!",
        "'s",
        "'",
        "<|endoftext|>",
    ),
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return ByteLevelEncoder(tokenizer.to_str())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(SNIPPETS), max_size=30).map("".join), min_size=1)
)
def test_fragment_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    ids = encoder.encode(to_utf8_bytes(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.row(index).tolist() for index in range(len(texts))] == expected


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_section_counts_match_tokenizer_offsets(spark, tokenizer, rule):
    rng, docs, expected = random.Random(0), [], []
    for doc_id in range(150):
        text = "".join(rng.choices([*SNIPPETS, " understanding"], k=rng.randrange(40)))
        spans = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(4)]
        tokens = [range(*span) for span in tokenizer.encode(text).offsets]
        anchor_positions = [
            t[{"first": 0, "middle": (len(t) - 1) // 2, "last": -1}[rule]]
            for t in tokens
        ]
        section_counts = []
        for start, stop in spans:
            n_boundary_tokens = sum(
                0 < sum(start <= pos < stop for pos in t) < len(t) for t in tokens
            )
            section_counts.append(
                (
                    "s",
                    start,
                    stop,
                    sum(start <= pos < stop for pos in anchor_positions),
                    n_boundary_tokens,
                )
            )
        docs.append((doc_id, text, [("s", *span) for span in spans]))
        expected.append((doc_id, len(text), len(tokens), section_counts))
    docs_df = spark.createDataFrame(
        docs, f"doc_id long, text string, parts {SECTIONS_SCHEMA}"
    )
    assert (
        sorted(
            count_tokens(
                with_conflicting_columns(docs_df), col("parts"), rule
            ).collect()
        )
        == expected
    )


def test_section_counts_sum_to_total_for_edge_case_duplicate_and_long_texts(
    spark, tokenizer
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a\n\n\nb"),
        (9, "a"),
        (9, "a"),
        (10, "one\n" * 100_000),
    ]
    results = sort_rows(
        count_tokens(
            make_docs_df(spark, docs), lead_and_body_sections(col("text"))
        ).collect()
    )
    expected = [len(tokenizer.encode(text or "")) for _, text in sort_rows(docs)]
    assert [row.n_tokens for row in results] == expected
    assert [
        sum(section.n_tokens for section in row.sections) for row in results
    ] == expected


def test_boundary_token_is_assigned_to_field_with_largest_overlap(spark):
    rows = [(1, "an under", "standing"), (2, None, "cat")]
    text, sections = concat_fields_with_sections(["title", "body"], separator="")
    docs_df = make_df(
        spark, rows, "doc_id bigint, title string, body string"
    ).withColumn("text", text)
    assert [
        row.sections for row in sorted(count_tokens(docs_df, sections).collect())
    ] == [
        [("title", 0, 8, 1, 1), ("body", 8, 16, 1, 1)],
        [("title", 0, 0, 0, 0), ("body", 0, 3, 1, 0)],
    ]


def test_null_sections_null_or_invalid_bounds_and_empty_input(spark):
    docs = [
        (1, "a b", None),
        (2, "a b", [(None, None, None), ("x", -4, 99), ("y", 2, 1)]),
    ]
    docs_df = spark.createDataFrame(
        docs, f"doc_id long, text string, parts {SECTIONS_SCHEMA}"
    )
    assert [
        row.sections for row in sorted(count_tokens(docs_df, col("parts")).collect())
    ] == [
        [],
        [(None, 0, 3, 2, 0), ("x", 0, 3, 2, 0), ("y", 2, 2, 0, 0)],
    ]
    assert count_tokens(docs_df.limit(0), col("parts")).count() == 0


def test_counts_use_tokenizer_offsets_when_whitespace_is_dropped(
    spark, word_tokenizer_path
):
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, "A  Title\n\nİts body, 42.", "one\n" * 20_000])
    )
    sections = lead_and_body_sections(col("text"))
    counts_df = count_tokens(
        make_docs_df(spark, docs), sections, "first", word_tokenizer_path
    )
    for row, (_, text) in zip(sorted(counts_df.collect()), docs, strict=True):
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        n_lead_tokens = sum("\n" not in text[:start] for start, _ in offsets)
        assert [section.n_tokens for section in row.sections] == [
            n_lead_tokens,
            len(offsets) - n_lead_tokens,
        ]
