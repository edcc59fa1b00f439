"""Tests for the corpus queries on the sample tables, against SQL or brute-force references."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from kindred.llm import queries, queries_sql
from tests.helpers import rows
from tests.llm import test_quality_rules, test_suffix_arrays
from tests.llm.corpora import sort_rows, stored


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(stored(sample_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "minhash_near_dedup",
        "url_verdicts",
        "benchmark_decontamination",
    ],
)
def test_query_matches_sql_reference(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert rows(result_df) == sort_rows(
        tuple(row.values()) for row in expected.to_pylist()
    )


def test_repartitions_only_tables_with_few_row_groups(spark, tmp_path, capsys):
    for n_files, expect_shuffle in [
        (1, True),
        (spark.sparkContext.defaultParallelism, False),
    ]:
        spark.range(0, 100, 1, n_files).write.parquet(
            path := str(tmp_path / str(n_files))
        )
        queries.repartition_if_few_row_groups(spark.read.parquet(path)).explain()
        assert ("Exchange" in capsys.readouterr().out) == expect_shuffle


def test_suffix_array_dedup(spark, sample_dir, docs):
    assert rows(queries.suffix_array_dedup(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in test_suffix_arrays.brute_force_byte_dedup(
            docs
        )
    ]


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, sample_dir, docs):
    results = rows(queries.quality_rules(spark, sample_dir))
    assert [row[:7] for row in results] == [
        test_quality_rules.compute_expected_metrics(*doc) for doc in docs
    ]
    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    good_kept_flags = [
        row[7] for row in results if labels.get(row[0]) == 1 and not row[6]
    ]
    bad_kept_flags = [row[7] for row in results if labels.get(row[0]) == 0]
    assert np.mean(good_kept_flags) > 0.95 and np.mean(bad_kept_flags) < 0.35


def test_token_counts(spark, sample_dir, docs, tokenizer):
    results = sorted(queries.token_counts(spark, sample_dir).collect())
    assert [row.n_tokens for row in results] == [
        len(tokenizer.encode(text)) for _, text in docs
    ]
    assert all(row.lead_tokens + row.body_tokens == row.n_tokens for row in results)


def test_sequence_packing(spark, sample_dir, docs, tokenizer):
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in docs
    }
    chunks = queries.sequence_packing(spark, sample_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in chunks) == total_tokens
    for row in chunks:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    assert len({row.sequence_id for row in chunks}) < 1.02 * total_tokens / 2048
