"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import numpy as np
import pytest

import corpus_pipeline
from kindred.runtime import materialise_to_parquet
from tests.helpers import write_parquet
from tests.llm.corpora import generate_passage, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUOTE = generate_passage("ka", 60, 10)
ITEM = generate_passage("ze", 20, 11)
DOCUMENTS = [
    (1, f"{generate_passage('ka', 200, 1)}\n{QUOTE}", "ka", "web", None),
    (2, f"{generate_passage('ka', 200, 1)}\n{QUOTE} more", "ka", "web", 0),
    (3, f"{generate_passage('ka', 200, 3)} {QUOTE}", "ka", None, 0),
    (4, f"{generate_passage('ze', 200, 4)} {ITEM}", "ze", "web", 0),
    *[(5, generate_passage("ze", 50, 5), None, "web", 0)] * 2,
    (6, None, "ka", "web", 0),
    (7, "", "ze", "web", 0),
    (8, "12 34", "ze", "web", 0),
    (None, generate_passage("ze", 3000, 9), "ze", "web", 0),
]


def write_data_folder(data_dir, documents):
    write_parquet(data_dir / "documents.parquet", documents, DOCUMENT_SCHEMA)
    write_parquet(
        data_dir / "benchmark.parquet", [(1, ITEM)], "item_id bigint, text string"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    data_dir = write_data_folder(tmp_path, DOCUMENTS)
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    doc_ids_by_stage = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise_to_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 5, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 5],
    ]

    docs_by_id = {row.doc_id: row[:5] for row in docs_df.collect()}
    deduped_text = f"{generate_passage('ka', 200, 3)} "
    assert (docs_by_id[1], docs_by_id[3]) == (
        DOCUMENTS[0],
        (3, deduped_text, "ka", None, len(deduped_text)),
    )

    chunks = (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .orderBy("piece")
        .collect()
    )
    for doc_id, text, *_ in docs_by_id.values():
        ids = np.frombuffer(
            b"".join(row.ids for row in chunks if row.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist()) == text


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_accept_null_and_empty_texts(spark, tmp_path, name):
    data_dir = write_data_folder(
        tmp_path, [(1, None, None, None, None), (2, "", None, None, 0)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.count() == 2
    assert (
        result_df.columns != docs_df.columns
        or sorted(result_df.collect()) == docs_df.collect()
    )


def test_cli_writes_empty_output_for_empty_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main([write_data_folder(tmp_path, []), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).count() == 0
