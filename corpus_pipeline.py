"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages but the last preserve their input columns. The first
stage drops rows with null or empty text. Later stages inherit their handling of nulls, duplicates
and empty input from the underlying operator.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from kindred.llm.decontamination import drop_contaminated
from kindred.llm.language_id import fit_dictionaries, predict_language
from kindred.llm.near_duplicates import drop_near_duplicates
from kindred.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from kindred.llm.queries import read_corpus_table
from kindred.llm.suffix_arrays import remove_earlier_matches
from kindred.runtime import build_session, materialise_to_parquet


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the labelled languages."""
    prediction = predict_language(spark, col("text"), fit_dictionaries(docs))
    return docs.filter(~prediction["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop fully duplicated documents.

    Removed spans align with character boundaries. ``n_chars`` is recomputed for modified
    documents; all others, including those with null text, pass through unchanged.
    """
    other_cols = {name: docs[f"`{name}`"] for name in docs.columns if name != "text"}
    passthrough_cols = [*other_cols.values(), col("text").isNull().alias("text")]
    deduped_df = remove_earlier_matches(
        docs, whole_characters=True, carried=passthrough_cols
    )
    text = when(~col("carried.text"), col("kept").cast("string"))
    columns = {name: col("carried")[name] for name in other_cols} | {"text": text}
    if "n_chars" in columns:
        new_length = length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(size("spans") > 0, new_length).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter("n_bytes = 0 OR octet_length(kept) > 0")
    return filtered_df.select(*(columns[name].alias(name) for name in docs.columns))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids, their checksum and sequence position."""
    return pack(
        tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")), docs.count()
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args(arguments)
    packed_df = run(build_session("corpus pipeline"), options.data_dir)
    assemble_sequences(packed_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
