"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, spark_partition_id

from kindred.llm import url_filters
from kindred.llm.decontamination import find_contamination
from kindred.llm.language_id import fit_dictionaries, identify_languages
from kindred.llm.near_duplicates import near_duplicate_groups
from kindred.llm.packing import tokenize_and_chunk, pack
from kindred.llm.quality_rules import apply_quality_rules
from kindred.llm.suffix_arrays import remove_earlier_matches
from kindred.llm.suffix_trees import remove_repeats
from kindred.llm.texts import words
from kindred.llm.token_counts import count_tokens, lead_and_body_sections
from kindred.sources.dataset import table_path

SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_few_row_groups(table: DataFrame) -> DataFrame:
    """Repartition a Parquet table if too few row groups would leave cores idle in costly stages.

    A split is non-empty only if it contains a row group. Counting those splits reads no columns.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    non_empty_splits = table.select(spark_partition_id()).distinct().count()
    return (
        table.repartition(parallelism) if 2 * non_empty_splits <= parallelism else table
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word spans. Return word counts and a hash of the rest per document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", words(col("text"))), 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(repartition_if_few_row_groups(docs)).drop("text")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens in total, in its first line and in its body."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        repartition_if_few_row_groups(docs), lead_and_body_sections(col("text"))
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_chars",
        "sections[0].n_tokens AS lead_tokens",
        "sections[1].n_tokens AS body_tokens",
        "sections[0].n_crossing AS crossing_tokens",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte matches with earlier documents. Return counts and a hash of the rest for each."""
    return remove_earlier_matches(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to the word blocklist."""
    site_rules = [url_filters.site_rule(*rule) for rule in SITE_RULES]
    rule_table = url_filters.rule_table(
        spark, site_rules + url_filters.blocked_word_rules()
    )
    return url_filters.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rule_table
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        repartition_if_few_row_groups(docs), fit_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and position in a 2,048-token sequence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(repartition_if_few_row_groups(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack(chunks.drop("ids"), docs.count())
