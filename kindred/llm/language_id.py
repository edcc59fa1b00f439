"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A document is assigned the language
whose dictionary compresses it best, and the prediction is rejected if the margin over the runner-up
is too small. Classification takes a single pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    desc,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from kindred.llm.texts import select_id_and_text
from kindred.runtime import limit_arrow_batch_size

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
MIN_MARGIN = 0.01
# With the default dictionary size, this caps the broadcast model at 64 MB.
MAX_LANGUAGES = 256
COMPRESSION_LEVEL = 5
# Zstandard leaves short text uncompressed unless it saves several bytes. Appending zeros guarantees
# that saving, so small gains on the text itself are reflected in the compressed size.
DICTIONARY_PREFIX = bytes(32)
# Compress in blocks; otherwise a long text would soon act as its own dictionary.
BLOCK_BYTES = 4096
# Digits and markup would bias similarly formatted texts to one dictionary regardless of language.
IGNORED_BYTES = b"0123456789#$%&*+/<=>@\\^_|~"


def fit_dictionaries(
    labelled: DataFrame, sample_docs: int = 1000, dictionary_bytes: int = 256 << 10
) -> dict[str, bytes]:
    """Build a dictionary per language from ``text`` and ``lang``, most frequent language first.

    Each dictionary contains excerpts from at most ``sample_docs`` distinct texts, sampled by hash.
    Rows with a null ``lang`` or no letters are ignored.
    """
    valid_docs = labelled.select("lang", "text").filter(col("lang").isNotNull())
    valid_docs = valid_docs.filter(col("text").rlike(r"\p{L}"))
    counts = valid_docs.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    counts = counts.orderBy(desc("texts"), "lang")
    lang_counts = dict(counts.take(MAX_LANGUAGES + 1))
    if not lang_counts:
        return {}
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")

    length = max(2 * dictionary_bytes // sample_docs, 1)
    start = greatest(lit(1), ((F.length("text") - length) / 2).cast("int"))
    excerpts = valid_docs.select(
        "lang", substring("text", start, length).alias("excerpt")
    )
    # Downsample first so that only about twice the sample size is shuffled per language.
    rates = {lang: 2 * sample_docs / count for lang, count in lang_counts.items()}
    rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[col("lang")]
    sample_key = shiftrightunsigned(xxhash64("excerpt"), 11) / 2.0**53
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "excerpt"))
    sample = excerpts.filter(sample_key < rate).distinct().withColumn("place", rank)
    sample = sample.filter(col("place") <= sample_docs).toArrow().sort_by("place")
    words_by_lang = defaultdict(list)
    for lang, excerpt in zip(
        sample["lang"].to_pylist(), _normalize_texts(sample["excerpt"]), strict=True
    ):
        words_by_lang[lang] += excerpt.split()
    return {
        lang: b" ".join(words_by_lang[lang])[:dictionary_bytes] for lang in lang_counts
    }


def predict_language(
    spark: SparkSession,
    text: Column,
    dictionaries: dict[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``rejected``, computed on the full text.

    The score is the relative margin between the best and second-best compressed sizes. A single
    language is compared with an empty dictionary. Predictions below ``min_margin`` are rejected,
    and ties go to the language listed first. If the text is null or has no letters, or there are no
    dictionaries, the result is a rejected ``und`` with score 0. Case, digits and markup are ignored.
    """
    limit_arrow_batch_size(spark)
    model = spark.sparkContext.broadcast(dictionaries)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.value, UNDETERMINED])
        n_langs = len(model.value)
        compressors = list(
            map(_build_compressor, [*model.value.values(), *[b""] * (n_langs == 1)])
        )
        for texts in batches:
            is_valid = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            is_valid = is_valid.to_numpy(zero_copy_only=False) & (n_langs > 0)
            label_indices = np.full(len(texts), n_langs)
            margins = np.zeros(len(texts))
            normalized_texts = _normalize_texts(texts.filter(is_valid))
            for index, normalized in zip(
                np.flatnonzero(is_valid), normalized_texts, strict=True
            ):
                sizes = _compressed_sizes(normalized, compressors)
                label_indices[index] = best_index = sizes.index(min(sizes[:n_langs]))
                margins[index] = max(1 - sizes.pop(best_index) / min(sizes), 0)
            columns = (
                labels.take(label_indices),
                margins,
                ~is_valid | (margins < min_margin),
            )
            yield pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "rejected"]
            )

    return predict(text)


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`predict_language` for each row of ``docs``.

    Only the text is used, so null and duplicate ids pass through and other columns are ignored.
    """
    prediction = predict_language(
        docs.sparkSession, col("text"), dictionaries, min_margin
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    for text in pc.utf8_lower(texts):
        yield text.as_buffer().to_pybytes().translate(None, IGNORED_BYTES)


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    blocks = [
        text[i : i + BLOCK_BYTES] + DICTIONARY_PREFIX
        for i in range(0, len(text), BLOCK_BYTES)
    ]
    return [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        min_match=4,
        hash_log=17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
