"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Signatures are split into bands, and sets that match on a band share a bucket.
3. Each bucket member is verified against the most central member (the pivot) using the full sets.
4. If a bucket's non-pivot members still span multiple components, an exact prefix filter
   (Xiao et al., 2008) generates further candidate pairs, which are also verified.

Any two similar sets that share a bucket therefore end up in the same connected component, without
capping bucket sizes or comparing all pairs in a bucket.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    max_by,
    row_number,
    size,
    struct,
    xxhash64,
)

from kindred.llm.arrays import Ragged, lengths_to_offsets, isin_sorted
from kindred.llm.superminhash import band_keys, compute_signatures
from kindred.llm.texts import (
    LOWER_CASE,
    distinct,
    select_id_and_text,
    shingles,
    translate_bytes,
    to_utf8_bytes,
    word_hashes,
)
from kindred.llm.union_find import find_components
from kindred.runtime import (
    checkpoint,
    limit_arrow_batch_size,
    force_shuffle_join,
    materialise_to_parquet,
    materialise_for_join,
)

SKETCH_SCHEMA = "doc_id long, size long, digest binary, buckets array<long>"
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class LshConfig:
    """Shingle size, similarity threshold and LSH banding parameters.

    With 32 bands of 4 slots, the false negative rate is about 1 in 200,000 for a pair at exactly
    75% similarity, and negligible at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_slots: int = 4


def near_duplicate_groups(
    docs: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked when the Jaccard similarity of their word shingles, with A-Z lower-cased,
    is at least ``min_percent``. Each component is labelled with its smallest id, and that document
    is kept.

    A text shorter than a shingle counts as one shingle. Rows with a null id, null text or no words
    are never linked and always kept. Rows that share an id are treated as one document, which can
    be linked through any of its texts. Texts are never truncated, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = select_id_and_text(docs)
    sketches = checkpoint(
        docs.mapInArrow(
            lambda batches: _compute_sketches(batches, config), SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
    representatives = _shared(
        valid_sketches, "digest", F.min("doc_id").alias("original")
    )
    valid_sketches = valid_sketches.join(representatives, "digest", "left")
    exact_edges = valid_sketches.filter("doc_id != original").select(
        "doc_id", "original"
    )
    members = _bucket_members(
        valid_sketches.filter("original IS NULL OR doc_id = original")
    )
    texts = docs.toDF("id", "text")
    texts = materialise_to_parquet(
        texts.join(force_shuffle_join(members.select("id").distinct()), "id", "semi")
    )

    non_pivots = members.filter("id != pivot")
    pivot_edges = _verify_pairs(non_pivots.select("id", "pivot"), texts, config)
    components = find_components(exact_edges.union(pivot_edges))
    unresolved = _cross_component_members(non_pivots, components).join(
        force_shuffle_join(texts), "id"
    )
    prefix_edges = _verify_pairs(_prefix_candidates(unresolved, config), texts, config)
    if not prefix_edges.isEmpty():
        components = find_components(components.union(prefix_edges))

    labelled = sketches.join(components, col("doc_id") == col("id"), "left")
    return labelled.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    deduplicated = docs.join(force_shuffle_join(duplicate_ids), "doc_id", "anti")
    return deduplicated.dropDuplicates(["doc_id", "text"]).select(docs["*"])


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = word_hashes(translate_bytes(texts, LOWER_CASE))
    # Zero-pad short texts to the length of one shingle.
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    return distinct(
        shingles(Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths)), width)
    )


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for block in to_utf8_bytes(texts).chunks(BLOCK_BYTES):
        sets = shingle_sets(block, width)
        yield from np.split(sets.values, sets.bounds[1:-1])


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: LshConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, buckets = [], [], []
        for block in to_utf8_bytes(batch["text"]).chunks(BLOCK_BYTES):
            sets = shingle_sets(block, config.shingle_words)
            sizes.extend(sets.lengths)
            for shingle_set in np.split(sets.values, sets.bounds[1:-1]):
                digests.append(hashlib.blake2b(shingle_set, digest_size=16).digest())
            signatures = compute_signatures(sets, config.bands * config.band_slots)
            buckets.extend(band_keys(signatures, config.bands))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": digests,
                "buckets": buckets,
            }
        )


def _shared(df: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Return the keys that occur more than once, with their row count ``n`` and aggregations."""
    counts = df.groupBy(key).agg(count("*").alias("n"), *aggregations)
    return materialise_for_join(counts.filter("n > 1"))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, id, pivot)`` for buckets with more than one member.

    The pivot is the member with the most collisions across all its buckets. In a cluster of
    near-duplicates this is the text the others are variants of, so it matches the most of them.
    """
    members = sketches.selectExpr("explode(buckets) AS bucket", "doc_id AS id")
    members = members.join(_shared(members, "bucket"), "bucket")
    collision_count = F.sum("n").over(Window.partitionBy("id")).alias("meetings")
    members = materialise_to_parquet(members.select("bucket", "id", collision_count))
    pivots = members.groupBy("bucket").agg(
        F.max(struct("meetings", "id"))["id"].alias("pivot")
    )
    return materialise_to_parquet(
        members.join(materialise_for_join(pivots), "bucket").drop("meetings")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, config: LshConfig) -> DataFrame:
    """Filter id pairs by exact Jaccard similarity. Only the second id column may be skewed."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                _iter_shingle_sets(batch[side], config.shingle_words)
                for side in ("left", "right")
            )
            is_similar = []
            for left, right in zip(*sides, strict=True):
                overlap = np.count_nonzero(isin_sorted(left, right))
                union_size = len(left) + len(right) - overlap
                is_similar.append(
                    overlap > 0 and 100 * overlap >= config.min_percent * union_size
                )
            yield batch.select(["a", "b"]).filter(np.array(is_similar, bool))

    pairs = (
        pairs.toDF("a", "b")
        .distinct()
        .join(force_shuffle_join(texts.toDF("a", "left")), "a")
    )
    pairs = pairs.join(force_shuffle_join(texts.toDF("b", "right")), "b")
    # Materialise here: running union-find in the same task would need a second Python worker per core.
    return materialise_to_parquet(pairs.mapInArrow(verify, "a long, b long"))


def _cross_component_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(id, label)`` for the members of buckets that span multiple components."""
    labelled = members.join(components, "id", "left")
    labelled = labelled.selectExpr("bucket", "id", "coalesce(component, id) AS label")
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    mixed_buckets = materialise_for_join(bucket_flags.filter("mixed"))
    return (
        labelled.join(mixed_buckets, "bucket", "semi").select("id", "label").distinct()
    )


def _prefix_entries(docs: DataFrame, config: LshConfig) -> DataFrame:
    """Return each document's prefix: shingles that could be the rarest it shares with a match.

    All other shared shingles must be more frequent, which bounds the overlap and therefore the size
    of the matching document. The ``reach`` column holds that maximum size.
    """

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _iter_shingle_sets(batch["text"], config.shingle_words)
            column = pa.array([shingle_set.view(np.int64) for shingle_set in sets])
            yield batch.drop_columns("text").append_column("shingles", column)

    docs = docs.select("id", "label", xxhash64("text").alias("version"), "text")
    sets = docs.mapInArrow(
        add_shingles, "id long, label long, version long, shingles array<long>"
    )
    sets = checkpoint(sets.withColumn("size", size("shingles")))
    entries = sets.select(
        "id", "label", "version", "size", explode("shingles").alias("shingle")
    )
    entries = entries.join(_shared(entries, "shingle"), "shingle")
    frequency_window = Window.partitionBy("id", "version").orderBy(desc("n"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    max_size = floor(
        max_overlap * (100 + config.min_percent) / config.min_percent
    ) - col("size")
    entries = entries.select("shingle", "id", "label", "size", max_size.alias("reach"))
    return materialise_to_parquet(
        entries.filter(f"100 * reach >= {config.min_percent}L * size")
    )


def _prefix_candidates(docs: DataFrame, config: LshConfig) -> DataFrame:
    """Generate candidate id pairs from ``(id, label, text)`` rows with different labels.

    For each shingle, members of the largest component are never joined with one another.
    """
    entries = _prefix_entries(docs, config)
    label_stats = entries.groupBy("shingle", "label").agg(
        count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    cross_component_shingles = _shared(
        label_stats,
        "shingle",
        max_by("label", "holders").alias("main_label"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    candidates = entries.join(cross_component_shingles, "shingle")
    candidates = materialise_to_parquet(
        candidates.filter("reach >= least_size AND size <= most_reach")
    )
    minority_candidates = candidates.filter("label != main_label").alias("outsider")
    pairs = candidates.alias("other").join(
        force_shuffle_join(minority_candidates), "shingle"
    )
    return pairs.filter(
        "other.label != outsider.label"
        " AND other.size <= outsider.reach AND outsider.size <= other.reach"
        " AND (other.label = other.main_label OR other.id < outsider.id)"
    ).select("other.id", "outsider.id")
