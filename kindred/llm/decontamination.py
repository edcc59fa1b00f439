"""Finding test items inside documents, by size-partitioned MinHash containment search.

MinHash measures Jaccard similarity, which is tiny between a short item and a long document that
contains it. Partitioning by size restores a usable bound (Zhu et al., "LSH Ensemble", 2016). Items
are partitioned by their number of shingles, in powers of two, and for each partition a document is
cut into segments of a matching size. The containment threshold then gives a least chance that one
hash function picks the same shingle in an item and in some segment, and that sets the number of
hash functions. Every such candidate is verified on the shingles of the whole document.

The items are broadcast in blocks of bounded size. Each block costs a scan and no shuffle of texts.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from kindred.llm.arrays import (
    Ragged,
    isin_sorted,
    generate_seeds,
    build_struct_lists,
    ragged_indices,
)
from kindred.llm.texts import (
    LOWER_CASE,
    distinct,
    select_id_and_text,
    shingles,
    translate_bytes,
    to_utf8_bytes,
    word_hashes,
)
from kindred.runtime import broadcast_if_small, checkpoint, limit_arrow_batch_size

LEAKS_SCHEMA = "array<struct<item_id: long, containment: double>>"
ITEM_BLOCK_BYTES = 16 << 20
ITEM_OVERHEAD_BYTES = 64
DOCUMENT_BLOCK_BYTES = 1 << 20
# A segment has this many times the shingles of its partition's smallest item.
SEGMENT_FACTOR = 4
NORMALIZATION_TABLE = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * 32)
)


@dataclass(frozen=True)
class ContainmentConfig:
    """When a document holds an item, and the chance of overlooking one at exactly the threshold."""

    shingle_words: int = 5
    min_percent: int = 70
    miss_chance: float = 1e-6

    @property
    def hash_count(self) -> int:
        share = self.min_percent / 100
        least_jaccard = share / (SEGMENT_FACTOR + 1 - share)
        return math.ceil(math.log(self.miss_chance) / math.log(1 - least_jaccard))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """``(doc_id, text_hash, item_id, containment)`` for each item that a whole text holds.

    Containment is the share of an item's distinct word shingles that the text has, ignoring ASCII
    case and punctuation. A null text, or one shorter than a shingle, neither holds nor is held.
    Repeated items count once. Null ids are reported as such, and ``text_hash`` tells apart the rows
    that share an id. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = select_id_and_text(docs)
    items = items.select(col("item_id").cast("long"), col("text").cast("string"))
    items = checkpoint(items.filter("text IS NOT NULL").distinct())
    size = items.agg(F.sum(octet_length("text") + ITEM_OVERHEAD_BYTES)).first()[0] or 1
    blocks, passes = -(-size // block_bytes), []
    for number in range(blocks):
        block = items.filter(pmod(xxhash64("item_id", "text"), lit(blocks)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(block.toArrow())
        # Given a named column, the generator would get a filter that runs the search once more.
        leaks = inline(_search_block(col("text"), shared, containment))
        passes.append(docs.select("doc_id", xxhash64("text").alias("text_hash"), leaks))
    return reduce(DataFrame.union, passes)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """``doc_id``, ``contaminated``, the leaked ``item_ids`` and their ``max_containment`` per row.

    See :func:`find_leaks`. Repeated rows get equal results. Without items nothing is contaminated.
    """
    return _join_leaks(select_id_and_text(docs), items, containment, "left").selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(max_containment, 0) AS max_containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """The rows of ``docs``, with all columns, in which :func:`find_leaks` finds nothing."""
    return _join_leaks(docs, items, containment, "anti")


def _join_leaks(
    docs: DataFrame, items: DataFrame, containment: ContainmentConfig, how: str
) -> DataFrame:
    text = col("doc_id").alias("holder"), "text_hash"
    ids = sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids")
    most = F.max("containment").alias("max_containment")
    leaks = broadcast_if_small(
        find_leaks(docs, items, containment).groupBy(*text).agg(ids, most)
    )
    same_id = docs["doc_id"].cast("long").eqNullSafe(leaks["holder"])
    return docs.join(
        leaks, same_id & (xxhash64(docs["text"]) == leaks["text_hash"]), how
    )


class SizePartition:
    """The MinHash values of the items that have from ``least`` to twice as many shingles."""

    def __init__(self, sets: Ragged, least: int, hash_count: int):
        self._segment = SEGMENT_FACTOR * least
        self._multipliers = generate_seeds(hash_count).astype(np.uint32) | 1
        members = np.flatnonzero(sets.lengths // least == 1)
        minima = self._minima(
            sets.values, sets.bounds[members], sets.bounds[members + 1]
        )
        order = np.argsort(minima, axis=1)
        self._values = np.take_along_axis(minima, order, axis=1)
        self._items = members[order]

    def candidates(self, documents: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per hash function, the documents and items that agree on its least value."""
        owners, steps = ragged_indices(-(-documents.lengths // self._segment))
        starts = documents.bounds[owners] + steps * self._segment
        minima = self._minima(documents.values, starts, documents.bounds[owners + 1])
        for found, values, items in zip(minima, self._values, self._items, strict=True):
            segments = np.flatnonzero(isin_sorted(found, values))
            firsts = np.searchsorted(values, found[segments])
            hits, ranks = ragged_indices(
                np.searchsorted(values, found[segments], "right") - firsts
            )
            yield owners[segments[hits]], items[firsts[hits] + ranks]

    def _minima(
        self, hashes: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """A row per hash function and a column per segment; a segment ends early at its limit."""
        places = np.minimum(starts + np.arange(self._segment)[:, None], limits - 1)
        segments = hashes.astype(np.uint32)[places]
        return np.stack(
            [(segments * factor).min(axis=0) for factor in self._multipliers]
        )


class ItemIndex:
    """One block of items, ready to be searched for."""

    def __init__(self, texts: Ragged, containment: ContainmentConfig):
        self._containment = containment
        self._sets = distinct(self._shingles(texts))
        powers = {
            1 << (size.bit_length() - 1) for size in self._sets.lengths.tolist() if size
        }
        self._partitions = [
            SizePartition(self._sets, n, containment.hash_count) for n in powers
        ]

    def search(self, texts: Ragged) -> Iterator[list[tuple[int, float]]]:
        """For each text, the index and the exact containment of the items that it holds."""
        documents = self._shingles(texts)
        item_count = len(self._sets.bounds) - 1
        pairs = [np.empty(0, np.int64)]
        for partition in self._partitions:
            pairs += [
                docs * item_count + items
                for docs, items in partition.candidates(documents)
            ]
        docs, items = np.divmod(np.unique(np.concatenate(pairs)), item_count)
        candidates = Ragged(
            items, np.searchsorted(docs, np.arange(len(documents.bounds)))
        )
        for index, count in enumerate(candidates.lengths):
            yield (
                list(self._verify(documents.row(index), candidates.row(index)))
                if count
                else []
            )

    def _verify(
        self, document: np.ndarray, items: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        held = np.sort(document)
        for item in items:
            wanted = self._sets.row(item)
            common = np.count_nonzero(isin_sorted(wanted, held))
            if 100 * common >= self._containment.min_percent * len(wanted):
                yield item, common / len(wanted)

    def _shingles(self, texts: Ragged) -> Ragged:
        return shingles(
            word_hashes(translate_bytes(texts, NORMALIZATION_TABLE)),
            self._containment.shingle_words,
        )


def _search_block(
    text: Column, block: Broadcast, containment: ContainmentConfig
) -> Column:
    @arrow_udf(LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, texts = (
            block.value[name].combine_chunks() for name in ("item_id", "text")
        )
        index = ItemIndex(to_utf8_bytes(texts), containment)
        for batch in batches:
            blocks = to_utf8_bytes(batch).chunks(DOCUMENT_BLOCK_BYTES)
            leaks = [found for documents in blocks for found in index.search(documents)]
            flat = np.array([leak for found in leaks for leak in found]).reshape(-1, 2)
            yield build_struct_lists(
                np.cumsum([0, *map(len, leaks)]),
                item_id=ids.take(flat[:, 0].astype(np.int64)),
                containment=flat[:, 1],
            )

    return search(text)
