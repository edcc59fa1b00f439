"""Token counts per document section, computed from the tokens' character offsets.

Encoding sections separately would count tokens that the model never sees, since a token can span a
boundary. Instead, each document is encoded once and its token spans are joined to the section
intervals. Both are ordered within a row, so the join is a binary search and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
    substring_index,
)

from kindred.llm.arrays import lengths_to_offsets, build_struct_lists
from kindred.llm.encoding import BLOCK_BYTES, Encoder, broadcast_tokenizer
from kindred.llm.texts import select_id_and_text, to_utf8_bytes
from kindred.runtime import limit_arrow_batch_size

SECTIONS_SCHEMA = "array<struct<name: string, start: long, stop: long>>"
SECTION_COUNTS_SCHEMA = (
    "struct<name: string, start: long, stop: long, n_tokens: long, n_crossing: long>"
)
RESULT_SCHEMA = (
    f"doc_id long, n_chars long, n_tokens long, sections array<{SECTION_COUNTS_SCHEMA}>"
)
# Each rule returns the character position used to assign a token to a section.
TOKEN_ASSIGNMENT_RULES = {
    "first": lambda starts, stops: starts,
    "middle": lambda starts, stops: (starts + stops - 1) // 2,
    "last": lambda starts, stops: stops - 1,
}


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: Literal["first", "middle", "last"] = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``n_tokens`` and ``sections`` with counts for each input row.

    ``sections`` is an array of ``(name, start, stop)`` with zero-based, half-open character ranges.
    Each section gains ``n_tokens`` and ``n_crossing``, the number of tokens only partly inside it.
    A token is assigned by its ``first``, ``middle`` or ``last`` character. The middle rule picks
    the side containing most of the token, with ties going to the earlier one. Sections may overlap
    or leave gaps; if they partition the text, their counts sum to the document total.

    Null text and null sections are treated as empty, and a null start or stop defaults to that end
    of the text. Each row is processed independently and in full, so null and duplicate ids pass
    through. Columns that ``sections`` does not reference are ignored.
    """
    get_assignment_positions = TOKEN_ASSIGNMENT_RULES[rule]
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        for batch in batches:
            for texts in to_utf8_bytes(batch["text"]).chunks(BLOCK_BYTES):
                rows = batch[: len(texts.lengths)]
                batch = batch[len(texts.lengths) :]
                starts, stops, text_bounds = encoder.spans(texts)
                token_offsets = (
                    starts.values,
                    stops,
                    get_assignment_positions(starts.values, stops),
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "n_chars": np.diff(text_bounds),
                        "n_tokens": starts.lengths,
                        "sections": _count_section_tokens(
                            rows["sections"], text_bounds, *token_offsets
                        ),
                    }
                )

    return select_id_and_text(
        docs, sections.cast(SECTIONS_SCHEMA).alias("sections")
    ).mapInArrow(count_partition_tokens, RESULT_SCHEMA)


def lead_and_body_sections(text: Column) -> Column:
    """Split a text into two sections: the first line, including its newline, and the rest."""
    boundary = length(substring_index(coalesce(text, lit("")), "\n", 1)) + 1
    return array(
        _section("lead", lit(0), boundary), _section("body", boundary, length(text))
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns and return the text along with one section per field.

    Null fields are treated as empty. Each separator belongs to the preceding field.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    boundaries = accumulate(
        (length(value) + len(separator) for value in values), initial=lit(0)
    )
    sections = [
        _section(name, *span)
        for name, span in zip(fields, pairwise(boundaries), strict=True)
    ]
    return concat_ws(separator, *values), array(*sections)


def _section(name: str, start: Column, stop: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), stop.alias("stop"))


def _count_section_tokens(
    sections: pa.ListArray,
    text_bounds: np.ndarray,
    token_starts: np.ndarray,
    token_stops: np.ndarray,
    token_positions: np.ndarray,
) -> pa.ListArray:
    counts = sections.value_lengths().fill_null(0).to_numpy()
    flat_sections = sections.flatten()
    text_offsets = np.repeat(text_bounds[:-1], counts)
    lengths = np.repeat(np.diff(text_bounds), counts)
    names, starts, stops = flat_sections.flatten()
    starts = text_offsets + np.clip(starts.fill_null(0).to_numpy(), 0, lengths)
    stops = stops.fill_null(np.iinfo(np.int64).max).to_numpy()
    stops = np.maximum(text_offsets + np.clip(stops, 0, lengths), starts)

    num_overlapping = np.searchsorted(token_starts, stops) - np.searchsorted(
        token_stops, starts, "right"
    )
    num_contained = np.searchsorted(token_stops, stops, "right") - np.searchsorted(
        token_starts, starts
    )
    return build_struct_lists(
        lengths_to_offsets(counts),
        name=names,
        start=starts - text_offsets,
        stop=stops - text_offsets,
        n_tokens=np.searchsorted(token_positions, stops)
        - np.searchsorted(token_positions, starts),
        n_crossing=np.where(
            starts < stops, num_overlapping - np.maximum(num_contained, 0), 0
        ),
    )
