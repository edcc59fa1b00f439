"""Read CSV files in parallel splits, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task and loses the lines after an unclosed quote.
This module reads files of any size as plain lines and reassembles only the few lines that belong
to multiline records. It checkpoints only split metadata rather than the full data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, substring_index

from kindred.operators.relational import summarise
from kindred.runtime import (
    broadcast_if_small,
    broadcast_if_within_limit,
    checkpoint,
    force_shuffle_join,
)
from kindred.sources.files import pin_file_splits, scan_position, unescape_path

# A multiline record's first line ends inside a quoted field, and its last line starts inside one.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
FIRST_LINE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
LAST_LINE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_CELL_PATTERN})*+\r?\z'

SPLIT_KEY = ["file", "block"]
LINE_KEY = ["file", "number"]
LINES_PER_CHUNK = 1_000_000
_IS_CONTINUATION = "number > first_line"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class CsvRecords:
    """Raw records of the CSV files under ``path``, including headers and blank lines.

    ``rows`` has ``file``, ``file_name``, ``position``, ``first_line`` (the record's starting line
    number in its file) and ``line``, the raw text without its line terminator. ``headers`` has each
    ``file`` and its first ``line``. A line whose quote is never closed is treated as one record.

    Reassembling multiline records takes an extra scan. Callers that read only the leading fields
    can pass their count as ``field_count``. Unless one of those fields contains a line break, the
    extra scan is then skipped and ``line`` holds only the first line of each record.
    """

    def __init__(
        self, spark: SparkSession, path: str | list[str], field_count: int | None = None
    ):
        pin_file_splits(spark)
        scan = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        lines = scan.select(
            scan_position(F.col("_metadata.file_path")).alias("position"), "value"
        )
        lines = lines.selectExpr("position.*", "position", "value AS line")
        split_stats = checkpoint(_summarise_splits(lines, field_count))
        self.split_count, edge_count = split_stats.selectExpr(
            "count(*)", "sum(size(edges))"
        ).first()
        self.headers = split_stats.filter("block = 0").selectExpr(
            "file", _strip_carriage_return("opening")
        )

        split_offsets = broadcast_if_within_limit(
            _placed(split_stats), self.split_count
        )
        lines = _with_line_numbers(lines, split_offsets)
        self._spanned = lines.selectExpr(
            "file", "number", "number AS first_line"
        ).limit(0)
        if edge_count:
            self._spanned = broadcast_if_small(
                _find_multiline_spans(split_stats, split_offsets)
            )
        if (
            edge_count
            and field_count
            and self._spanned.filter("breaks_early").isEmpty()
        ):
            records = _exclude_lines(lines, self._spanned.filter(_IS_CONTINUATION))
        else:
            records = _assemble_records(lines, self._spanned)
        self.rows = records.selectExpr(
            "* EXCEPT (line)", _strip_carriage_return("line")
        )

    def numbered(self, records: DataFrame) -> DataFrame:
        """Add ``line_no``, the 1-based record number within the file, to a subset of ``rows``."""
        continuation_lines = self._spanned.filter(_IS_CONTINUATION)
        flagged_lines = records.unionByName(
            continuation_lines.selectExpr("file", "number AS first_line", "1 AS skip"),
            allowMissingColumns=True,
        ).selectExpr("*", f"first_line DIV {LINES_PER_CHUNK} AS chunk")
        chunk_offsets = summarise(
            flagged_lines, ["file", "chunk"], skips="count(skip)"
        ).selectExpr(
            "file",
            "chunk",
            "sum(skips) OVER (PARTITION BY file ORDER BY chunk) - skips AS earlier",
        )
        running_skips = (
            "count(skip) OVER (PARTITION BY file, chunk ORDER BY first_line)"
        )
        return (
            flagged_lines.join(force_shuffle_join(chunk_offsets), ["file", "chunk"])
            .selectExpr(
                *records.columns,
                "skip",
                f"first_line - earlier - {running_skips} AS line_no",
            )
            .filter("skip IS NULL")
            .drop("skip")
        )


def _summarise_splits(lines: DataFrame, field_count: int | None) -> DataFrame:
    """Return each split's line count and ``edges``: lines with an odd quote count, last first."""
    has_odd_quotes = (
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
    )
    quote_flags = f"line RLIKE r'{FIRST_LINE_PATTERN}' AS opens, line RLIKE r'{LAST_LINE_PATTERN}' AS closes"
    lacks_fields = (
        rf"line NOT RLIKE r'\A(?:{_CELL_PATTERN},){{{field_count}}}'"
        if field_count
        else "true"
    )
    edge_struct = f"struct(row, {quote_flags}, {lacks_fields} AS breaks_early)"
    return summarise(
        lines,
        SPLIT_KEY,
        first_row="min(row)",
        size="count(*)",
        opening="min_by(line, row)",
        edges=f"sort_array(collect_list(if({has_odd_quotes}, {edge_struct}, NULL)), false)",
    )


def _placed(split_stats: DataFrame) -> DataFrame:
    """Compute line offsets and cross-split edge state. ``row + shift`` is the file line number."""
    over_later_splits = (
        f"OVER (PARTITION BY file ORDER BY block DESC {_PRECEDING_ROWS_FRAME})"
    )
    parities = f"transform(edges, (edge, index) -> {_build_start_parity_sql('edge.opens', 'edge.closes', 'index')})"
    return (
        split_stats.selectExpr(
            *SPLIT_KEY,
            "first_row",
            "size",
            "size(edges) AS edge_count",
            "array_min(edges.row) AS top_edge",
            f"array_max({parities}) AS phase",
        )
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY file ORDER BY block) - size - first_row + 1 AS shift",
            f"nvl(sum(edge_count) {over_later_splits}, 0) AS later_edges",
        )
        .selectExpr(
            *SPLIT_KEY,
            "first_row",
            "size",
            "shift",
            "later_edges",
            f"max(later_edges + phase) {over_later_splits} AS later_phase",
            f"min(top_edge + shift) {over_later_splits} AS later_edge",
        )
        .withColumn("file_name", unescape_path(substring_index("file", "/", -1)))
    )


def _build_start_parity_sql(opens: str, closes: str, rank: str) -> str:
    """Build SQL for the rank parity of record starts before an edge, or NULL if it is ambiguous."""
    return f"if({opens} AND {closes}, NULL, {rank} + int({closes}))"


def _find_multiline_spans(
    split_stats: DataFrame, split_offsets: DataFrame
) -> DataFrame:
    """Return ``(file, number, first_line, breaks_early)`` for each line of a multiline record.

    A multiline record starts and ends on consecutive edges. An edge's quote pattern nearly always
    identifies it as a start or an end, so a stray quote does not corrupt other records. Ambiguous
    edges are paired by counting back from the next unambiguous edge in the file.
    """
    reverse_window = "PARTITION BY file, block ORDER BY index"
    edge_parity = _build_start_parity_sql("opens", "closes", "later_edges + index")
    next_parity = f"max({edge_parity}) OVER ({reverse_window} {_PRECEDING_ROWS_FRAME})"
    return (
        split_stats.selectExpr(*SPLIT_KEY, "posexplode(edges) AS (index, edge)")
        .select(*SPLIT_KEY, "index", "edge.*")
        .join(split_offsets, SPLIT_KEY)
        .selectExpr(
            "*",
            "row + shift AS first_line",
            f"nvl(lag(row) OVER ({reverse_window}) + shift, later_edge) AS last_line",
            f"coalesce({next_parity}, later_phase, -1) AS phase",
        )
        .filter("opens AND (phase + later_edges + index) % 2 = 0")
        .withColumn("number", explode(sequence("first_line", "last_line")))
        .select("file", "number", "first_line", "breaks_early")
    )


def _with_line_numbers(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    is_in_split = "row - first_row BETWEEN 0 AND size - 1"
    error_expr = "raise_error('The files or their splits changed while they were read')"
    return lines.join(split_offsets, SPLIT_KEY, "left").selectExpr(
        "file",
        "file_name",
        "position",
        "line",
        f"if({is_in_split}, row + shift, {error_expr}) number",
    )


def _exclude_lines(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    return lines.join(excluded, LINE_KEY, "left_anti").withColumnRenamed(
        "number", "first_line"
    )


def _assemble_records(lines: DataFrame, multiline_spans: DataFrame) -> DataFrame:
    multiline_records = summarise(
        lines.join(multiline_spans, LINE_KEY),
        ["file", "file_name", "first_line"],
        position="min(position)",
        line=r"array_join(sort_array(collect_list(struct(number, line))).line, '\n')",
    )
    return _exclude_lines(lines, multiline_spans).unionByName(multiline_records)


def _strip_carriage_return(col: str) -> str:
    return rf"if(endswith({col}, '\r'), left({col}, length({col}) - 1), {col}) AS line"
