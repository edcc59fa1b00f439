"""CSV readers for the ratings dump and personal lists.

Fields are read as strings and cast later, because the jobs differ in what they accept as a
number. Every reader returns the requested columns alongside those of
:attr:`kindred.sources.csv_splits.CsvRecords.rows`. Sorting by ``position`` restores dump order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline, isnull, struct, when

from kindred.functions.numbers import parse_strict_int
from kindred.runtime import broadcast_if_within_limit
from kindred.sources.csv_splits import CsvRecords

# Quotes are escaped by doubling, whitespace is preserved, and extra fields are tolerated.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": "1000000",
}
IS_BLANK = r"btrim(line, ' \r\n') = ''"
IS_SKIPPED = f"(first_line = 1 OR {IS_BLANK})"


def read_by_position(
    spark: SparkSession, path: str | list[str], cols: list[str]
) -> DataFrame:
    """Read CSV files with a header, mapping their leading fields to ``cols`` by position.

    Missing fields are null, extra fields are ignored and blank lines are skipped.
    """
    return with_cells(CsvRecords(spark, path).rows.filter(f"NOT {IS_SKIPPED}"), cols)


def read_by_header(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Read CSV files, resolving ``cols`` by name against each file's own header.

    Column order may differ between files. Columns missing from a file are null.
    """
    records = CsvRecords(spark, path)
    max_fields = (
        records.headers.selectExpr("max(size(split(line, ',')))").first()[0] or 1
    )
    raw_cols = [f"cell_{index}" for index in range(max_fields)]
    array_expr = f"array({', '.join(raw_cols)})"
    index_exprs = [
        f"int(array_position({array_expr}, '{col}')) - 1 AS {col}" for col in cols
    ]
    header_indexes = with_cells(records.headers, raw_cols).selectExpr(
        "file", *index_exprs
    )
    return (
        with_cells(records.rows.filter(f"NOT {IS_SKIPPED}"), raw_cols)
        .selectExpr(*records.rows.columns, f"{array_expr} AS slots")
        .join(broadcast_if_within_limit(header_indexes, records.split_count), "file")
        .selectExpr(
            *records.rows.columns, *(f"get(slots, {col}) AS {col}" for col in cols)
        )
    )


def split_lines(lines: DataFrame, cols: list[str]) -> DataFrame:
    """Parse raw ``(line_no, line)`` records into ``cols``, skipping headers and blank lines."""
    return with_cells(lines.filter(f"line_no != 1 AND NOT {IS_BLANK}"), cols)


def with_cells(records: DataFrame, cols: list[str]) -> DataFrame:
    """Add the leading CSV fields of each ``line`` as string columns named ``cols``."""
    schema = ", ".join(f"{col} string" for col in cols)
    # Fast path: most lines have no quotes, and splitting on commas is far cheaper than CSV parsing.
    split_expr = f"""if(contains(line, '"'), NULL, split(line, ',', {len(cols) + 1})) AS pieces"""
    fields = [
        expr(f"nullif(get(pieces, {i}), '') AS {col}") for i, col in enumerate(cols)
    ]
    row = when(isnull("pieces"), from_csv("line", schema, DIALECT)).otherwise(
        struct(fields)
    )
    # A generator is evaluated once per row; a plain column would be parsed again by each filter.
    return records.selectExpr("*", split_expr).select(
        *records.columns, inline(array(row))
    )


def cast_numeric_cells(records: DataFrame, dtypes: dict[str, str]) -> DataFrame:
    """Cast numeric columns, nulling values that are not plain 32-bit integers. Keeps all rows."""
    int_cols = {
        col: parse_strict_int(col) for col, dtype in dtypes.items() if dtype == "int"
    }
    return records.withColumns(
        int_cols | {"anime_id": int_cols["anime_id"].cast("bigint")}
    )
