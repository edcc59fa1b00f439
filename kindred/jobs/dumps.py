"""Jobs that convert the raw ratings dump, replay it as events and quarantine invalid lines."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kindred.operators.events import (
    EVENT_CELL_COUNT,
    filter_valid_records,
    rejected,
    validate_records,
    to_messages,
)
from kindred.operators.ranking import rank_all
from kindred.operators.relational import summarise
from kindred.runtime import broadcast_if_within_limit, checkpoint
from kindred.schemas import DUMP_CELLS, EVENT_COLUMNS
from kindred.sources.csv_files import (
    IS_SKIPPED,
    read_by_position,
    with_cells,
    cast_numeric_cells,
)
from kindred.sources.csv_splits import CsvRecords
from kindred.sources.topic import Topic
from kindred.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_lines"
REJECT_COLUMNS = ["file_name", "line_no", "reason", "line"]


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the dump's CSV files with all fields as strings."""
    return read_by_position(spark, path, list(DUMP_CELLS))


def convert_dump(
    warehouse: Warehouse, path: str, table: str = "list_entries"
) -> DataFrame:
    """Write all columns of the dump to a typed table. Invalid values become null."""
    typed_df = cast_numeric_cells(read_dump(warehouse.spark, path), DUMP_CELLS)
    return warehouse.store(table, typed_df.select("file_name", *DUMP_CELLS))


def publish_dump(
    spark: SparkSession, path: str, topic: Topic, keep_order: bool = False
) -> int:
    """Publish the dump's valid lines to ``topic``, then log and return the invalid line count.

    With ``keep_order``, a directory-backed topic gets one partition per file, with line numbers
    as offsets.
    """
    records = CsvRecords(spark, path, EVENT_CELL_COUNT)
    error_metrics = Observation()
    validated_df = _parse_and_validate(
        records.rows.filter(f"NOT {IS_SKIPPED}")
    ).observe(
        error_metrics,
        expr("count(reason) AS lines"),
        expr("min(file_name || ': ' || reason) AS example"),
    )
    events_df = filter_valid_records(validated_df)
    topic.publish(to_messages(_placed(events_df, records) if keep_order else events_df))

    if error_metrics.get["lines"]:
        LOG.warning(
            "Skipped %(lines)d bad lines, such as one in %(example)s", error_metrics.get
        )
    return error_metrics.get["lines"]


def publish_with_quarantine(
    warehouse: Warehouse, path: str, topic: Topic, table: str = QUARANTINE_TABLE
) -> None:
    """Publish the dump in source order and account for every line, parsing it only once.

    Invalid lines overwrite ``table``. ``<table>_tally`` holds line counts by file and ``outcome``:
    ``skipped``, ``published`` or a rejection reason. Both tables are written before publishing.
    """
    records = CsvRecords(warehouse.spark, path)
    validated_df = checkpoint(
        _parse_and_validate(records.rows)
        .selectExpr(
            "*", f"if({IS_SKIPPED}, 'skipped', nvl(reason, 'published')) AS outcome"
        )
        .withColumn("line", expr("if(reason IS NULL, NULL, line)"))
        .select(*records.rows.columns, *EVENT_COLUMNS, "reason", "outcome")
    )
    rejected_df = validated_df.filter("outcome NOT IN ('skipped', 'published')")
    quarantined_df = warehouse.store(
        table, records.numbered(rejected_df).select(REJECT_COLUMNS)
    )
    if rejected_count := quarantined_df.count():
        LOG.warning(
            "Skipped %d bad lines; they are in the table %s", rejected_count, table
        )
    counts_df = summarise(validated_df, ["file_name", "outcome"], line_count="count(*)")
    warehouse.store(f"{table}_tally", counts_df)
    topic.publish(
        to_messages(_placed(validated_df.filter("outcome = 'published'"), records))
    )


def quarantine_dump(
    warehouse: Warehouse, path: str, table: str = QUARANTINE_TABLE
) -> DataFrame:
    """Write the dump's invalid records verbatim to the quarantine table."""
    records = CsvRecords(warehouse.spark, path)
    validated_df = _parse_and_validate(records.rows.filter(f"NOT {IS_SKIPPED}"))
    rejected_df = checkpoint(
        rejected(validated_df).select(*records.rows.columns, "reason")
    )
    return warehouse.store(table, records.numbered(rejected_df).select(REJECT_COLUMNS))


def quarantine_rejects(
    warehouse: Warehouse, records_df: DataFrame, table: str = QUARANTINE_TABLE
) -> DataFrame:
    """Quarantine invalid records from input that is already parsed and has a ``line_no``."""
    return warehouse.store(
        table, rejected(validate_records(records_df)).select(REJECT_COLUMNS)
    )


def _parse_and_validate(records_df: DataFrame) -> DataFrame:
    return validate_records(with_cells(records_df, list(DUMP_CELLS)))


def _placed(events_df: DataFrame, records: CsvRecords) -> DataFrame:
    partitions_df = rank_all(records.headers.select("file"), ["file"]).toDF(
        "file", "partition_no"
    )
    events_df = events_df.join(
        broadcast_if_within_limit(partitions_df, records.split_count), "file"
    )
    return events_df.withColumnRenamed("first_line", "offset_no")
