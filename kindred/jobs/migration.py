"""Migrate a legacy warehouse of text tables that has one table per daily batch."""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kindred.functions.days import day_key_to_date, parse_day_key
from kindred.jobs.daily import merge_days, store_suggestions
from kindred.operators.relational import summarise
from kindred.runtime import run_concurrently
from kindred.schemas import EVENT_COLUMNS
from kindred.sources.files import scan_position
from kindred.sources.tables import ORIGINAL_SUFFIX
from kindred.sources.warehouse import Warehouse


def migrate(warehouse: Warehouse) -> list[str]:
    """Convert the database's text tables, merge their daily batches and store new suggestions.

    Every table keeps its name and schema. Each copy is validated before it replaces the original,
    which is retained with an ``_original`` suffix. Daily batches move into the partitioned batch
    table and are replaced by views of the same name. Returns the view names.

    The migration is idempotent: a rerun resumes after an interruption and is a no-op once complete.
    """
    source_tables = {
        name.removesuffix(ORIGINAL_SUFFIX): name for name in warehouse.text_tables()
    }
    day_keys = {
        name: key for name in source_tables if (key := _table_day_key(warehouse, name))
    }
    non_batch_tables = [name for name in source_tables if name not in day_keys]
    run_concurrently(
        warehouse.spark,
        lambda n: _convert_table(warehouse, n, source_tables[n]),
        non_batch_tables,
    )
    _load_batches(
        warehouse,
        {name: key for name, key in day_keys.items() if source_tables[name] == name},
    )
    warehouse.name_batches(day_keys.values())

    marker_dir = f"{warehouse.root}/_migrated"
    if pending := source_tables.keys() - set(warehouse.files.subfolders(marker_dir)):
        merge_days(
            warehouse,
            [parse_day_key(day_keys[name]) for name in pending if name in day_keys],
        )
        store_suggestions(warehouse)
        # Write markers oldest first, so an interruption leaves only the latest days to re-merge.
        for name in sorted(pending):
            warehouse.files.make_folder(f"{marker_dir}/{name}")
    return sorted(day_keys)


def require_same_rows(original: DataFrame, copy: DataFrame) -> None:
    """Raise ValueError unless both DataFrames contain the same rows, including duplicates."""
    signed_rows = original.selectExpr("struct(*) AS row", "1 AS side").union(
        copy.select(original.columns).selectExpr("struct(*)", "-1")
    )
    if (
        mismatch := summarise(signed_rows, ["row"], surplus="sum(side)")
        .filter("surplus != 0")
        .first()
    ):
        raise ValueError(
            f"The converted table differs from its original in {mismatch.row}"
        )


def _table_day_key(warehouse: Warehouse, table: str) -> str | None:
    date_match = re.fullmatch(
        rf"{warehouse.settings.batch_table}_(\d\d)(\d\d)(\d\d)", table
    )
    day_key = "-".join(date_match.groups()) if date_match else ""
    return day_key if parse_day_key(day_key) else None


def _convert_table(warehouse: Warehouse, name: str, original_name: str) -> None:
    original = warehouse.read(original_name)
    table = warehouse.table(name, original.schema.toDDL())
    if original_name == name:
        table.convert(original, check=lambda copy: require_same_rows(original, copy))


def _load_batches(warehouse: Warehouse, day_keys: dict[str, str]) -> None:
    """Copy text batches into the batch table in file order, then rename the source tables."""

    def union_batches(read: Callable[[str], DataFrame]) -> DataFrame:
        daily_dfs = (
            read(name).withColumn("day_key", lit(key)) for name, key in day_keys.items()
        )
        return reduce(DataFrame.unionByName, daily_dfs)

    if not day_keys:
        return
    seq_col = scan_position(col("_metadata.file_path")).alias("seq")
    events = union_batches(
        lambda name: warehouse.read_files(name).select(*EVENT_COLUMNS, seq_col)
    )
    batches = warehouse.batches()
    batches.write_partitions(events.withColumn("dt", day_key_to_date("day_key")))
    loaded_df = batches.read().filter(col("day_key").isin(*day_keys.values()))
    require_same_rows(union_batches(warehouse.read), loaded_df)
    for name in day_keys:
        warehouse.set_aside(name)
