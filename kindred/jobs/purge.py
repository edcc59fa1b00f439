"""Delete accounts from every data store that could be used to rebuild their ratings."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kindred.operators.events import decode
from kindred.operators.relational import summarise
from kindred.runtime import broadcast_if_small, checkpoint, repartition_by_keys
from kindred.sources.files import HadoopFileSystem, VersionedDirectory
from kindred.sources.landing import LandingZone
from kindred.sources.task_files import TaskFolder
from kindred.sources.warehouse import BATCH_PARTITION_COLUMNS, Warehouse

LANDED_LINE_SCHEMA = pa.schema({"name": pa.string(), "line": pa.binary()})
LINES_PER_BATCH = 10_000
APPLIED_MARKER = "_applied"


def purge_accounts(
    accounts: DataFrame, warehouse: Warehouse, zone: LandingZone
) -> DataFrame:
    """Delete each ``user_name`` in ``accounts`` from the base table, batch table and landing files.

    Returns ``(store, segment, removed_rows, removed_accounts, kept_rows)`` for the base table, each
    batch date and each landing folder that had rows. ``kept_rows`` is counted after the purge.

    Only affected tables, partitions and files are rewritten. An interruption loses no other rows,
    and a rerun completes the purge. Superseded base versions are no longer read but remain on disk.
    """
    accounts = broadcast_if_small(summarise(accounts, ["user_name"], doomed="true"))
    reports = (
        _purge_base(accounts, warehouse).withColumn("store", lit("base")),
        _purge_batches(accounts, warehouse).withColumn("store", lit("batch")),
        _purge_landing(accounts, zone).withColumn("store", lit("landing")),
    )
    report = reports[0].union(reports[1]).union(reports[2])
    return checkpoint(report.selectExpr("store", "* EXCEPT (store)"))


def _flag_for_deletion(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return df.join(accounts, "user_name", "left").fillna(False, ["doomed"])


def _build_purge_report(removed_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Aggregate removed ``(segment, user_name, rows)`` and retained ``(segment)`` rows by segment."""
    return (
        summarise(
            removed_df,
            ["segment"],
            removed_rows="sum(rows)",
            removed_accounts="count(DISTINCT user_name)",
        )
        .join(
            summarise(retained_df, ["segment"], kept_rows="count(*)"), "segment", "full"
        )
        .fillna(0)
    )


def _purge_base(accounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    base = warehouse.base()
    segment_sql = "'all' AS segment"
    flagged_df = _flag_for_deletion(base.read(), accounts)
    removed_df = checkpoint(
        summarise(flagged_df.filter("doomed"), ["user_name"], rows="count(*)")
    )
    if not removed_df.isEmpty():
        base.replace(flagged_df.filter("NOT doomed"))
    return _build_purge_report(
        removed_df.selectExpr("*", segment_sql), base.read().selectExpr(segment_sql)
    )


def _purge_batches(accounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Purge batch partitions, journaling retained rows first because the overwrite is in place."""
    batches = warehouse.batches()
    segment_sql = "string(dt) AS segment"
    journal = VersionedDirectory(warehouse.files, f"{warehouse.root}/_purges")
    _apply_journal(warehouse, journal)

    flagged_df = _flag_for_deletion(batches.read(), accounts)
    removed_df = summarise(
        flagged_df.filter("doomed"),
        [*BATCH_PARTITION_COLUMNS, "user_name"],
        rows="count(*)",
    )
    removed_df = checkpoint(removed_df)
    affected_partitions = summarise(removed_df, BATCH_PARTITION_COLUMNS, doomed="true")
    if day_keys := [partition.day_key for partition in affected_partitions.collect()]:
        retained_df = flagged_df.filter(~col("doomed") & col("day_key").isin(day_keys))
        journal.add(
            retained_df.unionByName(affected_partitions, allowMissingColumns=True)
        )
        _apply_journal(warehouse, journal)
    return _build_purge_report(
        removed_df.selectExpr("*", segment_sql), batches.read().selectExpr(segment_sql)
    )


def _apply_journal(warehouse: Warehouse, journal: VersionedDirectory) -> None:
    """Apply any pending entry: retained rows plus one ``doomed`` sentinel per affected partition."""
    entry_path = journal.current()
    if not entry_path or warehouse.files.exists(f"{entry_path}/{APPLIED_MARKER}"):
        return
    entry_df = warehouse.spark.read.parquet(entry_path)
    batches = warehouse.batches()
    batches.write_partitions(entry_df.filter("NOT doomed"))
    empty_partitions = (
        summarise(entry_df, BATCH_PARTITION_COLUMNS, empty="every(doomed)")
        .filter("empty")
        .drop("empty")
    )
    for partition in empty_partitions.collect():
        batches.clear_partition(partition.asDict())
    warehouse.files.make_folder(f"{entry_path}/{APPLIED_MARKER}")


def _purge_landing(accounts: DataFrame, zone: LandingZone) -> DataFrame:
    """Purge landing files, matching lines by hash rather than position so task retries are safe."""
    spark = accounts.sparkSession
    landing_path = HadoopFileSystem(spark, zone.folder).absolute(zone.folder)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = TaskFolder(landing_path)
        for folder in _values(batches):
            yield pa.record_batch(
                {"name": pa.array(root.names_under(folder), pa.string())}
            )

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = TaskFolder(landing_path)
        lines = ((name, line) for name in _values(batches) for line in root.lines(name))
        for chunk in batched(lines, LINES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), schema=LANDED_LINE_SCHEMA
            )

    def rewrite_file(matches: pa.Table) -> pa.Table:
        root = TaskFolder(landing_path)
        name = matches["name"][0].as_py()
        purge_digests = set(matches["digest"].to_pylist())
        root.write(
            name,
            (
                line
                for line in root.lines(name)
                if sha256(line).digest() not in purge_digests
            ),
        )
        return pa.table({"name": [name]})

    folders = spark.createDataFrame(
        pa.table({"name": pa.array(zone.folder_names(), pa.string())})
    )
    file_names = checkpoint(folders.mapInArrow(list_files, "name string"))
    lines = repartition_by_keys(file_names, "name").mapInArrow(
        read_lines, "name string, line binary"
    )
    events = decode(lines.selectExpr("name", "string(line) AS line"), "line")
    matches = events.join(accounts, "user_name").selectExpr(
        "*", "unhex(sha2(line, 256)) AS digest"
    )
    matches = checkpoint(
        summarise(matches, ["name", "digest", "user_name"], rows="count(*)")
    )
    rewritten = (
        repartition_by_keys(matches, "name")
        .groupBy("name")
        .applyInArrow(rewrite_file, "name string")
    )
    rewritten.write.save(format="noop", mode="append")
    return _build_purge_report(
        _exclude_compacted_files(matches), _exclude_compacted_files(lines)
    )


def _exclude_compacted_files(df: DataFrame) -> DataFrame:
    """Exclude compacted copies in nested folders, which are purged but must not be counted twice."""
    landed_df = df.filter("size(split(name, '/')) = 2")
    return landed_df.selectExpr("*", "substring_index(name, '/', 1) AS segment")


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch["name"].to_pylist()
