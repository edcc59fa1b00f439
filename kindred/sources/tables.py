"""Parquet catalog tables with crash-safe writes.

Spark cannot overwrite a Parquet table that the same query reads, and an interrupted overwrite
loses the existing rows. New data is therefore written to a new version directory, and a single
catalog update then switches the table location. Each table supports one writer at a time.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kindred.runtime import force_shuffle_join
from kindred.sources.files import HadoopFileSystem, VersionedDirectory

ORIGINAL_SUFFIX = "_original"
ACCEPTED = "_accepted"
PARTITION_LIST = "_partitions.json"


class Table:
    """A table that supports atomic full overwrites.

    A non-Parquet table is converted to Parquet on its first overwrite. The original table is
    retained with an ``_original`` suffix.
    """

    def __init__(self, spark: SparkSession, name: str, directory: str, schema: str):
        self.name = name
        self._spark = spark
        self._folder = directory
        self._files = HadoopFileSystem(spark, directory)
        self._snapshots = VersionedDirectory(self._files, f"{directory}/snapshots")
        # Store conversions outside the table directory, which moves if a managed table is renamed.
        self._conversions = VersionedDirectory(
            self._files, f"{directory}.converted", ACCEPTED
        )

        self._blank = f"{directory}/blank"
        self._files.make_folder(self._blank)
        create_table(spark, name, schema, self._blank)
        # Storage is the source of truth: the catalog may be new, or stale after an interrupted job.
        if committed_location := self._recorded_location():
            description = describe_table(spark, name)
            if (
                _is_parquet(description)
                and description.get("location") != committed_location
            ):
                self._point_at(committed_location)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._spark.table(self.name)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and return the new data."""
        if not _is_parquet(describe_table(self._spark, self.name)):
            return self.convert(rows)
        self._point_at(self._snapshots.add(rows.to(self.read().schema)))
        return self.read()

    def convert(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Replace a non-Parquet table with a Parquet table containing ``rows``.

        ``check`` validates the written rows before the commit. If it raises, the table is unchanged.
        """
        schema = self.read().schema
        path = self._conversions.add(rows.to(schema))
        if check:
            check(self._scan([path]))
        self._files.write_text(f"{path}/{ACCEPTED}", "")
        set_aside(self._spark, self.name)
        create_table(self._spark, self.name, schema.toDDL(), path)
        return self.read()

    def _recorded_location(self) -> str | None:
        return self._snapshots.current() or self._conversions.current()

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self.read().schema).parquet(*paths)

    def _point_at(self, path: str) -> None:
        self._spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(path)}"
        )


class KeyedTable(Table):
    """A table that supports streaming upserts by ``key``, rewriting only affected partitions.

    ``partition_expr`` is an integer SQL expression over the key columns, with ``{buckets}`` as a
    placeholder for the bucket count. That count is fixed from the first update until the next full
    overwrite. The table location lists the current directory of each partition, so every batch
    becomes visible to readers atomically.

    Partitions written by this instance are deleted ``kept_versions`` updates after being replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        directory: str,
        schema: str,
        key: Sequence[str],
        partition_expr: str,
        buckets: int,
        kept_versions: int,
    ):
        self._key = list(key)
        self._partition = partition_expr
        self._buckets = buckets
        self._kept_versions = kept_versions
        self._own_versions: set[str] = set()
        self._superseded: deque[list[str]] = deque()
        super().__init__(spark, name, directory, schema)

    def partitions(self) -> dict[int, str]:
        """Map partition IDs to their current directories. Empty before the first update."""
        updates = self._updates()
        if not (version_dir := updates.current()):
            return {}
        manifest = json.loads(self._files.read_text(f"{version_dir}/{PARTITION_LIST}"))
        return {
            int(part): f"{updates.folder}/{path}" for part, path in manifest.items()
        }

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partition IDs for the keys in ``rows``."""
        return {
            part for (part,) in self._placed(rows).select("part").distinct().collect()
        }

    def read_partitions(self, part_ids: Collection[int]) -> DataFrame:
        """Read the given partitions without scanning the others."""
        if not self._updates().current():
            return (
                self._placed(self.read())
                .filter(col("part").isin(*part_ids))
                .drop("part")
            )
        return self._scan(
            [path for part, path in self.partitions().items() if part in part_ids]
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, using a semi join on all of its columns."""
        existing = self.read_partitions(self.partitions_of(keys))
        return existing.join(
            force_shuffle_join(keys.distinct()), keys.columns, "left_semi"
        )

    def upsert(self, rows: DataFrame) -> None:
        """Idempotently upsert materialised ``rows``, replacing all rows with matching keys."""
        if self._updates().current():
            affected_parts = self.partitions_of(rows)
            existing = self.read_partitions(affected_parts)
        else:
            affected_parts, existing = set(), self.read()
        rows = rows.to(existing.schema)
        if existing.inputFiles():
            rows = rows.unionByName(
                existing.join(force_shuffle_join(rows), self._key, "left_anti")
            )
        self.rewrite(affected_parts, rows)

    def rewrite(self, part_ids: Collection[int], rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``part_ids``."""
        updates = self._updates()
        old_paths = self.partitions()
        version_dir = updates.unused()
        partitioned = self._placed(rows.to(self.read().schema)).repartition("part")
        partitioned.write.partitionBy("part").parquet(version_dir)
        self._own_versions.add(version_dir)

        paths = {part: path for part, path in old_paths.items() if part not in part_ids}
        for name in self._files.subfolders(version_dir):
            paths[int(name.removeprefix("part="))] = f"{version_dir}/{name}"
        manifest = {
            part: path.removeprefix(f"{updates.folder}/")
            for part, path in paths.items()
        }
        self._files.write_text(f"{version_dir}/{PARTITION_LIST}", json.dumps(manifest))
        self._point_at(self._recorded_location())
        self._expire(
            [path for part, path in old_paths.items() if paths.get(part) != path]
        )

    def _recorded_location(self) -> str | None:
        updates = self._updates()
        if not updates.current():
            return super()._recorded_location()
        paths = [
            path.removeprefix(f"{updates.folder}/")
            for path in self.partitions().values()
        ]
        return f"{updates.folder}/{{{','.join(paths)}}}" if paths else self._blank

    def _updates(self) -> VersionedDirectory:
        """Return the directory of updates since the last full overwrite, named by bucket count."""
        snapshot = (self._snapshots.current() or self._blank).rpartition("/")[2]
        parent = f"{self._folder}/updates/{snapshot}"
        [buckets] = self._files.subfolders(parent) or [self._buckets]
        return VersionedDirectory(self._files, f"{parent}/{buckets}", PARTITION_LIST)

    def _placed(self, rows: DataFrame) -> DataFrame:
        buckets = self._updates().folder.rpartition("/")[2]
        return rows.withColumn("part", expr(self._partition.format(buckets=buckets)))

    def _expire(self, superseded_paths: list[str]) -> None:
        self._superseded.append(superseded_paths)
        while len(self._superseded) > self._kept_versions:
            for path in self._superseded.popleft():
                version_dir = path.rpartition("/")[0]
                if version_dir in self._own_versions:
                    is_last_partition = len(self._files.subfolders(version_dir)) == 1
                    self._files.delete(version_dir if is_last_partition else path)


class PartitionedTable:
    """A table that uses dynamic partition overwrite to make writes idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: str,
        partition_by: Sequence[str],
    ):
        self.name = name
        self._spark = spark
        if spark.catalog.tableExists(name):
            return
        fs = HadoopFileSystem(spark, path)
        fs.make_folder(path)
        columns = ", ".join(partition_by)
        clauses = (
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({columns})"
        )
        create_table(spark, name, schema, path, clauses)
        if fs.subfolders(path):
            spark.catalog.recoverPartitions(name)

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self._spark.table(self.name)

    def write_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        rows.select(self.read().columns).write.insertInto(self.name, overwrite=True)
        self._spark.catalog.refreshTable(self.name)

    def clear_partition(self, spec: dict[str, object]) -> None:
        """Truncate one partition. ``spec`` must give a value for every partition column."""
        spec_sql = ", ".join(
            f"{column} = {quote_sql_string(str(value))}"
            for column, value in spec.items()
        )
        self._spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({spec_sql}) SELECT * FROM {{nothing}}",
            nothing=self._spark.createDataFrame([], self.read().drop(*spec).schema),
        )


def create_table(
    spark: SparkSession, name: str, schema: str, path: str, clauses: str = ""
) -> None:
    """Create an external Parquet table at ``path`` if the table does not already exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {clauses} "
        f"LOCATION {quote_sql_string(path)}"
    )


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata."""
    [[description]] = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
    return json.loads(description)


def set_aside(spark: SparkSession, name: str) -> None:
    """Rename a table with the ``_original`` suffix so that a replacement can use its name."""
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}{ORIGINAL_SUFFIX}")


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_parquet(description: dict) -> bool:
    return description.get("provider", "").lower() == "parquet"
