"""Access to a deployment's database and tables."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kindred import schemas
from kindred.runtime import run_concurrently
from kindred.settings import Settings
from kindred.sources import tables
from kindred.sources.files import SUCCESS_MARKER, HadoopFileSystem, VersionedDirectory
from kindred.sources.tables import KeyedTable, PartitionedTable, Table, quote_sql_string

DAILY_BATCH_SCHEMA = (
    f"{schemas.EVENT_SCHEMA}, seq struct<file: string, block: bigint, row: bigint>, "
    "dt date, day_key string"
)
BATCH_PARTITION_COLUMNS = ["dt", "day_key"]
USER_BUCKET_EXPR = "pmod(xxhash64(user_name), {buckets})"
# CSV options matching Hive's default text format.
HIVE_TEXT_OPTIONS = {"sep": "\x01", "nullValue": r"\N", "quote": ""}


class Warehouse:
    """A deployment's database. Opening a table creates it if it does not exist."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.files = HadoopFileSystem(spark, settings.warehouse_root)
        self.root = self.files.absolute(settings.warehouse_root)
        self._database = _validate_identifier(settings.database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {quote_sql_string(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, Settings.scratch(spark))

    def table(self, name: str, schema: str) -> Table:
        """Open a table that is written by full overwrite."""
        return Table(*self._place(name), schema)

    def keyed(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_expr: str = USER_BUCKET_EXPR,
    ) -> KeyedTable:
        """Open a table that also supports upserts by ``key``."""
        storage_args = (
            partition_expr,
            self.settings.table_buckets,
            self.settings.kept_versions,
        )
        return KeyedTable(*self._place(name), schema, key, *storage_args)

    def partitioned(
        self, name: str, schema: str, partition_by: Sequence[str]
    ) -> PartitionedTable:
        """Open a table that is written by dynamic partition overwrite."""
        return PartitionedTable(*self._place(name), schema, partition_by)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored data."""
        return self.table(name, df.schema.toNullable().toDDL()).replace(df)

    def adopt(self, name: str, schema: str, path: str) -> None:
        """Register existing Parquet files as table ``name``. Overwrites leave them intact."""
        spark, qualified_name, _ = self._place(name)
        tables.create_table(
            spark, qualified_name, schema, HadoopFileSystem(spark, path).absolute(path)
        )

    def base(self) -> KeyedTable:
        """Open the table of all users' completed titles and scores."""
        return self.keyed(
            self.settings.base_table, schemas.RATING_SCHEMA, schemas.RATING_KEY
        )

    def profiles(self, name: str | None = None) -> Table:
        """Open the table of completed titles for users requesting suggestions."""
        return self.table(name or self.settings.profile_table, schemas.RATING_SCHEMA)

    def read_profile(self) -> DataFrame:
        """Return the stored ``(anime_id, score)`` rows of the suggestion table's target user.

        Raises ValueError if the profile table has multiple users and ``profile_owner`` is not set.
        """
        df = self.profiles().read()
        owner = self.settings.profile_owner
        if owner is not None:
            df = df.filter(df.user_name == owner)
        elif (
            "user_name" in df.columns
            and len(df.select("user_name").distinct().take(2)) > 1
        ):
            raise ValueError(
                "The profile table has several people's lists; set profile_owner"
            )
        return df.select("anime_id", "score")

    def suggestions(self) -> Table:
        """Open the table of suggestion rates for titles that are not in the profile."""
        return self.table(self.settings.suggestion_table, schemas.SUGGESTION_SCHEMA)

    def batches(self) -> PartitionedTable:
        """Open the ingested events table: one partition per landing directory, sort key ``seq``."""
        return self.partitioned(
            self.settings.batch_table, DAILY_BATCH_SCHEMA, BATCH_PARTITION_COLUMNS
        )

    def batch_name(self, day_key: str) -> str:
        """Return the SQL view name for a daily batch."""
        return f"{self.settings.batch_table}_{day_key.replace('-', '')}"

    def name_batches(self, day_keys: Iterable[str]) -> None:
        """Create a view of each day's events, named by :meth:`batch_name`."""
        query = f"SELECT {', '.join(schemas.EVENT_COLUMNS)} FROM {self.batches().name}"
        statements = {
            f"CREATE VIEW IF NOT EXISTS {self._qualified(self.batch_name(key))} AS {query} "
            f"WHERE replace(day_key, '-') = {quote_sql_string(key.replace('-', ''))}"
            for key in day_keys
        }
        run_concurrently(self.spark, self.spark.sql, statements)

    def read(self, name: str) -> DataFrame:
        """Read a table or view from the database."""
        return self.spark.table(self._qualified(name))

    def read_files(self, name: str) -> DataFrame:
        """Read a text table with a file scan, which exposes row order, unlike a Hive scan."""
        description = tables.describe_table(self.spark, self._qualified(name))
        if description["provider"].lower() != "hive":
            return self.read(name)
        separator = description.get("storage_properties", {}).get("field.delim")
        reader = self.spark.read.schema(self.read(name).schema).options(
            **HIVE_TEXT_OPTIONS
        )
        return reader.csv(description["location"], sep=separator)

    def text_tables(self) -> list[str]:
        """List the database's delimited text tables, both Spark CSV and Hive text."""

        def is_text_table(name: str) -> bool:
            description = tables.describe_table(self.spark, self._qualified(name))
            is_hive_text = description.get("serde_library", "").endswith(
                "LazySimpleSerDe"
            )
            return is_hive_text or description.get("provider", "").lower() == "csv"

        tables_df = self.spark.sql(f"SHOW TABLES IN {self._database}").filter(
            "NOT isTemporary"
        )
        return sorted(
            filter(is_text_table, (table.tableName for table in tables_df.collect()))
        )

    def set_aside(self, name: str) -> None:
        """Rename a table with the ``_original`` suffix so that a replacement can use its name."""
        tables.set_aside(self.spark, self._qualified(name))

    def store_model(self, name: str, save_fn: Callable[[str], None]) -> None:
        """Save a new version of model ``name`` by calling ``save_fn`` with its output directory."""
        path = self._model_versions(name).unused()
        save_fn(path)
        self.files.write_text(f"{path}/{SUCCESS_MARKER}", "")

    def model_path(self, name: str) -> str:
        """Return the directory of the latest committed version of model ``name``."""
        if not (path := self._model_versions(name).current()):
            raise ValueError(f"No model named {name!r} has been stored")
        return path

    def inventory(self) -> DataFrame:
        """Return ``(table_name, row_count)`` for the four daily tables, creating missing ones."""
        counts = (
            table.read().selectExpr(
                f"'{table.name.partition('.')[2]}' AS table_name",
                "count(*) AS row_count",
            )
            for table in (
                self.batches(),
                self.base(),
                self.profiles(),
                self.suggestions(),
            )
        )
        return reduce(DataFrame.union, counts)

    def _model_versions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(
            self.files, f"{self.root}/_models/{_validate_identifier(name)}"
        )

    def _place(self, name: str) -> tuple[SparkSession, str, str]:
        return self.spark, self._qualified(name), f"{self.root}/{name}"

    def _qualified(self, name: str) -> str:
        return f"{self._database}.{_validate_identifier(name)}"


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(
            f"Expected a name of letters, digits and underscores, got {name!r}"
        )
    return name
