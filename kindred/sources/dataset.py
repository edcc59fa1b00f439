"""Readers for a data directory, where each table is a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from kindred import schemas
from kindred.sources.files import HadoopFileSystem

_TYPED_CELLS = schemas.DUMP_CELLS | {"anime_id": "bigint"}

TABLE_SCHEMAS = {
    "list_entries": ", ".join(
        ["entry_no bigint", *map(" ".join, _TYPED_CELLS.items())]
    ),
    "dump_lines": "file_name string, line_no bigint, line string",
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "landed_lines": "day_key string, file_name string, line_no bigint, line string",
    "day_folders": "day_key string, has_marker boolean",
    "user_scores": f"seq bigint, dt date, {schemas.EVENT_SCHEMA}",
    "completed_list": schemas.RATING_SCHEMA,
    "my_completed_list": schemas.PROFILE,
    "my_list_lines": "line_no bigint, line string",
    "profile_scores": "row_no bigint, profile_id bigint, anime_id bigint, my_score int",
    "profile_exports": schemas.EXPORT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream files as they arrive in a Parquet directory, or read a single file as a stream."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The streaming file source accepts a single file only as a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Each micro-batch contains all files added since the last one."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
