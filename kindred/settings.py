"""Deployment settings: paths, table names and streaming options."""

import tomllib
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from kindred.runtime import new_scratch_path
from kindred.schemas import (
    DEFAULT_BATCH_TABLE,
    DEFAULT_COMPRESSION,
    DEFAULT_MESSAGES_PER_SEND,
    DEFAULT_TOPIC,
)


@dataclass(frozen=True)
class Settings:
    """Configuration for the event landing zone and the warehouse tables.

    ``profile_owner`` selects whose list to use if the profile table holds several users. With a
    ``trigger_interval`` such as "1 minute", streams run until they are stopped; without one, they
    stop after processing all available data.

    Tables have ``table_buckets`` buckets and a stream rewrites each one that a batch touches, so a
    bucket should hold at most a few hundred megabytes. A stream deletes the versions it superseded
    after ``kept_versions`` more batches. This retention must exceed the longest query on the table.
    """

    landing_root: str
    warehouse_root: str
    topic: str = DEFAULT_TOPIC
    file_prefix: str = DEFAULT_TOPIC
    database: str = "anime"
    batch_table: str = DEFAULT_BATCH_TABLE
    base_table: str = "completed_list"
    profile_table: str = "my_completed_list"
    suggestion_table: str = "suggestion"
    profile_owner: str | None = None
    trigger_interval: str | None = None
    compression: str = DEFAULT_COMPRESSION
    messages_per_send: int = DEFAULT_MESSAGES_PER_SEND
    union_folder: str = "union"
    table_buckets: int = 8
    kept_versions: int = 100

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read a TOML file whose keys are the field names."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return settings for an empty, isolated deployment in the shared scratch directory."""
        root = new_scratch_path(spark)
        return cls(
            f"{root}/landing",
            f"{root}/warehouse",
            database=f"scratch_{uuid.uuid4().hex}",
        )
