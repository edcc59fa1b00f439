"""Land the event topic as raw text, in one directory per topic and arrival day.

Spark's file sink gives no control over file names or ordering, and the daily jobs need both.
Each task therefore writes its own files, with deterministic names derived from their messages.
Writes are idempotent: a retried task or replayed batch rewrites the same files.
"""

from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_millis
from pyspark.sql.streaming import StreamingQuery

from kindred.functions.days import date_to_day_key, utc_date
from kindred.operators.relational import summarise
from kindred.runtime import repartition_by_keys
from kindred.settings import Settings
from kindred.sources.files import HadoopFileSystem
from kindred.sources.task_files import TaskFolder
from kindred.streaming.runner import start

ROLL_COUNT = 100
# Split each topic partition into offset ranges of this size, so a hot partition spans many tasks.
OFFSETS_PER_RANGE = 100_000
OFFSET_RANGE_KEY = ["topic", "day_key", "partition_no", "stretch"]


def start_landing(
    messages: DataFrame,
    settings: Settings,
    roll_count: int = ROLL_COUNT,
    consumer: str = "landing",
) -> StreamingQuery:
    """Write every payload unchanged as a line, in files of at most ``roll_count`` lines.

    File names sort by arrival time, then by partition and offset. Each ``consumer`` has its own
    checkpoint.
    """
    root = HadoopFileSystem(messages.sparkSession, settings.landing_root).absolute(
        settings.landing_root
    )
    prefix = settings.file_prefix

    def write_offset_range(key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
        topic, day_key, partition_no, _ = (scalar.as_py() for scalar in key)
        min_arrival, min_offset = (
            pc.min(records[name]).as_py() for name in ("arrival", "offset_no")
        )
        folder = TaskFolder(root)
        day_dir = f"{quote(topic, safe='')}/{day_key}"
        stem = f"{day_dir}/{prefix}.{min_arrival:013d}.{partition_no:010d}.{min_offset:019d}"
        lines = b"\n".join(records.sort_by("offset_no")["payload"].to_pylist()).split(
            b"\n"
        )
        folder.make_folder(day_dir)
        for file_index, chunk in enumerate(batched(lines, roll_count)):
            folder.write(f"{stem}.{file_index:06d}", chunk)
        return pa.table({"lines": [len(lines)]})

    def write_batch(batch_df: DataFrame, _: int) -> None:
        line_counts = (
            repartition_by_keys(batch_df, *OFFSET_RANGE_KEY)
            .groupBy(OFFSET_RANGE_KEY)
            .applyInArrow(write_offset_range, "lines bigint")
        )
        line_counts.write.save(format="noop", mode="append")

    keyed_messages = messages.select(
        "topic",
        date_to_day_key(utc_date("arrived_at")).alias("day_key"),
        "partition_no",
        expr(f"offset_no DIV {OFFSETS_PER_RANGE} AS stretch"),
        "offset_no",
        unix_millis("arrived_at").alias("arrival"),
        expr("binary(coalesce(payload, '')) AS payload"),
    )
    checkpoint_location = f"{settings.landing_root}/_streams/{consumer}/progress"
    return start(
        keyed_messages.writeStream.foreachBatch(write_batch),
        checkpoint_location,
        settings,
    )


def build_roll_report(
    landed_lines: DataFrame, roll_count: int = ROLL_COUNT
) -> DataFrame:
    """Report the line count per topic and day, and whether every file is within ``roll_count``."""
    return summarise(
        summarise(landed_lines, ["topic", "day_key", "file_name"], lines="count(*)"),
        ["topic", "day_key"],
        line_count="sum(lines)",
        within_roll_count=f"max(lines) <= {roll_count}",
    )
