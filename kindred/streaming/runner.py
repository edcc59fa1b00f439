"""Helpers for starting streaming queries that resume from a checkpoint after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kindred.runtime import checkpoint
from kindred.settings import Settings
from kindred.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, checkpoint_location: str, settings: Settings
) -> StreamingQuery:
    """Start ``writer`` from its checkpoint, using the configured trigger."""
    if settings.trigger_interval:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=checkpoint_location)


def checkpoint_path(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location holding the offsets and state of the stream ``name``."""
    return f"{warehouse.root}/_streams/{name}"


def start_foreach_batch(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def checkpoint_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch, or every action on it would rerun the stream's stateful operators.
        process_batch(checkpoint(batch_df), batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(checkpoint_and_process)
    return start(writer, checkpoint_path(warehouse, name), warehouse.settings)


def start_parquet_sink(
    df: DataFrame, warehouse: Warehouse, name: str
) -> StreamingQuery:
    """Append ``df`` to the Parquet directory ``name`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{warehouse.root}/{name}")
    return start(writer, checkpoint_path(warehouse, name), warehouse.settings)


def read_parquet_sink(warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    """Read the rows committed by :func:`start_parquet_sink`."""
    return warehouse.spark.read.schema(schema).parquet(f"{warehouse.root}/{name}")
