"""Session-level helpers: shared scratch space, checkpointing and size-checked broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import call

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
MAX_CONCURRENT_JOBS = 8
BATCH_BYTES = 4 << 20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
STATE_SETTING = "spark.sql.streaming.stateStore.providerClass"
SESSION_DEFAULTS = {
    # Streams keep state for every key that they have seen, which soon outgrows the heap.
    STATE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Landing files hold a few kilobytes, and a megabyte of Parquet holds 400,000 ratings.
    "spark.sql.files.openCostInBytes": str(512 << 10),
}


def build_session(name: str) -> SparkSession:
    """Build a session with checkpoint cleanup enabled and defaults for unset SQL settings."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    for setting, value in (
        SESSION_DEFAULTS | {SHUFFLE_SETTING: shuffle_width(spark)}
    ).items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless a provider is set."""
    if spark.conf.get(STATE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_SETTING, SESSION_DEFAULTS[STATE_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(STATE_SETTING)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already set.

    Both the executor and its Python workers retain the memory allocated for their largest batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="kindred-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/kindred-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage like :func:`checkpoint`, but via Parquet to get a fresh size estimate.

    A checkpoint inherits its plan's size estimate. Iterative self-joins square that estimate
    until computing it alone takes minutes.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def kept_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Persist ``rows`` partitioned and sorted by ``key``, so jobs in the block share one shuffle.

    Uses the executors' disks because a checkpoint would lose the partitioning. Lost partitions
    are recomputed. The caller must ensure that the rows for any one key fit in a single task.
    """
    partitioned = repartition_by_keys(rows, key).sortWithinPartitions(key)
    try:
        yield partitioned.persist(StorageLevel.DISK_ONLY)
    finally:
        partitioned.unpersist()


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since compressed files can make large data look broadcastable."""
    return rows.hint("merge")


def broadcast_if_within_limit(rows: DataFrame, row_count: int) -> DataFrame:
    """Mark narrow ``rows`` for broadcast if ``row_count`` is within the limit.

    Above the limit the join shuffles, and adaptive execution splits its skewed partitions.
    """
    return (
        broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else force_shuffle_join(rows)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and mark them for broadcast if within the row and string size limits."""
    rows = checkpoint(rows)
    size_exprs = [
        F.sum(octet_length(name)) for name, dtype in rows.dtypes if dtype == "string"
    ]
    row_count, *text_bytes = rows.agg(count("*"), *size_exprs).first()
    if sum(filter(None, text_bytes)) > MAX_BROADCAST_TEXT_BYTES:
        return force_shuffle_join(rows)
    return broadcast_if_within_limit(rows, row_count)


def checkpoint_for_joins(large_df: DataFrame, small_df: DataFrame) -> list[DataFrame]:
    """Checkpoint both join sides concurrently, broadcasting ``small_df`` if it is small enough."""
    jobs = [lambda: checkpoint(large_df), lambda: broadcast_if_small(small_df)]
    return run_concurrently(large_df.sparkSession, call, jobs)


def materialise_for_join(rows: DataFrame) -> DataFrame:
    """Materialise fixed-width ``rows`` and mark them for broadcast if within the row limit.

    Above the limit, Spark can split skewed join keys only because both sides are materialised.
    """
    rows = materialise_to_parquet(rows)
    return broadcast_if_within_limit(rows, rows.count())


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to the core count in local mode."""
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_SETTING))


def task_count(spark: SparkSession) -> int:
    """Return the task count for work with fixed per-task overhead (one per core in local mode)."""
    if _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return shuffle_width(spark)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, before compute-heavy work.

    Adaptive execution would otherwise coalesce the partitions by input size and leave cores idle.
    """
    return rows.repartition(shuffle_width(rows.sparkSession), *keys)


def ensure_min_parallelism(
    rows: DataFrame, batch_scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a file scan that has fewer splits than cores, before expensive parsing.

    A stream does not expose its partition count, so pass a ``batch_scan`` of the same files.
    """
    core_count = rows.sparkSession.sparkContext.defaultParallelism
    split_count = (rows if batch_scan is None else batch_scan).rdd.getNumPartitions()
    return rows.repartition(core_count) if split_count < core_count else rows


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark job per item concurrently, and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
