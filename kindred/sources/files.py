"""File utilities for any file system that Spark can read: local, HDFS or object storage."""

import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
)

from kindred.operators.relational import summarise
from kindred.runtime import broadcast_if_small, checkpoint

SUCCESS_MARKER = "_SUCCESS"
SPLIT_SETTING = "spark.sql.files.minPartitionNum"


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._system.isFile(self._path(path))

    def is_complete(self, directory: str) -> bool:
        """Return whether the job that wrote ``directory`` committed its output."""
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def subfolders(self, directory: str) -> list[str]:
        """Return sorted immediate subdirectory names, or ``[]`` if ``directory`` is missing."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def size(self, path: str) -> int:
        """Return the size of a file or directory tree in bytes, or 0 if it is missing."""
        if not self.exists(path):
            return 0
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        with closing(self._system.create(self._path(f"{path}.draft"))) as stream:
            stream.write(text.encode())
        self.rename(f"{path}.draft", path)

    def delete(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller wrote."""
        self._system.delete(self._path(directory), True)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, raising OSError on failure."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def put_in_place(self, staging_dir: str, target: str) -> None:
        """Move ``staging_dir`` to ``target``, backing up any existing one under a hidden name."""
        if self.exists(target):
            parent, _, name = target.rpartition("/")
            self.rename(target, f"{parent}/_earlier-{name}-{uuid.uuid4().hex}")
        self.rename(staging_dir, target)


class VersionedDirectory:
    """Numbered version directories. The latest one containing a ``marker`` file is current."""

    def __init__(
        self, fs: HadoopFileSystem, directory: str, marker: str = SUCCESS_MARKER
    ):
        self.folder = directory
        self._files = fs
        self._marker = marker

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        paths = (
            f"{self.folder}/{name}"
            for name in reversed(self._files.subfolders(self.folder))
        )
        return next(
            (path for path in paths if self._files.exists(f"{path}/{self._marker}")),
            None,
        )

    def unused(self) -> str:
        """Return the next version's path, skipping partial output from interrupted jobs."""
        next_version = max(map(int, self._files.subfolders(self.folder)), default=0) + 1
        return f"{self.folder}/{next_version:010d}"

    def add(self, df: DataFrame) -> str:
        """Write ``df`` to Parquet as the next version and return its path."""
        path = self.unused()
        df.write.parquet(path)
        return path


def pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits consistent across later scans, even if the executor count changes."""
    if spark.conf.get(SPLIT_SETTING, None) is None:
        spark.conf.set(SPLIT_SETTING, spark.sparkContext.defaultParallelism)


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path from a file scan, preserving plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def path_segment(index_from_end: int) -> Column:
    """Return a segment of the input file path: 1 is the file name, 2 its parent, and so on."""
    return unescape_path(
        substring_index(
            substring_index("_metadata.file_path", "/", -index_from_end), "/", 1
        )
    )


def scan_position(file_col: Column) -> Column:
    """Return a sort key that orders rows by ``file_col``, then by position within the file.

    The key requires no shuffle, and its ordering is independent of how files are split or packed
    into tasks. It must be selected directly on the file scan.
    """
    return struct(
        file_col.alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def number_lines(lines: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add 1-based line numbers to an unfiltered scan, per ``group_col`` in ``position`` order.

    Only the per-split row counts are sorted, which avoids shuffling the lines.
    """
    # Checkpoint because a rescan would split the files differently if the executor count changed.
    lines = checkpoint(lines)
    split_key = [group_col, "split_file", "split_start"]
    keyed = lines.selectExpr(
        "*", "position.file AS split_file", "position.block AS split_start"
    )
    split_stats = summarise(
        keyed, split_key, size="count(*)", last_row="max(position.row)"
    )
    running_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy(split_key[1:])
    )
    offsets = split_stats.select(
        *split_key, (running_count - col("last_row")).alias("shift")
    )
    return keyed.join(broadcast_if_small(offsets), split_key).selectExpr(
        *lines.columns, f"position.row + shift AS {output_col}"
    )
