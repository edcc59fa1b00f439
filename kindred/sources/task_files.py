"""List, read and write text files from within Spark tasks.

Spark's writers cannot set output file names, and its readers skip certain names. This module uses
PyArrow to access the same storage from executors, distributing per-file I/O across the cluster.
"""

import uuid
from collections.abc import Iterable, Iterator
from io import BufferedReader
from urllib.parse import quote

from pyarrow import fs

TEMP_FILE_PREFIX = ".writing-"


class TaskFolder:
    """A directory at a fully qualified Hadoop path. Methods use paths relative to it."""

    def __init__(self, location: str):
        uri = quote(location.replace("s3a://", "s3://", 1), safe="/:@")
        self._system, self._root = fs.FileSystem.from_uri(uri)

    def names_under(self, directory: str) -> list[str]:
        """List files recursively, excluding Hadoop checksum files and incomplete writes."""
        entries = self._system.get_file_info(
            fs.FileSelector(self._path(directory), recursive=True)
        )
        relative_paths = {
            entry.path[len(self._root) + 1 :]
            for entry in entries
            if entry.is_file and not entry.base_name.startswith(TEMP_FILE_PREFIX)
        }
        return sorted(relative_paths - set(map(_checksum_path, relative_paths)))

    def lines(self, relative_path: str) -> Iterator[bytes]:
        """Yield the lines of a file without their trailing line feeds."""
        with self._system.open_input_stream(
            self._path(relative_path), compression=None
        ) as stream:
            for line in BufferedReader(stream):
                yield line.removesuffix(b"\n")

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._system.create_dir(self._path(directory))

    def write(self, relative_path: str, lines: Iterable[bytes]) -> None:
        """Write or overwrite a file atomically, so readers never see partial content."""
        target = self._path(relative_path)
        tmp = f"{target.rpartition('/')[0]}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        with self._system.open_output_stream(
            tmp, compression=None, buffer_size=1 << 16
        ) as file:
            for line in lines:
                file.write(line + b"\n")
        # Hadoop would verify new content against a stale checksum file, but ignores an empty one.
        if self._system.get_file_info(_checksum_path(target)).is_file:
            self._system.open_output_stream(_checksum_path(target)).close()
        self._system.move(tmp, target)

    def _path(self, relative_path: str) -> str:
        return f"{self._root}/{relative_path}"


def _checksum_path(path: str) -> str:
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}.{name}.crc"
