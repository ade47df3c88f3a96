"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and sorts chronologically."""
    return (
        f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_scannable(path: str) -> bool:
    """Return whether Spark's readers can open a file.

    They skip names starting with ``_`` or ``.`` and fail on local file names containing a colon.
    """
    name = path.rpartition("/")[2]
    return not name.startswith(("_", ".")) and ":" not in name


def decode_file_path(file_path: Column) -> Column:
    """URL-decode a scan's ``_metadata.file_path``, preserving literal plus signs."""
    return url_decode(replace(file_path, lit("+"), lit("%2B")))


class FileStore:
    """Wrapper around the Hadoop file system for ``root``. Handles paths and small text files, never table data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(root)).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self.qualified(str(root))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path: absolute and including its scheme."""
        return self._system.makeQualified(self._path(path)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def modified_at(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def subfolders(self, folder: str) -> list[str]:
        entries = self._system.listStatus(self._path(folder))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def files(self, folder: str) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time (epoch milliseconds) of each file in a folder."""
        entries = (
            entry
            for entry in self._system.listStatus(self._path(folder))
            if entry.isFile()
        )
        return [
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in entries
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._writer_of(path).create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._writer_of(target).rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, prefix: str) -> ManagedFolder:
        return ManagedFolder(self, f"{self.root}/{unique_name(prefix)}")

    def _writer_of(self, path: str):
        # The local file system cannot create a checksum file for a name containing a colon.
        skip_checksum = self.root.startswith("file:") and ":" in path.rpartition("/")[2]
        return self._system.getRawFileSystem() if skip_checksum else self._system


class ManagedFolder:
    """A folder created and owned by the current run. The library never deletes anything else."""

    def __init__(self, store: FileStore, path: str):
        self._store = store
        self.path = path

    def remove(self) -> None:
        self._store._system.delete(self._store._path(self.path), True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
