"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import SparkSession

_recording: ContextVar[FolderTracker | None] = ContextVar("own_folders", default=None)


class StoragePath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._handle = getattr(context._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._handle.getFileSystem(context._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme and host."""
        return self._fs.makeQualified(self._handle).toUri().getPath()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._handle)
        )

    def hidden_paths(self) -> list[str]:
        """Recursively list the paths under this folder whose names start with ``_`` or ``.``."""
        pattern, paths = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path), []
        while len(self._glob(f"{pattern}/*")):
            paths += (
                entry.getPath().toUri().getPath()
                for entry in self._glob(f"{pattern}/[_.]*")
            )
            pattern += "/[^_.]*"
        return sorted(paths)

    def apart_from(self, retained_paths: Collection[str]) -> list[StoragePath]:
        """Return the topmost folders (this one or its partitions) containing no retained path."""
        if self.path in retained_paths:
            return []
        subpaths = [path for path in retained_paths if path.startswith(f"{self.path}/")]
        if not subpaths:
            return [self]
        partitions = (self / name for name in self.names() if "=" in name)
        return [
            path for partition in partitions for path in partition.apart_from(subpaths)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def read_text(self) -> str:
        with closing(self._fs.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create this file with ``text``. The file must not already exist."""
        temp_file = StoragePath(self._spark, f"{self.path}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._handle, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder. Raise ``FileExistsError`` if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(StoragePath(self._spark, pattern)._handle) or []


class TemporaryFolder(StoragePath):
    """A uniquely named folder under ``parent``, deleted no later than the end of the session.

    Only this class, ``FolderTracker`` and ``new_folder`` delete files, so pre-existing data is
    never removed.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._handle)

    def remove(self) -> None:
        self._fs.delete(self._handle, True)
        self._fs.cancelDeleteOnExit(self._handle)


class FolderTracker:
    """Track the folders created with ``new_folder`` under ``parent`` during a ``with`` block.

    Folders are tracked only in memory, so a later run cannot treat them as its own to delete.
    """

    def __init__(self, parent: StoragePath):
        self._parent = parent
        self._made: list[StoragePath] = []

    def __enter__(self) -> FolderTracker:
        self._outer = _recording.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _recording.reset(self._outer)

    def apart_from(self, retained_paths: Collection[str]) -> list[StoragePath]:
        """Return the paths that ``remove_all_but`` would delete."""
        existing_folders = (folder for folder in self._made if folder.exists())
        return [
            path
            for folder in existing_folders
            for path in folder.apart_from(retained_paths)
        ]

    def remove_all_but(self, retained_paths: Collection[str]) -> None:
        for folder in self.apart_from(retained_paths):
            folder._fs.delete(folder._handle, True)

    def _record(self, parent: StoragePath, name: str) -> None:
        if parent.path == self._parent.path:
            self._made.append(parent / name)


@contextmanager
def new_folder(parent: StoragePath, prefix: str) -> Iterator[str]:
    """Yield a unique folder name under ``parent``, and delete the folder if the block raises."""
    name = f"{prefix}-{uuid4().hex}"
    try:
        yield name
    except Exception:
        parent._fs.delete((parent / name)._handle, True)
        raise
    if tracker := _recording.get():
        tracker._record(parent, name)
