"""Replace output folders without exposing partial writes, on any file system Spark can write to."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class FileSystem:
    """Minimal wrapper around the session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._client.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a folder."""
        return self._client.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._client.listStatus(self._path(folder))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the basename of the last glob match in sorted order, or None if nothing matches."""
        matches = self._client.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = _get_hidden_sibling_path(path, f"draft-{uuid.uuid4().hex}")
        stream = self._client.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)


def _get_hidden_sibling_path(path: str, suffix: str) -> str:
    """Return a dot-prefixed sibling path that Spark's readers ignore."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{name}.{suffix}")


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Write to a temporary folder with `write_fn`, then move that folder to `path`.

    Existing data stays readable while `write_fn` runs, so a job can overwrite its own input.
    The old folder is then kept as a sibling named ``.<name>.replaced-<id>``; nothing is deleted.
    """
    recover_pending_publish(spark, path)
    temp_path = _get_hidden_sibling_path(path, f"draft-{uuid.uuid4().hex}")
    write_fn(temp_path)
    FileSystem(spark, path).rename(temp_path, _get_hidden_sibling_path(path, "ready"))
    recover_pending_publish(spark, path)


def recover_pending_publish(spark: SparkSession, path: str) -> None:
    """Move any fully written pending folder into place, such as one left by an interrupted run."""
    fs = FileSystem(spark, path)
    ready_path = _get_hidden_sibling_path(path, "ready")
    if fs.exists(ready_path):
        if fs.exists(path):
            fs.rename(
                path, _get_hidden_sibling_path(path, f"replaced-{uuid.uuid4().hex}")
            )
        fs.rename(ready_path, path)
