"""Small-file I/O through the Hadoop FileSystem API, compatible with any storage that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "*?[]{}\\"


def require_plain_path(location: str) -> str:
    """Return the location as a string. Raise ``ValueError`` if it has glob characters, which would break reads."""
    if set(str(location)) & set(_GLOB_CHARACTERS):
        raise ValueError(
            f"Spark would read {location} as a pattern; avoid the characters {_GLOB_CHARACTERS}"
        )
    return str(location)


def escaped(path: str) -> str:
    """Escape glob characters so the path is matched literally."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in path
    )


class Folder:
    """A folder on a local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified URI of the folder, for use by other applications."""
        return self._system.makeQualified(self._path_class(self.location)).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def is_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return self._system.isFile(self._entry(name))

    def names(self, name: str) -> list[str]:
        """List a subfolder's sorted entry names, skipping those Spark treats as hidden. Empty if it does not exist."""
        return [status.getPath().getName() for status in self._visible(name)]

    def last_name(self, name: str) -> str | None:
        """Return the last entry of ``names`` without a JVM round trip per entry."""
        statuses = self._visible(name)
        return statuses[-1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def stamps(self) -> dict[str, str]:
        """Return each entry's size and modification time, used to detect rewritten files."""
        statuses = self._system.listStatus(self._path_class(self.location))
        return {
            status.getPath().getName(): f"{status.getLen()}@{status.getModificationTime()}"
            for status in statuses
        }

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        target_path = self._entry(new_name)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._entry(name), target_path
        ):
            raise FileExistsError(f"{self.path(name)} could not become {new_name}")

    def discard_draft(self, name: str) -> None:
        """Delete a staging folder created by this run if it contains only Spark marker files."""
        if name.startswith("_draft-") and not self.names(name):
            self.discard(name)

    def discard(self, name: str) -> None:
        """Recursively delete a subfolder. Use only for uncommitted output that this run wrote to a new path."""
        self._system.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        target_path = self._entry(name)
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        self._system.mkdirs(target_path.getParent())
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path(name)} was written by another run")

    def _visible(self, name: str) -> Sequence[JavaObject]:
        return self._system.globStatus(self._entry(f"{name}/[^._]*")) or []

    def _entry(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
