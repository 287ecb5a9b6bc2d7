"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import copy
import datetime
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the absolute path with its scheme, valid from any working directory."""
        return self._files.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the names in the directory that match a glob pattern."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return [match.getPath().getName() for match in matches or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_path = self._new_path(self._path, f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def vacate(self) -> None:
        """Clear the path by archiving any existing content to a sibling `_replaced` directory."""
        if self._files.exists(self._path):
            archive_dir = self._new_path(self._path.getParent(), "_replaced")
            timestamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%f")
            archive_path = self._new_path(
                archive_dir, f"{self._path.getName()}-{timestamp}"
            )
            if not (
                self._files.mkdirs(archive_dir)
                and self._files.rename(self._path, archive_path)
            ):
                raise OSError(
                    f"Could not move {self._path.toString()} to {archive_path.toString()}."
                )

    @contextmanager
    def replacement(self) -> Iterator["Folder"]:
        """Yield a staging directory that replaces this one if the block succeeds; see `vacate`."""
        staging_dir = copy.copy(self)
        staging_dir._path = self._new_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(staging_dir._path)
        try:
            yield staging_dir
            self.vacate()
            if not self._files.rename(staging_dir._path, self._path):
                raise OSError(
                    f"Could not move {staging_dir.qualified()} to {self.qualified()}."
                )
        finally:
            staging_dir.remove()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on temp directories the caller just created."""
        self._files.delete(self._path, True)
