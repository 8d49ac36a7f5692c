"""File operations that DataFrame readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

from moundwork.errors import SetupError


class Folder:
    """A directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        path = self._hadoop_path(self.path)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def find(self, pattern: str) -> list[str]:
        """Return the full paths of entries under this directory that match a glob pattern."""
        escaped_path = re.sub(r"([][{}*?\\])", r"\\\1", self.path)
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escaped_path}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def depth(self) -> int:
        """Return the number of path components from the file system root to this directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).depth()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def first_line(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            io = self._jvm.java.io
            return (
                io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine()
                or ""
            )
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise SetupError(
                f"{self.path}/{name} exists already; is another job writing to this folder?"
            )

    def move_in(self, source: str, name: str) -> None:
        """Move a completed file or directory here as `name`. A file atomically replaces an existing file of that name."""
        source_path = self._hadoop_path(source)
        target_path = self._child(name)
        # On a local disk, leaving the checksum file behind lets other programs edit the result.
        fs = (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            hadoop = self._jvm.org.apache.hadoop.fs
            options = SparkContext._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                source_path, target_path, options
            )


class WorkFolder(Folder):
    """A new, uniquely named working directory. This is the only kind of directory the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


class CommitLog:
    """A log of versioned JSON commits, where the latest commit identifies the current data files.

    Data is written to a new path first and then published by a commit, so a job that fails
    midway leaves the previous version current and nothing is ever overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_commits")
        self._version, self._note = 0, None

    def latest(self) -> dict | None:
        """Return the latest commit. Versions are contiguous, so exponential search finds it quickly even in a long log."""
        version, step = self._version, 1
        while step:
            if self._folder.has(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            self._version, self._note = version, json.loads(
                self._folder.read_text(self._name(version))
            )
        return self._note

    def publish(self, commit: dict, after: dict | None) -> None:
        """Write `commit` as the version following `after`, failing if that version already exists."""
        version = after["version"] + 1 if after else 1
        self._folder.create_text(
            self._name(version), json.dumps({**commit, "version": version}, indent=1)
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
