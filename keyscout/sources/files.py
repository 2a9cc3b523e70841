"""Hadoop file system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on the session's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(path)
        self._files = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(self._folder, name)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._folder):
            return []
        entries = self._files.listStatus(self._folder)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file if it doesn't exist."""
        self._files.createNewFile(self._child(name))

    def address(self) -> str:
        """Return the directory's fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._folder).toString()

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, name: str, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries written by the running application."""
        self._files.delete(self._child(name), True)
