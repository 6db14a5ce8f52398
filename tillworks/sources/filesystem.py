"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A local, HDFS or object-store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's normalized, fully qualified URI."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._filesystem.exists(self._new_path(self._path, name))

    def create(self) -> None:
        self._filesystem.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._filesystem.listStatus(self._path)
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._filesystem.create(self._new_path(self._path, name), False).close()


class OwnedFolder(Folder):
    """A directory created by the current run, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()

    def move_into(self, path: str) -> None:
        """Move this directory's contents to `path`, which must be new or have no conflicting entry names."""
        target = self._new_path(path)
        moves = [(self._path, target)]
        if self._filesystem.exists(target):
            names = [name for name in self.names() if name != _SUCCESS_MARKER]
            moves = [
                (self._new_path(self._path, name), self._new_path(target, name))
                for name in names
            ]
        for source, destination in moves:
            if not self._filesystem.rename(source, destination):
                raise OSError(
                    f"could not move {source.toString()} to {destination.toString()}"
                )
        self.remove()

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._path)
