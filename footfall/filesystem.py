"""File operations for jobs on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: HDFS, object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_mounted(self) -> bool:
        """Return whether this is a local disk or network mount, not HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def bytes_in(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source_path: str, path: str) -> None:
        """Rename `source_path` to `path`, failing if the destination already exists."""
        if self.exists(path) or not self._fs.rename(
            self._path(source_path), self._path(path)
        ):
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> ManagedPath:
        """Create a text file atomically, failing if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
        return ManagedPath(path, self._fs, self._path(path))

    def new_folder(self, parent: str, prefix: str) -> ManagedPath:
        """Create a uniquely named folder under `parent`."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(path)
        return ManagedPath(path, self._fs, self._path(path))


class ManagedPath:
    """A file or folder created by `FileSystem` in this run. Only these paths can be deleted."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()
