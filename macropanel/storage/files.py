"""File system operations that the DataFrame reader and writer do not provide."""

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system that Spark can access: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of a file, or the total size of a directory's contents."""
        return self._system.getContentSummary(self._path).getLength()

    def subfolders(self) -> list[str]:
        statuses = self._system.listStatus(self._path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of the directory matches a glob pattern."""
        return bool(self._system.globStatus(self._new_path(self._path, pattern)))

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove_at_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._system.deleteOnExit(self._path)

    def remove_early(self) -> None:
        """Delete the path now, but only if it was marked for deletion on exit."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)


def get_task_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system and path for accessing a shared file from an executor task."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", qualified_path), "/:@"))
