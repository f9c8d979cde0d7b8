"""Directory listing and small text file I/O on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._spark = spark
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Return the number of files at or below the path."""
        return self._files.getContentSummary(self._path).getFileCount()

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as reported by Spark's readers."""
        return self._files.makeQualified(self._path).toString()

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, modification time in milliseconds and size in bytes."""
        stack = [("", self._files.listStatusIterator(self._path))]
        while stack:
            prefix, statuses = stack[-1]
            if not statuses.hasNext():
                stack.pop()
            elif (status := statuses.next()).isDirectory():
                subdir = status.getPath()
                stack.append(
                    (
                        f"{prefix}{subdir.getName()}/",
                        self._files.listStatusIterator(subdir),
                    )
                )
            else:
                yield prefix + status.getPath().getName(), status.getModificationTime(), status.getLen()

    def copy_file(self, name: str, target: "Folder", target_name: str) -> None:
        """Stream a file under this directory to a new file in the target directory."""
        src_path = self._hadoop_path(f"{self._path}/{name}")
        dst_path = self._hadoop_path(target._path, target_name)
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            src_path,
            target._files,
            dst_path,
            False,
            False,
            self._files.getConf(),
        )

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.getFileStatus(self._path).isFile()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def make_temporary_folder(self) -> str:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the application exits."""
        temp_dir = self._hadoop_path(self._path, f"scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Like :meth:`make_temporary_folder`, but delete the subdirectory when the context exits."""
        temp_dir = self.make_temporary_folder()
        try:
            yield temp_dir
        finally:
            self._files.delete(self._hadoop_path(temp_dir), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the directory."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. If it already exists, leave it unchanged and raise ``FileExistsError``."""
        temp_path = self._hadoop_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(f"Another writer has made {self._path}/{name}")
