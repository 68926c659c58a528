"""Small-file and directory operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, resolved against the default file system."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, directory: str, last_n: int | None = None) -> list[str]:
        """List the non-hidden entry names in a directory in sorted order, optionally only the final ``last_n``."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        statuses = self._fs.globStatus(self._path(f"{escaped_dir}/[!._]*"))
        count = 0 if statuses is None else len(statuses)
        start = 0 if last_n is None else max(count - last_n, 0)
        return [statuses[index].getPath().getName() for index in range(start, count)]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str, delete_on_exit: bool = False) -> None:
        """Create a directory, optionally deleting it on application exit. Fail if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        if delete_on_exit:
            self._fs.deleteOnExit(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fail if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def delete_early(self, path: str) -> None:
        """Immediately delete a directory created with ``delete_on_exit``. This is a no-op for any other path."""
        if self._fs.cancelDeleteOnExit(self._path(path)):
            self._fs.delete(self._path(path), True)

    def row_group_sizes(self, file_uri: str) -> list[int]:
        """Return the uncompressed size in bytes of each row group, read from the Parquet file's footer."""
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        path = self._path(getattr(self._jvm, "java.net.URI")(file_uri))
        reader = reader_cls.open(input_file_cls.fromPath(path, self._conf))
        try:
            row_groups = reader.getRowGroups()
            return [
                row_groups.get(index).getTotalByteSize()
                for index in range(row_groups.size())
            ]
        finally:
            reader.close()
