"""Directory listing and marker file helpers for any file system that Spark can write to."""

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path (with scheme and authority) that the catalog requires."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI, for non-Spark readers."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def file_size(self, path: str) -> int:
        """Return the file size in bytes, or zero for a directory."""
        status = self._files.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else 0

    def children(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
