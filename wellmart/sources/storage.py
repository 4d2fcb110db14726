"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(self._settings)

    def absolute(self) -> str:
        """Return the fully qualified path, which the catalog and readers resolve identically."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List a folder's entries or a file's own name. A missing path returns an empty list."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file's contents to the ``target`` file. Fails if ``target`` is a folder."""
        sink = target._files.create(target._path, True)
        self._hadoop.io.IOUtils.copyBytes(
            self._files.open(self._path), sink, self._settings
        )

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.absolute())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
