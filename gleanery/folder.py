"""Minimal file operations for stores, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._make_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the default scheme and host for a bare path."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def has_entry(self, pattern: str) -> bool:
        """Return whether any entry name matches a glob pattern, keeping the listing in the JVM."""
        if not self._system.isDirectory(self._location):
            return False
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._system.listStatus(self._location, glob_filter)) > 0

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def create_file(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._make_path(self._location, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedDirectory(Folder):
    """A uniquely named directory owned by this run. Only managed directories can be deleted."""

    def __init__(self, parent: Folder, prefix: str, suffix: str = ""):
        self.name = "-".join(filter(None, [prefix, uuid.uuid4().hex, suffix]))
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory if needed and mark it for deletion when the application exits."""
        if not self.exists():
            self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
