"""Directory operations on any Hadoop-compatible file system, for which PySpark has no native API."""

from pyspark.sql import SparkSession


class Folder:
    """A path or URI accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def paths(self, pattern: str) -> set[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return {status.getPath().toString() for status in self._matches(pattern)}

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def delete(self) -> None:
        """Delete the directory recursively. Use only on scratch directories created by the current run."""
        self._files.delete(self._path, True)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or ()
