"""Minimal Hadoop FileSystem helpers for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching `pattern`, fetched from the JVM as a single string."""
        matches = self._files.globStatus(self._hadoop_path(self.path(pattern)))
        if not matches:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        paths_str = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        separator = f",{paths[0].getParent().toString().rstrip('/')}/"
        return sorted(f",{paths_str[1:-1]}".split(separator)[1:])

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path(name)))

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            *(self._hadoop_path(self.path(n)) for n in (name, new_name))
        ):
            raise OSError(f"Could not rename {self.path(name)} to {new_name}")

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._hadoop_path(self.path(name)), False).close()


class TemporaryFolder(Folder):
    """A newly created, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        if self._files.exists(self._root):
            raise FileExistsError(self.location)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
