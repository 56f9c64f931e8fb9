"""Small-file access on any Hadoop-compatible file system (local, HDFS, object stores)."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark does not wrap these."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A directory in which small files can be listed, read and created, but not deleted."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._file_system, self._path = get_hadoop_fs_and_path(spark, location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._file_system.exists(self._child(name))

    def create_file(self, name: str, text: str = "") -> None:
        """Write a new text file, failing if it already exists."""
        overwrite = False
        with closing(self._file_system.create(self._child(name), overwrite)) as stream:
            stream.write(text.encode())

    def read_file(self, name: str) -> str:
        """Return the full contents of a text file."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")
