"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def parent(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of the parent directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(
    spark: SparkSession, source: str, target: str, *, replace: bool = False
) -> None:
    """Atomically rename a file or directory.

    With ``replace``, an existing target file is overwritten. The file system never allows a file to
    overwrite a directory.
    """
    fs, source_path = _get_filesystem_and_path(spark, source)
    rename_modes = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_modes, 1)
    options[0] = rename_modes.OVERWRITE if replace else rename_modes.NONE
    context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(source_path, _hadoop_class(spark, "Path")(target), options)


class ManagedFolder:
    """A uniquely named temporary directory. These are the only paths this library ever deletes.

    It is deleted by ``remove``, on exit from a ``with`` block, or when the application ends.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self.path = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self.remove()
