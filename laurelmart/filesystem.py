"""Hadoop FileSystem helpers that work on any file system Spark can write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has Hive-style partitions like ``season=1997``, whose column is not in the files."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/*=*")
    return bool(fs.globStatus(pattern))


def make_directory(spark: SparkSession, path: str) -> None:
    """Create the directory and any missing parents. Do nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, raising FileExistsError if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising FileExistsError if it already exists.

    On a local disk and on HDFS, only one concurrent writer succeeds. This is not guaranteed on object
    stores where rename overwrites the destination.
    """
    parent_dir, filename = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/_{filename}.{uuid.uuid4().hex}.draft"
    fs, temp_hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.getUri().getScheme() != "file":
        return move(spark, temp_path, path)
    # A local rename would overwrite a concurrent writer's file; a hard link fails if the target exists.
    try:
        os.link(
            temp_hadoop_path.toUri().getPath(),
            _get_fs_and_path(spark, path)[1].toUri().getPath(),
        )
    finally:
        fs.delete(temp_hadoop_path, False)
