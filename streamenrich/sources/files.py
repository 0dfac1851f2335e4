"""File-system calls of the driver on any path that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _located(spark, path)
    return fs.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, target = _located(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if there is no such folder."""
    fs, target = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(target)] if fs.exists(target) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, target = _located(spark, path)
    fs.mkdirs(target)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another path in the same file system; its parent is made if need be."""
    fs, old = _located(spark, source)
    _, new = _located(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    fs, target = _located(spark, path)
    fs.delete(target, True)
