"""Files and folders in any store that Spark reaches."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path as Hadoop sees it, and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.makeQualified(place), store


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists; an empty folder counts."""
    place, store = _located(spark, path)
    return store.exists(place)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``; none if it does not exist."""
    place, store = _located(spark, folder)
    return [entry.getPath().getName() for entry in store.listStatus(place)] if store.exists(place) else []


def same_path(spark: SparkSession, one: str, other: str) -> bool:
    return _located(spark, one)[0].equals(_located(spark, other)[0])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a name that is free."""
    place, store = _located(spark, source)
    goal = _located(spark, target)[0]
    if store.exists(goal) or not store.rename(place, goal):
        raise OSError(f"cannot rename {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    place, store = _located(spark, path)
    store.delete(place, True)


def open_path(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI (local or shared folders, object stores, HDFS), and the path
    in it, for tasks that read a file themselves."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
