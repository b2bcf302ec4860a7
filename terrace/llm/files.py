"""Files that tasks write and read themselves, on any storage that both Spark and Arrow can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its full address, scheme included."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(conf).mkdirs(target)
    return target.getFileSystem(conf).makeQualified(target).toString().replace("file:/", "file:///", 1).replace("file://///", "file:///")


def open_location(path: str):
    """File system and path within it, for any location that Arrow can reach."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)
