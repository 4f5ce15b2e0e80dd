"""File utilities built on Spark's Hadoop client, so they support any path Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so later runs resolve it to the same location."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_total_size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        filesystem.getContentSummary(hadoop_path).getLength()
        if filesystem.exists(hadoop_path)
        else 0
    )


def list_data_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of each non-empty file Spark would read at `path`."""
    data_files = spark.read.format("binaryFile").load(path).filter("length > 0")
    listing = data_files.selectExpr(
        "path", "array(length, unix_millis(modificationTime))"
    )
    return dict(listing.collect())


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the entries that match a glob pattern."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [
        entry.getPath().getName() for entry in filesystem.globStatus(hadoop_path) or []
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Fail if it already exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
