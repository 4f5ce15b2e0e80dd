"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss.

Every scratch folder is newly created with a random name. These are the only paths that the
library ever deletes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopmart.session import setting
from shopmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = (
        f"{_get_checkpoint_root(spark).rstrip('/')}/shopmart-{name}-{uuid.uuid4().hex}"
    )
    filesystem, hadoop_path = files.get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create an empty folder that is deleted when the context exits."""
    folder = create_scratch_dir(spark, name)
    try:
        yield folder
    finally:
        _delete_scratch_dir(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to scratch space and read them back.

    This safely truncates the lineage and gives Spark accurate size statistics, so later joins
    broadcast the result only if it really is small.
    """
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch copy when the context exits."""
    with temporary_folder(rows.sparkSession, "step") as folder:
        yield _write_and_read(rows, folder)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = create_scratch_dir(spark, "pass")
        checkpointed_df = _write_and_read(rows, self._folder)
        if previous_folder:
            _delete_scratch_dir(spark, previous_folder)
        return checkpointed_df


def _write_and_read(rows: DataFrame, empty_folder: str) -> DataFrame:
    # Clean up shuffle files, since they are never read again once the result is written.
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.mode("append").parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)


def _delete_scratch_dir(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = files.get_filesystem_and_path(spark, folder)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()
