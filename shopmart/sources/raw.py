"""Read raw tables from a folder by table name.

The table `orders` is either `raw_orders.parquet` or `orders.csv`; each may be one file or a
folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopmart.sources import files
from shopmart.sources.csv_files import read_csv, stream_csv
from shopmart.sources.schemas import (
    BATCH_COLUMN,
    SCHEMAS,
    SchemaChanged,
    get_schema_with_batch,
)
from shopmart.sources.table import Table


def parquet_path(folder: str, table: str) -> str:
    return f"{folder}/raw_{table}.parquet"


def csv_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.csv"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return _read_with_schema(spark, folder, table, SCHEMAS[table])


def read_deliveries(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table with each row's batch number, for use in merge jobs."""
    schema = get_schema_with_batch(table)
    path = parquet_path(folder, table)
    if files.exists(spark, path):
        require_columns(spark, path, schema)
    return _read_with_schema(spark, folder, table, schema)


def load_raw(target: Table, folder: str, table: str, multi_line: bool = True) -> None:
    """Sync a raw table into `target`, so that all models read the same snapshot.

    The target tracks which files it has loaded. New files are appended incrementally; a changed
    or missing file means the table was re-exported and triggers a full reload.
    """
    spark = target.spark
    schema = SCHEMAS[table]
    path = _resolve_raw_path(target.spark, folder, table)
    source_files = files.list_data_files(spark, path)
    loaded_files = target.progress.get("files", {})
    is_incremental = bool(loaded_files) and all(
        source_files.get(name) == metadata for name, metadata in loaded_files.items()
    )
    paths = sorted(
        set(source_files) - set(loaded_files) if is_incremental else source_files
    )
    if is_incremental and not paths:
        return
    if path == csv_path(folder, table):
        df = read_csv(spark, paths or path, schema, multi_line)
    else:
        require_columns(spark, path, schema)
        df = spark.read.schema(schema).parquet(*paths)
    (target.append if is_incremental else target.replace)(df, files=source_files)


def list_batch_numbers(table: DataFrame) -> list[int]:
    """Return the batch numbers in arrival order, or `[0]` (one empty batch) if there are no rows."""
    return sorted(
        row[BATCH_COLUMN] for row in table.select(BATCH_COLUMN).distinct().collect()
    ) or [0]


def get_batch(table: DataFrame, batch_number: int) -> DataFrame:
    return table.filter(col(BATCH_COLUMN) == batch_number)


def stream_raw(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_step: int | None = None,
    deliveries: bool = False,
) -> DataFrame:
    """Stream a raw table's Parquet or CSV files, picking up new files as they land."""
    schema = get_schema_with_batch(table) if deliveries else SCHEMAS[table]
    stream_path = path = _resolve_raw_path(spark, folder, table)
    trigger_options = {"maxFilesPerTrigger": files_per_step} if files_per_step else {}
    if files.is_file(spark, path):
        # A file stream requires a folder or a glob, so wrap a single file name in a glob.
        stream_path = f"{folder}/{{{path.rpartition('/')[2]}}}"
    if path == csv_path(folder, table):
        return stream_csv(spark, stream_path, schema, **trigger_options)
    if files.get_total_size(spark, path) > 0:
        require_columns(spark, path, schema)
    return (
        spark.readStream.schema(schema).options(**trigger_options).parquet(stream_path)
    )


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail if Parquet files lack a declared column, which Spark would silently read as nulls."""
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise SchemaChanged(f"{path} lacks the columns {sorted(missing)}")


def _resolve_raw_path(spark: SparkSession, folder: str, table: str) -> str:
    paths = parquet_path(folder, table), csv_path(folder, table)
    for path in paths:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"neither {' nor '.join(paths)} exists")


def _read_with_schema(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    path = _resolve_raw_path(spark, folder, table)
    if path == csv_path(folder, table):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
