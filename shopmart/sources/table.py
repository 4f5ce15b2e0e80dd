"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Overwriting a directory deletes the old rows before the new ones exist. Instead, each write goes to
a new directory and then commits a small, numbered JSON manifest listing the active partitions. A
run that fails before the commit leaves the table unchanged. Updates are copy-on-write: the affected
partitions are rewritten. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shopmart.sources import files
from shopmart.sources.schemas import SchemaChanged
from shopmart.sources.scratch import materialized, create_scratch_dir

PARTITION_COLUMN = "part"
# IDs and timestamps make up most of the data, and the default Snappy codec barely compresses them.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: an integer `column`, or an integer SQL `expression` derived from it.

    Derived values are stored in PARTITION_COLUMN.
    """

    column: str
    expression: str | None = None

    @property
    def name(self) -> str:
        return PARTITION_COLUMN if self.expression else self.column

    def value(self) -> Column:
        return expr(self.expression or self.column)


def partition_by_month(column: str) -> Partitioning:
    return Partitioning(column, f"coalesce(year({column}) * 100 + month({column}), 0)")


def partition_by_id_range(column: str) -> Partitioning:
    """Partition by ranges of consecutive IDs, using at most 256 partitions even for sparse IDs."""
    return Partitioning(column, f"coalesce(pmod({column} div 4096, 256), 0)")


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    partitioning: dict | None
    # Active partitions by write ID. An unpartitioned write has the single partition "".
    writes: dict[str, list[str]]
    progress: dict

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def layout(self) -> Partitioning | None:
        return Partitioning(**self.partitioning) if self.partitioning else None


class Table:
    """A versioned table at `path`. `partitioning` applies when it is created or replaced.

    Write methods accept `progress`: JSON metadata committed atomically with the data, such as a
    stream's batch ID (`step`). Retries use it to skip work that is already committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._known: _Version | None = None
        self._view: tuple[str, str] | None = None

    def exists(self) -> bool:
        return self._current() is not None

    @property
    def progress(self) -> dict:
        version = self._current()
        return version.progress if version else {}

    def has_applied(self, step: int) -> bool:
        return step <= self.progress.get("step", step - 1)

    def read(self, partitions: Column | None = None) -> DataFrame:
        """Read the current snapshot. `partitions` is an optional filter on PARTITION_COLUMN."""
        version = self._existing()
        return self._scan(version, version.writes, partitions)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys`, reading only the relevant partitions."""
        return _join_on_keys(
            self._rows_of(self._partitions_with(keys)), keys, "left_semi"
        )

    def replace(self, rows: DataFrame, **progress: object) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        self._commit(rows, self.partitioning, {}, progress)
        return self.read()

    def append(self, rows: DataFrame, **progress: object) -> None:
        """Append rows without rewriting existing files, creating the table if needed."""
        self.rewrite((), rows, **progress)

    def rewrite(
        self, partitions: Collection[object], rows: DataFrame, **progress: object
    ) -> None:
        """Atomically drop `partitions` and append `rows`. Raises on a schema mismatch."""
        version = self._current()
        if version is None:
            self._commit(rows, self.partitioning, {}, progress)
            return
        self.require_schema(rows)
        dropped = set(map(str, partitions))
        retained_writes = _filter_partitions(
            version.writes, lambda part: part not in dropped
        )
        self._commit(
            rows, version.layout, retained_writes, {**version.progress, **progress}
        )

    def revise(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **progress: object,
    ) -> None:
        """Replace the rows matching `keys` with the result of applying `transform` to them."""
        partitions = self._partitions_with(keys)
        existing = self._rows_of(partitions)
        updated = transform(_join_on_keys(existing, keys, "left_semi"))
        self.require_schema(updated)
        self.rewrite(
            partitions,
            updated.unionByName(_join_on_keys(existing, keys, "left_anti")),
            **progress,
        )

    def upsert(self, rows: DataFrame, key: Sequence[str], **progress: object) -> None:
        """Upsert `rows` by `key`, creating the table if needed."""
        if not self.exists():
            self.append(rows, **progress)
            return
        self.require_schema(rows)
        with materialized(rows) as rows:
            self.revise(rows.select(*key), lambda _: rows, **progress)

    def require_schema(self, rows: DataFrame) -> None:
        """Raise SchemaChanged if the table exists and `rows` has other columns or types."""
        version = self._current()
        if version is not None:
            expected = version.columns.simpleString()
            actual = rows.schema.simpleString()
            if expected != actual:
                raise SchemaChanged(
                    f"{self.path} holds {expected} but was given {actual}"
                )

    def sql(self, where: str = "true") -> str:
        """Build a SQL query for the current snapshot, excluding columns prefixed with `_`."""
        version = self._existing()
        fields = [field for field in version.columns if not field.name.startswith("_")]
        columns = ", ".join(field.name for field in fields)
        root = files.qualify_path(self.spark, self.path)
        selects = []
        for write_id, parts in version.writes.items():
            select = f"select {columns} from parquet.`{root}/data/write={write_id}` t where ({where})"
            is_derived = version.layout and version.layout.expression
            selects.append(
                f"{select} and {PARTITION_COLUMN} in ({', '.join(parts)})"
                if is_derived
                else select
            )
        nulls = [
            f"cast(null as {field.dataType.simpleString()}) as {field.name}"
            for field in fields
        ]
        return " union all ".join(selects) or f"select {', '.join(nulls)} where false"

    def publish(self, view: str, where: str = "true") -> None:
        """Register a permanent catalog view of the table and refresh it after each write."""
        self._view = view, where
        if self.exists():
            self.spark.sql(f"create or replace view {view} as {self.sql(where)}")

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs, for a retention job to delete."""
        version, unused = self._current(), []
        for name in files.glob_names(self.spark, f"{self.path}/data/write=*"):
            write_id = name.partition("=")[2]
            if version is None or write_id not in version.writes:
                unused.append(self._folder(write_id))
                continue
            parts = set(self._written_parts(write_id, version.layout)) - set(
                version.writes[write_id]
            )
            unused += [
                self._folder(write_id, version.layout, part) for part in sorted(parts)
            ]
        return unused

    def _partitions_with(self, keys: DataFrame) -> set[str]:
        """Find the partitions for `keys`, scanning the table if they lack the partition column."""
        layout = self._existing().layout
        if layout is None:
            return {""}
        source = (
            keys
            if layout.column in keys.columns
            else _join_on_keys(self.read(), keys, "left_semi")
        )
        return {
            str(row[0]) for row in source.select(layout.value()).distinct().collect()
        }

    def _rows_of(self, partitions: Collection[str]) -> DataFrame:
        version = self._existing()
        return self._scan(
            version, _filter_partitions(version.writes, lambda part: part in partitions)
        )

    def _scan(
        self, version: _Version, writes: dict, condition: Column | None = None
    ) -> DataFrame:
        paths = [
            self._folder(w, version.layout, part) for w in writes for part in writes[w]
        ]
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        rows = reader.schema(version.columns.add("write", "string")).parquet(*paths)
        if condition is not None and paths:
            rows = rows.filter(condition)
        return rows.selectExpr(*version.columns.names)

    def _folder(
        self, write_id: str, layout: Partitioning | None = None, part: str = ""
    ) -> str:
        write_dir = f"{self.path}/data/write={write_id}"
        return f"{write_dir}/{layout.name}={part}" if layout else write_dir

    def _written_parts(self, write_id: str, layout: Partitioning | None) -> list[str]:
        if layout is None:
            return [""]
        names = files.glob_names(self.spark, self._folder(write_id, layout, "*"))
        return [name.partition("=")[2] for name in names]

    def _commit(
        self,
        rows: DataFrame,
        layout: Partitioning | None,
        retained_writes: dict,
        progress: dict,
    ) -> None:
        write_id = uuid.uuid4().hex
        schema = rows.schema.jsonValue()
        previous = self._current()
        if layout:
            # Rebalance to avoid small files and to split partitions too large for one task.
            rows = rows.withColumn(layout.name, layout.value()).hint(
                "rebalance", layout.name
            )
        writer = rows.write.option("compression", COMPRESSION)
        writer.parquet(self._folder(write_id), partitionBy=layout and layout.name)
        writes = _filter_partitions(
            {**retained_writes, write_id: self._written_parts(write_id, layout)},
            lambda _: True,
        )
        number = previous.number + 1 if previous else 1
        version = _Version(number, schema, layout and asdict(layout), writes, progress)
        files.publish_text(
            self.spark, self._version_file(number), json.dumps(asdict(version))
        )
        if self._view:
            self.publish(*self._view)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _current(self) -> _Version | None:
        """Return the latest version, or None if the table does not exist.

        Version numbers are contiguous, so exponential search avoids a directory listing.
        """
        cached_number = number = self._known.number if self._known else 0
        stride = 1
        while stride:
            if files.exists(self.spark, self._version_file(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        if number > cached_number:
            manifest_json = files.read_text(self.spark, self._version_file(number))
            self._known = _Version(**json.loads(manifest_json))
        return self._known

    def _existing(self) -> _Version:
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return version


def get_output_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    partitioning: Partitioning | None = None,
    database: str | None = None,
) -> Table:
    """Return the table `name` under `output_dir`, defaulting to a new scratch directory.

    If `database` is set, a view with the same name is kept in sync there.
    """
    table = Table(
        spark, f"{output_dir or create_scratch_dir(spark, name)}/{name}", partitioning
    )
    if database:
        table.publish(f"{database}.{name}")
    return table


def _filter_partitions(
    writes: dict[str, list[str]], predicate: Callable[[str], bool]
) -> dict[str, list[str]]:
    filtered = {
        write_id: list(filter(predicate, parts)) for write_id, parts in writes.items()
    }
    return {write_id: parts for write_id, parts in filtered.items() if parts}


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(keys, keys.columns, how).select(rows.columns)
