"""A Parquet table store with atomic multi-table commits.

Plain Parquet cannot be updated, and a job that fails during an overwrite or append leaves a partially written
table. Each write therefore goes to a new directory, and a small commit file lists the current directories::

    <root>/prices/write-<id>/utc_day=2025-05-01/part-....parquet
    <root>/commits/0000000007.json

Readers see the latest commit. Files are never overwritten or deleted.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, lit, to_date, when
from pyspark.sql.types import DateType, StructType

from shelfledger.functions.dates import utc_day, utc_midnight
from shelfledger.sources.files import SharedPath

UNDATED_PARTITION = "undated"
_UNPARTITIONED = ""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maps each session to the store root it subscribes to and its post-commit callback.
_SESSION_CALLBACKS: dict[SparkSession, tuple[str, Callable[[], None]]] = {}
# A table snapshot: its data directories and the metadata of any external files it was cloned from.
Contents = tuple[frozenset[str], dict[str, Any] | None]


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column name and the date or string expression that gives its value.

    Rows with a null value go to the ``undated`` partition. Dates keep their type for shuffles, sorts and
    comparisons, and are converted to strings only once per partition.
    """

    label: str
    value: Callable[[], Column]
    span: Callable[[str, str], Column] = lambda first, last: lit(True)
    """Builds a data-skipping predicate that holds for every row in an inclusive range of partitions."""

    def is_in(self, df: DataFrame, partitions: Collection[str]) -> Column:
        """Return a predicate that is true for rows in any of the given partitions."""
        value = self.value()
        partition_values = [name for name in partitions if name != UNDATED_PARTITION]
        if df.select(value).schema[0].dataType == DateType():
            partition_values = [lit(name).cast("date") for name in partition_values]
        return when(value.isNull(), UNDATED_PARTITION in partitions).otherwise(
            value.isin(partition_values)
        )


def _to_partition_value(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(UNDATED_PARTITION))


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by the UTC day of a timestamp column, with a separate partition for null timestamps."""

    def build_range_filter(first: str, last: str) -> Column:
        if last == UNDATED_PARTITION:
            return lit(True)
        start = utc_midnight(to_date(lit(first)))
        end = utc_midnight(date_add(lit(last), 1))
        return (col(timestamp_col) >= start) & (col(timestamp_col) < end)

    return Partitioning("utc_day", lambda: utc_day(timestamp_col), build_range_filter)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table."""

    name: str
    schema: StructType
    partitioning: Partitioning | None = None

    def typed(self, template: str) -> list[str]:
        """Return one SQL expression per column: the template formatted with its name and cast to its type."""
        return [
            f"CAST({template.format(f.name)} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as sorted strings."""
        values_df = df.select(self.partitioning.value().alias("value")).distinct()
        return sorted(
            name
            for (name,) in values_df.select(_to_partition_value(col("value"))).collect()
        )

    def within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``df`` to the given partitions."""
        if partitions:
            df = df.filter(self.partitioning.span(min(partitions), max(partitions)))
        return df.filter(self.partitioning.is_in(df, partitions))


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits first. No changes were applied; reopen the store and rerun the job."""


class Store:
    """The tables under one root as of the latest commit, plus this instance's uncommitted changes.

    A store expects a single writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(SharedPath(spark, root))
        self.version = self._last_version()
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.properties: dict[str, Any] = state.get("properties", {})
        # Keyed by table name: the directories of each partition, and the external source files of a clone.
        self._folders: dict[str, dict[str, list[str]]] = state.get("folders", {})
        self._clones: dict[str, dict[str, Any]] = state.get("clones", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has been written or cloned, even if it is empty."""
        return table.name in self._folders or table.name in self._clones

    def partitions(self, table: Table, min_writes: int = 1) -> list[str]:
        """List the table's partitions that consist of at least ``min_writes`` writes."""
        return sorted(
            name
            for name, folders in self._folders.get(table.name, {}).items()
            if len(folders) >= min_writes
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. Pruned partition directories are never listed."""
        df = self._scan(
            table,
            self._folders_of(
                table, self.partitions(table) if partitions is None else partitions
            ),
        )
        if table.name not in self._clones:
            return df
        cloned_df = self._read_clone(table)
        return (
            cloned_df if partitions is None else table.within(cloned_df, partitions)
        ).unionByName(df)

    def read_from(self, table: Table, first_partition: str) -> DataFrame:
        """Read the partitions whose names sort at or after ``first_partition``."""
        partitions = [
            name for name in self.partitions(table) if name >= first_partition
        ]
        df = self._scan(table, self._folders_of(table, partitions))
        if table.name not in self._clones:
            return df
        return (
            self._read_clone(table)
            .filter(_to_partition_value(table.partitioning.value()) >= first_partition)
            .unionByName(df)
        )

    def contents(self, table: Table) -> Contents:
        """Return a snapshot of the table's metadata for a later call to :meth:`appended_since`."""
        return frozenset(self._folders_of(table, self.partitions(table))), deepcopy(
            self._clones.get(table.name)
        )

    def appended_since(self, table: Table, snapshot: Contents) -> DataFrame | None:
        """Return the rows appended since ``snapshot``, or None if any of its data has been replaced."""
        (old_folders, old_clone), (folders, clone) = snapshot, self.contents(table)
        return (
            self._scan(table, sorted(folders - old_folders))
            if old_folders <= folders and old_clone == clone
            else None
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites or aborted jobs. Delete them only once no job or clone reads them."""
        unused = []
        for name, partitions in self._folders.items():
            referenced = {
                folder for folders in partitions.values() for folder in folders
            }
            referenced_parents = {posixpath.dirname(folder) for folder in referenced}
            for write_dir in self._children(name):
                unused += (
                    set(
                        self._children(write_dir)
                        if write_dir in referenced_parents
                        else [write_dir]
                    )
                    - referenced
                )
        return sorted(map(self._locate, unused))

    def clone(self, table: Table, source: "str | Store") -> None:
        """Create a shallow clone of existing files or another store's table. The source is only read, in place."""
        if self.has(table):
            raise ValueError(f"table {table.name} already exists in {self.root}")
        if not isinstance(source, Store):
            self._clones[table.name] = {
                "path": str(SharedPath(self.spark, source)),
                "replaced": [],
            }
            return
        partition_folders = source._folders.get(table.name, {})
        self._folders[table.name] = {
            name: list(map(source._locate, folders))
            for name, folders in partition_folders.items()
        }
        if table.name in source._clones:
            self._clones[table.name] = dict(source._clones[table.name])

    def append(self, table: Table, df: DataFrame, *, regroup: bool = True) -> DataFrame:
        """Append rows to a table and return them as read back from the written files.

        Rows are rebalanced by partition first, so a small partition gets one file and a large one is split
        across tasks. Use ``regroup=False`` to skip the shuffle when each task holds only a few partitions.
        """
        written = self._write(table, df, regroup)
        partition_folders = self._folders.setdefault(table.name, {})
        for name, folder in written.items():
            partition_folders.setdefault(name, []).append(folder)
        return self._scan(table, list(written.values()))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        regroup: bool = True,
    ) -> DataFrame:
        """Like :meth:`append`, but overwrite the whole table or the given partitions."""
        written = self._write(table, df, regroup)
        if partitions is None:
            retained_folders = {}
            self._clones.pop(table.name, None)
        else:
            if unexpected_partitions := sorted(set(written) - set(partitions)):
                raise ValueError(
                    f"rows for {table.name} fall outside the replaced partitions: {unexpected_partitions}"
                )
            partition_folders = self._folders.get(table.name, {})
            retained_folders = {
                name: folders
                for name, folders in partition_folders.items()
                if name not in partitions
            }
            if clone := self._clones.get(table.name):
                clone["replaced"] = sorted({*clone["replaced"], *partitions})
        self._folders[table.name] = retained_folders | {
            name: [folder] for name, folder in written.items()
        }
        return self._scan(table, list(written.values()))

    def commit(self) -> None:
        """Atomically publish all changes made through this instance."""
        version = self.version + 1
        state = {
            "properties": self.properties,
            "folders": self._folders,
            "clones": self._clones,
        }
        temp_file = SharedPath(
            self.spark, f"{self.root}/commits/_draft-{uuid.uuid4().hex}"
        )
        temp_file.write_text(json.dumps(state, indent=1, sort_keys=True))
        try:
            temp_file.move_to(self._commit_file(version))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} already has a version {version}"
            ) from error
        self.version = version
        for session, (root, on_commit) in list(_SESSION_CALLBACKS.items()):
            if root == self.root and session.sparkContext is self.spark.sparkContext:
                on_commit()

    def follow(self, on_commit: Callable[[], None]) -> None:
        """Run a callback after this application's commits to the store. Replaces the session's previous callback."""
        _SESSION_CALLBACKS[self.spark] = self.root, on_commit

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the changes made in a block, or roll them back on failure so that it can be retried."""
        version = self.version
        saved_state = deepcopy((self.properties, self._folders, self._clones))
        try:
            yield
            self.commit()
        except BaseException:
            if self.version == version:
                self.properties, self._folders, self._clones = saved_state
            raise

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:010d}.json")

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing every commit."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _folders_of(self, table: Table, partitions: Collection[str]) -> list[str]:
        partition_folders = self._folders.get(table.name, {})
        return [
            folder
            for name in sorted(set(partitions))
            for folder in partition_folders.get(name, [])
        ]

    def _locate(self, folder: str) -> str:
        """Resolve a recorded path. This store's paths are relative to the root; another store's are full URIs."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _children(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in SharedPath(self.spark, self._locate(folder)).names()
        ]

    def _write(self, table: Table, df: DataFrame, regroup: bool) -> dict[str, str]:
        """Write rows to a new directory and return each partition's path relative to the root."""
        folder = f"{table.name}/write-{uuid.uuid4().hex}"
        output_path = self._locate(folder)
        df = df.selectExpr(table.typed("`{}`"))
        if table.partitioning is None:
            df.write.parquet(output_path)
            return {_UNPARTITIONED: folder}
        partition_col = table.partitioning.label
        output_df = df.withColumn(partition_col, table.partitioning.value())
        if regroup:
            output_df = output_df.hint("rebalance", partition_col)
        output_df.write.parquet(output_path, partitionBy=partition_col)
        written = {
            child.removeprefix(f"{folder}/{partition_col}="): child
            for child in self._children(folder)
        }
        return {
            UNDATED_PARTITION if name == _HIVE_DEFAULT_PARTITION else name: child
            for name, child in written.items()
        }

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).selectExpr(table.typed("NULL")).limit(0)
        return self.spark.read.schema(table.schema).parquet(*map(self._locate, folders))

    def _read_clone(self, table: Table) -> DataFrame:
        clone = self._clones[table.name]
        df = self.spark.read.schema(table.schema).parquet(clone["path"])
        return (
            df.filter(~table.partitioning.is_in(df, clone["replaced"]))
            if clone["replaced"]
            else df
        )
