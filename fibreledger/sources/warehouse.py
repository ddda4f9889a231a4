"""Versioned Parquet output tables with atomic commits.

Overwriting Parquet in place loses data when a job fails halfway. Here Spark always writes to a new folder, then
commits a small version file listing the folders that make up the table. Readers see either the old or the new
version, unchanged partitions keep their files, and files from earlier runs are preserved. A table supports one
writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibreledger.session import create_scratch_folder
from fibreledger.sources.files import (
    ConcurrentWriteError,
    Folder,
    Journal,
    glob_literal,
)
from fibreledger.sources.schemas import require_same_schema

MONTH_COLUMN = "mes"
MOST_FOLDERS = 64

# Data folders by month partition, relative to the warehouse root. Unpartitioned tables use the key "".
PartitionFolders = dict[str, list[str]]


class CommitMarker(NamedTuple):
    """Identifies a run or micro-batch. It is committed with the data, which makes retries idempotent."""

    writer: str
    number: int


class CompactionPolicy(NamedTuple):
    """The folder count that triggers compaction of a partition, and the function that merges its rows."""

    most_folders: int
    merge: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: StructType | None = None
    folders: PartitionFolders = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    writer: str | None = None

    def has(self, marker: CommitMarker | None) -> bool:
        if marker is None:
            return False
        last_committed = self.marks.get(marker.writer, -1)
        if last_committed > marker.number:
            raise ConcurrentWriteError(
                f"{marker.writer} is at number {marker.number} but the table already has {last_committed}; was a checkpoint lost?"
            )
        return last_committed == marker.number


class Warehouse:
    """A folder of output tables. Tables with a ``mes`` column are partitioned by month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.path = self.root.path
        self._own_folders: set[str] = set()

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, path: str | None = None) -> Warehouse:
        """Open the warehouse at ``path`` or, if omitted, an empty temporary one that lasts until the application ends."""
        return cls(spark, path or create_scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        return Table(self, name)

    def tables(self, pattern: str = "*") -> list[Table]:
        """List the existing tables whose names match a glob pattern."""
        candidates = (
            self.table(path.partition("/")[0])
            for path in self.root.find(f"{pattern}/versions")
        )
        return [table for table in candidates if table.exists()]

    def replace_tables(
        self,
        df: DataFrame,
        table_name_col: Column,
        table_names: Sequence[str],
        marker: CommitMarker | None = None,
        months: Sequence[date] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite several tables in a single pass, or only the ``months`` partitions that ``df`` covers.

        ``table_name_col`` gives each row's target table. See ``Table.replace`` for ``rebalance``.
        """
        output_folder = self._write(df, {"_table": table_name_col}, rebalance)
        for table in map(self.table, table_names):
            version = table._version()
            retained_folders = (
                {} if months is None else _exclude_months(version.folders, months)
            )
            table._publish(
                version,
                df.schema,
                retained_folders
                | self._folders(f"{output_folder}/_table={table.name}", df),
                marker,
            )

    @contextmanager
    def interim(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` for reuse in a temporary folder that no table references and that is deleted on exit."""
        folder = f"data/{uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        try:
            yield self.spark.read.schema(df.schema).parquet(
                glob_literal(f"{self.path}/{folder}")
            )
        finally:
            self.root.remove(folder)

    def unused_folders(self) -> list[str]:
        """List data folders that no table references, for a retention policy to expire while no job is running."""
        referenced = [
            folder.removeprefix(f"{self.path}/")
            for table in self.tables()
            for folder in table.folders()
        ]
        unreferenced = []
        pending = self.root.find("data/*")
        while pending:
            folder = pending.pop()
            if any(path.startswith(f"{folder}/") for path in referenced):
                pending += self.root.find(f"{folder}/*=*")
            elif folder not in referenced:
                unreferenced.append(f"{self.path}/{folder}")
        return sorted(unreferenced)

    def discard_own_unused(self) -> None:
        """Delete the unreferenced folders written by this instance. Folders from other runs are preserved."""
        for path in self.unused_folders():
            folder = path.removeprefix(f"{self.path}/")
            if "/".join(folder.split("/")[:2]) in self._own_folders:
                self.root.remove(folder)

    def _store(self, df: DataFrame, rebalance: bool = True) -> PartitionFolders:
        return self._folders(self._write(df, {}, rebalance), df)

    def _write(
        self,
        df: DataFrame,
        partition_cols: Mapping[str, Column],
        rebalance: bool = True,
    ) -> str:
        folder = f"data/{uuid4().hex}"
        partition_cols = (
            {**partition_cols, "_month": F.col(MONTH_COLUMN)}
            if MONTH_COLUMN in df.columns
            else dict(partition_cols)
        )
        df = df.withColumns(partition_cols)
        if partition_cols and rebalance:
            # Without rebalancing, every task would write a small file to every month partition.
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(f"{self.path}/{folder}")
        self._own_folders.add(folder)
        return folder

    def _folders(self, output_folder: str, df: DataFrame) -> PartitionFolders:
        if MONTH_COLUMN not in df.columns:
            return {"": self.root.find(output_folder)}
        return {
            folder.rpartition("=")[2]: [folder]
            for folder in self.root.find(f"{output_folder}/_month=*")
        }


class Table:
    """A versioned output table. Each write is atomic, and is skipped if its marker is already committed."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name
        self._versions = Journal(warehouse.root, f"{name}/versions")

    def exists(self) -> bool:
        return self._version().schema is not None

    def has(self, marker: CommitMarker) -> bool:
        """Check whether this run or micro-batch has already been committed."""
        return self._version().has(marker)

    def changes(self) -> int:
        """Return the number of commits to the table."""
        return self._version().number

    def last_writer(self) -> str | None:
        """Return the writer of the latest commit, or ``None`` if it had no marker."""
        return self._version().writer

    def months(self) -> list[date]:
        """List the non-empty month partitions. An unpartitioned table has none."""
        return sorted(
            date.fromisoformat(month) for month in self._version().folders if month
        )

    def folders(self, months: Iterable[date] | None = None) -> list[str]:
        """List the table's Parquet folders, optionally only those of the given months."""
        return self._paths(_select_months(self._version().folders, months))

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the current version, optionally only the given months. Later commits do not affect the result."""
        version = self._existing_version()
        return self._scan(version.schema, _select_months(version.folders, months))

    def schema(self) -> StructType:
        return self._existing_version().schema

    def require_layout(self, schema: StructType) -> None:
        require_same_schema(self.name, self.schema(), schema)

    def ensure(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist. An existing table keeps its data and schema."""
        version = self._version()
        if version.schema is None:
            self._publish(version, schema, {})
        return self

    def replace(
        self, df: DataFrame, marker: CommitMarker | None = None, rebalance: bool = True
    ) -> Table:
        """Overwrite the schema and all data. Earlier commit markers are discarded along with their data.

        ``rebalance`` shuffles the rows by month first. The output of a join or aggregation can skip that shuffle,
        since its task count already scales with its size and each task writes one file per month.
        """
        version = self._version()
        if version.has(marker):
            return self
        return self._publish(
            _TableVersion(version.number),
            df.schema,
            self.warehouse._store(df, rebalance),
            marker,
        )

    def append(
        self,
        df: DataFrame,
        marker: CommitMarker | None = None,
        compaction: CompactionPolicy | None = None,
    ) -> Table:
        """Append rows, creating the table if needed. Partitions that have reached the folder limit are compacted."""
        version = self._version()
        if version.has(marker):
            return self
        require_same_schema(self.name, version.schema or df.schema, df.schema)
        max_folders, merge = compaction or CompactionPolicy(
            MOST_FOLDERS, lambda existing_df: existing_df
        )
        folders_to_compact = {
            month: paths
            for month, paths in version.folders.items()
            if len(paths) >= max_folders
        }
        retained_folders = {
            month: paths
            for month, paths in version.folders.items()
            if month not in folders_to_compact
        }
        output_df = (
            df.unionByName(merge(self._scan(version.schema, folders_to_compact)))
            if folders_to_compact
            else df
        )
        return self._publish(
            version,
            df.schema,
            _merge_partition_folders(
                [retained_folders, self.warehouse._store(output_df)]
            ),
            marker,
        )

    def replace_months(
        self, df: DataFrame, months: Sequence[date], marker: CommitMarker | None = None
    ) -> Table:
        """Overwrite the given month partitions with the matching rows of ``df``. A month with no rows ends up empty.

        ``df`` is written without repartitioning, so the output of a join is not shuffled a second time.
        """
        version = self._existing_version()
        if version.has(marker):
            return self
        require_same_schema(self.name, version.schema, df.schema)
        new_folders = self.warehouse._store(
            df.filter(F.col(MONTH_COLUMN).isin(*months)), rebalance=False
        )
        return self._publish(
            version,
            version.schema,
            _exclude_months(version.folders, months) | new_folders,
            marker,
        )

    def take_months(
        self, source: Table, months: Sequence[date], marker: CommitMarker | None = None
    ) -> Table:
        """Overwrite the given month partitions with the current ones of ``source``. Files are shared, not copied."""
        version = self._existing_version()
        source_version = source._existing_version()
        if version.has(marker):
            return self
        require_same_schema(self.name, version.schema, source_version.schema)
        folders = _exclude_months(version.folders, months) | _select_months(
            source_version.folders, months
        )
        return self._publish(version, version.schema, folders, marker)

    def delete_months(self, months: Iterable[date]) -> Table:
        version = self._existing_version()
        return self._publish(
            version, version.schema, _exclude_months(version.folders, months)
        )

    def replace_with_union(
        self, tables: Sequence[Table], marker: CommitMarker | None = None
    ) -> Table:
        """Overwrite this table with the union of the current versions of ``tables``. Files are shared, not copied."""
        version = self._version()
        source_versions = [table._existing_version() for table in tables]
        if version.has(marker):
            return self
        for table, source in zip(tables, source_versions):
            require_same_schema(table.name, source.schema, source_versions[0].schema)
        return self._publish(
            version,
            source_versions[0].schema,
            _merge_partition_folders(source.folders for source in source_versions),
            marker,
        )

    def drop(self) -> None:
        """Drop the table if it exists, so that it can be recreated with a different schema."""
        version = self._version()
        if version.schema is not None:
            self._versions.add(version.number + 1, None)

    def _version(self) -> _TableVersion:
        version_number, metadata = self._versions.latest()
        if metadata is None:
            return _TableVersion(version_number)
        schema = StructType.fromJson(metadata["schema"])
        return _TableVersion(
            version_number,
            schema,
            metadata["folders"],
            metadata["marks"],
            metadata.get("writer"),
        )

    def _existing_version(self) -> _TableVersion:
        version = self._version()
        if version.schema is None:
            raise LookupError(f"{self.warehouse.path} has no table {self.name}")
        return version

    def _paths(self, folders: PartitionFolders) -> list[str]:
        return [
            f"{self.warehouse.path}/{folder}"
            for month in sorted(folders)
            for folder in folders[month]
        ]

    def _scan(self, schema: StructType, folders: PartitionFolders) -> DataFrame:
        spark = self.warehouse.spark
        paths = self._paths(folders)
        if paths:
            return spark.read.schema(schema).parquet(*map(glob_literal, paths))
        return (
            spark.range(0)
            .select(F.lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )

    def _publish(
        self,
        base_version: _TableVersion,
        schema: StructType,
        folders: PartitionFolders,
        marker: CommitMarker | None = None,
    ) -> Table:
        markers = (
            {**base_version.marks, marker.writer: marker.number}
            if marker
            else base_version.marks
        )
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "marks": markers,
        }
        self._versions.add(
            base_version.number + 1, {**metadata, "writer": marker and marker.writer}
        )
        return self


def _merge_partition_folders(
    folder_maps: Iterable[PartitionFolders],
) -> PartitionFolders:
    merged: PartitionFolders = {}
    for folder_map in folder_maps:
        for month, folders in folder_map.items():
            merged.setdefault(month, []).extend(folders)
    return merged


def _select_months(
    folders: PartitionFolders, months: Iterable[date] | None
) -> PartitionFolders:
    selected_months = (
        folders if months is None else {month.isoformat() for month in months}
    )
    return {
        month: paths for month, paths in folders.items() if month in selected_months
    }


def _exclude_months(
    folders: PartitionFolders, months: Iterable[date]
) -> PartitionFolders:
    excluded_months = {month.isoformat() for month in months}
    return {
        month: paths for month, paths in folders.items() if month not in excluded_months
    }
