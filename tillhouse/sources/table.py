"""Overwrite, append and merge for Parquet tables, each run as Spark jobs followed by an atomic commit.

A merge is persisted as signed rows, which serve as the version's change feed, and the affected
partitions are rewritten. The files are the source of truth; the catalog entry can always be rebuilt
from them. A table assumes a single writer at a time. This module never deletes files.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_now
from tillhouse.operators.changes import (
    SIGN,
    UpdateCondition,
    added,
    always,
    apply_changes,
    with_sign,
    upsert_changes,
)
from tillhouse.operators.joins import union_all
from tillhouse.sources.catalog import CatalogEntry, ExternalTable, column_list, quoted
from tillhouse.sources.files import Folder, StorageUsage, glob_any_of, exactly
from tillhouse.sources.scratch import materialized
from tillhouse.sources.versions import (
    WRITE_ID,
    Partition,
    Progress,
    Version,
    find_latest_version,
    load_version,
    new_write_path,
    list_partition_folders,
    commit_version,
    write_of,
)

log = logging.getLogger(__name__)

# Callback that receives the commit stage ('written', 'recorded' or 'published') and the table name.
Listener = Callable[[str, str], None]

WRITE_OPTIONS = {
    "compression": "zstd",
    # Enables delta encoding for ids and keys whose cardinality is too high for dictionary encoding.
    "parquet.writer.version": "v2",
    # Row groups are the unit of data skipping and read parallelism, so a file should have several.
    "parquet.block.size": 16 * 1024 * 1024,
    # The version file already marks success, and a _SUCCESS marker would be counted as a small file.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the table schema."""


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance."""

    def __init__(
        self,
        folder: Folder,
        entry: CatalogEntry | None = None,
        partition_by: Sequence[str] = (),
        listener: Listener | None = None,
    ):
        """Open the table. `partition_by` applies only to a new table; an existing one keeps its partitioning."""
        self.spark = folder.spark
        self.folder = folder
        self.entry = entry
        self._listener = listener
        self.current = find_latest_version(folder) or Version(
            partition_by=list(partition_by)
        )

    @property
    def name(self) -> str:
        return self.entry.full_name if self.entry else self.folder.path

    @property
    def exists(self) -> bool:
        return self.current.number > 0

    @property
    def progress(self) -> Progress:
        return self.current.progress

    @property
    def watermark(self) -> datetime:
        return self.current.watermark

    def has_made(self, progress: Progress) -> bool:
        """Return whether `progress` is already committed, so a load ending there would add nothing."""
        return self.exists and progress.items() <= self.progress.items()

    def version(self, number: int) -> Version:
        if not 1 <= number <= self.current.number:
            raise LookupError(
                f"{self.name} has no version {number}"
                if self.exists
                else f"{self.name} is not there"
            )
        return (
            self.current
            if number == self.current.number
            else load_version(self.folder, number)
        )

    def read(
        self,
        version: int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read a version (the current one by default), optionally restricted to `partitions`."""
        return self._rows(
            self.version(self.current.number if version is None else version),
            partitions,
        )

    def changes_since(self, from_version: int) -> DataFrame | None:
        """Return the signed changes from `from_version` to the current version, or None if no load ran since."""
        if from_version == 0:
            return with_sign(self.read(), 1) if self.exists else None
        change_dfs = []
        merge_paths = []
        before = self.version(from_version)
        for after in map(
            self.version, range(from_version + 1, self.current.number + 1)
        ):
            if after.merge:
                merge_paths.append(after.merge)
            elif after.operation == "append":
                change_dfs.append(
                    with_sign(
                        self._rows(
                            after, after.partitions.keys() - before.partitions.keys()
                        ),
                        1,
                    )
                )
            elif after.operation != "reorganize":
                change_dfs += [
                    with_sign(self._rows(before), -1),
                    with_sign(self._rows(after), 1),
                ]
            before = after
        if merge_paths:
            change_dfs.append(self._changes(merge_paths))
        return union_all(change_dfs) if change_dfs else None

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Create the table or replace all of its rows. If it is unpartitioned, each task writes one file."""
        self._commit(
            "overwrite",
            replace(self.current, columns=dict(df.dtypes), folders=self._write(df)),
            progress,
        )

    def overwrite_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`, whose rows must all belong to them. Other partitions are not read."""
        self.check_columns(df)
        snapshot = replace(
            self.current, columns=self.current.columns or dict(df.dtypes)
        )
        self._commit(
            "overwrite", snapshot.replacing(partitions, self._write(df)), progress
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append `df` without reading existing data. All rows must belong to new partitions."""
        self.check_columns(df)
        self._commit_append(df, self._write(df), progress)

    def upsert(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        condition: UpdateCondition = always,
        progress: Progress | None = None,
    ) -> None:
        """Insert new keys from `source_df` and update existing keys where `condition` holds.

        Matching scans the full table, so this is intended for small tables.
        """
        if not self.exists:
            self.overwrite(source_df, progress)
            return
        self.check_columns(source_df)
        # The source is used twice. Materializing it avoids recomputation and gives Spark its size before the join.
        with materialized(source_df) as staged_df:
            self.apply(
                upsert_changes(self.read(), staged_df, keys, condition), keys, progress
            )

    def apply(
        self, changes: DataFrame, keys: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Merge signed rows into the table. They are computed once and persisted as the version's change feed."""
        if not self.exists:
            self.overwrite(added(changes), progress)
            return
        self.check_columns(added(changes))
        self._save(changes.write, merge_path := new_write_path("changes"))
        changes = self._changes([merge_path])
        affected_partitions = self.partitions_of(changes)
        new_folders = (
            self._write_changed(affected_partitions, changes, keys)
            if affected_partitions
            else []
        )
        self._commit(
            "merge",
            self.current.replacing(affected_partitions, new_folders),
            progress,
            merge_path,
        )

    def reorganize(
        self, partitions: Collection[Partition], arranged: DataFrame, layout: str
    ) -> None:
        """Rewrite `partitions` with the same rows, preserving the task partitioning and sort order of `arranged`."""
        self._commit_rewrite(partitions, self._write(arranged, arranged=True), layout)

    def restore(self, version_number: int) -> None:
        """Restore an earlier version's rows and progress as a new version, without copying data."""
        self._commit("restore", self.version(version_number))

    def partition_text(self) -> str:
        """Return a SQL expression for a row's partition values. Empty strings become null, as in partition paths."""
        values = ", ".join(
            f"nullif(string({quoted(name)}), '')" for name in self.current.partition_by
        )
        return f"CAST(array({values}) AS array<string>)"

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of `df`. The result is no larger than the table's catalog metadata."""
        return {
            tuple(values)
            for (values,) in df.selectExpr(self.partition_text()).distinct().collect()
        }

    def partition_usage(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, StorageUsage]:
        """Return the file count and size of each existing partition, optionally restricted to `partitions`."""
        partition_folders = self.current.partitions
        selected = (
            partition_folders
            if partitions is None
            else partition_folders.keys() & partitions
        )
        return {
            partition: self.folder.usage(partition_folders[partition])
            for partition in selected
        }

    def due_for(self, layout: str) -> dict[Partition, int]:
        """Return the estimated size in bytes of each partition that is not stored in `layout`."""
        pending = self.current.partitions.keys() - self.current.partitions_in_layout(
            layout
        )
        return {
            partition: usage.bytes
            for partition, usage in self.partition_usage(pending).items()
        }

    def check_columns(self, df: DataFrame) -> None:
        """Validate the column names and types of `df` against the table schema, ignoring column order."""
        actual = set(df.dtypes)
        expected = set(self.current.columns.items())
        if self.exists and actual != expected:
            raise SchemaMismatchError(
                f"{self.name} lacks {sorted(actual - expected)}; the rows lack {sorted(expected - actual)}"
            )

    def sync_catalog(self) -> None:
        """Sync the catalog with the files, dropping an orphaned entry or restoring a missing one."""
        if self.exists:
            self._publish()
        else:
            self.entry.drop()

    def _publish(self) -> None:
        self.entry.publish(self._external(self.current))

    def _external(self, snapshot: Version, measured: bool = True) -> ExternalTable:
        locations = {
            partition: self._path(folder)
            for partition, folder in snapshot.partitions.items()
        }
        location = locations.pop((), self.folder.path)
        return ExternalTable(
            snapshot.columns, snapshot.partition_by, location, locations, measured
        )

    def _rows(
        self, snapshot: Version, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        selected = (
            snapshot.partitions
            if partitions is None
            else snapshot.partitions.keys() & partitions
        )
        return self._rows_in(snapshot, map(snapshot.partitions.get, selected))

    def _rows_in(self, snapshot: Version, folders: Iterable[str]) -> DataFrame:
        if not (folders := sorted(folders)):
            null_columns = [
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in snapshot.columns.items()
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(
            column_list({**snapshot.columns, WRITE_ID: "string"})
        )
        df = reader.option("basePath", self._path("data")).parquet(
            *map(self._path, _build_glob_patterns(folders))
        )
        return df.selectExpr(*map(quoted, snapshot.columns))

    def _changes(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            column_list({**self.current.columns, SIGN: "int"})
        )
        return reader.parquet(*map(self._path, folders))

    def _write(self, df: DataFrame, arranged: bool = False) -> list[str]:
        write_path = new_write_path("data")
        partition_by = self.current.partition_by
        if partition_by and not arranged:
            # Rebalancing shuffles each partition's rows to one task and splits tasks that exceed the advisory
            # size. A small partition usually becomes one file, while a skewed one is written by many tasks.
            df = df.hint("rebalance", *partition_by)
        self._save(df.write.partitionBy(*partition_by), write_path)
        return list_partition_folders(self.folder, write_path, partition_by)

    def _write_changed(
        self, partitions: Collection[Partition], changes: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        return self._write(
            apply_changes(self.read(partitions=partitions), changes, keys)
        )

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**WRITE_OPTIONS).parquet(self._path(folder))

    def _commit_append(
        self, df: DataFrame, new_folders: list[str], progress: Progress | None
    ) -> None:
        snapshot = self.current
        if (
            conflicts := Version(folders=new_folders).partitions.keys()
            & snapshot.partitions.keys()
        ):
            raise ValueError(f"{self.name} already has the partitions {conflicts}")
        columns = snapshot.columns or dict(df.dtypes)
        self._commit(
            "append",
            replace(snapshot, columns=columns, folders=snapshot.folders + new_folders),
            progress,
        )

    def _commit_rewrite(
        self,
        partitions: Collection[Partition],
        new_folders: list[str],
        layout: str | None,
    ) -> None:
        self._commit(
            "reorganize", self.current.replacing(partitions, new_folders, layout)
        )

    def _commit(
        self,
        operation: str,
        snapshot: Version,
        progress: Progress | None = None,
        merge_path: str | None = None,
    ) -> None:
        self._notify("written")
        snapshot = replace(
            snapshot,
            number=self.current.number + 1,
            operation=operation,
            made_at=utc_now().isoformat(),
            merge=merge_path,
            progress=snapshot.progress | (progress or {}),
        )
        commit_version(self.folder, snapshot)
        self.current = snapshot
        log.info(
            "%s: version %d by %s, watermark %s",
            self.name,
            snapshot.number,
            operation,
            snapshot.watermark,
        )
        self._notify("recorded")
        if self.entry:
            self.sync_catalog()
        self._notify("published")

    def _notify(self, stage: str) -> None:
        if self._listener:
            self._listener(stage, self.name)

    def _path(self, folder: str) -> str:
        return f"{self.folder.path}/{folder}"


def _build_glob_patterns(folders: Sequence[str]) -> list[str]:
    """Build one glob per write, so a single listing replaces an existence check for each partition.

    The first folder is passed separately because Spark logs a stack trace when its only path is a glob.
    """
    by_write = groupby(folders[1:], write_of)
    globs = [
        f"{root}/{glob_any_of(path.removeprefix(f'{root}/') for path in paths)}"
        for root, paths in by_write
    ]
    return [exactly(folders[0]), *globs]
