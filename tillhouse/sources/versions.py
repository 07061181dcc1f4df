"""Version files: small JSON manifests that list the Parquet folders making up a table.

A job cannot read and overwrite the same plain Parquet data, and overwrites are not atomic. Spark
therefore writes each change to a new folder, and a numbered manifest lists the active folders:

    <table>/data/write_id=<id>/<partition>/*.parquet    immutable data files
    <table>/changes/write_id=<id>/*.parquet             the signed rows of one merge
    <table>/versions/00000007.json                      the manifest, committed last by a rename

The manifest also records how much of the table's input has been consumed, so a job that fails
before the rename changes neither data nor progress.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from tillhouse.functions.times import MIN_TIMESTAMP
from tillhouse.sources.files import Folder, unique_name

# Partition values as strings, in partition column order; () for an unpartitioned table.
Partition = tuple[str | None, ...]

# Job state persisted between runs, such as the watermark. Must be JSON-serializable.
Progress = dict[str, Any]

WRITE_ID = "write_id"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the state before the first write. Paths are relative to the table root."""

    number: int = 0
    # The operation that created this version: 'overwrite', 'append', 'merge', 'reorganize' or 'restore'.
    operation: str = ""
    made_at: str = ""
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    # One data folder per partition.
    folders: list[str] = field(default_factory=list)
    # The change feed folder, if a merge created this version.
    merge: str | None = None
    # Write path -> data layout applied by table maintenance.
    layouts: dict[str, str] = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)

    @property
    def watermark(self) -> datetime:
        """The latest input timestamp processed so far, even if its rows were filtered out."""
        return get_watermark(self.progress)

    @cached_property
    def partitions(self) -> dict[Partition, str]:
        return {_parse_partition(folder): folder for folder in self.folders}

    def partitions_in_layout(self, layout: str) -> set[Partition]:
        """Return the partitions that maintenance wrote in `layout` and that have not been rewritten since."""
        return {
            values
            for values, folder in self.partitions.items()
            if self.layouts.get(write_of(folder)) == layout
        }

    def replacing(
        self,
        partitions: Collection[Partition],
        new_folders: list[str],
        layout: str | None = None,
    ) -> "Version":
        """Return a copy with `partitions` replaced by `new_folders`, which were written in `layout`."""
        removed = set(partitions)
        folders = [
            folder
            for partition, folder in self.partitions.items()
            if partition not in removed
        ] + new_folders
        all_layouts = self.layouts | dict.fromkeys(map(write_of, new_folders), layout)
        layouts = {
            path: all_layouts[path]
            for path in map(write_of, folders)
            if all_layouts.get(path)
        }
        return replace(self, folders=folders, layouts=layouts)


def make_watermark_progress(timestamp: datetime, name: str = "watermark") -> Progress:
    """Build the progress entry for a job that has read its input up to and including `timestamp`."""
    return {name: timestamp.isoformat()}


def get_watermark(progress: Progress, name: str = "watermark") -> datetime:
    return datetime.fromisoformat(progress[name]) if name in progress else MIN_TIMESTAMP


def new_write_path(subdir: str) -> str:
    return f"{subdir}/{WRITE_ID}={unique_name()}"


def write_of(folder: str) -> str:
    """Return the write path that contains the given partition folder."""
    return "/".join(folder.split("/")[:2])


def list_partition_folders(
    table_root: Folder, write_path: str, partition_by: Sequence[str]
) -> list[str]:
    """List the partition folders under `write_path`, which may be a glob pattern."""
    return table_root.matching("/".join([write_path, *("*=*" for _ in partition_by)]))


def find_latest_version(table_root: Folder) -> Version | None:
    """Find the latest version, if any, by exponential search. Relies on version numbers being contiguous."""

    def is_missing(number: int) -> bool:
        return not table_root.has(_version_file_name(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    return load_version(table_root, latest) if latest else None


def load_version(table_root: Folder, number: int) -> Version:
    return _read_version_file(table_root / _version_file_name(number))


def commit_version(table_root: Folder, version: Version) -> None:
    """Commit a version by renaming its manifest into place. Fails if another writer already used its number."""
    temp_file = table_root / f"versions/{unique_name()}.draft"
    temp_file.write_text(json.dumps(asdict(version)))
    temp_file.move_to(table_root / _version_file_name(version.number))


def _version_file_name(number: int) -> str:
    return f"versions/{number:08d}.json"


def _read_version_file(file: Folder) -> Version:
    return Version(**json.loads(file.read_text()))


def _parse_partition(folder: str) -> Partition:
    values = [unquote(segment.partition("=")[2]) for segment in folder.split("/")[2:]]
    return tuple(None if value == _NULL_PARTITION else value for value in values)
