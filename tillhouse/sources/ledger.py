"""Append-only tables of raw, unmodified deliveries."""

from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.watermark import Extract, after_watermark, up_to_watermark
from tillhouse.schema import BATCH_TS, BRONZE_TS
from tillhouse.sources.catalog import TableEntry
from tillhouse.sources.files import Folder
from tillhouse.sources.table import Listener, Table
from tillhouse.sources.versions import (
    Partition,
    Progress,
    Version,
    make_watermark_progress,
    new_write_path,
    get_watermark,
)

# A ledger's partition column. Each segment is named after an upper bound on its rows' timestamps.
SEGMENT = "loaded_through"

# Loads averaging fewer rows per task than this are rebalanced into fewer files. Other loads are not shuffled.
_MIN_ROWS_PER_FILE = 100_000


def with_ingestion_timestamp(df: DataFrame, stamp: str = BATCH_TS) -> DataFrame:
    """Add the ingestion timestamp, copied from the delivery's timestamp so that reloads are deterministic."""
    return df.withColumn(BRONZE_TS, F.col(stamp))


def segment_name(end_ts: datetime) -> str:
    """Format `end_ts` in ISO 8601 basic format, which is safe for any file system or metastore."""
    return end_ts.isoformat().replace("-", "").replace(":", "")


def segment_end(segment: Partition) -> datetime:
    return datetime.fromisoformat(segment[0])


class Ledger(Table):
    """An append-only table written in whole segments, registered in the catalog with one partition per segment."""

    def __init__(
        self,
        folder: Folder,
        entry: TableEntry | None = None,
        stamp: str = BATCH_TS,
        listener: Listener | None = None,
    ):
        super().__init__(folder, entry, [SEGMENT], listener)
        self.stamp = stamp

    def records(self, after: datetime | None = None) -> DataFrame:
        """Return the raw rows, optionally only those newer than `after`. Older segments are pruned before file listing."""
        if after is None:
            return self.read().drop(SEGMENT)
        recent_segments = [
            segment
            for segment in self.current.partitions
            if segment_end(segment) > after
        ]
        return after_watermark(
            self.read(partitions=recent_segments), after, BRONZE_TS
        ).drop(SEGMENT)

    def extract(self, consumer_progress: Progress, prefix: str = "") -> Extract:
        """Extract the rows appended since the consumer's last extract, regardless of their timestamps.

        A consumer of multiple ledgers uses a different `prefix` for each to namespace its progress keys.
        """
        consumed_version = consumer_progress.get(f"{prefix}ledger_version", 0)
        watermark = get_watermark(consumer_progress, f"{prefix}watermark")
        folders = self.version(self.current.number).folders
        is_ordered = f"{prefix}watermark" not in consumer_progress
        if consumed_version:
            appends = list(self._appends_after(consumed_version))
            folders = [
                folder
                for before, after in appends
                for folder in after.folders[len(before.folders) :]
            ]
            is_ordered = all(
                get_watermark(after.progress, "oldest_appended") > watermark
                for _, after in appends
            )
        progress = make_watermark_progress(
            max(watermark, self.watermark), f"{prefix}watermark"
        )
        progress[f"{prefix}ledger_version"] = max(
            consumed_version, self.progress["last_append"]
        )
        appended_df = self._rows_in(self.current, folders).drop(SEGMENT)
        return Extract(appended_df, progress, None if is_ordered else self.records())

    def ingest(self, source_df: DataFrame) -> bool:
        """Append deliveries newer than the watermark. Re-ingesting a delivery is a no-op."""
        return self.add(after_watermark(source_df, self.watermark, self.stamp))

    def add(
        self, df: DataFrame, progress: Progress | None = None, by_delivery: bool = False
    ) -> bool:
        """Append `df` regardless of its timestamps, and return whether anything was written.

        With `by_delivery`, each delivery is written to its own segment, as if it had been loaded on its delivery day.
        """
        segment_expr = F.translate(F.col(BRONZE_TS).cast("string"), " -:", "T")
        df = with_ingestion_timestamp(df, self.stamp).withColumn(SEGMENT, segment_expr)
        self.check_columns(df)
        task_stats_df = df.groupBy(F.spark_partition_id()).agg(
            F.min(BRONZE_TS), F.max(BRONZE_TS), F.count("*")
        )
        task_stats_df = task_stats_df.toDF("task", "oldest", "newest", "rows")
        min_ts, max_ts, avg_rows_per_task = task_stats_df.agg(
            F.min("oldest"), F.max("newest"), F.avg("rows")
        ).first()
        if max_ts is None and self.exists:
            return False

        max_ts = max_ts or self.watermark
        df = up_to_watermark(df, max_ts, BRONZE_TS)
        if by_delivery:
            new_folders = self._write(df)
        elif (avg_rows_per_task or 0) < _MIN_ROWS_PER_FILE:
            new_folders = self._write_segments(
                df.drop(SEGMENT).hint("rebalance"), max_ts
            )
        else:
            new_folders = self._write_segments(df.drop(SEGMENT), max_ts)
        watermarks = make_watermark_progress(
            max(max_ts, self.watermark)
        ) | make_watermark_progress(min_ts or max_ts, "oldest_appended")
        self._commit_append(
            df,
            new_folders,
            {**(progress or {}), **watermarks, "last_append": self.current.number + 1},
        )
        return True

    def rewrite(
        self, segments: Collection[Partition], repartitioned_df: DataFrame
    ) -> None:
        """Replace `segments` with `repartitioned_df`, which must hold the same rows, writing one file per task."""
        new_folders = self._write_segments(
            repartitioned_df.drop(SEGMENT), max(map(segment_end, segments))
        )
        self._commit_rewrite(segments, new_folders, None)

    def _write_segments(self, df: DataFrame, end_ts: datetime) -> list[str]:
        """Write one segment, then move files under half the size of its largest file into additional segments.

        Segments can only be replaced whole, so this lets compaction rewrite small files and skip full-size ones.
        """
        write_path = new_write_path("data")
        existing_ends = set(map(segment_end, self.current.partitions))
        candidate_ends = (end_ts + timedelta(microseconds=offset) for offset in count())
        available_paths = (
            f"{write_path}/{SEGMENT}={segment_name(ts)}"
            for ts in candidate_ends
            if ts not in existing_ends
        )
        self._save(df.write, first_folder := next(available_paths))
        folders = [first_folder]
        file_sizes = self.folder.file_sizes(first_folder)
        max_size = max(file_sizes.values())
        for file_name in sorted(file_sizes, key=file_sizes.get, reverse=True):
            if 2 * file_sizes[file_name] < max_size:
                folders.append(next(available_paths))
                (self.folder / folders[-1]).create()
                max_size = file_sizes[file_name]
            if folders[-1] != first_folder:
                (self.folder / f"{first_folder}/{file_name}").move_to(
                    self.folder / f"{folders[-1]}/{file_name}"
                )
        return folders

    def _appends_after(self, version_number: int) -> Iterator[tuple[Version, Version]]:
        """Yield the (before, after) versions of each later append, newest first, skipping any undone by a restore."""
        version = self.current
        while (last_append := version.progress["last_append"]) > version_number:
            version = self.version(last_append - 1)
            yield version, self.version(last_append)

    def _publish(self) -> None:
        is_incremental = self.current.operation == "append" and self.current.number > 1
        previous_table = (
            self._external(self.version(self.current.number - 1), measured=False)
            if is_incremental
            else None
        )
        self.entry.publish(self._external(self.current, measured=False), previous_table)
