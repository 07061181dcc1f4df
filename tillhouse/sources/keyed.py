"""Streaming state tables, partitioned by key range so a batch reads and rewrites only the ranges it touches."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import (
    UpdateCondition,
    always,
    apply_changes,
    removed,
    with_sign,
    upsert_changes,
)
from tillhouse.operators.joins import split_by_bitmap_filter, union_all
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialized
from tillhouse.sources.table import Table
from tillhouse.sources.versions import Partition, Progress

KEY_RANGE = "key_range"

_KEY_BLOCK_BITS = 16
_MAX_RANGES = 4096
# A partition is fragmented once it has `_SPARE_FILES` extra files beyond one per `_FILE_BYTES`.
_SPARE_FILES, _FILE_BYTES = 8, 8 * 1024 * 1024
_MOST_SCANS, _TASK_BYTES = 64, 16 * 1024 * 1024


class StateTable(Table):
    """A table optimized for frequent merges: unchanged rows are copied to new files without a shuffle."""

    def _write_changed(
        self,
        partitions: Collection[Partition],
        changes_df: DataFrame,
        keys: Sequence[str],
    ) -> list[str]:
        """Write changed rows to separate files, and compact partitions fragmented by earlier merges."""
        usage_by_partition = self.partition_usage(partitions)
        unfragmented = [
            partition
            for partition, usage in usage_by_partition.items()
            if usage.files < _SPARE_FILES + usage.bytes // _FILE_BYTES
        ]
        # Each write task sorts its entire input. Spark splits each scan across cores, so more scans mean smaller sorts.
        bytes_per_scan = _TASK_BYTES * self.spark.sparkContext.defaultParallelism
        num_scans = min(
            _MOST_SCANS,
            1
            + sum(usage_by_partition[partition].bytes for partition in unfragmented)
            // bytes_per_scan,
        )
        stored_df = union_all(
            [
                self.read(partitions=unfragmented[offset::num_scans])
                for offset in range(num_scans)
            ]
        )
        candidates_df, unchanged_df = split_by_bitmap_filter(
            stored_df, removed(changes_df), keys
        )
        merged_df = apply_changes(
            candidates_df.unionByName(
                self.read(partitions=usage_by_partition.keys() - unfragmented)
            ),
            changes_df,
            keys,
        )
        return self._write(
            unchanged_df.unionByName(
                merged_df.hint("rebalance", *self.current.partition_by)
            ),
            arranged=True,
        )


class KeyedState:
    """A table whose first partition column is `KEY_RANGE`, derived from the bigint column `key`.

    Blocks of 65,536 consecutive keys are assigned to ranges round-robin, so recent tickets fall into a few
    ranges and the range count is bounded for any key distribution. The count is based on the session's shuffle
    partitions at table creation and is fixed afterwards.
    """

    def __init__(self, table: Table, key: str):
        self.table, self._key = table, key
        self._ranges = table.progress.get("key_ranges") or min(
            _MAX_RANGES, shuffle_partitions(table.spark)
        )

    def key_range(self) -> Column:
        return F.pmod(F.shiftright(self._key, _KEY_BLOCK_BITS), F.lit(self._ranges))

    def placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(KEY_RANGE, self.key_range())

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows in the key ranges that `rows` touches. Other partitions are pruned before file listing."""
        key_ranges = {
            range_id
            for (range_id,) in rows.select(self.key_range().cast("string"))
            .distinct()
            .collect()
        }
        return self.table.read(
            partitions=[
                partition
                for partition in self.table.current.partitions
                if partition[0] in key_ranges
            ]
        )

    def apply(
        self, changes_df: DataFrame, keys: Sequence[str], progress: Progress
    ) -> None:
        """Merge signed rows that already have the `KEY_RANGE` column added by `placed`."""
        self.table.apply(changes_df, keys, {**progress, "key_ranges": self._ranges})

    def upsert(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        progress: Progress,
        update_condition: UpdateCondition = always,
    ) -> None:
        with materialized(self.placed(source_df)) as incoming_df:
            changes_df = with_sign(incoming_df, 1)
            if self.table.exists:
                stored_df, _ = split_by_bitmap_filter(
                    self.near(incoming_df), incoming_df, [self._key]
                )
                changes_df = upsert_changes(
                    stored_df, incoming_df, keys, update_condition
                )
            self.apply(changes_df, keys, progress)
