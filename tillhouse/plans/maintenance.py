"""Weekly maintenance: cluster the fact table and compact the ledgers without changing their data."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.zorder import (
    Z_BITS,
    Z_VALUE,
    ZOrderCurve,
    with_cells,
    with_quantile_cells,
    with_z_value,
)
from tillhouse.schema import SALES
from tillhouse.sources.fact import SalesFact
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.ledger import SEGMENT, Ledger, segment_end
from tillhouse.sources.scratch import materialized
from tillhouse.sources.table import Table
from tillhouse.sources.versions import Partition

log = logging.getLogger(__name__)

# Target file size for clustered tables: Spark's default input split size.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Target file size for ledgers: about what a large load writes. They are read too rarely to justify compacting further.
LEDGER_FILE_BYTES = 32 * 1024 * 1024
# Bytes rewritten per commit, which bounds the work lost on failure.
COMMIT_BYTES = 1024**4

LOOKUP_COLUMNS = ("ss_item_sk", "ss_customer_sk")

# Sample size for estimating range boundaries, in on-disk bytes: a base amount plus an amount per output file.
_SAMPLE_BYTES = 4 * 1024 * 1024
_SAMPLE_BYTES_PER_FILE = 64 * 1024
# Maximum on-disk size of the small partitions packed into one task. Sorting needs about ten times as much space.
_SHARED_TASK_BYTES = 16 * 1024 * 1024

T = TypeVar("T")
# Identifies a ledger file as (segment, file name).
File = tuple[Partition, str]


@dataclass(frozen=True)
class CompactionResult:
    files_before: int
    files_after: int


@dataclass(frozen=True)
class MaintenanceResult:
    clustered_partitions: int
    compacted_ledgers: dict[str, CompactionResult]


def run_weekly(
    lake: Lakehouse,
    layer_and_name: tuple[str, str] = (SILVER, SALES.name),
    columns: Sequence[str] = LOOKUP_COLUMNS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> MaintenanceResult:
    """Cluster a table (the sales fact by default) and compact the ledgers."""
    num_clustered = cluster_table(
        lake.set_up().table(*layer_and_name), columns, target_bytes
    )
    ledgers = [table for table in lake.tables() if isinstance(table, Ledger)]
    return MaintenanceResult(
        num_clustered, {ledger.name: compact_ledger(ledger) for ledger in ledgers}
    )


def cluster_table(
    table: Table,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    commit_bytes: int = COMMIT_BYTES,
) -> int:
    """Z-order each partition by `columns` into as few files as the target size allows.

    The rewrite also merges the fact table's corrections. Partitions that have not changed since they were
    clustered with these settings are skipped, so an interrupted run resumes from its last commit.
    Returns the number of partitions rewritten.
    """
    layout = f"zorder:{','.join(columns)}:{target_bytes}"
    pending = dict(sorted(table.due_for(layout).items(), key=str))
    for batch in _batch_keys_by_size(pending, commit_bytes):
        sizes = {partition: pending[partition] for partition in batch}
        table.reorganize(
            batch, _cluster_partitions(table, sizes, columns, target_bytes), layout
        )
    if isinstance(table, SalesFact):
        table.retire_corrections()
    return len(pending)


def assign_zorder_files(
    df: DataFrame, columns: Sequence[str], num_files: int
) -> DataFrame:
    """Add `file_no` by splitting the Z-order of `columns` into evenly sized ranges, with one task per file."""
    bucketed = with_quantile_cells(
        with_z_value(df, columns), {"file_no": F.col(Z_VALUE)}, num_files
    )
    return (
        bucketed.repartitionById(num_files, "file_no")
        .sortWithinPartitions(Z_VALUE)
        .drop(Z_VALUE)
    )


def publish_lookup_layout(lake: Lakehouse, lines: DataFrame, num_files: int) -> Table:
    """Write the lines Z-ordered for item or customer lookups across all dates, plus per-file min/max statistics."""
    table = lake.table(SILVER, "store_sales_lookup")
    table.overwrite(assign_zorder_files(lines, LOOKUP_COLUMNS, num_files))
    agg_funcs = {"min": F.min, "max": F.max}
    range_aggs = [
        func(name).alias(f"{stat}_{name}")
        for name in LOOKUP_COLUMNS
        for stat, func in agg_funcs.items()
    ]
    file_stats = (
        table.read()
        .groupBy("file_no")
        .agg(F.count("*").alias("row_count"), *range_aggs)
    )
    lake.table(SILVER, "store_sales_lookup_ranges").overwrite(file_stats)
    return table


def compact_ledger(
    ledger: Ledger, target_bytes: int = LEDGER_FILE_BYTES
) -> CompactionResult:
    """Compact a ledger's small files up to the target size, preserving files that are already well sized."""
    sizes = _file_sizes(ledger)
    if file_groups := plan_compaction(sizes, target_bytes):
        assignments = [
            (*segment, name, task_id)
            for task_id, files in enumerate(file_groups)
            for segment, name in files
        ]
        assignments = ledger.spark.createDataFrame(
            pa.table(list(zip(*assignments, strict=True)), [SEGMENT, "_file", "_task"])
        )
        segments = {segment for files in file_groups for segment, _ in files}
        df = ledger.read(partitions=segments).withColumn(
            "_file", F.col("_metadata.file_name")
        )
        compacted = lookup(df, assignments, [SEGMENT, "_file"]).repartitionById(
            len(file_groups), F.col("_task").cast("int")
        )
        ledger.rewrite(segments, compacted.drop("_file", "_task"))
    result = CompactionResult(
        len(sizes), len(_file_sizes(ledger) if file_groups else sizes)
    )
    log.info(
        "%s had %d files and has %d",
        ledger.name,
        result.files_before,
        result.files_after,
    )
    return result


def plan_compaction(sizes: Mapping[File, int], target_bytes: int) -> list[list[File]]:
    """Group input files by output file. The file count drops whenever any two fit within the target size.

    Files of up to half the target are bin-packed in the order given. A single small file is merged into a
    larger one with enough room. Segments are replaced whole, so their remaining files are rewritten one-to-one.
    """
    small_files = {
        file: size for file, size in sizes.items() if 2 * size <= target_bytes
    }
    file_groups = [
        files
        for files in _batch_keys_by_size(small_files, target_bytes)
        if len(files) > 1
    ]
    if len(small_files) == 1:
        (small_file,), segment_bytes = small_files, Counter()
        for (segment, _), size in sizes.items():
            segment_bytes[segment] += size
        if candidates := [
            file
            for file, size in sizes.items()
            if file != small_file and size + sizes[small_file] <= target_bytes
        ]:
            file_groups = [
                [min(candidates, key=lambda file: segment_bytes[file[0]]), small_file]
            ]
    merged_files = {file for files in file_groups for file in files}
    segments = {segment for segment, _ in merged_files}
    return file_groups + [
        [file] for file in sizes if file[0] in segments and file not in merged_files
    ]


def _cluster_partitions(
    table: Table,
    sizes: Mapping[Partition, int],
    columns: Sequence[str],
    target_bytes: int,
) -> DataFrame:
    """Return the given partitions' rows in Z-order, with each output file's rows in a single task.

    One column-pruned sample is used both to fit the curve and to find each partition's file boundaries.
    """
    df, (write_plan, num_files, num_tasks) = table.read(
        partitions=sizes
    ), _plan_write_tasks(table, sizes, target_bytes)
    fraction = min(
        1.0, (_SAMPLE_BYTES + _SAMPLE_BYTES_PER_FILE * num_files) / sum(sizes.values())
    )
    # Safe to broadcast: one row per partition, no more than the table's version file lists.
    planned = df.withColumn("_values", F.expr(table.partition_text())).join(
        F.broadcast(write_plan), "_values"
    )
    sort_key = F.shiftleft("_number", Z_BITS) + F.col(Z_VALUE)

    with materialized(
        planned.select("_number", "_files", *columns).sample(fraction, seed=0)
    ) as sample:
        curve = ZOrderCurve(sample, columns)
        partition_window = Window.partitionBy("_number")
        row_index = F.row_number().over(partition_window.orderBy(Z_VALUE)) - 1
        file_index = F.floor(
            row_index * F.col("_files") / F.count("*").over(partition_window)
        )
        split_points = []
        if num_files > len(sizes):
            after_first_file = (
                curve.place(sample.filter("_files > 1"))
                .withColumn("file", file_index)
                .filter("file > 0")
            )
            split_points = [
                point
                for *_, point in after_first_file.groupBy("_number", "file")
                .agg(F.min(sort_key))
                .collect()
            ]

    def repartition_by_task(df: DataFrame, task_id: Column) -> DataFrame:
        return (
            df.withColumn("_task", task_id.cast("int"))
            .drop("_cuts", *write_plan.columns)
            .repartitionById(num_tasks, "_task")
        )

    if boundaries := [(point, 0) for point in sorted(split_points)]:
        bucketed = with_cells(
            curve.place(planned), {"_cuts": sort_key}, {"_cuts": boundaries}
        )
        # A partition's files map to its tasks round-robin, so the file count of earlier partitions does not matter.
        repartitioned = repartition_by_task(
            bucketed, F.col("_first_task") + F.col("_cuts") % F.col("_files")
        )
    else:
        # Task assignment does not depend on the Z-value, so compute it afterwards to keep it out of the shuffle.
        repartitioned = curve.place(repartition_by_task(planned, F.col("_first_task")))
    return repartitioned.sortWithinPartitions(
        *table.current.partition_by, Z_VALUE
    ).drop("_task", Z_VALUE)


def _plan_write_tasks(
    table: Table, sizes: Mapping[Partition, int], target_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the write plan, the total file count and the total task count.

    The plan holds each partition's index, file count and first task ID. Small partitions share a task.
    """
    task_bytes = min(
        target_bytes,
        sum(sizes.values()) // (2 * table.spark.sparkContext.defaultParallelism),
    )
    entries, num_tasks = [], 0
    for batch in _batch_keys_by_size(sizes, min(task_bytes, _SHARED_TASK_BYTES)):
        for partition in batch:
            num_files = ceil(sizes[partition] / target_bytes)
            entries.append(
                {
                    "_values": partition,
                    "_number": len(entries),
                    "_files": num_files,
                    "_first_task": num_tasks,
                }
            )
        num_tasks += num_files
    schema = {
        "_values": pa.list_(pa.string()),
        "_number": pa.int64(),
        "_files": pa.int64(),
        "_first_task": pa.int64(),
    }
    write_plan = table.spark.createDataFrame(
        pa.Table.from_pylist(entries, pa.schema(schema))
    )
    return write_plan, sum(entry["_files"] for entry in entries), num_tasks


def _batch_keys_by_size(sizes: Mapping[T, int], max_size: int) -> Iterator[list[T]]:
    """Yield the keys in order, in batches totalling at most `max_size`. An oversized entry gets its own batch."""
    batch, batch_size = [], 0
    for key, size in sizes.items():
        if batch and batch_size + size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(key)
        batch_size += size
    if batch:
        yield batch


def _file_sizes(ledger: Ledger) -> dict[File, int]:
    folders = sorted(
        ledger.current.partitions.items(), key=lambda entry: segment_end(entry[0])
    )
    return {
        (segment, name): size
        for segment, path in folders
        for name, size in ledger.folder.file_sizes(path).items()
    }
