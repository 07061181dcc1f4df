"""Tests that Z-order clustering and compaction improve the file layout without changing the data."""

import logging
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    create_dataframe,
    local_path,
    rows_of,
    sale,
    settings,
)
from tillhouse.operators.changes import always
from tillhouse.operators.zorder import Z_VALUE, with_quantile_cells, with_z_value
from tillhouse.plans.maintenance import (
    LOOKUP_COLUMNS,
    CompactionResult,
    cluster_table,
    compact_ledger,
    plan_compaction,
)
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.daily import InjectedFailure, inject_failure_at
from tillhouse.rehearsals.maintenance import (
    SALE_LINES_SQL,
    small_file_compaction,
    weekly_zorder_maintenance,
    zorder_file_layout,
)
from tillhouse.rehearsals.staging import DECEMBER, build_fact
from tillhouse.schema import RECORD_ID, SALES
from tillhouse.sources.deliveries import read_with_schema
from tillhouse.sources.lakehouse import SILVER


def mean_files_per_lookup(df: DataFrame, file_column: str, column: str) -> float:
    """Return the mean number of files whose min/max range for `column` contains a row's value, over all rows."""
    pairs = df.select(file_column, column).collect()
    ranges = {}
    for file, value in pairs:
        low, high = ranges.get(file, (value, value))
        ranges[file] = min(low, value), max(high, value)
    counts = Counter(value for _, value in pairs)
    return sum(
        n
        for value, n in counts.items()
        for low, high in ranges.values()
        if low <= value <= high
    ) / len(pairs)


@pytest.mark.parametrize("partition_by", [["part"], []], ids=["partitioned", "plain"])
def test_rows_within_file_are_zordered_by_column_rank(spark, lake, partition_by):
    table = lake.table(SILVER, "points", partition_by)
    table.overwrite(
        create_dataframe(
            spark,
            "x int, y bigint, part int",
            [(x, 2**62 + y, 0) for x in range(4) for y in range(4)],
        )
    )
    cluster_table(table, ["x", "y"])
    (file,) = table.read().inputFiles()
    coordinates = [
        f"{row['x']}{row['y'] - 2**62}"
        for row in pq.ParquetFile(local_path(file)).read().to_pylist()
    ]
    assert coordinates == "00 01 10 11 02 03 12 13 20 21 30 31 22 23 32 33".split()


def test_quantile_cells_are_ordered_and_balanced_for_skewed_64_bit_values(spark):
    range_starts = (-(2**63), -(2**32) - 100, -100, 2**32 - 100, 2**63 - 200)
    values = [start + offset for start in range_starts for offset in range(200)] + [
        2**40
    ] * 600
    df = create_dataframe(spark, "id int, value bigint", enumerate(values))
    cells = [
        cell
        for _, cell in rows_of(
            with_quantile_cells(df, {"cell": F.col("value")}, 16).drop("id")
        )
    ]
    assert cells == sorted(cells)
    assert Counter(cells) == pytest.approx(dict.fromkeys(range(16), 100), abs=30)


def test_zorder_supports_dates_decimals_and_nulls_but_rejects_strings(spark):
    df = spark.range(50).selectExpr(
        "date_add(DATE '2024-01-01', int(id)) AS day",
        "CAST(id / 8 AS decimal(7,2)) AS price",
        "int(null) AS nothing",
    )
    assert (
        with_z_value(df, df.columns).orderBy(Z_VALUE).drop(Z_VALUE).collect()
        == df.collect()
    )
    with pytest.raises(TypeError, match="cannot cluster"):
        with_z_value(df.withColumn("name", F.lit("a")), ["name"])


@pytest.mark.parametrize("hot_keys", [False, True], ids=["sample", "hot 64-bit keys"])
def test_zorder_layout_balances_files_and_enables_data_skipping_on_either_key(
    spark, sample, sources, hot_keys
):
    rng = Random(5)

    def generate_key() -> int:
        return 2**63 - 1 - (300 if rng.random() < 0.15 else rng.randrange(900))

    source_dir = sample("0.01")
    if hot_keys:
        source_dir = sources(
            store_sales=[
                sale(ticket=i, item=generate_key(), customer=generate_key())
                for i in range(12_000)
            ]
        )
    layout_df = zorder_file_layout(spark, source_dir)

    expected_sql = (
        f"SELECT ss_item_sk, ss_ticket_number, ss_customer_sk FROM ({SALE_LINES_SQL})"
    )
    assert_matches_sql(layout_df.drop("file_no"), source_dir, expected_sql)
    row_counts = dict(layout_df.groupBy("file_no").count().collect())
    assert row_counts.keys() == set(range(64)) and len(layout_df.inputFiles()) == 64
    assert max(row_counts.values()) <= sum(row_counts.values()) / 32
    for column in LOOKUP_COLUMNS:
        assert mean_files_per_lookup(layout_df, "file_no", column) <= 26


def test_large_partition_is_split_by_zorder_and_small_partitions_get_one_file(
    spark, lake
):
    df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id, 1) AS b", "if(id < 99, id % 3, 9) AS part"
    )
    table = lake.table(SILVER, "points", ["part"])
    table.overwrite(df)
    table.reorganize(table.current.partitions, df.repartition(3), "scattered")
    assert (
        cluster_table(
            table,
            ["a", "b"],
            target_bytes=table.partition_usage()["9",].bytes // 16 + 1,
        )
        == 4
    )

    file_counts = {
        part: usage.files for (part,), usage in table.partition_usage().items()
    }
    assert file_counts == {"0": 1, "1": 1, "2": 1, "9": 16}
    assert rows_of(table.read()) == rows_of(df)
    large_partition_df = table.read(partitions=[("9",)]).withColumn(
        "file", F.input_file_name()
    )
    assert (
        max(
            mean_files_per_lookup(large_partition_df, "file", column) for column in "ab"
        )
        < 10
    )


def test_clustering_balances_files_per_partition_and_reruns_when_target_size_changes(
    spark, lake
):
    table = lake.table(SILVER, "points", ["part"])
    table.overwrite(
        spark.range(60_000).selectExpr(
            "xxhash64(id) AS a", "id AS b", "id DIV 5000 AS part"
        )
    )
    target_bytes = int(table.partition_usage()["0",].bytes / 1.7)
    assert [cluster_table(table, ["a", "b"], target_bytes) for _ in range(2)] == [12, 0]
    sizes = [local_path(file).stat().st_size for file in table.read().inputFiles()]
    assert len(sizes) == 24 and all(
        0.75 * target_bytes < size <= target_bytes for size in sizes
    )
    assert cluster_table(table, ["a", "b"]) == len(table.read().inputFiles()) == 12


def test_interrupted_rewrite_resumes_applies_corrections_and_skips_unchanged_partitions(
    spark, lake, messy
):
    def assert_fact_matches_source() -> None:
        assert_matches_sql(
            spark.table(fact.name).select(RECORD_ID, *SALES.columns),
            messy,
            SALE_LINES_SQL,
        )

    fact = build_fact(lake, messy, [DECEMBER, None])
    pending_partitions = fact.due_for("any layout")
    with pytest.raises(InjectedFailure):
        failing_fact = sales_fact(
            inject_failure_at(lake, "published", SILVER, SALES.name)
        )
        cluster_table(
            failing_fact,
            LOOKUP_COLUMNS,
            commit_bytes=sum(pending_partitions.values()) // 2,
        )
    fact = sales_fact(lake)
    assert fact.corrections
    assert_fact_matches_source()

    assert (
        0 < cluster_table(fact, LOOKUP_COLUMNS) < len(pending_partitions)
        and not fact.corrections
    )
    assert cluster_table(fact, LOOKUP_COLUMNS) == 0
    fact.merge(fact.read().orderBy(RECORD_ID).limit(1), always)
    assert cluster_table(fact, LOOKUP_COLUMNS) == 1
    assert_fact_matches_source()


def test_weekly_maintenance_returns_zordered_table(spark, sources):
    source_dir = sources(
        store_sales=[
            sale(item=x, customer=y, ticket=y) for x in range(4) for y in range(4)
        ]
    )
    (file,) = (
        weekly_zorder_maintenance(spark, source_dir)
        .select(F.input_file_name())
        .distinct()
        .first()
    )
    rows = pq.ParquetFile(local_path(file)).read().to_pylist()
    assert [
        f"{row['ss_item_sk']}{row['ss_customer_sk']}" for row in rows[:8]
    ] == "00 01 10 11 02 03 12 13".split()


@pytest.mark.parametrize(
    ("sizes", "merges"),
    [
        ({"a1": 40, "b1": 50, "c1": 40}, ["a1 b1"]),
        ({"a1": 60, "b1": 95, "c1": 30}, ["a1 c1"]),
        ({"a1": 60, "a2": 60, "b1": 70, "c1": 30}, ["b1 c1"]),
        ({"a1": 60, "b1": 70, "c1": 300}, []),
        ({"a1": 100, "a2": 1, "a3": 1, "b1": 95}, ["a2 a3", "a1"]),
        ({}, []),
    ],
)
def test_compaction_is_planned_at_file_level(sizes, merges):
    plan = plan_compaction(
        {tuple(file): size for file, size in sizes.items()}, target_bytes=100
    )
    assert [" ".join(map("".join, files)) for files in plan] == merges


def test_compaction_merges_small_files_and_skips_full_size_files_in_same_load(
    spark, lake
):
    ledger = lake.named_ledger(SILVER, "uneven")
    partition_id = F.expr("int(if(id < 2, id, 2 + id % 2))")
    df = (
        spark.range(20_000)
        .repartitionById(4, partition_id)
        .selectExpr("xxhash64(id) AS n")
    )
    # Disable adaptive query execution so the load is not rebalanced and writes files of very different sizes.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ledger.add(df.withColumn("batch_ts", F.expr("TIMESTAMP_NTZ '2024-01-01'")))
    file_sizes = {
        file: local_path(file).stat().st_size for file in ledger.read().inputFiles()
    }

    assert compact_ledger(
        ledger, target_bytes=max(file_sizes.values())
    ) == CompactionResult(4, 3)
    assert set(sorted(file_sizes, key=file_sizes.get)[2:]) < set(
        ledger.read().inputFiles()
    )
    assert (
        spark.table(ledger.name).select("n").distinct().count()
        == ledger.read().count()
        == 20_000
    )


def test_compaction_preserves_rows_full_size_files_and_reader_progress(
    spark, lake, sample
):
    ledger = lake.ledger(SALES)
    sales_df = read_with_schema(spark, sample("0.001"), SALES)
    ledger.add(sales_df.filter(F.col("batch_ts") < DECEMBER), by_delivery=True)
    progress = ledger.extract({}).progress
    ledger.add(sales_df.filter(F.col("batch_ts") >= DECEMBER), by_delivery=True)
    all_rows = rows_of(ledger.records())
    pending_rows = rows_of(ledger.extract(progress).rows)
    largest_partition, largest_usage = max(
        ledger.partition_usage().items(), key=lambda entry: entry[1].bytes
    )

    result = compact_ledger(ledger, target_bytes=largest_usage.bytes)
    assert (
        result.files_after == len(ledger.read().inputFiles()) < result.files_before / 5
    )
    assert (
        ledger.current.partitions[largest_partition]
        == ledger.version(1).partitions[largest_partition]
    )
    assert rows_of(ledger.records()) == all_rows
    assert rows_of(ledger.extract(progress).rows) == pending_rows

    assert compact_ledger(ledger).files_after == 1
    assert compact_ledger(ledger) == CompactionResult(1, 1)
    assert (
        rows_of(spark.table(ledger.name).select(ledger.records().columns)) == all_rows
    )


def test_small_file_compaction_result_reads_one_file_and_logs_file_counts(
    spark, sources, caplog
):
    caplog.set_level(logging.INFO, "tillhouse")
    totals_df = small_file_compaction(
        spark, sources(store_sales=[sale(f"2024-07-0{day}") for day in (1, 2, 3)])
    )
    assert len(totals_df.inputFiles()) == 1 and "had 3 files and has 1" in caplog.text
