"""Tests for bronze ledgers and watermark-based incremental extraction."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, rows_of, sale
from tillhouse.functions.times import MIN_TIMESTAMP
from tillhouse.operators.watermark import before, make_extractor
from tillhouse.schema import BATCH_TS, BRONZE_TS, RECORD_ID, SALES
from tillhouse.sources.deliveries import read_with_schema
from tillhouse.sources.table import SchemaMismatchError
from tillhouse.sources.versions import make_watermark_progress, get_watermark

FIRST = "2024-07-01 02:00:00.000001"
SECOND = "2024-07-01 02:00:00.000002"


@pytest.fixture
def records(spark, sources):
    rows = [
        sale(FIRST, record_id=9),
        sale(FIRST, record_id=9),
        sale(SECOND, item=None, record_id=1),
    ]
    return read_with_schema(spark, sources(store_sales=rows), SALES)


def test_ingest_preserves_raw_rows_and_is_idempotent(lake, records):
    written = [
        lake.ledger(SALES).ingest(df)
        for df in (before(records, at(SECOND)), records, records)
    ]
    ledger = lake.ledger(SALES)
    assert written == [True, True, False]
    assert rows_of(ledger.records()) == rows_of(
        records.withColumn(BRONZE_TS, F.col(BATCH_TS))
    )
    assert ledger.watermark == at(SECOND)


def test_incremental_load_preserves_existing_files_and_extract_skips_them(
    lake, records
):
    ledger = lake.ledger(SALES)
    ledger.ingest(before(records, at(SECOND)))
    existing_files = set(ledger.read().inputFiles())
    progress = ledger.extract({}).progress
    ledger.ingest(records)
    extract = ledger.extract(progress)

    assert existing_files < set(ledger.read().inputFiles())
    assert existing_files.isdisjoint(extract.rows.inputFiles())
    assert (
        rows_of(extract.rows.select(RECORD_ID)),
        get_watermark(extract.progress),
    ) == ([(1,)], at(SECOND))


@pytest.mark.parametrize(
    "drifted",
    [
        lambda df: df.withColumn("ss_extra", F.lit(1)),
        lambda df: df.drop("ss_promo_sk"),
        lambda df: df.withColumn("ss_quantity", F.col("ss_quantity").cast("bigint")),
    ],
    ids=["added", "dropped", "retyped"],
)
def test_ingest_rejects_schema_drift(lake, records, drifted):
    lake.ledger(SALES).ingest(before(records, at(SECOND)))
    with pytest.raises(SchemaMismatchError):
        lake.ledger(SALES).ingest(drifted(records))
    assert lake.ledger(SALES).watermark == at(FIRST)


def test_small_batch_with_many_partitions_is_written_as_one_file(spark, lake, sample):
    ledger = lake.ledger(SALES)
    ledger.ingest(
        read_with_schema(spark, sample("0.001"), SALES).limit(500).repartition(20)
    )
    assert len(ledger.read().inputFiles()) == 1


def test_missing_or_empty_ledger_has_minimum_watermark(lake, records):
    assert lake.ledger(SALES).watermark == MIN_TIMESTAMP
    assert lake.ledger(SALES).ingest(records.limit(0))
    assert lake.ledger(SALES).watermark == MIN_TIMESTAMP
    assert lake.spark.table(lake.ledger(SALES).name).isEmpty()


@pytest.mark.parametrize(
    ("watermark", "count"),
    [("1900-01-01", 3), (FIRST, 1), (SECOND, 0), ("2030-01-01", 0)],
)
def test_extract_starts_strictly_after_watermark(records, watermark, count):
    extract = make_extractor(records)(make_watermark_progress(at(watermark)))
    assert (extract.rows.count(), get_watermark(extract.progress)) == (
        count,
        max(at(watermark), at(SECOND)),
    )


def test_extract_includes_out_of_order_appends_and_excludes_rolled_back_rows(
    lake, records
):
    ledger = lake.ledger(SALES)
    ledger.ingest(records.filter("record_id = 1"))
    progress = ledger.extract({}).progress
    ledger.add(records)
    ledger.restore(1)
    ledger.add(records.filter("record_id = 9"))
    extract = ledger.extract(progress)
    assert (rows_of(extract.rows.select(RECORD_ID)), extract.all_rows.count()) == (
        [(9,), (9,)],
        3,
    )
    assert (
        ledger.extract(extract.progress).rows.isEmpty()
        and lake.spark.table(ledger.name).count() == 3
    )


def test_append_adds_one_partition_to_external_catalog_table(
    spark, lake, records, monkeypatch
):
    ledger = lake.ledger(SALES)
    statements = []
    original_sql = spark.sql
    for _ in range(3):
        ledger.add(records)
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    ledger.add(records)
    assert "".join(statements).count("PARTITION (") == 1 and not any(
        "CREATE" in statement for statement in statements
    )
    assert [
        (table.name, table.tableType)
        for table in spark.catalog.listTables(ledger.entry.namespace)
    ] == [(SALES.name, "EXTERNAL")]
    assert spark.table(ledger.name).count() == 12
