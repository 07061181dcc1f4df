"""Dry runs of ledger ingestion, catalog entry recovery and watermark-based extraction."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.operators.joins import union_all
from tillhouse.operators.watermark import Extractor, before, make_extractor
from tillhouse.plans.bronze import ingest_sources, pending_extract
from tillhouse.rehearsals.staging import DECEMBER, OCTOBER
from tillhouse.schema import (
    BATCH_TS,
    BRONZE_TS,
    CUSTOMERS,
    DAILY_SOURCES,
    ITEMS,
    RECORD_ID,
    SALES,
    Source,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import from_folder, read_with_schema
from tillhouse.sources.lakehouse import BRONZE, Lakehouse
from tillhouse.sources.table import Table

SALES_LEDGER_COLUMNS = (RECORD_ID, *SALES.columns, BRONZE_TS)


def bronze_ingest(
    spark: SparkSession, data_dir: str, pause_at: date = DECEMBER
) -> DataFrame:
    """Populate the four ledgers in two loads and return row counts per table and delivery."""
    lake = Lakehouse.scratch(spark)
    for cutoff in (pause_at, None):
        ingest_sources(lake, from_folder(spark, data_dir), cutoff)

    def read_audit_columns(source: Source) -> DataFrame:
        has_null_key = F.col(source.key).isNull().alias("no_key")
        table_name = F.lit(source.name).alias("table_name")
        return (
            lake.ledger(source)
            .read()
            .select(table_name, BRONZE_TS, RECORD_ID, has_null_key)
        )

    return (
        union_all([read_audit_columns(source) for source in DAILY_SOURCES])
        .groupBy("table_name", BRONZE_TS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(RECORD_ID).alias("record_count"),
            F.count_if("no_key").alias("null_key_rows"),
        )
    )


LEDGER_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source.name}' AS table_name, batch_ts AS bronze_ingestion_ts, count(*) AS row_count,
       count(DISTINCT record_id) AS record_count, count(*) - count({source.key}) AS null_key_rows
FROM {source.name} GROUP BY batch_ts"""
    for source in DAILY_SOURCES
)


def bronze_pointer_repair(
    spark: SparkSession, data_dir: str, pause_at: date = OCTOBER
) -> DataFrame:
    """Drop the sales ledger's catalog entry between two loads, then read the ledger by name.

    The second load needs no special handling: opening a table always checks its files and its
    catalog entry separately, and restores the entry from the files.
    """
    lake = Lakehouse.scratch(spark)
    deliveries = from_folder(spark, data_dir)
    ingest_sources(lake, deliveries, pause_at, [SALES])
    catalog_entry = lake.ledger(SALES).entry
    catalog_entry.drop()
    ingest_sources(lake, deliveries, None, [SALES])
    return spark.table(catalog_entry.full_name).select(*SALES_LEDGER_COLUMNS)


SALES_LEDGER_SQL = f"""
SELECT record_id, {sql.SALES_COLUMNS}, batch_ts AS bronze_ingestion_ts FROM store_sales"""


def delivery_log(lake: Lakehouse, source: Source) -> Table:
    return lake.table(BRONZE, f"{source.name}_deliveries")


def log_deliveries(log_table: Table, extract: Extractor) -> bool:
    """Upsert the row count of each delivery after the log's watermark. Returns whether the log was written."""
    increment = extract(log_table.progress)
    if log_table.has_made(increment.progress):
        return False
    log_table.upsert(
        increment.rows.groupBy(BATCH_TS).count(),
        [BATCH_TS],
        progress=increment.progress,
    )
    return True


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    pause_at: date = DECEMBER,
    loaded: Sequence[Source] = (SALES, CUSTOMERS, ITEMS),
) -> DataFrame:
    """Log the `loaded` sources' deliveries before `pause_at`, then report each source's watermark and backlog."""
    lake = Lakehouse.scratch(spark)

    def log_and_summarize(source: Source) -> DataFrame:
        records = read_with_schema(spark, data_dir, source)
        if source in loaded:
            log_deliveries(
                delivery_log(lake, source), make_extractor(before(records, pause_at))
            )
        return pending_extract(source, records, delivery_log(lake, source).watermark)

    return union_all(
        run_concurrently(
            spark, [partial(log_and_summarize, source) for source in DAILY_SOURCES]
        )
    )


PENDING_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source.name}' AS table_name, watermark, count(batch_ts) AS pending_rows,
       count(DISTINCT batch_ts) AS pending_deliveries, coalesce(max(batch_ts), watermark) AS next_watermark
FROM (SELECT coalesce(max(batch_ts), TIMESTAMP '1900-01-01') AS watermark FROM {source.name}
      WHERE batch_ts < '2024-12-01' AND '{source.name}' <> 'date_dim')
LEFT JOIN {source.name} ON batch_ts > watermark GROUP BY watermark"""
    for source in DAILY_SOURCES
)
