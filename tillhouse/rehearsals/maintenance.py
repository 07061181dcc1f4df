"""Dry runs of table clustering and compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.functions.measures import money_sum
from tillhouse.plans.maintenance import (
    LEDGER_FILE_BYTES,
    LOOKUP_COLUMNS,
    cluster_table,
    compact_ledger,
    publish_lookup_layout,
)
from tillhouse.rehearsals.staging import build_fact
from tillhouse.schema import BATCH_TS, RECORD_ID, SALES
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize


def weekly_zorder_maintenance(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = LOOKUP_COLUMNS
) -> DataFrame:
    """Build the fact, cluster it by `columns`, and read it back through the catalog."""
    fact = build_fact(Lakehouse.scratch(spark), data_dir)
    cluster_table(fact, columns)
    return spark.table(fact.name).select(RECORD_ID, *SALES.columns)


SALE_LINES_SQL = f"SELECT record_id, {sql.SALES_COLUMNS} FROM {sql.sale_lines_sql()}"


def zorder_file_layout(
    spark: SparkSession, data_dir: str, num_files: int = 64
) -> DataFrame:
    """Z-order the sale lines for item or customer lookups across all dates, and return each line's file number."""
    lines = materialize(open_retail_source(spark, data_dir).lines())
    clustered_df = publish_lookup_layout(
        Lakehouse.scratch(spark), lines, num_files
    ).read()
    return clustered_df.select(
        "ss_item_sk", "ss_ticket_number", "ss_customer_sk", "file_no"
    )


def small_file_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = LEDGER_FILE_BYTES
) -> DataFrame:
    """Write the sales ledger with separate files per delivery, compact it, and return totals per delivery.

    File counts before and after compaction are logged.
    """
    ledger = Lakehouse.scratch(spark).ledger(SALES)
    ledger.add(from_folder(spark, data_dir)(SALES), by_delivery=True)
    compact_ledger(ledger, target_bytes)
    return (
        ledger.read()
        .groupBy(BATCH_TS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(RECORD_ID).alias("record_count"),
            F.sum("ss_quantity").alias("total_quantity"),
            money_sum("ss_net_paid").alias("total_net_paid"),
        )
    )


DELIVERY_TOTALS_SQL = f"""
SELECT batch_ts, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       {sql.QUANTITY} AS total_quantity, {sql.REVENUE} AS total_net_paid
FROM store_sales GROUP BY batch_ts"""
