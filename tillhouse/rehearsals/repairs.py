"""Dry runs of a partition backfill, a version restore and recovery of late-arriving data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import AS_OF
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.history import VALIDITY_COLUMNS
from tillhouse.operators.joins import union_all
from tillhouse.operators.watermark import before, make_extractor
from tillhouse.plans.daily import load_silver, run_daily
from tillhouse.plans.dimensions import dimension_history
from tillhouse.plans.monthly_sales import MART_COLUMNS, monthly_sales_mart
from tillhouse.plans.repairs import (
    backfill_dates,
    date_keys_for_month,
    fact_versions,
    recover_late_rows,
    splice_late_deliveries,
)
from tillhouse.plans.sales import load_sales, sales_fact
from tillhouse.rehearsals.staging import (
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    build_fact,
)
from tillhouse.reports.reconciliation import POSTED_MONTHLY_SALES_SQL
from tillhouse.schema import (
    BATCH_TS,
    CALENDAR,
    CUSTOMERS,
    CORE_LINE_COLUMNS,
    RECORD_ID,
    SALES,
    Source,
)
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.ledger import with_ingestion_timestamp
from tillhouse.sources.retail import Retail
from tillhouse.star import MONTH_CATEGORY_COLUMNS

log = logging.getLogger(__name__)


def sales_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    pause_at: date = OCTOBER,
    month: date = SEPTEMBER,
) -> DataFrame:
    """Load the fact up to `pause_at`, reprocess one month from all deliveries, and return the fact."""
    fact = build_fact(Lakehouse.scratch(spark), data_dir, [pause_at])
    date_keys = date_keys_for_month(Retail(spark, data_dir).current(CALENDAR), month)
    affected_keys = backfill_dates(
        fact, with_ingestion_timestamp(from_folder(spark, data_dir)(SALES)), date_keys
    )
    lines = fact.read_whole(notes=affected_keys.withColumn("touched", F.lit(True)))
    return lines.select(RECORD_ID, *CORE_LINE_COLUMNS, "touched").fillna(
        {"touched": False}
    )


BACKFILLED_FACT_SQL = f"""
WITH {sql.STAR_CTES},
loaded AS {sql.sale_lines_sql("batch_ts < '2024-10-01'")},
touched AS (
    SELECT DISTINCT ss_item_sk, ss_ticket_number FROM (FROM loaded UNION ALL FROM lines)
    WHERE ss_sold_date_sk IN (SELECT d_date_sk FROM calendar WHERE d_year = 2024 AND d_moy = 9))
SELECT record_id, {sql.CORE_COLUMNS}, true AS touched
FROM lines l SEMI JOIN touched t ON {sql.line_join_condition("l", "t")}
UNION ALL
SELECT record_id, {sql.CORE_COLUMNS}, false
FROM loaded l ANTI JOIN touched t ON {sql.line_join_condition("l", "t")}"""


def sales_version_restore(
    spark: SparkSession, data_dir: str, pauses: Sequence[date] = (SEPTEMBER, NOVEMBER)
) -> DataFrame:
    """Publish one version of the fact per load, roll back the last load, and summarize every version."""
    fact = sales_fact(Lakehouse.scratch(spark))
    records = with_ingestion_timestamp(from_folder(spark, data_dir)(SALES))
    for cutoff in (*pauses, None):
        if not load_sales(fact, make_extractor(before(records, cutoff))):
            # Create a version even when the load has no new rows.
            fact.restore(fact.current.number)
    fact.restore(len(pauses))
    return fact_versions(fact)


FACT_VERSIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT {version} AS version, count(*) AS line_count,
       {sql.QUANTITY} AS total_quantity, {sql.REVENUE} AS total_revenue,
       (SELECT coalesce(max(batch_ts), TIMESTAMP '1900-01-01') FROM store_sales WHERE {predicate}) AS watermark,
       {version} = 4 AS is_current
FROM {sql.sale_lines_sql(predicate)}"""
    for version, predicate in enumerate(
        [
            "batch_ts < '2024-09-01'",
            "batch_ts < '2024-11-01'",
            "true",
            "batch_ts < '2024-11-01'",
        ],
        start=1,
    )
)


def scd2_late_delivery(
    spark: SparkSession,
    data_dir: str,
    late_from: date = SEPTEMBER,
    late_until: date = OCTOBER,
) -> DataFrame:
    """Build the customer SCD2 history without one period's deliveries, merge them in late, and return it."""
    lake = Lakehouse.scratch(spark)
    records = from_folder(spark, data_dir)(CUSTOMERS)
    ledger = lake.ledger(CUSTOMERS)
    ledger.ingest(records.filter(~_delivered_between(late_from, late_until)))
    load_silver(lake, CUSTOMERS)
    ledger.ingest(records)
    splice_late_deliveries(lake, CUSTOMERS, records)
    return (
        dimension_history(lake, CUSTOMERS)
        .read()
        .select(*CUSTOMERS.columns, *VALIDITY_COLUMNS)
    )


CUSTOMER_HISTORY_SQL = f"""
SELECT {sql.listed(CUSTOMERS.columns)}, valid_from, valid_to, is_active FROM {sql.scd2_history_sql(CUSTOMERS)}"""


def late_rows_recovery(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily job with some rows withheld, recover them, and return the sales mart before and after.

    The withheld rows are October's sales deliveries, the promotional lines in the last sales delivery, and
    November's dimension deliveries. The number of rows recovered from each delivery is logged.
    """
    lake = Lakehouse.scratch(spark)
    deliveries = from_folder(spark, data_dir)
    last_delivery_ts = deliveries(SALES).agg(F.max(BATCH_TS)).first()[0] or as_of
    is_late_promo = (F.col(BATCH_TS) == timestamp_literal(last_delivery_ts)) & F.col(
        "ss_promo_sk"
    ).isNotNull()

    def read_on_time_rows(source: Source) -> DataFrame:
        is_late = (
            _delivered_between(OCTOBER, NOVEMBER) | is_late_promo
            if source == SALES
            else _delivered_between(NOVEMBER, DECEMBER)
        )
        return deliveries(source).filter(~is_late)

    def read_mart_totals(suffix: str) -> DataFrame:
        mart = monthly_sales_mart(lake).read().select(*MART_COLUMNS)
        return mart.toDF(
            *MONTH_CATEGORY_COLUMNS, f"quantity_{suffix}", f"revenue_{suffix}"
        )

    run_daily(lake, read_on_time_rows, as_of)
    before_df = read_mart_totals("before")
    log.info("recovered rows: %s", recover_late_rows(lake, deliveries, as_of))
    totals_df = union_all([before_df, read_mart_totals("after")])
    return totals_df.groupBy(*MONTH_CATEGORY_COLUMNS).agg(
        *[F.max(name).alias(name) for name in totals_df.columns[-4:]]
    )


RECOVERED_MART_SQL = f"""
WITH at_first AS (
    WITH store_sales AS (
        FROM main.store_sales WHERE strftime(batch_ts, '%Y-%m') <> '2024-10'
        AND (ss_promo_sk IS NULL OR batch_ts < (SELECT max(batch_ts) FROM main.store_sales))),
    store_item AS (FROM main.store_item WHERE strftime(batch_ts, '%Y-%m') <> '2024-11'),
    date_dim AS (FROM main.date_dim WHERE strftime(batch_ts, '%Y-%m') <> '2024-11')
    {POSTED_MONTHLY_SALES_SQL})
SELECT sales_year, sales_month, product_category,
       max(total_quantity_sold) FILTER (early) AS quantity_before, max(total_revenue) FILTER (early) AS revenue_before,
       max(total_quantity_sold) FILTER (NOT early) AS quantity_after,
       max(total_revenue) FILTER (NOT early) AS revenue_after
FROM (SELECT *, true AS early FROM at_first UNION ALL SELECT *, false FROM ({POSTED_MONTHLY_SALES_SQL})) GROUP BY ALL"""


def _delivered_between(start_date: date, end_exclusive: date) -> Column:
    return (F.col(BATCH_TS) >= timestamp_literal(start_date)) & (
        F.col(BATCH_TS) < timestamp_literal(end_exclusive)
    )
