"""Scenarios that replay source batches through the streaming jobs, out of order and across restarts."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import AS_OF
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.history import VALIDITY_COLUMNS
from tillhouse.plans.monthly_sales import MART_COLUMNS
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.bronze import SALES_LEDGER_COLUMNS
from tillhouse.rehearsals.staging import DECEMBER, OCTOBER
from tillhouse.schema import CALENDAR, ITEMS, RECEIPTS, SALES, Source
from tillhouse.sources.deliveries import read_with_schema
from tillhouse.sources.files import Folder
from tillhouse.sources.keyed import KEY_RANGE
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.retail import Retail
from tillhouse.sources.scratch import create_temp_folder
from tillhouse.sources.table import WRITE_OPTIONS
from tillhouse.streaming.catalogue import (
    TRACKED_COLUMNS,
    item_history_stream,
    item_match_stream,
    item_price_history,
    sales_item_matches,
)
from tillhouse.streaming.churn import churn_alert_stream, customer_spells
from tillhouse.streaming.monitors import (
    hourly_receipt_stream,
    hourly_receipts,
    reject_rate_stream,
    reject_rates,
)
from tillhouse.streaming.runner import StreamingJob
from tillhouse.streaming.sales import (
    fact_stream,
    ledger_stream,
    live_monthly_sales,
    monthly_sales_stream,
)

# POS receipt payloads cover a single month, so their cutoffs fall within that month.
RECEIPT_BATCH_CUTOFFS = (date(2024, 12, 11), date(2024, 12, 21))


def replay(
    spark: SparkSession,
    data_dir: str,
    job: StreamingJob,
    sources: Sequence[Source],
    cutoffs: Sequence[date] = (OCTOBER, DECEMBER),
) -> Lakehouse:
    """Run a streaming job over all source data and return the populated lakehouse.

    Rows are written to the landing folder unchanged, split into batches at `cutoffs`. The last two
    batches are swapped to simulate late-arriving data. The job stops after each batch and restarts
    from its persisted state.
    """
    lake = Lakehouse.scratch(spark)
    *earlier_ids, late_id, last_id = range(len(cutoffs) + 1)
    with create_temp_folder(spark) as staging, create_temp_folder(spark) as landing:
        for source in sources:
            _split_into_batches(
                read_with_schema(spark, data_dir, source),
                source.stamp,
                cutoffs,
                staging / source.name,
            )
            (landing / source.name).create()
        for batch_id in (*earlier_ids, last_id, late_id):
            for source in sources:
                (staging / f"{source.name}/wave={batch_id}").move_to(
                    landing / f"{source.name}/{batch_id}"
                )
            job(lake, landing.path).trigger(
                availableNow=True
            ).start().awaitTermination()
    return lake


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales into the bronze table, across restarts, and return its rows."""
    lake = replay(spark, data_dir, ledger_stream, [SALES])
    return lake.ledger(SALES).read().select(*SALES_LEDGER_COLUMNS)


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales into the fact table, out of order and across restarts, and return its rows."""
    return (
        sales_fact(replay(spark, data_dir, fact_stream, [SALES]))
        .read_whole()
        .select(*SALES_LEDGER_COLUMNS)
    )


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales into the live monthly mart and return its rows."""
    lake = replay(
        spark,
        data_dir,
        partial(monthly_sales_stream, dimensions=Retail(spark, data_dir)),
        [SALES],
    )
    return live_monthly_sales(lake).read().select(*MART_COLUMNS)


def stream_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all item records into an SCD2 history of category and price, and return its rows."""
    lake = replay(spark, data_dir, item_history_stream, [ITEMS])
    return (
        item_price_history(lake)
        .read()
        .select(ITEMS.key, *TRACKED_COLUMNS, *VALIDITY_COLUMNS)
    )


ITEM_PRICE_HISTORY_SQL = f"""
SELECT i_item_sk, i_category, i_current_price, valid_from, valid_to, is_active
FROM {sql.scd2_history_sql(ITEMS, TRACKED_COLUMNS)}"""


def stream_sales_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and item records, and return each valid sales record with its matching item, if any."""
    matches = sales_item_matches(
        replay(spark, data_dir, item_match_stream, [SALES, ITEMS])
    ).read()
    return matches.select(
        "sale_record_id", "ss_item_sk", "item_record_id", "i_category", "match_status"
    )


ITEM_MATCHES_SQL = f"""
SELECT s.record_id AS sale_record_id, ss_item_sk, i.record_id AS item_record_id, i_category,
       CASE WHEN i.batch_ts <= s.batch_ts THEN 'known' WHEN i.batch_ts > s.batch_ts THEN 'waited'
            ELSE 'unmatched' END AS match_status
FROM (FROM store_sales WHERE {sql.IS_VALID}) s
LEFT JOIN store_item i
    ON ss_item_sk = i_item_sk
    AND i.batch_ts BETWEEN s.batch_ts - INTERVAL 744 HOUR AND s.batch_ts + INTERVAL 744 HOUR
QUALIFY row_number() OVER (
    PARTITION BY s.record_id
    ORDER BY i.batch_ts > s.batch_ts, abs(epoch_us(i.batch_ts) - epoch_us(s.batch_ts)), i.record_id DESC) = 1"""


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream all sales and return each customer's activity sessions, flagging those that ended in churn."""
    job = partial(churn_alert_stream, dimensions=Retail(spark, data_dir), as_of=as_of)
    return (
        customer_spells(replay(spark, data_dir, job, [SALES]))
        .read()
        .drop(KEY_RANGE, "order_dates")
    )


ACTIVITY_SESSIONS_SQL = f"""
WITH visits AS (
    SELECT ss_customer_sk AS customer_id, d_date,
           coalesce(d_date - lag(d_date) OVER (PARTITION BY ss_customer_sk ORDER BY d_date) >= 120, true) AS starts
    FROM store_sales JOIN {sql.latest_records_sql(CALENDAR)} ON ss_sold_date_sk = d_date_sk
    WHERE {sql.IS_VALID} AND d_date <= '2025-01-01' GROUP BY ss_customer_sk, d_date)
SELECT customer_id, first_order_date, max(d_date) AS last_order_date, count(*) AS purchase_days,
       max(d_date) + 120 AS churn_date, churn_date <= '2025-01-01' AS churned
FROM (SELECT *, max(d_date) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY d_date) AS first_order_date
      FROM visits)
GROUP BY customer_id, first_order_date"""


def stream_receipt_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all POS receipt payloads and return hourly totals of receipts, line items, units and revenue."""
    lake = replay(
        spark, data_dir, hourly_receipt_stream, [RECEIPTS], RECEIPT_BATCH_CUTOFFS
    )
    return hourly_receipts(lake).read().drop("month")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return each store's reject rate over 7-day sliding windows."""
    return (
        reject_rates(replay(spark, data_dir, reject_rate_stream, [SALES]))
        .read()
        .drop("month")
    )


REJECT_RATES_SQL = f"""
SELECT (batch_ts::DATE - days_back::INT)::TIMESTAMP AS window_start, ss_store_sk, count(*) AS row_count,
       count(*) FILTER (NOT {sql.IS_VALID}) AS rejected_rows, rejected_rows / row_count AS reject_rate
FROM (SELECT *, unnest(range(7)) AS days_back FROM store_sales) GROUP BY 1, 2"""


def _split_into_batches(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[date], target: Folder
) -> None:
    """Write one folder per batch, scanning once per batch to avoid a sort. Empty batches get an empty file."""
    batch_id_col = sum(
        (F.col(timestamp_col) >= timestamp_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    for batch_id in range(len(cutoffs) + 1):
        df.filter(batch_id_col == batch_id).write.options(**WRITE_OPTIONS).parquet(
            (target / f"wave={batch_id}").path
        )
