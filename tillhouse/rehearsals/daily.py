"""Dry runs of the full daily job: a normal run, a restart after failure and a dashboard refresh."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import sql
from tillhouse.defaults import AS_OF
from tillhouse.operators.watermark import after_watermark
from tillhouse.plans.churn import CUSTOMER_CHURN
from tillhouse.plans.daily import control_totals, run_daily
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.monthly_sales import (
    MART_COLUMNS,
    MONTHLY_SALES,
    monthly_sales_mart,
)
from tillhouse.rehearsals.gold import CUSTOMER_CHURN_SQL
from tillhouse.rehearsals.staging import DECEMBER
from tillhouse.reports.reconciliation import POSTED_MONTHLY_SALES_SQL
from tillhouse.schema import CUSTOMERS, DAILY_SOURCES, DIMENSIONS
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.lakehouse import BRONZE, GOLD, Lakehouse

log = logging.getLogger(__name__)


def daily_batch_run(
    spark: SparkSession, data_dir: str, pause_at: date = DECEMBER, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily job up to `pause_at`, then on the remaining deliveries, and return the control totals."""
    lake = Lakehouse.scratch(spark)
    deliveries = from_folder(spark, data_dir)
    run_daily(lake, deliveries, as_of=pause_at, cutoff=pause_at)
    run_daily(lake, deliveries, as_of)
    return control_totals(lake)


CONTROL_TOTALS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT 'bronze' AS layer, 'store_sales' AS table_name, count(*) AS row_count,
       {sql.QUANTITY} AS total_quantity, {sql.REVENUE} AS total_revenue FROM store_sales""",
        f"SELECT 'silver', 'store_sales', count(*), {sql.QUANTITY}, {sql.REVENUE} FROM {sql.sale_lines_sql()}",
        *(
            f"SELECT 'bronze', '{d.name}', count(*), NULL, NULL FROM {d.name}"
            for d in DIMENSIONS
        ),
        *(
            f"SELECT 'silver', '{d.name}', count(*), NULL, NULL FROM {sql.scd2_history_sql(d)}"
            for d in DIMENSIONS
        ),
        f"""SELECT 'gold', 'executive_monthly_sales', count(*), sum(total_quantity_sold)::BIGINT,
       sum(total_revenue)::DECIMAL(17,2) FROM ({POSTED_MONTHLY_SALES_SQL})""",
        f"SELECT 'gold', 'customer_churn_120_days', count(*), NULL, NULL FROM ({CUSTOMER_CHURN_SQL})",
    ]
)


class InjectedFailure(Exception):
    """Raised to simulate a failure during a run."""


def inject_failure_at(
    lake: Lakehouse, step: str, layer: str, table_name: str
) -> Lakehouse:
    """Return a copy of `lake` that raises InjectedFailure when the table reaches `step`, for testing recovery."""

    def fail_on_match(current_step: str, current_table: str) -> None:
        if (current_step, current_table) == (
            step,
            f"{lake.prefix}{layer}.{table_name}",
        ):
            raise InjectedFailure(f"{current_table} {step}")

    return replace(lake, listener=fail_on_match)


def daily_batch_restart(
    spark: SparkSession, data_dir: str, pause_at: date = DECEMBER, as_of: date = AS_OF
) -> DataFrame:
    """Test recovery by failing the second run in bronze and again in gold, then resume and return the sales mart.

    Both failures occur after a table's new files are written but before they are committed. The first targets
    a ledger with pending rows, if there is one; the other ledgers still complete their appends. The second
    targets the sales mart, or the churn mart if only that has changes. Raises RuntimeError if an injected
    failure is never triggered.
    """
    lake = Lakehouse.scratch(spark)
    deliveries = from_folder(spark, data_dir)
    run_daily(lake, deliveries, as_of=pause_at, cutoff=pause_at)
    pending = [
        s.name
        for s in DAILY_SOURCES
        if not after_watermark(deliveries(s), lake.ledger(s).watermark).isEmpty()
    ]
    mart_name = MONTHLY_SALES if set(pending) - {CUSTOMERS.name} else CUSTOMER_CHURN
    for layer, name in [*[(BRONZE, name) for name in pending[:1]], (GOLD, mart_name)]:
        try:
            run_daily(
                inject_failure_at(lake, "written", layer, name), deliveries, as_of
            )
        except InjectedFailure:
            log.info("the drill stopped the run at %s.%s", layer, name)
        else:
            raise RuntimeError(
                f"the run was to stop at {layer}.{name}, but never wrote it"
            )
    run_daily(lake, deliveries, as_of)
    return spark.table(monthly_sales_mart(lake).name).select(*MART_COLUMNS)


def executive_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily job, refresh the dashboard datasets, and return them."""
    lake = Lakehouse.scratch(spark)
    run_daily(lake, from_folder(spark, data_dir), as_of)
    return refresh_dashboard(lake).read()


DASHBOARD_SQL = f"""
WITH sales AS ({POSTED_MONTHLY_SALES_SQL}), churn AS ({CUSTOMER_CHURN_SQL}),
points AS (
    SELECT 'revenue_by_month' AS data_set, try(make_date(sales_year, sales_month, 1)) AS month,
           NULL::VARCHAR AS label, sum(total_quantity_sold)::BIGINT AS units,
           coalesce(sum(total_revenue), 0)::DECIMAL(17,2) AS revenue, NULL::BIGINT AS customers
    FROM sales GROUP BY 2
    UNION ALL
    SELECT 'revenue_by_category', NULL, product_category, sum(total_quantity_sold)::BIGINT,
           coalesce(sum(total_revenue), 0)::DECIMAL(17,2), NULL
    FROM sales GROUP BY 3
    UNION ALL
    SELECT 'customers_by_status', NULL, coalesce(churn_status, 'Active'), NULL, NULL, count(*)
    FROM {sql.latest_records_sql(CUSTOMERS)} LEFT JOIN churn ON c_customer_sk = customer_id GROUP BY 3
    UNION ALL
    SELECT 'churn_by_month', date_trunc('month', last_order_date + 120)::DATE, NULL, NULL, NULL, count(*)
    FROM churn WHERE last_order_date IS NOT NULL GROUP BY 2)
SELECT *, coalesce(revenue, customers)::DOUBLE
          / nullif(sum(coalesce(revenue, customers)) OVER (PARTITION BY data_set), 0)::DOUBLE AS share
FROM points"""
