"""Dry runs of full and incremental refreshes of the gold marts."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import sql
from tillhouse.defaults import AS_OF
from tillhouse.models.churn import CUTOFF
from tillhouse.plans.churn import (
    churn_mart,
    churned_customers,
    last_purchases,
    update_last_purchases,
)
from tillhouse.plans.monthly_sales import (
    MART_COLUMNS,
    monthly_sales_mart,
    rebuild_monthly_sales,
    update_monthly_sales,
)
from tillhouse.plans.profiles import customer_profiles, refresh_profiles
from tillhouse.rehearsals.staging import (
    DECEMBER,
    OCTOBER,
    build_core_fact,
    load_dimension_from_folder,
)
from tillhouse.schema import CALENDAR, CUSTOMERS, ITEMS
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.retail import open_retail_source

PROFILE_DAYS = (CUTOFF, date(2025, 3, 1))


def gold_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the monthly sales mart using current item categories and return the stored rows."""
    mart = monthly_sales_mart(Lakehouse.scratch(spark))
    rebuild_monthly_sales(mart, open_retail_source(spark, data_dir))
    return spark.table(mart.name).select(*MART_COLUMNS)


MONTHLY_SALES_SQL = f"""
WITH {sql.STAR_CTES}
SELECT sales_year, sales_month, product_category,
       {sql.QUANTITY} AS total_quantity_sold, {sql.REVENUE} AS total_revenue
FROM mart_lines GROUP BY ALL"""


def gold_monthly_sales_incremental(
    spark: SparkSession, data_dir: str, pause_at: date = OCTOBER
) -> DataFrame:
    """Build the mart from the deliveries before `pause_at`, merge in the rest, and return it."""
    lake = Lakehouse.scratch(spark)
    for cutoff in (pause_at, None):
        load = partial(load_dimension_from_folder, lake, data_dir, cutoff=cutoff)
        load_tasks = [
            partial(build_core_fact, lake, data_dir, cutoff),
            partial(load, CALENDAR),
            partial(load, ITEMS),
        ]
        run_concurrently(spark, load_tasks)
        update_monthly_sales(lake)
    return monthly_sales_mart(lake).read().select(*MART_COLUMNS)


def last_purchase_incremental(
    spark: SparkSession, data_dir: str, pause_at: date = DECEMBER
) -> DataFrame:
    """Store last order dates from the deliveries before `pause_at`, update them incrementally, and return them."""
    lake = Lakehouse.scratch(spark)
    load_dimension_from_folder(lake, data_dir, CALENDAR)
    for cutoff in (pause_at, None):
        build_core_fact(lake, data_dir, cutoff)
        update_last_purchases(lake)
    return last_purchases(lake).read()


LAST_PURCHASE_SQL = f"""
SELECT ss_customer_sk AS customer_id, max(d_date) AS last_order_date
FROM {sql.sale_lines_sql()} JOIN {sql.latest_per_batch_sql(CALENDAR)} ON ss_sold_date_sk = d_date_sk
WHERE d_date IS NOT NULL GROUP BY ALL"""


def gold_customer_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the churn mart for the `as_of` date and return the stored rows."""
    mart = churn_mart(Lakehouse.scratch(spark))
    mart.overwrite(churned_customers(open_retail_source(spark, data_dir), as_of))
    return spark.table(mart.name)


CUSTOMER_CHURN_SQL = f"""
SELECT c_customer_sk AS customer_id, c_first_name AS first_name, c_last_name AS last_name,
       c_email_address AS email, last_order_date,
       if(last_order_date IS NULL, 'Never Ordered', 'Churned (>120 Days)') AS churn_status
FROM {sql.latest_records_sql(CUSTOMERS)} LEFT JOIN ({LAST_PURCHASE_SQL}) p ON c_customer_sk = p.customer_id
WHERE coalesce(DATE '2025-01-01' - last_order_date >= 120, true)"""


def customer_profile_refresh(
    spark: SparkSession, data_dir: str, days: Sequence[date] = PROFILE_DAYS
) -> DataFrame:
    """Refresh customer profiles for each of `days`, reusing the first day's model, and return all snapshots."""
    lake = Lakehouse.scratch(spark)
    for as_of in days:
        refresh_profiles(lake, as_of, open_retail_source(spark, data_dir))
    return spark.table(customer_profiles(lake).name)


UNSCORED_PROFILES_SQL = "\nUNION ALL\n".join(
    f"""(WITH {sql.STAR_CTES}, sold AS (SELECT *, ss_customer_sk AS customer_id FROM dated_lines WHERE sale_date <= '{day}')
SELECT DATE '{day}' AS as_of_date, customer_id, min(sale_date) AS first_order_date, max(sale_date) AS last_order_date,
       {sql.REVENUE_OR_ZERO} AS revenue,
       (SELECT ss_store_sk FROM sold WHERE sold.customer_id = everyone.customer_id AND ss_store_sk IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT sale_date) DESC, 1 LIMIT 1) AS home_store_sk,
       CASE WHEN last_order_date IS NULL THEN 'Never Ordered'
            WHEN DATE '{day}' - last_order_date >= 120 THEN 'Churned (>120 Days)' ELSE 'Active' END AS churn_status
FROM (SELECT customer_id FROM sold UNION SELECT c_customer_sk FROM customers) everyone
LEFT JOIN sold USING (customer_id) GROUP BY customer_id)"""
    for day in PROFILE_DAYS
)
