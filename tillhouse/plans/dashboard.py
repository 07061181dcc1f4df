"""Datasets for the executive dashboard.

They are derived from the two marts and the current customer records, never from the fact table, and
stored as partitions of one small table so that all charts refresh atomically.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.defaults import CHURN_DAYS
from tillhouse.functions.measures import money_sum_or_zero, safe_divide
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import union_all
from tillhouse.plans.churn import ACTIVE, churn_mart
from tillhouse.plans.monthly_sales import monthly_sales_mart
from tillhouse.schema import CUSTOMERS
from tillhouse.sources.lakehouse import GOLD, Lakehouse
from tillhouse.sources.retail import StoredRetail
from tillhouse.sources.table import Table


def dashboard_data_sets(
    monthly_sales: DataFrame, churn: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per chart data point. `share` is its fraction of the dataset's revenue or customers.

    - revenue_by_month, revenue_by_category: units and revenue; an unknown month or category is null
    - customers_by_status: all known customers, including active ones
    - churn_by_month: churned customers by the month in which they reached the inactivity threshold
    """
    sales_aggs = [
        F.sum("total_quantity_sold").alias("units"),
        money_sum_or_zero("total_revenue").alias("revenue"),
    ]
    customer_count = F.count("*").alias("customers")
    is_valid_month = F.col("sales_year").between(1, 9999) & F.col(
        "sales_month"
    ).between(1, 12)
    month = F.when(
        is_valid_month, F.make_date("sales_year", "sales_month", F.lit(1))
    ).alias("month")
    churn_month = month_start(F.date_add("last_order_date", CHURN_DAYS)).alias("month")
    customers_with_churn = customers.join(
        churn, F.col(CUSTOMERS.key) == F.col("customer_id"), "left"
    )
    status = F.coalesce("churn_status", F.lit(ACTIVE)).alias("label")
    data_sets = {
        "revenue_by_month": monthly_sales.groupBy(month).agg(*sales_aggs),
        "revenue_by_category": monthly_sales.groupBy(
            F.col("product_category").alias("label")
        ).agg(*sales_aggs),
        "customers_by_status": customers_with_churn.groupBy(status).agg(customer_count),
        "churn_by_month": churn.filter(F.col("last_order_date").isNotNull())
        .groupBy(churn_month)
        .agg(customer_count),
    }
    data_points = union_all(
        [df.withColumn("data_set", F.lit(name)) for name, df in data_sets.items()]
    )
    metric = F.coalesce("revenue", "customers")
    share = safe_divide(
        metric, F.sum(metric).over(Window.partitionBy("data_set"))
    ).alias("share")
    return data_points.select(
        "data_set", "month", "label", "units", "revenue", "customers", share
    )


def refresh_dashboard(lake: Lakehouse) -> Table:
    """Rebuild the dashboard table if either mart has changed since the last refresh."""
    table = lake.table(GOLD, "executive_dashboard", ["data_set"])
    sales = monthly_sales_mart(lake)
    churn = churn_mart(lake)
    progress = {"inputs": [sales.current.number, churn.current.number]}
    if table.progress != progress:
        customers = StoredRetail.of(lake).current(CUSTOMERS)
        table.overwrite(
            dashboard_data_sets(sales.read(), churn.read(), customers), progress
        )
    return table
