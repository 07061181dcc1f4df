"""Reports on promotion sales, discount costs and customer acquisition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import AS_OF, CHURN_DAYS
from tillhouse.functions.measures import money_sum_or_zero, zero_if_null
from tillhouse.operators.joins import lookup
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize


def promotion_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Summarize each promotion's sales period, units, revenue, discount and total, new and won-back customers.

    A customer is new if they used the promotion on their first purchase date, and won back if they used it at least
    `days` days after their previous purchase. Lines are aggregated by customer, date and promotion before windowing.
    """
    customer_key = "ss_customer_sk"
    visit_keys = ["ss_customer_sk", "sale_date"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("ss_quantity", "ss_net_paid", "discount")
    ]
    lines = open_retail_source(spark, data_dir).dated_lines(as_of)
    lines = lines.withColumn(
        "discount", F.expr("ss_quantity * (ss_list_price - ss_sales_price)")
    )
    daily_sales = materialize(lines.groupBy(*visit_keys, "ss_promo_sk").agg(*sum_exprs))

    gap = F.datediff(
        "sale_date",
        F.lag("sale_date").over(Window.partitionBy(customer_key).orderBy("sale_date")),
    )
    activations = (
        daily_sales.select(visit_keys)
        .distinct()
        .withColumn("gap", gap)
        .filter(f"gap IS NULL OR gap >= {days}")
    )
    promo_sales = daily_sales.dropna(subset="ss_promo_sk")
    flagged_sales = lookup(
        promo_sales,
        activations.selectExpr(*visit_keys, "gap IS NULL AS is_new"),
        visit_keys,
        "left",
    )
    per_customer = flagged_sales.groupBy("ss_promo_sk", customer_key).agg(
        *sum_exprs,
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.bool_or("is_new").alias("was_new"),
        F.bool_or(~F.col("is_new")).alias("was_won_back"),
    )
    return per_customer.groupBy("ss_promo_sk").agg(
        F.min("first_day").alias("first_sale_date"),
        F.max("last_day").alias("last_sale_date"),
        F.sum("ss_quantity").alias("quantity_sold"),
        money_sum_or_zero("ss_net_paid").alias("revenue"),
        zero_if_null(F.sum("discount")).cast("decimal(27,2)").alias("discount_given"),
        F.count("*").alias("customer_count"),
        F.count_if("was_new").alias("new_customers"),
        F.count_if("was_won_back").alias("won_back_customers"),
    )


PROMOTIONS_SQL = f"""
WITH {sql.STAR_CTES},
sold AS (
    SELECT *, max(sale_date) OVER (PARTITION BY ss_customer_sk ORDER BY sale_date
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS day_before
    FROM dated_lines WHERE sale_date <= '2025-01-01')
SELECT ss_promo_sk, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       {sql.QUANTITY} AS quantity_sold, {sql.REVENUE_OR_ZERO} AS revenue,
       coalesce(sum(ss_quantity * (ss_list_price - ss_sales_price)::DECIMAL(27,2)), 0)::DECIMAL(27,2) AS discount_given,
       count(DISTINCT ss_customer_sk) AS customer_count,
       count(DISTINCT ss_customer_sk) FILTER (day_before IS NULL) AS new_customers,
       count(DISTINCT ss_customer_sk) FILTER (sale_date - day_before >= 120) AS won_back_customers
FROM sold WHERE ss_promo_sk IS NOT NULL GROUP BY ALL"""
