"""Churn reports: historical mart snapshots, churn and reactivation, and lost revenue."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import AS_OF, CHURN_DAYS, MONTH_STARTS, QUARTER_AGO
from tillhouse.functions.measures import money_sum_or_zero, safe_divide
from tillhouse.functions.times import month_start
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ranking import daily_window
from tillhouse.plans.churn import ACTIVE, CHURNED, NEVER_ORDERED, churn_status
from tillhouse.schema import (
    BATCH_TS,
    CALENDAR,
    CUSTOMERS,
    DELIVERY_ORDER,
    LINE_KEY,
    SALES,
)
from tillhouse.sources.retail import Retail, open_retail_source
from tillhouse.star import DATE_JOIN_KEYS, filter_valid_sales


def historical_statuses(
    retail: Retail, run_days: Sequence[date], days: int = CHURN_DAYS
) -> DataFrame:
    """Return each customer's status on each of `run_days`, using only data received by the end of that day.

    A single scan of the sales covers all run dates. A record is valid from the first run that includes
    it until the first run that includes a newer version.
    """
    run_days = sorted(set(run_days))
    num_runs = len(run_days)

    def with_first_run(records: DataFrame, timestamp_col: str = BATCH_TS) -> DataFrame:
        arrival_date = F.col(timestamp_col).cast("date")
        first_run = sum((arrival_date > day).cast("int") for day in run_days)
        return records.filter(arrival_date <= run_days[-1]).withColumn(
            "first_run", first_run
        )

    def max_date_per_run(date_fn: Callable[[int], Column]) -> Column:
        return F.array(
            *[
                F.max(F.when(F.col("first_run") <= run, date_fn(run)))
                for run in range(num_runs)
            ]
        ).alias("days")

    sales = latest_per_key(
        with_first_run(filter_valid_sales(retail.records(SALES))),
        [*LINE_KEY, "first_run"],
        DELIVERY_ORDER,
    )
    replaced_in = F.lead("first_run", default=num_runs).over(
        Window.partitionBy(*LINE_KEY).orderBy("first_run")
    )
    calendar_versions = with_first_run(
        retail.history(CALENDAR, ["d_date"]), "valid_from"
    )
    dates = calendar_versions.groupBy(CALENDAR.key).agg(
        max_date_per_run(lambda run: F.col("d_date"))
    )
    last_orders = (
        lookup(sales.withColumn("replaced_in", replaced_in), dates, DATE_JOIN_KEYS)
        .groupBy(F.col("ss_customer_sk").alias("customer_id"))
        .agg(
            max_date_per_run(
                lambda run: F.when(F.col("replaced_in") > run, F.col("days")[run])
            )
        )
    )
    customers = (
        with_first_run(retail.records(CUSTOMERS).dropna(subset=CUSTOMERS.key))
        .groupBy(F.col(CUSTOMERS.key).alias("customer_id"))
        .agg(F.min("first_run").alias("first_run"))
    )
    return (
        customers.join(last_orders, "customer_id", "left")
        .select("*", F.posexplode(F.lit(run_days)).alias("run", "as_of_date"))
        .filter("run >= first_run")
        .selectExpr("customer_id", "as_of_date", "days[run] AS last_order_date")
        .withColumn(
            "status", churn_status(F.col("last_order_date"), F.col("as_of_date"), days)
        )
    )


def _statuses_sql(day: date) -> str:
    as_of_filter = f"batch_ts::DATE <= '{day}'"
    return f"""(SELECT DATE '{day}' AS as_of_date, c_customer_sk AS customer_id, max(d_date) AS last_order_date,
           CASE WHEN last_order_date IS NULL THEN 'Never Ordered'
                WHEN DATE '{day}' - last_order_date >= 120 THEN 'Churned (>120 Days)' ELSE 'Active' END AS status
    FROM {sql.latest_records_sql(CUSTOMERS, as_of_filter)}
    LEFT JOIN {sql.sale_lines_sql(as_of_filter)} ON ss_customer_sk = c_customer_sk
    LEFT JOIN (FROM {sql.latest_per_batch_sql(CALENDAR)} WHERE {as_of_filter}) ON ss_sold_date_sk = d_date_sk
    GROUP BY c_customer_sk)"""


def churn_mart_backfill(
    spark: SparkSession,
    data_dir: str,
    run_days: Sequence[date] = MONTH_STARTS,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute the mart's point-in-time churn metrics for `run_days`. Later batches do not affect the results."""
    statuses = historical_statuses(open_retail_source(spark, data_dir), run_days, days)
    date_spine = spark.tvf.explode(F.lit(list(run_days))).toDF("as_of_date")
    labels = {
        "never_ordered": NEVER_ORDERED,
        "churned": CHURNED.format(days=days),
        "active": ACTIVE,
    }
    counts = (
        union_all([statuses, date_spine])
        .groupBy("as_of_date")
        .agg(
            F.count("customer_id").alias("customer_count"),
            *[
                F.count_if(F.col("status") == label).alias(name)
                for name, label in labels.items()
            ],
        )
    )
    return counts.withColumn(
        "churn_rate", safe_divide(F.col("churned"), F.col("churned") + F.col("active"))
    )


HISTORICAL_CHURN_SQL = "\nUNION ALL\n".join(
    f"""SELECT DATE '{day}' AS as_of_date, count(*) AS customer_count,
       count(*) FILTER (status = 'Never Ordered') AS never_ordered,
       count(*) FILTER (status LIKE 'Churned%') AS churned, count(*) FILTER (status = 'Active') AS active,
       churned / nullif(churned + active, 0) AS churn_rate
FROM {_statuses_sql(day)}""" for day in MONTH_STARTS
)


def churn_status_changes(
    spark: SparkSession,
    data_dir: str,
    old_run: date = QUARTER_AGO,
    new_run: date = AS_OF,
) -> DataFrame:
    """Return customers whose status differs between two runs, so that only changes are sent downstream."""
    statuses = historical_statuses(
        open_retail_source(spark, data_dir), [old_run, new_run]
    )
    pivot_cols = [
        F.max(F.when(F.col("as_of_date") == day, F.col(name))).alias(f"{prefix}_{name}")
        for name in ("status", "last_order_date")
        for prefix, day in (("old", old_run), ("new", new_run))
    ]
    return (
        statuses.groupBy("customer_id")
        .agg(*pivot_cols)
        .filter("old_status IS DISTINCT FROM new_status")
    )


STATUS_CHANGES_SQL = f"""
SELECT customer_id, o.status AS old_status, n.status AS new_status,
       o.last_order_date AS old_last_order_date, n.last_order_date AS new_last_order_date
FROM {_statuses_sql(AS_OF)} n LEFT JOIN {_statuses_sql(QUARTER_AGO)} o USING (customer_id)
WHERE o.status IS DISTINCT FROM n.status"""


def purchase_intervals(retail: Retail, as_of: date) -> DataFrame:
    """Return each purchase day with the customer's next one (`return_date`), if any, and the gap in `wait_days`."""
    window = Window.partitionBy("customer_id").orderBy("sale_date")
    intervals = retail.purchase_days(as_of).withColumns(
        {
            "return_date": F.lead("sale_date").over(window),
            "return_revenue": F.lead("revenue").over(window),
        }
    )
    return intervals.withColumn(
        "wait_days", F.datediff(F.coalesce("return_date", F.lit(as_of)), "sale_date")
    )


_PURCHASE_INTERVALS_SQL = f"""
WITH {sql.STAR_CTES},
waits AS (
    SELECT ss_customer_sk AS customer_id, sale_date, lead(sale_date) OVER visits AS return_date,
           lead({sql.REVENUE_OR_ZERO}) OVER visits AS return_revenue,
           (coalesce(return_date, DATE '2025-01-01') - sale_date)::INT AS wait_days
    FROM dated_lines WHERE sale_date <= '2025-01-01' GROUP BY ss_customer_sk, sale_date
    WINDOW visits AS (PARTITION BY ss_customer_sk ORDER BY sale_date))"""


def churn_episodes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Return each purchase gap of at least `days` days, with the reactivation date and revenue, if any."""
    intervals = purchase_intervals(open_retail_source(spark, data_dir), as_of)
    return intervals.filter(F.col("wait_days") >= days).select(
        "customer_id",
        F.col("sale_date").alias("last_order_date"),
        F.date_add("sale_date", days).alias("churn_date"),
        "return_date",
        F.col("wait_days").alias("gap_days"),
        "return_revenue",
    )


CHURN_EPISODES_SQL = f"""{_PURCHASE_INTERVALS_SQL}
SELECT customer_id, sale_date AS last_order_date, sale_date + 120 AS churn_date, return_date,
       wait_days AS gap_days, return_revenue
FROM waits WHERE wait_days >= 120"""


def repurchase_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve: the probability of no repurchase after each number of days.

    Few customers return after the curve flattens, so that point indicates the churn threshold.
    """
    intervals = purchase_intervals(open_retail_source(spark, data_dir), as_of)
    counts = intervals.groupBy("wait_days").agg(
        F.count("*").alias("waits"), F.count("return_date").alias("returned")
    )
    risk_table = counts.select(
        "wait_days",
        F.sum("waits").over(daily_window(F.desc("wait_days"))).alias("at_risk"),
        "returned",
        (F.col("waits") - F.col("returned")).alias("censored"),
    )
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    return risk_table.withColumn(
        "survival", F.product(conditional_survival).over(daily_window("wait_days"))
    )


SURVIVAL_SQL = f"""{_PURCHASE_INTERVALS_SQL},
lengths AS (
    SELECT wait_days, (SELECT count(*) FROM waits longer WHERE longer.wait_days >= w.wait_days) AS at_risk,
           count(return_date) AS returned, count(*) - count(return_date) AS censored
    FROM waits w GROUP BY wait_days)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY wait_days) AS survival FROM lengths"""


def churn_lost_revenue(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = CHURN_DAYS,
    look_back: int = 365,
) -> DataFrame:
    """Sum churned customers' spend in the `look_back` days up to their last order, by churn month and category."""
    retail = open_retail_source(spark, data_dir)
    last_order_date = F.col("last_day")
    sales = retail.reusable(
        retail.dated_lines().select(
            "ss_customer_sk", "ss_item_sk", "sale_date", "ss_net_paid"
        )
    )
    last_orders = sales.groupBy("ss_customer_sk").agg(
        F.max("sale_date").alias("last_day")
    )
    churned = last_orders.filter(F.datediff(F.lit(as_of), last_order_date) >= days)
    lookback_sales = lookup(
        sales,
        churned,
        "ss_customer_sk",
        where=F.datediff(last_order_date, "sale_date") < look_back,
    )
    return (
        retail.with_category(lookback_sales)
        .groupBy(
            month_start(F.date_add(last_order_date, days)).alias("churn_month"),
            "product_category",
        )
        .agg(
            F.count_distinct("ss_customer_sk").alias("churned_customers"),
            money_sum_or_zero("ss_net_paid").alias("lost_revenue"),
        )
    )


LOST_REVENUE_SQL = f"""
WITH {sql.STAR_CTES}
SELECT date_trunc('month', last_day + 120)::DATE AS churn_month, i_category AS product_category,
       count(DISTINCT ss_customer_sk) AS churned_customers, {sql.REVENUE_OR_ZERO} AS lost_revenue
FROM (SELECT *, max(sale_date) OVER (PARTITION BY ss_customer_sk) AS last_day FROM dated_lines)
JOIN items ON ss_item_sk = i_item_sk
WHERE last_day <= DATE '2025-01-01' - 120 AND sale_date > last_day - 365 GROUP BY ALL"""


def customer_flows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Break down the monthly change in active customers into new, reactivated and churned customers.

    Returns one row per month from the first purchase through `as_of`, including months with no events.
    """
    intervals = purchase_intervals(open_retail_source(spark, data_dir), as_of)
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("sale_date")) == 1
    )
    is_churn_gap = F.col("wait_days") >= days
    event_dates = {
        "new_customers": F.when(F.col("is_first"), F.col("sale_date")),
        "returned_customers": F.when(is_churn_gap, F.col("return_date")),
        "churned_customers": F.when(is_churn_gap, F.date_add("sale_date", days)),
    }
    monthly_counts = (
        intervals.withColumn("is_first", is_first)
        .select(F.posexplode(F.array(*event_dates.values())).alias("move", "day"))
        .dropna()
        .groupBy(month_start("day").alias("month"))
        .agg(
            *[
                F.count_if(F.col("move") == index).alias(name)
                for index, name in enumerate(event_dates)
            ]
        )
    )
    net_change = F.expr("new_customers + returned_customers - churned_customers")
    fill_until = F.coalesce(
        F.add_months(F.lead("month").over(daily_window("month")), -1),
        month_start(F.lit(as_of)),
    )
    return (
        monthly_counts.withColumns(
            {
                "active_customers": F.sum(net_change).over(daily_window("month")),
                "until": fill_until,
            }
        )
        .select(
            F.posexplode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")),
            *event_dates,
            "active_customers",
        )
        .selectExpr(
            "col AS month",
            *[f"if(pos = 0, {name}, 0) AS {name}" for name in event_dates],
            "active_customers",
        )
    )


CUSTOMER_FLOWS_SQL = f"""{_PURCHASE_INTERVALS_SQL},
moves AS (
    SELECT 'new' AS move, min(sale_date) AS day FROM waits GROUP BY customer_id
    UNION ALL SELECT 'returned', return_date FROM waits WHERE wait_days >= 120 AND return_date IS NOT NULL
    UNION ALL SELECT 'churned', sale_date + 120 FROM waits WHERE wait_days >= 120),
months AS (
    SELECT month, count(*) FILTER (move = 'new') AS new_customers,
           count(*) FILTER (move = 'returned') AS returned_customers,
           count(*) FILTER (move = 'churned') AS churned_customers
    FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
          FROM moves) every_month(month)
    LEFT JOIN moves ON date_trunc('month', day) = month GROUP BY 1)
SELECT *, (SELECT count(DISTINCT customer_id) FROM waits
           WHERE least(last_day(month), DATE '2025-01-01') - sale_date BETWEEN 0 AND 119) AS active_customers
FROM months"""
