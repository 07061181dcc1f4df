"""Revenue reports by time period, store, category and item."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import AS_OF, CHURN_DAYS
from tillhouse.functions.measures import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from tillhouse.operators.dedup import latest_per_key, top_per_key
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.quality import passes_all_rules
from tillhouse.operators.ranking import daily_window, running_totals
from tillhouse.schema import (
    CALENDAR,
    DELIVERY_ORDER,
    ITEMS,
    LINE_KEY,
    SALE_DATE_KEY,
    SALES,
    SALES_RULES,
    TOTAL_TYPE,
)
from tillhouse.session import estimate_task_count
from tillhouse.sources.retail import Retail, open_retail_source
from tillhouse.star import (
    MONTH_COLUMNS,
    MONTH_CATEGORY_COLUMNS,
    ITEM_JOIN_KEYS,
    category_columns,
    with_sales_month,
)

ROLLUP_LEVELS = {
    "year_month_category": ("sales_year", "sales_month", "product_category"),
    "year_month": ("sales_year", "sales_month"),
    "year_category": ("sales_year", "product_category"),
    "year": ("sales_year",),
    "category": ("product_category",),
    "total": (),
}


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and exact distinct customers at each rollup level, including the grand total.

    Sales lines are pre-aggregated by customer, month and category, which bounds the rows per customer.
    Each customer is then reduced to one row per group within a single task, so unlike a distinct
    count over grouping sets, the six-fold expansion is never shuffled. The task count scales with
    the record count to keep the data per task bounded.
    """
    retail = open_retail_source(spark, data_dir)
    group_cols = ("level", *MONTH_CATEGORY_COLUMNS)
    agg_exprs = [
        F.sum("ss_quantity").alias("ss_quantity"),
        money_sum("ss_net_paid").alias("ss_net_paid"),
    ]
    customer_totals = (
        retail.with_category(retail.monthly_lines())
        .groupBy(*MONTH_CATEGORY_COLUMNS, "ss_customer_sk")
        .agg(*agg_exprs)
    )

    def null_if_rolled_up(col_name: str) -> Column:
        levels = [
            level
            for level, level_cols in ROLLUP_LEVELS.items()
            if col_name in level_cols
        ]
        return F.when(F.col("level").isin(levels), F.col(col_name))

    return (
        customer_totals.repartition(
            estimate_task_count(spark, retail.records(SALES).count()), "ss_customer_sk"
        )
        .withColumn("level", F.explode(F.lit(list(ROLLUP_LEVELS))))
        .withColumns({name: null_if_rolled_up(name) for name in MONTH_CATEGORY_COLUMNS})
        .groupBy(*group_cols, "ss_customer_sk")
        .agg(*agg_exprs)
        .groupBy(*group_cols)
        .agg(
            F.sum("ss_quantity").alias("total_quantity_sold"),
            money_sum("ss_net_paid").alias("total_revenue"),
            F.count("*").alias("customer_count"),
        )
    )


ROLLUP_SQL = f"WITH {sql.STAR_CTES}\n" + "\nUNION ALL BY NAME\n".join(
    f"""SELECT {sql.listed([f"'{level}' AS level", *level_cols])}, {sql.QUANTITY} AS total_quantity_sold,
       {sql.REVENUE} AS total_revenue, count(DISTINCT ss_customer_sk) AS customer_count
FROM mart_lines GROUP BY ALL HAVING count(*) > 0"""
    for level, level_cols in ROLLUP_LEVELS.items()
)


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year growth."""
    retail = open_retail_source(spark, data_dir)
    valid_month_totals = _monthly_item_totals(retail).filter(
        "sales_year IS NOT NULL AND sales_month BETWEEN 1 AND 12"
    )
    monthly_revenue = (
        retail.with_category(valid_month_totals)
        .groupBy(*MONTH_CATEGORY_COLUMNS)
        .agg(money_sum("revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("product_category").orderBy(
        F.expr("12L * sales_year + sales_month")
    )
    ytd_window = Window.partitionBy("product_category", "sales_year").orderBy(
        "sales_month"
    )

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(F.col("revenue"), prior_revenue) - 1

    return monthly_revenue.withColumns(
        {
            "ytd_revenue": F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE),
            "mom_growth": growth_rate(1),
            "yoy_growth": growth_rate(12),
        }
    )


GROWTH_SQL = f"""
WITH {sql.STAR_CTES},
months AS (
    SELECT sales_year, sales_month, product_category, sales_year::BIGINT * 12 + sales_month AS n,
           {sql.REVENUE_OR_ZERO} AS revenue
    FROM mart_lines WHERE sales_year IS NOT NULL AND sales_month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT m.sales_year, m.sales_month, m.product_category, m.revenue,
       (sum(e.revenue) FILTER (e.sales_year = m.sales_year AND e.n <= m.n))::DECIMAL(17,2) AS ytd_revenue,
       m.revenue::DOUBLE / nullif(max(e.revenue) FILTER (e.n = m.n - 1), 0)::DOUBLE - 1 AS mom_growth,
       m.revenue::DOUBLE / nullif(max(e.revenue) FILTER (e.n = m.n - 12), 0)::DOUBLE - 1 AS yoy_growth
FROM months m JOIN months e ON m.product_category IS NOT DISTINCT FROM e.product_category
GROUP BY 1, 2, 3, 4"""


def daily_revenue_rolling(
    spark: SparkSession, data_dir: str, active_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute daily revenue, rolling 7- and 28-day totals, and the exact count of recently active customers.

    A sliding distinct count would hold every customer in every window. Instead, each customer contributes
    +1 on the day they become active and -1 on the day they lapse, and the count is the cumulative sum.
    """
    retail = open_retail_source(spark, data_dir)
    sale_date = F.col("sale_date")
    customer_window = Window.partitionBy("customer_id").orderBy(sale_date)
    flagged_purchases = retail.purchase_days().withColumns(
        {
            "arrives": ~(
                F.datediff(sale_date, F.lag(sale_date).over(customer_window))
                < active_days
            ).eqNullSafe(True),
            "lapses": ~(
                F.datediff(F.lead(sale_date).over(customer_window), sale_date)
                < active_days
            ).eqNullSafe(True),
        }
    )
    daily_sales = flagged_purchases.groupBy(sale_date).agg(
        money_sum("revenue").alias("revenue"),
        F.count_if("arrives").alias("arrivals"),
        F.count_if("lapses").alias("lapses"),
    )
    date_spine = (
        retail.current(CALENDAR)
        .select(F.col("d_date").alias("sale_date"))
        .dropna()
        .distinct()
    )
    date_window = daily_window(F.unix_date(sale_date))

    def rolling_sum(col_name: str, start: int, end: int = 0) -> Column:
        return zero_if_null(F.sum(col_name).over(date_window.rangeBetween(start, end)))

    unbounded_start = Window.unboundedPreceding
    date_with_sales = F.when(F.col("revenue").isNotNull(), sale_date)
    full_window = date_window.rangeBetween(unbounded_start, Window.unboundedFollowing)
    rolling_metrics = date_spine.join(daily_sales, "sale_date", "left").select(
        sale_date,
        zero_if_null("revenue").alias("revenue"),
        rolling_sum("revenue", -6).cast(TOTAL_TYPE).alias("revenue_7d"),
        rolling_sum("revenue", -27).cast(TOTAL_TYPE).alias("revenue_28d"),
        (
            rolling_sum("arrivals", unbounded_start)
            - rolling_sum("lapses", unbounded_start, -active_days)
        ).alias(f"active_customers_{active_days}d"),
        sale_date.between(
            F.min(date_with_sales).over(full_window),
            F.max(date_with_sales).over(full_window),
        ).alias("in_span"),
    )
    return rolling_metrics.filter("in_span").drop("in_span")


ROLLING_REVENUE_SQL = f"""
WITH {sql.STAR_CTES},
days AS (
    SELECT DISTINCT d_date FROM calendar
    WHERE d_date BETWEEN (SELECT min(sale_date) FROM dated_lines) AND (SELECT max(sale_date) FROM dated_lines)),
visits AS (SELECT ss_customer_sk, sale_date AS sold, sum(ss_net_paid) AS paid FROM dated_lines GROUP BY ALL)
SELECT d_date AS sale_date,
       coalesce(sum(paid) FILTER (sold = d_date), 0)::DECIMAL(17,2) AS revenue,
       coalesce(sum(paid) FILTER (sold > d_date - 7), 0)::DECIMAL(17,2) AS revenue_7d,
       coalesce(sum(paid) FILTER (sold > d_date - 28), 0)::DECIMAL(17,2) AS revenue_28d,
       count(DISTINCT ss_customer_sk) AS active_customers_120d
FROM days LEFT JOIN visits ON sold BETWEEN d_date - 119 AND d_date GROUP BY d_date"""


def store_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket and customer counts, revenue, average ticket value and gross margin per store and month."""
    group_cols = (*MONTH_COLUMNS, "ss_store_sk")
    ticket = F.col("ss_ticket_number")
    margin = F.col("ss_net_paid") - F.col("ss_quantity") * F.col("ss_wholesale_cost")
    # Two distinct counts triple the input rows, so pre-aggregate by ticket first.
    ticket_totals = (
        open_retail_source(spark, data_dir)
        .monthly_lines()
        .groupBy(*group_cols, ticket, "ss_customer_sk")
        .agg(F.sum("ss_net_paid").alias("paid"), F.sum(margin).alias("margin"))
    )
    return ticket_totals.groupBy(*group_cols).agg(
        F.count_distinct(ticket).alias("ticket_count"),
        F.count_distinct("ss_customer_sk").alias("customer_count"),
        money_sum("paid").alias("revenue"),
        safe_divide(
            F.sum(F.when(ticket.isNotNull(), F.col("paid"))), F.count_distinct(ticket)
        ).alias("avg_ticket_value"),
        F.sum("margin").cast("decimal(27,2)").alias("gross_margin"),
    )


STORE_METRICS_SQL = f"""
WITH {sql.STAR_CTES}
SELECT sales_year, sales_month, ss_store_sk, count(DISTINCT ss_ticket_number) AS ticket_count,
       count(DISTINCT ss_customer_sk) AS customer_count, {sql.REVENUE} AS revenue,
       (sum(ss_net_paid) FILTER (ss_ticket_number IS NOT NULL))::DOUBLE / ticket_count AS avg_ticket_value,
       sum(ss_net_paid - ss_quantity * ss_wholesale_cost)::DECIMAL(27,2) AS gross_margin
FROM monthly_lines GROUP BY 1, 2, 3"""


def top_items_by_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """The items with the highest revenue behind each cell of the monthly sales mart."""
    retail = open_retail_source(spark, data_dir)
    items = category_columns(retail.current(ITEMS), "i_product_name AS product_name")
    item_sales = lookup(_monthly_item_totals(retail), items, ITEM_JOIN_KEYS)
    top_items = top_per_key(
        item_sales,
        MONTH_CATEGORY_COLUMNS,
        [F.desc("revenue"), "ss_item_sk"],
        top,
        "item_rank",
    )
    return top_items.select(
        *MONTH_CATEGORY_COLUMNS,
        "item_rank",
        "ss_item_sk",
        "product_name",
        "quantity_sold",
        "revenue",
    )


TOP_ITEMS_SQL = f"""
WITH {sql.STAR_CTES}
SELECT sales_year, sales_month, i_category AS product_category,
       row_number() OVER (PARTITION BY sales_year, sales_month, i_category
                          ORDER BY {sql.REVENUE_OR_ZERO} DESC, ss_item_sk)::INT AS item_rank,
       ss_item_sk, i_product_name AS product_name, {sql.QUANTITY} AS quantity_sold, {sql.REVENUE_OR_ZERO} AS revenue
FROM monthly_lines JOIN items ON ss_item_sk = i_item_sk
GROUP BY sales_year, sales_month, i_category, ss_item_sk, i_product_name QUALIFY item_rank <= 10"""


def item_abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all items by revenue and assign ABC classes by the cumulative revenue share of higher-ranked items."""
    retail = open_retail_source(spark, data_dir)
    sales = retail.lines().select(F.col("ss_item_sk").alias(ITEMS.key), "ss_net_paid")
    listed_items = retail.current(ITEMS).select(
        ITEMS.key, F.lit(True).alias("is_listed")
    )
    item_revenue = (
        union_all([sales, listed_items])
        .groupBy(ITEMS.key)
        .agg(
            money_sum_or_zero("ss_net_paid").alias("revenue"),
            F.bool_or("is_listed").alias("is_listed"),
        )
    )
    ranked = running_totals(
        item_revenue.filter("is_listed"),
        [F.desc("revenue"), ITEMS.key],
        {"item_rank": F.lit(1), "cumulative": F.col("revenue")},
    )

    def is_prior_share_below(percent: int) -> Column:
        return F.expr(
            f"revenue > 0 AND (cumulative - revenue) * 100 < cumulative_overall * {percent}"
        )

    abc_class = (
        F.when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    cumulative_revenue = (
        F.col("cumulative").cast(TOTAL_TYPE).alias("cumulative_revenue")
    )
    return ranked.select(
        ITEMS.key,
        "revenue",
        "item_rank",
        cumulative_revenue,
        abc_class.alias("abc_class"),
    )


ABC_CLASSES_SQL = f"""
WITH {sql.STAR_CTES},
sold AS (SELECT i_item_sk, {sql.REVENUE_OR_ZERO} AS revenue
         FROM items LEFT JOIN lines ON ss_item_sk = i_item_sk GROUP BY i_item_sk)
SELECT *, row_number() OVER ranking AS item_rank, (sum(revenue) OVER ranking)::DECIMAL(17,2) AS cumulative_revenue,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM sold WINDOW ranking AS (ORDER BY revenue DESC, i_item_sk)"""


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of returns by month and category.

    A return is an otherwise valid record with a negative quantity, so validation excludes it from the fact
    table and the mart. Like sales, returns are deduplicated to the latest record per item and ticket.
    """
    retail = open_retail_source(spark, data_dir)
    is_return = passes_all_rules(SALES_RULES | {"bad_quantity": "ss_quantity < 0"})
    returns = latest_per_key(
        retail.records(SALES).filter(is_return), LINE_KEY, DELIVERY_ORDER
    )
    join_keys = (SALE_DATE_KEY, "ss_item_sk")
    sales_and_returns = [
        retail.lines().selectExpr(
            *join_keys, "ss_quantity AS sold_units", "ss_net_paid AS gross_revenue"
        ),
        returns.selectExpr(
            *join_keys,
            "-bigint(ss_quantity) AS returned_units",
            "-ss_net_paid AS refunds",
        ),
    ]
    agg_exprs = [
        *[
            zero_if_null(F.sum(name)).alias(name)
            for name in ("sold_units", "returned_units")
        ],
        *[money_sum_or_zero(name).alias(name) for name in ("gross_revenue", "refunds")],
    ]
    item_totals = (
        with_sales_month(union_all(sales_and_returns), retail.current(CALENDAR))
        .groupBy(*MONTH_COLUMNS, "ss_item_sk")
        .agg(*agg_exprs)
    )
    category_totals = (
        retail.with_category(item_totals)
        .groupBy(*MONTH_CATEGORY_COLUMNS)
        .agg(*agg_exprs)
    )
    return category_totals.withColumns(
        {
            "net_revenue": (F.col("gross_revenue") - F.col("refunds")).cast(TOTAL_TYPE),
            "return_rate": safe_divide(F.col("returned_units"), F.col("sold_units")),
        }
    )


RETURNS_SQL = f"""
WITH {sql.STAR_CTES},
movements AS (
    SELECT * FROM store_sales
    WHERE ss_quantity <> 0 AND ss_sales_price IS NOT NULL AND ss_customer_sk IS NOT NULL
      AND ss_sold_date_sk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ss_item_sk, ss_ticket_number, ss_quantity > 0 {sql.LATEST_FIRST}) = 1)
SELECT d_year AS sales_year, d_moy AS sales_month, i_category AS product_category,
       sum(greatest(ss_quantity, 0))::BIGINT AS sold_units, -sum(least(ss_quantity, 0))::BIGINT AS returned_units,
       coalesce(sum(ss_net_paid) FILTER (ss_quantity > 0), 0)::DECIMAL(17,2) AS gross_revenue,
       coalesce(-sum(ss_net_paid) FILTER (ss_quantity < 0), 0)::DECIMAL(17,2) AS refunds,
       {sql.REVENUE_OR_ZERO} AS net_revenue, returned_units / nullif(sold_units, 0) AS return_rate
FROM movements JOIN calendar ON ss_sold_date_sk = d_date_sk JOIN items ON ss_item_sk = i_item_sk
GROUP BY 1, 2, 3"""


def revenue_bridge(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year - 1
) -> DataFrame:
    """Decompose each category's revenue change between `year` and the prior year.

    For an item sold in both years, the volume effect is its change in units at the prior year's
    average price, and the price effect is the remainder. Other items count as new or dropped. The four
    effects sum to the total change.
    """
    retail = open_retail_source(spark, data_dir)

    def sum_for_year(col_name: str, sales_year: int) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("sales_year") == sales_year, F.col(col_name)))
        )

    item_totals = (
        retail.monthly_lines()
        .filter(F.col("sales_year").between(year - 1, year))
        .groupBy("ss_item_sk")
        .agg(
            sum_for_year("ss_quantity", year - 1).alias("old_units"),
            sum_for_year("ss_quantity", year).alias("units"),
            sum_for_year("ss_net_paid", year - 1).alias("old_paid"),
            sum_for_year("ss_net_paid", year).alias("paid"),
        )
    )
    old_units, units, old_paid, paid = map(
        F.col, ("old_units", "units", "old_paid", "paid")
    )
    sold_in_both_years = (old_units > 0) & (units > 0)
    volume_effect = zero_if_null(
        F.sum(
            F.when(
                sold_in_both_years,
                (units - old_units) * safe_divide(old_paid, old_units),
            )
        )
    )
    return (
        retail.with_category(item_totals)
        .groupBy("product_category")
        .agg(
            money_sum(old_paid).alias("prior_revenue"),
            volume_effect.alias("volume_effect"),
            (
                money_sum_or_zero(F.when(sold_in_both_years, paid - old_paid))
                - volume_effect
            ).alias("price_effect"),
            money_sum_or_zero(F.when(old_units == 0, paid)).alias("new_item_effect"),
            money_sum_or_zero(F.when(units == 0, -old_paid)).alias(
                "dropped_item_effect"
            ),
            money_sum(paid).alias("revenue"),
        )
    )


REVENUE_BRIDGE_SQL = f"""
WITH {sql.STAR_CTES},
years AS (
    SELECT product_category, ss_item_sk, sales_year, {sql.QUANTITY} AS units, {sql.REVENUE_OR_ZERO} AS paid
    FROM mart_lines GROUP BY ALL)
SELECT coalesce(a.product_category, b.product_category) AS product_category,
       coalesce(sum(a.paid), 0)::DECIMAL(17,2) AS prior_revenue,
       coalesce(sum((b.units - a.units) * a.paid::DOUBLE / a.units), 0) AS volume_effect,
       coalesce(sum((b.paid::DOUBLE / b.units - a.paid::DOUBLE / a.units) * b.units), 0) AS price_effect,
       coalesce(sum(b.paid) FILTER (a.units IS NULL), 0)::DECIMAL(17,2) AS new_item_effect,
       coalesce(-sum(a.paid) FILTER (b.units IS NULL), 0)::DECIMAL(17,2) AS dropped_item_effect,
       coalesce(sum(b.paid), 0)::DECIMAL(17,2) AS revenue
FROM (FROM years WHERE sales_year = 2023) a FULL JOIN (FROM years WHERE sales_year = 2024) b USING (ss_item_sk)
GROUP BY 1"""


def _monthly_item_totals(retail: Retail) -> DataFrame:
    return (
        retail.monthly_lines()
        .groupBy(*MONTH_COLUMNS, "ss_item_sk")
        .agg(
            F.sum("ss_quantity").alias("quantity_sold"),
            money_sum_or_zero("ss_net_paid").alias("revenue"),
        )
    )
