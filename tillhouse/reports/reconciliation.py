"""Reports that reconcile row counts and revenue across layers and explain discrepancies between sales marts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.functions.measures import money_sum, money_sum_or_zero, zero_if_null
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.history import lookup_as_of
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.quality import fails_any_rule
from tillhouse.plans.monthly_sales import recompute_posted_totals
from tillhouse.schema import (
    BATCH_TS,
    CALENDAR,
    CUSTOMERS,
    ITEMS,
    LINE_KEY,
    RECORD_ID,
    SALE_DATE_KEY,
    SALES,
    SALES_RULES,
    TOTAL_TYPE,
)
from tillhouse.sources.retail import open_retail_source
from tillhouse.star import (
    MONTH_COLUMNS,
    MONTH_CATEGORY_COLUMNS,
    DATE_JOIN_KEYS,
    ITEM_JOIN_KEYS,
    month_columns,
    filter_valid_sales,
    with_sales_month,
)

# Each dimension paired with the sale line foreign key that references it.
_FOREIGN_KEYS = (
    (CUSTOMERS, "ss_customer_sk"),
    (ITEMS, "ss_item_sk"),
    (CALENDAR, SALE_DATE_KEY),
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all source sales rows by month and status: rejected, superseded, unmatched or booked.

    Superseded totals are the totals of all valid rows minus those of the deduplicated lines.
    Identifying individual superseded rows would require sorting each line's full history.
    """
    retail = open_retail_source(spark, data_dir)
    measures = {
        "rows": F.count("*"),
        "priced_rows": F.count("ss_net_paid"),
        "quantity": F.sum("ss_quantity"),
        "revenue": F.sum("ss_net_paid"),
    }
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]

    initial_status = (
        F.when(fails_any_rule(SALES_RULES), "rejected")
        .otherwise("superseded")
        .alias("fate")
    )
    source_totals = (
        retail.records(SALES).groupBy(SALE_DATE_KEY, initial_status).agg(*agg_exprs)
    )
    items = retail.current(ITEMS).select(ITEMS.key, F.lit("booked").alias("fate"))
    lines = lookup(retail.lines(), items, ITEM_JOIN_KEYS, "left").fillna(
        {"fate": "no_item"}
    )
    fact_totals = lines.groupBy(SALE_DATE_KEY, "fate").agg(*agg_exprs)
    sign = F.col("sign")
    adjustments = fact_totals.withColumn("sign", F.explode(F.lit([1, -1]))).withColumns(
        {
            "fate": F.when(sign > 0, F.col("fate")).otherwise("superseded"),
            **{n: sign * F.col(n) for n in measures},
        }
    )

    months = month_columns(retail.current(CALENDAR), "true AS has_date")
    entries = lookup(
        union_all([source_totals, adjustments]), months, DATE_JOIN_KEYS, "left"
    )
    is_missing_date = (
        F.col("fate").isin("booked", "no_item") & F.col("has_date").isNull()
    )
    return (
        entries.groupBy(
            *MONTH_COLUMNS,
            F.when(is_missing_date, "no_date").otherwise(F.col("fate")).alias("fate"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("quantity").alias("total_quantity"),
            F.when(F.sum("priced_rows") > 0, money_sum("revenue")).alias(
                "total_revenue"
            ),
        )
        .filter("row_count > 0")
    )


RECONCILIATION_SQL = f"""
WITH {sql.STAR_CTES},
ranked AS (
    SELECT *, {sql.IS_VALID} AS is_valid,
           row_number() OVER (PARTITION BY ss_item_sk, ss_ticket_number, is_valid {sql.LATEST_FIRST}) AS place
    FROM store_sales)
SELECT d_year AS sales_year, d_moy AS sales_month,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN place > 1 THEN 'superseded'
            WHEN d_date_sk IS NULL THEN 'no_date' WHEN i_item_sk IS NULL THEN 'no_item'
            ELSE 'booked' END AS fate,
       count(*) AS row_count, {sql.QUANTITY} AS total_quantity, {sql.REVENUE} AS total_revenue
FROM ranked LEFT JOIN calendar ON ss_sold_date_sk = d_date_sk LEFT JOIN items ON ss_item_sk = i_item_sk
GROUP BY ALL"""


def monthly_sales_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount from resent and corrected lines in a mart that simply adds each batch's totals."""
    retail = open_retail_source(spark, data_dir)
    batch_lines = latest_per_key(
        filter_valid_sales(retail.records(SALES)), [*LINE_KEY, BATCH_TS], [RECORD_ID]
    )
    is_latest = F.col(BATCH_TS) == F.max(BATCH_TS).over(Window.partitionBy(*LINE_KEY))
    lines = batch_lines.withColumn("is_true", is_latest).selectExpr(
        SALE_DATE_KEY,
        "ss_item_sk",
        "ss_quantity AS added_quantity",
        "ss_net_paid AS added_revenue",
        "if(is_true, ss_quantity, NULL) AS true_quantity",
        "if(is_true, ss_net_paid, NULL) AS true_revenue",
    )

    def build_sum_exprs(prefix: str) -> list[Column]:
        quantity = f"{prefix}_quantity"
        revenue = f"{prefix}_revenue"
        return [
            zero_if_null(F.sum(quantity)).alias(quantity),
            money_sum_or_zero(revenue).alias(revenue),
        ]

    sum_exprs = build_sum_exprs("added") + build_sum_exprs("true")
    per_item = (
        with_sales_month(lines, retail.current(CALENDAR))
        .groupBy(*MONTH_COLUMNS, "ss_item_sk")
        .agg(*sum_exprs)
    )
    return (
        retail.with_category(per_item)
        .groupBy(*MONTH_CATEGORY_COLUMNS)
        .agg(*sum_exprs)
        .selectExpr(
            "*",
            "added_quantity - true_quantity AS excess_quantity",
            f"CAST(added_revenue - true_revenue AS {TOTAL_TYPE}) AS excess_revenue",
        )
    )


OVERCOUNT_SQL = f"""
WITH {sql.STAR_CTES},
added AS (
    SELECT *, record_id IN (SELECT record_id FROM lines) AS is_true FROM store_sales WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY ss_item_sk, ss_ticket_number, batch_ts {sql.LATEST_FIRST}) = 1)
SELECT d_year AS sales_year, d_moy AS sales_month, i_category AS product_category,
       {sql.QUANTITY} AS added_quantity, {sql.REVENUE_OR_ZERO} AS added_revenue,
       coalesce(sum(ss_quantity) FILTER (is_true), 0)::BIGINT AS true_quantity,
       coalesce(sum(ss_net_paid) FILTER (is_true), 0)::DECIMAL(17,2) AS true_revenue,
       added_quantity - true_quantity AS excess_quantity,
       (added_revenue - true_revenue)::DECIMAL(17,2) AS excess_revenue
FROM added JOIN calendar ON ss_sold_date_sk = d_date_sk JOIN items ON ss_item_sk = i_item_sk
GROUP BY 1, 2, 3"""


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales totals that would change category on a full refresh of the incremental mart."""
    retail = open_retail_source(spark, data_dir)
    versions = retail.history(ITEMS, ["i_category"]).withColumnRenamed(
        "i_category", "booked_category"
    )
    item_window = Window.partitionBy(ITEMS.key)
    category_changed = ~F.col("booked_category").eqNullSafe(F.col("current_category"))
    # Few items ever change category, so this side of the join is small even if the item dimension is large.
    recategorized_items = (
        versions.withColumn(
            "current_category",
            F.max_by("booked_category", "valid_from").over(item_window),
        )
        .withColumn("ever_moved", F.bool_or(category_changed).over(item_window))
        .filter("ever_moved")
    )
    return (
        lookup_as_of(
            retail.monthly_lines(), recategorized_items, ITEM_JOIN_KEYS, F.col(BATCH_TS)
        )
        .filter(category_changed)
        .groupBy(*MONTH_COLUMNS, "booked_category", "current_category")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("ss_quantity").alias("moved_quantity"),
            money_sum("ss_net_paid").alias("moved_revenue"),
        )
    )


RESTATEMENT_SQL = f"""
WITH {sql.STAR_CTES}
SELECT sales_year, sales_month, i_category AS booked_category, product_category AS current_category,
       count(*) AS line_count, {sql.QUANTITY} AS moved_quantity, {sql.REVENUE} AS moved_revenue
FROM mart_lines l ASOF JOIN {sql.asof_dimension_sql(ITEMS)} i ON ss_item_sk = i_item_sk AND l.batch_ts >= i.since
GROUP BY ALL HAVING booked_category IS DISTINCT FROM current_category"""


def late_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, item and date keys whose dimension rows arrived after their sales or are still missing."""
    retail = open_retail_source(spark, data_dir)
    keys = ["place", "dim_key"]
    foreign_keys = F.posexplode(
        F.array(*[foreign_key for _, foreign_key in _FOREIGN_KEYS])
    ).alias(*keys)
    fact_references = (
        retail.lines()
        .select(BATCH_TS, "ss_net_paid", foreign_keys)
        .groupBy(*keys, BATCH_TS)
        .agg(F.count("*").alias("lines"), F.sum("ss_net_paid").alias("revenue"))
    )
    dimension_records = [
        retail.records(dimension)
        .select(F.lit(index), dimension.key, BATCH_TS)
        .toDF(*keys, "seen_ts")
        for index, (dimension, _) in enumerate(_FOREIGN_KEYS)
    ]
    first_arrivals = (
        union_all(dimension_records)
        .groupBy(keys)
        .agg(F.min("seen_ts").alias("arrived_ts"))
    )
    dimension_name = F.lit([dimension.name for dimension, _ in _FOREIGN_KEYS])[
        F.col("place")
    ]
    return (
        lookup(fact_references, first_arrivals, keys, "left")
        .filter(f"arrived_ts IS NULL OR arrived_ts > {BATCH_TS}")
        .groupBy(dimension_name.alias("dimension"), "dim_key", "arrived_ts")
        .agg(
            F.min(BATCH_TS).alias("first_needed_ts"),
            F.sum("lines").alias("waiting_lines"),
            money_sum("revenue").alias("waiting_revenue"),
        )
    )


LATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{dimension.name}' AS dimension, {foreign_key} AS dim_key, arrived_ts,
       min(batch_ts) AS first_needed_ts, count(*) AS waiting_lines, {sql.REVENUE} AS waiting_revenue
FROM {sql.sale_lines_sql()}
LEFT JOIN (SELECT {dimension.key}, min(batch_ts) AS arrived_ts FROM {dimension.name} GROUP BY ALL)
    ON {foreign_key} = {dimension.key}
WHERE coalesce(arrived_ts > batch_ts, true) GROUP BY ALL"""
    for dimension, foreign_key in _FOREIGN_KEYS
)


def monthly_sales_as_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the expected totals of the incremental mart from all sale lines."""
    return recompute_posted_totals(open_retail_source(spark, data_dir))


POSTED_MONTHLY_SALES_SQL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, i_category AS product_category,
       {sql.QUANTITY} AS total_quantity_sold, {sql.REVENUE} AS total_revenue
FROM {sql.sale_lines_sql()} l
ASOF JOIN {sql.asof_dimension_sql(CALENDAR)} d ON ss_sold_date_sk = d_date_sk AND l.batch_ts >= d.since
ASOF JOIN {sql.asof_dimension_sql(ITEMS)} i ON ss_item_sk = i_item_sk AND l.batch_ts >= i.since
GROUP BY ALL"""


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date keys with a missing, incomplete, inconsistent or duplicate calendar date, and any sales totals."""
    retail = open_retail_source(spark, data_dir)
    day = F.col("d_date")
    sales = (
        retail.lines()
        .groupBy(SALE_DATE_KEY)
        .agg(
            F.count("*").alias("line_count"), money_sum("ss_net_paid").alias("revenue")
        )
    )
    calendar = retail.current(CALENDAR).withColumn(
        "keys_of_day", F.count("*").over(Window.partitionBy(day))
    )
    issue_type = (
        F.when(F.col("keys_of_day").isNull(), "unknown_key")
        .when(day.isNull(), "no_date")
        .when(F.col("d_year").isNull() | F.col("d_moy").isNull(), "no_month")
        .when(
            (F.col("d_year") != F.year(day)) | (F.col("d_moy") != F.month(day)),
            "wrong_month",
        )
        .when(F.col("keys_of_day") > 1, "shared_date")
    )
    joined = sales.join(
        calendar.withColumnRenamed(CALENDAR.key, SALE_DATE_KEY), SALE_DATE_KEY, "full"
    )
    line_count = zero_if_null("line_count").alias("line_count")
    revenue = (
        F.when(line_count == 0, 0)
        .otherwise(F.col("revenue"))
        .cast(TOTAL_TYPE)
        .alias("revenue")
    )
    return joined.select(
        SALE_DATE_KEY, day, issue_type.alias("fault"), line_count, revenue
    ).dropna(subset="fault")


CALENDAR_FAULTS_SQL = f"""
WITH {sql.STAR_CTES}
SELECT coalesce(ss_sold_date_sk, d_date_sk) AS ss_sold_date_sk, d_date, fault, count(ss_item_sk) AS line_count,
       if(line_count = 0, 0, {sql.REVENUE})::DECIMAL(17,2) AS revenue
FROM (SELECT *, CASE WHEN d_date_sk IS NULL THEN 'unknown_key' WHEN d_date IS NULL THEN 'no_date'
                     WHEN d_year IS NULL OR d_moy IS NULL THEN 'no_month'
                     WHEN (d_year, d_moy) <> (year(d_date), month(d_date)) THEN 'wrong_month'
                     WHEN d_date IN (SELECT d_date FROM calendar GROUP BY 1 HAVING count(*) > 1) THEN 'shared_date'
                END AS fault
      FROM lines FULL JOIN calendar ON ss_sold_date_sk = d_date_sk)
WHERE fault IS NOT NULL GROUP BY 1, 2, 3"""
