"""Data quality reports on the batches delivered by source systems."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import QUARTER_AGO
from tillhouse.functions.measures import zero_if_null
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.changes import net_change
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import semi_join, lookup, union_all
from tillhouse.operators.quality import fails_any_rule
from tillhouse.operators.ranking import (
    daily_window,
    cumulative_histogram,
    exact_quantile,
)
from tillhouse.operators.watermark import before
from tillhouse.plans.receipts import observed_fields
from tillhouse.schema import (
    BATCH_TS,
    CALENDAR,
    DAILY_SOURCES,
    DELIVERY_ORDER,
    CORE_LINE_COLUMNS,
    LINE_KEY,
    RECEIPTS,
    RECORD_ID,
    SALE_DATE_KEY,
    SALES,
    SALES_RULES,
)
from tillhouse.session import estimate_task_count
from tillhouse.sources.retail import open_retail_source
from tillhouse.star import get_latest_sale_lines, filter_valid_sales, with_sale_date


def sales_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch merge metrics for the sales fact table in one pass, without replaying the merges."""
    records = open_retail_source(spark, data_dir).records(SALES)
    values = F.struct(*SALES.columns)
    deduplicated = latest_per_key(
        filter_valid_sales(records), [*LINE_KEY, BATCH_TS], [RECORD_ID]
    )
    previous = F.lag(values).over(Window.partitionBy(*LINE_KEY).orderBy(BATCH_TS))
    merge_counts = (
        deduplicated.select(BATCH_TS, (previous == values).alias("same"))
        .groupBy(BATCH_TS)
        .agg(
            F.count("*").alias("applied"),
            F.count_if(F.col("same").isNull()).alias("inserted"),
            F.count_if(~F.col("same")).alias("changed"),
            F.count_if("same").alias("unchanged"),
        )
    )
    input_counts = records.groupBy(BATCH_TS).agg(
        F.count("*").alias("rows_read"),
        F.count_if(fails_any_rule(SALES_RULES)).alias("rejected"),
    )
    return (
        input_counts.join(merge_counts, BATCH_TS, "left")
        .fillna(0)
        .selectExpr(
            BATCH_TS,
            "rows_read",
            "rejected",
            "rows_read - rejected - applied AS duplicates",
            "inserted",
            "changed",
            "unchanged",
        )
    )


MERGE_METRICS_SQL = f"""
WITH applied AS (
    SELECT batch_ts, row_number() OVER by_line = 1 AS is_first,
           {" AND ".join(f"{name} IS NOT DISTINCT FROM lag({name}) OVER by_line" for name in SALES.columns)} AS same
    FROM (SELECT * FROM store_sales WHERE {sql.IS_VALID}
          QUALIFY row_number() OVER (PARTITION BY ss_item_sk, ss_ticket_number, batch_ts {sql.LATEST_FIRST}) = 1)
    WINDOW by_line AS (PARTITION BY ss_item_sk, ss_ticket_number ORDER BY batch_ts))
SELECT batch_ts, rows_read, rejected, rows_read - rejected - count(is_first) AS duplicates,
       count(*) FILTER (is_first) AS inserted, count(*) FILTER (NOT is_first AND NOT same) AS changed,
       count(*) FILTER (NOT is_first AND same) AS unchanged
FROM (SELECT batch_ts, count(*) AS rows_read, count(*) FILTER (NOT {sql.IS_VALID}) AS rejected
      FROM store_sales GROUP BY batch_ts)
LEFT JOIN applied USING (batch_ts) GROUP BY batch_ts, rows_read, rejected"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and most-frequent-value counts for every column in one scan.

    Each row is unpivoted into one row per column, with one value column per data type to avoid
    casting to string. Partial aggregation before the shuffle limits skew from frequent values.
    """
    dtypes = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    value_columns = [f"slot_{index}" for index in range(len(dtypes))]
    stack_exprs = [
        expr
        for index, (name, col_type) in enumerate(df.dtypes)
        for expr in (
            F.lit(index),
            *(
                F.col(name) if dtype == col_type else F.lit(None).cast(dtype)
                for dtype in dtypes
            ),
        )
    ]
    unpivoted = df.select(
        F.stack(F.lit(len(df.columns)), *stack_exprs).alias("place", *value_columns)
    )
    is_null = F.expr(" AND ".join(f"{column} IS NULL" for column in value_columns))
    value_counts = unpivoted.groupBy("place", *value_columns).count()
    profile = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(~is_null, F.col("count"))).alias("top_value_rows"),
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "place", "column_name"
    )
    return column_names.join(profile, "place", "left").drop("place").fillna(0)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the four daily sources."""
    retail = open_retail_source(spark, data_dir)
    profiles = {
        source.name: profile_columns(retail.records(source)) for source in DAILY_SOURCES
    }
    return union_all(
        [
            profile.select(F.lit(name).alias("table_name"), "*")
            for name, profile in profiles.items()
        ]
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {source.name} GROUP BY {name}))
           AS top_value_rows
FROM {source.name}"""
    for source in DAILY_SOURCES
    for name in (*DELIVERY_ORDER, *source.columns)
)


def sales_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate sale line keys as harmless copies or resends, corrections, or conflicts."""
    records = (
        open_retail_source(spark, data_dir)
        .records(SALES)
        .filter(F.col("ss_item_sk").isNotNull())
    )
    duplicate_keys = records.groupBy(*LINE_KEY).count().filter("count > 1")
    variant = F.struct(*[name for name in SALES.columns if name not in LINE_KEY]).alias(
        "variant"
    )
    copy_counts = (
        semi_join(records, duplicate_keys, LINE_KEY)
        .groupBy(*LINE_KEY, RECORD_ID, BATCH_TS, variant)
        .count()
    )
    # Repartition to bound the rows per task, since the distinct aggregations hold another copy of each row.
    variant_keys = [*LINE_KEY, BATCH_TS, "variant"]
    repartitioned = copy_counts.repartition(
        estimate_task_count(spark, records.count()), *variant_keys
    )
    variants = repartitioned.groupBy(variant_keys).agg(
        F.sum("count").alias("rows"), F.count("*").alias("records")
    )
    duplicate_type = (
        F.when(F.count("*") > F.count_distinct(BATCH_TS), "conflict")
        .when(F.count_distinct("variant") > 1, "corrected")
        .when(F.sum("records") > 1, "resent")
        .otherwise("copied")
    )
    return variants.groupBy("ss_item_sk", "ss_ticket_number").agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("record_count"),
        F.count_distinct(BATCH_TS).alias("delivery_count"),
        F.count_distinct("variant").alias("variant_count"),
        duplicate_type.alias("kind"),
    )


DUPLICATE_KEYS_SQL = f"""
SELECT ss_item_sk, ss_ticket_number, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       count(DISTINCT batch_ts) AS delivery_count, count(DISTINCT variant) AS variant_count,
       CASE WHEN max(rivals) > 1 THEN 'conflict' WHEN variant_count > 1 THEN 'corrected'
            WHEN record_count > 1 THEN 'resent' ELSE 'copied' END AS kind
FROM (SELECT *, row({sql.SALES_COLUMNS})::VARCHAR AS variant,
             count(DISTINCT variant) OVER (PARTITION BY ss_item_sk, ss_ticket_number, batch_ts) AS rivals
      FROM store_sales WHERE ss_item_sk IS NOT NULL)
GROUP BY ss_item_sk, ss_ticket_number HAVING count(*) > 1"""


def delivery_volume_anomalies(
    spark: SparkSession, data_dir: str, days: int = 7, factor: int = 2
) -> DataFrame:
    """Classify each day's delivered sales row count against the median of the preceding `days` days."""
    records = open_retail_source(spark, data_dir).records(SALES)
    day = F.col("delivery_date")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    delivery_counts = records.groupBy(
        F.col(BATCH_TS).cast("date").alias("delivered_on")
    ).count()
    range_end = F.coalesce(
        F.lead("delivered_on").over(daily_window("delivered_on")) - 1, "delivered_on"
    )
    date_spine = delivery_counts.withColumn("until", range_end).withColumn(
        "delivery_date", F.explode(F.sequence("delivered_on", "until"))
    )
    daily_counts = date_spine.select(
        day,
        zero_if_null(F.when(day == F.col("delivered_on"), F.col("count"))).alias(
            "row_count"
        ),
    )

    trailing_counts = F.array_sort(
        F.collect_list(row_count).over(daily_window(day).rowsBetween(-days, -1))
    )
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unrated")
        .when(row_count > baseline * factor, "high")
        .when(row_count * factor < baseline, "low")
        .otherwise("normal")
    )
    median = F.when(F.size(trailing_counts) == days, trailing_counts[(days - 1) // 2])
    return daily_counts.withColumn("usual_rows", median).withColumn("status", status)


DELIVERY_VOLUMES_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(batch_ts)::DATE, max(batch_ts)::DATE, INTERVAL 1 DAY))::DATE AS delivery_date
    FROM store_sales),
counted AS (
    SELECT delivery_date, count(batch_ts) AS row_count
    FROM days LEFT JOIN store_sales ON batch_ts::DATE = delivery_date GROUP BY delivery_date)
SELECT *, if(count(*) OVER week = 7, median(row_count) OVER week, NULL)::BIGINT AS usual_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unrated'
            WHEN row_count > 2 * usual_rows THEN 'high' WHEN row_count < usual_rows / 2 THEN 'low'
            ELSE 'normal' END AS status
FROM counted WINDOW week AS (ORDER BY delivery_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def sales_arrival_lag(
    spark: SparkSession, data_dir: str, grace_days: int = 1
) -> DataFrame:
    """Summarize per store the days from a sale to its line's first valid batch, excluding the initial load."""
    retail = open_retail_source(spark, data_dir)
    records, lag = retail.records(SALES), F.col("lag")
    lines = (
        filter_valid_sales(records)
        .groupBy(*LINE_KEY)
        .agg(
            F.min(BATCH_TS).alias("arrival"),
            F.max(F.struct(*DELIVERY_ORDER, SALE_DATE_KEY, "ss_store_sk")).alias(
                "latest"
            ),
        )
    )
    initial_load_ts = records.agg(F.min(BATCH_TS)).scalar()
    incremental_lines = lines.filter(F.col("arrival") > initial_load_ts).select(
        "arrival", "latest.*"
    )
    lags = with_sale_date(incremental_lines, retail.current(CALENDAR)).withColumn(
        "lag", F.datediff(F.col("arrival").cast("date"), "sale_date")
    )
    return (
        cumulative_histogram(lags, ["ss_store_sk"], "lag")
        .groupBy("ss_store_sk")
        .agg(
            F.sum("rows").alias("line_count"),
            zero_if_null(F.sum(F.when(lag > grace_days, F.col("rows")))).alias(
                "late_lines"
            ),
            exact_quantile("lag", Fraction(1, 2)).alias("median_lag"),
            exact_quantile("lag", Fraction(99, 100)).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


ARRIVAL_LAG_SQL = f"""
WITH {sql.STAR_CTES},
arrivals AS (
    SELECT ss_item_sk, ss_ticket_number, min(batch_ts) AS arrival
    FROM store_sales WHERE {sql.IS_VALID} GROUP BY ALL),
lags AS (
    SELECT ss_store_sk, (arrival::DATE - sale_date)::INT AS days
    FROM dated_lines l JOIN arrivals a ON {sql.line_join_condition("l", "a")}
    WHERE arrival > (SELECT min(batch_ts) FROM store_sales))
SELECT ss_store_sk, count(*) AS line_count, count(*) FILTER (days > 1) AS late_lines,
       list(days ORDER BY days)[ceil(0.5 * count(*))::BIGINT] AS median_lag,
       list(days ORDER BY days)[ceil(0.99 * count(*))::BIGINT] AS p99_lag, max(days) AS max_lag
FROM lags GROUP BY ss_store_sk"""


def sales_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Return valid lines priced more than `factor` times above or below their item's exact median."""
    price = F.col("ss_sales_price")
    median = F.col("median_price")
    lines = (
        open_retail_source(spark, data_dir)
        .lines()
        .select("ss_item_sk", "ss_ticket_number", price)
    )
    price_stats = (
        cumulative_histogram(lines, ["ss_item_sk"], "ss_sales_price")
        .groupBy("ss_item_sk")
        .agg(
            exact_quantile("ss_sales_price", Fraction(1, 2)).alias("median_price"),
            F.min(price).alias("cheapest"),
            F.max(price).alias("dearest"),
        )
    )
    has_outlier = (F.col("dearest") > median * factor) | (
        F.col("cheapest") * factor < median
    )
    outlier_items = price_stats.filter((median > 0) & has_outlier).select(
        "ss_item_sk", median
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(lines, outlier_items, "ss_item_sk")
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


PRICE_OUTLIERS_SQL = f"""
WITH {sql.STAR_CTES},
medians AS (
    SELECT ss_item_sk, list(ss_sales_price ORDER BY ss_sales_price)[(count(*) + 1) // 2] AS median_price
    FROM lines GROUP BY ss_item_sk)
SELECT ss_item_sk, ss_ticket_number, ss_sales_price, median_price,
       if(ss_sales_price > median_price, 'high', 'low') AS direction
FROM lines JOIN medians USING (ss_item_sk)
WHERE median_price > 0 AND ss_sales_price NOT BETWEEN median_price * 0.1 AND median_price * 10"""


def sales_net_change(
    spark: SparkSession, data_dir: str, since: date = QUARTER_AGO
) -> DataFrame:
    """Return signed change rows between the sales fact table before `since` and its current state.

    Consumers can maintain exact running totals by adding sign * amount. Only keys with a record
    at or after the cutoff can have changed, so only their earlier records are ranked.
    """
    records = filter_valid_sales(
        open_retail_source(spark, data_dir).records(SALES)
    ).select(*DELIVERY_ORDER, *CORE_LINE_COLUMNS)
    recent = records.filter(F.col(BATCH_TS) >= timestamp_literal(since))
    earlier = semi_join(
        before(records, since), recent.select(*LINE_KEY).distinct(), LINE_KEY
    )
    old_lines, new_lines = (
        get_latest_sale_lines(df).select(*CORE_LINE_COLUMNS) for df in (earlier, recent)
    )
    return net_change(old_lines, new_lines, LINE_KEY)


NET_CHANGE_SQL = f"""
WITH earlier AS (SELECT {sql.CORE_COLUMNS} FROM {sql.sale_lines_sql("batch_ts < '2024-10-01'")}),
     later AS (SELECT {sql.CORE_COLUMNS} FROM {sql.sale_lines_sql()})
SELECT *, -1 AS sign FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 1 FROM (FROM later EXCEPT FROM earlier)"""


def receipt_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift early by reporting receipt fields and types that the schema does not declare."""
    return observed_fields(open_retail_source(spark, data_dir).records(RECEIPTS))
