"""Reports on the SCD Type 2 history of the customer and item dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import QUARTER_AGO
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.history import (
    VALIDITY_COLUMNS,
    lookup_as_of,
    snapshot_history,
    with_previous,
)
from tillhouse.schema import BATCH_TS, CUSTOMERS, DELIVERY_ORDER, ITEMS
from tillhouse.sources.retail import open_retail_source
from tillhouse.star import CUSTOMER_JOIN_KEYS, ITEM_JOIN_KEYS


def customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active version with its effective and first-seen timestamps and version count."""
    history = open_retail_source(spark, data_dir).history(
        CUSTOMERS, CUSTOMERS.attributes
    )
    cumulative_window = Window.partitionBy(CUSTOMERS.key).orderBy("valid_from")
    versions = history.withColumns(
        {
            "first_seen_ts": F.min("valid_from").over(cumulative_window),
            "version_count": F.count("*").over(cumulative_window),
        }
    )
    return versions.filter("is_active").select(
        *CUSTOMERS.columns, "valid_from", "first_seen_ts", "version_count"
    )


CURRENT_CUSTOMERS_SQL = f"""
SELECT {sql.listed(CUSTOMERS.columns)}, valid_from,
       min(valid_from) OVER (PARTITION BY c_customer_sk) AS first_seen_ts,
       count(*) OVER (PARTITION BY c_customer_sk) AS version_count
FROM {sql.scd2_history_sql(CUSTOMERS)} QUALIFY is_active"""


def scd2_staged_changes(
    spark: SparkSession, data_dir: str, since: date = QUARTER_AGO
) -> DataFrame:
    """Return the customer SCD2 closes and inserts for a single catch-up run starting at `since`.

    `merge_key` holds the customer key for a 'close' and null for an 'insert', so one MERGE
    statement can apply both. Unchanged customers produce no rows.
    """
    key = CUSTOMERS.key
    values = F.struct(*CUSTOMERS.columns)
    records = (
        open_retail_source(spark, data_dir)
        .records(CUSTOMERS)
        .filter(F.col(key).isNotNull())
    )
    flagged_records = records.withColumn(
        "is_new", F.col(BATCH_TS) >= timestamp_literal(since)
    )
    with_active_version = latest_per_key(
        flagged_records, [key, "is_new"], DELIVERY_ORDER
    ).withColumn(
        "active", F.lag(values).over(Window.partitionBy(key).orderBy("is_new"))
    )
    changed = with_active_version.filter(
        F.col("is_new") & ~F.col("active").eqNullSafe(values)
    )
    actions = F.create_map(F.lit("close"), F.col("active"), F.lit("insert"), values)
    staged = changed.select(
        BATCH_TS, F.explode(actions).alias("merge_action", "row")
    ).filter("row IS NOT NULL")
    merge_key = F.when(F.col("merge_action") == "close", F.col("row")[key]).alias(
        "merge_key"
    )
    return staged.select(
        "merge_action", merge_key, "row.*", F.col(BATCH_TS).alias("effective_ts")
    )


STAGED_CHANGES_SQL = f"""
WITH active AS (SELECT {sql.listed(CUSTOMERS.columns)} FROM {sql.latest_records_sql(CUSTOMERS, "batch_ts < '2024-10-01'")}),
     arrived AS {sql.latest_records_sql(CUSTOMERS, "batch_ts >= '2024-10-01'")},
     inserts AS (
        SELECT n.*, batch_ts AS effective_ts
        FROM (SELECT {sql.listed(CUSTOMERS.columns)} FROM arrived EXCEPT FROM active) n
        JOIN arrived USING (c_customer_sk))
SELECT 'insert' AS merge_action, NULL::BIGINT AS merge_key, * FROM inserts
UNION ALL
SELECT 'close', c_customer_sk, active.*, effective_ts FROM active JOIN inserts USING (c_customer_sk)"""


def item_snapshot_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build item SCD2 history from full snapshots. An item missing from a snapshot is closed until it reappears."""
    history = snapshot_history(
        open_retail_source(spark, data_dir).records(ITEMS), ITEMS.key, ITEMS.attributes
    )
    return history.select(*ITEMS.columns, *VALIDITY_COLUMNS, "end_reason")


ITEM_SNAPSHOT_HISTORY_SQL = f"""
WITH snapshots AS (SELECT batch_ts, row_number() OVER (ORDER BY batch_ts) AS n FROM store_item GROUP BY batch_ts),
     seen AS (SELECT * FROM {sql.latest_per_batch_sql(ITEMS)} JOIN snapshots USING (batch_ts)),
     runs AS (
        SELECT {sql.listed(ITEMS.columns)}, run, min(batch_ts) AS valid_from, max(n) AS last_n
        FROM (SELECT *, n - row_number() OVER (PARTITION BY {sql.listed(ITEMS.columns)} ORDER BY n) AS run
              FROM seen)
        GROUP BY ALL)
SELECT {sql.listed(ITEMS.columns, "r.")}, valid_from, s.batch_ts AS valid_to, s.n IS NULL AS is_active,
       CASE WHEN later.n IS NOT NULL THEN 'changed' WHEN s.n IS NOT NULL THEN 'removed' END AS end_reason
FROM runs r LEFT JOIN snapshots s ON s.n = last_n + 1
LEFT JOIN seen later ON later.n = last_n + 1 AND later.i_item_sk = r.i_item_sk"""


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of customer attribute changes, each with its timestamp and old and new values."""
    records = with_previous(
        open_retail_source(spark, data_dir).records(CUSTOMERS),
        CUSTOMERS.key,
        CUSTOMERS.attributes,
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in CUSTOMERS.attributes
    ]
    return (
        records.filter(F.col("previous") != F.struct(*CUSTOMERS.attributes))
        .select(
            CUSTOMERS.key,
            F.col(BATCH_TS).alias("changed_ts"),
            F.inline(F.array(*comparisons)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


ATTRIBUTE_CHANGES_SQL = "\nUNION ALL\n".join(
    f"""(SELECT c_customer_sk, batch_ts AS changed_ts, '{name}' AS attribute,
        lag({name}::VARCHAR) OVER by_key AS old_value, {name}::VARCHAR AS new_value
FROM {sql.latest_per_batch_sql(CUSTOMERS)} WINDOW by_key AS (PARTITION BY c_customer_sk ORDER BY batch_ts)
QUALIFY row_number() OVER by_key > 1 AND old_value IS DISTINCT FROM new_value)"""
    for name in CUSTOMERS.attributes
)


def sales_point_in_time(
    spark: SparkSession,
    data_dir: str,
    item_columns: Sequence[str] = ("i_category", "i_current_price"),
    customer_columns: Sequence[str] = ("c_preferred_cust_flag", "c_current_addr_sk"),
) -> DataFrame:
    """Join each dated sale line to its item and customer attributes as of the start of the sale date."""
    retail = open_retail_source(spark, data_dir)
    lines = retail.dated_lines().select(
        "ss_item_sk", "ss_ticket_number", "ss_customer_sk", "sale_date", "ss_net_paid"
    )
    as_of_ts = F.col("sale_date").cast("timestamp_ntz")
    lines = lookup_as_of(
        lines, retail.history(ITEMS, item_columns), ITEM_JOIN_KEYS, as_of_ts, "left"
    )
    return lookup_as_of(
        lines,
        retail.history(CUSTOMERS, customer_columns),
        CUSTOMER_JOIN_KEYS,
        as_of_ts,
        "left",
    )


POINT_IN_TIME_SQL = f"""
WITH {sql.STAR_CTES}
SELECT ss_item_sk, ss_ticket_number, ss_customer_sk, sale_date, ss_net_paid,
       i_category, i_current_price, c_preferred_cust_flag, c_current_addr_sk
FROM dated_lines
ASOF LEFT JOIN {sql.asof_dimension_sql(ITEMS)} i ON ss_item_sk = i_item_sk AND sale_date::TIMESTAMP >= i.since
ASOF LEFT JOIN {sql.asof_dimension_sql(CUSTOMERS)} c
    ON ss_customer_sk = c_customer_sk AND sale_date::TIMESTAMP >= c.since"""
