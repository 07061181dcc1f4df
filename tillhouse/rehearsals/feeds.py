"""Dry runs that load the text-based sources: the back-office feed and point-of-sale receipts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.operators.changes import SIGN
from tillhouse.operators.quality import FAILED_COLUMNS
from tillhouse.plans.consolidation import (
    consolidate_sales,
    publish_sales_by_origin,
    reprocess_month,
)
from tillhouse.plans.feed import FEED_TYPES, load_feed, cast_feed
from tillhouse.plans.receipts import load_receipts, receipt_lines
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.staging import DECEMBER, build_fact
from tillhouse.schema import (
    CORE_LINE_COLUMNS,
    LINE_KEY,
    RECEIPTS,
    RECORD_ID,
    SALES_FEED,
)
from tillhouse.sources.deliveries import from_folder, read_with_schema
from tillhouse.sources.lakehouse import Lakehouse


def sales_feed_enforce_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the whole feed to its declared types and list the columns that fail to cast in each row."""
    typed_df = cast_feed(
        Lakehouse.scratch(spark), read_with_schema(spark, data_dir, SALES_FEED), strict
    )
    return typed_df.select(RECORD_ID, *CORE_LINE_COLUMNS, FAILED_COLUMNS, "accepted")


def _parsed_sql(name: str, data_type: str) -> str:
    trimmed = f"trim({name}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if "decimal" in data_type
        else "[0-9]+"
    )
    return f"if(regexp_full_match({trimmed}, '[+-]?{pattern}'), try_cast({trimmed} AS {data_type}), NULL) AS {name}"


_FAILURES_SQL = sql.listed(
    f"if(f.{n} IS NOT NULL AND t.{n} IS NULL, '{n}', NULL)" for n in FEED_TYPES
)


TYPED_FEED_SQL = f"""
SELECT t.*, nullif(concat_ws(',', {_FAILURES_SQL}), '') AS failed_columns, failed_columns IS NULL AS accepted
FROM (SELECT record_id, {sql.listed(_parsed_sql(*field) for field in FEED_TYPES.items())} FROM sales_feed) t
JOIN sales_feed f USING (record_id)"""


def sales_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, upsert the feed into it, and return each line with its merge action."""
    lake = Lakehouse.scratch(spark)
    base_version = build_fact(lake, data_dir).current.number
    load_feed(lake, read_with_schema(spark, data_dir, SALES_FEED))
    fact = sales_fact(lake)
    merge_action = (
        F.when(F.min(SIGN) < 0, "updated").otherwise("inserted").alias("merge_action")
    )
    lines = fact.read_whole(
        notes=fact.changes_since(base_version).groupBy(*LINE_KEY).agg(merge_action)
    )
    return lines.select(*CORE_LINE_COLUMNS, "merge_action").fillna(
        {"merge_action": "kept"}
    )


MERGED_FACT_SQL = f"""
WITH typed AS (SELECT t.*, batch_ts FROM ({TYPED_FEED_SQL}) t JOIN sales_feed USING (record_id)),
     feed AS {sql.sale_lines_sql("accepted", table="typed")},
     fact AS {sql.sale_lines_sql()}
SELECT {sql.listed(CORE_LINE_COLUMNS, "s.")}, if(t.record_id IS NULL, 'inserted', 'updated') AS merge_action
FROM feed s LEFT JOIN fact t ON {sql.line_join_condition("s", "t")}
UNION ALL
SELECT {sql.CORE_COLUMNS}, 'kept' FROM fact t ANTI JOIN feed s ON {sql.line_join_condition("s", "t")}"""


def receipt_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all receipt payloads and return the stored sale lines."""
    lake = Lakehouse.scratch(spark)
    load_receipts(lake, read_with_schema(spark, data_dir, RECEIPTS))
    return receipt_lines(lake).read().drop("sold_date", RECEIPTS.stamp)


def sales_sources_consolidation(
    spark: SparkSession, data_dir: str, month: date = DECEMBER
) -> DataFrame:
    """Merge store sales, feed and receipts into one fact, reprocess `month`, and return the sales-by-origin mart."""
    lake = Lakehouse.scratch(spark)
    consolidate_sales(lake, from_folder(spark, data_dir))
    reprocess_month(lake, month)
    return spark.table(publish_sales_by_origin(lake).name)
