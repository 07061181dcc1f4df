"""Consolidate store deliveries, the back-office feed and POS receipts into one fact table and monthly mart."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import semi_join, lookup, union_all
from tillhouse.operators.quality import FAILED_COLUMNS, try_cast_columns
from tillhouse.plans.bronze import ingest_sources
from tillhouse.plans.daily import load_silver
from tillhouse.plans.feed import (
    FEED_TYPES,
    feed_lines,
    feed_rejects,
    invalid_feed_rows,
    load_feed,
)
from tillhouse.plans.receipts import load_receipts, receipt_lines, receipt_quarantine
from tillhouse.plans.repairs import backfill_dates, date_keys_for_month
from tillhouse.plans.sales import refresh_quarantine, sales_fact, with_silver_timestamp
from tillhouse.schema import (
    BATCH_TS,
    CALENDAR,
    FROM_RECEIPT,
    ITEMS,
    CORE_LINE_COLUMNS,
    LINE_KEY,
    ORIGIN,
    RECEIPTS,
    RECORD_ID,
    SALE_DATE_KEY,
    SALES,
    SALES_FEED,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.sources.ledger import with_ingestion_timestamp
from tillhouse.sources.retail import StoredRetail
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.versions import make_watermark_progress
from tillhouse.star import (
    MONTH_COLUMNS,
    MONTH_CATEGORY_COLUMNS,
    filter_valid_sales,
    with_sales_month,
)

# Key in the fact table's progress for the last merged version of the receipt lines table.
_RECEIPT_VERSION_KEY = "receipt_lines_version"


def consolidate_sales(lake: Lakehouse, deliveries: Deliveries) -> None:
    """Incrementally load all three sales sources into the fact table and publish the rejected records."""
    sources = (SALES, ITEMS, CALENDAR)
    ingest_sources(lake.set_up(), deliveries, sources=sources)
    load_tasks = [partial(load_silver, lake, source) for source in sources]
    run_concurrently(
        lake.spark, [*load_tasks, partial(load_receipts, lake, deliveries(RECEIPTS))]
    )
    load_feed(lake, deliveries(SALES_FEED))
    run_concurrently(
        lake.spark, [partial(merge_receipts, lake), partial(publish_rejects, lake)]
    )


def merge_receipts(lake: Lakehouse, run_ts: datetime | None = None) -> bool:
    """Merge receipt line changes into the fact table. Returns whether anything was written.

    Other origins take precedence for the same key, and an amended receipt replaces its earlier lines.
    A line whose date is not yet in the calendar is left for a later `reprocess_month`.
    """
    fact = sales_fact(lake)
    receipts = receipt_lines(lake)
    changes = receipts.changes_since(fact.progress.get(_RECEIPT_VERSION_KEY, 0))
    if changes is None:
        return False
    if _RECEIPT_VERSION_KEY in fact.progress:
        changed_keys = changes.select(*LINE_KEY).dropna().distinct()
        current_lines = semi_join(
            receipts.read(partitions=receipts.partitions_of(changes)),
            changed_keys,
            LINE_KEY,
        )
        lines = lookup(
            changed_keys, _as_sale_lines(lake, current_lines), LINE_KEY, "left"
        )
    else:
        lines = _as_sale_lines(lake, receipts.read().dropna(subset=LINE_KEY))
    progress = {
        _RECEIPT_VERSION_KEY: receipts.current.number
    } | make_watermark_progress(receipts.watermark, f"{FROM_RECEIPT}_watermark")
    fact.merge(
        with_silver_timestamp(lines, run_ts),
        lambda existing, _: existing[ORIGIN] == FROM_RECEIPT,
        progress,
    )
    return True


def reprocess_month(lake: Lakehouse, month: date) -> DataFrame:
    """Backfill one month of the fact table from the ledgers of all its sources. Returns the affected keys."""
    fact = sales_fact(lake)
    feed_ledger = lake.ledger(SALES_FEED)
    feed = None
    receipts = None
    if feed_ledger.exists:
        feed = materialize(
            feed_lines(materialize(try_cast_columns(feed_ledger.records(), FEED_TYPES)))
        )
    if _RECEIPT_VERSION_KEY in fact.progress:
        receipts = materialize(
            _as_sale_lines(
                lake, receipt_lines(lake).read(fact.progress[_RECEIPT_VERSION_KEY])
            )
        )
    date_keys = date_keys_for_month(StoredRetail.of(lake).current(CALENDAR), month)
    return backfill_dates(fact, lake.ledger(SALES).records(), date_keys, feed, receipts)


def publish_rejects(lake: Lakehouse) -> Table:
    """Publish the source, id and reason of every rejected record. Full rows stay in each source's quarantine."""

    def select_rejects(df: DataFrame, source: str, reason: Column | str) -> DataFrame:
        return df.select(F.lit(source), RECORD_ID, reason).toDF(
            "source", RECORD_ID, "reason"
        )

    rejects = [
        select_rejects(
            refresh_quarantine(lake, lake.ledger(SALES).records()).read(),
            SALES.name,
            "reasons",
        ),
        select_rejects(
            feed_rejects(lake).read(),
            SALES_FEED.name,
            F.concat(F.lit("misfit:"), FAILED_COLUMNS),
        ),
        select_rejects(invalid_feed_rows(lake).read(), SALES_FEED.name, "reasons"),
        select_rejects(
            receipt_quarantine(lake).records(), RECEIPTS.name, "reject_reason"
        ),
    ]
    table = lake.table(SILVER, "rejected_sales", ["source"])
    table.overwrite(union_all(rejects))
    return table


def publish_sales_by_origin(lake: Lakehouse) -> Table:
    """Overwrite the mart of line count, quantity and revenue by month, current category and origin."""
    retail = StoredRetail.of(lake)
    count_cols = ("line_count", "total_quantity_sold")
    agg_exprs = [
        *[F.sum(name).alias(name) for name in count_cols],
        money_sum("total_revenue").alias("total_revenue"),
    ]
    lines = with_sales_month(
        sales_fact(lake).read_whole(), retail.current(CALENDAR)
    ).selectExpr(
        "*",
        "1 AS line_count",
        "ss_quantity AS total_quantity_sold",
        "ss_net_paid AS total_revenue",
    )
    item_totals = lines.groupBy(*MONTH_COLUMNS, "ss_item_sk", ORIGIN).agg(*agg_exprs)
    mart = lake.table(GOLD, "monthly_sales_by_origin", MONTH_COLUMNS)
    mart.overwrite(
        retail.with_category(item_totals)
        .groupBy(*MONTH_CATEGORY_COLUMNS, ORIGIN)
        .agg(*agg_exprs)
    )
    return mart


def _as_sale_lines(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Map valid receipt lines to the fact schema, using each date's lowest key and the last line per `LINE_KEY`."""
    calendar = StoredRetail.of(lake).current(CALENDAR)
    date_keys = calendar.groupBy(F.col("d_date").alias("sold_date")).agg(
        F.min(CALENDAR.key).alias(SALE_DATE_KEY)
    )
    deduplicated = latest_per_key(
        filter_valid_sales(lookup(lines, date_keys, "sold_date")), LINE_KEY, ["line_no"]
    )
    projected = deduplicated.select(
        RECORD_ID,
        F.col(RECEIPTS.stamp).alias(BATCH_TS),
        *CORE_LINE_COLUMNS,
        "ss_store_sk",
    )
    return with_ingestion_timestamp(projected).withColumn(ORIGIN, F.lit(FROM_RECEIPT))
