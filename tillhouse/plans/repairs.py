"""Repairs that run outside the daily job: backfills, restores and late-arriving deliveries."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.changes import SIGN, update_if_changed, with_sign
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import split_by_bitmap_filter, union_all
from tillhouse.operators.watermark import up_to_watermark
from tillhouse.plans.daily import load_silver, update_marts
from tillhouse.plans.erasure import mask_erased_customers
from tillhouse.plans.sales import cast_sales, with_silver_timestamp
from tillhouse.schema import (
    BATCH_TS,
    DAILY_SOURCES,
    DELIVERY_ORDER,
    LINE_KEY,
    SALE_DATE_KEY,
    Source,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import quoted
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.fact import SalesFact
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.table import Table
from tillhouse.star import filter_valid_sales

# Sort order within a key during a backfill: the stored-key marker first, then lines by source precedence.
_STORED, _FEED, _STORE, _RECEIPT = range(4)


def date_keys_for_month(calendar: DataFrame, month: date) -> list[int]:
    """Collect a month's date keys, so Spark can use them as literals to prune partitions and row groups."""
    days = calendar.filter(
        (F.col("d_year") == month.year) & (F.col("d_moy") == month.month)
    )
    return [row.d_date_sk for row in days.select("d_date_sk").collect()]


def backfill_dates(
    fact: SalesFact,
    ledger_rows: DataFrame,
    date_keys: Sequence[int],
    feed: DataFrame | None = None,
    receipts: DataFrame | None = None,
) -> DataFrame:
    """Reprocess the lines that are stored in, or belong in, the given date partitions and return their keys.

    `feed` takes precedence over the store ledger, and `receipts` is used only for keys missing from both.
    Lines with a corrected date move into or out of these partitions. Only partitions that hold, lose or
    receive an affected line are rewritten, even if others have pending changes. The watermark is unchanged.
    """
    in_scope = F.col(SALE_DATE_KEY).isin(list(date_keys))
    records = filter_valid_sales(cast_sales(ledger_rows))
    stored_keys = fact.read().filter(in_scope).select(*LINE_KEY, SALE_DATE_KEY)
    affected_df = materialize(
        _affected_lines(stored_keys, records, feed, receipts, in_scope)
    )

    fact.merge(
        with_silver_timestamp(affected_df), update_if_changed(affected_df.columns)
    )
    changed_partitions = fact.partitions_of(fact.changes_since(fact.current.number - 1))
    fact.settle(changed_partitions | {(str(key),) for key in date_keys})
    return affected_df.select(*LINE_KEY)


def fact_versions(fact: Table) -> DataFrame:
    """Return the line count, totals and watermark of every fact version, reading each from storage."""

    def summarize_version(version: int) -> DataFrame:
        totals_df = fact.read(version).agg(
            F.count("*").alias("line_count"),
            F.sum("ss_quantity").alias("total_quantity"),
            money_sum("ss_net_paid").alias("total_revenue"),
        )
        return totals_df.select(
            F.lit(version).alias("version"),
            "*",
            timestamp_literal(fact.version(version).watermark).alias("watermark"),
            F.lit(version == fact.current.number).alias("is_current"),
        )

    return union_all(
        [summarize_version(version) for version in range(1, fact.current.number + 1)]
    )


def find_missed_rows(
    records: DataFrame, ledger_rows: DataFrame, watermark: datetime
) -> DataFrame:
    """Return the rows at or before the watermark that are missing from the ledger, preserving duplicates.

    Row counts per delivery are compared first, using only the batch timestamp. Full rows are compared
    only for deliveries with fewer rows in the ledger than in the source.
    """
    source_df = up_to_watermark(records, watermark)
    loaded_df = ledger_rows.select(records.columns)
    signed_df = union_all(
        [
            with_sign(source_df.select(BATCH_TS), 1),
            with_sign(loaded_df.select(BATCH_TS), -1),
        ]
    )
    incomplete_deliveries = (
        signed_df.groupBy(BATCH_TS)
        .agg(F.sum(SIGN).alias("lacking"))
        .filter("lacking > 0")
        .collect()
    )
    is_incomplete = F.col(BATCH_TS).isin(
        [timestamp_literal(delivery[BATCH_TS]) for delivery in incomplete_deliveries]
    )
    return source_df.filter(is_incomplete).exceptAll(loaded_df.filter(is_incomplete))


def splice_late_deliveries(
    lake: Lakehouse, source: Source, records: DataFrame
) -> dict[str, int]:
    """Load full or partial deliveries that arrived after the watermark passed their batch timestamp.

    Silver consumes the ledger's appends, so an interrupted repair is completed by the next repair or
    by the daily job. Returns the number of rows recovered from each delivery.
    """
    ledger = lake.ledger(source)
    records = mask_erased_customers(lake, source, records)
    with materialized(
        find_missed_rows(records, ledger.records(), ledger.watermark)
    ) as late_df:
        recovered_counts = {
            ts.isoformat(): count
            for ts, count in sorted(late_df.groupBy(BATCH_TS).count().collect())
        }
        ledger.add(late_df)
    load_silver(lake, source)
    return recovered_counts


def recover_late_rows(
    lake: Lakehouse, deliveries: Deliveries, as_of: date
) -> dict[str, dict[str, int]]:
    """Load late rows from all daily sources and update both marts. Returns row counts by source and delivery."""
    repair_tasks = [
        partial(splice_late_deliveries, lake, source, deliveries(source))
        for source in DAILY_SOURCES
    ]
    recovered_counts = run_concurrently(lake.spark, repair_tasks)
    update_marts(lake, as_of)
    return {
        source.name: counts
        for source, counts in zip(DAILY_SOURCES, recovered_counts, strict=True)
    }


def _affected_lines(
    stored_keys: DataFrame,
    records: DataFrame,
    feed: DataFrame | None,
    receipts: DataFrame | None,
    in_scope: Column,
) -> DataFrame:
    """Return the highest-precedence line per key, if it is in scope or its key is in `stored_keys`.

    Tickets with no rows in scope are prefiltered out, and the rest are ranked in a single shuffle. Only the
    top three rows per key are needed: the stored-key marker, the highest-precedence line, and the next
    line, which supplies the columns that the feed lacks.
    """
    inputs = {_STORED: stored_keys, _FEED: feed, _STORE: records, _RECEIPT: receipts}
    combined_df = union_all(
        [
            df.withColumn("_part", F.lit(tag))
            for tag, df in inputs.items()
            if df is not None
        ]
    )
    candidates_df, _ = split_by_bitmap_filter(
        combined_df, combined_df.filter(in_scope), ["ss_ticket_number"]
    )
    ranked_df = top_per_key(
        candidates_df, LINE_KEY, ["_part", *map(F.desc, DELIVERY_ORDER)], 3, "_place"
    )

    tag = F.col("_part")
    window = Window.partitionBy(*LINE_KEY).orderBy("_place")
    missing_from_feed = (
        [] if feed is None else combined_df.drop("_part", *feed.columns).columns
    )
    columns = {name: F.col(quoted(name)) for name in missing_from_feed}
    fill_exprs = {
        name: F.when(tag == _FEED, F.lead(col).over(window)).otherwise(col)
        for name, col in columns.items()
    }
    flagged_df = ranked_df.withColumns(
        fill_exprs | {"_is_stored": F.lag(tag).over(window) == _STORED}
    )
    is_new = (F.col("_place") == 1) & (tag != _STORED) & in_scope
    return flagged_df.filter(F.col("_is_stored") | is_new).drop(
        "_part", "_place", "_is_stored"
    )
