"""The back-office feed: corrections and new sale lines that arrive as untyped text."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.quality import (
    FAILED_COLUMNS,
    fails_any_rule,
    failed_rule_names,
    try_cast_columns,
)
from tillhouse.operators.watermark import after_watermark
from tillhouse.plans.sales import sales_fact, takes_precedence, with_silver_timestamp
from tillhouse.schema import (
    BRONZE_TS,
    DELIVERY_ORDER,
    FROM_FEED,
    CORE_LINE_COLUMNS,
    ORIGIN,
    RECORD_ID,
    SALES,
    SALES_FEED,
    SALES_RULES,
)
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.ledger import with_ingestion_timestamp
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.star import get_latest_sale_lines

FEED_TYPES = {name: SALES.types[name] for name in CORE_LINE_COLUMNS}


class FeedRejectedError(ValueError):
    """Raised in strict mode when a feed value cannot be cast to its declared type."""


def feed_rejects(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "sales_feed_rejects")


def invalid_feed_rows(lake: Lakehouse) -> Table:
    """Return the quarantine table of rows that cast successfully but fail a sales rule, with their `reasons`."""
    return lake.table(SILVER, "sales_feed_quarantine")


def cast_feed(lake: Lakehouse, feed: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the feed to the fact table's types, adding `failed_columns` and `accepted`.

    Rows that fail a cast are also upserted into the rejects table with their original text. With
    `strict` they fail the load instead, before any table is written.
    """
    typed = materialize(
        try_cast_columns(feed.withColumn("_original", F.struct("*")), FEED_TYPES)
    )
    rejected = typed.filter(F.col(FAILED_COLUMNS).isNotNull()).select(
        "_original.*", FAILED_COLUMNS
    )
    if not strict:
        feed_rejects(lake).upsert(rejected, [RECORD_ID])
    elif example := rejected.select(RECORD_ID, FAILED_COLUMNS).first():
        raise FeedRejectedError(
            f"record {example[RECORD_ID]} does not fit in {example[FAILED_COLUMNS]}"
        )
    return typed.drop("_original").withColumn(
        "accepted", F.col(FAILED_COLUMNS).isNull()
    )


def feed_lines(typed: DataFrame) -> DataFrame:
    """Return the latest valid line for each key, excluding rows that failed a cast."""
    lines = get_latest_sale_lines(typed.filter(F.col(FAILED_COLUMNS).isNull())).select(
        *DELIVERY_ORDER, *CORE_LINE_COLUMNS
    )
    return with_ingestion_timestamp(lines).withColumn(ORIGIN, F.lit(FROM_FEED))


def load_feed(
    lake: Lakehouse,
    feed: DataFrame,
    strict: bool = False,
    run_ts: datetime | None = None,
) -> bool:
    """Append new feed records to the ledger and merge them into the fact table. Returns whether any were new.

    Feed lines take precedence: they overwrite even newer store lines, and only the feed can overwrite
    them. Columns that are absent from the feed, such as the store, keep their existing values.
    """
    fact = sales_fact(lake)
    ledger = lake.ledger(SALES_FEED)
    if not fact.exists:
        raise LookupError(f"{fact.name} is not there; run the daily job first")
    if strict:
        cast_feed(lake, after_watermark(feed, ledger.watermark), strict)
    ledger.ingest(feed)
    increment = ledger.extract(fact.progress, prefix=f"{FROM_FEED}_")
    if fact.has_made(increment.progress):
        return False
    typed = cast_feed(lake, increment.rows.drop(BRONZE_TS))
    invalid = typed.filter(F.col("accepted") & fails_any_rule(SALES_RULES)).drop(
        "accepted", FAILED_COLUMNS
    )
    invalid_feed_rows(lake).upsert(
        invalid.withColumn("reasons", failed_rule_names(SALES_RULES)), [RECORD_ID]
    )
    fact.merge(
        with_silver_timestamp(feed_lines(typed), run_ts),
        takes_precedence,
        increment.progress,
    )
    return True
