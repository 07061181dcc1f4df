"""Streaming jobs for the item catalogue: SCD Type 2 history, and matching sales to items that may arrive late."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.changes import as_signed_rows, update_if_newer, with_sign
from tillhouse.operators.history import deduplicate_per_delivery
from tillhouse.operators.joins import semi_join, anti_join, lookup, union_all
from tillhouse.operators.watermark import up_to_watermark
from tillhouse.plans.dimensions import rebuild_versions
from tillhouse.schema import BATCH_TS, DELIVERY_ORDER, ITEMS, RECORD_ID, SALES
from tillhouse.sources.keyed import KEY_RANGE, KeyedState
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.table import Table
from tillhouse.star import ITEM_JOIN_KEYS, filter_valid_sales
from tillhouse.streaming.runner import (
    make_batch_progress,
    for_each_batch,
    is_new_batch,
    read_landing_stream,
)

TRACKED_COLUMNS = ("i_category", "i_current_price")

# Maximum gap in delivery time between a sale and its item record: one monthly catalogue cycle.
MATCH_TOLERANCE = timedelta(hours=744)

_SALE_COLUMNS = ["sale_record_id", "ss_item_sk", BATCH_TS]


def item_price_history(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "item_price_history", [KEY_RANGE])


def version_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    """Upsert the deduplicated batch and rebuild its items' history, reading only the affected key ranges."""
    records = lake.keyed_state(SILVER, "item_price_records", ITEMS.key)
    if is_new_batch(records.table, batch_id):
        deduplicated = deduplicate_per_delivery(batch, ITEMS.key)
        records.upsert(
            deduplicated,
            [ITEMS.key, BATCH_TS],
            make_batch_progress(batch_id),
            update_if_newer([RECORD_ID]),
        )
    history = KeyedState(item_price_history(lake), ITEMS.key)
    if is_new_batch(history.table, batch_id):
        existing_versions = history.near(batch) if history.table.exists else None
        changes = rebuild_versions(
            existing_versions, ITEMS.key, records.near(batch).drop(KEY_RANGE), batch
        )
        history.apply(
            history.placed(changes),
            [ITEMS.key, "valid_from"],
            make_batch_progress(batch_id),
        )


def item_history_stream(
    lake: Lakehouse, landing: str, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataStreamWriter:
    """Maintain an SCD Type 2 history of the `tracked` columns. Records may arrive out of order."""
    records = _read_item_records(lake, landing, tracked)
    return for_each_batch(
        records, item_price_history(lake), partial(version_batch, lake)
    )


def sales_item_matches(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "sales_item_matches", ["delivery_date"])


def build_item_listings(item_records: DataFrame) -> DataFrame:
    """Deduplicate item records per delivery and add the `listed`, `previous` and `following` timestamps."""
    item_window = Window.partitionBy(ITEMS.key).orderBy(BATCH_TS)
    return deduplicate_per_delivery(item_records, ITEMS.key).select(
        ITEMS.key,
        F.col(RECORD_ID).alias("item_record_id"),
        "i_category",
        F.col(BATCH_TS).alias("listed"),
        F.lag(BATCH_TS).over(item_window).alias("previous"),
        F.lead(BATCH_TS).over(item_window).alias("following"),
    )


def join_sales_to_listings(
    sales: DataFrame, listings: DataFrame, how: str = "left"
) -> DataFrame:
    """As-of join each sale to its item's latest listing, falling back to the next, within `MATCH_TOLERANCE`.

    The adjacent listings determine the interval in which a listing is the best match. An item's
    intervals do not overlap, so each sale has at most one match and no ranking is needed. The join
    key includes a tolerance-sized time bucket to avoid comparing a sale with its item's full history.
    """
    sale_ts, listed_ts, prev_ts, next_ts = map(
        F.col, (BATCH_TS, "listed", "previous", "following")
    )
    max_gap = F.lit(MATCH_TOLERANCE)
    backward_match = sale_ts.between(listed_ts, listed_ts + max_gap) & (
        next_ts.isNull() | (sale_ts < next_ts)
    )
    forward_match = (
        (sale_ts < listed_ts)
        & (sale_ts >= listed_ts - max_gap)
        & (prev_ts.isNull() | (sale_ts > prev_ts + max_gap))
    )
    start = F.least(listed_ts, F.greatest(listed_ts - max_gap, prev_ts + max_gap))
    end = F.least(listed_ts + max_gap, next_ts)
    bucketed = listings.withColumn(
        "period", F.explode(F.sequence(_time_bucket(start), _time_bucket(end)))
    )
    join_keys = {**ITEM_JOIN_KEYS, "period": "period"}
    status = (
        F.when(listed_ts <= sale_ts, "known")
        .when(listed_ts > sale_ts, "waited")
        .otherwise("unmatched")
    )
    return (
        lookup(
            sales.withColumn("period", _time_bucket(sale_ts)),
            bucketed,
            join_keys,
            how,
            where=backward_match | forward_match,
        )
        .withColumns({"match_status": status, "delivery_date": sale_ts.cast("date")})
        .drop("period", "listed", "previous", "following")
    )


def match_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    """Match new sales, and rematch existing sales against new item records within the tolerance."""
    sales = batch.dropna(subset="sale_record_id").select(_SALE_COLUMNS).distinct()
    items = batch.dropna(subset=ITEMS.key).select(
        *DELIVERY_ORDER, ITEMS.key, "i_category"
    )
    item_ledger = lake.named_ledger(SILVER, "item_category_records")
    table = sales_item_matches(lake)
    if is_new_batch(item_ledger, batch_id):
        item_ledger.add(items, make_batch_progress(batch_id))
    if not is_new_batch(table, batch_id):
        return
    sale_bounds, item_bounds = (
        df.agg(F.min(BATCH_TS), F.max(BATCH_TS)).first() for df in (sales, items)
    )
    timestamps = [ts for ts in (*sale_bounds, *item_bounds) if ts] or [
        item_ledger.watermark
    ]

    # Double the tolerance: a new item record affects sales within it, and their other candidates lie as far again.
    margin = 2 * MATCH_TOLERANCE + timedelta.resolution
    candidate_items = up_to_watermark(
        item_ledger.records(after=min(timestamps) - margin), max(timestamps) + margin
    )
    affected_keys = batch.select(
        F.coalesce(ITEMS.key, "ss_item_sk").alias(ITEMS.key)
    ).distinct()
    listings = build_item_listings(semi_join(candidate_items, affected_keys, ITEMS.key))
    new_sales = (
        anti_join(sales, _read_matches_between(table, *sale_bounds), "sale_record_id")
        if table.exists and all(sale_bounds)
        else sales
    )
    changes = with_sign(join_sales_to_listings(new_sales, listings), 1)
    if table.exists and all(item_bounds):
        # Only a new item record can supersede an existing match, so exclude older records from this join.
        new_listings = semi_join(
            listings, items.select(RECORD_ID).distinct(), {"item_record_id": RECORD_ID}
        )
        existing = _read_matches_between(
            table, item_bounds[0] - MATCH_TOLERANCE, item_bounds[1] + MATCH_TOLERANCE
        )
        candidates = join_sales_to_listings(
            existing.select(*_SALE_COLUMNS, F.struct("*").alias("was")),
            new_listings,
            "inner",
        )
        updated = candidates.filter(
            ~F.col("item_record_id").eqNullSafe(F.col("was.item_record_id"))
        )
        rematches = as_signed_rows(
            updated.withColumn("now", F.struct(existing.columns)), "was", "now"
        )
        changes = changes.unionByName(rematches)
    table.apply(changes, ["sale_record_id"], make_batch_progress(batch_id))


def item_match_stream(lake: Lakehouse, landing: str) -> DataStreamWriter:
    """Match the sales stream with the catalogue stream. One query reads both, so they share a checkpoint."""
    sales = filter_valid_sales(read_landing_stream(lake.spark, landing, SALES))
    sales = sales.select(
        F.col(RECORD_ID).alias("sale_record_id"), "ss_item_sk", BATCH_TS
    )
    combined = union_all([sales, _read_item_records(lake, landing, ["i_category"])])
    return for_each_batch(
        combined, sales_item_matches(lake), partial(match_batch, lake)
    )


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_date(timestamp.cast("date")) / MATCH_TOLERANCE.days)


def _read_item_records(
    lake: Lakehouse, landing: str, columns: Sequence[str]
) -> DataFrame:
    records = read_landing_stream(lake.spark, landing, ITEMS).filter(
        F.col(ITEMS.key).isNotNull()
    )
    return records.select(*DELIVERY_ORDER, ITEMS.key, *columns)


def _read_matches_between(matches: Table, start: datetime, end: datetime) -> DataFrame:
    """Read the matches for sales delivered from `start` to `end` inclusive, pruning partitions before listing files."""
    partitions = [
        (day,)
        for (day,) in matches.current.partitions
        if str(start.date()) <= day <= str(end.date())
    ]
    return matches.read(partitions=partitions).filter(
        F.col(BATCH_TS).between(timestamp_literal(start), timestamp_literal(end))
    )
