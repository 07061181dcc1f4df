"""Streaming alternatives to the daily job for the sales ledger, fact table and monthly mart."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.changes import update_if_newer, with_sign, upsert_changes
from tillhouse.operators.joins import lookup, split_by_bitmap_filter
from tillhouse.plans.monthly_sales import (
    merge_into_mart,
    group_totals,
    monthly_sales_mart,
)
from tillhouse.plans.sales import merge_sales, sales_fact
from tillhouse.schema import (
    CALENDAR,
    DELIVERY_ORDER,
    ITEMS,
    CORE_LINE_COLUMNS,
    LINE_KEY,
    SALES,
)
from tillhouse.sources.keyed import KEY_RANGE, KeyedState
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.ledger import with_ingestion_timestamp
from tillhouse.sources.retail import Retail, StoredRetail
from tillhouse.sources.scratch import materialized
from tillhouse.sources.table import Table
from tillhouse.star import (
    DATE_JOIN_KEYS,
    ITEM_JOIN_KEYS,
    category_columns,
    month_columns,
    get_latest_sale_lines,
    filter_valid_sales,
)
from tillhouse.streaming.runner import (
    make_batch_progress,
    for_each_batch,
    is_new_batch,
    read_landing_stream,
)

# Partition for sale lines whose date or item dimension row has not arrived yet.
_PENDING = -1


def append_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    ledger = lake.ledger(SALES)
    if is_new_batch(ledger, batch_id):
        ledger.add(batch, make_batch_progress(batch_id))


def ledger_stream(lake: Lakehouse, landing: str) -> DataStreamWriter:
    """Append incoming sales files to the ledger with exactly-once semantics."""
    sales_df = read_landing_stream(lake.spark, landing, SALES)
    return for_each_batch(sales_df, lake.ledger(SALES), partial(append_batch, lake))


def upsert_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    fact = sales_fact(lake)
    if is_new_batch(fact, batch_id):
        merge_sales(
            fact, with_ingestion_timestamp(batch), make_batch_progress(batch_id)
        )


def fact_stream(lake: Lakehouse, landing: str) -> DataStreamWriter:
    """Upsert valid sales into the fact table, ignoring records older than the stored version of their line."""
    sales_df = filter_valid_sales(read_landing_stream(lake.spark, landing, SALES))
    return for_each_batch(sales_df, sales_fact(lake), partial(upsert_batch, lake))


def live_monthly_sales(lake: Lakehouse) -> Table:
    return monthly_sales_mart(lake, "live_monthly_sales")


def book_batch(
    lake: Lakehouse, dimensions: Retail, batch: DataFrame, batch_id: int
) -> None:
    """Upsert each sale line's latest amounts and grouping keys into state, then merge the deltas into the mart.

    The mart tracks the last state version applied, so a failure between the writes cannot lose or double-count data.
    """
    state = lake.keyed_state(SILVER, "live_sale_lines", "ss_ticket_number")
    mart = live_monthly_sales(lake)
    if is_new_batch(state.table, batch_id):
        _upsert_sale_lines(state, dimensions, batch, batch_id)
    changes_df = state.table.changes_since(mart.progress.get("lines_version", 0))
    if changes_df is not None:
        deltas_df = group_totals(changes_df.filter("booked"))
        merge_into_mart(mart, deltas_df, {"lines_version": state.table.current.number})


def monthly_sales_stream(
    lake: Lakehouse, landing: str, dimensions: Retail | None = None
) -> DataStreamWriter:
    """Incrementally update the live monthly mart, retracting the previous amounts of corrected sale lines.

    Each line is grouped using `dimensions` (the lakehouse's by default) as of processing time, and retractions
    apply to that same group. Lines with an unknown date or item stay pending until the dimension row arrives.
    """
    dimensions = dimensions or StoredRetail.of(lake)
    sales_df = filter_valid_sales(
        read_landing_stream(lake.spark, landing, SALES)
    ).select(*DELIVERY_ORDER, *CORE_LINE_COLUMNS)
    return for_each_batch(
        sales_df, live_monthly_sales(lake), partial(book_batch, lake, dimensions)
    )


def _upsert_sale_lines(
    state: KeyedState, dimensions: Retail, batch: DataFrame, batch_id: int
) -> None:
    def enrich_latest_lines(df: DataFrame) -> DataFrame:
        lines_df = lookup(
            get_latest_sale_lines(df),
            month_columns(dimensions.current(CALENDAR), "1 AS dated"),
            DATE_JOIN_KEYS,
            "left",
        )
        lines_df = lookup(
            lines_df,
            category_columns(dimensions.current(ITEMS), "1 AS listed"),
            ITEM_JOIN_KEYS,
            "left",
        )
        has_dimensions = F.col("dated").isNotNull() & F.col("listed").isNotNull()
        partition_value = F.when(has_dimensions, state.key_range()).otherwise(_PENDING)
        return lines_df.withColumns(
            {"booked": has_dimensions, KEY_RANGE: partition_value}
        ).drop("dated", "listed")

    if not state.table.exists:
        state.apply(
            with_sign(enrich_latest_lines(batch), 1),
            LINE_KEY,
            make_batch_progress(batch_id),
        )
        return
    pending_df = state.table.read(partitions=[(str(_PENDING),)])
    with materialized(
        enrich_latest_lines(batch.unionByName(pending_df.select(batch.columns)))
    ) as lines_df:
        existing_df, _ = split_by_bitmap_filter(
            state.near(batch).unionByName(pending_df), lines_df, ["ss_ticket_number"]
        )
        changes_df = upsert_changes(
            existing_df,
            lines_df,
            LINE_KEY,
            update_if_newer([*DELIVERY_ORDER, "booked"]),
        )
        state.apply(changes_df, LINE_KEY, make_batch_progress(batch_id))
