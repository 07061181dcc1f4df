"""Streaming operational metrics: hourly receipt totals and sales reject rates by store."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.measures import money_sum, zero_if_null
from tillhouse.functions.times import hour_start, month_start
from tillhouse.operators.changes import SIGN, update_if_newer, aggregate_changes
from tillhouse.operators.quality import fails_any_rule
from tillhouse.plans.receipts import (
    ARRIVAL_ORDER,
    TICKET,
    latest_receipts,
    parse_receipts,
)
from tillhouse.schema import BATCH_TS, RECEIPTS, SALES, SALES_RULES, TOTAL_TYPE
from tillhouse.sources.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import (
    make_batch_progress,
    for_each_batch,
    is_new_batch,
    read_landing_stream,
)


def hourly_receipts(lake: Lakehouse) -> Table:
    return lake.table(GOLD, "hourly_receipts", ["month"])


def compute_ticket_totals(payloads: DataFrame) -> DataFrame:
    """Compute the sale hour, line count, quantity and revenue from each ticket's latest valid payload."""

    def sum_line_field(field: str, dtype: str) -> Column:
        return F.aggregate(
            "lines",
            F.lit(0).cast(dtype),
            lambda acc, line: (acc + zero_if_null(line[field])).cast(dtype),
        )

    return latest_receipts(parse_receipts(payloads)).select(
        TICKET,
        *ARRIVAL_ORDER,
        hour_start(F.col("sold_at")).alias("hour_start"),
        F.size("lines").alias("line_count"),
        sum_line_field("ss_quantity", "bigint").alias("quantity"),
        sum_line_field("ss_net_paid", TOTAL_TYPE).alias("revenue"),
    )


def total_receipt_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    """Upsert each ticket's latest totals and apply the resulting deltas to the hourly aggregates."""
    state = lake.keyed_state(SILVER, "receipt_totals", TICKET)
    hourly_table = hourly_receipts(lake)
    tickets = state.table
    if is_new_batch(tickets, batch_id):
        state.upsert(
            compute_ticket_totals(batch),
            [TICKET],
            make_batch_progress(batch_id),
            update_if_newer(ARRIVAL_ORDER),
        )
    ticket_changes = tickets.changes_since(
        hourly_table.progress.get("tickets_version", 0)
    )
    if ticket_changes is None:
        return
    sign = F.col(SIGN)
    deltas = ticket_changes.groupBy("hour_start").agg(
        F.sum(sign).alias("receipt_count"),
        F.sum(sign * F.col("line_count")).alias("line_count"),
        F.sum(sign * F.col("quantity")).alias("total_quantity"),
        money_sum(sign * F.col("revenue")).alias("revenue"),
    )
    existing_totals = hourly_table.read() if hourly_table.exists else deltas.limit(0)
    hourly_changes = aggregate_changes(
        existing_totals, deltas, ["hour_start"], "receipt_count"
    )
    hourly_table.apply(
        _with_month(hourly_changes, "hour_start"),
        ["hour_start"],
        {"tickets_version": tickets.current.number},
    )


def hourly_receipt_stream(lake: Lakehouse, landing: str) -> DataStreamWriter:
    """Aggregate raw receipt payloads by hour of sale, skipping invalid payloads and deduplicating by ticket."""
    payloads = read_landing_stream(lake.spark, landing, RECEIPTS)
    return for_each_batch(
        payloads, hourly_receipts(lake), partial(total_receipt_batch, lake)
    )


def reject_rates(lake: Lakehouse) -> Table:
    return lake.table(GOLD, "store_reject_rates", ["month"])


def store_window_batch(lake: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    table = reject_rates(lake)
    if is_new_batch(table, batch_id):
        table.upsert(
            batch,
            ["window_start", "ss_store_sk"],
            progress=make_batch_progress(batch_id),
        )
    else:
        # A replayed batch is already in the table, but it must still be evaluated to update Spark's state store.
        batch.write.format("noop").mode("append").save()


def reject_rate_stream(
    lake: Lakehouse, landing: str, days: int = 7
) -> DataStreamWriter:
    """Compute each store's share of invalid sales rows over sliding windows of `days` days, starting each midnight.

    The state holds two counters per store and day, and each batch emits only the windows it updated.
    """
    window = F.window(BATCH_TS, f"{days} days", "1 day")
    counts = (
        read_landing_stream(lake.spark, landing, SALES)
        .groupBy(window, "ss_store_sk")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_any_rule(SALES_RULES)).alias("rejected_rows"),
        )
    )
    rates = counts.selectExpr(
        "window.start AS window_start",
        "ss_store_sk",
        "row_count",
        "rejected_rows",
        "rejected_rows / row_count AS reject_rate",
    )
    write_batch = partial(store_window_batch, lake)
    return for_each_batch(
        _with_month(rates, "window_start"), reject_rates(lake), write_batch
    ).outputMode("update")


def _with_month(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("month", month_start(F.col(timestamp_col).cast("date")))
