"""Customer activity periods, with churn alerts for periods followed by prolonged inactivity."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.defaults import CHURN_DAYS
from tillhouse.functions.times import utc_now
from tillhouse.operators.changes import net_change, with_sign
from tillhouse.operators.joins import semi_join
from tillhouse.schema import CALENDAR, SALE_DATE_KEY, SALES
from tillhouse.sources.keyed import KeyedState
from tillhouse.sources.lakehouse import GOLD, Lakehouse
from tillhouse.sources.retail import Retail, StoredRetail
from tillhouse.sources.scratch import materialized
from tillhouse.sources.table import Table
from tillhouse.star import filter_valid_sales, with_sale_date
from tillhouse.streaming.runner import (
    make_batch_progress,
    for_each_batch,
    is_new_batch,
    read_landing_stream,
)

ACTIVITY_PERIOD_KEY = ("customer_id", "first_order_date")


def customer_spells(lake: Lakehouse) -> Table:
    """Return the table of all activity periods. Partitions where `churned` is true hold the alerts."""
    return _open_activity_period_state(lake).table


def build_activity_periods(
    visits: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Sessionize each customer's purchase dates, starting a new period after a gap of at least `churn_days`.

    Each period retains its `order_dates`, bounded by the size of the calendar, so that redelivered
    dates are deduplicated and a late-arriving date can merge two periods.
    """
    sale_date = F.col("sale_date")
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    starts_new_period = (
        F.datediff(sale_date, F.lag(sale_date).over(customer_window)) >= churn_days
    )
    churn_date = F.date_add(F.max(sale_date), churn_days)
    return (
        visits.distinct()
        .withColumn("after_silence", starts_new_period)
        .withColumn("spell", F.count_if("after_silence").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min(sale_date).alias("first_order_date"),
            F.max(sale_date).alias("last_order_date"),
            F.count("*").alias("purchase_days"),
            churn_date.alias("churn_date"),
            (churn_date <= as_of).alias("churned"),
            F.sort_array(F.collect_list(sale_date)).alias("order_dates"),
        )
        .drop("spell")
    )


def follow_batch(
    lake: Lakehouse,
    dimensions: Retail,
    as_of: date | None,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Recompute activity periods for the customers in the batch and, once a day, for newly churned customers."""
    state = _open_activity_period_state(lake)
    as_of = as_of or utc_now().date()
    table = state.table
    progress = {**make_batch_progress(batch_id), "as_of": as_of.isoformat()}
    if not is_new_batch(table, batch_id):
        return
    dated_sales = with_sale_date(
        batch, dimensions.current(CALENDAR).filter(F.col("d_date") <= as_of)
    )
    visits = dated_sales.select("customer_id", "sale_date")
    if not table.exists:
        state.apply(
            with_sign(state.placed(build_activity_periods(visits, as_of)), 1),
            ACTIVITY_PERIOD_KEY,
            progress,
        )
        return

    customers = visits.select("customer_id")
    if table.progress["as_of"] != progress["as_of"]:
        newly_churned = table.read().filter(
            ~F.col("churned") & (F.col("churn_date") <= as_of)
        )
        customers = customers.union(newly_churned.select("customer_id"))
    with materialized(customers.distinct()) as customers:
        existing_periods = semi_join(state.near(customers), customers, "customer_id")
        existing_visits = existing_periods.select(
            "customer_id", F.explode("order_dates").alias("sale_date")
        )
        updated_periods = state.placed(
            build_activity_periods(existing_visits.unionByName(visits), as_of)
        )
        state.apply(
            net_change(existing_periods, updated_periods, ACTIVITY_PERIOD_KEY),
            ACTIVITY_PERIOD_KEY,
            progress,
        )


def churn_alert_stream(
    lake: Lakehouse,
    landing: str,
    dimensions: Retail | None = None,
    as_of: date | None = None,
) -> DataStreamWriter:
    """Track each customer's activity periods. Any valid sales record counts as activity.

    By default, the calendar comes from the lakehouse and each batch is evaluated as of its UTC run date.
    """
    dimensions = dimensions or StoredRetail.of(lake)
    sales = filter_valid_sales(read_landing_stream(lake.spark, landing, SALES))
    activity = sales.select(F.col("ss_customer_sk").alias("customer_id"), SALE_DATE_KEY)
    return for_each_batch(
        activity, customer_spells(lake), partial(follow_batch, lake, dimensions, as_of)
    )


def _open_activity_period_state(lake: Lakehouse) -> KeyedState:
    return lake.keyed_state(GOLD, "customer_spells", "customer_id", ["churned"])
