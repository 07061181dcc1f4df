"""Gold: customers who have churned or never ordered, and the last order date per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.defaults import CHURN_DAYS
from tillhouse.operators.changes import SIGN, net_change, with_sign
from tillhouse.operators.joins import semi_join, anti_join, lookup, union_all
from tillhouse.schema import CALENDAR, CUSTOMERS, SALE_DATE_KEY, SALES
from tillhouse.sources.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.sources.retail import Retail, StoredRetail
from tillhouse.sources.table import Table
from tillhouse.star import DATE_JOIN_KEYS

CUSTOMER_CHURN = f"customer_churn_{CHURN_DAYS}_days"

# Values of `churn_status`. The label says ">", but the churn threshold is inclusive.
NEVER_ORDERED = "Never Ordered"
CHURNED = "Churned (>{days} Days)"
ACTIVE = "Active"


def churn_mart(lake: Lakehouse) -> Table:
    return lake.table(GOLD, CUSTOMER_CHURN, ["churn_status"])


def churn_status(
    last_order_date: Column, as_of: Column, churn_days: int = CHURN_DAYS
) -> Column:
    return (
        F.when(last_order_date.isNull(), NEVER_ORDERED)
        .when(
            F.datediff(as_of, last_order_date) >= churn_days,
            CHURNED.format(days=churn_days),
        )
        .otherwise(ACTIVE)
    )


def with_order_date(lines: DataFrame, calendar_history: DataFrame) -> DataFrame:
    """Add `order_date`: the latest date across all calendar versions of the line's date key.

    The versions are first aggregated to one row per date key, so the join cannot fan out.
    """
    dated_versions = calendar_history.filter(F.col("d_date").isNotNull())
    order_dates = dated_versions.groupBy("d_date_sk").agg(
        F.max("d_date").alias("order_date")
    )
    return lookup(lines, order_dates, DATE_JOIN_KEYS).withColumnRenamed(
        "ss_customer_sk", "customer_id"
    )


def last_order_dates(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )


def churned_customers(
    retail: Retail, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return known customers who never ordered or last ordered at least `churn_days` days before `as_of`."""
    orders = with_order_date(retail.visits(), retail.history(CALENDAR, ["d_date"]))
    customers = retail.current(CUSTOMERS).select(
        F.col("c_customer_sk").alias("customer_id"),
        F.col("c_first_name").alias("first_name"),
        F.col("c_last_name").alias("last_name"),
        F.col("c_email_address").alias("email"),
    )
    status = churn_status(F.col("last_order_date"), F.lit(as_of), churn_days)
    customer_activity = customers.join(last_order_dates(orders), "customer_id", "left")
    return customer_activity.withColumn("churn_status", status).filter(
        F.col("churn_status") != ACTIVE
    )


def publish_churn(lake: Lakehouse, as_of: date) -> bool:
    """Overwrite the churn snapshot. Returns False if it is already up to date.

    Customers can churn without any new rows arriving, so the snapshot is fully recomputed
    whenever `as_of` or an input version changes.
    """
    versions = {
        source.name: lake.stored(SILVER, source.name).current.number
        for source in (SALES, CUSTOMERS, CALENDAR)
    }
    progress = {"as_of": as_of.isoformat(), "inputs": versions}
    mart = churn_mart(lake)
    if mart.progress == progress:
        return False
    mart.overwrite(churned_customers(StoredRetail.of(lake), as_of), progress)
    return True


def last_purchases(lake: Lakehouse) -> Table:
    return lake.table(GOLD, "customer_last_purchase")


def update_last_purchases(lake: Lakehouse) -> bool:
    """Incrementally update last order dates from fact and calendar changes. Returns whether the table was written.

    New lines can only advance a date, so they need no fact table scan. The fact table is queried only for
    customers with a line removed on their last order date, and for date keys whose calendar row has changed.
    """
    table = last_purchases(lake)
    fact = lake.stored(SILVER, SALES.name)
    calendar = lake.stored(SILVER, CALENDAR.name)
    checkpoint = table.progress
    progress = {"fact": fact.current.number, "calendar": calendar.current.number}
    calendar_history, change_dfs = calendar.read(), []
    if (fact_changes := fact.changes_since(checkpoint.get("fact", 0))) is not None:
        change_dfs.append(with_order_date(fact_changes, calendar_history))
    if (
        checkpoint
        and (calendar_changes := calendar.changes_since(checkpoint["calendar"]))
        is not None
    ):
        date_keys = [
            key for (key,) in calendar_changes.select(CALENDAR.key).distinct().collect()
        ]
        redated_lines = fact.read(checkpoint["fact"]).filter(
            F.col(SALE_DATE_KEY).isin(date_keys)
        )
        change_dfs.append(
            with_order_date(
                with_sign(redated_lines, -1), calendar.read(checkpoint["calendar"])
            )
        )
        change_dfs.append(
            with_order_date(with_sign(redated_lines, 1), calendar_history)
        )
    if not change_dfs:
        return False
    changes = union_all(change_dfs)
    if not table.exists:
        table.overwrite(last_order_dates(changes), progress)
        return True

    key_cols = ["customer_id", "order_date"]
    line_deltas = (
        changes.groupBy(key_cols).agg(F.sum(SIGN).alias("lines")).filter("lines != 0")
    )
    existing = semi_join(table.read(), line_deltas, "customer_id")
    existing_dates = existing.toDF(*key_cols)
    negative_deltas = line_deltas.filter("lines < 0")
    customers_to_recompute = semi_join(existing_dates, negative_deltas, key_cols)
    customer_lines = semi_join(
        fact.read().select("ss_customer_sk", SALE_DATE_KEY),
        customers_to_recompute,
        {"ss_customer_sk": "customer_id"},
    )
    candidates = [
        anti_join(existing_dates, negative_deltas, key_cols),
        line_deltas.filter("lines > 0").select(key_cols),
        with_order_date(customer_lines, calendar_history).select(key_cols),
    ]
    recomputed = last_order_dates(union_all(candidates))
    table.apply(
        net_change(existing, recomputed, ["customer_id"]), ["customer_id"], progress
    )
    return True
