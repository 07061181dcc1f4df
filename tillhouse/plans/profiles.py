"""Gold: a snapshot of all customer profiles for each refresh date, scored by a single persisted model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.defaults import CHURN_DAYS
from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.functions.times import utc_now
from tillhouse.models.churn import (
    customer_snapshots,
    score_churn,
    train_churn_model,
    training_snapshot_dates,
)
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import union_all
from tillhouse.plans.churn import churn_status
from tillhouse.schema import CUSTOMERS
from tillhouse.sources.files import unique_name
from tillhouse.sources.lakehouse import GOLD, Lakehouse
from tillhouse.sources.retail import Retail, StoredRetail
from tillhouse.sources.scratch import materialized
from tillhouse.sources.table import Table


def customer_profiles(lake: Lakehouse) -> Table:
    return lake.table(GOLD, "customer_profiles", ["as_of_date"])


def refresh_profiles(
    lake: Lakehouse, as_of: date | None = None, retail: Retail | None = None
) -> Table:
    """Overwrite the `as_of` partition (today by default) using sales up to that date. Other dates are unchanged.

    The first refresh with an active customer trains the churn model and saves it under the lakehouse
    root; later refreshes score with that model. `retail` defaults to the lakehouse's own star schema.
    """
    table = customer_profiles(lake.set_up())
    as_of = as_of or utc_now().date()
    retail = retail or StoredRetail.of(lake)
    visits = retail.dated_lines(as_of).groupBy(
        F.col("ss_customer_sk").alias("customer_id"), "sale_date", "ss_store_sk"
    )
    with materialized(
        visits.agg(money_sum_or_zero("ss_net_paid").alias("revenue"))
    ) as visits:
        purchases, model_path = visits.select(
            "customer_id", "sale_date"
        ).distinct(), table.progress.get("model")
        active_customers = customer_snapshots(purchases, [as_of], CHURN_DAYS)
        if not model_path and not active_customers.isEmpty():
            model_path = f"models/churn-{unique_name()}"
            with materialized(
                customer_snapshots(
                    purchases, training_snapshot_dates(as_of), CHURN_DAYS
                )
            ) as training_data:
                train_churn_model(training_data, lake.folder(model_path).path)
        scores = score_churn(
            active_customers, model_path and lake.folder(model_path).path
        ).select("customer_id", "churn_probability")
        profiles = _build_profile_attributes(
            visits, retail.current(CUSTOMERS), as_of
        ).join(scores, "customer_id", "left")
        snapshot = profiles.select(F.lit(as_of).alias("as_of_date"), "*")
        table.overwrite_partitions(
            [(as_of.isoformat(),)], snapshot, {"model": model_path}
        )
    return table


def _build_profile_attributes(
    visits: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return order dates, revenue, home store and churn status for every customer in `customers` or `visits`."""
    combined = union_all(
        [visits, customers.select(F.col(CUSTOMERS.key).alias("customer_id"))]
    )
    totals = combined.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_order_date"),
        F.max("sale_date").alias("last_order_date"),
        money_sum_or_zero("revenue").alias("revenue"),
    )
    visit_counts = (
        visits.groupBy("customer_id", F.col("ss_store_sk").alias("home_store_sk"))
        .count()
        .dropna()
    )
    home_stores = top_per_key(
        visit_counts, ["customer_id"], [F.desc("count"), "home_store_sk"], 1, "rank"
    ).drop("count", "rank")
    status = churn_status(F.col("last_order_date"), F.lit(as_of))
    return totals.join(home_stores, "customer_id", "left").withColumn(
        "churn_status", status
    )
