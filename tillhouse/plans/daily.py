"""The daily pipeline: ingest deliveries into bronze, load silver, then update the gold marts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.functions.times import utc_now
from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import ingest_sources
from tillhouse.plans.churn import CUSTOMER_CHURN, publish_churn
from tillhouse.plans.dimensions import dimension_history, load_dimension
from tillhouse.plans.monthly_sales import MONTHLY_SALES, update_monthly_sales
from tillhouse.plans.sales import load_sales, sales_fact
from tillhouse.schema import DAILY_SOURCES, SALES, Source
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.lakehouse import BRONZE, GOLD, SILVER, Lakehouse

DAILY_TABLES = (
    *((layer, source.name) for layer in (BRONZE, SILVER) for source in DAILY_SOURCES),
    (GOLD, MONTHLY_SALES),
    (GOLD, CUSTOMER_CHURN),
)

# The (quantity, revenue) column names for each table that has them.
_CONTROL_TOTALS = {
    SALES.name: ("ss_quantity", "ss_net_paid"),
    MONTHLY_SALES: ("total_quantity_sold", "total_revenue"),
}


def run_daily(
    lake: Lakehouse,
    deliveries: Deliveries,
    as_of: date,
    cutoff: date | datetime | None = None,
    run_ts: datetime | None = None,
) -> dict[str, bool]:
    """Process the deliveries from before `cutoff` through all layers. Returns whether each table was written.

    Stages exchange data only through persisted tables, and each table commits its progress together
    with its data, so an interrupted run can be resumed by calling this again. Tables within a layer
    are loaded concurrently; a layer starts only after the previous one has fully succeeded.
    """
    run_ts = run_ts or utc_now()
    bronze = ingest_sources(lake.set_up(), deliveries, cutoff).values()
    silver = run_concurrently(
        lake.spark,
        [partial(load_silver, lake, source, run_ts) for source in DAILY_SOURCES],
    )
    gold = update_marts(lake, as_of, run_ts)
    results = zip(DAILY_TABLES, (*bronze, *silver, *gold), strict=True)
    return {f"{layer}.{name}": written for (layer, name), written in results}


def load_silver(
    lake: Lakehouse, source: Source, run_ts: datetime | None = None
) -> bool:
    """Incrementally load one silver table from its bronze ledger."""
    extractor = lake.ledger(source).extract
    if source == SALES:
        return load_sales(sales_fact(lake), extractor, run_ts)
    return load_dimension(
        dimension_history(lake, source), source.key, extractor, run_ts
    )


def update_marts(
    lake: Lakehouse, as_of: date, run_ts: datetime | None = None
) -> list[bool]:
    tasks = [
        partial(update_monthly_sales, lake, run_ts),
        partial(publish_churn, lake, as_of),
    ]
    return run_concurrently(lake.spark, tasks)


def control_totals(lake: Lakehouse) -> DataFrame:
    """Return the row count of each daily pipeline table, plus total quantity and revenue where applicable."""

    def compute_totals(layer: str, name: str) -> DataFrame:
        agg_exprs = [F.count("*").alias("row_count")]
        if name in _CONTROL_TOTALS:
            quantity_col, revenue_col = _CONTROL_TOTALS[name]
            agg_exprs += [
                F.sum(quantity_col).alias("total_quantity"),
                money_sum(revenue_col).alias("total_revenue"),
            ]
        is_fact = (layer, name) == (SILVER, SALES.name)
        totals = (
            sales_fact(lake).read_whole()
            if is_fact
            else lake.stored(layer, name).read()
        ).agg(*agg_exprs)
        return totals.select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"
        )

    return union_all([compute_totals(layer, name) for layer, name in DAILY_TABLES])
