"""Gold: units and revenue by year, month and product category.

The mart is built in one of two ways. `rebuild_monthly_sales` restates all of history under each
item's current category. `update_monthly_sales` posts each line once, under the category in effect
at its batch timestamp, and then merges changes incrementally.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, zero_if_null
from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.operators.changes import SIGN, net_change, with_sign, aggregate_changes
from tillhouse.operators.history import VALIDITY_COLUMNS, lookup_as_of
from tillhouse.operators.joins import semi_join, lookup, key_range_predicate, union_all
from tillhouse.operators.watermark import up_to_watermark
from tillhouse.plans.sales import delivery_high_watermark
from tillhouse.schema import BATCH_TS, CALENDAR, GOLD_TS, ITEMS, SALE_DATE_KEY, SALES
from tillhouse.sources.lakehouse import GOLD, SILVER, Lakehouse
from tillhouse.sources.retail import Retail, StoredRetail
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.versions import Progress, make_watermark_progress
from tillhouse.star import (
    MONTH_COLUMNS,
    MONTH_CATEGORY_COLUMNS,
    DATE_JOIN_KEYS,
    ITEM_JOIN_KEYS,
    category_columns,
    month_columns,
    with_category,
    with_sales_month,
)

MONTHLY_SALES = "executive_monthly_sales"
MART_COLUMNS = (*MONTH_CATEGORY_COLUMNS, "total_quantity_sold", "total_revenue")

# The two counts let a merge distinguish an empty group from one that sums to zero, and a group whose
# amounts are all null from one whose amounts cancel out.
_MEASURES = ("total_quantity_sold", "total_revenue", "line_count", "priced_line_count")

# The columns that determine which group a line is posted to.
_POSTING_KEYS = (SALE_DATE_KEY, "ss_item_sk", BATCH_TS)


def monthly_sales_mart(lake: Lakehouse, name: str = MONTHLY_SALES) -> Table:
    return lake.table(GOLD, name, MONTH_COLUMNS)


def restated_mart(lake: Lakehouse) -> Table:
    """Return the target table for full rebuilds when the daily job maintains the main mart."""
    return monthly_sales_mart(lake, "restated_monthly_sales")


def monthly_totals(
    changes: DataFrame, calendar: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate signed lines by month and category. Expects one dimension row per date key and per item.

    Lines are pre-aggregated by item and month before joining the item dimension, so a best-selling
    item contributes one row per month to the join rather than one per line.
    """
    item_totals = (
        with_sales_month(_contributions(changes), calendar)
        .groupBy(*MONTH_COLUMNS, "ss_item_sk")
        .agg(*_measure_sums())
    )
    return (
        with_category(item_totals, items)
        .groupBy(*MONTH_CATEGORY_COLUMNS)
        .agg(*_measure_sums())
    )


def group_totals(changes: DataFrame) -> DataFrame:
    """Aggregate signed lines by their existing month and category columns."""
    return (
        _contributions(changes, MONTH_CATEGORY_COLUMNS)
        .groupBy(*MONTH_CATEGORY_COLUMNS)
        .agg(*_measure_sums())
    )


def rebuild_monthly_sales(
    mart: Table, retail: Retail, run_ts: datetime | None = None
) -> None:
    """Overwrite the mart with totals based on the current calendar and categories."""
    totals = monthly_totals(
        with_sign(retail.lines(), 1), retail.current(CALENDAR), retail.current(ITEMS)
    )
    mart.overwrite(_with_storage_columns(totals, run_ts), {"inputs": None})


def merge_into_mart(
    mart: Table, deltas: DataFrame, progress: Progress, run_ts: datetime | None = None
) -> None:
    """Add deltas to existing groups, insert new groups and delete empty ones. Other months are not rewritten."""
    existing = mart.read() if mart.exists else deltas.limit(0)
    changes = aggregate_changes(existing, deltas, MONTH_CATEGORY_COLUMNS, "line_count")
    mart.apply(_with_storage_columns(changes, run_ts), MONTH_CATEGORY_COLUMNS, progress)


def update_monthly_sales(lake: Lakehouse, run_ts: datetime | None = None) -> bool:
    """Merge the fact table's changes since the last run into the mart. Returns whether the mart was written.

    The mart checkpoints its input versions and reads the fact table's change feed from that point, so
    a corrected line is reversed, a redelivered line has no effect, and the fact table itself is not
    scanned. Lines whose date or item has not arrived are stored alongside the mart and retried.
    A late-arriving dimension row causes only the lines with its key to be reposted.
    """
    mart = monthly_sales_mart(lake)
    fact, calendar, items = (
        lake.stored(SILVER, source.name) for source in (SALES, CALENDAR, ITEMS)
    )
    dimensions = {"calendar": calendar, "items": items}
    input_versions = {
        name: table.current.number
        for name, table in {"fact": fact, **dimensions}.items()
    }
    checkpoint = mart.progress.get("inputs")
    changes = fact.changes_since(checkpoint["fact"] if checkpoint else 0)
    dim_changes = (
        [table.changes_since(checkpoint[name]) for name, table in dimensions.items()]
        if checkpoint
        else []
    )
    if changes is None and all(feed is None for feed in dim_changes):
        return False

    # Each run writes its postings as a new version of this table. The mart records which version it has applied.
    postings = lake.table(GOLD, "monthly_sales_bookings")
    pending = [] if changes is None else [_contributions(changes)]
    reversals = []
    if checkpoint:
        pending.append(_select_unposted(postings.read(mart.progress["bookings"])))
        watermarks = [
            max(mart.watermark, table.version(checkpoint[name]).watermark)
            for name, table in dimensions.items()
        ]
        if (
            affected_lines := _lines_with_late_dimension_changes(
                fact, checkpoint["fact"], dim_changes, watermarks
            )
        ) is not None:
            previous_dims = [
                table.read(checkpoint[name]) for name, table in dimensions.items()
            ]
            negated = _post_contributions(
                _contributions(with_sign(affected_lines, -1)), *previous_dims
            )
            reversals.append(negated.filter("booked"))
            pending += [
                _select_unposted(negated),
                _contributions(with_sign(affected_lines, 1)),
            ]
    postings.overwrite(
        union_all(
            [
                _post_contributions(union_all(pending), calendar.read(), items.read()),
                *reversals,
            ]
        )
    )
    deltas = (
        postings.read().filter("booked").select(*MONTH_CATEGORY_COLUMNS, *_MEASURES)
    )
    progress = {
        "inputs": input_versions,
        "bookings": postings.current.number,
        **make_watermark_progress(delivery_high_watermark(fact)),
    }
    if checkpoint:
        merge_into_mart(mart, deltas, progress, run_ts)
    else:
        mart.overwrite(_with_storage_columns(deltas, run_ts), progress)
    return True


def recompute_posted_totals(retail: Retail) -> DataFrame:
    """Recompute the incrementally maintained mart from all sale lines.

    This audits the mart, so it uses plain range joins on validity periods and shares none of the posting code.
    """

    def join_as_of(
        df: DataFrame, versions: DataFrame, join_keys: dict[str, str]
    ) -> DataFrame:
        is_first = F.col("valid_from") == F.min("valid_from").over(
            Window.partitionBy(*join_keys.values())
        )
        is_effective = F.expr(
            f"(is_first OR valid_from <= {BATCH_TS}) AND (is_active OR {BATCH_TS} < valid_to)"
        )
        return lookup(
            df, versions.withColumn("is_first", is_first), join_keys, where=is_effective
        ).drop("is_first", *VALIDITY_COLUMNS)

    sales_aggs = F.sum("ss_quantity").alias("ss_quantity"), money_sum(
        "ss_net_paid"
    ).alias("ss_net_paid")
    sales = retail.lines().groupBy(*_POSTING_KEYS).agg(*sales_aggs)
    sales = join_as_of(
        sales,
        month_columns(retail.history(CALENDAR, ["d_year", "d_moy"]), *VALIDITY_COLUMNS),
        DATE_JOIN_KEYS,
    )
    sales = join_as_of(
        sales,
        category_columns(retail.history(ITEMS, ["i_category"]), *VALIDITY_COLUMNS),
        ITEM_JOIN_KEYS,
    )
    return sales.groupBy(*MONTH_CATEGORY_COLUMNS).agg(*sales_aggs).toDF(*MART_COLUMNS)


def mart_drift(lake: Lakehouse) -> DataFrame:
    """Return the signed changes that would turn the stored mart into a recomputed one. Empty after a daily run."""
    stored = monthly_sales_mart(lake).read().select(*MART_COLUMNS)
    return net_change(
        stored, recompute_posted_totals(StoredRetail.of(lake)), MONTH_CATEGORY_COLUMNS
    )


def _lines_with_late_dimension_changes(
    fact: Table,
    version: int,
    dim_changes: list[DataFrame | None],
    watermarks: list[datetime],
) -> DataFrame | None:
    """Return the lines in a fact table version whose date or item changed for an already posted period.

    `dim_changes` holds the calendar and item change feeds, and `watermarks` the end of that period for each.
    """
    late_keys = []
    for changes, watermark, select_columns, join_keys in zip(
        dim_changes,
        watermarks,
        (month_columns, category_columns),
        (DATE_JOIN_KEYS, ITEM_JOIN_KEYS),
    ):
        if changes is not None:
            # Closing a version emits a delete and an insert with the same `valid_from`, which cancel out here.
            backdated = up_to_watermark(
                select_columns(changes, "valid_from", SIGN), watermark, "valid_from"
            )
            net_changes = (
                backdated.groupBy(backdated.columns[:-1])
                .agg(F.sum(SIGN).alias(SIGN))
                .filter(F.col(SIGN) != 0)
            )
            late_keys.append(
                net_changes.select(
                    [
                        F.col(key).alias(foreign_key)
                        for foreign_key, key in join_keys.items()
                    ]
                )
            )
    if not late_keys or union_all(late_keys).isEmpty():
        return None

    lines = fact.read(version).select(*_POSTING_KEYS, "ss_quantity", "ss_net_paid")
    keys = materialize(
        union_all(
            [*late_keys, lines.select(SALE_DATE_KEY, "ss_item_sk").limit(0)]
        ).distinct()
    )
    has_late_date = F.col(SALE_DATE_KEY).isin(
        [key for (key,) in keys.select(SALE_DATE_KEY).dropna().collect()]
    )
    late_item_lines = semi_join(
        lines.filter(~has_late_date & key_range_predicate(keys, "ss_item_sk")),
        keys,
        "ss_item_sk",
    )
    return materialize(lines.filter(has_late_date).unionByName(late_item_lines))


def _select_unposted(postings: DataFrame) -> DataFrame:
    return postings.filter("NOT booked").select(*_POSTING_KEYS, *_MEASURES)


def _contributions(
    changes: DataFrame, keys: Sequence[str] = _POSTING_KEYS
) -> DataFrame:
    """Return each signed line's contribution to the mart's measures, along with its grouping keys."""
    sign, net_paid = F.col(SIGN), F.col("ss_net_paid")
    return changes.select(
        *keys,
        (sign * F.col("ss_quantity")).alias("total_quantity_sold"),
        F.when(sign > 0, net_paid).otherwise(-net_paid).alias("total_revenue"),
        sign.alias("line_count"),
        F.when(net_paid.isNotNull(), sign).otherwise(0).alias("priced_line_count"),
    )


def _post_contributions(
    contributions: DataFrame, calendar: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate in one pass: lines matching both dimensions by month and category, the rest by posting keys."""
    months = month_columns(calendar, "true AS has_date", *VALIDITY_COLUMNS)
    categories = category_columns(items, "true AS has_item", *VALIDITY_COLUMNS)
    with_month = lookup_as_of(
        contributions, months, DATE_JOIN_KEYS, F.col(BATCH_TS), "left"
    )
    enriched = lookup_as_of(
        with_month, categories, ITEM_JOIN_KEYS, F.col(BATCH_TS), "left"
    )
    is_posted = F.col("has_date").isNotNull() & F.col("has_item").isNotNull()
    posted_keys = [
        F.when(is_posted, F.col(name)).alias(name) for name in MONTH_CATEGORY_COLUMNS
    ]
    unposted_keys = [
        F.when(~is_posted, F.col(name)).alias(name) for name in _POSTING_KEYS
    ]
    totals = enriched.groupBy(
        is_posted.alias("booked"), *posted_keys, *unposted_keys
    ).agg(*_measure_sums())
    return totals.filter(F.greatest(*[zero_if_null(name) != 0 for name in _MEASURES]))


def _measure_sums() -> list[Column]:
    return [
        (money_sum if name == "total_revenue" else F.sum)(name).alias(name)
        for name in _MEASURES
    ]


def _with_storage_columns(totals: DataFrame, run_ts: datetime | None) -> DataFrame:
    revenue = F.when(F.col("priced_line_count") > 0, F.col("total_revenue"))
    return totals.withColumns(
        {"total_revenue": revenue, GOLD_TS: timestamp_literal(run_ts or utc_now())}
    )
