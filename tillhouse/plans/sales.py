"""Silver: the sales fact, with one valid and current row per item and ticket."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.operators.joins import semi_join, lookup, split_by_bitmap_filter
from tillhouse.operators.quality import fails_any_rule, failed_rule_names, enforce_types
from tillhouse.operators.watermark import Extractor
from tillhouse.schema import (
    DELIVERY_ORDER,
    FROM_STORE,
    CORE_LINE_COLUMNS,
    LINE_KEY,
    ORIGIN,
    ORIGINS,
    SALE_DATE_KEY,
    SALES,
    SALES_RULES,
    SILVER_TS,
)
from tillhouse.sources.fact import SalesFact, deduplicate_into_buckets
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.scratch import materialized
from tillhouse.sources.table import Table
from tillhouse.sources.versions import Progress, get_watermark
from tillhouse.star import filter_valid_sales


def sales_fact(lake: Lakehouse) -> SalesFact:
    return lake.table(SILVER, SALES.name, [SALE_DATE_KEY])


def delivery_high_watermark(fact: Table) -> datetime:
    """Return an upper bound on the fact's delivery timestamps. Each origin tracks its own watermark."""
    return max(
        fact.watermark,
        *[get_watermark(fact.progress, f"{origin}_watermark") for origin in ORIGINS],
    )


def takes_precedence(old: Column, new: Column) -> Column:
    """Return whether `new` replaces `old`, comparing origin and then delivery, regardless of arrival order."""

    def precedence_key(line: Column) -> Column:
        origin_rank = F.array_position(F.lit(list(ORIGINS)), line[ORIGIN]).alias(ORIGIN)
        return F.struct(
            origin_rank, *[line[name].alias(name) for name in DELIVERY_ORDER]
        )

    return precedence_key(new) > precedence_key(old)


def with_silver_timestamp(
    lines: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    return lines.withColumn(SILVER_TS, timestamp_literal(run_ts or utc_now()))


def cast_sales(records: DataFrame) -> DataFrame:
    """Enforce the declared types and add the origin. Core columns are required; undeclared columns pass through."""
    column_names = {*CORE_LINE_COLUMNS, *records.columns}
    types = {
        name: data_type
        for name, data_type in SALES.types.items()
        if name in column_names
    }
    return enforce_types(records, types).withColumn(ORIGIN, F.lit(FROM_STORE))


def merge_sales(
    fact: SalesFact,
    records: DataFrame,
    progress: Progress,
    run_ts: datetime | None = None,
) -> None:
    """Validate and deduplicate ledger rows, and upsert those that take precedence over the stored line."""
    row_count = records.count()
    lines = with_silver_timestamp(
        deduplicate_into_buckets(filter_valid_sales(cast_sales(records)), row_count),
        run_ts,
    )
    fact.merge(
        lines,
        takes_precedence,
        progress,
        compare=(*CORE_LINE_COLUMNS, *DELIVERY_ORDER, ORIGIN),
        row_count=row_count,
    )


def load_sales(
    fact: SalesFact, extract: Extractor, run_ts: datetime | None = None
) -> bool:
    """Merge unprocessed ledger rows into the fact. Returns whether anything was written."""
    increment = extract(fact.progress)
    if fact.has_made(increment.progress):
        return False
    merge_sales(fact, increment.rows, increment.progress, run_ts)
    return True


def refresh_quarantine(lake: Lakehouse, records: DataFrame) -> Table:
    """Quarantine each distinct invalid record, adding the `reasons`, `copies` and `has_valid_row` columns.

    The table is fully overwritten, because any new record may supply a valid row for an already quarantined line.
    """
    quarantine = lake.table(SILVER, "store_sales_quarantine")
    invalid_df = records.filter(fails_any_rule(SALES_RULES))
    with materialized(
        invalid_df.groupBy(records.columns).agg(F.count("*").alias("copies"))
    ) as rejected_df:
        rejected_keys = rejected_df.select(*LINE_KEY).distinct()
        candidates_df, _ = split_by_bitmap_filter(
            filter_valid_sales(records), rejected_df, LINE_KEY
        )
        keys_with_valid_row = (
            semi_join(candidates_df, rejected_keys, LINE_KEY)
            .select(*LINE_KEY)
            .distinct()
        )
        flagged_df = lookup(
            rejected_df,
            keys_with_valid_row.withColumn("has_valid_row", F.lit(True)),
            LINE_KEY,
            "left",
        )
        quarantine.overwrite(
            flagged_df.withColumn("reasons", failed_rule_names(SALES_RULES)).fillna(
                {"has_valid_row": False}
            )
        )
    return quarantine
