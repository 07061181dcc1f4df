"""Helpers that set up the initial state of a temporary lakehouse for a scenario."""

from collections.abc import Sequence
from datetime import date

from tillhouse.operators.watermark import before, make_extractor
from tillhouse.plans.dimensions import dimension_history, load_dimension
from tillhouse.plans.sales import load_sales, sales_fact
from tillhouse.schema import DELIVERY_ORDER, CORE_LINE_COLUMNS, SALES, Source
from tillhouse.sources.deliveries import from_folder, read_with_schema
from tillhouse.sources.fact import SalesFact
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.ledger import with_ingestion_timestamp

# Default batch cutoffs. Scenarios split their input at these dates so that later loads are incremental.
SEPTEMBER = date(2024, 9, 1)
OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)


def build_fact(
    lake: Lakehouse, data_dir: str, cutoffs: Sequence[date | None] = (None,)
) -> SalesFact:
    """Load the fact table directly from source files, once per cutoff. None loads all remaining batches."""
    fact = sales_fact(lake)
    records = with_ingestion_timestamp(from_folder(lake.spark, data_dir)(SALES))
    for cutoff in cutoffs:
        load_sales(fact, make_extractor(before(records, cutoff)))
    return fact


def build_core_fact(lake: Lakehouse, data_dir: str, cutoff: date | None) -> SalesFact:
    """Build a fact table in one load. It only feeds a mart, so it has just the core columns and no date partitions."""
    records = read_with_schema(lake.spark, data_dir, SALES).select(
        *DELIVERY_ORDER, *CORE_LINE_COLUMNS
    )
    fact = lake.table(SILVER, SALES.name)
    load_sales(fact, make_extractor(before(records, cutoff)))
    return fact


def load_dimension_from_folder(
    lake: Lakehouse, data_dir: str, dimension: Source, cutoff: date | None = None
) -> bool:
    records = with_ingestion_timestamp(
        before(from_folder(lake.spark, data_dir)(dimension), cutoff)
    )
    return load_dimension(
        dimension_history(lake, dimension), dimension.key, make_extractor(records)
    )
