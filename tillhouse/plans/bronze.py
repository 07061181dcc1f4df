"""Bronze: append each delivery to its source's ledger, unchanged except for masking erased customers."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.watermark import before, after_watermark
from tillhouse.plans.erasure import mask_erased_customers
from tillhouse.schema import BATCH_TS, DAILY_SOURCES, Source
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.lakehouse import Lakehouse


def ingest_sources(
    lake: Lakehouse,
    deliveries: Deliveries,
    cutoff: date | datetime | None = None,
    sources: Sequence[Source] = DAILY_SOURCES,
) -> dict[str, bool]:
    """Append each source's new deliveries from before `cutoff`. Returns whether each ledger was written."""

    def ingest(source: Source) -> bool:
        records = before(deliveries(source), cutoff, source.stamp)
        return lake.ledger(source).ingest(mask_erased_customers(lake, source, records))

    results = run_concurrently(
        lake.spark, [partial(ingest, source) for source in sources]
    )
    return {source.name: written for source, written in zip(sources, results)}


def pending_extract(
    source: Source, records: DataFrame, watermark: datetime
) -> DataFrame:
    """Return a one-row summary of the backlog for a target at the given watermark."""
    pending = after_watermark(records, watermark).agg(
        F.count("*").alias("pending_rows"),
        F.count_distinct(BATCH_TS).alias("pending_deliveries"),
        F.coalesce(F.max(BATCH_TS), timestamp_literal(watermark)).alias(
            "next_watermark"
        ),
    )
    return pending.select(
        F.lit(source.name).alias("table_name"),
        timestamp_literal(watermark).alias("watermark"),
        "*",
    )
