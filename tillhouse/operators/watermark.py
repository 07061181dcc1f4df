"""Incremental extraction using a high watermark."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.schema import BATCH_TS
from tillhouse.sources.versions import Progress, make_watermark_progress, get_watermark


@dataclass(frozen=True)
class Extract:
    """A consumer's unprocessed rows and the progress to commit after processing them.

    If any rows arrived late (timestamped at or before rows already consumed), `all_rows` holds the full input.
    """

    rows: DataFrame
    progress: Progress
    all_rows: DataFrame | None = None


# Takes a consumer's checkpoint and returns the data it has not yet processed.
Extractor = Callable[[Progress], Extract]


def after_watermark(
    df: DataFrame, watermark: datetime, timestamp_col: str = BATCH_TS
) -> DataFrame:
    """Filter to rows strictly after `watermark`. Parquet statistics let the scan skip older row groups."""
    return df.filter(F.col(timestamp_col) > timestamp_literal(watermark))


def up_to_watermark(
    df: DataFrame, watermark: datetime, timestamp_col: str = BATCH_TS
) -> DataFrame:
    """Filter to rows at or before `watermark`."""
    return df.filter(F.col(timestamp_col) <= timestamp_literal(watermark))


def before(
    df: DataFrame, cutoff: date | datetime | None, timestamp_col: str = BATCH_TS
) -> DataFrame:
    """Filter to rows strictly before `cutoff`, or return all rows if it is None."""
    return (
        df
        if cutoff is None
        else df.filter(F.col(timestamp_col) < timestamp_literal(cutoff))
    )


def make_extractor(df: DataFrame, timestamp_col: str = BATCH_TS) -> Extractor:
    """Create an incremental extractor for any DataFrame.

    A single-column scan finds the latest timestamp and also detects an empty batch. The extract is
    capped at that timestamp, so a delivery that arrives in the meantime is left for the next extract.
    """

    def extract(checkpoint: Progress) -> Extract:
        watermark = get_watermark(checkpoint)
        pending = after_watermark(df, watermark, timestamp_col)
        next_watermark = pending.agg(F.max(timestamp_col)).first()[0] or watermark
        return Extract(
            up_to_watermark(pending, next_watermark, timestamp_col),
            make_watermark_progress(next_watermark),
        )

    return extract
