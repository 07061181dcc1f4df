"""Silver: SCD Type 2 history tables for customers, items and the calendar."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal, month_start, utc_now
from tillhouse.operators.changes import net_change, with_sign
from tillhouse.operators.history import build_history, history_changes
from tillhouse.operators.joins import semi_join
from tillhouse.operators.quality import enforce_types
from tillhouse.operators.watermark import Extractor
from tillhouse.schema import (
    BATCH_TS,
    BRONZE_TS,
    CLOSED_MONTH,
    RECORD_ID,
    SILVER_TS,
    Source,
)
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.table import Table

# The partition holding active versions. A load rewrites it and the current month; earlier months are untouched.
_ACTIVE_PARTITION = (None,)


def dimension_history(lake: Lakehouse, dimension: Source) -> Table:
    return lake.table(SILVER, dimension.name, [CLOSED_MONTH])


def load_dimension(
    history: Table, key: str, extract: Extractor, run_ts: datetime | None = None
) -> bool:
    """Incrementally load unprocessed ledger rows into a history table, tracking every source column.

    Old versions are closed and new ones inserted in one atomic commit. Returns whether anything
    was written.
    """
    increment = extract(history.progress)
    if history.has_made(increment.progress):
        return False
    records = enforce_types(increment.rows, {key: "bigint"})
    if not history.exists:
        changes = with_sign(
            build_history(records, key, _tracked_columns(records, key)), 1
        )
    elif increment.all_rows is None:
        changes = history_changes(
            history.read(partitions=[_ACTIVE_PARTITION]),
            records,
            key,
            _tracked_columns(records, key),
        )
    else:
        changes = rebuild_versions(
            history.read(),
            key,
            enforce_types(increment.all_rows, {key: "bigint"}),
            records,
        )
    history.apply(
        _with_storage_columns(changes, run_ts), [key, "valid_from"], increment.progress
    )
    return True


def rebuild_versions(
    existing: DataFrame | None, key: str, records: DataFrame, affected: DataFrame
) -> DataFrame:
    """Return the signed changes that rebuild the history of the keys in `affected` from all their `records`.

    This handles out-of-order records, for which the existing history is not enough: a late-arriving
    record can turn a later one that was dropped as unchanged into a change.
    """
    keys = affected.select(key).distinct()
    rebuilt = build_history(
        semi_join(records, keys, key), key, _tracked_columns(records, key)
    )
    if existing is None:
        return with_sign(rebuilt, 1)
    return net_change(
        semi_join(existing, keys, key).select(rebuilt.columns),
        rebuilt,
        [key, "valid_from"],
    )


def _tracked_columns(records: DataFrame, key: str) -> list[str]:
    return [
        name
        for name in records.columns
        if name not in (key, RECORD_ID, BATCH_TS, BRONZE_TS)
    ]


def _with_storage_columns(
    versions: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    load_ts = timestamp_literal(run_ts or utc_now())
    return versions.withColumns(
        {SILVER_TS: load_ts, CLOSED_MONTH: month_start(F.col("valid_to").cast("date"))}
    )
