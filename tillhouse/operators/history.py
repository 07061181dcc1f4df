"""SCD Type 2 history: one row per key and validity period of its tracked values.

Records are first deduplicated by key and delivery, so each window partition has at most one row
per delivery, no matter how many duplicates of the key were sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.arrays import find_first_false_index
from tillhouse.operators.changes import SIGN
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import semi_join, lookup, union_all
from tillhouse.schema import BATCH_TS, RECORD_ID
from tillhouse.sources.scratch import materialize

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_active")

_VERSIONS_PER_PAGE = 32


def deduplicate_per_delivery(records: DataFrame, key: str) -> DataFrame:
    """Drop records with a null key and keep the highest record id per key and delivery."""
    return latest_per_key(
        records.filter(F.col(key).isNotNull()), [key, BATCH_TS], [RECORD_ID]
    )


def build_history(
    records: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version and its validity period.

    A record starts a new version if it is the first for its key or differs from the previous record
    in a tracked column. A key that is missing from a delivery stays active.
    """
    return _versions(deduplicate_per_delivery(records, key), key, tracked_cols)


def history_changes(
    active_df: DataFrame, records: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the signed changes that extend a history with records newer than all of its versions.

    Only the active versions (`active_df`) are needed. Each is ordered before its key's new records, so
    any number of deliveries is applied in one pass, and an unchanged record is a no-op.
    """
    incoming = deduplicate_per_delivery(records, key)
    existing = semi_join(active_df, incoming, key).select(
        *incoming.columns, F.lit(True).alias("_stored")
    )
    versions = _versions(
        union_all([existing, incoming.withColumn("_stored", F.lit(False))]),
        key,
        tracked_cols,
    )
    is_stored = F.col("_stored")
    is_active = F.col("is_active")
    signs = F.when(~is_stored, F.array(F.lit(1))).when(
        ~is_active, F.array(F.lit(-1), F.lit(1))
    )
    is_insert = F.col(SIGN) > 0
    return (
        versions.withColumn(SIGN, F.explode(signs))
        .withColumns(
            {
                "valid_to": F.when(is_insert, F.col("valid_to")),
                "is_active": is_active | ~is_insert,
            }
        )
        .drop("_stored")
    )


def snapshot_history(
    records: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a history from full snapshots, treating a missing key as deleted.

    Adds `end_reason`: 'changed', 'removed', or null while a version is active.
    """
    # This unpartitioned window has only one row per snapshot. Materializing also gives Spark its actual size.
    next_batch_ts = F.lead(BATCH_TS).over(Window.orderBy(BATCH_TS))
    snapshots = materialize(
        records.select(BATCH_TS).distinct().withColumn("valid_to", next_batch_ts)
    )
    snapshot_records = lookup(
        deduplicate_per_delivery(records, key), snapshots, BATCH_TS
    )

    window = _delivery_order_window(key)
    values = F.struct(*tracked_cols)
    was_in_previous = F.lag("valid_to").over(window).eqNullSafe(F.col(BATCH_TS))
    is_in_next = (F.lead(BATCH_TS).over(window) == F.col("valid_to")).eqNullSafe(True)
    opens_version = ~(was_in_previous & F.lag(values).over(window).eqNullSafe(values))
    closes_version = ~(is_in_next & F.lead(values).over(window).eqNullSafe(values))
    flagged = snapshot_records.withColumns(
        {"_opens": opens_version, "_closes": closes_version, "_in_next": is_in_next}
    )

    is_expired = F.col("valid_to").isNotNull()
    return (
        flagged.withColumn(
            "valid_from", F.max(F.when(F.col("_opens"), F.col(BATCH_TS))).over(window)
        )
        .filter("_closes")
        .withColumn("is_active", ~is_expired)
        .withColumn(
            "end_reason",
            F.when(F.col("_in_next"), "changed").when(is_expired, "removed"),
        )
        .drop("_opens", "_closes", "_in_next")
    )


def with_previous(
    records: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate records and add a `previous` struct with the tracked values from the key's prior delivery."""
    previous = F.lag(F.struct(*tracked_cols)).over(_delivery_order_window(key))
    return deduplicate_per_delivery(records, key).withColumn("previous", previous)


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    on: dict[str, str],
    as_of: Column,
    how: str = "inner",
) -> DataFrame:
    """Point-in-time join to the version valid at `as_of`. A key's first version also covers earlier times.

    Joining on the key alone would compare every row of a hot key with every one of its versions. Instead,
    versions are grouped into fixed-size pages: the join finds the page and a binary search finds the version.
    """
    keys = list(on.values())
    value_cols = history.drop(*keys, *VALIDITY_COLUMNS).columns
    start = F.col("_from")
    end = F.col("_to")
    versions = F.col("_versions")
    in_range = (start.isNull() | (start <= as_of)) & (end.isNull() | (as_of < end))
    index = find_first_false_index(
        lambda i: F.get(versions, i + 1)["valid_from"] <= as_of, _VERSIONS_PER_PAGE
    )
    version = F.get(versions, F.when(F.size(versions) > 1, index).otherwise(0))
    joined = lookup(
        df, _pages(history, keys, value_cols), on, how, where=in_range
    ).withColumn("_version", version)
    return joined.select(
        *df.columns, *[F.col("_version")[name].alias(name) for name in value_cols]
    )


def _pages(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("valid_from"))
    pages = history.withColumn(
        "_page", F.ceil(row_number / _VERSIONS_PER_PAGE)
    ).groupBy(*keys, "_page")
    return pages.agg(
        F.sort_array(F.collect_list(F.struct("valid_from", *value_cols))).alias(
            "_versions"
        ),
        F.when(F.col("_page") > 1, F.min("valid_from")).alias("_from"),
        F.max_by("valid_to", "valid_from").alias("_to"),
    )


def _delivery_order_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy(BATCH_TS)


def _versions(records: DataFrame, key: str, tracked_cols: Sequence[str]) -> DataFrame:
    window = _delivery_order_window(key)
    values = F.struct(key, *tracked_cols)
    opens_version = ~F.lag(values).over(window).eqNullSafe(values)
    return (
        records.withColumn("_opens", opens_version)
        .filter("_opens")
        .drop("_opens")
        .withColumns(
            {"valid_from": F.col(BATCH_TS), "valid_to": F.lead(BATCH_TS).over(window)}
        )
        .withColumn("is_active", F.col("valid_to").isNull())
    )
