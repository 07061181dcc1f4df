"""Erase the personal data (PII) of long-inactive customers from the ledger, history table and churn mart.

Keys are written to an erasure log first and the tables are masked from that log, so the next run
completes an interrupted erasure. The log is also used to mask data that a source redelivers.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.defaults import CHURN_DAYS, ERASURE_DAYS
from tillhouse.operators.joins import semi_join, anti_join, lookup
from tillhouse.plans.churn import churn_mart
from tillhouse.plans.dimensions import dimension_history, load_dimension
from tillhouse.schema import CUSTOMERS, Source
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.table import Table

ERASED_CUSTOMERS = "erased_customers"

# Maps the churn mart's PII columns to their names in the ledger and history table.
MART_ATTRIBUTES = {
    "first_name": "c_first_name",
    "last_name": "c_last_name",
    "email": "c_email_address",
}


def erase_inactive_customers(
    lake: Lakehouse, as_of: date, days: int = ERASURE_DAYS
) -> list[str]:
    """Null out all attributes of customers whose last order in the churn mart is `days` or more before `as_of`.

    Customers who never ordered are unaffected. All rows, keys, validity periods and watermarks are
    preserved. Only partitions containing data to erase are rewritten.

    Returns the folders that the three tables' current versions do not reference. These may still contain
    erased values, so the erasure is complete only once the lakehouse owner has deleted them. After that,
    earlier table versions cannot be read or restored.
    """
    if days < CHURN_DAYS:
        raise ValueError(
            f"the churn mart knows only customers who have been inactive for {CHURN_DAYS} days"
        )
    ledger = lake.ledger(CUSTOMERS)
    history = dimension_history(lake, CUSTOMERS)
    mart = churn_mart(lake)
    # The history load reads appends from their original files, so process any backlog before those are replaced.
    load_dimension(history, CUSTOMERS.key, ledger.extract)
    keys = _record_erasure(
        lake,
        mart.read().filter(F.datediff(F.lit(as_of), "last_order_date") >= days),
        as_of,
    )

    pii_columns = _personal_columns(ledger.read())
    jobs = [
        partial(_erase_from, table, keys, CUSTOMERS.key, pii_columns)
        for table in (ledger, history)
    ]
    run_concurrently(
        lake.spark,
        [*jobs, partial(_erase_from, mart, keys, "customer_id", list(MART_ATTRIBUTES))],
    )
    return [
        folder for table in (ledger, history, mart) for folder in _stale_paths(table)
    ]


def mask_erased_customers(
    lake: Lakehouse, source: Source, records: DataFrame
) -> DataFrame:
    """Null out the PII of erased customers before it is stored. Other sources pass through unchanged."""
    if (
        source != CUSTOMERS
        or not (erasure_log := lake.stored(SILVER, ERASED_CUSTOMERS)).exists
    ):
        return records
    return _nullify_personal_columns(
        records, erasure_log.read(), CUSTOMERS.key, _personal_columns(records)
    )


def with_erased_flag(
    df: DataFrame, keys: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row's `key` is among the erased `keys`."""
    flags = keys.select(CUSTOMERS.key, F.lit(True).alias(flag_column))
    return lookup(df, flags, {key: CUSTOMERS.key}, "left").fillna({flag_column: False})


def _record_erasure(lake: Lakehouse, inactive: DataFrame, as_of: date) -> DataFrame:
    """Add new keys to the erasure log with their erasure date, and return the full log."""
    erasure_log = lake.table(SILVER, ERASED_CUSTOMERS)
    entries = inactive.select(
        F.col("customer_id").alias(CUSTOMERS.key), F.lit(as_of).alias("erased_on")
    )
    if not erasure_log.exists:
        erasure_log.overwrite(entries)
    elif not (
        new_entries := anti_join(entries, erasure_log.read(), CUSTOMERS.key)
    ).isEmpty():
        erasure_log.overwrite(erasure_log.read().unionByName(new_entries))
    return erasure_log.read()


def _erase_from(
    table: Table, keys: DataFrame, key: str, personal: Sequence[str]
) -> None:
    rows_to_erase = semi_join(
        table.read().dropna("all", subset=personal), keys, {key: CUSTOMERS.key}
    )
    if partitions := table.partitions_of(rows_to_erase):
        table.overwrite_partitions(
            partitions,
            _nullify_personal_columns(
                table.read(partitions=partitions), keys, key, personal
            ),
        )


def _nullify_personal_columns(
    df: DataFrame, keys: DataFrame, key: str, personal: Sequence[str]
) -> DataFrame:
    flagged = with_erased_flag(df, keys, key, "_erased")
    return flagged.withColumns(
        {name: F.when(~F.col("_erased"), F.col(name)) for name in personal}
    ).drop("_erased")


def _personal_columns(records: DataFrame) -> list[str]:
    """Return every customer column except the key, including those not in the declared schema."""
    return [
        name
        for name in records.columns
        if name.startswith("c_") and name != CUSTOMERS.key
    ]


def _stale_paths(table: Table) -> list[str]:
    """List the folders of replaced partitions, change data from past merges and interrupted writes."""
    all_folders = {
        *table.folder.matching("data/*/*"),
        *table.folder.matching("changes/*"),
    }
    return [
        f"{table.folder.path}/{folder}"
        for folder in sorted(all_folders - {*table.current.folders})
    ]
