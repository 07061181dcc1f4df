"""Tests for SCD Type 2 histories, checked against a pure Python reference implementation."""

from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, customer, create_dataframe, sort_rows, rows_of
from tests.messy import BATCH_TIMESTAMPS
from tillhouse.operators.history import VALIDITY_COLUMNS, lookup_as_of
from tillhouse.operators.watermark import make_extractor
from tillhouse.plans.daily import load_silver
from tillhouse.plans.dimensions import dimension_history, load_dimension
from tillhouse.plans.repairs import splice_late_deliveries
from tillhouse.rehearsals.staging import load_dimension_from_folder
from tillhouse.schema import BATCH_TS, CUSTOMERS, RECORD_ID
from tillhouse.sources.deliveries import read_with_schema

KEY = CUSTOMERS.key


def reference_history(records) -> list[tuple]:
    deduplicated = {
        (row[KEY], row.batch_ts): row
        for row in sorted(records, key=lambda row: row.record_id)
    }
    versions_by_key = {}
    for row in sorted(deduplicated.values(), key=lambda row: row.batch_ts):
        versions = versions_by_key.setdefault(row[KEY], [])
        if not versions or any(
            row[name] != versions[-1][name] for name in CUSTOMERS.attributes
        ):
            versions.append(row)
    versions_by_key.pop(None, None)
    return sort_rows(
        (
            key,
            row.record_id,
            row.batch_ts,
            next_row and next_row.batch_ts,
            next_row is None,
        )
        for key, versions in versions_by_key.items()
        for row, next_row in pairwise([*versions, None])
    )


def stored(lake, *columns: str) -> list[tuple]:
    return rows_of(dimension_history(lake, CUSTOMERS).read().select(*columns))


@pytest.mark.parametrize(
    "pauses", [[], BATCH_TIMESTAMPS[::4]], ids=["one load", "four loads"]
)
def test_history_is_independent_of_load_boundaries(spark, lake, messy, pauses):
    for cutoff in (*map(at, pauses), None):
        assert load_dimension_from_folder(lake, messy, CUSTOMERS, cutoff)
    assert not load_dimension_from_folder(lake, messy, CUSTOMERS)
    expected = reference_history(read_with_schema(spark, messy, CUSTOMERS).collect())
    assert stored(lake, KEY, RECORD_ID, *VALIDITY_COLUMNS) == expected


def test_only_changes_create_versions_and_closed_partitions_are_not_rewritten(
    lake, sources
):
    july = "2024-07-01"
    august = "2024-08-01"
    september = "2024-09-01"
    reverted = [
        customer(1, july, "A"),
        customer(1, august, None),
        customer(1, september, "A"),
    ]
    unchanged = [customer(2, july), customer(2, september)]
    inserted = [customer(3, september)]
    source_dir = sources(
        store_customer=reverted + unchanged + inserted + [customer(None, september)]
    )
    for cutoff in (at(september), None):
        load_dimension_from_folder(lake, source_dir, CUSTOMERS, cutoff)

    assert stored(lake, KEY, *VALIDITY_COLUMNS) == [
        (1, at(july), at(august), False),
        (1, at(august), at(september), False),
        (1, at(september), None, True),
        (2, at(july), None, True),
        (3, at(september), None, True),
    ]
    history = dimension_history(lake, CUSTOMERS)
    assert history.current.partitions[august,] == history.version(1).partitions[august,]


def test_dimension_key_is_cast_to_bigint(spark, lake, sources):
    customers_df = read_with_schema(
        spark, sources(store_customer=[customer(7)]), CUSTOMERS
    )
    history = dimension_history(lake, CUSTOMERS)
    load_dimension(
        history,
        KEY,
        make_extractor(customers_df.withColumn(KEY, F.col(KEY).cast("string"))),
    )
    assert history.current.columns[KEY] == "bigint"
    assert stored(lake, KEY) == [(7,)]


def test_late_batch_is_detected_and_rebuilds_only_affected_keys(spark, lake, sources):
    on_time = [
        customer(key, batch_ts, "A")
        for key in (1, 2)
        for batch_ts in ("2024-07-01", "2024-10-01")
    ]
    df = read_with_schema(
        spark,
        sources(store_customer=[*on_time, customer(1, "2024-09-01", "B")]),
        CUSTOMERS,
    )
    lake.ledger(CUSTOMERS).ingest(df.filter(F.month(BATCH_TS) != 9))
    load_silver(lake, CUSTOMERS)

    assert [splice_late_deliveries(lake, CUSTOMERS, df) for _ in range(2)] == [
        {"2024-09-01T00:00:00": 1},
        {},
    ]
    assert stored(lake, KEY, RECORD_ID, *VALIDITY_COLUMNS) == reference_history(
        df.collect()
    )
    assert rows_of(
        dimension_history(lake, CUSTOMERS).changes_since(1).select(KEY).distinct()
    ) == [(1,)]
    assert lake.ledger(CUSTOMERS).read().count() == 5


@pytest.mark.parametrize("how", ["left", "inner"])
def test_as_of_lookup_returns_effective_version_for_any_version_count(spark, how):
    def timestamp_at(offset: float) -> datetime:
        return at("2024-01-01") + timedelta(days=offset)

    # Each key's value equals its version count.
    keys = [1, 2, 31, 32, 33, 64, 65, 100]
    versions = [
        (
            key,
            n,
            timestamp_at(n),
            timestamp_at(n + 1) if n + 1 < key else None,
            n + 1 == key,
        )
        for key in keys
        for n in range(key)
    ]
    schema = "id int, n int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean"
    history_df = create_dataframe(spark, schema, versions)
    lookups = [
        (key, half_days / 2) for key in (*keys, 0) for half_days in range(-2, 204)
    ]
    df = create_dataframe(
        spark,
        "key int, at timestamp_ntz",
        [(key, timestamp_at(offset)) for key, offset in lookups],
    )

    joined = [
        (key, timestamp_at(offset), min(max(int(offset), 0), key - 1) if key else None)
        for key, offset in lookups
    ]
    expected = [row for row in joined if row[0] or how == "left"]
    assert rows_of(
        lookup_as_of(df, history_df, {"key": "id"}, F.col("at"), how)
    ) == sort_rows(expected)
