"""Erasing long-inactive customers. All names are made up for the test."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import calendar_day, customer, days_before, local_path, rows_of, sale
from tillhouse.cli import main
from tillhouse.defaults import AS_OF
from tillhouse.plans.daily import run_daily
from tillhouse.plans.erasure import ERASED_CUSTOMERS, erase_inactive_customers
from tillhouse.plans.repairs import splice_late_deliveries
from tillhouse.rehearsals.daily import InjectedFailure, inject_failure_at
from tillhouse.rehearsals.erasure import customer_erasure
from tillhouse.schema import CUSTOMERS
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.lakehouse import BRONZE, SILVER, Lakehouse
from tillhouse.sources.scratch import create_temp_folder

# Customer 1 last ordered exactly at the inactivity cutoff and customer 2 a day later. Customer 3 has no orders.
LAST_ORDER_DATES = {
    1: days_before("2025-01-01", 365),
    2: days_before("2025-01-01", 364),
}
ORDERS = {
    "store_sales": [
        sale(day=day, ticket=key, customer=key) for key, day in LAST_ORDER_DATES.items()
    ],
    "date_dim": list(map(calendar_day, LAST_ORDER_DATES.values())),
}
CUSTOMER_RECORDS = [
    customer(1, name="Gone"),
    customer(1, "2024-08-01", "Renamed"),
    customer(2, name="Recent"),
    customer(3, name="Browser"),
    customer(None, name="Keyless"),
]
RETAINED_NAMES = {"Recent", "Browser", "Keyless", None}


def names_in_files(root: str) -> set[str | None]:
    tables = [
        pq.ParquetFile(file).read().to_pydict()
        for file in local_path(root).rglob("*.parquet")
    ]
    return {
        name
        for table in tables
        for column in ("c_last_name", "last_name")
        for name in table.get(column, [])
    }


def test_erasure_preserves_rows_and_removes_erased_names_from_all_files(spark, sources):
    result_df = customer_erasure(
        spark, sources(store_customer=CUSTOMER_RECORDS, **ORDERS)
    )
    erased_rows = rows_of(
        result_df.filter("erased").select("layer", "c_customer_sk", "c_last_name")
    )
    assert erased_rows == [
        (layer, 1, None) for layer in ("bronze", "bronze", "gold", "silver", "silver")
    ]
    (root,) = {
        file.partition("/bronze/")[0]
        for file in result_df.inputFiles()
        if "/bronze/" in file
    }
    assert result_df.count() == 12 and names_in_files(root) == RETAINED_NAMES


def test_erasure_is_resumable_deletes_no_files_and_applies_to_later_batches(
    spark, sources
):
    root = create_temp_folder(spark)
    lake = Lakehouse.scratch(spark, root)
    read_source = from_folder(spark, sources(store_customer=CUSTOMER_RECORDS, **ORDERS))
    for cutoff in (date(2024, 8, 1), None):
        run_daily(lake, read_source, AS_OF, cutoff)
    with pytest.raises(InjectedFailure):
        erase_inactive_customers(
            inject_failure_at(lake, "written", BRONZE, CUSTOMERS.name), AS_OF
        )
    main(
        [
            "erase",
            "--root",
            lake.root,
            "--prefix",
            lake.prefix,
            "--as-of",
            AS_OF.isoformat(),
        ]
    )

    versions = [table.current for table in lake.tables()]
    superseded_folders = erase_inactive_customers(lake, AS_OF)
    assert [
        table.current for table in lake.tables()
    ] == versions and "Gone" in names_in_files(lake.root)
    for folder in superseded_folders:
        root.discard(folder)

    new_records = [customer(4, name="Late"), customer(1, "2024-09-01", "Renamed")]
    read_source = from_folder(
        spark, sources(store_customer=CUSTOMER_RECORDS + new_records, **ORDERS)
    )
    assert splice_late_deliveries(lake, CUSTOMERS, read_source(CUSTOMERS)) == {
        "2024-07-01T00:00:00": 1
    }
    run_daily(lake, read_source, AS_OF)
    assert names_in_files(lake.root) == RETAINED_NAMES | {"Late"}
    assert spark.table(lake.ledger(CUSTOMERS).name).count() == len(
        CUSTOMER_RECORDS + new_records
    )
    assert rows_of(lake.stored(SILVER, ERASED_CUSTOMERS).read()) == [(1, AS_OF)]


def test_rejects_inactivity_threshold_below_mart_minimum(lake):
    with pytest.raises(ValueError, match="120 days"):
        erase_inactive_customers(lake, AS_OF, days=119)


def test_temp_folder_rejects_deleting_paths_outside_its_root(spark):
    folder = create_temp_folder(spark)
    other_folder = create_temp_folder(spark)
    for path in (
        other_folder.path,
        f"{folder.path}/../{other_folder.path.rpartition('/')[2]}",
    ):
        with pytest.raises(ValueError, match="outside"):
            folder.discard(path)
    assert other_folder.exists()
