"""End-to-end tests for the daily job: mart contents, idempotency, failure recovery and repairs."""

import logging
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    at,
    calendar_day,
    customer,
    days_before,
    item,
    rows_of,
    sale,
)
from tillhouse.defaults import AS_OF
from tillhouse.plans.churn import churn_mart
from tillhouse.plans.daily import control_totals, run_daily
from tillhouse.plans.maintenance import run_weekly
from tillhouse.plans.monthly_sales import (
    MART_COLUMNS,
    MONTHLY_SALES,
    mart_drift,
    monthly_sales_mart,
)
from tillhouse.plans.repairs import recover_late_rows, splice_late_deliveries
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.daily import (
    CONTROL_TOTALS_SQL,
    InjectedFailure,
    daily_batch_restart,
    inject_failure_at,
)
from tillhouse.rehearsals.gold import (
    CUSTOMER_CHURN_SQL,
    gold_customer_churn,
    last_purchase_incremental,
)
from tillhouse.rehearsals.staging import DECEMBER, OCTOBER
from tillhouse.reports.reconciliation import POSTED_MONTHLY_SALES_SQL
from tillhouse.schema import BATCH_TS, DAILY_SOURCES, GOLD_TS, RECORD_ID, SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import as_one_delivery, from_folder
from tillhouse.sources.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from tillhouse.streaming.sales import append_batch

MAY = "2024-05-10"
JUNE = "2024-06-10"
AUGUST = "2024-08-01"


def assert_daily_run_complete(lake: Lakehouse, data_dir: str) -> None:
    spark = lake.spark
    assert_matches_sql(control_totals(lake), data_dir, CONTROL_TOTALS_SQL)
    mart_df = spark.table(monthly_sales_mart(lake).name)
    assert_matches_sql(
        mart_df.select(*MART_COLUMNS), data_dir, POSTED_MONTHLY_SALES_SQL
    )
    assert_matches_sql(spark.table(churn_mart(lake).name), data_dir, CUSTOMER_CHURN_SQL)


def test_mart_reflects_corrections_and_late_arriving_dimensions(spark, lake, sources):
    cases = {
        "sent again": [sale(), sale(AUGUST)],
        "corrected": [
            sale(quantity=5, paid="5.00"),
            sale(AUGUST, quantity=2, paid="2.00"),
        ],
        "moved to May": [sale(), sale(AUGUST, day=MAY)],
        "amount arrives": [sale(paid=None), sale(AUGUST, ticket=2, paid="3.00")],
        "amount withdrawn": [sale(), sale(AUGUST, paid=None)],
        "amounts cancel": [sale(), sale(AUGUST, ticket=2, paid="-1.00")],
        "date is late": [sale(day="2024-04-10")],
    }
    sales = [
        row | {"ss_item_sk": key}
        for key, rows in enumerate(cases.values())
        for row in rows
    ]
    items = [item(key, category=name) for key, name in enumerate(cases)]
    sales += [
        sale(item=20),
        sale(item=21),
        sale(item=21, ticket=2),
        sale(AUGUST, item=21, quantity=4),
        sale(item=22),
    ]
    items += [
        item(20, AUGUST, None),
        item(21, category="old shelf"),
        item(21, AUGUST, "new shelf"),
    ]
    days = [calendar_day(MAY), calendar_day(JUNE), calendar_day("2024-04-10", AUGUST)]
    read_source = from_folder(
        spark, sources(store_sales=sales, store_item=items, date_dim=days)
    )
    first_run_ts = at("2024-07-02")
    second_run_ts = at("2024-08-02")
    run_daily(lake, read_source, AS_OF, at(AUGUST), first_run_ts)
    run_daily(lake, read_source, AS_OF, None, second_run_ts)

    mart = monthly_sales_mart(lake)
    columns = (
        "product_category",
        "sales_month",
        "total_quantity_sold",
        "total_revenue",
        GOLD_TS,
    )
    assert rows_of(mart.read().select(*columns)) == [
        (None, 6, 1, Decimal(1), second_run_ts),
        ("amount arrives", 6, 2, Decimal(3), second_run_ts),
        ("amount withdrawn", 6, 1, None, second_run_ts),
        ("amounts cancel", 6, 2, Decimal(0), second_run_ts),
        ("corrected", 6, 2, Decimal(2), second_run_ts),
        ("date is late", 4, 1, Decimal(1), second_run_ts),
        ("moved to May", 5, 1, Decimal(1), second_run_ts),
        ("new shelf", 6, 4, Decimal(1), second_run_ts),
        ("old shelf", 6, 1, Decimal(1), second_run_ts),
        ("sent again", 6, 1, Decimal(1), first_run_ts),
    ]
    assert mart.current.partition_by == ["sales_year", "sales_month"]


def test_rerun_without_new_data_writes_nothing_even_after_maintenance(
    spark, lake, messy
):
    read_source = from_folder(spark, messy)
    for cutoff in (OCTOBER, DECEMBER):
        assert all(run_daily(lake, read_source, AS_OF, cutoff).values())
    assert not any(run_daily(lake, read_source, AS_OF, DECEMBER).values())

    run_weekly(lake)
    next_day_result = run_daily(lake, read_source, date(2025, 1, 2), DECEMBER)
    assert [name for name, written in next_day_result.items() if written] == [
        "gold.customer_churn_120_days"
    ]
    run_daily(lake, read_source, AS_OF)
    assert_daily_run_complete(lake, messy)


@pytest.mark.parametrize(
    "table",
    [(BRONZE, SALES.name), (SILVER, SALES.name), (GOLD, MONTHLY_SALES)],
    ids=".".join,
)
def test_failed_run_exposes_no_partial_writes_and_resumes(spark, messy, table):
    def assert_recovers_from_failure(step: str) -> None:
        lake = Lakehouse.scratch(spark)
        read_source = from_folder(spark, messy)
        run_daily(lake, read_source, AS_OF, DECEMBER)
        table_name = lake.table(*table).name
        rows_before = rows_of(spark.table(table_name))
        with pytest.raises(InjectedFailure):
            run_daily(inject_failure_at(lake, step, *table), read_source, AS_OF)

        assert rows_of(spark.table(table_name)) == rows_before
        assert (
            table[0] == GOLD
            or monthly_sales_mart(lake).current.number
            == churn_mart(lake).current.number
            == 1
        )
        run_daily(lake, read_source, AS_OF)
        assert_daily_run_complete(lake, messy)

    run_concurrently(
        spark,
        [
            partial(assert_recovers_from_failure, step)
            for step in ("written", "recorded")
        ],
    )


def test_late_arriving_batches_propagate_to_marts(spark, lake, messy):
    read_source = from_folder(spark, messy)
    run_daily(
        lake, lambda source: read_source(source).filter(F.month(BATCH_TS) != 9), AS_OF
    )
    assert not any(run_daily(lake, read_source, AS_OF).values())
    repair_tasks = [
        partial(splice_late_deliveries, lake, source, read_source(source))
        for source in DAILY_SOURCES
    ]
    assert any(run_concurrently(spark, repair_tasks))
    assert not mart_drift(lake).isEmpty()

    run_daily(lake, read_source, AS_OF)
    assert mart_drift(lake).isEmpty()
    assert_daily_run_complete(lake, messy)


def test_late_arriving_item_restates_only_affected_sales(spark, lake, sources):
    sales = [sale(AUGUST, item=key, quantity=key) for key in (1, 2, 3, 4)]
    on_time_items = [item(1), item(2), item(4, "2024-12-01")]
    late_items = [item(key, "2024-07-15", "Books") for key in (1, 3, 99)] + [
        item(4, "2024-10-15", "Games")
    ]
    data_dir = sources(
        store_sales=sales,
        store_item=on_time_items + late_items,
        date_dim=[calendar_day(JUNE)],
    )
    read_source = from_folder(spark, data_dir)
    run_daily(
        lake, lambda source: read_source(source).filter(F.day(BATCH_TS) == 1), AS_OF
    )
    recovered_counts = recover_late_rows(lake, read_source, AS_OF)

    mart = monthly_sales_mart(lake)
    columns = ["product_category", "total_quantity_sold"]
    assert recovered_counts["store_item"] == {
        "2024-07-15T00:00:00": 3,
        "2024-10-15T00:00:00": 1,
    }
    assert rows_of(mart.read().select(columns)) == [
        ("Books", 4),
        ("Games", 4),
        ("Toys", 2),
    ]
    bookings_df = lake.stored(GOLD, "monthly_sales_bookings").read().select(columns)
    assert (mart.current.operation, rows_of(bookings_df)) == (
        "merge",
        [("Books", 4), ("Games", 4), ("Toys", -5)],
    )


def test_out_of_order_streamed_rows_and_partial_batches_load_exactly_once(
    spark, lake, sources
):
    duplicate = sale(AUGUST, ticket=1, record_id=7)
    sales = [
        duplicate,
        duplicate,
        sale(AUGUST, ticket=2),
        sale(ticket=3),
        sale(AUGUST, ticket=4),
    ]
    read_source = from_folder(
        spark,
        sources(store_sales=sales, store_item=[item(1)], date_dim=[calendar_day(JUNE)]),
    )
    run_daily(lake, lambda source: read_source(source).limit(1), AS_OF)
    append_batch(lake, read_source(SALES).filter("ss_ticket_number IN (2, 3)"), 0)
    run_daily(lake, read_source, AS_OF)
    assert sales_fact(lake).read().count() == 3

    recovered_counts = [
        recover_late_rows(lake, read_source, AS_OF)[SALES.name] for _ in range(2)
    ]
    assert recovered_counts == [{"2024-08-01T00:00:00": 2}, {}]
    assert rows_of(lake.ledger(SALES).records().select("ss_ticket_number")) == [
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert rows_of(monthly_sales_mart(lake).read().select("total_quantity_sold")) == [
        (4,)
    ]


def test_restart_scenario_injects_both_failures_without_new_item_batch(
    spark, sources, caplog
):
    caplog.set_level(logging.INFO, "tillhouse.rehearsals")
    daily_batch_restart(
        spark, sources(store_sales=[sale(), sale("2024-12-05")], store_item=[item(1)])
    )
    failures = [
        record.args
        for record in caplog.records
        if record.name == "tillhouse.rehearsals.daily"
    ]
    assert failures == [(BRONZE, SALES.name), (GOLD, MONTHLY_SALES)]


def test_reload_after_restore_does_not_double_count(spark, lake, messy):
    read_source = from_folder(spark, messy)
    for cutoff in (DECEMBER, None):
        run_daily(lake, read_source, AS_OF, cutoff)
    sales_fact(lake).restore(1)
    run_daily(lake, read_source, AS_OF)
    assert_daily_run_complete(lake, messy)


def test_source_without_batch_metadata_supports_daily_full_loads(spark, lake, sources):
    tables = {
        "store_sales": [sale(quantity=3)],
        "store_item": [item(1)],
        "store_customer": [customer(1)],
    }
    read_source = from_folder(spark, sources(date_dim=[calendar_day(JUNE)], **tables))
    for day in ("2025-01-01", "2025-01-02"):
        run_daily(
            lake,
            as_one_delivery(
                lambda source: read_source(source).drop(RECORD_ID, BATCH_TS), at(day)
            ),
            AS_OF,
        )

    assert rows_of(monthly_sales_mart(lake).read().select(*MART_COLUMNS)) == [
        (2024, 6, "Toys", 3, Decimal(1))
    ]
    row_counts_df = control_totals(lake).select("layer", "row_count").distinct()
    assert rows_of(row_counts_df) == [(BRONZE, 2), (GOLD, 1), (SILVER, 1)]


def test_churn_threshold_is_inclusive(spark, sources):
    days = {
        days_inactive: days_before("2025-01-01", days_inactive)
        for days_inactive in (-5, 119, 120, 121)
    }
    data_dir = sources(
        store_sales=[
            sale(day=day, customer=key, ticket=key)
            for key, day in [*days.items(), (999, days[121])]
        ],
        store_customer=[
            *map(customer, days),
            customer(1, name="Old"),
            customer(1, AUGUST, "New"),
        ],
        date_dim=list(map(calendar_day, days.values())),
    )
    assert rows_of(
        gold_customer_churn(spark, data_dir).select(
            "customer_id", "last_name", "churn_status"
        )
    ) == [
        (1, "New", "Never Ordered"),
        (120, "A", "Churned (>120 Days)"),
        (121, "A", "Churned (>120 Days)"),
    ]


def test_correction_can_backdate_or_remove_last_purchase(spark, sources):
    correction_ts = "2024-12-05"
    backdated = [
        sale(ticket=1, customer=1),
        sale(correction_ts, ticket=1, customer=1, day=MAY),
    ]
    reassigned = [sale(ticket=2, customer=2), sale(correction_ts, ticket=2, customer=3)]
    partly_reassigned = [
        sale(ticket=3, customer=4),
        sale(ticket=4, customer=4),
        sale(correction_ts, ticket=4, customer=3),
    ]
    data_dir = sources(
        store_sales=backdated + reassigned + partly_reassigned,
        date_dim=[calendar_day(MAY), calendar_day(JUNE)],
    )
    may, june = map(date.fromisoformat, (MAY, JUNE))
    assert rows_of(last_purchase_incremental(spark, data_dir)) == [
        (1, may),
        (3, june),
        (4, june),
    ]
