"""Tests for stream recovery from failures between a table write and the micro-batch commit."""

import json
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_matches_sql,
    calendar_day,
    days_before,
    item,
    rows_of,
    run_sql,
    sale,
)
from tillhouse.defaults import AS_OF
from tillhouse.operators.joins import union_all
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.bronze import SALES_LEDGER_SQL
from tillhouse.rehearsals.daily import InjectedFailure
from tillhouse.rehearsals.gold import MONTHLY_SALES_SQL
from tillhouse.rehearsals.silver import SALES_FACT_SQL
from tillhouse.rehearsals.streams import (
    ITEM_MATCHES_SQL,
    ITEM_PRICE_HISTORY_SQL,
    REJECT_RATES_SQL,
    ACTIVITY_SESSIONS_SQL,
    stream_receipt_hourly,
)
from tillhouse.schema import ITEMS, RECEIPTS, SALES
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.retail import Retail
from tillhouse.sources.table import Table
from tillhouse.streaming import catalogue, churn, monitors, sales
from tillhouse.streaming.runner import StreamingJob


def run_with_failures(
    lake: Lakehouse, job: StreamingJob, data_dir: str, landing_dir: Path
) -> None:
    """Stream the rows in two out-of-order batches. In the second, inject one failure after each table's write."""
    failed_tables = set()

    def fail_once(step: str, table: str) -> None:
        if step == "recorded" and table not in failed_tables:
            failed_tables.add(table)
            raise InjectedFailure(table)

    def write_input_batch(batch_id: int) -> None:
        for source in (SALES, ITEMS, RECEIPTS):
            rows = pq.read_table(f"{data_dir}/{source.name}.parquet")
            (landing_dir / source.name).mkdir(exist_ok=True)
            pq.write_table(
                rows[batch_id::2], landing_dir / source.name / f"{batch_id}.parquet"
            )

    def try_run_stream(target_lake: Lakehouse) -> bool:
        with suppress(StreamingQueryException):
            job(target_lake, str(landing_dir)).trigger(
                availableNow=True
            ).start().awaitTermination()
            return True
        return False

    write_input_batch(0)
    assert try_run_stream(lake)
    write_input_batch(1)
    failure_count = next(
        attempt
        for attempt in range(4)
        if try_run_stream(replace(lake, listener=fail_once))
    )
    assert failure_count == len(failed_tables) > 0


@pytest.fixture
def check(lake, messy, tmp_path):
    def run_and_compare(job: StreamingJob, get_table, expected_sql: str) -> None:
        run_with_failures(lake, job, messy, tmp_path)
        actual_df = lake.spark.table(get_table(lake).name)
        assert_matches_sql(
            actual_df.select(run_sql(messy, expected_sql).column_names),
            messy,
            expected_sql,
        )

    return run_and_compare


def test_ledger_stream_writes_each_row_exactly_once(check):
    check(sales.ledger_stream, lambda lake: lake.ledger(SALES), SALES_LEDGER_SQL)


def test_fact_stream_ignores_stale_updates(check):
    check(sales.fact_stream, sales_fact, SALES_FACT_SQL)


def test_monthly_sales_stream_does_not_double_count_revenue(spark, messy, check):
    job = partial(sales.monthly_sales_stream, dimensions=Retail(spark, messy))
    check(job, sales.live_monthly_sales, MONTHLY_SALES_SQL)


def test_item_history_handles_out_of_order_records(check):
    check(
        catalogue.item_history_stream,
        catalogue.item_price_history,
        ITEM_PRICE_HISTORY_SQL,
    )


def test_sales_match_best_item_record_regardless_of_arrival_order(check):
    check(catalogue.item_match_stream, catalogue.sales_item_matches, ITEM_MATCHES_SQL)


def test_late_sales_merge_activity_sessions(spark, messy, check):
    job = partial(
        churn.churn_alert_stream, dimensions=Retail(spark, messy), as_of=AS_OF
    )
    check(job, churn.customer_spells, ACTIVITY_SESSIONS_SQL)


def test_reject_rate_stream_resumes_from_saved_state(check):
    check(monitors.reject_rate_stream, monitors.reject_rates, REJECT_RATES_SQL)


def test_hourly_receipts_match_run_without_failures(spark, lake, messy, tmp_path):
    run_with_failures(lake, monitors.hourly_receipt_stream, messy, tmp_path)
    expected_df = stream_receipt_hourly(spark, messy)
    assert (
        rows_of(monitors.hourly_receipts(lake).read().select(expected_df.columns))
        == rows_of(expected_df)
        != []
    )


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, lake, messy):
    batch_df = Retail(spark, messy).records(SALES)
    sales.append_batch(lake, batch_df, 5)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        sales.append_batch(lake, batch_df, 0)


def test_session_is_marked_churned_after_inactivity_even_on_empty_batch(
    spark, lake, sources
):
    last_visit = days_before("2025-01-01", 120)
    retail = Retail(
        spark,
        sources(
            store_sales=[sale(day=last_visit)], date_dim=[calendar_day(last_visit)]
        ),
    )
    activity_df = retail.records(SALES).selectExpr(
        "ss_customer_sk AS customer_id", "ss_sold_date_sk"
    )
    for batch_id, (batch_df, as_of) in enumerate(
        [(activity_df, date(2024, 12, 31)), (activity_df.limit(0), AS_OF)]
    ):
        churn.follow_batch(lake, retail, as_of, batch_df, batch_id)
        assert rows_of(churn.customer_spells(lake).read().select("churned")) == [
            (as_of == AS_OF,)
        ]


def test_monthly_sales_retracts_from_original_group_and_handles_late_items(
    spark, lake, sources
):
    days = [calendar_day("2024-06-10")]
    first = sources(
        store_sales=[sale(quantity=5), sale(item=2, quantity=7)],
        store_item=[item(1)],
        date_dim=days,
    )
    updated_items = [item(1, category="Books"), item(2, category="Food")]
    second = sources(
        store_sales=[sale("2024-08-01", quantity=2)],
        store_item=updated_items,
        date_dim=days,
    )
    for batch_id, (folder, totals) in enumerate(
        [(first, [("Toys", 5)]), (second, [("Books", 2), ("Food", 7)])]
    ):
        sales.book_batch(
            lake, Retail(spark, folder), Retail(spark, folder).records(SALES), batch_id
        )
        mart_df = sales.live_monthly_sales(lake).read()
        assert (
            rows_of(mart_df.select("product_category", "total_quantity_sold")) == totals
        )


@pytest.mark.parametrize(
    "job", ["monthly sales", "receipts", "spells", "item history", "item match"]
)
def test_small_batch_reads_only_affected_state_partitions(
    spark, lake, sources, monkeypatch, job
):
    # Eight keys in separate key ranges, delivered a year apart. The payloads are synthetic.
    keys = {i << 16: f"{2017 + i}-07-01" for i in range(8)}
    receipt = {"sold_at": "2024-06-10T10:00:00", "lines": [{}]}
    folder = sources(
        store_sales=[
            sale(day, item=key, ticket=key, customer=key) for key, day in keys.items()
        ],
        store_item=[item(key, day) for key, day in keys.items()],
        date_dim=[calendar_day("2024-06-10")],
        receipt_payloads=[
            {"payload": json.dumps(receipt | {"ss_ticket_number": key})} for key in keys
        ],
    )
    retail = Retail(spark, folder)

    def run_batch(batch_id: int, condition: str) -> None:
        df, items_df, payloads_df = (
            retail.records(source).filter(condition)
            for source in (SALES, ITEMS, RECEIPTS)
        )
        combined_df = union_all(
            [
                df.selectExpr("record_id AS sale_record_id", "ss_item_sk", "batch_ts"),
                items_df,
            ]
        )
        {
            "monthly sales": partial(sales.book_batch, lake, retail, df),
            "receipts": partial(monitors.total_receipt_batch, lake, payloads_df),
            "spells": partial(
                churn.follow_batch,
                lake,
                retail,
                AS_OF,
                df.withColumn("customer_id", df.ss_item_sk),
            ),
            "item history": partial(catalogue.version_batch, lake, items_df),
            "item match": partial(catalogue.match_batch, lake, combined_df),
        }[job](batch_id)

    run_batch(0, "true")
    read_stats, original_read = [], Table.read

    def read_spy(table: Table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        read_stats.append((len(df.inputFiles()), len(table.current.folders)))
        return df

    monkeypatch.setattr(Table, "read", read_spy)
    for batch_id in (1, 2):
        run_batch(batch_id, f"record_id = {batch_id}")
    assert (
        max(
            num_files
            for num_files, num_partitions in read_stats
            if num_partitions == len(keys)
        )
        == 1
    )
