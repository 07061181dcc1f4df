"""End-to-end tests for the CLI commands."""

import inspect
import json
import shutil
from datetime import date

import pytest

from tests.helpers import assert_matches_sql, calendar_day, item, rows_of, run_sql, sale
from tillhouse.cli import discover_reports, main
from tillhouse.defaults import AS_OF, report_dates
from tillhouse.plans.monthly_sales import MART_COLUMNS
from tillhouse.rehearsals.daily import DASHBOARD_SQL
from tillhouse.rehearsals.feeds import MERGED_FACT_SQL
from tillhouse.rehearsals.gold import MONTHLY_SALES_SQL
from tillhouse.rehearsals.silver import QUARANTINE_SQL
from tillhouse.reports.revenue import ROLLUP_SQL
from tillhouse.schema import CUSTOMERS, DAILY_SOURCES, CORE_LINE_COLUMNS, SALES
from tillhouse.sources.lakehouse import GOLD, SILVER

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(lake, capsys):
    def run_command(*args: str) -> dict:
        main([*args, "--root", lake.root, "--prefix", lake.prefix])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_load_maintenance_and_repair_commands_end_to_end(
    spark, lake, messy, run, tmp_path
):
    source_args = ("--source-folder", messy)
    daily_args = ("daily", *source_args, "--as-of", "2025-01-01")

    def read_table(layer: str, name: str):
        return spark.table(f"{lake.prefix}{layer}.{name}")

    assert all(run(*daily_args, "--cutoff", "2024-12-01").values())
    assert run("pending", *source_args)["sources"][0]["pending_deliveries"] == 3
    assert all(run(*daily_args).values())
    assert_matches_sql(read_table(GOLD, "executive_dashboard"), messy, DASHBOARD_SQL)
    assert run("quarantine")["records"] == run_sql(messy, QUARANTINE_SQL).num_rows
    assert not any(run("late", *source_args).values())
    assert run("backfill", "--month", "2024-09")["touched_lines"] > 0

    weekly_result = run("weekly")
    assert weekly_result["clustered_partitions"] > 0
    assert (
        list(weekly_result["compacted_ledgers"].values())
        == [{"files_before": 2, "files_after": 1}] * 4
    )

    run("report", "sales_rollup", "--output", str(tmp_path / "rollup"))
    assert_matches_sql(spark.read.parquet(str(tmp_path / "rollup")), messy, ROLLUP_SQL)
    assert_matches_sql(
        spark.table(run("restate")["table"]).select(*MART_COLUMNS),
        messy,
        MONTHLY_SALES_SQL,
    )

    assert (
        run("feed", *source_args) == run("receipts", *source_args) == {"written": True}
    )
    merged_sql = f"SELECT * EXCLUDE merge_action FROM ({MERGED_FACT_SQL})"
    assert_matches_sql(
        read_table(SILVER, SALES.name).select(*CORE_LINE_COLUMNS), messy, merged_sql
    )
    assert run("audit")["differing_rows"] > 0
    pre_feed_version = max(
        int(number)
        for number, version in run("versions").items()
        if "feed_watermark" not in version
    )
    assert (
        run("restore", "--version", str(pre_feed_version))["version"]
        == pre_feed_version + 2
    )
    audit_result = run("audit")
    assert (len(audit_result["tables"]), audit_result["differing_rows"]) == (10, 0)


def test_daily_loads_renamed_catalog_sources_without_batch_metadata(
    spark, lake, messy, run
):
    namespace = f"{lake.prefix}sources"
    spark.sql(f"CREATE DATABASE {namespace}")
    for source in DAILY_SOURCES:
        name = "customer" if source == CUSTOMERS else source.name
        query = f"SELECT * EXCEPT (record_id, batch_ts) FROM parquet.`{messy}/{source.name}.parquet`"
        spark.sql(f"CREATE VIEW {namespace}.{name} AS {query}")
    written = run(
        "daily",
        "--source-namespace",
        namespace,
        "--source-name",
        "store_customer=customer",
        "--unstamped",
    )
    assert len(written) == 10 and all(written.values())
    assert rows_of(
        spark.table(f"{lake.prefix}silver.store_customer")
        .select("is_active")
        .distinct()
    ) == [(True,)]


def test_stream_processes_available_files_and_stops(messy, run, tmp_path):
    (tmp_path / SALES.name).mkdir()
    shutil.copy(f"{messy}/{SALES.name}.parquet", tmp_path / SALES.name)
    assert [
        run("stream", "ledger", "--landing", str(tmp_path))["batches"] for _ in range(2)
    ] == [1, 0]


def test_stream_reads_dimensions_from_lakehouse(spark, lake, messy, run, tmp_path):
    (tmp_path / SALES.name).mkdir()
    shutil.copy(f"{messy}/{SALES.name}.parquet", tmp_path / SALES.name)
    run("daily", "--source-folder", messy)
    run("stream", "monthly-sales", "--landing", str(tmp_path))
    live_sales_df = spark.table(f"{lake.prefix}gold.live_monthly_sales")
    assert_matches_sql(live_sales_df.select(*MART_COLUMNS), messy, MONTHLY_SALES_SQL)


def test_report_as_of_date_defaults_to_today(spark, run, sources, tmp_path):
    days = ["2024-06-10", "2025-02-10"]
    sales = [sale(day=day, ticket=ticket) for ticket, day in enumerate(days)]
    run(
        "daily",
        "--source-folder",
        sources(store_sales=sales, date_dim=list(map(calendar_day, days))),
    )
    for index, (as_of_args, expected_spend) in enumerate(
        [((), 2), (("--as-of", "2025-02-10"), 2), (("--as-of", "2025-02-09"), 1)]
    ):
        run(
            "report",
            "customer_rfm",
            "--output",
            str(tmp_path / f"rfm{index}"),
            *as_of_args,
        )
        assert (
            spark.read.parquet(str(tmp_path / f"rfm{index}")).first().monetary
            == expected_spend
        )


def test_auxiliary_tables_persist_and_last_purchases_reflect_calendar_corrections(
    spark, lake, run, sources
):
    days = [
        calendar_day("2024-06-10"),
        calendar_day("2024-06-10", "2024-08-01", d_date=date(2024, 6, 12)),
    ]
    source_args = (
        "--source-folder",
        sources(store_sales=[sale()], store_item=[item(1)], date_dim=days),
    )
    for cutoff, day in (("2024-08-01", 10), ("2024-09-01", 12)):
        run("daily", *source_args, "--cutoff", cutoff)
        assert [run("last-purchases")["written"] for _ in range(2)] == [True, False]
        assert rows_of(spark.table(f"{lake.prefix}gold.customer_last_purchase")) == [
            (1, date(2024, 6, day))
        ]
    assert [
        spark.table(run(command)["table"]).count()
        for command in ("lookup", "buyer-sketches")
    ] == [1, 1]


def test_cli_overrides_all_report_date_defaults():
    for report in discover_reports().values():
        for name, parameter in inspect.signature(report).parameters.items():
            default = (
                parameter.default[0]
                if isinstance(parameter.default, tuple)
                else parameter.default
            )
            assert not isinstance(default, date) or name in report_dates(AS_OF)
