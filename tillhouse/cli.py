"""Command-line interface for scheduled and manual jobs. Each command prints a JSON summary."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from tillhouse import models, reports
from tillhouse.defaults import ERASURE_DAYS, report_dates
from tillhouse.functions.times import utc_now
from tillhouse.plans.bronze import pending_extract
from tillhouse.plans.churn import churn_mart, update_last_purchases
from tillhouse.plans.consolidation import (
    consolidate_sales,
    publish_sales_by_origin,
    reprocess_month,
)
from tillhouse.plans.daily import control_totals, run_daily
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.feed import load_feed
from tillhouse.plans.maintenance import (
    LOOKUP_COLUMNS,
    TARGET_FILE_BYTES,
    publish_lookup_layout,
    run_weekly,
)
from tillhouse.plans.monthly_sales import (
    mart_drift,
    rebuild_monthly_sales,
    restated_mart,
)
from tillhouse.plans.profiles import refresh_profiles
from tillhouse.plans.receipts import load_receipts
from tillhouse.plans.repairs import recover_late_rows
from tillhouse.plans.sales import refresh_quarantine
from tillhouse.reports.sketches import publish_buyer_sketches
from tillhouse.schema import DAILY_SOURCES, RECEIPTS, SALES, SALES_FEED
from tillhouse.session import current_session
from tillhouse.sources.deliveries import (
    Deliveries,
    as_one_delivery,
    from_catalog,
    from_folder,
)
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.retail import StoredRetail
from tillhouse.streaming import catalogue, churn, monitors, sales

_MEGABYTE = 1024 * 1024

_STREAMS = {
    "ledger": sales.ledger_stream,
    "fact": sales.fact_stream,
    "monthly-sales": sales.monthly_sales_stream,
    "item-history": catalogue.item_history_stream,
    "item-match": catalogue.item_match_stream,
    "churn-alerts": churn.churn_alert_stream,
    "hourly-receipts": monitors.hourly_receipt_stream,
    "reject-rates": monitors.reject_rate_stream,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    print(json.dumps(options.run(options), default=str))


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `reports` and `models` that take `(spark, data_dir)`, keyed by name."""
    module_names = (
        module.name
        for p in (reports, models)
        for module in iter_modules(p.__path__, f"{p.__name__}.")
    )
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _daily(options: Namespace) -> dict:
    """Load new batches through bronze, silver and gold, and refresh the dashboard."""
    lake = _open_lakehouse(options)
    deliveries = _deliveries(options)
    now = utc_now()
    if options.unstamped:
        deliveries = as_one_delivery(deliveries, now)
    written = run_daily(
        lake, deliveries, options.as_of or now.date(), options.cutoff, now
    )
    refresh_dashboard(lake)
    return written


def _weekly(options: Namespace) -> dict:
    """Z-order a table, merge pending corrections into the fact table and compact the ledgers."""
    return asdict(
        run_weekly(
            _open_lakehouse(options),
            options.table,
            options.columns,
            options.target_mb * _MEGABYTE,
        )
    )


def _feed(options: Namespace) -> dict:
    """Merge new batches from the back-office feed into the sales fact table."""
    return {
        "written": load_feed(
            _open_lakehouse(options), _deliveries(options)(SALES_FEED), options.strict
        )
    }


def _receipts(options: Namespace) -> dict:
    """Ingest all new receipt payloads, quarantine invalid ones and store the line items of valid ones."""
    return {
        "written": load_receipts(
            _open_lakehouse(options), _deliveries(options)(RECEIPTS)
        )
    }


def _quarantine(options: Namespace) -> dict:
    """Publish the sales records that fail validation, with their rejection reasons."""
    lake = _open_lakehouse(options)
    table = refresh_quarantine(lake, lake.ledger(SALES).records())
    return {"table": table.name, "records": table.read().count()}


def _stream(options: Namespace) -> dict:
    """Run a streaming job once over the available files, or continuously at a trigger interval."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        _STREAMS[options.job](_open_lakehouse(options), options.landing)
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    return {
        "batches": sum(progress.numInputRows > 0 for progress in query.recentProgress)
    }


def _report(options: Namespace) -> dict:
    """Compute a report or model as of a given date and write it as Parquet."""
    report, dates = discover_reports()[options.name], report_dates(
        options.as_of or utc_now().date()
    )
    dates = {
        name: value
        for name, value in dates.items()
        if name in inspect.signature(report).parameters
    }
    report(current_session(), options.root, **dates).write.parquet(options.output)
    return {"written": options.output, **dates}


def _profiles(options: Namespace) -> dict:
    """Publish customer profiles and churn scores as of a given date."""
    table = refresh_profiles(_open_lakehouse(options), options.as_of)
    return {
        "table": table.name,
        "version": table.current.number,
        "model": table.progress["model"],
    }


def _consolidate(options: Namespace) -> dict:
    """Bring store deliveries, the feed and till receipts into the fact, and publish monthly sales by origin."""
    lake = _open_lakehouse(options)
    consolidate_sales(lake, _deliveries(options))
    return {"table": publish_sales_by_origin(lake).name}


def _lookup(options: Namespace) -> dict:
    """Publish a copy of the sales lines clustered for item or customer lookups across all dates."""
    lake = _open_lakehouse(options)
    return {
        "table": publish_lookup_layout(
            lake, StoredRetail.of(lake).lines(), options.files
        ).name
    }


def _last_purchases(options: Namespace) -> dict:
    """Incrementally update each customer's last order date."""
    return {"written": update_last_purchases(_open_lakehouse(options))}


def _buyer_sketches(options: Namespace) -> dict:
    """Publish distinct-buyer sketches by month and category, which can be merged into counts for any period."""
    lake = _open_lakehouse(options)
    return {"table": publish_buyer_sketches(lake, StoredRetail.of(lake)).name}


def _late(options: Namespace) -> dict:
    """Load late-arriving rows from already processed batches through all layers, and count them."""
    lake = _open_lakehouse(options)
    return recover_late_rows(
        lake,
        _deliveries(options),
        date.fromisoformat(churn_mart(lake).progress["as_of"]),
    )


def _backfill(options: Namespace) -> dict:
    """Reprocess one month of the sales fact table from its ledgers, keeping feed corrections and receipt lines."""
    return {
        "touched_lines": reprocess_month(
            _open_lakehouse(options), options.month
        ).count()
    }


def _erase(options: Namespace) -> dict:
    """Erase the personal data of long-inactive customers, and list the old folders that must be deleted manually."""
    as_of = options.as_of or utc_now().date()
    return {
        "folders_to_delete": erase_inactive_customers(
            _open_lakehouse(options), as_of, options.days
        )
    }


def _versions(options: Namespace) -> dict:
    """List a table's version history to help choose a version to restore."""
    table = _open_lakehouse(options).stored(*options.table)
    versions = map(table.version, range(1, table.current.number + 1))
    return {
        v.number: {"operation": v.operation, "made_at": v.made_at, **v.progress}
        for v in versions
    }


def _restore(options: Namespace) -> dict:
    """Restore a table and its watermark to an earlier version."""
    table = _open_lakehouse(options).table(*options.table)
    table.restore(options.version)
    return {"table": table.name, "version": table.current.number}


def _restate(options: Namespace) -> dict:
    """Publish the monthly sales of all time under each item's current category."""
    lake = _open_lakehouse(options)
    mart = restated_mart(lake)
    rebuild_monthly_sales(mart, StoredRetail.of(lake))
    return {"table": mart.name, "version": mart.current.number}


def _pending(options: Namespace) -> dict:
    """Show each ledger's watermark and its backlog of unprocessed source data."""
    lake = _open_lakehouse(options)
    deliveries = _deliveries(options)
    extracts = (
        pending_extract(source, deliveries(source), lake.ledger(source).watermark)
        for source in DAILY_SOURCES
    )
    return {"sources": [extract.first().asDict() for extract in extracts]}


def _audit(options: Namespace) -> dict:
    """Total each table, and count the rows in which the monthly sales mart differs from a recomputation."""
    lake = _open_lakehouse(options)
    table_totals = [row.asDict() for row in control_totals(lake).collect()]
    return {"tables": table_totals, "differing_rows": mart_drift(lake).count()}


def _open_lakehouse(options: Namespace) -> Lakehouse:
    return Lakehouse(current_session(), options.root, options.prefix).set_up()


def _deliveries(options: Namespace) -> Deliveries:
    if options.source_folder:
        return from_folder(current_session(), options.source_folder)
    table_names = dict(pair.split("=") for pair in options.source_name)
    return from_catalog(current_session(), options.source_namespace, table_names)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="Run the jobs of a retail lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    lake = _lake_options()
    source = _source_options()
    table = _table_options()
    day = _day_options()

    def add_cmd(
        name: str, handler: Callable[[Namespace], dict], *parents: ArgumentParser
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[lake, *parents],
        )
        sub.set_defaults(run=handler)
        return sub

    daily = add_cmd("daily", _daily, source, day)
    daily.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="load only deliveries from before this time",
    )
    daily.add_argument(
        "--unstamped",
        action="store_true",
        help="take the whole of each source as one delivery",
    )

    weekly = add_cmd("weekly", _weekly, table)
    weekly.add_argument(
        "--columns", nargs="+", default=LOOKUP_COLUMNS, help="columns to cluster by"
    )
    weekly.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // _MEGABYTE,
        help="file size to aim for",
    )

    add_cmd("feed", _feed, source).add_argument(
        "--strict", action="store_true", help="fail on a value that misfits"
    )
    add_cmd("receipts", _receipts, source)
    add_cmd("consolidate", _consolidate, source)
    add_cmd("quarantine", _quarantine)
    add_cmd("profiles", _profiles, day)
    add_cmd("last-purchases", _last_purchases)
    add_cmd("buyer-sketches", _buyer_sketches)
    add_cmd("lookup", _lookup).add_argument(
        "--files", type=int, default=64, help="number of equally full files"
    )

    stream = add_cmd("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder that holds a folder of Parquet files per source",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch as often as '1 minute'",
    )

    report = add_cmd("report", _report, day)
    report.add_argument(
        "name",
        choices=sorted(discover_reports()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    report.add_argument("--output", required=True, help="new folder for the result")

    add_cmd("late", _late, source)
    add_cmd("backfill", _backfill).add_argument(
        "--month", type=_month, required=True, metavar="YYYY-MM"
    )
    add_cmd("erase", _erase, day).add_argument(
        "--days", type=int, default=ERASURE_DAYS, help="days without an order"
    )
    add_cmd("versions", _versions, table)
    add_cmd("restore", _restore, table).add_argument(
        "--version", type=int, required=True
    )
    add_cmd("restate", _restate)
    add_cmd("pending", _pending, source)
    add_cmd("audit", _audit)
    return parser


def _lake_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--root", required=True, help="storage folder of the lakehouse")
    parser.add_argument(
        "--prefix", default="", help="put before the namespaces bronze, silver and gold"
    )
    return parser


def _source_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source-folder", help="folder that holds <source>.parquet"
    )
    source_group.add_argument(
        "--source-namespace", help="catalog namespace that holds the source tables"
    )
    parser.add_argument(
        "--source-name", action="append", default=[], metavar="SOURCE=TABLE"
    )
    return parser


def _table_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--table",
        type=_layer_and_name,
        default=(SILVER, SALES.name),
        metavar="LAYER.NAME",
    )
    return parser


def _day_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to speak for; by default today",
    )
    return parser


def _layer_and_name(text: str) -> tuple[str, str]:
    layer, name = text.split(".")
    return layer, name


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
