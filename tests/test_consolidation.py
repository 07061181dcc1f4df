"""Store deliveries, the feed and till receipts in one fact. The payloads are made up for the tests."""

import json
from datetime import date

from tests.helpers import at, calendar_day, feed_row, item, rows_of, sale
from tillhouse.plans.consolidation import consolidate_sales, reprocess_month
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.feeds import sales_sources_consolidation
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.lakehouse import SILVER

DIMENSIONS = {
    "store_item": [item(1), item(2)],
    "date_dim": [calendar_day("2024-06-10")],
}


def receipt(ticket: int, *lines: tuple[int, int], received: str = "2024-12-02") -> dict:
    """Build a receipt payload row from (item key, quantity) pairs."""
    line_items = [
        {"ss_item_sk": key, "ss_quantity": qty, "ss_sales_price": 1, "ss_net_paid": qty}
        for key, qty in lines
    ]
    payload = {
        "ss_ticket_number": ticket,
        "ss_customer_sk": 1,
        "sold_at": "2024-06-10T10:00:00",
        "lines": line_items,
    }
    return {"received_ts": at(received), "payload": json.dumps(payload)}


FIRST_BATCH = {
    "store_sales": [sale(ss_store_sk=8), sale(ticket=2), sale(ticket=9, quantity=0)],
    "sales_feed": [
        feed_row(ss_quantity="9"),
        feed_row(ss_quantity="x"),
        feed_row(ss_quantity="0"),
    ],
    "receipt_payloads": [
        receipt(2, (1, 50)),
        receipt(3, (1, 2), (1, 3), (1, -1), (2, 4)),
        receipt(4, (1, 5)),
        receipt(5),
    ],
}


def test_source_precedence_is_preserved_across_incremental_loads_and_backfill(
    spark, lake, sources
):
    updated_tables = {
        "store_sales": [
            *FIRST_BATCH["store_sales"],
            sale("2024-12-20", ss_store_sk=8),
            sale("2024-12-20", ticket=4),
        ],
        "receipt_payloads": [
            *FIRST_BATCH["receipt_payloads"],
            receipt(3, (1, 6), received="2024-12-03"),
        ],
    }

    def read_fact_rows() -> list[tuple]:
        columns = (
            "ss_ticket_number",
            "ss_item_sk",
            "ss_quantity",
            "ss_store_sk",
            "origin",
        )
        return rows_of(spark.table(sales_fact(lake).name).select(*columns))

    for tables in (FIRST_BATCH, FIRST_BATCH | updated_tables):
        consolidate_sales(lake, from_folder(spark, sources(**DIMENSIONS, **tables)))
    expected = [
        (1, 1, 9, 8, "feed"),
        (2, 1, 1, None, "store"),
        (3, 1, 6, None, "receipt"),
        (4, 1, 1, None, "store"),
    ]
    assert read_fact_rows() == expected
    version = sales_fact(lake).current.number
    assert reprocess_month(lake, date(2024, 6, 1)).count() == 4
    assert (
        read_fact_rows() == expected
        and sales_fact(lake).changes_since(version).isEmpty()
    )
    assert rows_of(lake.stored(SILVER, "rejected_sales").read()) == [
        ("receipt_payloads", 4, "no_lines"),
        ("sales_feed", 2, "misfit:ss_quantity"),
        ("sales_feed", 3, "bad_quantity"),
        ("store_sales", 3, "bad_quantity"),
    ]


def test_mart_groups_sales_by_origin(spark, sources):
    assert rows_of(
        sales_sources_consolidation(
            spark, sources(**DIMENSIONS, **FIRST_BATCH), date(2024, 6, 1)
        )
    ) == [
        (2024, 6, "Toys", "feed", 1, 9, 1),
        (2024, 6, "Toys", "receipt", 3, 12, 12),
        (2024, 6, "Toys", "store", 1, 1, 1),
    ]


def test_empty_sources_produce_empty_mart(spark, empty):
    assert sales_sources_consolidation(spark, empty).isEmpty()
