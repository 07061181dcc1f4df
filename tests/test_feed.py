"""Tests for the text sales feed: strict casting, rejected records and upserts into the fact table."""

from decimal import Decimal

import pytest

from tests.helpers import (
    at,
    calendar_day,
    date_key,
    feed_row,
    create_dataframe,
    item,
    rows_of,
    sale,
    settings,
)
from tillhouse.defaults import AS_OF
from tillhouse.operators.quality import try_cast_columns
from tillhouse.plans.daily import run_daily
from tillhouse.plans.feed import FeedRejectedError, feed_rejects, load_feed
from tillhouse.plans.monthly_sales import mart_drift
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.staging import build_fact
from tillhouse.schema import AMOUNT_TYPE, SALES_FEED
from tillhouse.sources.deliveries import from_folder, read_with_schema

# Input strings and their expected cast results, by target type. The malformed inputs are synthetic.
CONVERSIONS = {
    "int": {
        **{
            "+07": 7,
            "-0": 0,
            " \t12\r\n": 12,
            "2147483647": 2**31 - 1,
            "0" * 40 + "1": 1,
        },
        **dict.fromkeys(
            [
                "",
                " ",
                "+",
                "3.0",
                "3.",
                "1e2",
                "1 2",
                "0x1F",
                "٣",
                "\u00a01",
                "\x011",
                "2147483648",
                None,
            ]
        ),
    },
    "bigint": {
        **{"9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(["9223372036854775808", "-9223372036854775809", "7L"]),
    },
    AMOUNT_TYPE: {
        **{
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.00" + "4" + "9" * 50: Decimal("1.00"),
        },
        **{
            ".5": Decimal("0.50"),
            "5.": 5,
            "+1.25E1": Decimal("12.50"),
            "5e-3": Decimal("0.01"),
            "0" * 50 + "3": 3,
        },
        **{
            "99999.994": Decimal("99999.99"),
            "1e-999999999": 0,
            "0e99999999999": 0,
            "1" + "0" * 60 + "e-60": 1,
        },
        **dict.fromkeys(
            [
                "99999.995",
                "1e5",
                "1e999999999",
                "12,50",
                "NaN",
                "Infinity",
                ".",
                "1e",
                "1.0d",
                "",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CONVERSIONS)
def test_strings_are_cast_strictly(spark, kind, ansi):
    expected = CONVERSIONS[kind]
    df = create_dataframe(
        spark, "text string, value string", [(text, text) for text in expected]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cast_rows = try_cast_columns(df, {"value": kind}).collect()
    assert {row.text: row.value for row in cast_rows} == expected
    invalid_inputs = {
        text for text, value in expected.items() if text is not None and value is None
    }
    assert {
        row.text for row in cast_rows if row.failed_columns == "value"
    } == invalid_inputs


def test_feed_overwrites_newer_rows_idempotently_and_preserves_omitted_columns(
    spark, lake, sources
):
    source_dir = sources(
        store_sales=[sale("2024-12-30", quantity=1, ss_store_sk=8)],
        sales_feed=[
            feed_row(ss_quantity="4"),
            feed_row(ss_ticket_number="2"),
            feed_row(ss_quantity="five"),
        ],
    )
    build_fact(lake, source_dir)
    assert [
        load_feed(lake, read_with_schema(spark, source_dir, SALES_FEED))
        for _ in range(2)
    ] == [True, False]
    sales_df = (
        sales_fact(lake).read().select("ss_ticket_number", "ss_quantity", "ss_store_sk")
    )
    assert rows_of(sales_df) == [(1, 4, 8), (2, 1, None)]
    assert sales_fact(lake).watermark == at("2024-12-30")
    assert rows_of(
        feed_rejects(lake).read().select("ss_quantity", "failed_columns")
    ) == [("five", "ss_quantity")]


def test_strict_mode_fails_before_any_table_is_written(spark, lake, sources):
    source_dir = sources(
        store_sales=[sale()],
        sales_feed=[feed_row(), feed_row(ss_item_sk="", ss_net_paid="1,5")],
    )
    build_fact(lake, source_dir)
    with pytest.raises(FeedRejectedError, match="record 2 .* ss_item_sk,ss_net_paid"):
        load_feed(lake, read_with_schema(spark, source_dir, SALES_FEED), strict=True)
    assert (
        sales_fact(lake).current.number == 1
        and not feed_rejects(lake).exists
        and not lake.ledger(SALES_FEED).exists
    )


def test_mart_stays_consistent_when_feed_is_ahead_of_item_dimension(
    spark, lake, sources
):
    source_dir = sources(
        store_sales=[sale()],
        store_item=[item(1), item(1, "2024-11-01", "Games")],
        date_dim=[calendar_day("2024-06-10")],
        sales_feed=[
            feed_row(
                "2024-12-01",
                ss_sold_date_sk=str(date_key("2024-06-10")),
                ss_quantity="4",
            )
        ],
    )
    run_daily(lake, from_folder(spark, source_dir), AS_OF, at("2024-08-01"))
    load_feed(lake, read_with_schema(spark, source_dir, SALES_FEED))
    for cutoff in (at("2024-08-01"), None):
        run_daily(lake, from_folder(spark, source_dir), AS_OF, cutoff)
        assert mart_drift(lake).isEmpty()
