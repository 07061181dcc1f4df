"""Test loading and repairing the sales fact table."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    at,
    date_key,
    create_dataframe,
    sort_rows,
    rows_of,
    sale,
)
from tillhouse.operators.changes import always, with_sign
from tillhouse.operators.watermark import make_extractor
from tillhouse.plans.repairs import backfill_dates
from tillhouse.plans.sales import load_sales, sales_fact
from tillhouse.rehearsals.silver import WEEK_OF_LOADS_SQL, sales_week_of_loads
from tillhouse.rehearsals.staging import build_fact
from tillhouse.schema import LINE_KEY, SALE_DATE_KEY, SALES, SILVER_TS
from tillhouse.sources.deliveries import read_with_schema
from tillhouse.sources.fact import SalesFact
from tillhouse.sources.ledger import with_ingestion_timestamp

LATER, PAUSE = "2024-08-01", date(2024, 7, 15)
LINE_COLUMNS = "ss_ticket_number bigint, ss_item_sk bigint, ss_quantity int, ss_sold_date_sk bigint"


@pytest.mark.parametrize(
    "cutoffs", [[None], [PAUSE, None]], ids=["one load", "two loads"]
)
def test_load_keeps_latest_valid_record_per_line(lake, sources, cutoffs):
    cases = {
        "a void does not remove": [
            sale(ticket=1, quantity=5),
            sale(LATER, ticket=1, quantity=0),
        ],
        "delivery beats record id": [
            sale(LATER, ticket=2, quantity=7),
            sale(ticket=2, quantity=1),
        ],
        "record id breaks a tie": [
            sale(ticket=3, quantity=1),
            sale(ticket=3, quantity=2),
        ],
        "null tickets match": [
            sale(ticket=None),
            sale(LATER, ticket=None, quantity=3, paid=None),
        ],
        "the date moves": [sale(ticket=4), sale(LATER, ticket=4, day="2024-06-11")],
        "never valid": [
            sale(ticket=5, customer=None),
            sale(ticket=5, day=None),
            sale(ticket=5, ss_sales_price=None),
        ],
    }
    fact = build_fact(
        lake,
        sources(store_sales=[row for rows in cases.values() for row in rows]),
        cutoffs,
    )
    day_key = date_key("2024-06-10")
    paid = Decimal("1.00")
    assert rows_of(
        fact.read().select(
            "ss_ticket_number", "ss_quantity", "ss_net_paid", SALE_DATE_KEY
        )
    ) == [
        (None, 3, None, day_key),
        (1, 5, paid, day_key),
        (2, 7, paid, day_key),
        (3, 2, paid, day_key),
        (4, 1, paid, day_key + 1),
    ]
    assert fact.current.partition_by == [SALE_DATE_KEY]


def test_invalid_rows_advance_watermark_and_rerun_is_noop(spark, lake, sources):
    folder = sources(store_sales=[sale(), sale(LATER, quantity=-1)])
    fact = build_fact(lake, folder, [PAUSE, None])
    assert (fact.current.number, fact.watermark) == (2, at(LATER))
    assert not load_sales(
        fact,
        make_extractor(
            with_ingestion_timestamp(read_with_schema(spark, folder, SALES))
        ),
    )
    assert sales_fact(lake).current.number == 2


def test_load_enforces_schema_types_and_preserves_extra_columns(spark, lake, sources):
    sales_df = read_with_schema(
        spark, sources(store_sales=[sale()]), SALES
    ).withColumns(
        {
            "ss_item_sk": F.lit(" 12 "),
            "ss_customer_sk": F.lit(3),
            "ss_net_paid": F.lit(2.505),
            "ss_tax": F.lit("x"),
        }
    )
    fact = sales_fact(lake)
    load_sales(fact, make_extractor(sales_df), run_ts=at("2024-07-02"))
    assert SALES.types.items() <= dict(fact.read().dtypes).items()
    assert rows_of(
        fact.read().select("ss_item_sk", "ss_net_paid", "ss_tax", SILVER_TS)
    ) == [(12, Decimal("2.51"), "x", at("2024-07-02"))]


def test_load_fails_on_decimal_overflow(spark, lake, sources):
    sales_df = read_with_schema(spark, sources(store_sales=[sale()]), SALES)
    with pytest.raises(Exception, match="ss_net_paid does not fit"):
        load_sales(
            sales_fact(lake),
            make_extractor(
                sales_df.withColumn("ss_net_paid", F.col("ss_net_paid") * 100000)
            ),
        )
    assert not sales_fact(lake).exists


def test_incremental_load_writes_changes_without_rewriting_partitions(lake, sample):
    fact = build_fact(lake, sample("0.001"), [date(2024, 12, 25), None])
    assert fact.current.folders == fact.version(1).folders
    assert 0 < fact.changes_since(1).count() < fact.read().count() / 10


def test_load_after_restore_reapplies_rolled_back_rows(lake, messy):
    fact = build_fact(lake, messy, [date(2024, 12, 1), None])
    fact.restore(1)
    reloaded = build_fact(lake, messy)
    assert reloaded.current.number == 4
    assert rows_of(reloaded.read().drop(SILVER_TS)) == rows_of(
        fact.read(2).drop(SILVER_TS)
    )


def test_backfill_moves_lines_between_partitions_and_preserves_unrelated_dates(
    spark, lake, sources
):
    backfill_day = "2024-06-10"
    emptied_day = "2024-06-11"
    outside_day = "2024-05-01"
    unrelated_day = "2024-04-01"
    folder = sources(
        store_sales=[
            sale(ticket=1, day=emptied_day),
            sale(LATER, ticket=1, day=outside_day),
            sale(ticket=2, day=outside_day),
            sale(LATER, ticket=2, day=backfill_day),
            sale(ticket=3, day=unrelated_day),
            sale(LATER, ticket=3, day=backfill_day),
            sale("2024-09-01", ticket=3, day=outside_day),
        ]
    )
    fact = build_fact(lake, folder, [PAUSE])
    ledger_df = with_ingestion_timestamp(read_with_schema(spark, folder, SALES))
    unchanged_partition = fact.current.partitions[str(date_key(unrelated_day)),]
    for _ in range(2):
        backfill_dates(fact, ledger_df, [date_key(backfill_day), date_key(emptied_day)])
        assert rows_of(fact.read().select("ss_ticket_number", SALE_DATE_KEY)) == [
            (1, date_key(outside_day)),
            (2, date_key(backfill_day)),
            (3, date_key(unrelated_day)),
        ]
    assert (
        unchanged_partition in fact.current.folders and len(fact.current.folders) == 3
    )
    assert fact.watermark == at("2024-07-01")


def test_backfill_drops_empty_partition_while_other_corrections_are_pending(
    spark, lake, sources
):
    emptied_day = "2024-06-10"
    destination_day = "2024-05-01"
    unrelated_day = "2024-04-01"
    moved_sales = [sale(day=emptied_day), sale("2024-09-01", day=destination_day)]
    corrected_sales = [
        sale(ticket=2, day=unrelated_day),
        sale(LATER, ticket=2, day=unrelated_day, quantity=5),
    ]
    folder = sources(store_sales=moved_sales + corrected_sales)
    fact = build_fact(lake, folder, [PAUSE, date(2024, 8, 15)])
    unchanged_partition = fact.current.partitions[str(date_key(unrelated_day)),]
    backfill_dates(
        fact,
        with_ingestion_timestamp(read_with_schema(spark, folder, SALES)),
        [date_key(emptied_day)],
    )

    assert fact.current.partitions.keys() == {
        (str(date_key(day)),) for day in (destination_day, unrelated_day)
    }
    assert unchanged_partition in fact.current.folders
    lines_df = spark.table(fact.name).select("ss_quantity", SALE_DATE_KEY)
    assert rows_of(lines_df) == [
        (1, date_key(destination_day)),
        (5, date_key(unrelated_day)),
    ]


def test_random_merges_and_partial_compactions_match_reference_at_every_version(
    spark, lake
):
    rng, fact, lines_by_ticket, expected_by_version = (
        Random(4),
        sales_fact(lake),
        {},
        {},
    )
    for step in range(7):
        tickets = rng.sample([None, 0, 1, -(2**63), 2**63 - 1], 3)
        incoming = {
            ticket: (ticket, 1, step, rng.choice([1, 2, 3, None] if step else [1]))
            for ticket in tickets
        }
        fact.merge(create_dataframe(spark, LINE_COLUMNS, incoming.values()), always)
        lines_by_ticket = {
            ticket: line
            for ticket, line in (lines_by_ticket | incoming).items()
            if line[-1]
        }
        if step in (2, 3):
            fact.settle([(str(step),)])
        if step == 4:
            fact.settle([("1",), ("2",), ("3",)])
        fact.retire_corrections()
        expected_by_version[fact.current.number] = sort_rows(lines_by_ticket.values())
        assert (
            rows_of(spark.table(fact.name)) == expected_by_version[fact.current.number]
        )
    assert len(fact.corrections) == 2
    assert {
        version: rows_of(fact.read(version)) for version in expected_by_version
    } == expected_by_version


def test_files_written_per_load_stay_constant_as_pending_changes_accumulate(
    spark, lake
):
    line_df = create_dataframe(spark, LINE_COLUMNS, [(1, 1, 1, 1)])
    sales_fact(lake).overwrite(line_df)
    fact = SalesFact(sales_fact(lake).folder)
    for ticket in range(2, 103):
        fact.apply(
            with_sign(
                line_df.withColumn("ss_ticket_number", F.lit(ticket).cast("bigint")), 1
            ),
            LINE_KEY,
        )
    assert (fact.folder.usage("data").files, fact.folder.usage("changes").files) == (
        1,
        101,
    )
    assert fact.read().count() == 102


@pytest.mark.parametrize("data", ["messy", "empty"])
def test_daily_loads_are_immediately_visible_and_write_only_changed_rows(
    spark, request, data
):
    loads_df = sales_week_of_loads(spark, request.getfixturevalue(data))
    assert_matches_sql(
        loads_df.drop("rows_written"), request.getfixturevalue(data), WEEK_OF_LOADS_SQL
    )
    assert loads_df.filter(
        "kind = 'daily' AND rows_written != inserted + 2 * replaced"
    ).isEmpty()
