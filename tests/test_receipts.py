"""Test JSON receipt processing against a reference implementation using Python's json module."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.helpers import at, sort_rows, rows_of, fetch_sql_rows, write_sources
from tests.messy import generate_messy_tables
from tillhouse.operators.watermark import before
from tillhouse.plans.receipts import load_receipts, receipt_lines, receipt_quarantine
from tillhouse.rehearsals.feeds import receipt_payload_ingest
from tillhouse.rehearsals.streams import stream_receipt_hourly
from tillhouse.reports.deliveries import receipt_schema_drift
from tillhouse.schema import RECEIPTS
from tillhouse.sources.deliveries import read_with_schema

LINE_JSON = '{"ss_item_sk":1,"ss_quantity":2,"ss_sales_price":1.5,"ss_net_paid":3}'
HEADER_FIELDS = '"ss_ticket_number":TICKET,"sold_at":"2024-12-05T14:29:28"'
VALID_PAYLOAD = f'{{{HEADER_FIELDS},"lines":[{LINE_JSON}]}}'


def with_field(name: str, value: str) -> str:
    return f'{VALID_PAYLOAD[:-1]},"{name}":{value}}}'


def with_line_field(name: str, value: str) -> str:
    return with_field("lines", f'[{LINE_JSON},{LINE_JSON[:-1]},"{name}":{value}}}]')


# Synthetic payloads, both valid and deliberately malformed.
PAYLOADS = [
    *(
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\t",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + ",1",
        VALID_PAYLOAD + "]",
        f"[{VALID_PAYLOAD}]",
    ),
    *(
        "",
        "null",
        "7",
        '"text"',
        "{}",
        "<html>",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD[:-1] + ",}",
    ),
    *(
        f'{{"ss_store_sk":"x",{HEADER_FIELDS},"lines":[{{}}],"ss_store_sk":4}}',
        VALID_PAYLOAD.replace("lines", "LINES"),
    ),
    *(
        with_field("ss_ticket_number", value)
        for value in ("null", '"5"', "5.0", "-9223372036854775808")
    ),
    *(
        with_field("ss_store_sk", value)
        for value in ("null", "true", "1e2", "01", "9223372036854775808", "[1]", "-0")
    ),
    *(
        with_field("ss_customer_sk", value)
        for value in ("9223372036854775807", "1" + "0" * 45)
    ),
    *(
        with_field("lines", value)
        for value in (
            "null",
            "[]",
            "[null]",
            f"[{LINE_JSON},3]",
            LINE_JSON,
            f"[[{LINE_JSON}]]",
            '"[]"',
        )
    ),
    *(
        with_field("sold_at", json.dumps(value))
        for value in (
            "2024-02-30T10:00:00",
            "2024-12-05T24:00:00",
            "2024-12-05T23:59:60",
            "2024-12-05 14:29:28",
        )
    ),
    *(
        with_field("sold_at", value)
        for value in ('"2024-12-05T14:29:28Z"', '"2024-2-5T1:2:3"', "20241205", "null")
    ),
    *(
        with_line_field("ss_quantity", value)
        for value in ("-3", "2.0", '"2"', "2147483648", "null")
    ),
    *(
        with_line_field("ss_net_paid", value)
        for value in (
            "1.005",
            "-1.005",
            "1005e-3",
            "99999.994",
            "99999.995",
            "100000",
            '"1.5"',
            "NaN",
            "1e400",
            "{}",
        )
    ),
    *(
        with_line_field("ss_net_pai\\u0064", value)
        for value in (
            "1.00499999999999999999e0",
            "99999.994999999999999e0",
            "1.004" + "9" * 40,
            "01e1",
            "1e-400 ",
        )
    ),
    *(
        with_field("note", json.dumps('1e5, "x": 2e1} \\' * 9000)),
        with_field("sold_at", "1e5"),
        "{1e5:1," + VALID_PAYLOAD[1:],
    ),
    *(
        with_field(name, '{"a":[1]}')
        for name in ("till", "", "lines.ss_item_sk", "größe", "a\\u0062", "SOLD_AT")
    ),
    *(
        with_line_field("note", value)
        for value in ("false", "[]", '"a\\"b"', '"line\nbreak"')
    ),
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    rows = [
        {
            "received_ts": at(f"2024-12-{index % 28 + 1:02}"),
            "payload": payload.replace("TICKET", str(100 + index)),
        }
        for index, payload in enumerate(PAYLOADS)
    ]
    return write_sources(
        tmp_path_factory.mktemp("awkward"),
        receipt_payloads=rows + generate_messy_tables(2)[RECEIPTS.name],
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, sample) -> str:
    return (
        sample("0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def read_json_objects(folder: str) -> list[tuple[int, datetime, dict]]:
    """Return the payloads that parse as JSON objects, in arrival order."""
    records = []
    for record_id, received_ts, payload in fetch_sql_rows(
        folder, "FROM receipt_payloads ORDER BY received_ts, record_id"
    ):
        try:
            parsed = json.loads(payload or "", parse_float=Decimal, parse_constant=int)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            records.append((record_id, received_ts, parsed))
    return records


def whole(value: object, bits: int = 64) -> int | None:
    if value is not None and not (
        type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    ):
        raise ValueError(value)
    return value


def amount(value: object) -> Decimal | None:
    if value is None:
        return None
    if type(value) not in (int, Decimal) or abs(value) >= Decimal("99999.995"):
        raise ValueError(value)
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_receipt_lines(record_id: int, receipt: dict) -> list[tuple]:
    ticket = whole(receipt.get("ss_ticket_number"))
    sold_at = receipt.get("sold_at")
    lines = receipt.get("lines")
    has_lines = (
        isinstance(lines, list)
        and lines
        and all(isinstance(line, dict) for line in lines)
    )
    if (
        ticket is None
        or not has_lines
        or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", str(sold_at))
    ):
        raise ValueError(receipt)
    sold_at = datetime(*map(int, re.findall(r"\d+", sold_at)))
    header = (
        record_id,
        sold_at,
        whole(receipt.get("ss_store_sk")),
        whole(receipt.get("ss_customer_sk")),
    )
    return [
        (
            ticket,
            line_number,
            *header,
            whole(line.get("ss_item_sk")),
            whole(line.get("ss_quantity"), 32),
        )
        + (amount(line.get("ss_sales_price")), amount(line.get("ss_net_paid")))
        for line_number, line in enumerate(lines, 1)
    ]


def expected_lines(folder: str) -> list[tuple]:
    lines_by_ticket = {}
    for record_id, _, receipt in read_json_objects(folder):
        try:
            lines = parse_receipt_lines(record_id, receipt)
        except ValueError:
            continue
        lines_by_ticket[receipt["ss_ticket_number"]] = lines
    return sort_rows(line for lines in lines_by_ticket.values() for line in lines)


def test_ingest_uses_latest_valid_payload_per_ticket(spark, folder):
    assert rows_of(receipt_payload_ingest(spark, folder)) == expected_lines(folder)


def test_incremental_load_replaces_amended_receipts_and_accounts_for_every_payload(
    spark, lake, awkward
):
    payloads_df = read_with_schema(spark, awkward, RECEIPTS)
    batches = [
        before(payloads_df, at("2024-12-11"), RECEIPTS.stamp),
        payloads_df,
        payloads_df,
    ]
    assert [load_receipts(lake, batch_df) for batch_df in batches] == [
        True,
        True,
        False,
    ]
    assert rows_of(
        receipt_lines(lake).read().drop("sold_date", RECEIPTS.stamp)
    ) == expected_lines(awkward)
    assert rows_of(lake.ledger(RECEIPTS).read().select(payloads_df.columns)) == rows_of(
        payloads_df
    )

    quarantined_df = receipt_quarantine(lake).read()
    assert set(rows_of(quarantined_df.select(payloads_df.columns))) < set(
        rows_of(payloads_df)
    )
    assert {row.reject_reason for row in quarantined_df.collect()} == {
        *(
            "null_payload",
            "not_a_json_object",
            "wrong_field_type",
            "lines_not_an_array",
            "line_not_an_object",
        ),
        *("wrong_line_field_type", "no_ticket", "no_valid_sold_at", "no_lines"),
    }


def test_streaming_hourly_totals_match_reference(spark, folder):
    lines_by_hour = defaultdict(list)
    for ticket, _, _, sold_at, *_, quantity, _, paid in expected_lines(folder):
        lines_by_hour[sold_at.replace(minute=0, second=0)].append(
            (ticket, quantity or 0, paid or 0)
        )
    columns_by_hour = {hour: list(zip(*lines)) for hour, lines in lines_by_hour.items()}
    expected = [
        (hour, len(set(tickets)), len(tickets), sum(quantities), sum(amounts))
        for hour, (tickets, quantities, amounts) in columns_by_hour.items()
    ]
    assert rows_of(stream_receipt_hourly(spark, folder)) == sort_rows(expected)


def test_schema_drift_reports_every_field_and_type(spark, folder):
    json_types = {
        str: "string",
        int: "number",
        Decimal: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    declared_paths = {
        *json.loads(VALID_PAYLOAD.replace("TICKET", "1")),
        "ss_store_sk",
        "ss_customer_sk",
    }
    declared_paths |= {f"lines.{name}" for name in json.loads(LINE_JSON)}
    arrival_times = defaultdict(list)
    for _, received_ts, receipt in read_json_objects(folder):
        lines = receipt["lines"] if isinstance(receipt.get("lines"), list) else []
        line_fields = [
            (f"lines.{name}", value)
            for line in lines
            if isinstance(line, dict)
            for name, value in line.items()
        ]
        for field in {
            (path, json_types.get(type(value), "null"))
            for path, value in [*receipt.items(), *line_fields]
        }:
            arrival_times[field].append(received_ts)
    expected = [
        (*field, len(times), min(times), max(times), field[0] in declared_paths)
        for field, times in arrival_times.items()
    ]
    assert rows_of(receipt_schema_drift(spark, folder)) == sort_rows(expected)
