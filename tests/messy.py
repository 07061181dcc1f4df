"""Small source tables in which the awkward cases are the common ones. All content is made up for the tests.

Keys come from small pools, so they repeat, collide and go missing. They lie at the ends of the
64-bit range, where neighbours are equal as doubles. Deliveries fall on and just beside the jobs'
cut-offs, and sale days on and just beside the churn limit.
"""

import json
from collections.abc import Sequence
from datetime import date
from random import Random

from tests.helpers import at, calendar_day, date_key, days_before

BATCH_TIMESTAMPS = [
    "2024-07-01 02:00:00.000001",
    "2024-08-01 02:00:00.000001",
    "2024-08-01 23:59:59.999999",
    "2024-09-01 00:00:00",
    "2024-09-15 02:00:00",
    "2024-09-30 23:59:59.999999",
    "2024-10-01 00:00:00",
    # This time falls in a daylight saving gap in the test session's time zone.
    "2024-10-06 02:30:00",
    "2024-11-30 23:59:59.999999",
    "2024-12-01 00:00:00",
    "2025-01-01 00:00:00",
    "2025-01-02 02:00:00",
]
DAYS = [
    *(
        "2023-01-31",
        "2023-02-01",
        "2023-06-01",
        "2023-09-04",
        "2023-09-05",
        "2023-12-31",
        "2024-01-01",
    ),
    *(
        "2024-02-29",
        "2024-06-01",
        "2024-09-30",
        "2024-10-01",
        "2024-12-01",
        "2024-12-10",
        "2025-01-01",
    ),
    *(days_before("2025-01-01", days) for days in (119, 120, 121, -1, -700)),
]
ITEMS = [0, -1, -(2**63), *(2**63 - 1 - offset for offset in range(9))]
CUSTOMERS = [0, -(2**63), *(2**63 - 1 - offset for offset in range(150))]
PROMOTIONS = [None, 0, None, 2**63 - 1, 2**63 - 2]
CATEGORIES = ["Toys", "Toys", "Toys", "toys", "Toys ", "", "Café", None]
NAMES = ["Ann", "ann", "Ann ", "", 'O\'Neil, "Jo"\n', "Zoë", None]
PRICES = [
    "1.00",
    "1.00",
    "1.00",
    "0.80",
    "0.50",
    "0.10",
    "0.09",
    "10.00",
    "10.01",
    "0.00",
    "99999.99",
]
NUMERIC_EDGE_CASES = [
    "",
    " ",
    "+07",
    "3.0",
    "12,50",
    "NaN",
    "1e2",
    " 5\t",
    "99999999999999999999",
    "-2.345",
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    sales = _generate_sales(rng)
    return {
        "store_sales": [
            row | {"ss_promo_sk": PROMOTIONS[row["record_id"] % 5]}
            for row in _to_messy_records(rng, sales)
        ],
        "store_customer": _to_messy_records(rng, _generate_customers(rng)),
        "store_item": _to_messy_records(rng, _generate_items(rng)),
        "date_dim": _to_messy_records(rng, _generate_calendar(rng)),
        "sales_feed": [
            _generate_feed_row(rng, line) for line in rng.choices(sales, k=150)
        ],
        "receipt_payloads": [_generate_payload(rng) for _ in range(60)],
    }


def _to_messy_records(rng: Random, rows: Sequence[dict]) -> list[dict]:
    """Assign random record IDs, then inject null values and duplicate records."""
    record_ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    records = [
        {
            column: None if column != "batch_ts" and rng.random() < 0.03 else value
            for column, value in row.items()
        }
        | {"record_id": record_id}
        for record_id, row in zip(record_ids, rows, strict=True)
    ]
    return records + rng.choices(records, k=len(records) // 10) + [records[0]] * 30


def _random_batch_fields(rng: Random) -> dict:
    return {"batch_ts": at(rng.choice(BATCH_TIMESTAMPS))}


def _generate_sales(rng: Random) -> list[dict]:
    def random_receipt_fields() -> dict:
        return {
            "ss_sold_date_sk": date_key(rng.choice(DAYS)),
            "ss_customer_sk": rng.choice(
                CUSTOMERS if rng.random() < 0.7 else CUSTOMERS[:1]
            ),
            "ss_store_sk": rng.randint(1, 3),
        }

    def random_amounts() -> dict:
        return {
            "ss_quantity": rng.choice([1, 1, 1, 1, 2, 2, 3, 5, 2**31 - 1, 0, -1]),
            "ss_wholesale_cost": "0.40",
            "ss_list_price": "1.00",
            "ss_sales_price": rng.choice(PRICES),
            "ss_net_paid": rng.choice([*PRICES, "-1.00", None]),
        }

    lines = []
    for ticket in [0, *(2**63 - 1 - offset for offset in range(220))]:
        header = {
            **_random_batch_fields(rng),
            **random_receipt_fields(),
            "ss_ticket_number": ticket,
        }
        basket = {*rng.sample(ITEMS, 2), *(ITEMS[:4] if rng.random() < 0.6 else ())}
        lines += [
            {**header, "ss_item_sk": item, **random_amounts()}
            for item in sorted(basket)
        ]
    for line in rng.choices(lines, k=400):
        lines.append(
            {
                **line,
                **rng.choice([{}, _random_batch_fields(rng)]),
                **rng.choice([{}, random_receipt_fields(), random_amounts()]),
            }
        )
    return lines


def _generate_customers(rng: Random) -> list[dict]:
    def build_record(key: int) -> dict:
        return {
            **_random_batch_fields(rng),
            "c_customer_sk": key,
            "c_customer_id": rng.choice(
                [f"card{key}"] * 12 + [f" CARD{rng.choice(CUSTOMERS)}", ""]
            ),
            "c_last_name": rng.choice([NAMES[key % len(NAMES)]] * 9 + NAMES),
            "c_email_address": rng.choice(
                [f"{key}@example.com"] * 12 + [f"{key - 1}@EXAMPLE.com ", "n/a"]
            ),
            "c_current_addr_sk": key,
            "c_preferred_cust_flag": rng.choice("YYYYN"),
            "c_birth_year": 1980,
        }

    return [
        build_record(key)
        for key in rng.choices([*CUSTOMERS, *range(1, 9)], k=450) + CUSTOMERS[:1] * 60
    ]


def _generate_items(rng: Random) -> list[dict]:
    def build_record(key: int, batch_ts: str) -> dict:
        default_category = CATEGORIES[key % len(CATEGORIES)]
        return {
            "batch_ts": at(batch_ts),
            "i_item_sk": key,
            "i_product_name": f"item {key}",
            "i_category": rng.choice([default_category] * 12 + CATEGORIES),
            "i_current_price": rng.choice(["1.00"] * 5 + ["2.00"]),
        }

    first_batch_by_item = {key: index % 4 * 3 for index, key in enumerate(ITEMS[:-1])}
    item_batches = [
        (key, batch_ts)
        for key, start in first_batch_by_item.items()
        for batch_ts in BATCH_TIMESTAMPS[start:]
    ]
    return [
        build_record(*entry) for entry in rng.choices(item_batches, k=len(item_batches))
    ]


def _generate_calendar(rng: Random) -> list[dict]:
    days = [*DAYS[1:], "2024-03-15", "2024-03-16"]
    rows = [
        calendar_day(day, rng.choice(BATCH_TIMESTAMPS[:1] * 30 + BATCH_TIMESTAMPS))
        for day in days
    ]
    faults = [
        {},
        {"d_moy": None},
        {"d_moy": 13},
        {"d_date": None},
        {"d_date": date(2024, 2, 29)},
    ]
    first_batch_faults = [
        calendar_day(rng.choice(days), BATCH_TIMESTAMPS[0], **fault) for fault in faults
    ]
    later_batch_faults = [
        calendar_day(day, rng.choice(BATCH_TIMESTAMPS[1:]), **fault)
        for day, fault in zip(days, faults)
    ]
    return rows + first_batch_faults + later_batch_faults


def _generate_feed_row(rng: Random, line: dict) -> dict:
    line = line | rng.choice(
        [{}, {}, {"ss_ticket_number": rng.randint(1, 9)}, {"ss_quantity": 7}]
    )
    names = (
        "sold_date_sk",
        "item_sk",
        "customer_sk",
        "ticket_number",
        "quantity",
        "sales_price",
        "net_paid",
    )
    raw_fields = {
        f"ss_{name}": (
            rng.choice(NUMERIC_EDGE_CASES)
            if rng.random() < 0.1
            else str(line[f"ss_{name}"])
        )
        for name in names
    }
    return {**_random_batch_fields(rng), **raw_fields}


def _generate_payload(rng: Random) -> dict:
    lines = [
        {
            "ss_item_sk": item,
            "ss_quantity": rng.choice([1, 2, -1, None]),
            "ss_net_paid": rng.choice([1.5, None]),
        }
        for item in rng.sample(ITEMS, rng.randint(0, 3))
    ]
    sold_at = rng.choice(
        ["2024-12-05T14:59:59", "2024-12-05T15:00:00", "2024-10-06T02:30:00"]
    )
    payload = json.dumps(
        {"ss_ticket_number": rng.randint(1, 15), "sold_at": sold_at, "lines": lines}
    )
    received_ts = at(f"2024-12-{rng.choice([10, 11, 25])}")
    return {
        "received_ts": received_ts,
        "payload": rng.choice([payload] * 8 + [payload[:-1], None]),
    }
