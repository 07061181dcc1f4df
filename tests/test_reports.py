"""Test report edge cases against manually calculated results."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from math import log
from typing import NamedTuple

import pytest

from tests.helpers import (
    assert_same_rows,
    at,
    calendar,
    calendar_day,
    customer,
    date_key,
    item,
    sale,
    write_sources,
)
from tillhouse.models import elasticity
from tillhouse.rehearsals import bronze, daily, gold, silver, streams
from tillhouse.reports import (
    baskets,
    churn,
    customers,
    deliveries,
    histories,
    promotions,
    reconciliation,
    revenue,
)

parse_date = date.fromisoformat
JULY = "2024-07-01"
AUGUST = "2024-08-01"
SEPTEMBER = "2024-09-01"
OCTOBER = "2024-10-01"
JUNE_TOYS = (2024, 6, "Toys")
CHURNED = "Churned (>120 Days)"

# Item 1 moves to Books in August. One sales line arrives before the change and one at the same timestamp.
RECATEGORISED_ITEM = {
    "store_item": [item(1), item(1, AUGUST, "Books")],
    "store_sales": [
        sale(quantity=2, paid="5.00"),
        sale(AUGUST, ticket=2, paid=None),
        sale(item=9),
    ],
}
# Customer 1 repurchases after exactly 120 days and then churns again; customer 2 repurchases after 119 days.
RETURNING_CUSTOMERS = {
    "store_customer": [customer(1), customer(2), customer(3, "2024-12-01")],
    "store_sales": [
        sale(day="2024-05-01", ticket=1, paid="2.00"),
        sale(
            SEPTEMBER,
            day="2024-08-29",
            ticket=2,
            paid="3.00",
            quantity=2,
            ss_promo_sk=7,
            ss_list_price="1.25",
        ),
        sale(OCTOBER, day="2024-09-04", ticket=3, customer=2, ss_promo_sk=7),
        sale(
            "2025-01-01",
            day="2025-01-01",
            ticket=4,
            customer=2,
            paid=None,
            ss_promo_sk=7,
        ),
    ],
}
RENAMED_CUSTOMERS = {
    "store_customer": [
        *[
            customer(1, day, name)
            for day, name in (
                (JULY, "A"),
                (AUGUST, "A"),
                (SEPTEMBER, None),
                (OCTOBER, "A"),
            )
        ],
        customer(2, OCTOBER, "B"),
    ]
}
REDELIVERED_SALES = {
    "store_sales": [
        *[sale(record_id=50)] * 2,
        *[sale(ticket=2), sale(OCTOBER, ticket=2)],
        *[sale(ticket=3), sale(OCTOBER, ticket=3, quantity=4)],
        *[sale(OCTOBER, ticket=4, quantity=0), sale(OCTOBER, ticket=4)],
    ]
}


class Case(NamedTuple):
    """A report test case. Unless overridden in `tables`, the calendar is complete and item 1 is in Toys."""

    query: Callable
    tables: dict[str, list[dict]]
    rows: list[tuple]
    columns: str = "*"


CASES = [
    Case(
        reconciliation.monthly_sales_as_booked,
        RECATEGORISED_ITEM,
        [(*JUNE_TOYS, 2, 5), (2024, 6, "Books", 1, None)],
    ),
    Case(gold.gold_monthly_sales, RECATEGORISED_ITEM, [(2024, 6, "Books", 3, 5)]),
    Case(
        reconciliation.category_restatement,
        RECATEGORISED_ITEM,
        [(*JUNE_TOYS, "Books", 1, 2, 5)],
    ),
    Case(
        reconciliation.calendar_audit,
        {
            "date_dim": [
                *map(calendar_day, ("2024-06-09", "2024-06-10")),
                calendar_day("2024-06-10", d_date_sk=1),
                calendar_day("2024-06-11", d_date_sk=2, d_date=None),
                calendar_day("2024-06-12", d_date_sk=3, d_moy=None),
                calendar_day("2024-06-13", d_date_sk=4, d_year=2023),
            ],
            "store_sales": [sale(), sale(ticket=2, ss_sold_date_sk=5, paid=None)],
        },
        [
            (date_key("2024-06-10"), parse_date("2024-06-10"), "shared_date", 1, 1),
            (1, parse_date("2024-06-10"), "shared_date", 0, 0),
            (2, None, "no_date", 0, 0),
            (3, parse_date("2024-06-12"), "no_month", 0, 0),
            (4, parse_date("2024-06-13"), "wrong_month", 0, 0),
            (5, None, "unknown_key", 1, None),
        ],
    ),
    Case(
        revenue.monthly_returns,
        {
            "store_sales": [
                sale(quantity=8, paid="8.00"),
                sale(quantity=-1),
                sale(AUGUST, quantity=-2, paid="-3.00"),
            ]
        },
        [(*JUNE_TOYS, 8, 2, 8, 3, 5, 0.25)],
    ),
    Case(
        revenue.revenue_bridge,
        {
            "store_item": [item(1), item(2), item(3)],
            "store_sales": [
                sale(day="2023-12-31", quantity=2, paid="10.00"),
                sale(day="2024-01-01", ticket=2, quantity=3, paid="18.00"),
                sale(item=2, paid="7.00"),
                sale(day="2023-01-01", item=3, paid="4.00"),
            ],
        },
        [("Toys", 14, 5.0, 3.0, 7, -4, 25)],
    ),
    Case(
        churn.customer_flows,
        RETURNING_CUSTOMERS,
        [
            (parse_date("2024-05-01"), 1, 0, 0, 1),
            *[(parse_date(month), 0, 0, 0, 1) for month in ("2024-06-01", JULY)],
            (parse_date(AUGUST), 0, 1, 1, 1),
            (parse_date(SEPTEMBER), 1, 0, 0, 2),
            *[(parse_date(month), 0, 0, 0, 2) for month in (OCTOBER, "2024-11-01")],
            (parse_date("2024-12-01"), 0, 0, 1, 1),
            (parse_date("2025-01-01"), 0, 0, 0, 1),
        ],
    ),
    Case(
        churn.churn_episodes,
        RETURNING_CUSTOMERS,
        [
            (
                1,
                parse_date("2024-05-01"),
                parse_date("2024-08-29"),
                parse_date("2024-08-29"),
                120,
                3,
            ),
            (1, parse_date("2024-08-29"), parse_date("2024-12-27"), None, 125, None),
        ],
    ),
    Case(
        churn.repurchase_survival,
        RETURNING_CUSTOMERS,
        [
            (0, 4, 0, 1, 1.0),
            (119, 3, 1, 0, 2 / 3),
            (120, 2, 1, 0, 1 / 3),
            (125, 1, 0, 1, 1 / 3),
        ],
    ),
    Case(
        churn.churn_lost_revenue,
        RETURNING_CUSTOMERS,
        [(parse_date("2024-12-01"), "Toys", 1, 5)],
    ),
    Case(
        churn.churn_status_changes,
        RETURNING_CUSTOMERS,
        [
            (1, "Active", CHURNED, parse_date("2024-08-29"), parse_date("2024-08-29")),
            (3, None, "Never Ordered", None, None),
        ],
    ),
    Case(
        churn.churn_mart_backfill,
        RETURNING_CUSTOMERS,
        [
            *[(parse_date(day), 2, 1, 0, 1, 0.0) for day in (JULY, AUGUST, SEPTEMBER)],
            *[(parse_date(day), 2, 0, 0, 2, 0.0) for day in (OCTOBER, "2024-11-01")],
            (parse_date("2024-12-01"), 3, 1, 0, 2, 0.0),
            (parse_date("2025-01-01"), 3, 1, 1, 1, 0.5),
        ],
    ),
    Case(
        customers.cohort_retention,
        RETURNING_CUSTOMERS,
        [
            *[
                (parse_date("2024-05-01"), offset, 1, 1, 1.0, paid)
                for offset, paid in ((0, 2), (3, 3))
            ],
            *[
                (parse_date(SEPTEMBER), offset, 1, 1, 1.0, paid)
                for offset, paid in ((0, 1), (4, 0))
            ],
        ],
    ),
    Case(
        customers.customer_rfm,
        RETURNING_CUSTOMERS,
        [(1, 125, 2, 5, 1, 1, 3), (2, 0, 2, 1, 3, 1, 1)],
    ),
    Case(
        promotions.promotion_performance,
        RETURNING_CUSTOMERS,
        [
            (
                7,
                parse_date("2024-08-29"),
                parse_date("2025-01-01"),
                4,
                4,
                Decimal("0.50"),
                2,
                1,
                1,
            )
        ],
    ),
    Case(
        daily.executive_dashboard_refresh,
        RETURNING_CUSTOMERS,
        [
            *[
                ("revenue_by_month", parse_date(month), None, n / 6)
                for month, n in (("2024-05-01", 2), (AUGUST, 3))
            ],
            *[
                ("revenue_by_month", parse_date(month), None, n / 6)
                for month, n in ((SEPTEMBER, 1), ("2025-01-01", 0))
            ],
            *[
                ("customers_by_status", None, status, 1 / 3)
                for status in ("Active", CHURNED, "Never Ordered")
            ],
            ("revenue_by_category", None, "Toys", 1.0),
            ("churn_by_month", parse_date("2024-12-01"), None, 1.0),
        ],
        "data_set month label share",
    ),
    Case(
        deliveries.sales_price_outliers,
        {
            "store_sales": [
                sale(ticket=ticket, ss_sales_price=price)
                for ticket, price in enumerate(
                    ["0.09", "0.10", "1.00", "2.00", "10.00", "10.01"]
                )
            ]
        },
        [(1, 0, Decimal("0.09"), 1, "low"), (1, 5, Decimal("10.01"), 1, "high")],
    ),
    Case(
        revenue.item_abc_classes,
        {
            "store_item": [item(key) for key in range(6)],
            "store_sales": [
                sale(item=key, paid=paid)
                for key, paid in enumerate(["50.00", "30.00", "15.00", "5.00"])
            ],
        },
        [
            (0, 50, "A"),
            (1, 80, "A"),
            (2, 95, "B"),
            (3, 100, "C"),
            (4, 100, "C"),
            (5, 100, "C"),
        ],
        "i_item_sk cumulative_revenue abc_class",
    ),
    Case(
        revenue.monthly_sales_growth,
        {
            "store_sales": [
                sale(day=f"{month}-15", ticket=ticket, paid=paid)
                for ticket, (month, paid) in enumerate(
                    {"2023-03": 4, "2023-12": 2, "2024-01": 3, "2024-03": 5}.items()
                )
            ]
        },
        [
            (2023, 3, "Toys", 4, 4, None, None),
            (2023, 12, "Toys", 2, 6, None, None),
            (2024, 1, "Toys", 3, 3, 0.5, None),
            (2024, 3, "Toys", 5, 8, None, 0.25),
        ],
    ),
    Case(
        revenue.daily_revenue_rolling,
        {
            "date_dim": [
                calendar_day(f"2024-{day}")
                for day in "01-01 01-07 01-08 01-28 01-29 04-29 04-30".split()
            ],
            "store_sales": [
                sale(day="2024-01-01"),
                sale(day="2024-04-30", ticket=2, customer=2, paid=None),
            ],
        },
        [(1, 1, 1, 1), (0, 1, 1, 1), *[(0, 0, 1, 1)] * 2, *[(0, 0, 0, 1)] * 3],
        "revenue revenue_7d revenue_28d active_customers_120d",
    ),
    Case(
        revenue.sales_rollup,
        {"store_sales": [sale(), sale(day="2024-05-10", ticket=2, paid=None)]},
        [
            *[
                (level, 5, 1, None, 1)
                for level in ("year_month_category", "year_month")
            ],
            *[(level, 6, 1, 1, 1) for level in ("year_month_category", "year_month")],
            *[
                (level, None, 2, 1, 1)
                for level in ("year_category", "year", "category", "total")
            ],
        ],
        "level sales_month total_quantity_sold total_revenue customer_count",
    ),
    Case(
        revenue.store_monthly_metrics,
        {
            "store_sales": [
                sale(quantity=2, paid="5.00", ss_wholesale_cost="1.50"),
                sale(item=2),
                sale(ticket=None),
            ]
        },
        [(2024, 6, None, 1, 1, 7, 6.0, 2)],
    ),
    Case(
        revenue.top_items_by_category,
        {
            "store_item": list(map(item, range(12))),
            "store_sales": [sale(item=n, paid=n // 11) for n in range(12)],
        },
        list(enumerate([11, *range(9)], 1)),
        "item_rank ss_item_sk",
    ),
    Case(
        baskets.item_pair_affinity,
        {
            "store_sales": [
                sale(item=key, ticket=n)
                for key, count in ((1, 4), (2, 3), (3, 2))
                for n in range(count)
            ]
        },
        [(1, 1, 2, 3, 0.75, 1.0), (2, 1, 1, 3, 1.0, 1.0)],
    ),
    Case(
        baskets.frequent_item_sets,
        {
            "store_sales": [
                sale(item=k, ticket=n)
                for k, count in ((9, 21), (10, 20), (3, 19))
                for n in range(count)
            ]
        },
        [("9,10", 2, 20)],
    ),
    Case(
        elasticity.price_elasticity,
        {
            "store_sales": [
                sale(ticket=n, quantity=3 * n * n, ss_list_price=n)
                for n in (1, 2, 10, 11)
            ]
        },
        [("Toys", 3, -2.0, log(3), 1.0)],
    ),
    Case(
        histories.customer_current,
        RENAMED_CUSTOMERS,
        [(1, "A", at(OCTOBER), at(JULY), 3), (2, "B", at(OCTOBER), at(OCTOBER), 1)],
        "c_customer_sk c_last_name valid_from first_seen_ts version_count",
    ),
    Case(
        histories.scd2_staged_changes,
        RENAMED_CUSTOMERS,
        [("close", 1, 1, None), ("insert", None, 1, "A"), ("insert", None, 2, "B")],
        "merge_action merge_key c_customer_sk c_last_name",
    ),
    Case(
        histories.customer_attribute_changes,
        RENAMED_CUSTOMERS,
        [
            (1, at(SEPTEMBER), "c_last_name", "A", None),
            (1, at(OCTOBER), "c_last_name", None, "A"),
        ],
    ),
    Case(
        histories.item_snapshot_scd2,
        {
            "store_item": [
                item(1),
                item(None, AUGUST),
                item(1, SEPTEMBER),
                item(1, OCTOBER, "Books"),
            ]
        },
        [
            (at(JULY), at(AUGUST), "removed"),
            (at(SEPTEMBER), at(OCTOBER), "changed"),
            (at(OCTOBER), None, None),
        ],
        "valid_from valid_to end_reason",
    ),
    Case(
        histories.sales_point_in_time,
        RECATEGORISED_ITEM
        | {
            "store_sales": [
                sale(),
                sale(day="2024-07-31", ticket=2),
                sale(day=AUGUST, ticket=3),
            ]
        },
        [(1, "Toys"), (2, "Toys"), (3, "Books")],
        "ss_ticket_number i_category",
    ),
    Case(
        deliveries.sales_merge_metrics,
        REDELIVERED_SALES,
        [(at(JULY), 4, 0, 1, 3, 0, 0), (at(OCTOBER), 4, 1, 0, 1, 1, 1)],
    ),
    Case(
        deliveries.sales_duplicate_keys,
        REDELIVERED_SALES,
        [
            (1, 1, 1, "copied"),
            (2, 2, 1, "resent"),
            (3, 2, 2, "corrected"),
            (4, 1, 2, "conflict"),
        ],
        "ss_ticket_number delivery_count variant_count kind",
    ),
    Case(
        deliveries.sales_net_change,
        REDELIVERED_SALES,
        [(3, 1, -1), (3, 4, 1), (4, 1, 1)],
        "ss_ticket_number ss_quantity sign",
    ),
    Case(
        reconciliation.monthly_sales_overcount,
        REDELIVERED_SALES,
        [(*JUNE_TOYS, 9, 6, 7, 4, 2, 2)],
    ),
    Case(
        reconciliation.layer_reconciliation,
        {
            "store_sales": [
                *REDELIVERED_SALES["store_sales"],
                sale(item=9),
                sale(item=8, day="2020-01-01"),
            ]
        },
        [
            (6, "booked", 4),
            (6, "superseded", 3),
            (6, "rejected", 1),
            (6, "no_item", 1),
            (None, "no_date", 1),
        ],
        "sales_month fate row_count",
    ),
    Case(
        silver.sales_quarantine,
        {
            "store_sales": [
                *REDELIVERED_SALES["store_sales"],
                *[sale(item=None, customer=None, record_id=60)] * 2,
            ]
        },
        [(7, "bad_quantity", 1, True), (60, "null_item,null_customer", 2, False)],
        "record_id reasons copies has_valid_row",
    ),
    Case(
        bronze.bronze_ingest,
        {**REDELIVERED_SALES, "store_item": [item(None)], "date_dim": []},
        [
            ("store_sales", at(JULY), 4, 3, 0),
            ("store_sales", at(OCTOBER), 4, 4, 0),
            ("store_item", at(JULY), 1, 1, 1),
        ],
    ),
    Case(
        reconciliation.late_dimension_keys,
        {
            "store_item": [item(1, AUGUST)],
            "store_sales": [sale(), sale(AUGUST, ticket=2)],
        },
        [
            ("store_item", 1, at(AUGUST), at(JULY), 1, 1),
            ("store_customer", 1, None, at(JULY), 2, 2),
        ],
    ),
    Case(
        deliveries.delivery_volume_anomalies,
        {
            "store_sales": [
                sale(f"2024-07-{day:02}")
                for day, count in enumerate([4] * 7 + [8, 9, 2, 0, 1], 1)
                for _ in range(count)
            ]
        },
        [
            *[(4, "unrated")] * 7,
            (8, "normal"),
            (9, "high"),
            (2, "normal"),
            (0, "missing"),
            (1, "low"),
        ],
        "row_count status",
    ),
    Case(
        deliveries.sales_arrival_lag,
        {
            "store_sales": [
                sale(),
                *[
                    sale(AUGUST, ticket=day, day=f"2024-07-{day}")
                    for day in (22, 30, 31)
                ],
            ]
        },
        [(None, 3, 2, 2, 10, 10)],
    ),
    Case(
        deliveries.source_column_profile,
        {
            "store_item": [item(1), item(1, category="toys"), item(2, category=None)],
            "date_dim": [],
        },
        [
            (3, 0, 3, 1),
            (3, 0, 1, 3),
            (3, 0, 2, 2),
            (3, 1, 2, 1),
            *[(3, 3, 0, 0)] * 5,
            *[(0, 0, 0, 0)] * 34,
        ],
        "row_count null_count distinct_count top_value_rows",
    ),
    Case(
        streams.stream_sales_item_match,
        {
            "store_item": [item(1, AUGUST)],
            "store_sales": list(
                map(
                    sale,
                    [
                        "2024-06-30 23:59:59.999999",
                        JULY,
                        SEPTEMBER,
                        "2024-09-01 00:00:01",
                    ],
                )
            ),
        },
        [(1, "unmatched"), (2, "waited"), (3, "known"), (4, "unmatched")],
        "sale_record_id match_status",
    ),
    Case(
        streams.stream_quality_windows,
        {"store_sales": [sale("2024-07-10 23:59:59"), sale("2024-07-11", quantity=0)]},
        [(1, 0, 0.0), *[(2, 1, 0.5)] * 6, (1, 1, 1.0)],
        "row_count rejected_rows reject_rate",
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[Callable, Future]]:
    """Run the selected cases concurrently, since running them sequentially would leave cores idle."""
    root = tmp_path_factory.mktemp("reports")
    default_tables = {"date_dim": calendar(), "store_item": [item(1)]}

    def run_case(case: Case) -> list:
        folder = write_sources(
            root / case.query.__name__, **default_tables | case.tables
        )
        return case.query(spark, folder).select(case.columns.split()).collect()

    selected_cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {case.query: pool.submit(run_case, case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.query.__name__)
def test_report_returns_expected_rows(results, case):
    assert_same_rows(results[case.query].result(), case.rows)
