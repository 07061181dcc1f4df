"""Compare sketch estimates with exact results. The large sample has enough keys to exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.helpers import sale, fetch_sql_rows
from tillhouse import sql
from tillhouse.reports import sketches


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request, sample) -> str:
    return (
        sample("0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_monthly_and_yearly_distinct_buyers_are_within_tolerance(spark, folder):
    query = f"""WITH {sql.STAR_CTES}
        SELECT 'month', sales_year, sales_month, product_category, count(DISTINCT ss_customer_sk)
        FROM mart_lines GROUP BY ALL
        UNION ALL
        SELECT 'year', sales_year, NULL, product_category, count(DISTINCT ss_customer_sk)
        FROM mart_lines GROUP BY ALL"""
    exact = {row[:-1]: row[-1] for row in fetch_sql_rows(folder, query)}
    estimates = {
        row[:-1]: row[-1]
        for row in sketches.approx_distinct_buyers(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_spend_quantiles_are_ticket_totals_within_rank_tolerance(spark, folder):
    query = f"""WITH {sql.STAR_CTES}
        SELECT sales_year, sales_month, list(paid ORDER BY paid)
        FROM (SELECT sales_year, sales_month, ss_ticket_number, {sql.REVENUE_OR_ZERO} AS paid
              FROM monthly_lines WHERE ss_ticket_number IS NOT NULL GROUP BY ALL)
        GROUP BY ALL"""
    ticket_totals = {
        (year, month): values for year, month, values in fetch_sql_rows(folder, query)
    }
    for year, month, count, *quantiles in sketches.approx_spend_quantiles(
        spark, folder
    ).collect():
        values = ticket_totals.pop((year, month))
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
    assert not ticket_totals


def assert_heavy_hitters_found(spark, folder: str) -> None:
    queries = (
        f"SELECT '{name}', {name}, count(*) FROM store_sales GROUP BY {name}"
        for name in sketches.KEY_COLUMNS
    )
    exact = {
        (name, value): count
        for name, value, count in fetch_sql_rows(folder, " UNION ALL ".join(queries))
    }
    total = sum(exact.values()) / len(sketches.KEY_COLUMNS)
    estimates = {
        (name, value): count
        for name, value, count in sketches.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.005 * total and abs(estimate - exact[key]) <= 0.005 * total
        )


def test_finds_all_heavy_hitters_and_excludes_rare_keys(spark, folder):
    assert_heavy_hitters_found(spark, folder)


def test_finds_heavy_hitters_at_threshold_among_unique_keys(spark, sources):
    tickets = [2**63 - 1] * 200 + [None] * 200 + [2**63 - 2] * 99 + list(range(19_501))
    assert_heavy_hitters_found(
        spark,
        sources(store_sales=[sale(ticket=ticket, day=None) for ticket in tickets]),
    )


def test_category_overlap_is_within_tolerance_for_all_pairs(spark, folder):
    query = f"""WITH {sql.STAR_CTES}
        SELECT i_category, list(DISTINCT ss_customer_sk) FROM lines JOIN items ON ss_item_sk = i_item_sk
        WHERE i_category IS NOT NULL GROUP BY ALL"""
    buyers = {
        category: set(customers)
        for category, customers in fetch_sql_rows(folder, query)
    }
    estimates = sorted(sketches.approx_category_overlap(spark, folder).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(buyers), 2))
    for a, b, overlap, union in estimates:
        exact = len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b])
        assert 0 <= overlap <= union and (overlap, union) == pytest.approx(
            exact, abs=max(3, 0.06 * exact[1])
        )
