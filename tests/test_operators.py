"""Test the distributed algorithms against brute-force implementations on small inputs."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    customer,
    create_dataframe,
    sort_rows,
    rows_of,
    settings,
    fetch_sql_rows,
)
from tillhouse.functions.arrays import array_literal, find_first_false_index
from tillhouse.operators.changes import net_change, aggregate_changes
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.ranking import (
    cumulative_histogram,
    exact_quantile,
    running_totals,
    with_quantile_scores,
)
from tillhouse.reports.customers import customer_identity_groups

# Keep small inputs spread across multiple partitions, as large inputs would be.
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_handles_chains_hubs_and_random_graphs(spark):
    rng = Random(1)
    chain_edges = list(pairwise(rng.sample(range(1000), 600)))
    hub_edges = [(2**63 - 1, 2000 + spoke) for spoke in range(300)]
    random_edges = [(-rng.randint(1, 300), -rng.randint(1, 300)) for _ in range(170)]
    edges = [*chain_edges, *hub_edges, *hub_edges, *random_edges, (5000, 5000)]

    actual = defaultdict(list)
    for node, component in connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_identity_groups_match_reference_components(spark, sample, messy, empty, data):
    folder = {"sample": sample("0.01"), "messy": messy, "empty": empty}[data]
    query = "SELECT c_customer_sk, c_email_address, c_customer_id FROM store_customer WHERE c_customer_sk NOTNULL"
    edges = []
    for key, *values in fetch_sql_rows(folder, query):
        email, card = ((value or "").encode().strip(b" ").lower() for value in values)
        edges += [
            (key, ("mail", email) if b"@" in email else key),
            (key, ("card", card) if card else key),
        ]
    groups = [
        [node for node in group if isinstance(node, int)]
        for group in reference_components(edges)
    ]
    expected = [(key, min(group), len(group)) for group in groups for key in group]
    assert rows_of(customer_identity_groups(spark, folder)) == sort_rows(expected)


def test_only_valid_emails_and_card_ids_link_accounts(spark, sources):
    # Synthetic email addresses.
    emails = [
        "a@example.com",
        " A@EXAMPLE.COM ",
        "\ta@example.com",
        "é@example.com",
        "É@example.com",
        "n/a",
        "n/a",
    ]
    accounts = [
        customer(key, c_email_address=email, c_customer_id=" ")
        for key, email in enumerate(emails)
    ]
    folder = sources(store_customer=[*accounts, customer(9, c_customer_id=emails[0])])
    assert rows_of(
        customer_identity_groups(spark, folder).filter("group_size > 1")
    ) == [(0, 0, 2), (1, 0, 2)]


@pytest.mark.parametrize(("min_support", "tile_side"), [(1, 3), (3, 3), (6, 64)])
def test_frequent_itemsets_are_exact_for_tiled_and_oversized_baskets(
    spark, min_support, tile_side
):
    rng = Random(2)
    baskets = [
        sorted(rng.sample(range(-3, 12), size))
        for size in [15, 14, 12, 9, 9, *[4, 3, 1] * 12]
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = create_dataframe(
        spark, "basket bigint, item bigint", basket_items
    )
    for size, itemsets_df in enumerate(
        frequent_itemsets(basket_items_df, min_support, 4, tile_side), 2
    ):
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        assert rows_of(itemsets_df) == sort_rows(
            (*items, n) for items, n in counts.items() if n >= min_support
        )


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    oversized_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_dataframe(
        spark,
        "basket bigint, item bigint",
        [(basket, item) for basket in (1, 2) for item in (5, 6)],
    )
    single_item_df = spark.range(400_000).selectExpr(
        "id + 3 AS basket", "id % 200000 AS item"
    )
    (pairs_df,) = frequent_itemsets(
        oversized_df.union(small_df).union(single_item_df), min_support=3, max_size=2
    )
    assert rows_of(pairs_df) == [(5, 6, 3)]


def test_running_totals_accumulate_across_partitions(spark):
    rng = Random(3)
    rows = sorted(
        ((rng.choice([0, 0, rng.randint(-50, 50)]), key) for key in range(500)),
        key=lambda r: -r[0],
    )
    with settings(spark, NO_PARTITION_COALESCING):
        totals_df = running_totals(
            create_dataframe(spark, "n int, id int", rows),
            [F.desc("n"), "id"],
            {"sum": F.col("n")},
        )
        actual = rows_of(totals_df.select("id", "sum", "sum_overall"))
    sums = list(accumulate(n for n, _ in rows))
    assert actual == sort_rows(
        (key, running_sum, sums[-1]) for (_, key), running_sum in zip(rows, sums)
    )


def test_ties_get_equal_quantile_scores_on_skewed_data(spark):
    values = [5] * 60 + list(range(40))
    with settings(spark, NO_PARTITION_COALESCING):
        scores_df = with_quantile_scores(
            create_dataframe(spark, "n int", zip(values)),
            {"up": F.col("n"), "down": -F.col("n")},
            5,
        )
    assert rows_of(scores_df) == sort_rows(
        (
            n,
            1 + sum(other < n for other in values) // 20,
            1 + sum(other > n for other in values) // 20,
        )
        for n in values
    )


def test_exact_quantile_uses_nearest_rank_method(spark):
    groups = {
        size: sorted(Random(size).choices(range(-20, 200), k=size))
        for size in (1, 2, 3, 99, 100, 101)
    }
    df = create_dataframe(
        spark,
        "size int, n int",
        [(size, n) for size, values in groups.items() for n in values],
    )
    quantiles = [Fraction(1, 2), Fraction(99, 100)]
    actual_df = (
        cumulative_histogram(df, ["size"], "n")
        .groupBy("size")
        .agg(*[exact_quantile("n", q) for q in quantiles])
    )
    assert rows_of(actual_df) == [
        (size, *(values[ceil(q * size) - 1] for q in quantiles))
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("places", [1, 2, 7, 8, 9])
def test_binary_search_finds_first_bound_at_or_above_value(spark, places):
    bounds = array_literal(range(0, 2 * places, 2), "int")
    actual_df = spark.range(-1, 20).select(
        "id",
        find_first_false_index(
            lambda index: F.get(bounds, index) < F.col("id"), places
        ),
    )
    assert rows_of(actual_df) == [
        (n, min((n + 1) // 2, places - 1)) for n in range(-1, 20)
    ]


def test_net_change_emits_one_row_per_insert_or_delete_and_two_per_update(spark):
    old_df = create_dataframe(
        spark, "id int, n int", [(None, 1), (1, None), (2, None), (3, 3)]
    )
    new_df = create_dataframe(
        spark, "id int, n int", [(None, 1), (1, None), (2, 2), (4, 4)]
    )
    assert rows_of(net_change(old_df, new_df, ["id"])) == [
        (2, None, -1),
        (2, 2, 1),
        (3, 3, -1),
        (4, 4, 1),
    ]


def test_aggregate_changes_upserts_totals_and_deletes_empty_groups(spark):
    schema = "id int, amount bigint, rows bigint"
    stored_df = create_dataframe(
        spark, schema, [(None, 1, 1), (1, 5, 1), (2, 5, 1), (3, 5, 1)]
    )
    deltas_df = create_dataframe(
        spark, schema, [(None, 2, 1), (1, -5, -1), (2, 0, 0), (4, 0, 1)]
    )
    assert rows_of(aggregate_changes(stored_df, deltas_df, ["id"], "rows")) == [
        (None, 1, 1, -1),
        (None, 3, 2, 1),
        (1, 5, 1, -1),
        (4, 0, 1, 1),
    ]
