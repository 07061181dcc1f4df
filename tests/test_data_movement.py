"""Tests for shuffle, broadcast and partitioning behavior in query plans."""

import re
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import (
    calendar_day,
    customer,
    date_key,
    feed_row,
    create_dataframe,
    sort_rows,
    item,
    local_path,
    rows_of,
    sale,
    settings,
)
from tillhouse import session
from tillhouse.models.categories import item_category_imputation
from tillhouse.models.offers import recommend
from tillhouse.operators import joins
from tillhouse.operators.changes import always
from tillhouse.operators.zorder import with_cells
from tillhouse.plans.maintenance import LOOKUP_COLUMNS, cluster_table
from tillhouse.plans.repairs import backfill_dates
from tillhouse.plans.sales import sales_fact
from tillhouse.rehearsals.daily import daily_batch_run, executive_dashboard_refresh
from tillhouse.rehearsals.feeds import sales_feed_upsert
from tillhouse.rehearsals.maintenance import weekly_zorder_maintenance
from tillhouse.rehearsals.repairs import sales_partition_backfill
from tillhouse.rehearsals.silver import silver_sales_load
from tillhouse.rehearsals.staging import DECEMBER, build_fact
from tillhouse.rehearsals.streams import stream_sales_upsert
from tillhouse.reports.deliveries import sales_duplicate_keys
from tillhouse.reports.revenue import sales_rollup
from tillhouse.schema import SALES
from tillhouse.sources import keyed
from tillhouse.sources.deliveries import read_with_schema
from tillhouse.sources.fact import LOAD_NO
from tillhouse.sources.lakehouse import SILVER
from tillhouse.sources.ledger import with_ingestion_timestamp


def get_plan_nodes(df: DataFrame) -> list[tuple[str, tuple[str, ...]]]:
    """Return the description and ancestor names of each node in the physical plan."""

    def walk(node, ancestors: tuple[str, ...]) -> list[tuple[str, tuple[str, ...]]]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return walk(node.initialPlan(), ancestors)
        paths = (
            node.relation().location().rootPaths().toString()
            if name.startswith("Scan parquet")
            else ""
        )
        descendants = [
            entry
            for i in range(children.size())
            for entry in walk(children.apply(i), (*ancestors, name))
        ]
        return [(f"{node.simpleString(100)} {paths}", ancestors), *descendants]

    return walk(df._jdf.queryExecution().executedPlan(), ())


def count_shuffles_per_scan(plans: list, path: str) -> list[int]:
    """Count the shuffles downstream of each file scan matching `path`, excluding scans that feed a broadcast."""
    scans = [
        ancestors
        for plan in plans
        for node, ancestors in plan
        if node.startswith("FileScan") and path in node
    ]
    return [
        ancestors.count("Exchange")
        for ancestors in scans
        if "BroadcastExchange" not in ancestors
    ]


def get_fixed_partition_counts(df: DataFrame) -> set[int]:
    """Return the partition counts of shuffles that adaptive query execution cannot coalesce."""
    return {
        int(count)
        for node, _ in get_plan_nodes(df)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", node)
    }


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture the physical plan of every write, with automatic broadcast joins disabled."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer: DataFrameWriter, *args, **options):
            plans.append(get_plan_nodes(writer._df))
            return write(writer, *args, **options)

        return capture_and_write

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


@pytest.fixture
def shop(sources) -> str:
    """Create three sale lines on one date. The feed corrects the first and a December batch corrects the second."""
    sales = [
        sale(),
        sale(ticket=2),
        sale("2024-10-05", ticket=None),
        sale("2024-12-05", ticket=2, quantity=4),
    ]
    dimensions = {
        "store_item": [item(1)],
        "store_customer": [customer(1)],
        "date_dim": [calendar_day("2024-06-10")],
    }
    return sources(
        store_sales=sales, sales_feed=[feed_row(ss_quantity="9")], **dimensions
    )


def test_offer_candidates_are_not_broadcast(spark):
    df = create_dataframe(
        spark, "customer_id bigint, item bigint", [(i // 2, i % 7) for i in range(40)]
    )
    explodes = [
        ancestors
        for node, ancestors in get_plan_nodes(recommend(df, offers=2))
        if node.startswith("Generate")
    ]
    assert explodes and not any(
        "BroadcastExchange" in ancestors for ancestors in explodes
    )


def test_offers_are_independent_of_rank_block_size(spark, monkeypatch):
    df = create_dataframe(
        spark, "customer_id bigint, item bigint", [(i // 2, i % 7) for i in range(40)]
    )
    offers = rows_of(recommend(df, offers=5))
    monkeypatch.setattr("tillhouse.models.offers._RANKS_PER_BLOCK", 3)
    assert rows_of(recommend(df, offers=5)) == offers and len(offers) == 100


@pytest.mark.parametrize("words", [1, 2**19], ids=["full bitmap", "sparse bitmap"])
def test_bitmap_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    keys = [(None,), (None,), *[(key,) for key in range(-200, 200)]]
    df, other_df = (
        create_dataframe(spark, "key bigint", rows) for rows in (keys, keys[:40])
    )
    candidates, unmatched = map(
        rows_of, joins.split_by_bitmap_filter(df, other_df, ["key"])
    )
    assert sort_rows(candidates + unmatched) == keys and candidates[:40] == keys[:40]
    assert (len(candidates) > 40) == (words == 1)


def test_backfill_prefilters_ledger_and_shuffles_once(spark, lake, shop, writes):
    fact = build_fact(lake, shop, [DECEMBER])
    writes.clear()
    backfill_dates(
        fact,
        with_ingestion_timestamp(read_with_schema(spark, shop, SALES)),
        [date_key("2024-06-10")],
    )
    assert count_shuffles_per_scan(writes, "store_sales.parquet") == [1]
    assert rows_of(fact.read().select("ss_ticket_number", "ss_quantity")) == [
        (None, 1),
        (1, 1),
        (2, 4),
    ]


def test_full_fact_read_does_not_shuffle_stored_rows(spark, lake, writes):
    rng, fact = Random(7), sales_fact(lake)
    schema = "ss_ticket_number bigint, ss_item_sk bigint, ss_quantity int, ss_sold_date_sk bigint"
    for batch in range(5):
        tickets = rng.sample([None, 0, 1, 2, 3], 3)
        updates = [
            (ticket, 1, batch, rng.choice([1, 2, None] if batch else [1]))
            for ticket in tickets
        ]
        fact.merge(create_dataframe(spark, schema, updates), always)
        if batch == 2:
            fact.settle([("1",)])
        with settings(
            spark, {"spark.sql.shuffle.partitions": "13"} if batch % 2 else {}
        ):
            assert count_shuffles_per_scan(
                [get_plan_nodes(fact.read_whole())], "/by_key/"
            ) == [0]
            assert rows_of(fact.read_whole()) == rows_of(fact.read())


def test_state_upsert_copies_unchanged_rows_without_shuffle_and_limits_file_count(
    spark, lake, writes, monkeypatch
):
    monkeypatch.setattr(keyed, "_SPARE_FILES", 3)
    state = lake.keyed_state(SILVER, "things", "key")
    values = dict.fromkeys([None, *range(20)], 0)
    state.upsert(
        create_dataframe(spark, "key bigint, value int", values.items()), ["key"], {}
    )
    for batch in range(1, 6):
        writes.clear()
        values |= (updates := {None: batch, batch: batch, 100 + batch: batch})
        state.upsert(
            create_dataframe(spark, "key bigint, value int", updates.items()),
            ["key"],
            {},
        )
        assert batch > 1 or 0 in count_shuffles_per_scan(writes, "things/data/")
        assert all(usage.files <= 3 for usage in state.table.partition_usage().values())
    assert rows_of(state.table.read().select("key", "value")) == sort_rows(
        values.items()
    )


@pytest.mark.parametrize(("rows", "shuffled"), [(400_000, False), (400, True)])
def test_ledger_shuffles_only_to_avoid_small_files(spark, lake, writes, rows, shuffled):
    ledger = lake.ledger(SALES)
    ledger.add(
        spark.range(0, rows, 1, 4).selectExpr(
            "id AS record_id", "TIMESTAMP_NTZ '2024-07-01' AS batch_ts"
        )
    )
    assert (
        any(node.startswith("Exchange") for plan in writes for node, _ in plan)
        == shuffled
    )
    assert (ledger.read().count(), len(ledger.read().inputFiles())) == (
        rows,
        1 if shuffled else 4,
    )


def test_initial_load_deduplicates_and_buckets_in_one_shuffle(lake, shop, writes):
    build_fact(lake, shop)
    assert count_shuffles_per_scan(writes, "store_sales.parquet") == [1]


def test_skewed_ticket_is_deduplicated_before_bucketing(
    spark, lake, sources, writes, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.fact._LEAST_CROWD", 50)
    monkeypatch.setattr("tillhouse.sources.fact._SAMPLE_SHARE", 1.0)
    skewed_sales = [sale(ticket=None, item=i % 2, quantity=i) for i in range(1, 101)]
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        fact = build_fact(
            lake, sources(store_sales=[*skewed_sales, sale(ticket=0), sale(ticket=5)])
        )
    assert sorted(count_shuffles_per_scan(writes, "store_sales.parquet")) == [1, 2]
    sales_df = fact.read().select("ss_ticket_number", "ss_item_sk", "ss_quantity")
    assert rows_of(sales_df) == [(None, 0, 100), (None, 1, 99), (0, 1, 1), (5, 1, 1)]


def test_control_totals_shuffle_only_partial_aggregates(spark, shop, writes):
    totals_df = daily_batch_run(spark, shop)
    assert count_shuffles_per_scan([get_plan_nodes(totals_df)], "/by_key/") == [1]
    assert ("silver", "store_sales", 3, 6) in rows_of(totals_df.drop("total_revenue"))


def test_partitions_corrections_and_bucketed_copy_use_zstd(lake, shop):
    files = list(
        local_path(build_fact(lake, shop, [DECEMBER, None]).folder.path).rglob(
            "*.parquet"
        )
    )
    footers = [footer for footer in map(pq.read_metadata, files) if footer.num_rows]
    assert len(footers) >= 3 and {
        footer.row_group(0).column(0).compression for footer in footers
    } == {"ZSTD"}


def test_dashboard_refresh_buckets_ledger_rows_in_one_shuffle(spark, shop, writes):
    dashboard_df = executive_dashboard_refresh(spark, shop)
    assert count_shuffles_per_scan(writes, "bronze/store_sales/") == [1]
    assert rows_of(
        dashboard_df.filter("data_set = 'revenue_by_category'").select("label", "units")
    ) == [("Toys", 6)]


def test_flagging_backfilled_rows_does_not_shuffle_stored_rows(spark, shop, writes):
    sales_df = sales_partition_backfill(spark, shop, month=date(2024, 6, 1))
    assert count_shuffles_per_scan([get_plan_nodes(sales_df)], "/by_key/") == [0]
    expected = [(None, 1, True), (1, 1, True), (2, 4, True)]
    assert (
        rows_of(sales_df.select("ss_ticket_number", "ss_quantity", "touched"))
        == expected
    )


@pytest.mark.parametrize("lines", [100, 300])
def test_rollup_parallelism_scales_with_row_count(spark, sources, monkeypatch, lines):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 10)
    sales = [sale(ticket=i, customer=i // 2) for i in range(lines)]
    source_dir = sources(
        store_sales=sales, store_item=[item(1)], date_dim=[calendar_day("2024-06-10")]
    )
    rollup_df = sales_rollup(spark, source_dir)
    assert get_fixed_partition_counts(rollup_df) == {lines // 10}
    assert (
        rows_of(rollup_df.select("total_quantity_sold", "customer_count"))
        == [(lines, lines // 2)] * 6
    )


def test_stream_upsert_result_does_not_shuffle_stored_rows(spark, shop, writes):
    sales_df = stream_sales_upsert(spark, shop)
    assert count_shuffles_per_scan([get_plan_nodes(sales_df)], "/by_key/") == [0]
    assert rows_of(sales_df.select("ss_ticket_number", "ss_quantity")) == [
        (None, 1),
        (1, 1),
        (2, 4),
    ]


@pytest.mark.parametrize("records", [100, 300])
def test_duplicate_key_report_parallelism_scales_with_row_count(
    spark, sources, monkeypatch, records
):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 10)
    duplicates_df = sales_duplicate_keys(
        spark, sources(store_sales=[sale(ticket=i // 2) for i in range(records)])
    )
    assert get_fixed_partition_counts(duplicates_df) == {records // 10}
    assert rows_of(duplicates_df) == [
        (1, ticket, 2, 2, 1, 1, "resent") for ticket in range(records // 2)
    ]


def test_deriving_merge_actions_does_not_shuffle_stored_rows(spark, shop, writes):
    sales_df = sales_feed_upsert(spark, shop)
    assert count_shuffles_per_scan([get_plan_nodes(sales_df)], "/by_key/") == [0]
    expected = [(None, 1, "kept"), (1, 9, "updated"), (2, 4, "kept")]
    assert (
        rows_of(sales_df.select("ss_ticket_number", "ss_quantity", "merge_action"))
        == expected
    )


@pytest.mark.parametrize("items", [50, 150])
def test_category_imputation_parallelism_scales_with_item_count(
    spark, sources, monkeypatch, items
):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 10)
    variants = [
        {"category": "Toys", "i_item_desc": "red ball"},
        {"category": "Food", "i_item_desc": "red pie"},
    ]
    df = item_category_imputation(
        spark,
        sources(store_item=[item(key, **variants[key % 2]) for key in range(items)]),
    )
    assert get_fixed_partition_counts(df) == {items * len(variants) // 10}
    assert df.filter("predicted_category = i_category").count() == items


def test_silver_load_result_does_not_shuffle_stored_rows(spark, shop, writes):
    sales_df = silver_sales_load(spark, shop)
    assert count_shuffles_per_scan([get_plan_nodes(sales_df)], "/by_key/") == [0]
    assert rows_of(sales_df.select("ss_ticket_number", "ss_quantity")) == [
        (None, 1),
        (1, 1),
        (2, 4),
    ]


def test_loading_and_clustering_shuffle_once_per_layout(spark, shop, writes):
    assert weekly_zorder_maintenance(spark, shop).count() == 3
    shuffles = [
        sum(count_shuffles_per_scan(writes, path))
        for path in ("store_sales.parquet", "/by_key/", "store_sales/data/")
    ]
    assert shuffles == [1, 1, 1]


@pytest.mark.parametrize("words", [1, 2**19], ids=["full bitmap", "sparse bitmap"])
def test_read_with_many_corrections_shuffles_only_candidate_rows(
    spark, lake, writes, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    rng, fact, expected = Random(3), sales_fact(lake), {}
    schema = "ss_ticket_number bigint, ss_item_sk bigint, ss_quantity int, ss_sold_date_sk bigint"
    for batch in range(4):
        tickets = [None, *rng.sample(range(60), 30)]
        updates = {
            ticket: (ticket, 1, batch, rng.choice([1, 2, None] if batch else [1, 2]))
            for ticket in tickets
        }
        fact.merge(create_dataframe(spark, schema, updates.values()), always)
        expected = {
            ticket: row for ticket, row in (expected | updates).items() if row[-1]
        }
        if batch == 2:
            fact.settle([("1",)])
    for df in (fact.read(), spark.table(fact.name)):
        partition_nodes = [
            (node, ancestors)
            for node, ancestors in get_plan_nodes(df)
            if LOAD_NO not in node
        ]
        assert count_shuffles_per_scan([partition_nodes], "store_sales") == [0, 1]
        assert rows_of(df) == sort_rows(expected.values())
    cluster_table(fact, ["ss_item_sk", "ss_quantity"])
    assert (
        rows_of(spark.table(fact.name))
        == rows_of(fact.read_whole())
        == sort_rows(expected.values())
    )


def test_bucketed_copy_refresh_does_not_shuffle_stored_rows(lake, shop, writes):
    fact = build_fact(lake, shop, [DECEMBER, None])
    expected = rows_of(fact.read())
    cluster_table(fact, LOOKUP_COLUMNS)
    assert count_shuffles_per_scan(writes[-1:], "/by_key/") == [0]
    assert not fact.corrections and rows_of(fact.read_whole()) == expected


def test_cell_binary_search_does_not_project_all_columns_at_each_step(spark):
    df = spark.range(64).selectExpr("id", "id * id AS passenger")
    cells_df = with_cells(
        df,
        {"cell": F.col("id")},
        {"cell": [(boundary, 0) for boundary in range(1, 64)]},
    )
    assert sum("passenger" in node for node, _ in get_plan_nodes(cells_df)) <= 3
    assert rows_of(cells_df) == [(i, i**2, i) for i in range(64)]


@pytest.mark.parametrize("records", [40, 120])
def test_initial_load_bucket_count_scales_with_row_count(
    spark, lake, sources, writes, monkeypatch, records
):
    monkeypatch.setattr(session, "_ROWS_PER_BUCKET", 10)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        fact = build_fact(
            lake, sources(store_sales=[sale(ticket=i) for i in range(records)])
        )
    assert len(fact.read_whole().inputFiles()) == records // 10
    assert count_shuffles_per_scan(writes, "store_sales.parquet") == [1]
    assert rows_of(fact.read().select("ss_ticket_number")) == [
        (i,) for i in range(records)
    ]


def test_weekly_rewrite_increases_bucket_count_after_fact_grows(
    spark, lake, sources, monkeypatch
):
    monkeypatch.setattr(session, "_ROWS_PER_BUCKET", 10)
    sales = [sale(), *[sale("2024-12-05", ticket=i, quantity=2) for i in range(60)]]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        fact = build_fact(lake, sources(store_sales=sales), [DECEMBER, None])
        cluster_table(fact, LOOKUP_COLUMNS)
    sales_df = fact.read_whole().select("ss_ticket_number", "ss_quantity")
    assert len(sales_df.inputFiles()) == 6 and rows_of(sales_df) == [
        (i, 2) for i in range(60)
    ]


@pytest.mark.parametrize("partitions", [40, 80])
def test_rewrite_parallelism_scales_with_bytes_without_shuffling_z_value(
    spark, lake, writes, monkeypatch, partitions
):
    table = lake.table(SILVER, "points", ["part"])
    table.overwrite(
        df := spark.range(partitions * 10).selectExpr(
            "id AS a", "-id AS b", "id DIV 10 AS part"
        )
    )
    max_partition_bytes = max(usage.bytes for usage in table.partition_usage().values())
    monkeypatch.setattr(
        "tillhouse.plans.maintenance._SHARED_TASK_BYTES", max_partition_bytes
    )
    cluster_table(table, ["a", "b"])
    (shuffle,) = [node for node, _ in writes[-1] if node.startswith("Exchange")]
    assert f", {partitions}), REPARTITION_BY_NUM" in shuffle
    assert not any(
        "z_value" in node for node, ancestors in writes[-1] if "Exchange" in ancestors
    )
    assert (
        rows_of(table.read()) == rows_of(df)
        and len(table.read().inputFiles()) == partitions
    )
