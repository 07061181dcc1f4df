"""What makes the jobs scale, read from the plans that Spark makes of them."""

import re
from contextlib import redirect_stdout
from functools import partial
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    calendar_day,
    date_key,
    item,
    sale,
    settings,
)
from tests.specifications import SPECIFICATIONS
from tillhouse.cli import discover_reports
from tillhouse.defaults import AS_OF
from tillhouse.operators.changes import upsert_changes
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.watermark import after_watermark
from tillhouse.plans.daily import run_daily
from tillhouse.rehearsals.daily import daily_batch_run
from tillhouse.rehearsals.gold import last_purchase_incremental
from tillhouse.rehearsals.staging import DECEMBER, OCTOBER, build_fact
from tillhouse.reports.histories import sales_point_in_time
from tillhouse.reports.revenue import revenue_bridge
from tillhouse.schema import SALE_DATE_KEY, SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.fact import SalesFact
from tillhouse.sources.lakehouse import SILVER
from tillhouse.sources.retail import Retail
from tillhouse.sources.scratch import materialize

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's limits for a hot partition, scaled down from hundreds of megabytes.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def explain_plan(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as text:
        rows.explain(mode)
    return text.getvalue()


@pytest.fixture
def hot_rows(spark) -> DataFrame:
    """A third of these rows share one key."""
    return spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )


def test_validation_and_the_watermark_reach_a_scan_of_only_the_needed_columns(
    spark, messy
):
    retail = Retail(spark, messy)
    plan = explain_plan(retail.lines().select("ss_net_paid"))
    assert "GreaterThan(ss_quantity,0)" in re.search("PushedFilters: .*", plan)[0]
    assert "ss_list_price" not in re.search("ReadSchema: .*", plan)[0]
    assert "GreaterThan(batch_ts," in explain_plan(
        after_watermark(retail.records(SALES), DECEMBER)
    )


def test_copies_of_a_key_are_cut_down_before_the_shuffle(hot_rows):
    plan = explain_plan(latest_per_key(hot_rows, ["key"], ["value"]), "simple")
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_hot_key_is_split_even_against_a_side_that_was_just_deduplicated(
    spark, hot_rows, how
):
    dimension = latest_per_key(
        spark.range(2000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
    )
    with settings(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        joined = lookup(hot_rows, dimension, "key", how).agg(F.sum(F.hash("*")))
        joined.collect()
    assert "skew=true" in explain_plan(joined, "simple")


def test_a_hot_partition_is_written_by_many_tasks(spark, lake, hot_rows):
    table = lake.table(SILVER, "things", ["key"])
    with settings(spark, LOW_SKEW_THRESHOLDS):
        table.overwrite(hot_rows.where("key < 20"))
    files = {key: usage.files for (key,), usage in table.partition_usage().items()}
    beside_hot_key = (
        spark.range(20).where("pmod(hash(id), 32) = pmod(hash(0L), 32)").collect()
    )
    assert files["0"] >= 8
    assert {key for key, count in files.items() if count > 1} == {
        str(row.id) for row in beside_hot_key
    }


def test_a_query_by_name_prunes_partitions_and_shuffles_nothing_for_a_few_corrections(
    spark, lake, messy
):
    fact = build_fact(lake, messy, [DECEMBER, None])
    assert fact.corrections
    plan = explain_plan(
        spark.table(fact.name).where(F.col(SALE_DATE_KEY) == date_key("2024-06-01"))
    )
    assert re.search(
        rf"PartitionFilters: .*{SALE_DATE_KEY}#\d+L = {date_key('2024-06-01')}", plan
    )
    assert "hashpartitioning" not in plan


def test_a_small_upsert_finds_its_matches_without_shuffling_the_stored_rows(
    spark, hot_rows
):
    stored = spark.range(10**10).selectExpr("id AS key", "id AS value")
    plan = explain_plan(
        upsert_changes(stored, materialize(hot_rows.limit(1)), ["key"]), "simple"
    )
    assert re.search("BroadcastHashJoin .*LeftSemi", plan)


def test_a_load_shuffles_no_stored_line_even_when_nothing_can_be_broadcast(
    spark, lake, messy, monkeypatch
):
    def above_scans(
        node, above: tuple[str, ...] = ()
    ) -> list[tuple[str, tuple[str, ...]]]:
        children = [
            node.children().apply(place) for place in range(node.children().size())
        ]
        own = (
            [(node.verboseStringWithOperatorId(), above)]
            if node.nodeName().startswith("Scan parquet")
            else []
        )
        return own + [
            scan
            for child in children
            for scan in above_scans(child, (*above, node.nodeName()))
        ]

    build_fact(lake, messy, [OCTOBER, DECEMBER])
    scans = []

    def note_plan(fact: SalesFact, changes: DataFrame, *rest) -> None:
        scans.extend(
            above_scans(changes._jdf.queryExecution().executedPlan().initialPlan())
        )

    monkeypatch.setattr(SalesFact, "apply", note_plan)
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "13"}):
        build_fact(lake, messy)
    ((scan, above),) = [
        (text, above)
        for text, above in scans
        if re.search("store_sales/(by_key|data)/", text)
    ]
    assert "Bucketed: true" in scan and "GreaterThanOrEqual(_ticket" in scan
    assert "SortMergeJoin" in above and not any("Exchange" in name for name in above)


def test_a_report_on_some_years_prunes_the_facts_dates(spark, lake, sources):
    tables = {"store_sales": [sale(), sale("2024-12-05")], "store_item": [item(1)]}
    deliveries = from_folder(
        spark, sources(date_dim=[calendar_day("2024-06-10")], **tables)
    )
    for cutoff in (DECEMBER, None):
        run_daily(lake, deliveries, AS_OF, cutoff)
        assert "dynamicpruning" in explain_plan(revenue_bridge(spark, lake.root))


def test_no_report_ends_in_a_cross_join_a_forced_broadcast_or_python(spark, messy):
    def check(report) -> None:
        plan = explain_plan(report(spark, messy), "simple")
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast|Python|Pandas|Arrow", plan
        ), report.__name__

    with settings(spark, NO_BROADCAST):
        run_concurrently(
            spark, [partial(check, report) for report in discover_reports().values()]
        )


@pytest.mark.parametrize(
    "other",
    [{}, {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"}],
)
def test_results_are_the_same_when_every_join_shuffles(spark, messy, other):
    def compare(query) -> None:
        assert_matches_sql(query(spark, messy), messy, SPECIFICATIONS[query])

    queries = (daily_batch_run, last_purchase_incremental, sales_point_in_time)
    with settings(spark, NO_BROADCAST | other):
        run_concurrently(spark, [partial(compare, query) for query in queries])
