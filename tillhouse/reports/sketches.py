"""Approximate metrics from fixed-size sketches, for queries whose exact result requires a full shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sketch_merge_key, money_sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.schema import SALES
from tillhouse.sources.lakehouse import GOLD, Lakehouse
from tillhouse.sources.retail import Retail, open_retail_source
from tillhouse.sources.table import Table
from tillhouse.star import MONTH_COLUMNS, MONTH_CATEGORY_COLUMNS

# Sketches have 2**13 slots, for a standard error of about 1.1%.
SKETCH_BITS = 13

KEY_COLUMNS = ("ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number")


def buyer_sketches(retail: Retail) -> DataFrame:
    """Build a HyperLogLog sketch of customers per month and category, in the `buyers` column."""
    lines = retail.with_category(retail.monthly_lines())
    return lines.groupBy(*MONTH_CATEGORY_COLUMNS).agg(
        F.hll_sketch_agg("ss_customer_sk", SKETCH_BITS).alias("buyers")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly distinct buyers per category. Merging sketches avoids rescanning the fact table."""
    grouped = sketches.groupingSets(
        [MONTH_CATEGORY_COLUMNS, ("sales_year", "product_category")],
        *MONTH_CATEGORY_COLUMNS,
    )
    return grouped.agg(
        F.when(F.grouping("sales_month") == 0, "month")
        .otherwise("year")
        .alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    ).select("level", *MONTH_CATEGORY_COLUMNS, "approx_buyers")


def publish_buyer_sketches(lake: Lakehouse, retail: Retail) -> Table:
    table = lake.table(GOLD, "monthly_buyer_sketches")
    table.overwrite(buyer_sketches(retail))
    return table


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per month and category, then estimate distinct buyers from the stored sketches."""
    return estimate_buyers(
        publish_buyer_sketches(
            Lakehouse.scratch(spark), open_retail_source(spark, data_dir)
        ).read()
    )


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 ticket value per month, with a relative rank error of at most `rank_error`."""
    lines = (
        open_retail_source(spark, data_dir)
        .monthly_lines()
        .dropna(subset="ss_ticket_number")
    )
    ticket_totals = lines.groupBy(*MONTH_COLUMNS, "ss_ticket_number").agg(
        money_sum_or_zero("ss_net_paid").alias("value")
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "value", list(probabilities.values()), ceil(1 / rank_error)
    )
    return ticket_totals.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("ticket_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
    )


def approx_heavy_keys(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = KEY_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: key values, including null, that account for at least `min_share` of all sales rows.

    False positives are possible, but none has a share below `min_share` / 2.
    A single scan builds a frequent-items sketch per column, and only sketches are shuffled. With k counters
    the error is at most 3.5 / k of the row count; k is chosen to keep that under `min_share` / 8.
    """
    num_counters = ceil(28 / min_share)
    top_k = ceil(2 / min_share)
    records = open_retail_source(spark, data_dir).records(SALES)
    partial_sketches = records.groupBy(sketch_merge_key()).agg(
        F.count("*").alias("rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
            for name in columns
        ],
    )
    top_k_exprs = (
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}, {num_counters}), {top_k})"
        for name in columns
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"), F.expr(f"map({', '.join(top_k_exprs)}) AS tops")
    )
    return (
        merged.select("rows", F.explode("tops").alias("column_name", "top"))
        .select(
            "rows", "column_name", F.inline("top").alias("key_value", "approx_rows")
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("rows"))
        .drop("rows")
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of categories, how many customers bought from both and from either.

    Each category is aggregated into one theta sketch, which avoids a customer-level self-join. Only the
    sketches are joined, once per output row.
    """
    retail = open_retail_source(spark, data_dir)
    lines = retail.with_category(retail.lines()).dropna(subset="product_category")
    sketches = lines.groupBy("product_category").agg(
        F.theta_sketch_agg("ss_customer_sk", SKETCH_BITS).alias("buyers")
    )
    indexed = running_totals(sketches, ["product_category"], {"place": F.lit(1)})
    right_indices = F.explode(F.sequence(F.col("place") + 1, "place_overall")).alias(
        "place"
    )
    left = indexed.filter("place < place_overall").select(
        "product_category", "buyers", right_indices
    )
    right = indexed.select("product_category", "buyers", "place")
    pairs = lookup(
        left.toDF("category_a", "a", "place"),
        right.toDF("category_b", "b", "place"),
        "place",
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS + 1))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "category_a",
        "category_b",
        intersection_size.alias("approx_shared"),
        union_size.alias("approx_either"),
    )
