"""Market basket analysis. A basket is the set of items on one ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import lookup, union_all
from tillhouse.sources.retail import open_retail_source


def basket_items(sales: DataFrame) -> DataFrame:
    return sales.selectExpr("ss_ticket_number AS basket", "ss_item_sk AS item").dropna(
        subset="basket"
    )


def co_purchased_items(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return the (`item`, `partner`) pairs that co-occur in at least `min_baskets` baskets, in both directions."""
    (pairs,) = frequent_itemsets(baskets, min_baskets, max_size=2)
    return pairs.selectExpr(
        "stack(2, item_1, item_2, item_2, item_1) AS (item, partner)", "baskets"
    )


def item_pair_affinity(
    spark: SparkSession, data_dir: str, min_tickets: int = 3, top: int = 5
) -> DataFrame:
    """Return the most frequently co-purchased items for each item, with confidence and lift."""
    retail = open_retail_source(spark, data_dir)
    baskets = retail.reusable(basket_items(retail.line_keys()))
    support_counts = baskets.groupBy("item").count()
    top_pairs = top_per_key(
        co_purchased_items(baskets, min_tickets),
        ["item"],
        [F.desc("baskets"), "partner"],
        top,
        "rank",
    )
    pairs_with_support = lookup(
        top_pairs, support_counts.toDF("item", "with_item"), "item"
    )
    pairs_with_support = lookup(
        pairs_with_support, support_counts.toDF("partner", "with_partner"), "partner"
    )
    total_baskets = baskets.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("baskets") / F.col("with_item")
    return pairs_with_support.select(
        F.col("item").alias("item_sk"),
        F.col("rank").alias("partner_rank"),
        F.col("partner").alias("partner_sk"),
        F.col("baskets").alias("pair_tickets"),
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("with_partner")).alias("lift"),
    )


_BASKETS_SQL = f"""
WITH members AS (
    SELECT ss_ticket_number AS basket, ss_item_sk AS item FROM {sql.sale_lines_sql()} WHERE basket IS NOT NULL)"""

PAIR_AFFINITY_SQL = f"""{_BASKETS_SQL},
supports AS (SELECT item, count(*) AS n FROM members GROUP BY item),
pairs AS (
    SELECT a.item AS item_sk, b.item AS partner_sk, count(*) AS pair_tickets
    FROM members a JOIN members b USING (basket) WHERE a.item <> b.item GROUP BY ALL HAVING count(*) >= 3)
SELECT item_sk, row_number() OVER (PARTITION BY item_sk ORDER BY pair_tickets DESC, partner_sk)::INT AS partner_rank,
       partner_sk, pair_tickets, pair_tickets / i.n AS confidence,
       confidence * (SELECT count(DISTINCT basket) FROM members) / p.n AS lift
FROM pairs JOIN supports i ON i.item = item_sk JOIN supports p ON p.item = partner_sk
QUALIFY partner_rank <= 5"""


def frequent_item_sets(
    spark: SparkSession, data_dir: str, min_tickets: int = 20, max_size: int = 4
) -> DataFrame:
    """Return itemsets of size 2 to `max_size` that appear on at least `min_tickets` tickets, with exact counts."""
    retail = open_retail_source(spark, data_dir)
    baskets = retail.reusable(basket_items(retail.line_keys()))

    def format_itemsets(itemsets: DataFrame) -> DataFrame:
        item_cols = itemsets.drop("baskets").columns
        return itemsets.select(
            F.concat_ws(",", *item_cols).alias("item_set"),
            F.lit(len(item_cols)).alias("set_size"),
            F.col("baskets").alias("ticket_count"),
        )

    return union_all(
        [
            format_itemsets(itemsets)
            for itemsets in frequent_itemsets(baskets, min_tickets, max_size)
        ]
    )


_EXTENDED_ITEMSETS_SQL = ",\n".join(
    f"""sets_{size} AS (
    SELECT basket, list_append(s.items, m.item) AS items FROM sets_{size - 1} s JOIN members m USING (basket)
    WHERE m.item > s.items[-1] QUALIFY count(*) OVER (PARTITION BY s.items, m.item) >= 20)"""
    for size in (2, 3, 4)
)

FREQUENT_ITEMSETS_SQL = f"""{_BASKETS_SQL},
sets_1 AS (SELECT basket, [item] AS items FROM members),
{_EXTENDED_ITEMSETS_SQL}
SELECT array_to_string(items, ',') AS item_set, len(items)::INT AS set_size, count(*) AS ticket_count
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY items"""
