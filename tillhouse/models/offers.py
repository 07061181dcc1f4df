"""Recommend items that each customer has not purchased yet.

Candidates are the best-sellers that the customer has not purchased. Each is scored by its buyer
count, boosted by the customer's affinity for it from implicit-feedback matrix factorisation
(Hu, Koren and Volinsky, ICDM 2008). Both steps scale linearly with the number of purchases: no
item pairs are generated, regardless of basket size or item popularity.
"""

from datetime import date, timedelta

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import QUARTER_AGO
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import anti_join, lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.session import shuffle_partitions
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize

_RANKS_PER_BLOCK = 4096
_PURCHASES_PER_BLOCK = 2_000_000


def recommend(
    lines: DataFrame,
    offers: int,
    shortlist: int = 50,
    taste_weight: float = 1.0,
    factors: int = 8,
) -> DataFrame:
    """Return the top `offers` unpurchased items per customer. `lines` must have `customer_id` and `item`.

    At least the `shortlist` most popular unpurchased items are scored per customer. An item with maximum
    affinity scores 1 + `taste_weight` times its buyer count. `factors` is the number of ALS latent factors.
    """
    customer_items = materialize(lines.select("customer_id", "item").distinct())
    buyer_counts = customer_items.groupBy("item").agg(F.count("*").alias("buyers"))
    items = materialize(
        running_totals(buyer_counts, [F.desc("buyers"), "item"], {"rank": F.lit(1)})
    )
    item_counts = customer_items.groupBy("customer_id").agg(F.count("*").alias("items"))
    customers = materialize(
        running_totals(item_counts, ["customer_id"], {"number": F.lit(1)})
    )
    purchases = materialize(
        lookup(lookup(customer_items, items, "item"), customers, "customer_id").select(
            "number", "rank"
        )
    )
    if not (num_purchases := purchases.count()):
        return customer_items.select(
            "customer_id", F.lit(1).alias("offer_rank"), F.col("item").alias("item_sk")
        )

    als = ALS(
        rank=factors,
        maxIter=5,
        regParam=0.1,
        implicitPrefs=True,
        userCol="number",
        itemCol="rank",
        seed=1,
    )
    model = als.setNumBlocks(4 + num_purchases // _PURCHASES_PER_BLOCK).fit(
        purchases.withColumn("rating", F.lit(1.0))
    )
    user_factors = materialize(
        lookup(customers, model.userFactors.toDF("number", "taste"), "number")
    )
    item_factors = materialize(
        lookup(items, model.itemFactors.toDF("rank", "traits"), "rank")
    )

    # Spark estimates the size of exploded rows from their input, and that of the purchases from their files.
    # Without the join hints, these underestimates would make it collect either on the driver for a broadcast.
    ranks = _candidate_ranks(customers, max(offers, shortlist))
    candidates = anti_join(ranks, purchases.hint("merge"), ["number", "rank"])
    factor_products = F.zip_with(
        "taste", "traits", lambda user_factor, item_factor: user_factor * item_factor
    )
    affinity = F.least(
        F.greatest(
            F.aggregate(factor_products, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0)
        ),
        F.lit(1.0),
    )
    # Nearly all candidates are best-sellers. Materialized separately, their factors are small enough to broadcast.
    pairs = lookup(candidates, user_factors.hint("shuffle_hash"), "number")
    is_popular = F.col("rank") <= _RANKS_PER_BLOCK
    best_sellers = lookup(
        pairs.filter(is_popular), materialize(item_factors.filter(is_popular)), "rank"
    )
    scored = best_sellers.unionByName(
        lookup(
            pairs.filter(~is_popular),
            item_factors.filter(~is_popular).hint("merge"),
            "rank",
        )
    )
    scored = scored.select(
        "customer_id",
        "item",
        (F.col("buyers") * (1 + taste_weight * affinity)).alias("score"),
    )
    top_offers = top_per_key(
        scored, ["customer_id"], [F.desc("score"), "item"], offers, "offer_rank"
    )
    return top_offers.select(
        "customer_id", "offer_rank", F.col("item").alias("item_sk")
    )


def winback_recommendations(
    spark: SparkSession,
    data_dir: str,
    start: date = QUARTER_AGO,
    offers: int = 10,
    **model_options: float,
) -> DataFrame:
    """Recommend offers for retention and win-back campaigns, trained on sales before `start`.

    `model_options` are passed to `recommend`.
    """
    lines = open_retail_source(spark, data_dir).dated_lines(
        until=start - timedelta(days=1)
    )
    return recommend(
        lines.selectExpr("ss_customer_sk AS customer_id", "ss_item_sk AS item"),
        offers,
        **model_options,
    )


def _candidate_ranks(customers: DataFrame, offers: int) -> DataFrame:
    """Generate ranks 1 to n + `offers` for a customer with n purchased items, enough for `offers` unpurchased ones.

    Ranks are generated in blocks to limit skew, since one customer may have bought nearly the whole catalogue.
    """
    block_start = F.col("first")
    max_rank = F.col("items") + offers
    blocks = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK)))
    )
    ranks = F.sequence(
        block_start, F.least(block_start + (_RANKS_PER_BLOCK - 1), max_rank)
    )
    num_partitions = shuffle_partitions(customers.sparkSession)
    return blocks.repartition(num_partitions, "number", "first").select(
        "number", F.explode(ranks).alias("rank")
    )
