"""Predict an item's category from the words in its name and description.

The model is naive Bayes, so it consists only of counts. These stay in DataFrames, so the vocabulary
can be of any size, and an item's own words can be subtracted at scoring time. Every labelled item
thus gets a leave-one-out prediction, which makes the accuracy an out-of-sample estimate and a wrong
prediction a sign that the item may be miscategorised.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.schema import ITEMS
from tillhouse.session import estimate_task_count
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize

_SMOOTHING = 0.1


def predict_categories(items: DataFrame) -> DataFrame:
    """Return each item's key and `i_category`, with a leave-one-out `predicted_category`."""
    key = ITEMS.key
    is_own_category = F.col("i_category").eqNullSafe(F.col("category")).cast("int")
    text = F.lower(F.concat_ws(" ", "i_product_name", "i_item_desc"))
    words = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    items = materialize(items.select(key, "i_category", words.alias("words")))

    item_words = items.select(
        key,
        "i_category",
        F.size("words").alias("length"),
        F.explode("words").alias("word"),
    )
    is_labelled = F.col("i_category") != ""
    category = F.col("i_category").alias("category")
    word_counts = (
        item_words.filter(is_labelled)
        .groupBy("word", category)
        .agg(F.count("*").alias("word_count"))
    )
    category_stats = (
        items.filter(is_labelled)
        .groupBy(category)
        .agg(
            F.count("*").alias("item_count"),
            F.sum(F.size("words")).alias("total_words"),
        )
    )

    # All words unseen in a category contribute the same term, so only observed (word, category) pairs are joined.
    # Shuffle each word's counts as one row, and explode them only in tasks holding a bounded number of whole items.
    by_word = word_counts.groupBy("word").agg(
        F.collect_list(F.struct("category", "word_count")).alias("counts")
    )
    evidence = (
        lookup(item_words, by_word.hint("merge"), "word")
        .repartition(
            estimate_task_count(
                items.sparkSession, items.count() * category_stats.count()
            ),
            key,
        )
        .select(key, "i_category", "length", F.inline("counts"))
        .filter(F.col("word_count") > is_own_category)
        .groupBy(key, "length", "category", is_own_category.alias("own"))
        .agg(
            F.sum(F.log1p((F.col("word_count") - is_own_category) / _SMOOTHING)).alias(
                "evidence"
            )
        )
    )
    vocab_size = item_words.agg(F.approx_count_distinct("word")).scalar()
    other_word_count = F.expr("total_words - own * length")
    score = F.expr("ln(item_count - own) + evidence") - F.col("length") * F.log(
        other_word_count / _SMOOTHING + vocab_size
    )
    scored = lookup(evidence, category_stats, "category").withColumn("score", score)
    best_categories = scored.groupBy(key).agg(
        F.max(F.struct("score", "category"))["category"].alias("best")
    )
    prediction = F.coalesce("best", _leave_one_out_mode(category_stats)).alias(
        "predicted_category"
    )
    return items.join(best_categories, key, "left").select(
        key, "i_category", prediction
    )


def item_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every item's category, so that revenue in the mart's null category can be attributed."""
    return predict_categories(open_retail_source(spark, data_dir).current(ITEMS))


def _leave_one_out_mode(category_stats: DataFrame) -> Column:
    """Return the most frequent category excluding the item itself, which is always one of the top two overall.

    This is the fallback for an item that shares no word with another labelled item.
    """
    top_categories = (
        category_stats.orderBy(F.desc("item_count"), F.desc("category"))
        .limit(2)
        .collect()
    )
    mode = F.struct(
        F.lit(0).alias("others"), F.lit(None).cast("string").alias("category")
    )
    for row in top_categories:
        other_item_count = row.item_count - F.col("i_category").eqNullSafe(
            row.category
        ).cast("int")
        candidate = F.struct(
            other_item_count.alias("others"), F.lit(row.category).alias("category")
        )
        mode = F.greatest(mode, F.when(other_item_count > 0, candidate))
    return mode["category"]
