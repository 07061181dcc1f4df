"""Exact ranks, running totals and quantiles without a single-partition sort."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total (`<name>`) and a grand total (`<name>_overall`) for each measure.

    `order_by` must have no ties. Rows are range-partitioned, and each partition's running total is
    offset by the sum of the preceding partitions. The partitioned rows are materialized because range
    bounds are sampled, and the offsets and running totals must use the same partitioning.
    """
    ranged = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = ranged.groupBy("_range").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    # These two unpartitioned windows process only one row per range.
    running_window = Window.orderBy("_range")
    global_window = Window.partitionBy()
    offsets = totals.select(
        "_range",
        *[
            (F.sum(name).over(running_window) - F.col(name)).alias(f"_start_{name}")
            for name in measures
        ],
        *[
            F.sum(name).over(global_window).alias(f"{name}_overall")
            for name in measures
        ],
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(f"_start_{name}") + F.sum(measure).over(local_window)
        for name, measure in measures.items()
    }
    return (
        ranged.join(offsets, "_range")
        .withColumns(sums)
        .drop("_range", *[f"_start_{name}" for name in measures])
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add a score for each metric: 1 + floor(num_buckets * W / N), where W of the N rows have a smaller value.

    Only distinct values are ranked, then reduced to the lower bound of each bucket. These thresholds
    are compared as literals, which avoids a skewed join on a value that most rows share.
    `df` is read twice.
    """
    values = df.select(F.posexplode(F.array(*metrics.values())).alias("merit", "value"))
    counts = running_totals(
        values.groupBy("merit", "value").count(),
        ["merit", "value"],
        {"seen": F.col("count")},
    )
    row_count_sql = f"(seen_overall DIV {len(metrics)})"
    bucket = F.expr(
        f"1 + {num_buckets} * (seen - count - merit * {row_count_sql}) DIV {row_count_sql}"
    ).alias("grade")
    thresholds = (
        counts.groupBy("merit", bucket).agg(F.min("value").alias("value")).collect()
    )

    scores = {name: F.lit(1) for name in metrics}
    for threshold in sorted(thresholds):
        name = list(metrics)[threshold.merit]
        scores[name] = F.when(
            metrics[name] >= threshold.value, threshold.grade
        ).otherwise(scores[name])
    return df.withColumns(scores)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count `rows` per key and value, adding the ascending cumulative `rows_so_far` and the key total `rows_in_all`.

    Rows are aggregated first, so the window processes only each key's distinct values.
    Use this for values with bounded cardinality, such as prices or day counts.
    """
    window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    return counts.withColumns(
        {
            "rows_so_far": F.sum("rows").over(window.orderBy(value_col)),
            "rows_in_all": F.sum("rows").over(window),
        }
    )


def exact_quantile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate a cumulative histogram to the value at the 1-based rank ceil(quantile * n)."""
    reaches_rank = (
        F.col("rows_so_far") * quantile.denominator
        >= F.col("rows_in_all") * quantile.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))


def daily_window(date_col: Column | str) -> WindowSpec:
    """Return a window for data with one row per day. It runs in one task but does not grow with sales volume."""
    return Window.orderBy(date_col)
