"""Forecast daily revenue per category as level x weekday factor x seasonal factor.

- The level is the interquartile mean of the category's recent daily revenue, adjusted for weekday,
  so that a few very large transactions do not inflate it.
- The weekday factor is estimated across all categories.
- The seasonal factor is last year's sales rate in the forecast period relative to the preceding
  weeks. For categories with few sales lines, it is shrunk towards the global factor.

Both factors are estimated from line counts, which are far less noisy than revenue.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum_or_zero, zero_if_null
from tillhouse.operators.joins import lookup
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize

FORECAST_FROM = date(2024, 12, 4)

# Line count at which an estimated factor and its prior get equal weight.
_SHRINKAGE_PRIOR_LINES = 500


def forecast_revenue(
    daily_sales: DataFrame,
    start: date,
    days: int,
    level_days: int = 56,
    season_days: int = 364,
) -> DataFrame:
    """Compute `forecast_revenue` for `days` days from `start`, using only earlier rows of `daily_sales`.

    The level uses the last `level_days`, the weekday factors the last `season_days`, and the seasonal factor
    the weeks `season_days` ago. Sales older than `season_days + level_days` have no weight. A category with
    a shorter history uses the global seasonal factor, which is 1 if all histories are shorter.
    """
    offset = F.datediff("sale_date", F.lit(start))
    history = daily_sales.filter(offset < 0)
    weekday = F.weekday("sale_date")

    def sum_lines_if(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("lines"))))

    def estimate_seasonality(prior: float) -> Column:
        baseline_lines = sum_lines_if(
            offset.between(-season_days - level_days, -season_days - 1)
        )
        same_period_lines = sum_lines_if(
            offset.between(-season_days, -season_days + days - 1)
        ) * (level_days / days)
        has_full_history = F.min(offset) <= -season_days - level_days
        estimate = (same_period_lines + prior * _SHRINKAGE_PRIOR_LINES) / (
            baseline_lines + _SHRINKAGE_PRIOR_LINES
        )
        return F.when(has_full_history, estimate).otherwise(prior)

    weekday_aggs = [
        sum_lines_if((weekday == day) & (offset >= -season_days))
        + _SHRINKAGE_PRIOR_LINES / 7
        for day in range(7)
    ]
    global_seasonality, *weekday_lines = history.agg(
        estimate_seasonality(1.0), *weekday_aggs
    ).first()
    weekday_factor = F.lit([7 * lines / sum(weekday_lines) for lines in weekday_lines])[
        weekday
    ]

    recent_revenue = F.collect_list(
        F.when(offset >= -level_days, F.col("actual_revenue") / weekday_factor)
    )
    zero_padded = F.concat(
        recent_revenue, F.array_repeat(F.lit(0.0), level_days - F.size(recent_revenue))
    )
    interquartile_values = F.slice(
        F.sort_array(zero_padded), level_days // 4 + 1, level_days // 2
    )
    level = F.aggregate(interquartile_values, F.lit(0.0), lambda acc, x: acc + x) / (
        level_days // 2
    )

    forecast_dates = F.lit([start + timedelta(days=i) for i in range(days)])
    return (
        history.groupBy("product_category")
        .agg(
            (
                F.greatest(level, F.lit(0.0)) * estimate_seasonality(global_seasonality)
            ).alias("typical_day")
        )
        .withColumn("sale_date", F.explode(forecast_dates))
        .select(
            "product_category",
            "sale_date",
            (F.col("typical_day") * weekday_factor).alias("forecast_revenue"),
        )
    )


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_FROM,
    days: int = 28,
    **window_options: int
) -> DataFrame:
    """Forecast each category's daily revenue from `start`, alongside the actual revenue.

    `window_options` (`level_days`, `season_days`) are passed to `forecast_revenue`.
    """
    retail = open_retail_source(spark, data_dir)
    keys = ["product_category", "sale_date"]
    lines = retail.with_category(
        retail.dated_lines(until=start + timedelta(days=days - 1))
    )
    daily_sales = materialize(
        lines.groupBy(keys).agg(
            F.count("*").alias("lines"),
            money_sum_or_zero("ss_net_paid").alias("actual_revenue"),
        )
    )
    with_actuals = lookup(
        forecast_revenue(daily_sales, start, days, **window_options),
        daily_sales,
        keys,
        "left",
    )
    return with_actuals.select(
        *keys,
        zero_if_null("actual_revenue").alias("actual_revenue"),
        "forecast_revenue"
    )
