"""Estimate price elasticity: how the quantity on a sales line responds to its discount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.sources.retail import open_retail_source

_MIN_VARIANCE = 1e-12


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(sales price / list price) for each category.

    Prices above the list price or below a tenth of it are excluded as data entry errors. The fit needs
    only five moments, which are aggregated map-side. It is null if either variable has near-zero variance.
    """
    retail = open_retail_source(spark, data_dir)
    price = F.col("ss_sales_price")
    list_price = F.col("ss_list_price")
    lines = retail.with_category(
        retail.lines().filter(
            (list_price > 0) & (price * 10 >= list_price) & (price <= list_price)
        )
    )
    x, y = F.col("x"), F.col("y")
    points = lines.withColumns(
        {
            "x": F.log(price.cast("double") / list_price.cast("double")),
            "y": F.log("ss_quantity"),
        }
    )
    slope = F.when(
        F.least(F.var_pop(x), F.var_pop(y)) >= _MIN_VARIANCE,
        F.covar_pop(x, y) / F.var_pop(x),
    )
    return points.groupBy("product_category").agg(
        F.count("*").alias("line_count"),
        slope.alias("elasticity"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y)).alias("r_squared"),
    )


ELASTICITY_SQL = f"""
WITH {sql.STAR_CTES},
points AS (
    SELECT i_category, ln(ss_sales_price::DOUBLE / ss_list_price::DOUBLE) AS x, ln(ss_quantity) AS y
    FROM lines JOIN items ON ss_item_sk = i_item_sk
    WHERE ss_list_price > 0 AND ss_sales_price BETWEEN ss_list_price * 0.1 AND ss_list_price)
SELECT i_category AS product_category, count(*) AS line_count,
       if(least(var_pop(x), var_pop(y)) >= 1e-12, regr_slope(y, x), NULL) AS elasticity,
       if(elasticity IS NULL, NULL, regr_intercept(y, x)) AS intercept,
       if(elasticity IS NULL, NULL, regr_r2(y, x)) AS r_squared
FROM points GROUP BY i_category"""
