"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.reports.customers import recency_frequency_monetary
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize

# Visits and spend span orders of magnitude; without a log transform the house account would form its own cluster.
FEATURES = {
    "silence": "recency_days",
    "visits": "ln(frequency)",
    "spend": "ln(1 + greatest(monetary, 0))",
}


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return the RFM metrics and k-means `segment` of each customer who has made a purchase."""
    rfm = materialize(
        recency_frequency_monetary(open_retail_source(spark, data_dir), as_of)
    )
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.lit(0))
    features = rfm.withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, maxIter=60, tol=5e-3, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*rfm.columns, "segment")
    )
