"""Predict churn: which active customers will make no purchase in the coming months."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import CHURN_DAYS
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize, create_temp_folder

CUTOFF = date(2024, 9, 2)

FEATURES = {
    "silence": "recency_days",
    "recent_visits": "ln(recent_days)",
    "yearly_visits": "ln(days_in_year)",
    "visit_rate": "ln(all_days / (tenure_days + 60))",
    # Recency relative to the customer's average interval between visits.
    "overdue": "ln(1 + recency_days * all_days / (tenure_days - recency_days + 60))",
}


def customer_snapshots(
    purchase_days: DataFrame, snapshot_dates: Sequence[date], horizon: int
) -> DataFrame:
    """Compute features and the `churned` label for the customers active on each `snapshot` date.

    Features use only purchases up to the snapshot date; only the label uses later ones.
    """
    age_days = F.datediff("snapshot", "sale_date")
    past_age_days = F.when(age_days >= 0, age_days)
    activity = (
        purchase_days.withColumn("snapshot", F.explode(F.lit(list(snapshot_dates))))
        .groupBy("customer_id", "snapshot")
        .agg(
            F.min(past_age_days).alias("recency_days"),
            F.max(past_age_days).alias("tenure_days"),
            F.count(past_age_days).alias("all_days"),
            F.count_if(past_age_days < max(horizon, 365)).alias("days_in_year"),
            F.count_if(past_age_days < horizon).alias("recent_days"),
            (F.count_if(age_days.between(-horizon, -1)) == 0).alias("churned"),
        )
    )
    return activity.filter("recent_days > 0").withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )


def training_snapshot_dates(
    cutoff: date, horizon: int = CHURN_DAYS, count: int = 6
) -> list[date]:
    """Return `count` dates whose labels are known by `cutoff`, spread over a year to avoid a seasonal base rate."""
    return [cutoff - timedelta(days=horizon + 366 * i // count) for i in range(count)]


def train_churn_model(snapshots: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to `model_path`, which must not already exist."""
    if snapshots.isEmpty():
        raise ValueError(
            "the sales history is too short to learn churn: no customer was active on a training day"
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="binomial", regParam=1e-3, maxIter=50, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(
        snapshots.withColumn("label", F.col("churned").cast("double"))
    ).save(model_path)


def score_churn(snapshots: DataFrame, model_path: str | None) -> DataFrame:
    """Add `churn_probability` using the saved model. `model_path` may be None if there are no rows to score."""
    if model_path is None:
        return snapshots.withColumn("churn_probability", F.lit(None).cast("double"))
    scored = PipelineModel.load(model_path).transform(snapshots)
    return scored.select(
        *snapshots.columns, vector_to_array("probability")[1].alias("churn_probability")
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon: int = CHURN_DAYS,
    training_days: int = 6,
) -> DataFrame:
    """Score the customers active at `cutoff`, with the actual churn label for the following `horizon` days.

    The model is trained on all customers active on each of `training_days` earlier snapshot dates.
    Raises ValueError if there are customers to score but no training data.
    """
    snapshot_dates = [cutoff, *training_snapshot_dates(cutoff, horizon, training_days)]
    purchases = open_retail_source(spark, data_dir).purchase_days(
        until=cutoff + timedelta(days=horizon)
    )
    snapshots = materialize(customer_snapshots(purchases, snapshot_dates, horizon))
    scoring_set = snapshots.filter(F.col("snapshot") == cutoff)
    model_path = None
    if not scoring_set.isEmpty():
        model_path = f"{create_temp_folder(spark).path}/churn_model"
        train_churn_model(snapshots.filter(F.col("snapshot") < cutoff), model_path)
    return score_churn(scoring_set, model_path).select(
        "customer_id", "recency_days", "churned", "churn_probability"
    )
