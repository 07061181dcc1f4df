"""Customer reports: cohort retention, RFM scoring and identity resolution."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import AS_OF
from tillhouse.functions.measures import money_sum, money_sum_or_zero
from tillhouse.functions.times import month_number, month_start
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_quantile_scores
from tillhouse.schema import CUSTOMERS
from tillhouse.sources.retail import Retail, open_retail_source
from tillhouse.sources.scratch import materialize


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly active customers, retention and revenue for each cohort, defined by first purchase month."""
    sales = open_retail_source(spark, data_dir).dated_lines(as_of)
    monthly_spend = sales.groupBy(
        "ss_customer_sk", month_start("sale_date").alias("month")
    ).agg(F.sum("ss_net_paid").alias("paid"))
    cohort_activity = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("ss_customer_sk"))
        )
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "month_offset"
            ),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum_or_zero("paid").alias("revenue"),
        )
    )
    # Every customer is active in their first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


COHORT_RETENTION_SQL = f"""
WITH {sql.STAR_CTES},
bought AS (FROM dated_lines WHERE sale_date <= '2025-01-01'),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT ss_customer_sk, date_trunc('month', min(sale_date))::DATE AS cohort_month FROM bought GROUP BY ALL))
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS month_offset, cohort_size,
       count(DISTINCT ss_customer_sk) AS active_customers, active_customers / cohort_size AS retention,
       {sql.REVENUE_OR_ZERO} AS revenue
FROM bought JOIN cohorts USING (ss_customer_sk) GROUP BY 1, 2, 3"""


def recency_frequency_monetary(retail: Retail, as_of: date) -> DataFrame:
    """Return each buyer's days since last purchase, number of purchase days and total spend."""
    return (
        retail.purchase_days(as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            money_sum("revenue").alias("monetary"),
        )
    )


BUYER_VALUE_SQL = f"""
WITH {sql.STAR_CTES}
SELECT ss_customer_sk AS customer_id, (DATE '2025-01-01' - max(sale_date))::INT AS recency_days,
       count(DISTINCT sale_date) AS frequency, {sql.REVENUE_OR_ZERO} AS monetary
FROM dated_lines WHERE sale_date <= '2025-01-01' GROUP BY ss_customer_sk"""


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, grades: int = 5
) -> DataFrame:
    """Score each buyer from 1 to `grades` on recency, frequency and monetary value. Ties get the same score."""
    buyers = materialize(
        recency_frequency_monetary(open_retail_source(spark, data_dir), as_of)
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return with_quantile_scores(buyers, metrics, grades)


RFM_SCORES_SQL = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
          (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
          (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM ({BUYER_VALUE_SQL})"""


def account_links(customers: DataFrame) -> DataFrame:
    """Return edges (a, b) between accounts that have ever shared an email address or a loyalty card.

    Each account links only to the lowest account key with the same identifier, so the edge count
    grows linearly rather than quadratically with the number of accounts sharing it.
    """

    def normalize(col_name: str) -> Column:
        return F.translate(F.trim(col_name), ascii_uppercase, ascii_lowercase)

    email = normalize("c_email_address")
    card_id = normalize("c_customer_id")
    values = F.array(F.when(email.contains("@"), email), F.when(card_id != "", card_id))
    identifiers = customers.select(
        F.col(CUSTOMERS.key).alias("a"), F.posexplode(values).alias("kind", "value")
    ).dropna()
    key_bounds = identifiers.groupBy("kind", "value").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    return (
        lookup(identifiers, key_bounds.filter("b != last"), ["kind", "value"])
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked accounts so that switching accounts is not mistaken for churn."""
    key = CUSTOMERS.key
    customers = (
        open_retail_source(spark, data_dir).records(CUSTOMERS).dropna(subset=key)
    )
    components = materialize(connected_components(account_links(customers)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = lookup(components, groups, "component").withColumnRenamed("node", key)
    return (
        customers.select(key)
        .distinct()
        .join(members, key, "left")
        .select(
            key,
            F.coalesce("group_id", key).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
