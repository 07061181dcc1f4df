"""Dry run of personal data erasure for long-inactive customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.defaults import AS_OF, ERASURE_DAYS
from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import ingest_sources
from tillhouse.plans.churn import churn_mart, churned_customers
from tillhouse.plans.daily import load_silver
from tillhouse.plans.erasure import (
    ERASED_CUSTOMERS,
    MART_ATTRIBUTES,
    erase_inactive_customers,
    with_erased_flag,
)
from tillhouse.rehearsals.gold import CUSTOMER_CHURN_SQL
from tillhouse.schema import CUSTOMERS, RECORD_ID
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import create_temp_folder


def customer_erasure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = ERASURE_DAYS
) -> DataFrame:
    """Build the customer ledger, history and churn mart, erase inactive customers, and return all three tables' rows.

    Deleting superseded folders is left to the lakehouse owner. This run owns its lakehouse, so it deletes them too.
    """
    root = create_temp_folder(spark)
    lake = Lakehouse.scratch(spark, root)
    ingest_sources(lake, from_folder(spark, data_dir), sources=[CUSTOMERS])
    load_silver(lake, CUSTOMERS)
    churn_mart(lake).overwrite(
        churned_customers(open_retail_source(spark, data_dir), as_of)
    )
    for folder in erase_inactive_customers(lake, as_of, days):
        root.discard(folder)

    tables = {
        layer: lake.stored(layer, CUSTOMERS.name).read() for layer in (BRONZE, SILVER)
    }
    tables[GOLD] = (
        churn_mart(lake)
        .read()
        .withColumnsRenamed({"customer_id": CUSTOMERS.key, **MART_ATTRIBUTES})
    )
    combined_df = union_all(
        [table.withColumn("layer", F.lit(layer)) for layer, table in tables.items()]
    )
    output_df = combined_df.select(
        "layer", RECORD_ID, *CUSTOMERS.columns, "valid_from", "valid_to"
    )
    return with_erased_flag(
        output_df, lake.stored(SILVER, ERASED_CUSTOMERS).read(), CUSTOMERS.key, "erased"
    )


ERASED_TABLES_SQL = f"""
WITH mart AS ({CUSTOMER_CHURN_SQL}),
inactive AS (SELECT customer_id FROM mart WHERE DATE '2025-01-01' - last_order_date >= 365),
layers AS (
    SELECT 'bronze' AS layer, * FROM store_customer
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM {sql.scd2_history_sql(CUSTOMERS)}
    UNION ALL BY NAME SELECT 'gold' AS layer, customer_id AS c_customer_sk, first_name AS c_first_name,
                             last_name AS c_last_name, email AS c_email_address FROM mart)
SELECT layer, record_id, c_customer_sk,
       {sql.listed(f"if(erased, NULL, {name}) AS {name}" for name in CUSTOMERS.attributes)},
       valid_from, valid_to, erased
FROM (SELECT *, coalesce(c_customer_sk IN (FROM inactive), false) AS erased FROM layers)"""
