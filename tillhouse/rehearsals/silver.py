"""Silver load scenarios for the sales fact table, its quarantine table and the SCD2 dimensions."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.functions.measures import money_sum_or_zero, zero_if_null
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.changes import SIGN
from tillhouse.operators.history import VALIDITY_COLUMNS
from tillhouse.operators.joins import union_all
from tillhouse.plans.maintenance import LOOKUP_COLUMNS, cluster_table
from tillhouse.plans.sales import refresh_quarantine, sales_fact
from tillhouse.rehearsals.staging import (
    DECEMBER,
    OCTOBER,
    build_fact,
    load_dimension_from_folder,
)
from tillhouse.schema import (
    BATCH_TS,
    BRONZE_TS,
    DIMENSIONS,
    RECORD_ID,
    SALE_DATE_KEY,
    SALES,
    Source,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import read_with_schema
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.retail import open_retail_source
from tillhouse.sources.scratch import materialize

# Glob matching the output folder of each fact table write: partitions, corrections and the keyed copy.
_FACT_WRITES = "{data,changes,by_key}/*"


def silver_sales_load(
    spark: SparkSession, data_dir: str, pause_at: date = DECEMBER
) -> DataFrame:
    """Create the fact table from batches before `pause_at`, upsert the rest, and return its rows."""
    fact = build_fact(Lakehouse.scratch(spark), data_dir, (pause_at, None))
    return fact.read_whole().select(RECORD_ID, *SALES.columns, BRONZE_TS)


SALES_FACT_SQL = f"""
SELECT record_id, {sql.SALES_COLUMNS}, batch_ts AS bronze_ingestion_ts FROM {sql.sale_lines_sql()}"""


def sales_week_of_loads(
    spark: SparkSession, data_dir: str, num_batches: int = 7
) -> DataFrame:
    """Run an initial load, load the last `num_batches` batches one at a time, then run the weekly clustering.

    Returns one row per step with the totals read from the catalog table after that step, the number of
    line items inserted and replaced, and the total row count of the newly written files.
    """
    lake = Lakehouse.scratch(spark)
    batch_ts_df = read_with_schema(spark, data_dir, SALES).select(BATCH_TS).distinct()
    cutoffs = sorted(
        ts
        for (ts,) in batch_ts_df.orderBy(F.desc(BATCH_TS)).limit(num_batches).collect()
    )

    def run_step(step_no: int, kind: str, action: Callable[[], object]) -> DataFrame:
        fact_before = sales_fact(lake)
        existing = set(fact_before.folder.matching(_FACT_WRITES))
        action()
        fact = sales_fact(lake)
        paths = [
            f"{fact.folder.path}/{name}"
            for name in fact.folder.matching(_FACT_WRITES)
            if name not in existing
        ]
        written = (
            spark.read.schema(SALES.ddl)
            .parquet(*paths, recursiveFileLookup=True)
            .count()
            if paths
            else 0
        )
        changes = fact.changes_since(fact_before.current.number)
        counts = (
            {}
            if changes is None
            else dict(map(tuple, changes.groupBy(SIGN).count().collect()))
        )
        metrics = {
            "inserted": counts.get(1, 0) - counts.get(-1, 0),
            "replaced": counts.get(-1, 0),
            "rows_written": written,
        }
        totals = spark.table(fact.name).agg(
            F.count("*").alias("line_count"),
            F.count_distinct(SALE_DATE_KEY).alias("date_count"),
            zero_if_null(F.sum("ss_quantity")).alias("total_quantity"),
            money_sum_or_zero("ss_net_paid").alias("total_revenue"),
        )
        step_cols = (
            F.lit(step_no).alias("step_no"),
            F.lit(kind).alias("kind"),
            timestamp_literal(fact.watermark).alias("watermark"),
        )
        return materialize(
            totals.select(
                *step_cols,
                "*",
                *[F.lit(n).cast("bigint").alias(k) for k, n in metrics.items()],
            )
        )

    loads = [
        partial(build_fact, lake, data_dir, [cutoff]) for cutoff in (*cutoffs, None)
    ]
    actions = [*loads, lambda: cluster_table(sales_fact(lake), LOOKUP_COLUMNS)]
    kinds = ["initial", *["daily"] * len(cutoffs), "rewrite"]
    return union_all(
        [
            run_step(step_no, *step)
            for step_no, step in enumerate(zip(kinds, actions, strict=True))
        ]
    )


WEEK_OF_LOADS_SQL = f"""
WITH week AS (SELECT DISTINCT batch_ts FROM store_sales ORDER BY 1 DESC LIMIT 7),
steps AS (
    SELECT 0 AS step_no, 'initial' AS kind, max(batch_ts) AS stamp FROM store_sales ANTI JOIN week USING (batch_ts)
    UNION ALL SELECT row_number() OVER (ORDER BY batch_ts), 'daily', batch_ts FROM week
    UNION ALL SELECT count(*) + 1, 'rewrite', max(batch_ts) FROM week),
held AS (
    SELECT *, min(batch_ts) OVER line AS first_ts FROM steps JOIN store_sales ON batch_ts <= stamp WHERE {sql.IS_VALID}
    WINDOW line AS (PARTITION BY step_no, ss_item_sk, ss_ticket_number)
    QUALIFY row_number() OVER (line {sql.LATEST_FIRST}) = 1)
SELECT step_no::INT AS step_no, kind, coalesce(steps.stamp, TIMESTAMP '1900-01-01') AS watermark,
       count(record_id) AS line_count, count(DISTINCT ss_sold_date_sk) AS date_count,
       coalesce({sql.QUANTITY}, 0) AS total_quantity, {sql.REVENUE_OR_ZERO} AS total_revenue,
       count(record_id) FILTER (kind = 'initial' OR kind = 'daily' AND first_ts = steps.stamp) AS inserted,
       count(record_id) FILTER (kind = 'daily' AND first_ts < batch_ts AND batch_ts = steps.stamp) AS replaced
FROM steps LEFT JOIN held USING (step_no, kind) GROUP BY 1, 2, 3"""


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarantine table from all batches and return its records with their rejection reasons."""
    rejected = refresh_quarantine(
        Lakehouse.scratch(spark), open_retail_source(spark, data_dir).records(SALES)
    ).read()
    return rejected.select(
        RECORD_ID,
        BATCH_TS,
        "ss_item_sk",
        "ss_ticket_number",
        "reasons",
        "copies",
        "has_valid_row",
    )


QUARANTINE_SQL = f"""
SELECT record_id, batch_ts, ss_item_sk, ss_ticket_number, reasons, copies,
       EXISTS (SELECT 1 FROM store_sales v WHERE {sql.IS_VALID} AND {sql.line_join_condition("v", "r")})
           AS has_valid_row
FROM (SELECT record_id, batch_ts, ss_item_sk, ss_ticket_number, count(*) AS copies,
             concat_ws(',', if(ss_sold_date_sk IS NULL, 'null_date', NULL),
                            if(ss_item_sk IS NULL, 'null_item', NULL),
                            if(ss_customer_sk IS NULL, 'null_customer', NULL),
                            if(ss_quantity > 0, NULL, 'bad_quantity'),
                            if(ss_sales_price IS NULL, 'null_price', NULL)) AS reasons
      FROM store_sales WHERE NOT {sql.IS_VALID} GROUP BY ALL) r"""


def silver_dimensions_load(
    spark: SparkSession,
    data_dir: str,
    pause_at: date = OCTOBER,
    dimensions: Sequence[Source] = DIMENSIONS,
) -> DataFrame:
    """Build the SCD2 dimensions with an initial and an incremental load, and return all row versions."""
    lake = Lakehouse.scratch(spark)
    for cutoff in (pause_at, None):
        load = partial(load_dimension_from_folder, lake, data_dir, cutoff=cutoff)
        run_concurrently(spark, [partial(load, dimension) for dimension in dimensions])

    def read_versions(dimension: Source) -> DataFrame:
        name_col = F.lit(dimension.name).alias("dimension")
        key_col = F.col(dimension.key).alias("dim_key")
        return (
            lake.stored(SILVER, dimension.name)
            .read()
            .select(name_col, key_col, RECORD_ID, *VALIDITY_COLUMNS)
        )

    return union_all([read_versions(dimension) for dimension in dimensions])


DIMENSION_VERSIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{dimension.name}' AS dimension, {dimension.key} AS dim_key, record_id,
       valid_from, valid_to, is_active
FROM {sql.scd2_history_sql(dimension)}""" for dimension in DIMENSIONS
)
