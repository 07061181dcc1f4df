"""Building blocks for each job's reference SQL.

A constant named `..._SQL` defines a job's expected result, with default parameters, as a single
DuckDB query over the source tables. It is an executable specification that the tests compare with
the job's output. The jobs themselves never run it.
"""

from collections.abc import Iterable

from tillhouse.schema import (
    CALENDAR,
    CUSTOMERS,
    ITEMS,
    CORE_LINE_COLUMNS,
    SALES,
    Source,
)


def listed(names: Iterable[str], prefix: str = "") -> str:
    return ", ".join(prefix + name for name in names)


SALES_COLUMNS = listed(SALES.columns)
CORE_COLUMNS = listed(CORE_LINE_COLUMNS)
LATEST_FIRST = "ORDER BY batch_ts DESC, record_id DESC"

IS_VALID = """coalesce(ss_quantity > 0 AND ss_sales_price IS NOT NULL AND ss_sold_date_sk IS NOT NULL
    AND ss_item_sk IS NOT NULL AND ss_customer_sk IS NOT NULL, false)"""


def sale_lines_sql(condition: str = "true", table: str = SALES.name) -> str:
    """Build a subquery for the latest valid record per item and ticket among those matching `condition`."""
    return f"""(SELECT * FROM {table} WHERE {IS_VALID} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY ss_item_sk, ss_ticket_number {LATEST_FIRST}) = 1)"""


def latest_records_sql(dimension: Source, condition: str = "true") -> str:
    """Build a subquery for the latest record per key among those matching `condition`."""
    return f"""(SELECT * FROM {dimension.name} WHERE {dimension.key} IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY {dimension.key} {LATEST_FIRST}) = 1)"""


def latest_per_batch_sql(dimension: Source) -> str:
    """Build a subquery for the latest record per key and batch."""
    return f"""(SELECT * FROM {dimension.name} WHERE {dimension.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {dimension.key}, batch_ts ORDER BY record_id DESC) = 1)"""


def scd2_history_sql(
    dimension: Source, tracked_columns: Iterable[str] | None = None
) -> str:
    """Build a subquery for a dimension's SCD Type 2 history."""
    key_window = f"(PARTITION BY {dimension.key} ORDER BY batch_ts)"
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER by_key"
        for name in tracked_columns or dimension.attributes
    )
    return f"""(SELECT *, batch_ts AS valid_from, lead(batch_ts) OVER {key_window} AS valid_to,
           lead(batch_ts) OVER {key_window} IS NULL AS is_active
    FROM (SELECT * FROM {latest_per_batch_sql(dimension)} WINDOW by_key AS {key_window}
          QUALIFY row_number() OVER by_key = 1 OR {has_changed}))"""


def asof_dimension_sql(dimension: Source) -> str:
    """Build a subquery for ASOF joins on `since`, backdating each key's first record to the minimum timestamp."""
    return f"""(SELECT *, CASE WHEN batch_ts = min(batch_ts) OVER (PARTITION BY {dimension.key})
                           THEN TIMESTAMP '0001-01-01' ELSE batch_ts END AS since
    FROM {latest_per_batch_sql(dimension)})"""


def line_join_condition(left: str, right: str) -> str:
    return (
        f"{left}.ss_item_sk = {right}.ss_item_sk"
        f" AND {left}.ss_ticket_number IS NOT DISTINCT FROM {right}.ss_ticket_number"
    )


# Common table expressions for the star schema. Start a query with `WITH {STAR_CTES}` to use them.
STAR_CTES = f"""
lines AS {sale_lines_sql()},
calendar AS {latest_records_sql(CALENDAR)},
items AS {latest_records_sql(ITEMS)},
customers AS {latest_records_sql(CUSTOMERS)},
dated_lines AS (
    SELECT lines.*, d_date AS sale_date
    FROM lines JOIN calendar ON ss_sold_date_sk = d_date_sk WHERE d_date IS NOT NULL),
monthly_lines AS (
    SELECT lines.*, d_year AS sales_year, d_moy AS sales_month
    FROM lines JOIN calendar ON ss_sold_date_sk = d_date_sk),
mart_lines AS (
    SELECT monthly_lines.*, i_category AS product_category
    FROM monthly_lines JOIN items ON ss_item_sk = i_item_sk)"""

REVENUE = "sum(ss_net_paid)::DECIMAL(17,2)"
REVENUE_OR_ZERO = "coalesce(sum(ss_net_paid), 0)::DECIMAL(17,2)"
QUANTITY = "sum(ss_quantity)::BIGINT"
