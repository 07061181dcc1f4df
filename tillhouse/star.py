"""Star schema helpers that derive sale lines and current dimension rows, and join the two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.quality import passes_all_rules
from tillhouse.schema import (
    CALENDAR,
    DELIVERY_ORDER,
    LINE_KEY,
    SALE_DATE_KEY,
    SALES_RULES,
    Source,
)

DATE_JOIN_KEYS = {"ss_sold_date_sk": "d_date_sk"}
ITEM_JOIN_KEYS = {"ss_item_sk": "i_item_sk"}
CUSTOMER_JOIN_KEYS = {"ss_customer_sk": "c_customer_sk"}

MONTH_COLUMNS = ("sales_year", "sales_month")
MONTH_CATEGORY_COLUMNS = (*MONTH_COLUMNS, "product_category")


def filter_valid_sales(df: DataFrame) -> DataFrame:
    return df.filter(passes_all_rules(SALES_RULES))


def get_latest_sale_lines(df: DataFrame) -> DataFrame:
    """Return the latest valid record for each item and ticket.

    Validation runs before deduplication so that an invalid record never supersedes a valid one,
    and so that the predicates are pushed down to the scan.
    """
    return latest_per_key(filter_valid_sales(df), LINE_KEY, DELIVERY_ORDER)


def get_latest_dimension_records(df: DataFrame, dimension: Source) -> DataFrame:
    """Return the latest record for each non-null dimension key."""
    keyed_df = df.filter(F.col(dimension.key).isNotNull())
    return latest_per_key(keyed_df, [dimension.key], DELIVERY_ORDER)


def month_columns(calendar: DataFrame, *others: str) -> DataFrame:
    return calendar.selectExpr(
        "d_date_sk", "d_year AS sales_year", "d_moy AS sales_month", *others
    )


def category_columns(items: DataFrame, *others: str) -> DataFrame:
    return items.selectExpr("i_item_sk", "i_category AS product_category", *others)


def with_sales_month(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `sales_year` and `sales_month`, dropping rows with an unmatched date key."""
    return _join_calendar(df, month_columns(calendar))


def with_sale_date(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `sale_date`, dropping rows whose date key is unmatched or maps to a null date."""
    dates = calendar.selectExpr("d_date_sk", "d_date AS sale_date").filter(
        "sale_date IS NOT NULL"
    )
    return _join_calendar(df, dates)


def with_category(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add `product_category`, dropping rows with an unmatched item key."""
    return lookup(df, category_columns(items), ITEM_JOIN_KEYS)


def _join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar with a plain equi-join, which allows dynamic partition pruning on the fact table."""
    return df.join(calendar, F.col(SALE_DATE_KEY) == F.col(CALENDAR.key)).drop(
        CALENDAR.key
    )
