"""A common star schema interface for reports and models, backed by raw deliveries or the lakehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.operators.changes import SIGN
from tillhouse.operators.history import VALIDITY_COLUMNS, build_history
from tillhouse.schema import (
    CALENDAR,
    CLOSED_MONTH,
    DELIVERY_ORDER,
    ITEMS,
    LINE_KEY,
    RECORD_ID,
    SALE_DATE_KEY,
    SALES,
    Source,
)
from tillhouse.session import apply_session_defaults
from tillhouse.sources.deliveries import read_with_schema
from tillhouse.sources.files import Folder
from tillhouse.sources.lakehouse import BRONZE, SILVER, Lakehouse
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.star import (
    get_latest_dimension_records,
    get_latest_sale_lines,
    filter_valid_sales,
    with_category,
    with_sale_date,
    with_sales_month,
)


class Retail:
    """The star schema, derived on the fly from a folder of deliveries."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = apply_session_defaults(spark)
        self.location = location

    def records(self, source: Source) -> DataFrame:
        """Return all raw rows of a source, including duplicates and invalid rows."""
        return read_with_schema(self.spark, self.location, source)

    def lines(self) -> DataFrame:
        return get_latest_sale_lines(self.records(SALES))

    def line_keys(self) -> DataFrame:
        """Return the distinct (ticket, item) keys. Unlike `lines`, this does not need to find the latest record."""
        return filter_valid_sales(self.records(SALES)).select(*LINE_KEY).distinct()

    def visits(self) -> DataFrame:
        """Return the customer and date key of every line. The result may contain duplicates."""
        return self.lines().select("ss_customer_sk", SALE_DATE_KEY)

    def current(self, dimension: Source) -> DataFrame:
        return get_latest_dimension_records(self.records(dimension), dimension).select(
            dimension.columns
        )

    def history(self, dimension: Source, columns: Sequence[str]) -> DataFrame:
        """Return SCD Type 2 history: the key, `columns` and validity of each period in which they were unchanged."""
        records_df = self.records(dimension).select(
            *DELIVERY_ORDER, dimension.key, *columns
        )
        return build_history(records_df, dimension.key, columns).select(
            dimension.key, *columns, *VALIDITY_COLUMNS
        )

    def reusable(self, lines_df: DataFrame) -> DataFrame:
        """Materialize lines that a job reads repeatedly, so deduplication runs only once."""
        return materialize(lines_df)

    def dated_lines(self, until: date | None = None) -> DataFrame:
        """Return lines with their `sale_date`, optionally only those sold on or before `until`."""
        calendar_df = self.current(CALENDAR)
        return with_sale_date(
            self.lines(),
            calendar_df.filter(F.col("d_date") <= until) if until else calendar_df,
        )

    def monthly_lines(self) -> DataFrame:
        """Return lines with their `sales_year` and `sales_month`."""
        return with_sales_month(self.lines(), self.current(CALENDAR))

    def with_category(self, df: DataFrame) -> DataFrame:
        return with_category(df, self.current(ITEMS))

    def purchase_days(self, until: date | None = None) -> DataFrame:
        """Aggregate `revenue` by `customer_id` and `sale_date`, for days with at least one line.

        Rows per customer are bounded by the number of calendar days, regardless of line count,
        so it is safe to apply a window partitioned by customer downstream.
        """
        customer_id = F.col("ss_customer_sk").alias("customer_id")
        by_customer_day = self.dated_lines(until).groupBy(customer_id, "sale_date")
        return by_customer_day.agg(money_sum_or_zero("ss_net_paid").alias("revenue"))


class StoredRetail(Retail):
    """The star schema as persisted by the daily job, already deduplicated."""

    @classmethod
    def of(cls, lakehouse: Lakehouse) -> "StoredRetail":
        return cls(lakehouse.spark, lakehouse.root)

    def records(self, source: Source) -> DataFrame:
        return (
            self._table(BRONZE, source)
            .read()
            .select(RECORD_ID, source.stamp, *source.columns)
        )

    def lines(self) -> DataFrame:
        return self._table(SILVER, SALES).read()

    def line_keys(self) -> DataFrame:
        return self.lines().select(*LINE_KEY)

    def visits(self) -> DataFrame:
        fact = self._table(SILVER, SALES)
        if not fact.corrections:
            return super().visits()
        net_counts_df = (
            fact.read_signed()
            .groupBy("ss_customer_sk", SALE_DATE_KEY)
            .agg(F.sum(SIGN).alias("lines"))
        )
        return net_counts_df.filter("lines > 0").drop("lines")

    def current(self, dimension: Source) -> DataFrame:
        return (
            self._table(SILVER, dimension)
            .read()
            .filter(F.col(CLOSED_MONTH).isNull())
            .select(dimension.columns)
        )

    def history(self, dimension: Source, columns: Sequence[str]) -> DataFrame:
        return (
            self._table(SILVER, dimension)
            .read()
            .select(dimension.key, *columns, *VALIDITY_COLUMNS)
        )

    def reusable(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def _table(self, layer: str, source: Source) -> Table:
        return Lakehouse(self.spark, self.location).stored(layer, source.name)


def open_retail_source(spark: SparkSession, location: str) -> Retail:
    """Open `location`, which is either a lakehouse root or a folder of deliveries."""
    is_lakehouse = Folder(spark, f"{location}/{SILVER}/{SALES.name}").exists()
    return (StoredRetail if is_lakehouse else Retail)(spark, location)
