"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Initial watermark for a table that has not processed any data.
MIN_TIMESTAMP = datetime(1900, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp_ntz literal with microsecond precision. Dates are converted to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def hour_start(timestamp_col: Column) -> Column:
    """Truncate to the hour. Avoids date_trunc, which converts timestamp_ntz through the session time zone."""
    midnight = timestamp_col.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_col))
