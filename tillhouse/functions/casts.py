"""Strict string-to-number casts. Invalid or out-of-range values become null instead of raising.

Spark's built-in casts are too lenient for feed data (they skip control characters and, outside ANSI mode,
truncate '3.7' to 3) and too strict on extreme exponents, so input is validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

# In Java regexes, \s matches ASCII whitespace only.
_INTEGER_PATTERN = r"\A\s*+([+-]?[0-9]++)\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`. Decimals are rounded half away from zero."""
    if isinstance(data_type, IntegralType):
        return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return _parse_decimal(F.regexp_extract(text, _DECIMAL_PATTERN, 1), data_type)
    return text.try_cast(data_type)


def _parse_decimal(text: Column, data_type: DecimalType) -> Column:
    # Check the magnitude cheaply as a double; parsing '1e-999999999' exactly would take a billion digits.
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        magnitude < 10.0 ** -(data_type.scale + 1), F.lit(0).cast(data_type)
    ).when(
        magnitude < 10.0 ** (data_type.precision - data_type.scale + 1),
        text.try_cast(data_type),
    )
