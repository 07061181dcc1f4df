"""Strict JSON parsing using Spark's variant type."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VariantType

from tillhouse.functions.casts import parse_text

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Group 2 is the next number outside a string with an exponent or too many digits; group 1 is the text before it.
_LOSSY_NUMBER_PATTERN = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?[\d.]{1,30}+(?![\d.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)
# Prefix for numbers encoded as strings. It is random so that producers cannot spoof it.
_NUMBER_MARKER = uuid4().hex


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in the session. Raise instead of overriding a conflicting user setting."""
    configured_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_SETTING, None)
    if configured_value is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    elif configured_value.lower() != "true":
        raise ValueError(
            f"payloads may name a field twice, which needs {_ALLOW_DUPLICATE_KEYS_SETTING}=true"
        )


def preserve_number_precision(text: Column) -> Column:
    """Encode JSON numbers that Spark would round to doubles as strings, for `typed` to convert later."""
    return F.regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def parse_json_strict(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one well-formed JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash as a checksum. The second element matches the
    checksum only if there is no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(pair, "$[1]", "bigint") == checksum
        return F.when(checksum_matches, F.try_variant_get(pair, "$[0]", "variant"))

    # Bind the parsed value in a lambda so it is evaluated once despite being referenced twice.
    return F.transform(F.array(wrapped), unwrap)[0]


def members(value: Column, field_names: Iterable[str]) -> Column:
    """Return the given fields of a JSON object as a struct of variants, or null if `value` is not an object."""
    return value.try_cast(
        StructType([StructField(name, VariantType()) for name in field_names])
    )


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null if `value` is not an array."""
    return value.try_cast("array<variant>")


def object_entries(value: Column) -> Column:
    """Return the (key, value) pairs of a JSON object, or null if `value` is not an object."""
    return F.map_entries(value.try_cast("map<string,variant>"))


def is_present(value: Column) -> Column:
    """Return whether a field is neither missing nor an explicit JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_mapping = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array',"
        " 'OBJECT', 'object', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    )
    base_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return type_mapping[base_type]


def typed(value: Column, sql_type: str) -> Column:
    """Cast `value` to `sql_type`, returning null on a JSON type mismatch or overflow.

    Types are never coerced: "5" is not a number, 5.0 is not an integer and 5 is not a string.
    """
    if sql_type in _INTEGER_TYPES:
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))
    text = F.when(json_type(value) == "string", value.try_cast("string"))
    if sql_type == "string":
        return F.when(~text.startswith(_NUMBER_MARKER), text)
    decoded = parse_text(
        F.substr(text, F.lit(len(_NUMBER_MARKER) + 1)), DataType.fromDDL(sql_type)
    )
    return F.when(json_type(value) == "number", value.try_cast(sql_type)).when(
        text.startswith(_NUMBER_MARKER), decoded
    )
