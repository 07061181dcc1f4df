"""Schema enforcement and data quality rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tillhouse.functions.casts import parse_text

FAILED_COLUMNS = "failed_columns"


def passes_all_rules(rules: Mapping[str, str]) -> Column:
    """Return a predicate that is true where all rules pass. As a filter, it is pushed down to the scan."""
    return F.expr(" AND ".join(f"({rule})" for rule in rules.values()))


def fails_any_rule(rules: Mapping[str, str]) -> Column:
    """Return a non-nullable predicate that is true where any rule evaluates to false or null."""
    return ~passes_all_rules(rules).eqNullSafe(True)


def failed_rule_names(rules: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the failed rules in order, or null if all pass."""
    return _concat_matching_names(
        {name: fails_any_rule({name: rule}) for name, rule in rules.items()}
    )


def try_cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the declared columns and pass the others through.

    A value that cannot be cast becomes null and its column is listed in `failed_columns`.
    """
    casts = _cast_expressions(df, types)
    with_casts = df.withColumns(
        {f"_typed_{name}": cast_expr for name, cast_expr in casts.items()}
    )
    failures = {
        name: _cast_failed(F.col(name), F.col(f"_typed_{name}")) for name in casts
    }
    return with_casts.select(
        *[
            F.col(f"_typed_{name}").alias(name) if name in casts else name
            for name in df.columns
        ],
        _concat_matching_names(failures).alias(FAILED_COLUMNS),
    )


def enforce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the declared columns, failing the job on the first value that cannot be cast."""

    def cast_or_raise(name: str, cast_expr: Column) -> Column:
        message = F.concat(
            F.lit(f"{name} does not fit {types[name]}: "), F.col(name).cast("string")
        )
        return F.when(
            _cast_failed(F.col(name), cast_expr), F.raise_error(message)
        ).otherwise(cast_expr)

    casts = _cast_expressions(df, types)
    return df.withColumns(
        {name: cast_or_raise(name, cast_expr) for name, cast_expr in casts.items()}
    )


def _cast_expressions(df: DataFrame, types: Mapping[str, str]) -> dict[str, Column]:
    """Build cast expressions, skipping columns that already have the target type to preserve predicate pushdown."""
    target_schema = DataType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )
    casts = {}
    for field in target_schema:
        source_type = df.schema[field.name].dataType
        column = F.col(field.name)
        if source_type == field.dataType:
            continue
        is_string = isinstance(source_type, StringType)
        casts[field.name] = (
            parse_text(column, field.dataType)
            if is_string
            else column.try_cast(field.dataType)
        )
    return casts


def _cast_failed(original: Column, converted: Column) -> Column:
    return original.isNotNull() & converted.isNull()


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))
