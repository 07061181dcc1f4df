"""MERGE operations expressed as a changelog of signed rows.

Every change to a keyed table is represented by rows with `sign` -1 (retract an existing row) or
+1 (insert a row). An insert or delete is one row, and an update is two. The same rows determine
which table partitions to rewrite and which deltas to apply to a mart's aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, anti_join, lookup, union_all

SIGN = "sign"

# Predicate on the existing and incoming rows (as structs): true if the incoming row should replace the existing one.
UpdateCondition = Callable[[Column, Column], Column]


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn(SIGN, F.lit(sign))


def added(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col(SIGN) > 0).drop(SIGN)


def removed(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col(SIGN) < 0).drop(SIGN)


def as_signed_rows(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Emit a -1 row for each non-null struct in column `old` and a +1 row for each in column `new`.

    Fields found only in `old` keep their values; fields found only in `new` are null in the -1 rows.
    """
    old_fields, new_fields = (pairs.schema[name].dataType.names for name in (old, new))
    before = F.col(old)
    after = F.col(new)
    is_retraction = F.col(SIGN) < 0

    def select_field(name: str) -> Column:
        old_value = before[name] if name in old_fields else None
        return (
            F.when(is_retraction, old_value)
            .otherwise(after[name] if name in new_fields else old_value)
            .alias(name)
        )

    exploded = pairs.select(old, new, F.explode(F.lit([-1, 1])).alias(SIGN))
    non_null = exploded.filter(
        F.when(is_retraction, before.isNotNull()).otherwise(after.isNotNull())
    )
    return non_null.select(
        *map(select_field, dict.fromkeys(new_fields + old_fields)), SIGN
    )


def always(old: Column, new: Column) -> Column:
    return F.lit(True)


def update_if_newer(order_by: Sequence[str]) -> UpdateCondition:
    """Update only if the incoming record is newer by `order_by`, making the merge independent of arrival order."""
    return lambda old, new: _select_struct_fields(
        new, order_by
    ) > _select_struct_fields(old, order_by)


def update_if_changed(columns: Sequence[str]) -> UpdateCondition:
    """Update only if any of `columns` differs, using a null-safe comparison."""
    return lambda old, new: ~_select_struct_fields(new, columns).eqNullSafe(
        _select_struct_fields(old, columns)
    )


def net_change(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the signed rows that turn `old` into `new`. Both must have the same columns and unique keys."""
    return _join_and_diff(old, new, keys, update_if_changed(old.columns), "full")


def upsert_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    should_update: UpdateCondition = always,
) -> DataFrame:
    """Return the signed rows that insert new keys and update existing ones where `should_update` is true.

    Columns found only in `target` keep their values; columns found only in `source` are null in the
    -1 rows. A semi join finds the matches first, which avoids shuffling `target` when `source` has few keys.
    """
    return _join_and_diff(
        semi_join(target, source, keys), source, keys, should_update, "left"
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target` with the keys of the -1 rows removed and the +1 rows appended."""
    return anti_join(target, removed(changes), keys).unionByName(added(changes))


def aggregate_changes(
    target: DataFrame, deltas: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the signed rows that add `deltas` to the aggregates in `target`.

    Every non-key column of `deltas` is an additive measure. `count_col` names the one that holds a group's
    row count: a group whose count drops to zero is removed, to match a full recomputation.
    """
    measures = [field for field in deltas.schema if field.name not in keys]
    combined = union_all(
        [with_sign(target.select(*deltas.columns), -1), with_sign(deltas, 1)]
    )

    def sum_if(condition: Column, sign: int) -> Column:
        sums = [
            F.sum(F.when(condition, F.col(m.name))).cast(m.dataType).alias(m.name)
            for m in measures
        ]
        return F.struct(*sums, F.lit(sign).alias(SIGN))

    totals = combined.groupBy(*keys).agg(
        sum_if(F.col(SIGN) < 0, -1).alias("_old"), sum_if(F.lit(True), 1).alias("_new")
    )
    is_changed = update_if_changed([m.name for m in measures])(
        F.col("_old"), F.col("_new")
    )
    changes = totals.filter(is_changed).select(*keys, F.inline(F.array("_old", "_new")))
    return changes.filter(F.col(count_col) != 0)


def _join_and_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    should_update: UpdateCondition,
    how: str,
) -> DataFrame:
    before, after = F.col("_old"), F.col("_new")
    join_sides = (
        df.select(*keys, F.struct("*").alias(name))
        for df, name in ((new, "_new"), (old, "_old"))
    )
    changed = lookup(*join_sides, keys, how).filter(
        before.isNull() | after.isNull() | should_update(before, after)
    )
    return as_signed_rows(changed, "_old", "_new")


def _select_struct_fields(struct: Column, field_names: Sequence[str]) -> Column:
    return F.struct(*[struct[name].alias(name) for name in field_names])
