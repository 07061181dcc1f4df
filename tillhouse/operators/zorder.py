"""Z-order clustering: a single sort key that co-locates rows with similar values in several columns.

Each column is first bucketed into quantile cells, so that sparse or skewed values use the bits
evenly. A value frequent enough to fill several cells is salted across all of them, which keeps rows
evenly distributed along the curve regardless of key skew.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tillhouse.functions.arrays import array_literal, array_literal_sql
from tillhouse.functions.measures import sketch_merge_key

Z_VALUE = "z_value"
Z_BITS = 40

_BITS_PER_COLUMN = 10
_SKETCH_SIZE = 2000
_TIEBREAK_RANGE = 2**20

# A cell's upper bound as (value, salt). The salt breaks ties between rows with exactly that value.
CellBoundary = tuple[int, int]


class ZOrderCurve:
    """A Z-order curve over the quantile cells of `columns`, computed from one scan of a sample."""

    def __init__(self, sample: DataFrame, columns: Sequence[str]):
        self._bits = min(_BITS_PER_COLUMN, Z_BITS // len(columns))
        self._values = {
            f"_cell_{i}": _as_bigint(sample, name) for i, name in enumerate(columns)
        }
        self._limits = _cell_boundaries(sample, self._values, 2**self._bits)

    def place(self, df: DataFrame) -> DataFrame:
        """Add `z_value` by interleaving the bits of each row's cell indexes."""
        padding = "0" * (len(self._values) - 1)
        cell_cols = list(self._values)
        # Lookup table of cell indexes with zeros between their bits, leaving room for the other columns.
        spread_bits = array_literal(
            (int(padding.join(f"{cell:b}"), 2) for cell in range(2**self._bits)),
            "bigint",
        )
        interleaved = sum(
            F.shiftleft(F.get(spread_bits, cell), i)
            for i, cell in enumerate(reversed(cell_cols))
        )
        return (
            with_cells(df, self._values, self._limits)
            .withColumn(Z_VALUE, interleaved)
            .drop(*cell_cols)
        )


def with_z_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return ZOrderCurve(df, columns).place(df)


def with_quantile_cells(
    df: DataFrame, values: Mapping[str, Column], cell_count: int
) -> DataFrame:
    """For each named bigint expression, add its index among `cell_count` equal-frequency cells.

    The bounds come from a fixed-size sketch and are embedded in the plan as literals, so a retried
    task assigns each row to the same cell.
    """
    return with_cells(df, values, _cell_boundaries(df, values, cell_count))


def with_cells(
    df: DataFrame,
    values: Mapping[str, Column],
    bounds: Mapping[str, Sequence[CellBoundary]],
) -> DataFrame:
    """For each named bigint expression, add the number of its ascending bounds at or below it. Nulls get 0.

    This is a binary search with one projection per step. There are too many for Spark to fuse, so each one
    copies the row. The other columns are packed into a single struct, which is copied as one block.
    """
    salt, helper_cols = F.xxhash64("*"), {}
    for name, value in values.items():
        helper_cols |= {
            f"{name}_value": value,
            f"{name}_lot": F.pmod(
                F.xxhash64(salt, F.lit(name)), F.lit(_TIEBREAK_RANGE)
            ),
        }
    search_cols = [
        value.alias(name)
        for name, value in (helper_cols | dict.fromkeys(values, F.lit(0))).items()
    ]
    df = df.select(F.struct("*").alias("_row"), *search_cols)

    def bisect_step(name: str, step: int) -> Column:
        if not (pivots := bounds[name][step - 1 :: 2 * step]):
            return F.col(name)
        end, salt = (
            f"get({array_literal_sql(numbers, 'bigint')}, {name})"
            for numbers in zip(*pivots, strict=True)
        )
        return F.expr(
            f"2 * {name} + if({name}_value > {end} OR {name}_value = {end} AND {name}_lot >= {salt}, 1, 0)"
        )

    for level in reversed(range(max(map(len, bounds.values())).bit_length())):
        df = df.withColumns({name: bisect_step(name, 2**level) for name in values})
    unpacked = df.select("_row.*", F.struct(*values).alias("_cells"))
    return unpacked.withColumns({name: F.col("_cells")[name] for name in values}).drop(
        "_cells"
    )


def _cell_boundaries(
    df: DataFrame, values: Mapping[str, Column], cell_count: int
) -> dict[str, list[CellBoundary]]:
    """Compute cell bounds with KLL sketches, which keep all 64 bits of a key, unlike percentile_approx's doubles."""
    sketches = [
        F.kll_sketch_agg_bigint(value, _SKETCH_SIZE).alias(name)
        for name, value in values.items()
    ]
    merged = [F.kll_merge_agg_bigint(name, _SKETCH_SIZE).alias(name) for name in values]
    ranks = array_literal([i / cell_count for i in range(1, cell_count + 1)], "double")
    quantiles = [
        F.when(
            F.kll_sketch_get_n_bigint(name) > 0,
            F.kll_sketch_get_quantile_bigint(name, ranks),
        )
        for name in values
    ]
    all_bounds = (
        df.groupBy(sketch_merge_key())
        .agg(*sketches)
        .agg(*merged)
        .select(quantiles)
        .first()
    )
    return {
        name: [
            (end, (i + 1) * _TIEBREAK_RANGE // count)
            for end, count in Counter(ends).items()
            for i in range(count)
        ][:-1]
        for name, ends in zip(values, all_bounds, strict=True)
    }


def _as_bigint(df: DataFrame, name: str) -> Column:
    """Convert a column to bigint, preserving its sort order."""
    dtype = df.schema[name].dataType
    column = F.col(name)
    if isinstance(dtype, IntegralType):
        return column.cast("bigint")
    if isinstance(dtype, DateType):
        return F.unix_date(column).cast("bigint")
    if isinstance(dtype, DecimalType) and dtype.precision <= 18:
        return (column * 10**dtype.scale).cast("bigint")
    raise TypeError(
        f"cannot cluster by {name}: {dtype.simpleString()} is no integer, date or short decimal"
    )
