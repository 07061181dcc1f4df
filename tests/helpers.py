"""Test helpers for comparing results and building small source tables."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.schema import (
    AMOUNT_TYPE,
    DAILY_SOURCES,
    RECEIPTS,
    RECORD_ID,
    SALES_FEED,
    Source,
)

ALL_SOURCES = (*DAILY_SOURCES, SALES_FEED, RECEIPTS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    AMOUNT_TYPE: pa.decimal128(7, 2),
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for source in ALL_SOURCES:
            path = Path(data_dir, f"{source.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {source.name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, query))


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sort_rows(result.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key_ignoring_floats(row: tuple) -> list:
        return [
            (value is not None, value) if not isinstance(value, float) else (True, 0)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key_ignoring_floats)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, all other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def create_dataframe(
    spark: SparkSession, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame via Arrow, avoiding the Python workers that a list-backed DataFrame needs."""
    schema = DataType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def write_sources(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables, leaving unspecified ones empty. Record IDs default to the row number."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in ALL_SOURCES:
        pq.write_table(
            _to_arrow_table(source, tables.get(source.name, [])),
            data_dir / f"{source.name}.parquet",
        )
    return str(data_dir)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def date_key(day: str) -> int:
    return date.fromisoformat(day).toordinal()


def calendar(
    start_date: str = "2023-01-01",
    end_date: str = "2025-03-31",
    delivered: str = "2024-07-01",
) -> list[dict]:
    days = map(date.fromordinal, range(date_key(start_date), date_key(end_date) + 1))
    return [calendar_day(day.isoformat(), delivered) for day in days]


def calendar_day(day: str, delivered: str = "2024-07-01", **columns) -> dict:
    parsed_date = date.fromisoformat(day)
    defaults = {
        "d_date_sk": date_key(day),
        "d_date": parsed_date,
        "d_year": parsed_date.year,
        "d_moy": parsed_date.month,
    }
    return {"batch_ts": at(delivered), **defaults, **columns}


def days_before(day: str, days: int) -> str:
    return (date.fromisoformat(day) - timedelta(days=days)).isoformat()


def sale(
    delivered="2024-07-01",
    *,
    day="2024-06-10",
    item=1,
    ticket=1,
    customer=1,
    quantity=1,
    paid="1.00",
    **columns,
):
    return {
        "batch_ts": at(delivered),
        "ss_sold_date_sk": day and date_key(day),
        "ss_item_sk": item,
        "ss_ticket_number": ticket,
        "ss_customer_sk": customer,
        "ss_quantity": quantity,
        "ss_sales_price": "1.00",
        "ss_net_paid": paid,
        **columns,
    }


def feed_row(delivered: str = "2024-12-01", **overrides: str) -> dict:
    sale_row = sale(delivered)
    return {name: str(value) for name, value in sale_row.items()} | {
        "batch_ts": sale_row["batch_ts"],
        **overrides,
    }


def item(
    key: int | None,
    delivered: str = "2024-07-01",
    category: str | None = "Toys",
    **columns,
) -> dict:
    return {
        "batch_ts": at(delivered),
        "i_item_sk": key,
        "i_category": category,
        **columns,
    }


def customer(
    key: int | None, delivered: str = "2024-07-01", name: str | None = "A", **columns
) -> dict:
    return {
        "batch_ts": at(delivered),
        "c_customer_sk": key,
        "c_last_name": name,
        **columns,
    }


def _to_arrow_table(source: Source, rows: Sequence[Mapping]) -> pa.Table:
    fields = {RECORD_ID: pa.int64(), source.stamp: pa.timestamp("us")}
    fields |= {name: _ARROW_TYPES[dtype] for name, dtype in source.types.items()}

    def build_record(record_id: int, row: Mapping) -> dict:
        assert row.keys() <= fields.keys()
        amounts = {
            k: Decimal(v)
            for k, v in row.items()
            if source.types.get(k) == AMOUNT_TYPE and v is not None
        }
        return {RECORD_ID: record_id, **row, **amounts}

    return pa.Table.from_pylist(
        [build_record(*entry) for entry in enumerate(rows, 1)], pa.schema(fields)
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
