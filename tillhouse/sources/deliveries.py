"""Readers for source data in a directory of Parquet tables or a catalog namespace."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.schema import RECORD_ID, Source

# A reader that returns all rows of a source with its actual schema, including undeclared columns.
Deliveries = Callable[[Source], DataFrame]


def source_path(data_dir: str, source: Source) -> str:
    return f"{data_dir}/{source.name}.parquet"


def read_with_schema(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(source.ddl).parquet(source_path(data_dir, source))


def from_folder(spark: SparkSession, data_dir: str) -> Deliveries:
    """Return a reader for sources stored at `<data_dir>/<name>.parquet`."""
    return lambda source: spark.read.parquet(source_path(data_dir, source))


def from_catalog(
    spark: SparkSession, namespace: str, table_names: Mapping[str, str] | None = None
) -> Deliveries:
    """Return a reader for source tables in `namespace`. `table_names` overrides the table name per source."""
    return lambda source: spark.table(
        f"{namespace}.{(table_names or {}).get(source.name, source.name)}"
    )


def as_one_delivery(read_snapshot: Deliveries, snapshot_ts: datetime) -> Deliveries:
    """Expose snapshot tables that lack batch timestamps and record IDs as a single batch at `snapshot_ts`.

    The record ID is a hash of the row, so tie-breaking between rows with the same key is deterministic.
    """

    def read(source: Source) -> DataFrame:
        df = read_snapshot(source)
        row_json = F.to_json(F.struct("*"))
        return df.withColumns(
            {
                RECORD_ID: F.xxhash64(row_json),
                source.stamp: timestamp_literal(snapshot_ts),
            }
        )

    return read
