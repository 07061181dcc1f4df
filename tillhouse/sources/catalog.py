"""Catalog entries for stored tables.

Data files are registered as external Parquet tables with explicit partition locations. A ledger is
always exposed directly as one such table. Every other entry is a view over one, because ALTER VIEW is
the only statement in Spark's built-in catalog that can swap many partitions atomically.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.versions import Partition


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {literal(location)}"
    )


@dataclass(frozen=True)
class ExternalTable:
    columns: Mapping[str, str]
    partition_by: Sequence[str]
    location: str
    partitions: Mapping[Partition, str]
    # Whether to compute size statistics. Without them Spark assumes a partitioned table is huge,
    # which only holds for fact tables and ledgers.
    measured: bool = True


class CatalogEntry:
    """The catalog object `namespace.name` and its backing tables, named `namespace.name__<label>`."""

    def __init__(self, spark: SparkSession, namespace: str, name: str):
        self.spark = spark
        self.namespace = namespace
        self.name = name.lower()
        self._helper_name = re.compile(rf"{re.escape(self.name)}__[0-9a-f]{{12}}")

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    def qualified(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def present(self) -> set[str]:
        pattern = literal(f"{self.name}|{self.name}__*")
        tables = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.namespace)} LIKE {pattern}"
        )
        names = (row.tableName for row in tables.collect() if not row.isTemporary)
        return {
            name
            for name in names
            if name == self.name or self._helper_name.fullmatch(name)
        }

    def drop(self) -> None:
        """Drop the table and its backing tables from the catalog. They are external, so no files are deleted."""
        self._drop_tables(self.present())

    def _register(self, name: str, table: ExternalTable) -> None:
        self._drop_tables([name])
        partitioning = (
            f"PARTITIONED BY ({name_list(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({column_list(table.columns)}) USING parquet {partitioning} "
            f"LOCATION {literal(table.location)} TBLPROPERTIES (definition = '{_definition_fingerprint(table)}')"
        )
        self._add_partitions(name, table, table.partitions)

    def _add_partitions(
        self, name: str, table: ExternalTable, partitions: Iterable[Partition]
    ) -> None:
        clauses = [
            _partition_clause(table.partition_by, values, table.partitions[values])
            for values in partitions
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        if clauses and table.measured:
            self.spark.sql(
                f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS NOSCAN"
            )

    def _drop_tables(self, names: Iterable[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")


class TableEntry(CatalogEntry):
    """A catalog entry registered directly as an external table."""

    def publish(self, table: ExternalTable, grown_from: ExternalTable | None) -> None:
        """Register `table` under this name. If the current definition is `grown_from`, add only the new partitions.

        Otherwise, swap in a fully registered staging table. The table is briefly missing, but never partially updated.
        """
        qualified_name = self.qualified(self.name)
        current_fingerprint = None
        if self.spark.catalog.tableExists(qualified_name):
            current_fingerprint = (
                self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name} (definition)")
                .collect()[0]
                .value
            )
        if current_fingerprint == _definition_fingerprint(table):
            return
        if grown_from and current_fingerprint == _definition_fingerprint(grown_from):
            self._add_partitions(
                self.name, table, table.partitions.keys() - grown_from.partitions.keys()
            )
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET TBLPROPERTIES (definition = '{_definition_fingerprint(table)}')"
            )
            return
        self._register(
            staging_name := f"{self.name}__{_definition_fingerprint(table)}", table
        )
        self._drop_tables([self.name] if current_fingerprint else [])
        self.spark.sql(
            f"ALTER TABLE {self.qualified(staging_name)} RENAME TO {qualified_name}"
        )


class ViewEntry(CatalogEntry):
    """A catalog entry registered as a view over external tables."""

    def publish(
        self, table: ExternalTable, build_query: Callable[[str], str] | None = None
    ) -> None:
        """Point the view at `table`, unless it is already up to date.

        If given, `build_query` generates the view's SQL from the backing table's qualified name.
        The previous backing table stays registered for in-flight queries.
        """
        backing_name = f"{self.name}__{_definition_fingerprint(table)}"
        existing_names = self.present()
        source = self.qualified(backing_name)
        view_sql = (
            build_query(source).strip()
            if build_query
            else f"SELECT {name_list(table.columns)} FROM {source}"
        )
        current_ddl = self._definition() if self.name in existing_names else ""
        referenced_names = set(self._helper_name.findall(current_ddl))
        if not referenced_names <= existing_names:
            self.drop()
            existing_names, referenced_names = set(), set()
        elif view_sql in current_ddl:
            return

        if backing_name not in referenced_names:
            self._register(backing_name, table)
        command = "ALTER" if self.name in existing_names else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(self.name)} AS {view_sql}")
        self._drop_tables(existing_names - {self.name, *referenced_names, backing_name})

    def drop(self) -> None:
        existing_names = self.present()
        if self.name in existing_names:
            self.spark.sql(f"DROP VIEW {self.qualified(self.name)}")
        self._drop_tables(existing_names - {self.name})

    def _definition(self) -> str:
        return self.spark.sql(
            f"SHOW CREATE TABLE {self.qualified(self.name)}"
        ).collect()[0][0]


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed, sorted copy of a table. When read through the catalog, it joins on `keys` without being shuffled."""

    original: CatalogEntry
    label: str
    location: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    buckets: int

    def write(self, rows: DataFrame, options: Mapping[str, object]) -> None:
        """Write one file per bucket. Earlier copies are dropped from the catalog and re-registered on read."""
        self._copies.drop()
        writer = (
            rows.repartition(self.buckets, *self.keys)
            .write.bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
        )
        writer.saveAsTable(self._name, "parquet", path=self.location, **options)

    def read(self) -> DataFrame:
        keys = name_list(self.keys)
        self.original.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({column_list(self.columns)}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION {literal(self.location)}"
        )
        return self.original.spark.table(self._name)

    @property
    def _copies(self) -> CatalogEntry:
        return CatalogEntry(
            self.original.spark, self.original.namespace, f"{self.original.name}_by_key"
        )

    @property
    def _name(self) -> str:
        return self._copies.qualified(f"{self._copies.name}__{self.label}")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    return (
        "null"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def name_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def column_list(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def _partition_clause(
    partition_by: Sequence[str], values: Partition, location: str
) -> str:
    spec = ", ".join(
        f"{quoted(name)}={literal(value)}"
        for name, value in zip(partition_by, values, strict=True)
    )
    return f"PARTITION ({spec}) LOCATION {literal(location)}"


def _definition_fingerprint(table: ExternalTable) -> str:
    """Return a deterministic hash of the table definition, used to skip re-registering unchanged tables."""
    return sha256(repr(table).encode()).hexdigest()[:12]
