"""Bronze, silver and gold tables under one storage root."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.schema import BATCH_TS, SALES, Source
from tillhouse.session import apply_session_defaults
from tillhouse.sources.catalog import TableEntry, ViewEntry, create_namespace
from tillhouse.sources.fact import SalesFact
from tillhouse.sources.files import Folder, TemporaryFolder, glob_any_of, unique_name
from tillhouse.sources.keyed import KEY_RANGE, KeyedState, StateTable
from tillhouse.sources.ledger import SEGMENT, Ledger
from tillhouse.sources.scratch import create_temp_folder
from tillhouse.sources.table import Listener, Table

LAYERS = BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


@dataclass(frozen=True)
class Lakehouse:
    """Access to tables stored at `<root>/<layer>/<name>` and registered in the catalog as `<prefix><layer>.<name>`.

    This object is stateless: each table is opened from storage on demand.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    listener: Listener | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, root: TemporaryFolder | None = None
    ) -> "Lakehouse":
        """Create an empty lakehouse with unique namespaces. Its files are deleted on application exit."""
        return cls(
            spark, (root or create_temp_folder(spark)).path, f"scratch_{unique_name()}_"
        ).set_up()

    def set_up(self) -> "Lakehouse":
        """Create any missing namespaces, each at its layer's location."""
        apply_session_defaults(self.spark)
        for layer in LAYERS:
            create_namespace(self.spark, self.prefix + layer, self.folder(layer).path)
        return self

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}")

    def table(self, layer: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Open a table for writing, repairing its catalog entry if necessary. The table need not exist yet."""
        entry = ViewEntry(self.spark, self.prefix + layer, name)
        table_class = (
            StateTable if KEY_RANGE in partition_by else _get_table_class(layer, name)
        )
        table = table_class(
            self.folder(f"{layer}/{name}"), entry, partition_by, self.listener
        )
        if table.current.partition_by == [SEGMENT]:
            return self.named_ledger(layer, name)
        table.sync_catalog()
        return table

    def stored(self, layer: str, name: str) -> Table:
        """Open a table for reading, bypassing the catalog."""
        return _get_table_class(layer, name)(self.folder(f"{layer}/{name}"))

    def tables(self) -> list[Table]:
        """Return all existing tables, discovered by listing storage."""
        version_dirs = Folder(self.spark, self.root).matching(
            f"{glob_any_of(LAYERS)}/*/versions"
        )
        return [
            table
            for table in (self.table(*path.split("/")[:2]) for path in version_dirs)
            if table.exists
        ]

    def ledger(self, source: Source) -> Ledger:
        return self.named_ledger(BRONZE, source.name, source.stamp)

    def named_ledger(
        self, layer: str, name: str, timestamp_col: str = BATCH_TS
    ) -> Ledger:
        entry = TableEntry(self.spark, self.prefix + layer, name)
        ledger = Ledger(
            self.folder(f"{layer}/{name}"), entry, timestamp_col, self.listener
        )
        ledger.sync_catalog()
        return ledger

    def keyed_state(
        self, layer: str, name: str, key: str, partition_by: Sequence[str] = ()
    ) -> KeyedState:
        return KeyedState(self.table(layer, name, [KEY_RANGE, *partition_by]), key)


def _get_table_class(layer: str, name: str) -> type[Table]:
    return SalesFact if (layer, name) == (SILVER, SALES.name) else Table
