"""Tests for table merges, versioning, the change feed and catalog registration."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest

from tests.helpers import create_dataframe, sort_rows, local_path, rows_of
from tillhouse.operators.changes import update_if_changed, update_if_newer
from tillhouse.sources.lakehouse import LAYERS, SILVER, Lakehouse
from tillhouse.sources.table import SchemaMismatchError, Table
from tillhouse.sources.versions import make_watermark_progress

COLUMNS = "id bigint, amount int, part string"
KEY = ["id"]


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, COLUMNS, values)


@pytest.fixture
def signed_rows(spark):
    return lambda *values: create_dataframe(spark, f"{COLUMNS}, sign int", values)


def open_table(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "things", ["part"])


def assert_table_rows(table: Table, expected: list[tuple]) -> None:
    assert rows_of(table.read()) == sort_rows(expected)
    assert rows_of(table.spark.table(table.name)) == sort_rows(expected)


def test_each_layer_has_its_own_namespace_and_location(spark, lake):
    for layer in LAYERS:
        location = spark.catalog.getDatabase(lake.set_up().prefix + layer).locationUri
        assert local_path(location) == local_path(lake.root) / layer


def test_null_and_special_character_partition_values_round_trip(lake, rows):
    partition_values = [
        None,
        "a/b",
        "50%",
        "x=y",
        "{a,b}*",
        "it's",
        "Churned (>120 Days)",
        "back\\slash",
    ]
    table = open_table(lake)
    table.overwrite(
        rows(
            *[
                (row_id, 0, partition)
                for row_id, partition in enumerate(partition_values)
            ]
        )
    )
    updated = [
        (row_id, 1, partition) for row_id, partition in enumerate(partition_values)
    ]
    table.upsert(rows(*updated), KEY)
    assert_table_rows(table, updated)


def test_upsert_rewrites_only_affected_partitions_and_drops_empty_ones(lake, rows):
    table = open_table(lake)
    table.upsert(rows((1, 1, "left"), (2, 2, "alone"), (None, 3, "entered")), KEY)
    before = table.current.partitions
    table.upsert(rows((1, 10, "entered"), (None, 30, "entered"), (4, 4, "new")), KEY)

    assert_table_rows(
        table,
        [(1, 10, "entered"), (2, 2, "alone"), (None, 30, "entered"), (4, 4, "new")],
    )
    after = table.current.partitions
    assert after.keys() == {("alone",), ("entered",), ("new",)}
    assert after["alone",] == before["alone",]


@pytest.mark.parametrize("partition_by", [["part"], []], ids=["partitioned", "plain"])
def test_random_merges_match_reference_model_at_every_version(
    lake, rows, signed_rows, partition_by
):
    rng = Random(3)
    table = lake.table(SILVER, "things", partition_by)
    state = {row[0]: row for row in [(0, 0, "a"), (1, 0, "b"), (9, 0, "untouched")]}
    table.overwrite(rows(*state.values()))
    snapshots = [list(state.values())]
    for step in range(1, 7):
        changes = []
        for key in rng.sample([None, 0, 1, 2, 3], 4):
            changes += [(*state.pop(key), -1)] if key in state else []
            if rng.random() < 0.7:
                state[key] = (key, step, rng.choice(["a", "b", None]))
                changes.append((*state[key], 1))
        table.apply(signed_rows(*changes), KEY)
        snapshots.append(list(state.values()))
        assert rows_of(lake.spark.table(table.name)) == sort_rows(snapshots[-1])

    for version, expected in enumerate(snapshots, 1):
        assert rows_of(table.read(version)) == sort_rows(expected)
    table.restore(3)
    replayed = Counter(snapshots[1])
    for *row, sign in table.changes_since(2).collect():
        replayed[tuple(row)] += sign
    assert replayed == Counter(snapshots[2])


@pytest.mark.parametrize(
    ("replaces", "changed"),
    [(update_if_newer(["amount"]), {1}), (update_if_changed(["amount"]), {1, 2})],
    ids=["later", "other"],
)
def test_upsert_applies_update_condition_to_matched_rows(lake, rows, replaces, changed):
    table = open_table(lake)
    table.overwrite(rows((1, 5, "a"), (2, 5, "a"), (3, 5, "a"), (4, None, "a")))
    table.upsert(
        rows((1, 6, "a"), (2, 4, "a"), (3, 5, "a"), (4, None, "a")), KEY, replaces
    )
    assert {row.id for row in table.changes_since(1).collect()} == changed


def test_restore_reverts_rows_and_watermark_and_preserves_history(lake, rows):
    table = open_table(lake)
    table.overwrite(rows((1, 1, "a")), make_watermark_progress(datetime(2024, 1, 1)))
    table.overwrite(rows((2, 2, "b")), make_watermark_progress(datetime(2024, 2, 1)))
    table.restore(1)

    reopened = open_table(lake)
    assert (reopened.current.number, reopened.watermark) == (3, datetime(2024, 1, 1))
    assert_table_rows(reopened, [(1, 1, "a")])
    assert rows_of(reopened.read(2)) == [(2, 2, "b")]
    with pytest.raises(LookupError):
        reopened.read(4)


def test_failed_write_leaves_rows_and_watermark_unchanged(lake, rows):
    table = open_table(lake)
    table.overwrite(rows((1, 1, "a")))
    failing_df = table.read().selectExpr(
        "id", "int(raise_error('lost')) AS amount", "part"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            failing_df, KEY, progress=make_watermark_progress(datetime(2024, 2, 1))
        )
    assert open_table(lake).watermark == datetime(1900, 1, 1)
    assert_table_rows(open_table(lake), [(1, 1, "a")])


def test_stale_writer_fails_on_commit_conflict(lake, rows):
    first_writer = open_table(lake)
    second_writer = open_table(lake)
    first_writer.overwrite(rows((1, 1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(rows((2, 2, "a")))
    assert_table_rows(open_table(lake), [(1, 1, "a")])


def test_corrupt_version_file_raises_instead_of_resetting_progress(lake, rows):
    table = open_table(lake)
    table.overwrite(rows((1, 1, "a")))
    # Simulate a truncated version file.
    (local_path(table.folder.path) / "versions/00000002.json").write_text(
        '{"number": 2, "progr'
    )
    with pytest.raises(ValueError):
        open_table(lake)


@pytest.mark.parametrize(
    "columns", ["id int, amount int, part string", "id bigint, other int, part string"]
)
def test_upsert_rejects_schema_mismatch(spark, lake, rows, columns):
    table = open_table(lake)
    table.overwrite(rows((1, 1, "a")))
    with pytest.raises(SchemaMismatchError):
        table.upsert(create_dataframe(spark, columns, [(1, 1, "a")]), KEY)


def test_append_rejects_existing_partition(lake, rows):
    table = open_table(lake)
    table.append(rows((1, 1, "a")))
    table.append(rows((2, 2, "b")))
    with pytest.raises(ValueError, match="already has"):
        table.append(rows((3, 3, "a")))
    assert_table_rows(table, [(1, 1, "a"), (2, 2, "b")])
    assert rows_of(table.changes_since(1)) == [(2, 2, "b", 1)]


@pytest.mark.parametrize(
    "lost",
    [{"VIEW"}, {"EXTERNAL"}, {"VIEW", "EXTERNAL"}],
    ids=["name", "backing", "both"],
)
def test_missing_catalog_entry_is_rebuilt_from_files(spark, lake, rows, lost):
    open_table(lake).overwrite(rows((1, 1, "a")))
    for entry in spark.catalog.listTables(lake.prefix + SILVER):
        if entry.tableType in lost:
            spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {entry.database}.{entry.name}"
            )
    assert_table_rows(open_table(lake), [(1, 1, "a")])


def test_orphaned_catalog_entry_is_dropped_and_table_can_be_recreated(
    spark, lake, rows, tmp_path
):
    open_table(lake).overwrite(rows((1, 1, "a")))
    table = open_table(Lakehouse(spark, str(tmp_path), lake.prefix))
    assert not table.exists and not spark.catalog.tableExists(table.name)
    table.upsert(rows((2, 2, "a")), KEY)
    assert_table_rows(table, [(2, 2, "a")])


def test_catalog_retains_only_current_and_previous_backing_tables(spark, lake, rows):
    table = open_table(lake)
    for amount in range(4):
        table.overwrite(rows((1, amount, "a")))
    assert spark.sql(f"SHOW TABLES IN {lake.prefix}{SILVER}").count() == 3


def test_overwrite_partitions_replaces_or_clears_single_partition(lake, rows):
    table = open_table(lake)
    for partition, values in (
        ("a", [(1, 1, "a")]),
        ("b", [(2, 2, "b")]),
        ("a", [(3, 3, "a")]),
        ("b", []),
    ):
        table.overwrite_partitions([(partition,)], rows(*values))
        assert open_table(lake).current == table.current
    assert_table_rows(table, [(3, 3, "a")])
