"""Storage for the sales fact: date partitions, a corrections table, and a bucketed copy for key lookups.

A single day's corrections span most dates, so a load does not rewrite partitions. It appends signed
rows to the corrections table, which is merged on read and compacted by the weekly job.

A line's date partition cannot be derived from its key, so the lines are also stored in a Spark table
bucketed and sorted by ticket. A load repartitions its rows to match the buckets and scans only the
ticket ranges it references, without shuffling stored lines. Full scans also use this copy to avoid
a shuffle. The weekly job rebuilds it.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import (
    SIGN,
    UpdateCondition,
    added,
    as_signed_rows,
    removed,
    with_sign,
)
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import (
    key_range_predicate,
    bitmap_position_sql,
    split_by_bitmap_filter,
    union_all,
)
from tillhouse.schema import DELIVERY_ORDER, LINE_KEY, SALE_DATE_KEY
from tillhouse.session import (
    broadcast_threshold,
    estimate_bucket_count,
    shuffle_partitions,
)
from tillhouse.sources.catalog import (
    BucketedTable,
    ExternalTable,
    TableEntry,
    column_list,
    literal,
    name_list,
    quoted,
)
from tillhouse.sources.files import unique_name
from tillhouse.sources.scratch import materialized
from tillhouse.sources.table import WRITE_OPTIONS, Table
from tillhouse.sources.versions import (
    WRITE_ID,
    Partition,
    Progress,
    Version,
    new_write_path,
)

LOAD_NO = "load_no"

# Non-null encoding of the line key, since Spark cannot use bucketing for null-safe equality.
_BUCKET_KEY_EXPRS = {
    "_ticket": "coalesce(ss_ticket_number, 0)",
    "_item": "ss_item_sk",
    "_loose": "ss_ticket_number IS NULL",
}
# The bucketing column. A ticket's lines share most values, so they compress much better when co-located.
_TICKET = "_ticket"

# Minimum skew threshold: a ticket with fewer records never justifies a separate shuffle.
_LEAST_CROWD = 100_000
_SAMPLE_SHARE = 0.001


class SalesFact(Table):
    """Sales fact table. Its progress tracks pending `corrections`, `settled` partitions and the `by_key` copy."""

    @property
    def corrections(self) -> list[str]:
        """The correction folders written since the last weekly rewrite, one per load."""
        return self.progress.get("corrections", [])

    def read_signed(self) -> DataFrame:
        """Return signed rows that net to the fact, so sums can be computed without joining the corrections."""
        stored_df = with_sign(super()._rows(self.current), 1)
        return (
            stored_df.unionByName(self._unsettled().drop(LOAD_NO))
            if self.corrections
            else stored_df
        )

    def read_whole(self, notes: DataFrame | None = None) -> DataFrame:
        """Return the same lines as `read` from the bucketed copy: no date pruning, but no shuffle of stored lines.

        If given, `notes` is left-joined on the line key and its other columns are appended.
        """
        version = self.version(self.current.number)
        key_cols = list(_BUCKET_KEY_EXPRS)
        dfs, columns = self._lines_by_key(), list(version.columns)
        if notes is not None:
            columns += notes.drop(*LINE_KEY).columns
            bucketed_notes_df = self._in_buckets(notes).drop(*LINE_KEY).hint("merge")
            dfs = [df.join(bucketed_notes_df, key_cols, "left") for df in dfs]
        return union_all([df.selectExpr(*map(quoted, columns)) for df in dfs])

    def overwrite(
        self, df: DataFrame, progress: Progress | None = None, row_count: int = 0
    ) -> None:
        """Overwrite the table and rebuild the bucketed copy, sized for about `row_count` lines."""
        initial_progress = self._copy_by_key(
            df, estimate_bucket_count(self.spark, row_count)
        )
        bucketed_df = self._by_key(dict(df.dtypes), initial_progress).read()
        super().overwrite(
            bucketed_df.drop(*_BUCKET_KEY_EXPRS), (progress or {}) | initial_progress
        )

    def merge(
        self,
        source_df: DataFrame,
        update_condition: UpdateCondition,
        progress: Progress | None = None,
        compare: Sequence[str] = (),
        row_count: int = 0,
    ) -> None:
        """Upsert `source_df`, updating matched lines where `update_condition` holds. Source keys must be unique.

        Columns missing from `source_df` keep their stored values. A row with a null date key deletes the stored
        line. `compare` limits which stored columns are read, and therefore which appear in the change feed.
        The initial load passes `row_count` to `overwrite`.
        """
        if not self.exists:
            self.overwrite(source_df, progress, row_count)
            return
        with materialized(_with_bucket_key(source_df)) as incoming_df:
            joined_df = self._with_stored_lines(
                incoming_df, compare or list(self.current.columns)
            )
            old = F.col("old")
            new = F.struct(source_df.drop(*_BUCKET_KEY_EXPRS).columns)
            changed_df = joined_df.filter(old.isNull() | update_condition(old, new))
            changed_df = changed_df.withColumn(
                "new", F.when(F.col(SALE_DATE_KEY).isNotNull(), new)
            )
            self.apply(as_signed_rows(changed_df, "old", "new"), LINE_KEY, progress)

    def apply(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        progress: Progress | None = None,
    ) -> None:
        """Append signed lines to the corrections table. No other data is written, regardless of the backlog."""
        self.check_columns(added(changes_df))
        self._save(
            changes_df.withColumn(LOAD_NO, F.lit(self.current.number + 1)).write,
            folder := new_write_path("changes"),
        )
        total_bytes = (
            self.progress.get("correction_bytes", 0) + self.folder.usage(folder).bytes
        )
        correction_progress = {
            "corrections": [*self.corrections, folder],
            "correction_bytes": total_bytes,
        }
        self._commit(
            "merge", self.current, (progress or {}) | correction_progress, folder
        )

    def settle(self, partitions: Collection[Partition]) -> None:
        """Compact pending corrections into `partitions`. Corrections to other partitions stay pending."""
        if stale_partitions := self.corrections and self.partitions_of(
            self._unsettled()
        ) & set(partitions):
            self._commit_rewrite(
                stale_partitions,
                self._write(self.read(partitions=stale_partitions)),
                None,
            )

    def retire_corrections(self) -> None:
        """Clear the corrections table and rebuild the bucketed copy once all corrections are compacted.

        The bucket count stays the same unless the fact has outgrown it.
        """
        if self.corrections and self._unsettled().isEmpty():
            required_buckets = estimate_bucket_count(
                self.spark, super()._rows(self.current).count()
            )
            num_buckets = max(required_buckets, self.progress["by_key"]["buckets"])
            self._commit(
                "reorganize",
                self.current,
                self._copy_by_key(union_all(self._lines_by_key()), num_buckets),
            )

    def due_for(self, layout: str) -> dict[Partition, int]:
        """Extend `Table.due_for` with partitions that have pending corrections, adjusting sizes for net row changes."""
        due_partitions = super().due_for(layout)
        if not self.corrections:
            return due_partitions
        net_row_counts = (
            self._unsettled()
            .groupBy(F.expr(self.partition_text()))
            .agg(F.sum(SIGN))
            .collect()
        )
        correction_bytes = sum(
            self.folder.usage(folder).bytes for folder in self.corrections
        )
        bytes_per_row = correction_bytes / max(
            1, self._corrections(self.current).count()
        )
        sizes = Counter(
            {
                tuple(values): round(net_rows * bytes_per_row)
                for values, net_rows in net_row_counts
            }
        )
        sizes.update(
            {
                partition: usage.bytes
                for partition, usage in self.partition_usage(sizes).items()
            }
        )
        return due_partitions | {
            partition: max(1, size) for partition, size in sizes.items()
        }

    def _rows(
        self, version: Version, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        stored_df = super()._rows(version, partitions)
        if not version.progress.get("corrections"):
            return stored_df
        corrections_df = self._corrections(version).filter(
            "true" if partitions is None else self._lies_in(partitions)
        )
        return self.spark.sql(
            self._corrected_lines(version), stored=stored_df, corrections=corrections_df
        )

    def _publish(self) -> None:
        """Publish the fact and a separate corrections table, where adding a load's partition makes that load visible."""
        version = self.current
        base_table = self._external(self.current, measured=False)
        if not self.corrections:
            self.entry.publish(base_table)
            return

        def build_corrections_table(folders: list[str]) -> ExternalTable:
            partition_paths = {
                (folder.partition("=")[2],): self._path(folder) for folder in folders
            }
            return ExternalTable(
                _correction_columns(version) | {WRITE_ID: "string"},
                [WRITE_ID],
                self.folder.path,
                partition_paths,
            )

        entry = TableEntry(
            self.spark, self.entry.namespace, f"{self.entry.name}_corrections"
        )
        entry.publish(
            build_corrections_table(self.corrections),
            grown_from=build_corrections_table(self.corrections[:-1]),
        )
        format_query = partial(
            self._corrected_lines(version).format,
            corrections=entry.qualified(entry.name),
        )
        self.entry.publish(base_table, lambda name: format_query(stored=name))

    def _corrected_lines(self, version: Version) -> str:
        """Build the merge-on-read SQL template shared by jobs and the catalog: lines added and not later removed.

        Joining corrections above the broadcast threshold would shuffle every line. Their keys are instead hashed
        into a bounded bitmap, as in `split_by_bitmap_filter`, and only lines whose bit is set are joined.
        """
        columns = name_list(version.columns).replace("{", "{{").replace("}", "}}")
        join_condition = " AND ".join(
            f"kept.{name} <=> gone.{name}" for name in (*LINE_KEY, SALE_DATE_KEY)
        )
        pending_cte = f"waiting AS (SELECT * FROM {{corrections}} WHERE {self._still_waits(version)})"

        def build_merge_sql(relation: str) -> str:
            return f"""
            SELECT {columns}
            FROM (SELECT {columns}, 0 AS {LOAD_NO} FROM {relation}
                  UNION ALL
                  SELECT {columns}, {LOAD_NO} FROM waiting WHERE {SIGN} > 0) kept
            LEFT ANTI JOIN waiting gone ON {join_condition} AND gone.{SIGN} < 0 AND gone.{LOAD_NO} > kept.{LOAD_NO}"""

        if version.progress.get("correction_bytes", 0) <= broadcast_threshold(
            self.spark
        ):
            return f"WITH {pending_cte}" + build_merge_sql("{stored}")
        word, bit = bitmap_position_sql(LINE_KEY)
        return f"""
            WITH {pending_cte},
            bitmap AS (SELECT {word} AS _word, bit_or(shiftleft(1L, {bit})) AS _bits
                       FROM waiting WHERE {SIGN} < 0 GROUP BY {word}),
            probed AS (SELECT /*+ BROADCAST(bitmap) */ {columns}, bit_get(_bits, {bit}) <=> 1 AS _in_doubt
                       FROM {{stored}} LEFT JOIN bitmap ON _word = {word})
            SELECT {columns} FROM probed WHERE NOT _in_doubt
            UNION ALL {build_merge_sql("probed WHERE _in_doubt")}"""

    def _lines_by_key(self) -> list[DataFrame]:
        """Return the lines with their bucket key, as DataFrames that are each co-partitioned with the bucketed copy."""
        key_cols = list(_BUCKET_KEY_EXPRS)
        stored_df = self._by_key(self.current.columns, self.progress).read()
        if not self.corrections:
            return [stored_df]
        corrections_df = self._in_buckets(self._corrections(self.current))
        unchanged_df = stored_df.join(
            removed(corrections_df).select(key_cols).hint("merge"),
            key_cols,
            "left_anti",
        )
        dfs = [
            unchanged_df,
            added(latest_per_key(corrections_df, key_cols, [LOAD_NO, SIGN])),
        ]
        return [df.selectExpr(*map(quoted, stored_df.columns)) for df in dfs]

    def _still_waits(self, version: Version) -> str:
        """Return a SQL predicate matching corrections loaded after their partition was last rewritten."""
        settled = version.progress["settled"]
        predicates = [
            f"{LOAD_NO} <= {load_no} AND {self._lies_in(partitions)}"
            for load_no, partitions in settled
        ]
        return f"NOT ({' OR '.join(predicates) or 'false'})"

    def _lies_in(self, partitions: Collection[Partition]) -> str:
        in_list = ", ".join(
            f"array({', '.join(map(literal, partition))})" for partition in partitions
        )
        return f"{self.partition_text()} IN ({in_list})" if partitions else "false"

    def _corrections(self, version: Version) -> DataFrame:
        reader = self.spark.read.schema(column_list(_correction_columns(version)))
        return reader.parquet(*map(self._path, version.progress["corrections"]))

    def _unsettled(self) -> DataFrame:
        return self._corrections(self.current).filter(self._still_waits(self.current))

    def _commit_rewrite(
        self,
        partitions: Collection[Partition],
        new_folders: list[str],
        layout: str | None,
    ) -> None:
        rewritten = (
            [[self.current.number, list(map(list, partitions))]]
            if self.corrections
            else []
        )
        version = self.current.replacing(partitions, new_folders, layout)
        self._commit(
            "reorganize", version, {"settled": self.progress["settled"] + rewritten}
        )

    def _with_stored_lines(
        self, incoming_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Add an `old` struct with each line's state after its latest correction, falling back to the bucketed copy."""
        key_cols = list(_BUCKET_KEY_EXPRS)
        line_struct = F.struct(*columns)
        range_filter = key_range_predicate(incoming_df, "_ticket")
        keys_df = incoming_df.select(key_cols)
        stored_df = (
            self._by_key(self.current.columns, self.progress)
            .read()
            .filter(range_filter)
            .join(keys_df, key_cols, "left_semi")
        )
        bucketed_df = self._in_buckets(incoming_df)
        old = F.col("_copied")
        if self.corrections:
            candidates_df, _ = split_by_bitmap_filter(
                _with_bucket_key(self._corrections(self.current)).filter(range_filter),
                keys_df,
                ["_ticket"],
            )
            latest_df = latest_per_key(
                self._in_buckets(candidates_df), key_cols, [LOAD_NO, SIGN]
            )
            bucketed_df = bucketed_df.join(
                latest_df.select(*key_cols, SIGN, line_struct.alias("_corrected")).hint(
                    "merge"
                ),
                key_cols,
                "left",
            )
            old = F.when(F.col(SIGN).isNull(), old).when(
                F.col(SIGN) > 0, F.col("_corrected")
            )
        return bucketed_df.join(
            stored_df.select(*key_cols, line_struct.alias("_copied")), key_cols, "left"
        ).withColumn("old", old)

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the bucketed copy.

        Otherwise a join would shuffle the side with fewer partitions, which may be the stored side.
        """
        bucketed_table = self._by_key(self.current.columns, self.progress)
        return _with_bucket_key(df).repartition(
            bucketed_table.buckets, *bucketed_table.keys
        )

    def _copy_by_key(self, df: DataFrame, num_buckets: int) -> Progress:
        """Write a new bucketed copy and return progress that references it, with no pending corrections."""
        bucket_spec = {"id": unique_name(), "buckets": num_buckets, "keys": [_TICKET]}
        progress = {
            "by_key": bucket_spec,
            "corrections": [],
            "correction_bytes": 0,
            "settled": [],
        }
        self._by_key(dict(df.dtypes), progress).write(
            _with_bucket_key(df), WRITE_OPTIONS
        )
        return progress

    def _by_key(self, columns: dict[str, str], progress: Progress) -> BucketedTable:
        bucket_spec = progress["by_key"]
        columns = columns | {
            "_ticket": "bigint",
            "_item": "bigint",
            "_loose": "boolean",
        }
        location = self._path(f"by_key/{bucket_spec['id']}")
        bucket_cols = bucket_spec.get("keys", list(_BUCKET_KEY_EXPRS))
        return BucketedTable(
            self.entry,
            bucket_spec["id"],
            location,
            columns,
            bucket_cols,
            bucket_spec["buckets"],
        )


def deduplicate_into_buckets(df: DataFrame, row_count: int) -> DataFrame:
    """Return the latest record per line for merging, using one shuffle for both deduplication and bucketing.

    The bucket key replaces the line key during the shuffle and is kept in the output for the fact table to use.
    Skewed tickets are first deduplicated across all tasks so they do not overload their buckets.
    `row_count` is the approximate number of records and determines the bucket count.
    """
    keyed_df = _with_bucket_key(df).drop(*LINE_KEY)
    key_cols = list(_BUCKET_KEY_EXPRS)
    num_buckets = estimate_bucket_count(df.sparkSession, row_count)
    if skewed_tickets := _find_skewed_tickets(keyed_df, row_count, num_buckets):
        is_skewed = F.col(_TICKET).isin(skewed_tickets)
        keyed_df = keyed_df.filter(~is_skewed).unionByName(
            latest_per_key(keyed_df.filter(is_skewed), key_cols, DELIVERY_ORDER)
        )
    # Omitting the partition count lets Spark coalesce the partitions of a small load.
    is_large = num_buckets > shuffle_partitions(df.sparkSession)
    repartitioned_df = (
        keyed_df.repartition(num_buckets, _TICKET)
        if is_large
        else keyed_df.repartition(_TICKET)
    )
    latest_df = latest_per_key(repartitioned_df, key_cols, DELIVERY_ORDER)
    line_key_exprs = {
        "ss_ticket_number": F.expr("if(_loose, NULL, _ticket)"),
        "ss_item_sk": F.col("_item"),
    }
    return latest_df.withColumns(line_key_exprs).selectExpr(
        *map(quoted, df.columns), *key_cols
    )


def _find_skewed_tickets(
    keyed_df: DataFrame, row_count: int, num_buckets: int
) -> list[int]:
    """Estimate by sampling which tickets would fill several buckets. This affects performance only, not results."""
    skew_threshold = max(4 * row_count / num_buckets, _LEAST_CROWD)
    if row_count <= skew_threshold:
        return []
    counts_df = (
        keyed_df.select(_TICKET).sample(_SAMPLE_SHARE, seed=0).groupBy(_TICKET).count()
    )
    return [
        ticket
        for ticket, _ in counts_df.filter(
            F.col("count") > skew_threshold * _SAMPLE_SHARE
        ).collect()
    ]


def _with_bucket_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in _BUCKET_KEY_EXPRS.items()
            if name not in df.columns
        }
    )


def _correction_columns(version: Version) -> dict[str, str]:
    return {**version.columns, SIGN: "int", LOAD_NO: "int"}
