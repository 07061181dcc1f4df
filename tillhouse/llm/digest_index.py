"""A string-keyed lookup index, stored as files sorted by 64-bit xxhash and memory-mapped by executors.

Spark tasks sort the entries and write them as Arrow files, so they are never collected in one process.
All Python workers on a machine share one copy through the page cache. A lookup is a vectorised
binary search over the digests, followed by a key comparison to rule out hash collisions.

An index too large to copy to every executor's disk stays in the shared folder, and the lookup keys
are shuffled by shard instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.workers import concat_ranges, resolve_filesystem, distribute_library
from tillhouse.sources.files import unique_name
from tillhouse.sources.scratch import materialized, create_temp_folder

_SEED = 42  # Must match the seed used by Spark's xxhash64.
_ENTRY_BYTES = 24


@dataclass(frozen=True)
class DigestIndex:
    """A handle to the index's shard files, small enough to serialise with a task.

    If `on_executors` is true, any task can call `find` cheaply for any keys. Otherwise use `entries_of`.
    """

    folder: str
    files: dict[int, str]
    shards: int
    digest_mask: int
    columns: str
    on_executors: bool

    def find(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Yield the indices of matched `keys` and their entries, one shard at a time. Runs on an executor."""
        key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(key, _SEED) for key in key_bytes),
            np.uint64,
            len(key_bytes),
        )
        digests = hashes.view(np.int64) & self.digest_mask
        shard_ids = digests % self.shards
        for shard in filter(self.files.__contains__, np.unique(shard_ids).tolist()):
            name = self.files[shard]
            key_indices = np.flatnonzero(shard_ids == shard)
            entries = (
                _memory_map_shard(name)
                if self.on_executors
                else _read_shared_shard(f"{self.folder}/{name}")
            )
            stored_digests = entries["digest"].to_numpy()
            starts = np.searchsorted(stored_digests, digests[key_indices], "left")
            hit_counts = (
                np.searchsorted(stored_digests, digests[key_indices], "right") - starts
            )
            key_indices = np.repeat(key_indices, hit_counts)
            hits = entries.take(concat_ranges(starts, hit_counts))
            is_match = pc.equal(hits["key"], keys.take(key_indices))
            yield key_indices[is_match.to_numpy(zero_copy_only=False)], hits.filter(
                is_match
            )

    def entries_of(self, keys: DataFrame) -> DataFrame:
        """Return the entry for each distinct `key` found. Keys are sorted by shard so each task opens few files."""

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                entries for batch in batches for _, entries in self.find(batch["key"])
            )

        shard = F.pmod(_digest(self.digest_mask), F.lit(self.shards))
        sharded_keys = keys.select("key").dropna().distinct().withColumn("shard", shard)
        return (
            sharded_keys.repartitionByRange("shard", "key")
            .sortWithinPartitions("shard")
            .mapInArrow(probe, self.columns)
        )


def build_digest_index(
    entries: DataFrame,
    max_bytes: int = 8 << 30,
    shard_bytes: int = 64 << 20,
    digest_mask: int = -1,
) -> DigestIndex:
    """Index rows by their string `key`, and distribute the files to every executor if they fit in `max_bytes`.

    The default limit fits about 150 million host names. `digest_mask` keeps a subset of each digest's
    bits, which increases hash collisions but does not affect results.
    """
    spark = entries.sparkSession
    distribute_library(spark)
    root = create_temp_folder(spark).path

    def write_shard(group_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        name = f"digests-{unique_name()}.arrow"
        filesystem, path = resolve_filesystem(f"{root}/{name}")
        sorted_rows = rows.drop_columns("shard").sort_by("digest").combine_chunks()
        with filesystem.open_output_stream(path) as file, pa.ipc.new_file(
            file, sorted_rows.schema
        ) as writer:
            writer.write_table(sorted_rows)
        return pa.table({"shard": [group_key[0].as_py()], "name": [name]})

    with materialized(entries.withColumn("digest", _digest(digest_mask))) as hashed:
        total_bytes = (
            hashed.agg(F.sum(F.octet_length("key") + _ENTRY_BYTES)).first()[0] or 0
        )
        n_shards = total_bytes // shard_bytes + 1
        shard_groups = hashed.withColumn(
            "shard", F.pmod("digest", F.lit(n_shards))
        ).groupBy("shard")
        files = dict(
            map(
                tuple,
                shard_groups.applyInArrow(
                    write_shard, "shard long, name string"
                ).collect(),
            )
        )
    index = DigestIndex(
        root,
        files,
        n_shards,
        digest_mask,
        hashed.schema.toDDL(),
        on_executors=total_bytes <= max_bytes,
    )
    if index.on_executors:
        for name in files.values():
            spark.sparkContext.addFile(f"{root}/{name}")
    return index


def _digest(mask: int) -> Column:
    return F.xxhash64("key").bitwiseAND(mask)


@lru_cache(maxsize=256)
def _memory_map_shard(name: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)


@lru_cache(maxsize=1)
def _read_shared_shard(uri: str) -> pa.RecordBatch:
    """Load a shard from the shared folder: memory-map it if mounted locally, otherwise read it into memory."""
    filesystem, path = resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return pa.ipc.open_file(file).get_batch(0)
