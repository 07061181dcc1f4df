"""Write a corpus as binary shards of token ids in doc_id order, and read them back.

Documents are range-partitioned and sorted, and each task tokenizes its partition directly into shards
(see `plane_format`). Every task attempt uses unique file names, and files are committed only by the
manifest, which is written last. Executor loss and speculative execution therefore cannot corrupt the output.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.plane_format import ShardReader, ShardWriter
from tillhouse.llm.tokens import Vocabulary, prepare_texts
from tillhouse.llm.workers import (
    to_binary_array,
    lengths_to_offsets,
    resolve_filesystem,
    distribute_library,
    batch_slices_by_size,
)
from tillhouse.operators.ranking import running_totals
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import Folder, unique_name
from tillhouse.sources.scratch import materialized

_IDS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    block_ids: int = 1 << 16,
    shard_ids: int = 1 << 28,
) -> None:
    """Write each document's token ids, followed by the EOS id, to the new folder `path` in ascending doc_id order.

    Shard files go in `shards/`. The Parquet table `manifest/` has one row per shard with its name, starting
    token offset and size. A shard is closed once it reaches `shard_ids` ids; documents never span shards.

    A null or empty text produces only the EOS id. Null doc_ids sort first, and rows with the same doc_id are
    all written, ordered by text. Other columns are ignored. Empty input produces no shards.
    """
    folder = Folder(documents.sparkSession, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    (folder / "shards").create()
    root = folder.path

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = (
            (batch["doc_id"].take(np.arange(rows.start, rows.stop)), ids, lengths)
            for batch in batches
            for rows, ids, lengths in vocabulary.encode(batch["text"])
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{partition_id:08}-{shard_index:05}-{unique_name()}.tokens"
            filesystem, shard_path = resolve_filesystem(f"{root}/shards/{name}")
            with filesystem.open_output_stream(shard_path) as file:
                writer = ShardWriter(file, vocabulary.id_type, block_ids)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.add(*encoded_batch)
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "shard": [name],
                    "n_ids": [writer.n_ids],
                    "n_documents": [writer.n_documents],
                }
            )

    sorted_docs = (
        prepare_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with materialized(
        sorted_docs.mapInArrow(
            write_shards, "shard string, n_ids long, n_documents long"
        )
    ) as shards:
        shard_offsets = running_totals(shards, ["shard"], {"end": F.col("n_ids")})
        start = (F.col("end") - F.col("n_ids")).alias("start")
        shard_offsets.select("shard", start, "n_ids", "n_documents").write.parquet(
            f"{root}/manifest"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token shards into one row per document: doc_id, `start` (global token offset), `n_tokens` and `ids`.

    The ids are returned as little-endian 32-bit integers, regardless of their stored width.
    """
    distribute_library(spark)
    root = Folder(spark, path).path

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, shard_path = resolve_filesystem(
                f"{root}/shards/{entry['shard']}"
            )
            with filesystem.open_input_file(shard_path) as file:
                reader = ShardReader(file)
                doc_offsets = lengths_to_offsets(reader.lengths)
                for rows in batch_slices_by_size(reader.lengths, _IDS_PER_BATCH):
                    bounds = doc_offsets[rows.start : rows.stop + 1]
                    ids = to_binary_array(
                        reader.read(int(bounds[0]), int(bounds[-1])).astype("<u4"),
                        bounds - bounds[0],
                    )
                    span_cols = {
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": reader.lengths[rows],
                    }
                    yield pa.record_batch(
                        {"doc_id": reader.doc_ids[rows], **span_cols, "ids": ids}
                    )

    manifest = spark.read.parquet(f"{root}/manifest").select("shard", "start")
    partitioned_manifest = manifest.repartitionByRange(
        shuffle_partitions(spark), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
