"""Shared utilities for streaming jobs: a file source and exactly-once table writes.

A job takes a lakehouse and a landing folder and returns a DataStreamWriter, so the caller chooses
the trigger. No job sets an event-time watermark, because sales can arrive months late and must not
be dropped. State that grows with sales volume is therefore kept in tables, not in the state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schema import Source
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.table import Table
from tillhouse.sources.versions import Progress

StreamingJob = Callable[[Lakehouse, str], DataStreamWriter]


def read_landing_stream(spark: SparkSession, landing: str, source: Source) -> DataFrame:
    """Stream Parquet files recursively from `<landing>/<source>` using the source's declared schema."""
    return (
        spark.readStream.schema(source.ddl)
        .option("recursiveFileLookup", True)
        .parquet(f"{landing}/{source.name}")
    )


def for_each_batch(
    df: DataFrame, target: Table, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch to `write_batch`. The checkpoint is stored in the table folder to share its lifecycle."""
    return df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{target.folder.path}/checkpoint"
    )


def make_batch_progress(batch_id: int) -> Progress:
    """Build the progress entry to commit atomically with a batch's rows."""
    return {"stream_batch": batch_id}


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return False for an already committed batch that Spark replays after a restart."""
    last_batch_id = table.progress.get("stream_batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.name} holds batch {last_batch_id} but is offered {batch_id}: its checkpoint was lost"
        )
    return batch_id > last_batch_id
