"""Temporary storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder, TemporaryFolder


def create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_checkpoint_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage while allowing downstream column pruning."""
    return _write_and_read_back(create_temp_folder(rows.sparkSession), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block ends so long-running jobs do not accumulate them."""
    with create_temp_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(folder, rows)


def _write_and_read_back(folder: Folder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
