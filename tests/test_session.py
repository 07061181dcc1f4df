"""Tests for session defaults, concurrent jobs and temporary storage."""

from types import SimpleNamespace

import pytest

from tests.helpers import local_path, rows_of, settings
from tillhouse.session import (
    apply_session_defaults,
    shuffle_partitions,
    run_concurrently,
    size_shuffles,
)
from tillhouse.sources.scratch import materialize, materialized, create_temp_folder


def test_session_defaults_preserve_user_config(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {key: "false"}):
        assert apply_session_defaults(spark).conf.get(key) == "false"
    assert apply_session_defaults(spark.newSession()).conf.get(key) == "true"


@pytest.mark.parametrize(
    ("chosen", "partitions"), [({}, 32_000), ({"spark.sql.shuffle.partitions": "7"}, 7)]
)
def test_shuffle_partitions_scale_with_cluster_unless_configured(chosen, partitions):
    cluster_conf = {
        "spark.dynamicAllocation.maxExecutors": "1000",
        "spark.executor.cores": "4",
    }
    context = SimpleNamespace(getConf=lambda: cluster_conf, defaultParallelism=2)
    session = SimpleNamespace(
        conf=SimpleNamespace(get=chosen.get, set=chosen.__setitem__),
        sparkContext=context,
    )
    assert shuffle_partitions(size_shuffles(session)) == partitions


def test_run_concurrently_finishes_other_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert rows_of(df) == [(0,), (1,), (2,)]
    assert all(
        local_path(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in df.inputFiles()
    )


def test_create_temp_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialized_deletes_only_its_own_files_on_exit(spark):
    source_df = materialize(spark.range(1))
    with materialized(source_df) as temp_df:
        files = list(map(local_path, temp_df.inputFiles()))
        assert rows_of(temp_df) == [(0,)]
    assert files and not any(file.exists() for file in files)
    assert rows_of(source_df) == [(0,)]
