"""SparkSession configuration and concurrent execution of independent jobs."""

import os
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Spark's limit on buckets per table. It caps partitions too, since the bucket count derives from them.
_MAX_PARTITIONS = 100_000
_ROWS_PER_TASK = 200_000
# Sorting this many sales lines takes about 300 MB.
_ROWS_PER_BUCKET = 1_500_000


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session on the cluster configured by spark-submit."""
    startup_conf = {
        # Recording the Python call site of each expression costs more than planning most jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A daily run generates several hundred classes; by default Spark caches 100 and recompiles the rest.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = (
        SparkSession.builder.appName("tillhouse")
        .config(map=startup_conf | (settings or {}))
        .getOrCreate()
    )
    return apply_session_defaults(size_shuffles(spark))


def size_shuffles(spark: SparkSession) -> SparkSession:
    """Set the initial shuffle partition count to eight per core at maximum cluster size, unless already configured.

    Adaptive query execution (AQE) coalesces the partitions of smaller shuffles.
    """
    if (
        spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
        and spark.conf.get(_INITIAL_PARTITIONS, None) is None
    ):
        conf = spark.sparkContext.getConf()
        executors = conf.get("spark.dynamicAllocation.maxExecutors") or conf.get(
            "spark.executor.instances", "0"
        )
        cores = max(
            spark.sparkContext.defaultParallelism,
            int(executors) * int(conf.get("spark.executor.cores", "1")),
        )
        spark.conf.set(
            _INITIAL_PARTITIONS, str(min(max(200, 8 * cores), _MAX_PARTITIONS))
        )
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_SHUFFLE_PARTITIONS)
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that bounds the rows per task and gives each core at least one task.

    Use it for a shuffle followed by row fan-out, where AQE would size tasks from the small pre-expansion data.
    """
    return min(
        max(spark.sparkContext.defaultParallelism, ceil(rows / _ROWS_PER_TASK)),
        _MAX_PARTITIONS,
    )


def estimate_bucket_count(spark: SparkSession, rows: int) -> int:
    """Return the smallest multiple of the shuffle partition count at which each bucket can be sorted in memory.

    AQE coalesces small partitions, but never splits one that must map to a single bucket.
    """
    min_buckets = shuffle_partitions(spark)
    return min(
        min_buckets * max(1, ceil(rows / (min_buckets * _ROWS_PER_BUCKET))),
        _MAX_PARTITIONS,
    )


def local_session(cores: int, settings: dict[str, str] | None = None) -> SparkSession:
    """Start a local-mode session tuned for megabyte-scale tables."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        # Without its native library, Hadoop spawns a process to chmod each new file; vfork is the cheapest way.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        # Let streaming queries reuse classes that were generated before they started.
        "spark.sql.artifact.isolation.enabled": "false",
        # Hadoop's default file system writes a checksum file per data file, each costing an extra process.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    return build_session(local_conf | (settings or {}))


def current_session() -> SparkSession:
    """Return the active session, or create one from the spark-submit config, falling back to local mode."""
    if active_session := SparkSession.getActiveSession():
        return apply_session_defaults(active_session)
    return (
        build_session()
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else local_session(os.cpu_count())
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding any set by the user."""
    defaults = {
        # Split skewed join partitions at lower thresholds, even if that introduces an extra shuffle.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Use a shuffled hash join to avoid sorting when every build-side partition is within this size.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # Join a bucketed table without shuffling it, even if its bucket keys are only a subset of the join keys.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # A few megabytes may fan out into hundreds of date partitions, so keep writes parallel across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # The JVM does not JIT-compile longer methods, which is slower than skipping whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Arrow batches sent to Python are copied off-heap several times, so keep batches of long strings small.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        # Run partition discovery with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(8, spark.sparkContext.defaultParallelism)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, wait for all of them, then return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
