"""Spark session setup and concurrent execution of independent steps."""

import os
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from arrcast.sources import files

# Threads only block on their Spark jobs, so this limit is independent of the core count.
MAX_CONCURRENT_STEPS = 64

# Parquet expands about 10x when decoded, so this amounts to a few hundred MB per task.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Neither is needed by a single application, and both slow down building and compiling plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless already set in the cluster config or at submit time.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Local mode reads small files, so use small splits and avoid allocating 64 MB pages for every sort.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-Xms4g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is given and otherwise as configured by `spark-submit`."""
    base_settings = dict(STARTUP_SETTINGS)
    if local_cores is not None:
        base_settings |= LOCAL_SETTINGS | {"spark.master": f"local[{local_cores}]"}
    spark = (
        SparkSession.builder.appName("arrcast")
        .config(map=base_settings | dict(settings or {}))
        .getOrCreate()
    )
    _set_unless_configured(spark, DEFAULT_SETTINGS)
    if local_cores is not None:
        tune_shuffle_partitions(spark, 0)
    return spark


def get_job_session(input_dirs: Iterable[str]) -> SparkSession:
    """Return a session tuned for the size of the input directories, under either `spark-submit` or plain Python."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = SparkSession.getActiveSession() or get_session(
        local_cores=None if is_spark_submit else os.cpu_count()
    )
    tune_shuffle_partitions(
        spark, sum(files.size(spark, directory) for directory in input_dirs)
    )
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply config overrides to the clone, so they do not affect concurrent jobs."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(name) != value and spark.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set enough shuffle partitions for each to fit in memory. AQE coalesces any that turn out small."""
    required_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    num_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
    _set_unless_configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def limit_scan_partition_bytes(spark: SparkSession, bytes_per_task: int) -> None:
    """Cap the bytes each file scan task reads, keeping the existing limit if it is lower.

    Spark has no per-read option for this and computes file splits lazily, so the
    limit applies for the rest of the session.
    """
    size, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(MAX_PARTITION_BYTES_KEY).strip().lower()
    ).groups()
    if int(size) * 1024 ** ["", *"kmgtp"].index(unit) > bytes_per_task:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, str(bytes_per_task))


def _set_unless_configured(spark: SparkSession, settings: Mapping[str, str]) -> None:
    spark_conf = spark.sparkContext.getConf()
    for name, value in settings.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run steps that submit Spark jobs in a thread pool and return their results in input order.

    Steps inherit the caller's job group and tags. Pending steps are cancelled after the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures if not future.cancelled()]
