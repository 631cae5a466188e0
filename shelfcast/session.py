"""SparkSession setup and execution helpers for checkpointing, caching and concurrency."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITION_DAYS_SETTING = "spark.shelfcast.partitionDays"
KEY_BUCKETS_SETTING = "spark.shelfcast.keyBuckets"
CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and multi-step jobs repeatedly use the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Tuned for local mode with megabyte-scale inputs, where Spark's defaults would use only one or two cores.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "2m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. On a cluster, leave `master` to spark-submit."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder that is deleted
    on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def get_partition_days(spark: SparkSession) -> int:
    """Return the days per partition for new tables. Defaults to 1, or 32 in local mode to avoid small files."""
    return int(
        spark.conf.get(PARTITION_DAYS_SETTING, "32" if _is_local_mode(spark) else "1")
    )


def get_key_bucket_count(spark: SparkSession) -> int:
    """Return the number of hash buckets for new tables that are updated by key."""
    return int(
        spark.conf.get(KEY_BUCKETS_SETTING, "4" if _is_local_mode(spark) else "1024")
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/shelfcast-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, giving downstream plans accurate size statistics."""
    path = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within the context so that downstream plans have accurate size statistics.

    Spark can then broadcast a small DataFrame and push a semi-join against it down to the scan.
    Adaptive query execution would only discover the size after shuffling the other side.
    """
    with cached(rows):
        rows.count()
        yield rows


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
