"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lanternway.errors import JobError

T = TypeVar("T")

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default codegen cache holds; every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Prevent long-running streams from filling the shared directory with checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reports can arrive years late, so streaming state is never evicted and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lanternway") -> SparkSession:
    """Get or create the session. Master, memory and partition counts are left to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Where that is unset, a folder in the session's SQL warehouse stands in, unless that is on one
    machine's disk while the executors run on others.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or checkpoint_dir
        or get_fallback_root(spark.conf.get("spark.sql.warehouse.dir"), context.master)
    )
    if not checkpoint_dir:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def get_fallback_root(warehouse_dir: str, master: str) -> str:
    if warehouse_dir.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", master
    ):
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{warehouse_dir.rstrip('/')}/lanternway-checkpoints"


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_root(spark)}/lanternway/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave cores idle.

    Results are returned in input order. An exception is raised only after all actions finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
