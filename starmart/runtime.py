"""Helpers for shared scratch space, materialization, size-checked broadcasts and concurrency."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Maximum in-memory size for broadcasting a join side that grows with the input data.
MAX_BROADCAST_BYTES = 64 << 20
_HASHED_ROW_OVERHEAD = 48

# With this many tasks per core, a single straggler no longer dominates stage runtime.
_BALANCED_TASKS_PER_CORE = 4

_fallback_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session that names none gets a temporary folder, removed when Python exits.
    A cluster that names none is refused, because its executors share no local disk.
    """
    sc = spark.sparkContext
    with _fallback_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_folder = tempfile.mkdtemp(prefix="starmart-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, truncating its lineage.

    The result survives executor loss. Joins against it are planned using its actual size, and if
    it is too large to broadcast, adaptive query execution can split the other side's skewed
    partitions. That optimization does not apply to a join directly on top of an aggregate.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "stage")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within ``MAX_BROADCAST_BYTES``.

    A larger DataFrame is returned unchanged and uses a shuffle join. The estimate assumes numeric
    and string columns and evaluates ``df``, so materialize it first if it is expensive.
    """
    string_lengths = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_lengths, lit(_HASHED_ROW_OVERHEAD + 8 * len(df.columns)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df``, using plan statistics without a scan."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def repartition_if_needed(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if ``source`` has too few partitions.

    Use this before expensive per-row work. A large source already has enough partitions, so it is
    processed without a shuffle.
    """
    cores = source.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() >= cores * _BALANCED_TASKS_PER_CORE:
        return df
    return df.repartition(cores)


@contextmanager
def smaller_tasks(spark: SparkSession, divisor: int) -> Iterator[None]:
    """Temporarily divide the session's advisory shuffle partition size by ``divisor``.

    Spark coalesces partitions by compressed size, which can put too many narrow rows in one task.
    """
    original_setting = spark.conf.get(_TASK_SIZE_SETTING)
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_setting
    )
    spark.conf.set(_TASK_SIZE_SETTING, max(size_bytes // divisor, 1))
    try:
        yield
    finally:
        spark.conf.set(_TASK_SIZE_SETTING, original_setting)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so straggler tasks do not leave the cluster idle."""
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(with_job_group(job)) for job in jobs]
        return [future.result() for future in futures]
