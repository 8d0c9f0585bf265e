"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative training and streaming jobs reuse more plans than Spark's default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, the ``spark-submit`` configuration applies."""
    builder = SparkSession.builder.appName("squallcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_DEFAULT_SETTINGS | (settings or {})).getOrCreate()
    if is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        # In local mode, the default of 200 shuffle partitions only creates extra tasks and files.
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int = 8
) -> list:
    """Run independent actions in a thread pool, so that short stages can use otherwise idle cores."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]


@contextmanager
def cached(
    table: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from its lineage."""
    table.persist(level)
    try:
        yield table
    finally:
        table.unpersist()
