"""Temporary storage for intermediate results in the shared checkpoint directory, which survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from squallcast.session import is_local
from squallcast.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.squallcast.outputDir"

_scoped_temp_folders: ContextVar[list[str]] = ContextVar(
    "temporary folders of the enclosing short_lived block"
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            _create_app_folder(
                spark,
                configured_dir or f"{_warehouse_path(spark)}/scratch",
                "application",
            )
        )
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path for persistent output under ``spark.squallcast.outputDir``, or in the warehouse if unset."""
    return f"{spark.conf.get(OUTPUT_SETTING, None) or f'{_warehouse_path(spark)}/outputs'}/{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary folder, deleted when the application or the enclosing ``short_lived`` block exits."""
    folder = _create_app_folder(spark, get_shared_folder(spark), prefix)
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete temporary folders created in the block on exit, so that they do not accumulate in long-running streams."""
    temp_folders = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Best for narrow tables that are always read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet, so that downstream reads get column pruning and size statistics."""
    spark = df.sparkSession
    staging_path = f"{create_temp_folder(spark, 'stage')}/rows"
    # Dictionary encoding costs more time than the smaller files save for a short-lived table.
    df.write.option("parquet.enable.dictionary", False).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


def _create_app_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def _warehouse_path(spark: SparkSession) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/squallcast"
