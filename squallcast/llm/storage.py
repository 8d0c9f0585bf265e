"""Materialize intermediate tables in storage shared by all executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from squallcast.sources.filesystem import resolve_hadoop_path
from squallcast.sources.scratch import short_lived, create_temp_folder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to shared storage and return the stored copy, which survives executor loss."""
    return _write(table, create_temp_folder(table.sparkSession, "corpus"))


@contextmanager
def settled(table: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the stored copy when the ``with`` block exits."""
    folder = create_temp_folder(table.sparkSession, "corpus")
    try:
        yield _write(table, folder)
    finally:
        fs, path = resolve_hadoop_path(table.sparkSession, folder)
        fs.delete(path, True)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate tables it materialized."""
    folder = create_temp_folder(spark, "corpus")
    with short_lived(spark):
        return _write(build_fn(), folder)


def _write(table: DataFrame, folder: str) -> DataFrame:
    """Write a table as Parquet and read it back. Its shuffle files are no longer needed, so Spark frees them eagerly."""
    spark = table.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
        table.write.option("parquet.enable.dictionary", False).parquet(
            f"{folder}/rows", compression="zstd"
        )
    return spark.read.schema(table.schema).parquet(f"{folder}/rows")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
