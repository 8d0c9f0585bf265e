"""List uploaded files and read their contents on the executors.

Spark's file listing ignores names that start with ``_`` or ``.``, and its scans skip empty files. Every uploaded file
needs a validation result, so directories are traversed with Arrow file systems instead.
"""

import posixpath
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.schema import STATION_COL, TABLE_SCHEMAS
from squallcast.sources.filesystem import (
    Paths,
    require_paths,
    qualify_path,
    resolve_arrow_path,
)
from squallcast.sources.scratch import stage

# Matches anywhere in a file's path; the first capture group is the station ID.
STATION_IN_PATH = r"station_id=(\d+)/"

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
_ENTRIES_PER_BATCH = 10_000


def read_files(
    spark: SparkSession, paths: Paths, station_pattern: str = STATION_IN_PATH
) -> DataFrame:
    """Read files or directories into an uploads table. Raises ``FileNotFoundError`` if a path does not exist."""
    return load_files(list_files(spark, paths, station_pattern))


def list_files(
    spark: SparkSession, paths: Paths, station_pattern: str = STATION_IN_PATH
) -> DataFrame:
    """List files recursively, returning the uploads columns with ``path`` and ``size`` instead of ``file_bytes``.

    Files with no station ID in their path are assigned to station 0 and form a single series. ``file_id`` is a hash of
    the station ID and the path relative to the common input directory, so it is stable if that directory moves.
    """
    roots = [(qualify_path(spark, path),) for path in require_paths(spark, paths)]
    listings = []
    pending_df = spark.createDataFrame(roots, "path string")
    while num_pending := pending_df.count():
        repartitioned_df = pending_df.select("path").repartition(
            min(num_pending, spark.sparkContext.defaultParallelism), "path"
        )
        listings.append(
            stage(
                repartitioned_df.mapInArrow(
                    _list_entries,
                    "path string, is_file boolean, size bigint, micros bigint",
                )
            )
        )
        pending_df = listings[-1].where("NOT is_file")
    # A single file is relative to its parent directory; multiple paths are relative to their common ancestor.
    prefix_length = (
        posixpath.commonprefix([f"{root.rstrip('/')}/" for (root,) in roots]).rfind("/")
        + 1
    )
    file_name = F.substring_index("path", "/", -1)
    relative_path = F.coalesce(
        F.nullif(F.substr("path", F.lit(prefix_length + 1)), F.lit("")), file_name
    )
    station_id = F.coalesce(
        F.regexp_extract("path", station_pattern, 1).try_cast("long"), F.lit(0)
    )
    return (
        reduce(DataFrame.union, listings)
        .where("is_file")
        .dropDuplicates(["path"])
        .select(
            F.xxhash64(station_id, relative_path).alias("file_id"),
            station_id.alias(STATION_COL),
            file_name.alias("file_name"),
            F.timestamp_micros("micros").cast("timestamp_ntz").alias("received_at"),
            "path",
            "size",
        )
    )


def load_files(files_df: DataFrame) -> DataFrame:
    """Read the files returned by ``list_files`` into an uploads table."""
    total_bytes = files_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK,
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned_df = files_df.select(
        "file_id", STATION_COL, "file_name", "received_at", "path"
    ).repartition(num_partitions, "file_id")
    return repartitioned_df.mapInArrow(_read_contents, TABLE_SCHEMAS["uploads"])


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield metadata for each path that is a file, or for its immediate children if it is a directory."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, arrow_path = resolve_arrow_path(path)
        path_info = filesystem.get_file_info(arrow_path)
        listing = (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(fs.FileSelector(arrow_path))
        )
        valid_entries = (
            entry
            for entry in listing
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )
        for entries in batched(valid_entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(
                {
                    "path": [
                        (
                            path
                            if path_info.is_file
                            else posixpath.join(path, entry.base_name)
                        )
                        for entry in entries
                    ],
                    "is_file": [entry.is_file for entry in entries],
                    "size": [entry.size or 0 for entry in entries],
                    "micros": [(entry.mtime_ns or 0) // 1000 for entry in entries],
                }
            )


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            filesystem, arrow_path = resolve_arrow_path(path)
            with filesystem.open_input_stream(arrow_path, compression=None) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                file_metadata = batch[end - len(contents) : end].drop_columns("path")
                yield file_metadata.append_column(
                    "file_bytes", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
