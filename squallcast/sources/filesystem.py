"""Path utilities and small-file I/O for local file systems, HDFS and object stores."""

from collections.abc import Iterable
from os import PathLike
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

Paths = str | PathLike | Iterable[str | PathLike]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with scheme), so that it resolves identically on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from ``qualify_path`` to an Arrow file system and the path within it, for use on executors."""
    if urlsplit(path).scheme == "file":
        return fs.LocalFileSystem(), path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def require_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Normalize one or more paths to a list, or raise a single ``FileNotFoundError`` listing all missing paths."""
    paths = (
        [str(paths)]
        if isinstance(paths, str | PathLike)
        else [str(path) for path in paths]
    )
    if not paths:
        raise ValueError("No input path was given")
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Input does not exist: {', '.join(missing)}")
    return paths


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file to ``path``, so readers never see a partial write. ``path`` must not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(f"Another job has written {path} meanwhile")
    if not filesystem.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not rename {temp_path} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
