"""Read and write Parquet tables, CSV exports and small reports."""

import json
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from squallcast.schema import TABLE_SCHEMAS, quoted, require_columns
from squallcast.sources.filesystem import (
    Paths,
    require_paths,
    is_folder,
    read_text,
    write_text,
)

# RFC 4180 CSV that preserves whitespace, backslashes and line breaks within values.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so cap the size of exported files.
_ROWS_PER_CSV_FILE = 500_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read Parquet tables and CSV files and union them by trimmed column name.

    Raises an error for a missing path or a single file with an unsupported extension. CSV is read in splits, so files
    can be any size as long as no cell contains a line break. Each path is read separately because a single scan
    would align columns across files by position.
    """
    dfs = []
    for path in require_paths(spark, paths):
        if path.lower().endswith(".csv"):
            df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
        elif path.lower().endswith(".parquet") or is_folder(spark, path):
            df = spark.read.parquet(path)
        else:
            raise ValueError(f"Not a Parquet table or CSV file: {path}")
        dfs.append(df.toDF(*[name.strip() for name in df.columns]))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_input_table(spark: SparkSession, paths: Paths, name: str) -> DataFrame:
    """Read the input table ``name`` from possibly hand-written files and cast it to its declared schema.

    Only the ID and timestamp columns are required. Missing columns and values that fail to cast become null.
    """
    df = read_table(spark, paths)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    require_columns(
        df,
        [column for column in schema.names if column.endswith(("_id", "_at", "seq"))],
    )
    source_cols = {
        column: F.col(column) if column in df.columns else F.lit(None)
        for column in schema.names
    }
    return df.select(
        *[
            source_cols[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet, overwriting ``path``, and return a DataFrame that reads the written files."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, path: str, compressed: bool = False) -> None:
    """Export a table as a directory of CSV files, overwriting ``path``. Nested columns are serialized as JSON.

    If ``compressed``, the output is written as ``.csv.gz`` files, which ``read_csv`` also supports.
    """
    nested_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    (
        table.withColumns({name: F.to_json(quoted(name)) for name in nested_cols})
        .write.mode("overwrite")
        .options(**_CSV_DIALECT, compression="gzip" if compressed else "none")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("maxRecordsPerFile", _ROWS_PER_CSV_FILE)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType = TABLE_SCHEMAS["processed"],
) -> DataFrame:
    """Read an export written by ``write_csv``, failing on any header or value that does not match the schema."""
    # Spark reads the null marker as null even when quoted. A marker that matches no cell preserves quoted empty strings.
    null_marker = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_DIALECT,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=null_marker,
        )
        .csv(path)
    )


def write_report(report: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write a small table, such as a leaderboard or a preview, as a single sorted CSV file."""
    write_csv(report.repartition(1).sortWithinPartitions(*sort_cols), path)


def write_json(spark: SparkSession, path: str, content: dict | list) -> None:
    """Write a small document, such as model metadata, as a single JSON file."""
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> dict | list:
    """Read a JSON document written by ``write_json``."""
    return json.loads(read_text(spark, path))
