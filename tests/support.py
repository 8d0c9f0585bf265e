"""Helpers for building small tables and comparing results."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from squallcast.operators.labels import prepare_observations
from squallcast.operators.settings import build_station_profiles
from squallcast.operators.skew import MIN_HEAVY_ROWS_CONF
from squallcast.schema import TABLE_SCHEMAS
from tests.samples import INPUT_TABLES


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name) if previous is None else spark.conf.set(name, previous)


def override_min_heavy_rows(spark: SparkSession, min_rows: int):
    return setting(spark, MIN_HEAVY_ROWS_CONF, min_rows)


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame whose ``schema`` is a table name or a DDL string. Columns omitted from a row are null."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        [[row.get(name) for name in struct.names] for row in rows], struct
    ).coalesce(2)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with each input table as a view over an immutable ``stored_<name>``.

    Data is loaded through Arrow because, on Parquet, DuckDB evaluates range predicates from statistics that omit NaN.
    """
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.register(
            f"stored_{name}", pq.read_table(Path(data_dir) / f"{name}.parquet")
        )
        connection.execute(f"CREATE VIEW {name} AS FROM stored_{name}")
    return connection


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order.

    Floats may differ by ``tolerance``, absolute or relative.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_nested(field.type)
    ]
    actual, expected = (
        data.sort_by([(name, "ascending") for name in sort_keys])
        for data in (actual, expected)
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        assert left.type == right.type, name
        if left.type == pa.float64():
            assert left.is_null() == right.is_null(), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def empty_profiles(spark: SparkSession) -> DataFrame:
    """Build station profiles from an empty history, so that status depends only on probability."""
    observations = prepare_observations(table(spark, "observations", []))
    return build_station_profiles(observations, table(spark, "stations", []))


def pairwise_auc(outcomes, probabilities) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    outcomes = np.asarray(outcomes)
    probabilities = np.asarray(probabilities)
    return (
        1
        + np.sign(
            probabilities[outcomes == 1, None] - probabilities[outcomes == 0]
        ).mean()
    ) / 2
