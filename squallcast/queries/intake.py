"""Ingestion and data quality queries for uploaded files and raw observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.operators import cleaning
from squallcast.plans import layout
from squallcast.queries.inputs import resolve_output_dir
from squallcast.schema import READINGS, STATION_COL
from squallcast.sources import uploads
from squallcast.sources.scratch import checkpoint_table
from squallcast.sources.tables import load_table, write_table


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every uploaded file, and quarantine the rejected files with their content."""
    uploaded_files = load_table(spark, data_dir, "uploads")
    resolved_dir = resolve_output_dir(spark, output_dir)
    validation_results = checkpoint_table(
        uploads.parse_files(uploaded_files, with_records=False).select(
            *uploads.VALIDATION_COLUMNS
        )
    )
    write_table(
        uploads.refused_files(validation_results, uploaded_files),
        f"{resolved_dir}/{layout.REJECTED_FILES}",
    )
    return validation_results


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accepted CSV files into typed rows, matching columns by header name."""
    return _read_uploads_by_format(spark, data_dir, "csv")


def read_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every accepted workbook into typed rows, matching columns by header name."""
    return _read_uploads_by_format(spark, data_dir, "xlsx")


def union_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each column in the union of a station's files.

    Rows with nulls in extra columns are dropped downstream.
    """
    return uploads.column_coverage(
        uploads.parse_files(load_table(spark, data_dir, "uploads"))
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid observations, numbered chronologically within each station."""
    series = cleaning.clean_series(
        load_table(spark, data_dir, "observations").drop("received_at")
    ).with_position()
    return series.rows.select(
        "seq", STATION_COL, "row_pos", "obs_ts", *READINGS, "remark", "source_file"
    )


def rejected_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that cleaning drops, raw values included, and return the rejection reason for each."""
    rejected = cleaning.get_rejected_rows(load_table(spark, data_dir, "observations"))
    quarantined = write_table(
        rejected, f"{resolve_output_dir(spark, output_dir)}/{layout.REJECTED_ROWS}"
    )
    return quarantined.select(
        "seq",
        STATION_COL,
        F.col("obs_ts").alias("obs_text"),
        "source_file",
        "reason",
        "bad_columns",
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows of each source file by cleaning outcome."""
    return cleaning.compute_cleaning_funnel(load_table(spark, data_dir, "observations"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's date range, missing days, longest gap and duplicate timestamps."""
    raw = load_table(spark, data_dir, "observations")
    return cleaning.compute_date_coverage(cleaning.clean(raw), sized_by=raw)


def _read_uploads_by_format(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    uploaded_files = load_table(spark, data_dir, "uploads").where(
        uploads.file_format() == file_format
    )
    return uploads.data_rows(uploads.parse_files(uploaded_files)).drop(
        "obs_text", "extras"
    )
