"""Input loaders and helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.operators.cleaning import clean_series
from squallcast.operators.features import with_features
from squallcast.operators.labels import (
    drop_incomplete_rows,
    label,
    prepare_observations,
    build_features_and_labels,
)
from squallcast.operators.series import Series
from squallcast.operators.settings import build_station_profiles
from squallcast.schema import OBSERVATION_ORDER, READINGS, STATION_COL
from squallcast.sources.scratch import new_output_folder
from squallcast.sources.tables import load_table

# Timestamp at which the incremental update queries split the observations into a first and a second delivery.
SECOND_DELIVERY_CUTOFF = "2025-12-01 00:00:00"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new directory for the query's results."""
    return str(output_dir) if output_dir else new_output_folder(spark)


def split_deliveries(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split the observations into those received before ``cutoff`` and those received at or after it."""
    observations = load_table(spark, data_dir, "observations")
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    return observations.where(is_before_cutoff), observations.where(~is_before_cutoff)


def load_clean_readings(spark: SparkSession, data_dir: str) -> Series:
    """Load every station's cleaned readings."""
    return clean_series(
        load_table(spark, data_dir, "observations").select(
            STATION_COL, *OBSERVATION_ORDER, *READINGS
        )
    )


def load_observed_series(spark: SparkSession, data_dir: str) -> Series:
    """Like ``load_clean_readings``, but also flag which rows have a remark, the only nullable extra column."""
    observations = load_table(spark, data_dir, "observations").drop(
        "source_file", "received_at"
    )
    return prepare_observations(observations, keep_extras=False)


def unlabelled(spark: SparkSession, data_dir: str) -> Series:
    """Load the same rows as ``processed``, without computing features or labels."""
    return drop_incomplete_rows(load_observed_series(spark, data_dir).with_position())


def load_featured_series(spark: SparkSession, data_dir: str) -> Series:
    """Load every station's cleaned readings with the features that do not depend on thresholds."""
    return with_features(load_observed_series(spark, data_dir))


def load_labelled_series(spark: SparkSession, data_dir: str) -> Series:
    """Load the same rows as ``processed`` with their labels, for queries that do not use a model."""
    return label(load_observed_series(spark, data_dir))


def processed(spark: SparkSession, data_dir: str) -> Series:
    """Load every station's rows with features and labels, omitting the text of the extra columns."""
    return build_features_and_labels(load_observed_series(spark, data_dir))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live thresholds and limits of every station with historical data."""
    return build_station_profiles(
        unlabelled(spark, data_dir), load_table(spark, data_dir, "stations")
    )
