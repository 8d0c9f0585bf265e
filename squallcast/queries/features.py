"""Queries for the data preparation steps: features, thresholds and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.operators import labels
from squallcast.operators.cleaning import clean
from squallcast.operators.features import (
    row_features,
    with_weekly_precip,
    with_wet_streak,
    with_window_features,
)
from squallcast.operators.series import alias_columns
from squallcast.queries import inputs
from squallcast.schema import (
    FLAGS,
    LABEL_COL,
    PRECIP_LAG_FEATURES,
    ROLLING_FEATURES,
    STATION_COL,
    STREAK_FEATURES,
    WIND_LAG_FEATURES,
)
from squallcast.sources.tables import load_table

_ROW_ID_COLUMNS = ("seq", STATION_COL, "obs_ts")
_LABELLED_COLUMNS = (*_ROW_ID_COLUMNS, "wet_streak", *FLAGS, "risk_score", LABEL_COL)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar features and temperature range of every cleaned observation."""
    return clean(load_table(spark, data_dir, "observations")).select(
        *_ROW_ID_COLUMNS, *alias_columns(row_features())
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged precipitation and wind features per station."""
    lagged = with_window_features(inputs.load_clean_readings(spark, data_dir), sizes=())
    return lagged.rows.select(
        *_ROW_ID_COLUMNS, *PRECIP_LAG_FEATURES, *WIND_LAG_FEATURES
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling precipitation totals, means and temperature deviations over the previous 3, 7 and 14 rows."""
    return with_window_features(
        inputs.load_clean_readings(spark, data_dir)
    ).rows.select("seq", STATION_COL, *ROLLING_FEATURES)


def wet_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the previous row was wet, and the length of the wet streak ending at that row."""
    return with_wet_streak(inputs.load_clean_readings(spark, data_dir)).rows.select(
        *_ROW_ID_COLUMNS, *STREAK_FEATURES
    )


def label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six exact quantiles used as each station's extreme-event thresholds."""
    return labels.build_threshold_table(
        with_weekly_precip(inputs.load_clean_readings(spark, data_dir))
    )


def approx_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the label thresholds with mergeable quantile sketches, which avoids sorting long series by value."""
    return labels.build_threshold_table(
        with_weekly_precip(inputs.load_clean_readings(spark, data_dir)), exact=False
    )


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags, risk score and extreme-event label of every processed row."""
    return inputs.load_labelled_series(spark, data_dir).rows.select(*_LABELLED_COLUMNS)


def approx_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows using approximate thresholds. Only rows very near a threshold can differ from the exact labels."""
    return labels.label(
        inputs.load_observed_series(spark, data_dir), exact=False
    ).rows.select(*_LABELLED_COLUMNS)


def labels_from_early_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows using thresholds from the first 80% of each series, and include the full-series label to compare."""
    full_labels = labels.with_labels(
        labels.with_thresholds(
            labels.with_label_inputs(inputs.load_observed_series(spark, data_dir))
        )
    )
    early_labels = labels.with_early_labels(
        full_labels.with_columns({"full_is_extreme": F.col(LABEL_COL)})
    )
    return labels.drop_incomplete_rows(early_labels).rows.select(
        "seq", STATION_COL, "is_early", "risk_score", LABEL_COL, "full_is_extreme"
    )
