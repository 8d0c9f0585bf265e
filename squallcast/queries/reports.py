"""Historical reporting queries: per station and period, per request, per district and network-wide."""

from pyspark.sql import DataFrame, SparkSession

from squallcast.operators import reports, requests, settings
from squallcast.operators.series import Series
from squallcast.operators.situations import with_forecasts
from squallcast.queries import inputs
from squallcast.sources.tables import load_table


def live_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four exact quantiles per station used as thresholds for live readings."""
    return settings.build_live_threshold_table(inputs.unlabelled(spark, data_dir))


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's alert limits and report period, replacing unusable values with history-based defaults."""
    return settings.build_settings_table(
        inputs.unlabelled(spark, data_dir), load_table(spark, data_dir, "stations")
    )


def daily_alert_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precipitation, probability and risk score alongside their alert limits for the report period."""
    return reports.daily_flags(_load_period_with_forecasts(spark, data_dir))


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate extreme events, rainfall and mean risk score by station and month over the full history."""
    return reports.monthly_history(inputs.load_labelled_series(spark, data_dir).rows)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall, extreme events, mean probability and mean risk score by month over each station's period."""
    return reports.monthly_outlook(_load_period_with_forecasts(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 16-bin probability histogram per station, split by normal and extreme rows."""
    return reports.histogram(
        with_forecasts(
            _load_period_series(spark, data_dir).rows,
            load_table(spark, data_dir, "forecasts"),
        )
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for precipitation and maximum temperature, by station and label."""
    return reports.box_plot_summary(_load_period_series(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that fall outside the ``box_stats`` whiskers."""
    return reports.outliers(_load_period_series(spark, data_dir))


def approx_network_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate network-wide quartiles of precipitation and maximum temperature, by season and label."""
    return reports.network_quartiles(inputs.load_labelled_series(spark, data_dir).rows)


def latest_row_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station's latest row as of the period end for each report request."""
    return requests.get_latest_row_per_request(
        inputs.load_labelled_series(spark, data_dir).rows,
        load_table(spark, data_dir, "report_requests"),
    )


def period_totals_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate extreme events, rainfall and mean risk score over each report request's period."""
    return requests.compute_period_totals(
        inputs.load_labelled_series(spark, data_dir).rows,
        load_table(spark, data_dir, "report_requests"),
    )


def extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive extreme rows with their duration, rainfall and peak risk."""
    episodes = reports.find_extreme_episodes(
        inputs.load_labelled_series(spark, data_dir)
    )
    return episodes.select("first_seq", *episodes.drop("first_seq").columns)


def district_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of reporting stations with an extreme event, by district and day."""
    return reports.summarize_districts_daily(
        inputs.load_labelled_series(spark, data_dir).rows,
        load_table(spark, data_dir, "stations"),
    )


def _load_period_series(spark: SparkSession, data_dir: str) -> Series:
    return settings.filter_to_period(
        inputs.load_labelled_series(spark, data_dir),
        load_table(spark, data_dir, "stations"),
    )


def _load_period_with_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    period_series = settings.report_rows(
        inputs.load_labelled_series(spark, data_dir),
        load_table(spark, data_dir, "stations"),
    )
    return with_forecasts(period_series.rows, load_table(spark, data_dir, "forecasts"))
