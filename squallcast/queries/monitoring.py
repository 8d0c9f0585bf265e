"""Monitoring job queries: current status per station, reports and first red alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from squallcast.ml.examples import stage_examples
from squallcast.ml.per_station import select_best_models, score_with_best_models
from squallcast.operators.cleaning import count_raw_and_clean_rows
from squallcast.operators.series import Series
from squallcast.operators.settings import RunSettings, find_unmonitored_stations
from squallcast.plans import layout, monitor
from squallcast.plans.end_to_end import run_uploads
from squallcast.plans.train import train_and_store_single_model
from squallcast.queries import inputs
from squallcast.sources.tables import empty_table, load_table, write_table

# Default settings for the period report: the 2025 warm season.
WARM_SEASON_SETTINGS = RunSettings(
    precip_limit=20.0,
    prob_limit=0.7,
    score_limit=3,
    period=(date(2025, 3, 1), date(2025, 10, 31)),
)

_FORECAST_SUMMARY_SCHEMA = (
    "station_id bigint, seq bigint, obs_ts timestamp_ntz, probability_pct double, precip double, wind_max double, "
    "live_score int, extreme_events bigint, status string, colour string, alert_sent boolean"
)
_MODEL_SUMMARY_SCHEMA = (
    "station_id bigint, seq bigint, obs_ts timestamp_ntz, precip double, wind_max double, live_score int, "
    "extreme_events bigint, probability double, status string, alert_sent boolean"
)
_FILE_SUMMARY_SCHEMA = (
    "station_id bigint, file_id bigint, row_no bigint, obs_ts timestamp_ntz, precip double, live_score int, "
    "extreme_events bigint, split_name string, model_name string, probability double, status string, alert_sent boolean"
)


def monitor_with_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor every station using the probabilities in the forecasts table."""
    history = inputs.load_labelled_series(spark, data_dir)
    forecasts = load_table(spark, data_dir, "forecasts")
    output_path = inputs.resolve_output_dir(spark, output_dir)
    statuses = monitor.monitor_forecasts(
        history,
        forecasts,
        *_load_stations_and_alert_states(spark, data_dir),
        output_path,
    )
    return _select_summary(spark, statuses, _FORECAST_SUMMARY_SCHEMA)


def monitor_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the processed table and a single trained model, then monitor every station using the saved artifacts."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    is_trained = train_and_store_single_model(
        load_table(spark, data_dir, "observations"), output_path
    )
    statuses = (
        monitor.monitor_saved_model(
            spark, output_path, *_load_stations_and_alert_states(spark, data_dir)
        )
        if is_trained
        else None
    )
    return _select_summary(spark, statuses, _MODEL_SUMMARY_SCHEMA)


def monitor_with_station_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and save each station's best model (pooled or station-specific regression), then monitor with it.

    If no model can be trained from the history, there is no probability and the status is based on rules only.
    """
    output_path = inputs.resolve_output_dir(spark, output_dir)
    examples = stage_examples(inputs.processed(spark, data_dir))
    select_best_models(examples, f"{output_path}/{layout.STATION_BEST_MODELS}")
    scores = score_with_best_models(
        examples, f"{output_path}/{layout.STATION_BEST_MODELS}"
    )
    statuses = monitor.monitor_forecasts(
        Series.of(examples),
        scores,
        *_load_stations_and_alert_states(spark, data_dir),
        output_path,
    )
    return _select_summary(spark, statuses, _MODEL_SUMMARY_SCHEMA)


def network_period_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_settings: RunSettings = WARM_SEASON_SETTINGS,
) -> DataFrame:
    """Report on all stations using the same limits and period, with a notice for those with no data in the period."""
    history = inputs.load_labelled_series(spark, data_dir)
    forecasts = load_table(spark, data_dir, "forecasts")
    return monitor.write_period_review(
        history, forecasts, inputs.resolve_output_dir(spark, output_dir), run_settings
    )


def unmonitored_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a notice for each station excluded from monitoring, with the reason and its available dates."""
    row_counts = count_raw_and_clean_rows(load_table(spark, data_dir, "observations"))
    notices = find_unmonitored_stations(
        inputs.unlabelled(spark, data_dir),
        load_table(spark, data_dir, "stations"),
        intake=row_counts,
    )
    return write_table(
        notices, f"{inputs.resolve_output_dir(spark, output_dir)}/{layout.UNMONITORED}"
    )


def files_to_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: prepare uploaded files, compare ten models, save the best and monitor with it."""
    uploads = load_table(spark, data_dir, "uploads")
    output_path = inputs.resolve_output_dir(spark, output_dir)
    stations, alert_states = _load_stations_and_alert_states(spark, data_dir)
    result = run_uploads(
        uploads, output_path, stations=stations, alert_states=alert_states
    )
    return _select_summary(spark, result.statuses, _FILE_SUMMARY_SCHEMA)


def _load_stations_and_alert_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "stations"), load_table(
        spark, data_dir, "alert_states"
    )


def _select_summary(
    spark: SparkSession, statuses: DataFrame | None, schema: str
) -> DataFrame:
    """Select the columns in ``schema``, or return an empty DataFrame if no model was available for monitoring."""
    empty_df = empty_table(spark, schema)
    return empty_df if statuses is None else statuses.select(*empty_df.columns)
