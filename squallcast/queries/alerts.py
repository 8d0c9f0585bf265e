"""Queries that assign statuses to situations, send alerts, evaluate scenarios and backtest the alert rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.functions.messages import message_columns
from squallcast.functions.status import RED, gauge_columns
from squallcast.ml.examples import TrainingSet, stage_examples
from squallcast.ml.learners import fit
from squallcast.operators import hindcast
from squallcast.operators.features import with_weekly_precip, with_wet_streak
from squallcast.operators.labels import (
    drop_incomplete_rows,
    build_features_and_labels,
    build_threshold_table,
)
from squallcast.operators.scenarios import apply_scenarios, with_rule_based_status
from squallcast.operators.series import Series, alias_columns
from squallcast.operators.settings import report_rows, with_profile
from squallcast.operators.situations import (
    LIVE_READINGS,
    as_situations,
    get_current_situations,
    grade_feed,
    get_latest_report_rows,
    with_forecasts,
    with_status,
)
from squallcast.operators.splits import is_train
from squallcast.plans import dispatch, layout
from squallcast.plans.monitor import what_if
from squallcast.plans.train import train_and_store_single_model
from squallcast.queries import inputs
from squallcast.schema import STATION_COL
from squallcast.session import run_concurrently
from squallcast.sources.alert_store import AlertStore
from squallcast.sources.tables import empty_table, load_table

_LIVE_VERDICTS_SCHEMA = (
    "situation_id bigint, station_id bigint, observed_at timestamp_ntz, seq bigint, temp_min double, temp_max double, "
    "wind_max double, precip double, temp_range double, live_score int, base_probability double, probability double, "
    "status string, alert_sent boolean"
)


def live_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live score and four-level status of every incoming situation."""
    graded = _load_graded_feed(spark, data_dir)
    return graded.select(
        "situation_id", STATION_COL, "observed_at", "live_score", "status", "colour"
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each situation's probability and live score with their gauge bands."""
    banded = _load_graded_feed(spark, data_dir).withColumns(gauge_columns())
    return banded.select(
        "situation_id",
        STATION_COL,
        "probability_pct",
        "probability_band",
        "live_score",
        "score_band",
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert subject and body for every red situation."""
    red_situations = _load_graded_feed(spark, data_dir).where(F.col("status") == RED)
    return red_situations.select(
        "situation_id", STATION_COL, *alias_columns(message_columns())
    )


def dispatch_red_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send each station's first red alert exactly once, and return the outbox."""
    store = _create_alert_store(spark, data_dir, output_dir)
    dispatch.send_first_reds(
        load_table(spark, data_dir, "situations"),
        inputs.load_profiles(spark, data_dir),
        store,
    )
    return store.outbox()


def rearmed_red_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send an alert each time a station transitions to red, and return these alerts."""
    store = _create_alert_store(spark, data_dir, output_dir)
    alerts = dispatch.send_red_turns(
        load_table(spark, data_dir, "situations"),
        inputs.load_profiles(spark, data_dir),
        store,
    )
    return alerts.select(
        "situation_id",
        STATION_COL,
        "observed_at",
        "previous_status",
        "alert_no",
        "red_run",
    )


def alert_on_live_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, score every situation, and send each station's first red alert.

    Each situation is scored by overriding the readings in its station's current row.
    """
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    empty_result = empty_table(spark, _LIVE_VERDICTS_SCHEMA)
    if not train_and_store_single_model(
        load_table(spark, data_dir, "observations"), resolved_dir
    ):
        return empty_result
    situations, stations, alert_states = (
        load_table(spark, data_dir, name)
        for name in ("situations", "stations", "alert_states")
    )
    return dispatch.dispatch_model_alerts(
        situations, resolved_dir, stations, alert_states
    ).select(*empty_result.columns)


def scenario_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every scenario to each station's latest readings, and flag where the rules alone give a red status."""
    history = drop_incomplete_rows(
        with_wet_streak(inputs.load_observed_series(spark, data_dir))
    )
    current_situations = get_current_situations(
        report_rows(history, load_table(spark, data_dir, "stations"))
    )
    graded = with_rule_based_status(
        apply_scenarios(current_situations, load_table(spark, data_dir, "scenarios"))
    )
    return graded.select(
        STATION_COL,
        "scenario_id",
        "seq",
        *LIVE_READINGS,
        "temp_range",
        "live_score",
        "red_by_rules",
    )


def scenario_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model probability and status per station and scenario. The six flags keep their observed values."""
    return _compute_scenario_statuses(spark, data_dir)


def scenario_statuses_with_fresh_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``scenario_statuses``, but recompute the flags so that precipitation also affects the probability."""
    return _compute_scenario_statuses(spark, data_dir, fresh_flags=True)


def replay_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each status would have occurred, what triggered red, and which extreme events were missed."""
    return hindcast.summarize_status_history(_load_graded_history(spark, data_dir).rows)


def episode_warning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each extreme episode by whether the status turned red before it, at its start, late or never."""
    return hindcast.compute_warning_lead_times(_load_graded_history(spark, data_dir))


def alert_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected events, false alarms and misses over the full history for every allowed pair of limits."""
    return hindcast.sweep_alert_limits(_load_graded_history(spark, data_dir).rows)


def _compute_scenario_statuses(
    spark: SparkSession, data_dir: str, fresh_flags: bool = False
) -> DataFrame:
    observed = inputs.load_observed_series(spark, data_dir)
    stations = load_table(spark, data_dir, "stations")
    thresholds = (
        build_threshold_table(with_weekly_precip(observed)) if fresh_flags else None
    )
    examples = stage_examples(build_features_and_labels(observed))
    model, period = run_concurrently(
        spark,
        [
            lambda: fit(TrainingSet.of(examples.where(is_train()))),
            lambda: get_latest_report_rows(examples, stations),
        ],
    )
    return what_if(
        period, load_table(spark, data_dir, "scenarios"), model, thresholds
    ).select(
        STATION_COL,
        "scenario_id",
        "seq",
        "precip",
        "live_score",
        "base_probability",
        "probability",
        "status",
    )


def _load_graded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_feed(
        load_table(spark, data_dir, "situations"), inputs.load_profiles(spark, data_dir)
    )


def _load_graded_history(spark: SparkSession, data_dir: str) -> Series:
    history = with_profile(
        inputs.load_labelled_series(spark, data_dir),
        load_table(spark, data_dir, "stations"),
    )
    forecasts = load_table(spark, data_dir, "forecasts")
    return history.transform(
        lambda df: with_status(as_situations(with_forecasts(df, forecasts)))
    )


def _create_alert_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AlertStore:
    alerts_dir = f"{inputs.resolve_output_dir(spark, output_dir)}/{layout.ALERTS}"
    return AlertStore(alerts_dir, load_table(spark, data_dir, "alert_states"))
