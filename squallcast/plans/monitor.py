"""Monitoring plan: compute each station's current status and metrics, write reports, and send its first red alert."""

from contextlib import nullcontext
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.functions.status import banner, gauge_columns
from squallcast.ml.bundle import load_bundle, require_training_artifact
from squallcast.ml.learners import score
from squallcast.operators import reports
from squallcast.operators.gate import is_red_transition
from squallcast.operators.scenarios import apply_scenarios, with_recomputed_flags
from squallcast.operators.series import Series
from squallcast.operators.settings import (
    LIMITS,
    LIVE_QUANTILES,
    DEFAULT_RUN_SETTINGS,
    RunSettings,
    report_rows,
    build_station_profiles,
    find_unmonitored_stations,
)
from squallcast.operators.situations import (
    LIVE_READINGS,
    get_current_situations,
    filter_valid_forecasts,
    with_forecasts,
    with_status,
)
from squallcast.plans import layout
from squallcast.schema import (
    FILE_ROW_ORDER,
    LABEL_COL,
    OBSERVATION_ORDER,
    STATION_COL,
    TABLE_SCHEMAS,
)
from squallcast.session import cached, run_concurrently
from squallcast.sources.alert_store import AlertStore
from squallcast.sources.scratch import checkpoint_table
from squallcast.sources.tables import empty_table, write_table

_REPORT_COLUMNS = (*LIVE_READINGS, "wet_streak", "risk_score", LABEL_COL, "probability")
_MONITOR_COLUMNS = (*_REPORT_COLUMNS, *LIMITS, *LIVE_QUANTILES)

# Row position for stations with an empty reporting period; null for all other stations.
_UNMONITORED_POS_COL = "_unmonitored_pos"


def load_processed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the processed table from ``output_dir``. If it is missing, raise an error that says what to run."""
    return spark.read.parquet(
        require_training_artifact(
            spark, f"{output_dir}/{layout.PROCESSED}", "processed table"
        )
    )


def infer_series_order(processed: DataFrame) -> tuple[str, ...]:
    """Return the sort columns of a processed table, which depend on whether its source was a table or files."""
    return OBSERVATION_ORDER if "seq" in processed.columns else FILE_ROW_ORDER


def load_station_profiles(
    spark: SparkSession, output_dir: str, stations: DataFrame
) -> DataFrame:
    """Return the live thresholds and limits of every station in the processed table stored in ``output_dir``."""
    processed = load_processed(spark, output_dir)
    order = infer_series_order(processed)
    return build_station_profiles(
        Series.of(processed.select(STATION_COL, *order, *LIVE_READINGS), order=order),
        stations,
    )


def score_history(processed: DataFrame, output_dir: str) -> DataFrame:
    """Score every processed row with the model saved in ``output_dir``, then write and return the scores."""
    bundle = load_bundle(processed.sparkSession, f"{output_dir}/{layout.MODEL}")
    id_columns = infer_series_order(processed)[1:]
    scored = bundle.score(processed).select(
        *id_columns, STATION_COL, "obs_ts", "risk_score", LABEL_COL, "probability"
    )
    model_metadata = {
        name: F.lit(getattr(bundle, name))
        for name in ("model_name", "split_name", "threshold")
    }
    return write_table(
        scored.withColumns(model_metadata), f"{output_dir}/{layout.SCORED}"
    )


def monitor_saved_model(
    spark: SparkSession,
    output_dir: str,
    stations: DataFrame | None = None,
    alert_states: DataFrame | None = None,
    scenarios: DataFrame | None = None,
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Run monitoring with the model and processed table that training saved in ``output_dir``.

    The result includes the model and split names. If ``stations`` is omitted, every station uses the default limits
    over its full history. If ``alert_states`` is omitted, no alerts are assumed to precede the first run. If
    ``scenarios`` is given, the scenario statuses are written as an additional report.
    """
    stations = (
        empty_table(spark, TABLE_SCHEMAS["stations"]) if stations is None else stations
    )
    alert_states = (
        empty_table(spark, TABLE_SCHEMAS["alert_states"])
        if alert_states is None
        else alert_states
    )
    bundle = load_bundle(spark, f"{output_dir}/{layout.MODEL}")
    processed = load_processed(spark, output_dir)
    order = infer_series_order(processed)
    if scenarios is not None:
        scenario_results = what_if(
            report_rows(Series.of(processed, order=order), stations, run_settings),
            scenarios,
            bundle.model,
        )
        write_table(scenario_results, f"{output_dir}/{layout.REPORTS}/scenarios")
    scored = Series.of(
        bundle.score(processed).select(STATION_COL, *order, *_REPORT_COLUMNS),
        order=order,
    )
    with report_rows(scored, stations, run_settings).select(
        *_MONITOR_COLUMNS
    ).cached() as period:
        current_status = monitor(
            period,
            find_unmonitored_stations(scored, stations, run_settings),
            alert_states,
            output_dir,
        )
    return current_status.withColumns(
        {"split_name": F.lit(bundle.split_name), "model_name": F.lit(bundle.model_name)}
    )


def monitor_forecasts(
    processed: Series,
    forecasts: DataFrame,
    stations: DataFrame,
    alert_states: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Run monitoring with probabilities from an external provider instead of a model.

    A single pass over ``processed`` yields both the report rows and the rows of unmonitored stations.
    """
    indexed = (
        processed if "row_pos" in processed.whole.columns else processed.with_position()
    )
    monitor_input = (
        report_rows(indexed, stations, keep_unmonitored=True)
        .with_columns(
            {_UNMONITORED_POS_COL: F.when(F.col("period_rows") == 0, F.col("row_pos"))}
        )
        .transform(partial(with_forecasts, forecasts=forecasts))
        .select(*_MONITOR_COLUMNS, _UNMONITORED_POS_COL)
    )
    # Skewed stations are joined separately from the rest, so cache the forecasts for both joins to reuse.
    forecast_cache = (
        nullcontext()
        if monitor_input.cut is None
        else cached(filter_valid_forecasts(forecasts), StorageLevel.DISK_ONLY)
    )
    with forecast_cache, monitor_input.cached() as cached_input:
        is_monitored = F.col(_UNMONITORED_POS_COL).isNull()
        period, unmonitored = cached_input.where(is_monitored), cached_input.where(
            ~is_monitored
        ).select(_UNMONITORED_POS_COL)
        if not stations.groupBy(STATION_COL).count().where("count > 1").isEmpty():
            # Duplicate keys in the stations table fan out in the joins, so deduplicate the rows.
            unmonitored = unmonitored.transform(lambda df: df.distinct())
        # This also materializes the cache; otherwise each concurrent report write would start computing it.
        monitored_stations = checkpoint_table(
            period.rows.select(STATION_COL).distinct()
        )
        notices = find_unmonitored_stations(
            unmonitored, stations.join(monitored_stations, STATION_COL, "left_anti")
        )
        return monitor(period, notices, alert_states, output_dir)


def monitor(
    period: Series, notices: DataFrame, alert_states: DataFrame, output_dir: str
) -> DataFrame:
    """Write the reports for ``period``, send new red alerts, and return each station's current status.

    ``period`` is the output of ``report_rows`` with a probability column. Every report reads it, so the caller
    should cache it. The ``notices`` for unmonitored stations are written as an additional report.

    The result has one row per station: its latest row in the period, with its status, the period's
    ``extreme_events`` count and whether this run sent an alert.
    """
    store = AlertStore(f"{output_dir}/{layout.ALERTS}", alert_states)
    period = period.select(*_MONITOR_COLUMNS)
    current_status = (
        with_status(get_current_situations(period))
        .join(period.aggregate({"extreme_events": F.sum(LABEL_COL)}), STATION_COL)
        .join(store.memory().drop("last_seen"), STATION_COL, "left")
        .withColumns(
            {**gauge_columns(), "banner": banner(), "alert_sent": is_red_transition()}
        )
    )
    current_status = _write_reports(
        period, output_dir, current_status=current_status, unmonitored_stations=notices
    )
    store.send(current_status.where("alert_sent"))
    return current_status


def write_period_review(
    processed: Series,
    forecasts: DataFrame,
    output_dir: str,
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Write the reports for all stations using the same ``run_settings``, and return a summary per station.

    The summary holds the period's row, extreme event and flag counts, and the status of its latest row. No alerts
    are sent. Stations with an empty period are included with a ``notice``.
    """
    no_stations = empty_table(forecasts.sparkSession, TABLE_SCHEMAS["stations"])
    period = report_rows(processed, no_stations, run_settings).transform(
        partial(with_forecasts, forecasts=forecasts)
    )
    count_exprs = {"period_rows": F.count("*"), "extreme_events": F.sum(LABEL_COL)}
    count_exprs |= {
        f"{flag}s": F.count_if(condition)
        for flag, condition in reports.alert_flags().items()
    }
    notices = find_unmonitored_stations(processed, no_stations, run_settings).select(
        STATION_COL, F.lit("empty_period").alias("notice")
    )
    with period.select(*_REPORT_COLUMNS, *LIMITS, *LIVE_QUANTILES).cached() as period:
        latest_status = with_status(get_current_situations(period)).select(
            STATION_COL, "seq", "obs_ts", "live_score", "status"
        )
        summary = (
            period.aggregate(count_exprs)
            .join(latest_status, STATION_COL)
            .unionByName(notices, allowMissingColumns=True)
        )
        return _write_reports(
            period, output_dir, period_review=summary.fillna(0, list(count_exprs))
        )


def what_if(
    period: Series,
    scenarios: DataFrame,
    model: PipelineModel | None,
    label_thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the status of each station's latest row in ``period`` under every scenario, with its ``base_probability``.

    By default only the temperature and wind overrides affect the model. If ``label_thresholds`` is given, the six
    flags are also recomputed, so a scenario's precipitation affects the model through them.
    """
    baseline = score(model, get_current_situations(period)).withColumnRenamed(
        "probability", "base_probability"
    )
    scenario_rows = apply_scenarios(baseline, scenarios)
    if label_thresholds is not None:
        scenario_rows = with_recomputed_flags(scenario_rows, label_thresholds)
    result_columns = ("live_score", "base_probability", "probability", "status")
    return with_status(score(model, scenario_rows)).select(
        STATION_COL, "scenario_id", *period.order, *LIVE_READINGS, *result_columns
    )


def _write_reports(
    period: Series, output_dir: str, **summaries: DataFrame
) -> DataFrame:
    """Write the four period reports and ``summaries`` concurrently, and return the first summary as stored."""
    df = period.rows
    reports_dir = f"{output_dir}/{layout.REPORTS}"
    tables = summaries | {
        "daily_flags": reports.daily_flags(df, period.order[1:]),
        "monthly_trend": reports.monthly_outlook(df),
        "probability_histogram": reports.histogram(df),
        "box_statistics": reports.box_plot_summary(period),
    }
    write_tasks = [
        partial(write_table, table, f"{reports_dir}/{name}")
        for name, table in tables.items()
    ]
    return run_concurrently(df.sparkSession, write_tasks)[0]
