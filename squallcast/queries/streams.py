"""Queries that replay a stored table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from squallcast.ml.bundle import load_bundle
from squallcast.ml.examples import stage_examples
from squallcast.operators.series import Series
from squallcast.operators.settings import build_station_profiles
from squallcast.operators.situations import LIVE_READINGS
from squallcast.operators.splits import is_train
from squallcast.plans import layout
from squallcast.plans.baseline import build_baseline
from squallcast.plans.train import train_one
from squallcast.queries import inputs
from squallcast.queries.inputs import SECOND_DELIVERY_CUTOFF, resolve_output_dir
from squallcast.schema import LABEL_COL, OBSERVATION_ORDER, STATION_COL
from squallcast.sources.tables import empty_table, load_table
from squallcast.streaming.alerts import (
    DECISIONS_SCHEMA,
    SCORED_ROWS_SCHEMA,
    FirstRedAlerts,
    ModelAlerts,
    ObservationAlerts,
    RearmedAlerts,
)
from squallcast.streaming.features import WindowFeatures
from squallcast.streaming.ingest import UploadIngest
from squallcast.streaming.job import replay
from squallcast.streaming.totals import CurrentStatus, MonthlyRainfall


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded files in arrival order and return the cleaned rows."""
    job = UploadIngest(spark, resolve_output_dir(spark, output_dir))
    replay(load_table(spark, data_dir, "uploads"), job)
    return job.ledger.read("clean_rows")


def stream_window_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute lags, rolling statistics and wet streaks for observations that arrive in order."""
    job = WindowFeatures(spark, resolve_output_dir(spark, output_dir))
    replay(load_table(spark, data_dir, "observations"), job)
    return job.ledger.read("features")


def stream_monthly_precip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly rainfall per station, including late-arriving observations."""
    job = MonthlyRainfall(spark, resolve_output_dir(spark, output_dir))
    replay(load_table(spark, data_dir, "observations"), job)
    return job.ledger.read("months")


def stream_current_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each station's current status from the live feed."""
    job = CurrentStatus(
        resolve_output_dir(spark, output_dir), inputs.load_profiles(spark, data_dir)
    )
    replay(load_table(spark, data_dir, "situations"), job)
    return job.ledger.read("statuses")


def stream_first_red_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send only the first red alert per station, in arrival order, and return the outbox."""
    alert_states = load_table(spark, data_dir, "alert_states")
    job = FirstRedAlerts(
        resolve_output_dir(spark, output_dir),
        inputs.load_profiles(spark, data_dir),
        alert_states,
    )
    replay(load_table(spark, data_dir, "situations"), job)
    return job.store.outbox().drop("previous_status")


def stream_rearmed_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send an alert each time a station transitions to red, and return the alerts."""
    alert_states = load_table(spark, data_dir, "alert_states")
    job = RearmedAlerts(
        resolve_output_dir(spark, output_dir),
        inputs.load_profiles(spark, data_dir),
        alert_states,
    )
    replay(load_table(spark, data_dir, "situations"), job)
    return job.store.outbox().select(
        "situation_id", STATION_COL, "observed_at", "live_score", "previous_status"
    )


def stream_model_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then stream the test rows to get a probability, status and alert decision for each."""
    output_path = resolve_output_dir(spark, output_dir)
    examples = stage_examples(inputs.processed(spark, data_dir))
    if not train_one(examples, output_path):
        return empty_table(spark, DECISIONS_SCHEMA)
    history = Series.of(
        examples.select(STATION_COL, *OBSERVATION_ORDER, *LIVE_READINGS)
    )
    job = ModelAlerts(
        output_path,
        build_station_profiles(history, load_table(spark, data_dir, "stations")),
        load_table(spark, data_dir, "alert_states"),
        load_bundle(spark, f"{output_path}/{layout.MODEL}"),
    )
    replay(examples.where(~is_train()), job, arrival="obs_ts")
    return job.ledger.read("decisions")


def stream_observations_to_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = SECOND_DELIVERY_CUTOFF,
) -> DataFrame:
    """Fit thresholds and a model as of ``cutoff``, then label, score and assign a status to each later observation."""
    output_path = resolve_output_dir(spark, output_dir)
    scored_df = empty_table(spark, SCORED_ROWS_SCHEMA)
    history, new_observations = inputs.split_deliveries(spark, data_dir, cutoff)
    if build_baseline(history, load_table(spark, data_dir, "stations"), output_path):
        job = ObservationAlerts(
            output_path, load_table(spark, data_dir, "alert_states")
        )
        replay(new_observations, job)
        scored_df = job.ledger.read("scored_rows")
    result_cols = (
        "risk_score",
        LABEL_COL,
        "live_score",
        "probability",
        "status",
        "alert_sent",
    )
    return scored_df.select(
        "seq",
        STATION_COL,
        "obs_ts",
        "precip",
        "precip_sum_7",
        "wet_streak",
        *result_cols,
    )
