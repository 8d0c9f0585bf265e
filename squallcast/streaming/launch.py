"""Launch a streaming job by name on a landing directory, using the history and model saved by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from squallcast.ml.bundle import load_bundle
from squallcast.operators.cleaning import DEFAULT_RULES, CleaningRules
from squallcast.plans import layout
from squallcast.plans.monitor import load_station_profiles
from squallcast.schema import TABLE_SCHEMAS
from squallcast.sources.filesystem import require_paths
from squallcast.streaming.alerts import (
    FirstRedAlerts,
    ModelAlerts,
    ObservationAlerts,
    RearmedAlerts,
)
from squallcast.streaming.features import WindowFeatures
from squallcast.streaming.ingest import FolderIngest, UploadIngest
from squallcast.streaming.job import MAX_BATCH_BYTES, StreamJob, read_stream
from squallcast.streaming.totals import CurrentStatus, MonthlyRainfall

# Maps each job name to its source: raw uploaded files, or Parquet files of the named table.
STREAMS = {
    "ingest": "files",
    "features": "observations",
    "rainfall": "observations",
    "live": "observations",
    "status": "situations",
    "first-red": "situations",
    "rearmed": "situations",
    "model": "processed",
}


def start_stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    output_dir: str,
    stations: DataFrame,
    alert_states: DataFrame,
    trigger_interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Start or resume a job from ``STREAMS``. ``rules`` apply only to file ingestion."""
    (landing_dir,), source = require_paths(spark, landing_dir), STREAMS[name]
    job = create_stream_job(spark, name, output_dir, stations, alert_states)
    if source == "files":
        return FolderIngest(spark, job.folder, landing_dir, rules, batch_bytes).watch(
            trigger_interval
        )
    return job.start(
        read_stream(spark, landing_dir, TABLE_SCHEMAS[source], batch_bytes),
        trigger_interval,
    )


def create_stream_job(
    spark: SparkSession,
    name: str,
    output_dir: str,
    stations: DataFrame,
    alert_states: DataFrame,
) -> StreamJob:
    """Create the named job for ``output_dir``. Its ``ledger`` can read the tables the job has written so far."""
    job_dir = f"{output_dir}/{layout.STREAMS}/{name}"
    model_dir = f"{output_dir}/{layout.MODEL}"

    def load_profiles() -> DataFrame:
        return load_station_profiles(spark, output_dir, stations)

    builders = {
        "ingest": lambda: UploadIngest(spark, job_dir),
        "features": lambda: WindowFeatures(spark, job_dir),
        "rainfall": lambda: MonthlyRainfall(spark, job_dir),
        "live": lambda: ObservationAlerts(output_dir, alert_states),
        "status": lambda: CurrentStatus(job_dir, load_profiles()),
        "first-red": lambda: FirstRedAlerts(output_dir, load_profiles(), alert_states),
        "rearmed": lambda: RearmedAlerts(output_dir, load_profiles(), alert_states),
        "model": lambda: ModelAlerts(
            output_dir, load_profiles(), alert_states, load_bundle(spark, model_dir)
        ),
    }
    return builders[name]()
