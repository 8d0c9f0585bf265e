"""Streaming alert jobs. Streaming and batch jobs that write to the same output directory share one alert store, so any
job can take over from another without sending duplicate alerts.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.ml.bundle import ModelBundle, load_bundle, require_training_artifact
from squallcast.operators.cleaning import clean, get_rejected_rows
from squallcast.operators.continuation import (
    compute_incremental_features,
    get_lookback_rows,
)
from squallcast.operators.features import row_features
from squallcast.operators.gate import (
    ARRIVAL_ORDER,
    get_first_red_alerts,
    detect_red_transitions,
    grade_on_time_arrivals,
    with_alert_sent,
)
from squallcast.operators.labels import with_labels
from squallcast.operators.situations import LIVE_READINGS, as_situations, with_status
from squallcast.operators.skew import skew_aware_join
from squallcast.plans import layout
from squallcast.plans.dispatch import send_first_reds
from squallcast.schema import LABEL_COL, STATION_COL, TABLE_SCHEMAS
from squallcast.sources.alert_store import AlertStore
from squallcast.sources.ledger import BatchId, TableSpec
from squallcast.sources.scratch import checkpoint_table, stage
from squallcast.sources.tables import empty_table
from squallcast.streaming.job import StreamJob

_DECISION_FIELDS = (
    "live_score int, probability double, status string, alert_sent boolean"
)
DECISIONS_SCHEMA = f"seq bigint, station_id bigint, obs_ts timestamp_ntz, precip double, is_extreme int, {_DECISION_FIELDS}"
SCORED_ROWS_SCHEMA = f"{TABLE_SCHEMAS['processed']}, {_DECISION_FIELDS}"


class _AlertJob(StreamJob):
    """Base alert job. Grades against a startup snapshot of ``profiles`` and seeds its state from ``alert_states``."""

    name: str

    def __init__(
        self,
        output_dir: str,
        profiles: DataFrame,
        alert_states: DataFrame,
        **extra_tables: TableSpec,
    ):
        self.store = AlertStore(
            f"{output_dir}/{layout.ALERTS}", alert_states, **extra_tables
        )
        self._profiles = stage(profiles)
        super().__init__(
            f"{output_dir}/{layout.STREAMS}/{self.name}", self.store.ledger
        )


class FirstRedAlerts(_AlertJob):
    """Send at most one alert per station, for its first red situation in arrival order."""

    name = "first-red"

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        send_first_reds(rows, self._profiles, self.store, ARRIVAL_ORDER, batch)


class RearmedAlerts(_AlertJob):
    """Send an alert each time a station transitions to red. Out-of-order situations are ignored."""

    name = "rearmed"

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        alerts_df, latest_df = detect_red_transitions(
            grade_on_time_arrivals(rows, self._profiles, self.store.memory())
        )
        self.store.send(alerts_df, remember=latest_df, batch=batch)


class ModelAlerts(_AlertJob):
    """Score a stream of processed rows, append the results to ``decisions``, and send each station's first red alert."""

    name = "model"

    def __init__(
        self,
        output_dir: str,
        profiles: DataFrame,
        alert_states: DataFrame,
        bundle: ModelBundle,
    ):
        decisions_spec = TableSpec(empty_table(profiles.sparkSession, DECISIONS_SCHEMA))
        super().__init__(output_dir, profiles, alert_states, decisions=decisions_spec)
        self._bundle = bundle

    def prepare(self, stream: DataFrame) -> DataFrame:
        output_cols = (
            "seq",
            STATION_COL,
            "obs_ts",
            *LIVE_READINGS,
            "wet_streak",
            LABEL_COL,
            "probability",
        )
        return self._bundle.score(stream).select(*output_cols)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        graded_df = with_status(
            skew_aware_join(as_situations(rows), self._profiles, [STATION_COL], "seq")
        )
        alerts_df = checkpoint_table(
            get_first_red_alerts(graded_df, self.store.memory())
        )
        self.store.send(
            alerts_df, batch=batch, decisions=with_alert_sent(graded_df, alerts_df)
        )


class ObservationAlerts(_AlertJob):
    """Run the end-to-end alert pipeline on raw observations, using the ``plans.baseline`` artifacts in ``output_dir``.

    Each observation is cleaned, added to its station's rolling windows, labelled with the baseline thresholds, scored,
    graded and appended to ``scored_rows``. Rows that cannot be scored go to ``set_aside`` with a rejection reason.
    """

    name = "live"

    def __init__(self, output_dir: str, alert_states: DataFrame):
        spark = alert_states.sparkSession
        self._bundle = load_bundle(spark, f"{output_dir}/{layout.MODEL}")
        self._thresholds, profiles, lookback_df = (
            spark.read.parquet(
                require_training_artifact(spark, f"{output_dir}/{artifact}", "baseline")
            )
            for artifact in (
                layout.LABEL_THRESHOLDS,
                layout.PROFILES,
                layout.RECENT_ROWS,
            )
        )
        table_specs = {
            "recent": TableSpec(lookback_df, [STATION_COL]),
            "scored_rows": TableSpec(empty_table(spark, SCORED_ROWS_SCHEMA)),
            "set_aside": TableSpec(
                empty_table(spark, f"{TABLE_SCHEMAS['observations']}, reason string")
            ),
        }
        super().__init__(output_dir, profiles, alert_states, **table_specs)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        accepted, late_df = compute_incremental_features(
            clean(rows), self.ledger.read("recent")
        )
        labelled = with_labels(
            accepted.with_columns(row_features()).join(self._thresholds)
        )
        enriched_df = stage(labelled.join(self._profiles).rows)
        reason = F.when(F.col("precip_limit").isNull(), "no_history").when(
            F.col("remark").isNull(), "missing_extra"
        )
        new_df = enriched_df.where("turn = 0").withColumn("reason", reason)
        graded_df = with_status(
            as_situations(self._bundle.score(new_df.where("reason IS NULL")))
        )
        alerts_df = checkpoint_table(
            get_first_red_alerts(graded_df, self.store.memory(), ARRIVAL_ORDER)
        )
        rejected_dfs = [
            get_rejected_rows(rows),
            late_df.withColumn("reason", F.lit("late")),
            new_df.where("reason IS NOT NULL"),
        ]
        reasons_df = reduce(
            DataFrame.union, [df.select("seq", "reason") for df in rejected_dfs]
        )
        self.store.send(
            alerts_df,
            batch=batch,
            recent=get_lookback_rows(enriched_df),
            scored_rows=with_alert_sent(graded_df, alerts_df),
            set_aside=rows.join(reasons_df, "seq"),
        )
