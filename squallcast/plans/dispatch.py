"""Send red alerts for a batch of situations. Each job is idempotent: rerunning it on the same feed adds nothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.ml.bundle import load_bundle
from squallcast.operators.gate import (
    EVENT_ORDER,
    get_first_red_alerts,
    grade_in_event_order,
    detect_red_transitions,
    with_alert_sent,
)
from squallcast.operators.scenarios import OVERRIDES_COL, with_scenario_overrides
from squallcast.operators.settings import LIMITS, LIVE_QUANTILES
from squallcast.operators.situations import (
    LIVE_READINGS,
    get_current_situations,
    deduplicate_situations,
    grade_feed,
    get_latest_report_rows,
    with_status,
)
from squallcast.operators.skew import skew_aware_join
from squallcast.plans import layout
from squallcast.plans.monitor import load_processed, infer_series_order
from squallcast.schema import STATION_COL
from squallcast.sources.alert_store import AlertStore
from squallcast.sources.ledger import BatchId
from squallcast.sources.scratch import checkpoint_table, stage
from squallcast.sources.tables import write_table


def send_first_reds(
    feed: DataFrame,
    profiles: DataFrame,
    store: AlertStore,
    order: Sequence[str] = EVENT_ORDER,
    batch: BatchId | None = None,
) -> None:
    """Send an alert for each station's first red situation and set its state to red, unless it is already red."""
    store.send(
        checkpoint_table(
            get_first_red_alerts(grade_feed(feed, profiles), store.memory(), order)
        ),
        batch=batch,
    )


def send_red_turns(
    feed: DataFrame, profiles: DataFrame, store: AlertStore
) -> DataFrame:
    """Return every transition to red in the feed, and send alerts for those not already in the outbox.

    A station's stored status is updated only if the feed has a newer situation than the one that set it.
    """
    alerts_df, latest_df = detect_red_transitions(
        grade_in_event_order(feed, stage(profiles), store.memory())
    )
    is_newer = F.struct(*EVENT_ORDER) > F.struct(
        "last_seen.observed_at", "last_seen.situation_id"
    )
    store.send(
        alerts_df.join(store.outbox(), [STATION_COL, *EVENT_ORDER], "left_anti"),
        remember=latest_df.where(is_newer),
    )
    return alerts_df


def dispatch_model_alerts(
    feed: DataFrame, output_dir: str, stations: DataFrame, alert_states: DataFrame
) -> DataFrame:
    """Score live readings using the model and processed table in ``output_dir``, and send first red alerts.

    As in a scenario, a situation's finite readings override those of its station's current row. Returns the graded
    situations with ``base_probability`` and ``alert_sent``. Situations whose station has no current row are
    quarantined.
    """
    bundle = load_bundle(feed.sparkSession, f"{output_dir}/{layout.MODEL}")
    processed = load_processed(feed.sparkSession, output_dir)
    order = infer_series_order(processed)
    scored_df = bundle.score(
        get_current_situations(get_latest_report_rows(processed, stations, order))
    )
    required_cols = dict.fromkeys(
        [
            STATION_COL,
            *order,
            *bundle.features,
            *LIVE_READINGS,
            "wet_days",
            *LIMITS,
            *LIVE_QUANTILES,
        ]
    )
    current_df = stage(
        scored_df.select(*required_cols, F.col("probability").alias("base_probability"))
    )

    id_cols = ("situation_id", STATION_COL, "observed_at", "received_at")
    readings_df = deduplicate_situations(feed).select(
        *id_cols, F.struct(*LIVE_READINGS).alias(OVERRIDES_COL)
    )
    joined_df = skew_aware_join(
        readings_df, current_df, [STATION_COL], "situation_id", sized_by=feed
    )
    unmatched_df = joined_df.where("obs_ts IS NULL").select(
        *id_cols, f"{OVERRIDES_COL}.*"
    )
    write_table(
        unmatched_df.withColumn("notice", F.lit("no_current_row")),
        f"{output_dir}/{layout.UNMATCHED_SITUATIONS}",
    )
    graded_df = with_status(
        bundle.score(with_scenario_overrides(joined_df.where("obs_ts IS NOT NULL")))
    )
    result_cols = (
        "temp_range",
        "wet_days",
        "live_score",
        "base_probability",
        "probability",
        "status",
    )
    graded_df = stage(
        graded_df.select(*id_cols, *order[1:], *LIVE_READINGS, *result_cols)
    )

    store = AlertStore(f"{output_dir}/{layout.ALERTS}", alert_states)
    alerts_df = checkpoint_table(get_first_red_alerts(graded_df, store.memory()))
    store.send(alerts_df)
    return with_alert_sent(graded_df, alerts_df)
