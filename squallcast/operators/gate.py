"""Alert gating: decide which red situations trigger an alert.

``state_df`` is the gate's persisted state. Per station, it holds the ``previous_status``, the ``last_seen``
situation and the ``first_status`` that applied before any situation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import indicator
from squallcast.functions.status import RED
from squallcast.operators.picking import first_per_key
from squallcast.operators.series import Series
from squallcast.operators.situations import deduplicate_situations, with_status
from squallcast.schema import STATION_COL
from squallcast.sources.scratch import checkpoint_table

EVENT_ORDER = ("observed_at", "situation_id")
ARRIVAL_ORDER = ("received_at", "situation_id")

_STATE_COLUMNS = ("situation_id", "observed_at", "received_at", "status")
_ALERT_COLUMNS = (
    *_STATE_COLUMNS,
    "live_score",
    "probability",
    "precip",
    "temp_max",
    "wind_max",
    "wet_days",
)


def is_red_transition() -> Column:
    """Return whether ``status`` is red and ``previous_status`` is any other value, including null."""
    return (F.col("status") == RED) & ~F.col("previous_status").eqNullSafe(RED)


def get_first_red_alerts(
    graded_df: DataFrame, state_df: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return each station's first red situation, unless its stored status is already red. This gate never re-arms."""
    red_df = graded_df.where(F.col("status") == RED).select(
        STATION_COL, *_ALERT_COLUMNS
    )
    return (
        first_per_key(red_df, [STATION_COL], order)
        .join(state_df, STATION_COL, "left")
        .where(is_red_transition())
    )


def with_alert_sent(graded_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Add ``alert_sent``, which is true for situations that appear in ``alerts_df``."""
    sent_df = alerts_df.select("situation_id", F.lit(True).alias("alert_sent"))
    return graded_df.join(sent_df, "situation_id", "left").fillna(False, ["alert_sent"])


def grade_in_event_order(
    feed_df: DataFrame, profiles_df: DataFrame, state_df: DataFrame
) -> Series:
    """Grade all situations in event-time order and add each one's ``previous_status``.

    The last situation stored in the state is merged into that order, so the feed may contain replayed situations,
    late arrivals, or only new ones.
    """
    current_event = F.struct(*EVENT_ORDER, "status")
    stored_event = F.struct(
        "last_seen.observed_at",
        "last_seen.situation_id",
        F.col("previous_status").alias("status"),
    )
    is_after_stored = F.col("last_seen").isNotNull() & (
        current_event.dropFields("status") > stored_event.dropFields("status")
    )
    previous_status = F.coalesce(
        F.greatest("_previous", F.when(is_after_stored, stored_event))["status"],
        "first_status",
    )
    with_previous = _build_graded_series(
        feed_df, profiles_df, state_df, EVENT_ORDER
    ).with_previous_max("_previous", current_event)
    return with_previous.with_columns({"previous_status": previous_status})


def grade_on_time_arrivals(
    feed_df: DataFrame, profiles_df: DataFrame, state_df: DataFrame
) -> Series:
    """Grade like ``grade_in_event_order``, but in arrival order, dropping situations that arrive out of event order."""
    event_key = F.struct("observed_at", *ARRIVAL_ORDER)
    graded = _build_graded_series(
        feed_df, profiles_df, state_df, ARRIVAL_ORDER
    ).with_previous_max("_newest", event_key)
    watermark = F.greatest("_newest", "last_seen")
    on_time = graded.where(watermark.isNull() | (event_key > watermark)).drop("_newest")
    with_previous = on_time.with_previous_max(
        "_previous", F.struct(*ARRIVAL_ORDER, "status")
    )
    return with_previous.with_columns(
        {"previous_status": F.coalesce("_previous.status", "previous_status")}
    )


def detect_red_transitions(graded: Series) -> tuple[DataFrame, DataFrame]:
    """Return an alert for every transition to red, and each station's latest situation. This gate re-arms.

    Each alert includes its ``previous_status``, its per-station sequence number ``alert_no``, and ``red_run``, the
    length of the run of consecutive red situations it starts.
    """
    sort_key = F.struct(*graded.order)
    segments_df = graded.with_running_sums(
        {"alert_no": indicator(is_red_transition())}
    ).aggregate(
        {
            "first": F.min_by(F.struct(*_ALERT_COLUMNS, "previous_status"), sort_key),
            "last": F.max_by(
                F.struct(*_STATE_COLUMNS, "first_status", "last_seen"), sort_key
            ),
            "red_run": F.count_if(F.col("status") == RED),
        },
        by=["alert_no"],
    )
    segments_df = checkpoint_table(segments_df)
    alerts_df = segments_df.where(F.col("alert_no") > 0).select(
        STATION_COL, "first.*", "alert_no", "red_run"
    )
    latest_df = (
        segments_df.groupBy(STATION_COL)
        .agg(F.max_by("last", "alert_no").alias("last"))
        .select(STATION_COL, "last.*")
    )
    return alerts_df, latest_df


def _build_graded_series(
    feed_df: DataFrame,
    profiles_df: DataFrame,
    state_df: DataFrame,
    order: Sequence[str],
) -> Series:
    situations = Series.of(
        deduplicate_situations(feed_df), [STATION_COL], order, sized_by=feed_df
    )
    return situations.join(profiles_df).join(state_df).transform(with_status)
