"""Grade situations: current conditions from the live feed, or processed rows treated as current conditions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import finite_or_null, in_range_or_null
from squallcast.functions.status import colour, live_score, status
from squallcast.operators.picking import last_per_key
from squallcast.operators.series import Series
from squallcast.operators.settings import (
    DEFAULT_PROB_LIMIT,
    LIMITS,
    LIVE_QUANTILES,
    report_rows,
)
from squallcast.operators.skew import MAX_BROADCAST_ROWS, skew_aware_join
from squallcast.schema import OBSERVATION_ORDER, STATION_COL
from squallcast.sources.scratch import stage

LIVE_READINGS = ("temp_min", "temp_max", "wind_max", "precip")


def nullify_invalid_values(situations: DataFrame) -> DataFrame:
    """Replace non-finite readings and probabilities outside [0, 1] with null. Values are never clipped."""
    readings = {name: finite_or_null(F.col(name)) for name in LIVE_READINGS}
    return situations.withColumns(
        {**readings, "probability": in_range_or_null(F.col("probability"), 0, 1)}
    )


def deduplicate_situations(feed: DataFrame) -> DataFrame:
    """Drop redelivered situations from the feed and replace invalid values with null.

    Duplicates always share a station. Including it in the deduplication key lets a downstream station filter be
    pushed down to the scan.
    """
    return nullify_invalid_values(feed.dropDuplicates([STATION_COL, "situation_id"]))


def as_situations(processed: DataFrame) -> DataFrame:
    """Add the situation columns to processed rows. Rows read from files have no ``seq``, so their ID is null."""
    situation_id = (
        F.col("seq") if "seq" in processed.columns else F.lit(None).cast("long")
    )
    observed_at = F.col("obs_ts")
    received_at = F.col(
        "received_at" if "received_at" in processed.columns else "obs_ts"
    )
    return processed.withColumns(
        {
            "situation_id": situation_id,
            "observed_at": observed_at,
            "received_at": received_at,
            "wet_days": F.col("wet_streak"),
        }
    )


def get_current_situations(rows: Series) -> DataFrame:
    """Return each station's latest row as a situation."""
    return as_situations(last_per_key(rows.rows, rows.keys, rows.order))


def get_latest_report_rows(
    processed: DataFrame, stations: DataFrame, order: Sequence[str] = OBSERVATION_ORDER
) -> Series:
    """Return each station's latest row from the ``report_rows`` of a persisted processed table.

    Profiles and latest rows are computed from the readings alone. The other columns are fetched only for those rows.
    """
    row_key = F.struct(STATION_COL, *order).alias("_row")
    report_series = report_rows(
        Series.of(processed.select(STATION_COL, *order, *LIVE_READINGS), order=order),
        stations,
    )
    profiles_df = stage(
        last_per_key(report_series.rows, [STATION_COL], order).select(
            row_key, *LIVE_QUANTILES, *LIMITS
        )
    )
    latest_keys_df = profiles_df.select("_row")
    latest_keys_df = (
        F.broadcast(latest_keys_df)
        if latest_keys_df.count() <= MAX_BROADCAST_ROWS
        else latest_keys_df
    )
    latest_df = processed.select("*", row_key).join(latest_keys_df, "_row", "left_semi")
    return Series(
        latest_df.join(profiles_df, "_row").drop("_row"), (STATION_COL,), tuple(order)
    )


def with_status(situations: DataFrame) -> DataFrame:
    """Add ``live_score``, ``status`` and ``colour`` to situations already joined with their station's profile.

    A station without a profile has no score and is graded on probability alone, using the default limit.
    """
    prob_limit = F.coalesce("prob_limit", F.lit(DEFAULT_PROB_LIMIT))
    scored_df = situations.withColumns(
        {"prob_limit": prob_limit, "live_score": live_score()}
    )
    return scored_df.withColumn("status", status()).withColumn("colour", colour())


def grade_feed(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate the live feed and grade each situation against its station's profile."""
    return with_status(
        skew_aware_join(
            deduplicate_situations(feed),
            profiles,
            [STATION_COL],
            "situation_id",
            sized_by=feed,
        )
    )


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecast probabilities in [0, 1], deduplicated by ``seq``."""
    return (
        forecasts.where(F.col("probability").between(0.0, 1.0))
        .dropDuplicates(["seq"])
        .select("seq", "probability")
    )


def with_forecasts(processed: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add each row's forecast ``probability``, or null if it has none in [0, 1]."""
    return processed.join(filter_valid_forecasts(forecasts), "seq", "left")
