"""Incremental feature computation for new observations, using only each station's most recent rows as state.

The state rows are prepended to the incoming batch, which then goes through the same window operators as stored data.
A station that dominates a skewed batch is therefore spread across many tasks.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squallcast.operators.features import with_wet_streak, with_window_features
from squallcast.operators.series import Series
from squallcast.schema import STATION_COL, WARM_UP_ROWS

# State rows have a negative ``turn``, so they sort in their original order ahead of new rows, whose ``turn`` is 0.
_PROCESSING_ORDER = ("turn", "received_at", "seq")
_STATE_COLUMNS = ("turn", "obs_ts", "temp_mean", "wind_max", "precip", "known_streak")
RECENT_SCHEMA = (
    "station_id bigint, rows array<struct<turn: int, obs_ts: timestamp_ntz, temp_mean: double, wind_max: double, "
    "precip: double, known_streak: int>>"
)


def compute_incremental_features(
    batch_df: DataFrame, state_df: DataFrame, cache_stack: ExitStack | None = None
) -> tuple[Series, DataFrame]:
    """Compute window features and wet streaks over the on-time rows of a cleaned batch and their stations' state rows.

    Also returns the late rows: those observed before a row that arrived earlier. If ``cache_stack`` is given, the
    sorted readings stay cached until it closes, so all uses of both results share one shuffle and sort.
    """
    active_state_df = state_df.join(
        batch_df.select(STATION_COL).distinct(), STATION_COL, "left_semi"
    )
    lookback_df = active_state_df.select(STATION_COL, F.inline("rows"))
    combined_df = batch_df.withColumn("turn", F.lit(0)).unionByName(
        lookback_df, allowMissingColumns=True
    )
    series = Series.of(
        combined_df, order=_PROCESSING_ORDER, sized_by=batch_df
    ).with_previous_max("newest", F.col("obs_ts"))
    if cache_stack is not None:
        series = cache_stack.enter_context(series.cached())
        # Materialize the cache so that Spark knows its ordering and plans the windows without another sort.
        series.rows.count()
    is_late = F.coalesce(F.col("obs_ts") < F.col("newest"), F.lit(False))
    return with_wet_streak(
        with_window_features(series.where(~is_late)), F.col("known_streak")
    ), series.rows.where(is_late)


def get_lookback_rows(features_df: DataFrame) -> DataFrame:
    """Collect each station's latest rows by ``row_pos``, as many as later windows need for lookback."""
    recency_rank = F.row_number().over(
        Window.partitionBy(STATION_COL).orderBy(F.desc("row_pos"))
    )
    return (
        features_df.withColumn("age", recency_rank)
        .where(F.col("age") <= WARM_UP_ROWS)
        .withColumns({"turn": -F.col("age"), "known_streak": F.col("wet_streak")})
        .groupBy(STATION_COL)
        .agg(F.collect_list(F.struct(*_STATE_COLUMNS)).alias("rows"))
    )
