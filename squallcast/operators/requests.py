"""Evaluate report requests in bulk, each for one station and period, without a range join between requests and rows.

Periods start and end at midnight, so rows can be pre-aggregated per *slot*: either midnight of a date or the rest of
that date. Request boundaries are then unioned and sorted with a station's slots, and take the running values at their
position. The cost scales with rows plus requests, regardless of how much the periods overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import from_millionths, indicator, to_millionths
from squallcast.operators.series import Series, alias_columns
from squallcast.operators.settings import is_in_period, period_bounds
from squallcast.schema import LABEL_COL, STATION_COL

STATE_COLUMNS = (
    "temp_min",
    "temp_max",
    "wind_max",
    "precip",
    "wet_streak",
    "risk_score",
)

_SLOT_UPPER_BOUND = 2**40
# Amounts at or above this value are scaled down by it so that their running totals do not overflow.
_MAX_SUMMABLE_PRECIP = 2.0**40


def get_latest_row_per_request(
    processed_df: DataFrame,
    requests_df: DataFrame,
    columns: Sequence[str] = STATE_COLUMNS,
) -> DataFrame:
    """Return the latest row in each request's period, or nulls if the period has no rows."""
    slots_df = processed_df.groupBy(
        STATION_COL, _slot(F.col("obs_ts")).alias("slot")
    ).agg(F.max(F.struct("obs_ts", "seq", *columns)).alias("row"))
    boundaries_df = requests_df.withColumns(period_bounds()).withColumn(
        "slot", _period_end_slot()
    )
    as_of_df = (
        _build_timeline(slots_df, boundaries_df)
        .with_previous_max("latest", F.col("row"))
        .rows.dropna(subset="request_id")
    )
    latest_df = as_of_df.withColumn(
        "latest", F.when(is_in_period(F.col("latest.obs_ts")), F.col("latest"))
    )
    return latest_df.select(
        "request_id",
        STATION_COL,
        *[f"latest.{name}" for name in ("seq", "obs_ts", *columns)],
    )


def compute_period_totals(processed_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute the row count, extreme events, rainfall and mean risk score for each request's period.

    Each total is the running total at the period's end minus the one before its start. Rainfall is summed as a
    decimal, so the subtraction is exact. Out-of-range amounts, such as a logger's fill value, are summed separately
    so that they affect only the periods containing them.
    """
    is_out_of_range = F.col("precip") >= _MAX_SUMMABLE_PRECIP
    totals = {
        "rows": F.count("*"),
        "extremes": F.sum(LABEL_COL),
        "points": F.sum("risk_score"),
        "rain": F.sum(
            F.when(is_out_of_range, 0).otherwise(to_millionths("precip"))
        ).cast("decimal(28,0)"),
        "absurd_rain": F.sum(
            F.when(is_out_of_range, F.col("precip") / _MAX_SUMMABLE_PRECIP).otherwise(0)
        ),
    }
    slots_df = processed_df.groupBy(
        STATION_COL, _slot(F.col("obs_ts")).alias("slot")
    ).agg(*alias_columns(totals))
    slot_before_start = F.least(
        F.coalesce(_slot(F.col("period_from")) - 1, F.lit(-_SLOT_UPPER_BOUND)),
        _period_end_slot(),
    )
    boundaries_df = requests_df.withColumns(period_bounds()).select(
        "request_id",
        STATION_COL,
        F.explode(
            F.create_map(F.lit(-1), slot_before_start, F.lit(1), _period_end_slot())
        ).alias("sign", "slot"),
    )
    running_totals = _build_timeline(slots_df, boundaries_df).with_running_sums(
        {f"{name}_so_far": F.zeroifnull(name) for name in totals}
    )
    period_totals_df = (
        running_totals.rows.dropna(subset="request_id")
        .groupBy("request_id", STATION_COL)
        .agg(
            *[
                F.sum(F.col("sign") * F.col(f"{name}_so_far")).alias(name)
                for name in totals
            ]
        )
    )
    return period_totals_df.select(
        "request_id",
        STATION_COL,
        F.col("rows").alias("row_count"),
        F.col("extremes").alias("extreme_events"),
        (
            from_millionths(F.col("rain").cast("double"))
            + F.col("absurd_rain") * _MAX_SUMMABLE_PRECIP
        ).alias("precip_total"),
        F.try_divide("points", "rows").alias("mean_risk_score"),
    )


def _slot(timestamp: Column) -> Column:
    date = timestamp.cast("date")
    return 2 * F.unix_date(date).cast("long") + indicator(
        timestamp > date.cast("timestamp_ntz")
    )


def _period_end_slot() -> Column:
    return F.coalesce(_slot(F.col("period_to")), F.lit(_SLOT_UPPER_BOUND))


def _build_timeline(slots_df: DataFrame, boundaries_df: DataFrame) -> Series:
    """Union slots and request boundaries into one series. A slot's null request id sorts it before its boundaries.

    A station has at most two slots per date, so only its requests can cause skew.
    """
    timeline_df = slots_df.unionByName(boundaries_df, allowMissingColumns=True)
    return Series.of(
        timeline_df, [STATION_COL], ["slot", "request_id"], sized_by=boundaries_df
    )
