"""Feature engineering for a cleaned series: calendar parts, lags, rolling statistics and wet streaks.

Windows are row-based, not time-based. They span date gaps, exclude the current row, and are null until full.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from squallcast.functions.calendar import calendar_parts
from squallcast.functions.numeric import MILLION, indicator, to_millionths
from squallcast.operators.series import Series
from squallcast.schema import PRECIP_LAGS, WIND_LAGS, WINDOW_SIZES

# Precipitation totals are compared with their own quantile, so equal totals must not differ by floating-point error.
_PRECIP_MILLIONTHS_COL = "_precip_millionths"
_ROLLING_COLUMNS = (_PRECIP_MILLIONTHS_COL, "temp_mean", "wind_max")


def temp_range() -> Column:
    """Return maximum minus minimum temperature, which is negative if the reported minimum exceeds the maximum."""
    return F.col("temp_max") - F.col("temp_min")


def row_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the current row."""
    return {**calendar_parts(F.col("obs_ts")), "temp_range": temp_range()}


def with_window_features(
    series: Series,
    precip_lags: Sequence[int] = PRECIP_LAGS,
    wind_lags: Sequence[int] = WIND_LAGS,
    sizes: Sequence[int] = WINDOW_SIZES,
) -> Series:
    """Add precipitation and wind lags, and the rolling statistics for each of the window ``sizes``.

    The statistics are computed arithmetically from lag columns. A sliding window frame would be re-aggregated for
    every row, outside whole-stage codegen, which is several times slower.
    """
    helper_lags = {
        _lag_column_name(name, lag): (name, lag)
        for name in _ROLLING_COLUMNS
        for lag in range(1, max(sizes, default=0) + 1)
    }
    lags = {f"precip_lag{lag}": ("precip", lag) for lag in precip_lags}
    lags |= {f"wind_lag{lag}": ("wind_max", lag) for lag in wind_lags} | helper_lags
    lagged = series.with_columns(
        {_PRECIP_MILLIONTHS_COL: to_millionths("precip")}
    ).with_lags(lags)
    statistics = {
        f"{name}_{size}": F.expr(sql)
        for size in sizes
        for name, sql in _rolling_statistics_sql(size).items()
    }
    return lagged.with_columns(statistics).drop(_PRECIP_MILLIONTHS_COL, *helper_lags)


def with_weekly_precip(series: Series) -> Series:
    """Add only ``precip_sum_7``, the one rolling statistic that labels depend on."""
    helper_lags = {
        _lag_column_name(_PRECIP_MILLIONTHS_COL, lag): (_PRECIP_MILLIONTHS_COL, lag)
        for lag in range(1, 8)
    }
    lagged = series.with_columns(
        {_PRECIP_MILLIONTHS_COL: to_millionths("precip")}
    ).with_lags(helper_lags)
    precip_sum = F.expr(_rolling_statistics_sql(7)["precip_sum"])
    return lagged.with_columns({"precip_sum_7": precip_sum}).drop(
        _PRECIP_MILLIONTHS_COL, *helper_lags
    )


def with_wet_streak(series: Series, known_streak: Column | None = None) -> Series:
    """Add ``row_pos``, ``wet_streak`` and ``rained_prev``.

    The streak is the number of consecutive wet rows immediately before the current row, derived from the position
    of the last dry row. When continuing an earlier series, pass ``known_streak`` for the carried-over rows.
    """
    position = F.col("row_pos")
    dry_position = F.when(F.col("precip") <= 0, position)
    if known_streak is not None:
        dry_position = dry_position.otherwise(position - 1 - known_streak)
    with_last_dry = series.with_position().with_previous_max("_last_dry", dry_position)
    streak = (position - 1 - F.coalesce("_last_dry", F.lit(0))).cast("int")
    return with_last_dry.with_columns(
        {"rained_prev": indicator(streak > 0), "wet_streak": streak}
    ).drop("_last_dry")


def with_features(series: Series) -> Series:
    """Add ``row_pos`` and every feature that does not depend on a threshold."""
    return with_wet_streak(with_window_features(series)).with_columns(row_features())


def _lag_column_name(name: str, lag: int) -> str:
    return f"_{name}_{lag}_back"


def _rolling_statistics_sql(size: int) -> dict[str, str]:
    """Return SQL expressions for statistics over the previous ``size`` rows. All are null if any row is missing."""

    def sum_sql(terms: list[str]) -> str:
        return f"({' + '.join(terms)})"

    precip_cols, temp_cols, wind_cols = (
        [_lag_column_name(name, lag) for lag in range(1, size + 1)]
        for name in _ROLLING_COLUMNS
    )
    # Shifting by a value from the window avoids catastrophic cancellation and gives exactly 0 for a constant window.
    offsets = [f"({column} - {temp_cols[0]})" for column in temp_cols]
    sum_sq_deviations = f"{sum_sql([f'{offset} * {offset}' for offset in offsets])} - pow({sum_sql(offsets)}, 2) / {size}"
    return {
        "precip_sum": f"{sum_sql(precip_cols)} / {MILLION}",
        "precip_avg": f"{sum_sql(precip_cols)} / {MILLION} / {size}",
        "temp_avg": f"{sum_sql(temp_cols)} / {size}",
        "temp_std": f"sqrt(try_divide(abs({sum_sq_deviations}), {size - 1}))",
        "wind_avg": f"{sum_sql(wind_cols)} / {size}",
    }
