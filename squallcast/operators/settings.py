"""Per-station grading settings: live thresholds computed from history, alert limits and the report period."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import in_range_or_null
from squallcast.operators.labels import round_thresholds
from squallcast.operators.quantiles import (
    ROW_COUNT_COL,
    QuantileSpecs,
    build_quantile_table,
    with_quantiles,
)
from squallcast.operators.series import Series
from squallcast.schema import STATION_COL

# Quantiles over the processed rows of all dates. Unlike the label thresholds, they exclude the dropped rows.
LIVE_QUANTILES: QuantileSpecs = {
    "precip_q90": ("precip", 0.90),
    "wind_max_q90": ("wind_max", 0.90),
    "temp_max_q95": ("temp_max", 0.95),
    "temp_min_q05": ("temp_min", 0.05),
}

# Valid range (inclusive) for each limit that a station can configure.
LIMIT_RANGES = {"precip_limit": (0, 200), "prob_limit": (0, 1), "score_limit": (0, 10)}
LIMITS = tuple(LIMIT_RANGES)
DEFAULT_PROB_LIMIT = 0.80
DEFAULT_SCORE_LIMIT = 2

_PERIOD_COLUMNS = ("period_start", "period_end")


@dataclass(frozen=True)
class RunSettings:
    """Run-level limits and report period. Any value that is set overrides the per-station value for all stations."""

    precip_limit: float | None = None
    prob_limit: float | None = None
    score_limit: int | None = None
    period: tuple[date, date] | None = None

    def __post_init__(self):
        for limit, (min_value, max_value) in LIMIT_RANGES.items():
            if (
                value := getattr(self, limit)
            ) is not None and not min_value <= value <= max_value:
                raise ValueError(
                    f"{limit} must lie between {min_value} and {max_value}, not {value}"
                )


DEFAULT_RUN_SETTINGS = RunSettings()


def build_live_threshold_table(processed: Series) -> DataFrame:
    """Return one row per station with its processed row count and live thresholds."""
    quantiles_df = build_quantile_table(processed, LIVE_QUANTILES).withColumnRenamed(
        ROW_COUNT_COL, "processed_rows"
    )
    return quantiles_df.withColumns(round_thresholds(LIVE_QUANTILES))


def build_station_profiles(processed: Series, stations: DataFrame) -> DataFrame:
    """Return one row per station with history, containing the live thresholds and limits used for grading."""
    limits_df = stations.select(STATION_COL, *LIMITS)
    return (
        build_live_threshold_table(processed)
        .drop("processed_rows")
        .join(limits_df, STATION_COL, "left")
        .withColumns(_resolve_limits())
    )


def with_profile(
    processed: Series,
    stations: DataFrame,
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> Series:
    """Add the ``build_station_profiles`` columns to every processed row without reshuffling the rows."""
    enriched = with_quantiles(processed, LIVE_QUANTILES).with_columns(
        round_thresholds(LIVE_QUANTILES)
    )
    return enriched.join(stations.select(STATION_COL, *LIMITS)).with_columns(
        _resolve_limits(run_settings)
    )


def period_bounds() -> dict[str, Column]:
    """Return ``period_from`` and ``period_to`` as midnight timestamps, or null (unbounded) unless both dates are set."""
    has_period = F.col("period_start").isNotNull() & F.col("period_end").isNotNull()
    return {
        "period_from": F.when(has_period, F.col("period_start").cast("timestamp_ntz")),
        "period_to": F.when(has_period, F.col("period_end").cast("timestamp_ntz")),
    }


def is_in_period(timestamp: Column) -> Column:
    """Check whether ``timestamp`` is in the report period.

    Both bounds are inclusive and fall at midnight, so noon on the end date is outside the period.
    """
    return F.col("period_from").isNull() | timestamp.between(
        F.col("period_from"), F.col("period_to")
    )


def filter_to_period(
    processed: Series,
    stations: DataFrame,
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
    keep_unmonitored: bool = False,
) -> Series:
    """Filter rows to their station's report period. Apply this after any step that needs the full history.

    With ``keep_unmonitored``, add each station's ``period_rows`` count and keep all of its rows if the count is 0.
    """
    series = _with_period(processed, stations, run_settings)
    condition = is_in_period(F.col("obs_ts"))
    if keep_unmonitored:
        series = series.with_aggregates({"period_rows": F.count_if(condition)})
        condition |= F.col("period_rows") == 0
    return series.where(condition).drop("period_from", "period_to")


def report_rows(
    processed: Series,
    stations: DataFrame,
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
    keep_unmonitored: bool = False,
) -> Series:
    """Return the report input: rows in the report period, with profiles computed from the full history."""
    return filter_to_period(
        with_profile(processed, stations, run_settings),
        stations,
        run_settings,
        keep_unmonitored,
    )


def build_settings_table(processed: Series, stations: DataFrame) -> DataFrame:
    """Return the effective limits and period, date range and in-period row count of each station with history."""
    first_ts = F.min("obs_ts")
    last_ts = F.max("obs_ts")
    return _with_period(with_profile(processed, stations), stations).aggregate(
        {
            **{limit: F.first(limit) for limit in LIMITS},
            "first_ts": first_ts,
            "last_ts": last_ts,
            "period_from": F.coalesce(F.first("period_from"), first_ts),
            "period_to": F.coalesce(F.first("period_to"), last_ts),
            "period_rows": F.count_if(is_in_period(F.col("obs_ts"))),
        }
    )


def find_unmonitored_stations(
    processed: Series,
    stations: DataFrame,
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
    intake: DataFrame | None = None,
) -> DataFrame:
    """Return each known station with no processed rows in its period, with a ``reason`` and its available date range.

    ``intake`` provides per-station ``raw_rows`` and ``clean_rows`` counts, used to explain why no rows were processed.
    """
    stats_df = _with_period(processed, stations, run_settings).aggregate(
        {
            "processed_rows": F.count("*"),
            "first_ts": F.min("obs_ts"),
            "last_ts": F.max("obs_ts"),
            "period_rows": F.count_if(is_in_period(F.col("obs_ts"))),
        }
    )
    zero_count_reasons = {"processed_rows": "no_processed_rows"}
    if intake is not None:
        stats_df = intake.join(stats_df, STATION_COL, "left")
        zero_count_reasons = {
            "raw_rows": "no_observations",
            "clean_rows": "no_clean_rows",
            **zero_count_reasons,
        }
    all_stations_df = stats_df.join(
        stations.select(STATION_COL, *_PERIOD_COLUMNS), STATION_COL, "full"
    ).withColumns(_resolve_period(run_settings))
    reason = F.coalesce(
        *[
            F.when(F.col(count_col) == 0, reason_code)
            for count_col, reason_code in zero_count_reasons.items()
        ],
        F.when(
            F.col("period_start") > F.col("period_end"), "reversed_period"
        ).otherwise("empty_period"),
    )
    unmonitored_df = all_stations_df.fillna(
        0, [*zero_count_reasons, "period_rows"]
    ).where("period_rows = 0")
    return unmonitored_df.select(
        STATION_COL,
        reason.alias("reason"),
        *zero_count_reasons,
        "first_ts",
        "last_ts",
        *_PERIOD_COLUMNS,
    )


def _with_period(
    processed: Series,
    stations: DataFrame,
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> Series:
    joined = processed.join(
        stations.select(STATION_COL, *_PERIOD_COLUMNS)
    ).with_columns(_resolve_period(run_settings))
    return joined.with_columns(period_bounds()).drop(*_PERIOD_COLUMNS)


def _resolve_period(run_settings: RunSettings) -> dict[str, Column]:
    return dict(
        zip(
            _PERIOD_COLUMNS,
            (
                map(F.lit, run_settings.period)
                if run_settings.period
                else map(F.col, _PERIOD_COLUMNS)
            ),
        )
    )


def _resolve_limits(
    run_settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> dict[str, Column]:
    """Resolve each limit in order of precedence: run override, station value if in range, then default."""
    defaults = (
        F.col("precip_q90"),
        F.lit(DEFAULT_PROB_LIMIT),
        F.lit(DEFAULT_SCORE_LIMIT),
    )
    return {
        limit: F.coalesce(
            F.lit(getattr(run_settings, limit)),
            in_range_or_null(F.col(limit), *valid_range),
            default,
        )
        for (limit, valid_range), default in zip(LIMIT_RANGES.items(), defaults)
    }
