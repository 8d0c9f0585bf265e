"""Column names and table schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

STATION_COL = "station_id"
LABEL_COL = "is_extreme"

TEMPERATURES = ("temp_min", "temp_mean", "temp_max")
READINGS = (*TEMPERATURES, "wind_max", "precip")

# Sort keys within a station: timestamp first, then source position as a tiebreaker.
OBSERVATION_ORDER = ("obs_ts", "seq")
FILE_ROW_ORDER = ("obs_ts", "file_id", "row_no")

# Required input file headers, mapped to their column names.
FILE_HEADER_ALIASES = {
    "data": "obs_ts",
    "temp_aer_min": "temp_min",
    "temp_aer_medie": "temp_mean",
    "temp_aer_max": "temp_max",
    "viteza_vant_max": "wind_max",
    "cant_precipitatii": "precip",
}

PRECIP_LAGS = (1, 2, 3, 7)
WIND_LAGS = (1, 2, 3)
WINDOW_SIZES = (3, 7, 14)
WARM_UP_ROWS = max(WINDOW_SIZES)

CALENDAR_FEATURES = ("year", "month", "day_of_year", "iso_week", "season", "temp_range")
PRECIP_LAG_FEATURES = tuple(f"precip_lag{lag}" for lag in PRECIP_LAGS)
WIND_LAG_FEATURES = tuple(f"wind_lag{lag}" for lag in WIND_LAGS)
ROLLING_FEATURES = tuple(
    f"{statistic}_{window_size}"
    for statistic in ("precip_sum", "precip_avg", "temp_avg", "temp_std", "wind_avg")
    for window_size in WINDOW_SIZES
)
STREAK_FEATURES = ("rained_prev", "wet_streak")
WINDOW_FEATURES = (
    *PRECIP_LAG_FEATURES,
    *ROLLING_FEATURES,
    *WIND_LAG_FEATURES,
    *STREAK_FEATURES,
)
FLAGS = (
    "is_hot",
    "is_very_hot",
    "is_cold",
    "is_windy",
    "is_heavy_rain",
    "is_persistent_rain",
)

# Model features, in order. The current row's precipitation is excluded.
FEATURES_WITHOUT_FLAGS = (
    *TEMPERATURES,
    "wind_max",
    *CALENDAR_FEATURES,
    *WINDOW_FEATURES,
)
FEATURES = (*FEATURES_WITHOUT_FLAGS, *FLAGS)

# Columns appended to the input during data preparation.
DERIVED_COLUMNS = (
    *CALENDAR_FEATURES,
    *WINDOW_FEATURES,
    *FLAGS,
    "risk_score",
    LABEL_COL,
)

_INTEGER_COLUMNS = {
    "year",
    "month",
    "day_of_year",
    "iso_week",
    "season",
    *STREAK_FEATURES,
    *FLAGS,
    "risk_score",
    LABEL_COL,
}


def _numeric_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {'int' if name in _INTEGER_COLUMNS else 'double'}" for name in columns
    )


TABLE_SCHEMAS = {
    "observations": (
        f"seq bigint, station_id bigint, obs_ts string, {_numeric_columns_ddl(READINGS)}, "
        "remark string, source_file string, received_at timestamp_ntz"
    ),
    "uploads": "file_id bigint, station_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary",
    "stations": (
        "station_id bigint, station_name string, district string, precip_limit double, prob_limit double, "
        "score_limit int, period_start date, period_end date"
    ),
    "forecasts": "seq bigint, probability double",
    "situations": (
        "situation_id bigint, station_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz, "
        "temp_min double, temp_max double, wind_max double, precip double, wet_days int, probability double"
    ),
    "alert_states": "station_id bigint, state_line string",
    "backtests": (
        "case_id bigint, station_id bigint, case_date date, split_name string, model_name string, "
        "outcome int, probability double"
    ),
    "report_requests": "request_id bigint, station_id bigint, period_start date, period_end date",
    "scenarios": (
        "scenario_id bigint, scenario_name string, temp_min double, temp_max double, wind_max double, precip double"
    ),
    "processed": (
        f"seq bigint, station_id bigint, obs_ts timestamp_ntz, {_numeric_columns_ddl(READINGS)}, "
        f"remark string, source_file string, {_numeric_columns_ddl(DERIVED_COLUMNS)}"
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a single ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name that comes from input data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
