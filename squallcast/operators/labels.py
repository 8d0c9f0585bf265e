"""Transform raw observations into processed rows with per-station thresholds, flags, risk score and label."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import round6
from squallcast.functions.risk import (
    EXTREME_SCORE_THRESHOLD,
    FLAG_POINTS,
    extreme_label,
    risk_score,
    threshold_flags,
)
from squallcast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_series,
    conform_schema,
)
from squallcast.operators.features import (
    row_features,
    with_features,
    with_weekly_precip,
    with_wet_streak,
)
from squallcast.operators.quantiles import (
    ROW_COUNT_COL,
    QuantileSpecs,
    build_quantile_table,
    with_quantiles,
)
from squallcast.operators.series import Series
from squallcast.operators.splits import is_in_first_fraction
from squallcast.schema import (
    DERIVED_COLUMNS,
    LABEL_COL,
    OBSERVATION_ORDER,
    READINGS,
    STATION_COL,
    WARM_UP_ROWS,
    quoted,
)

# Quantiles over a station's full cleaned series that define heavy rain, heat, cold, wind and persistent rain.
LABEL_QUANTILES: QuantileSpecs = {
    "precip_q90": ("precip", 0.90),
    "temp_max_q90": ("temp_max", 0.90),
    "temp_max_q95": ("temp_max", 0.95),
    "temp_min_q10": ("temp_min", 0.10),
    "wind_max_q90": ("wind_max", 0.90),
    "precip_sum_7_q90": ("precip_sum_7", 0.90),
}

IS_COMPLETE_COL = "_is_complete"


def round_thresholds(quantiles: QuantileSpecs) -> dict[str, Column]:
    """Round exact thresholds to six decimals so that floating-point error from interpolation cannot flip a comparison."""
    return {name: round6(name) for name in quantiles}


def prepare_observations(
    raw_df: DataFrame,
    keys: Sequence[str] = (STATION_COL,),
    order: Sequence[str] = OBSERVATION_ORDER,
    rules: CleaningRules = DEFAULT_RULES,
    keep_extras: bool = True,
) -> Series:
    """Validate and clean raw observations for ``build_features_and_labels``.

    Any column other than the keys, ordering columns and readings is an extra column. Their completeness is flagged
    up front, so with ``keep_extras=False`` their potentially long text values are never shuffled or staged.
    """
    raw_df = conform_schema(raw_df, [*keys, *order])
    extra_dtypes = {
        name: dtype
        for name, dtype in raw_df.dtypes
        if name not in {*keys, *order, *READINGS}
    }
    completeness_checks = [
        F.col(quoted(name)).isNotNull()
        & (~F.isnan(quoted(name)) if dtype in ("float", "double") else F.lit(True))
        for name, dtype in extra_dtypes.items()
    ]
    flagged_df = raw_df.withColumn(
        IS_COMPLETE_COL, reduce(and_, completeness_checks, F.lit(True))
    )
    return clean_series(
        flagged_df if keep_extras else flagged_df.drop(*extra_dtypes),
        keys,
        order,
        rules,
    )


def build_threshold_table(
    features: Series, quantiles: QuantileSpecs = LABEL_QUANTILES, exact: bool = True
) -> DataFrame:
    """Return one row per series with its row count and label thresholds. Dry and warm-up rows are included."""
    thresholds_df = build_quantile_table(
        features, quantiles, exact=exact
    ).withColumnRenamed(ROW_COUNT_COL, "clean_rows")
    return (
        thresholds_df.withColumns(round_thresholds(quantiles))
        if exact
        else thresholds_df
    )


def with_thresholds(
    features: Series, quantiles: QuantileSpecs = LABEL_QUANTILES, exact: bool = True
) -> Series:
    """Compute the label thresholds of each series and add them to its rows.

    To label with precomputed thresholds, use ``features.join(thresholds_df)`` instead.
    """
    enriched = with_quantiles(features, quantiles, exact=exact)
    return enriched.with_columns(round_thresholds(quantiles)) if exact else enriched


def with_labels(
    series: Series,
    points: Mapping[str, int] = FLAG_POINTS,
    min_score: int = EXTREME_SCORE_THRESHOLD,
) -> Series:
    """Replace the threshold columns with the six flags, ``risk_score`` and ``is_extreme``."""
    flagged = series.with_columns(threshold_flags()).drop(*LABEL_QUANTILES)
    return flagged.with_columns({"risk_score": risk_score(points)}).with_columns(
        {LABEL_COL: extreme_label(min_score)}
    )


def with_early_labels(features: Series, fraction: float = 0.8) -> Series:
    """Label every row with thresholds from the first ``fraction`` of its series, and flag that part as ``is_early``.

    Later rows do not affect any threshold, so they can serve as a test period without data leakage.
    """
    with_length = features.with_aggregates({"_length": F.count("*")})
    flagged = with_length.with_columns(
        {"is_early": is_in_first_fraction(F.col("row_pos"), F.col("_length"), fraction)}
    )
    early_values = {
        f"_early_{name}": F.when(F.col("is_early"), F.col(name))
        for name, _ in LABEL_QUANTILES.values()
    }
    quantiles = {
        name: (f"_early_{column}", level)
        for name, (column, level) in LABEL_QUANTILES.items()
    }
    return with_labels(
        with_thresholds(flagged.with_columns(early_values), quantiles).drop(
            "_length", *early_values
        )
    )


def is_complete_row(strict: bool = True) -> Column:
    """Return whether a row's windows are full and, if ``strict``, no extra column has a missing value."""
    is_warmed_up = F.col("row_pos") > WARM_UP_ROWS
    return is_warmed_up & F.col(IS_COMPLETE_COL) if strict else is_warmed_up


def drop_incomplete_rows(labelled: Series, strict: bool = True) -> Series:
    """Drop rows whose windows are not yet full and, if ``strict``, rows with a missing value in an extra column.

    Apply this last, so that the dropped rows still contribute to later rows' windows and to the thresholds.
    """
    return labelled.where(is_complete_row(strict)).drop(IS_COMPLETE_COL)


def build_features_and_labels(observations: Series, strict: bool = True) -> Series:
    """Add the 40 features and the labels, using full-series thresholds, to the output of ``prepare_observations``.

    The features are not materialized: the thresholds of a skewed series come from a pass over five of its columns.
    """
    return drop_incomplete_rows(
        with_labels(with_thresholds(with_features(observations))), strict
    )


def with_label_inputs(observations: Series) -> Series:
    """Add only the columns needed for labelling, keeping a skewed series narrow enough to materialize for later steps."""
    return with_wet_streak(with_weekly_precip(observations)).settled()


def label(observations: Series, strict: bool = True, exact: bool = True) -> Series:
    """Return the rows and labels of ``build_features_and_labels``, without the model-only lags and rolling statistics."""
    labelled = with_labels(
        with_thresholds(with_label_inputs(observations), exact=exact)
    )
    return drop_incomplete_rows(labelled, strict).with_columns(row_features())


def select_processed_columns(
    df: DataFrame,
    order: Sequence[str] = OBSERVATION_ORDER,
    trailing_cols: Sequence[str] = (),
) -> DataFrame:
    """Select columns in storage order: identifiers, timestamp, readings, extra columns, then derived columns."""
    leading_cols = [
        name
        for name in (*order[1:], STATION_COL, "obs_ts", *READINGS)
        if name in df.columns
    ]
    known_cols = {*leading_cols, *DERIVED_COLUMNS, "row_pos", "station_rows"}
    extra_cols = [quoted(name) for name in df.columns if name not in known_cols]
    return df.select(*leading_cols, *extra_cols, *DERIVED_COLUMNS, *trailing_cols)
