"""Walk-forward backtest of next-day warnings: each year is scored by a logistic regression fitted on prior years."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import indicator
from squallcast.ml.examples import (
    MIN_STDDEV,
    TrainingSet,
    feature_array,
    feature_moments,
)
from squallcast.ml.linear import ProblemBuilder, fit_together
from squallcast.ml.per_station import score_with_regressions
from squallcast.operators.picking import last_per_key
from squallcast.operators.series import Series
from squallcast.schema import FEATURES, LABEL_COL, OBSERVATION_ORDER, STATION_COL
from squallcast.sources.scratch import stage

TARGET_YEAR = "target_year"

_CASE_KEYS = [STATION_COL, "target_date"]
_REGRESSIONS_SCHEMA = (
    f"{TARGET_YEAR} int, train_rows bigint, train_extremes bigint, means array<double>, deviations array<double>, "
    "coefficients array<double>, objective double"
)


def build_next_day_cases(processed: Series) -> DataFrame:
    """Build one case per station and ``target_date`` where both that date and the previous day have observations.

    Features come from the previous day's last row. The label is whether any row on the target date is extreme.
    """
    day = F.col("obs_ts").cast("date")
    dated_series = processed.with_columns(
        {"day": day, "target_date": F.date_add(day, 1)}
    )
    non_skewed_df = _build_cases_with_window(dated_series.whole)
    return (
        non_skewed_df
        if dated_series.cut is None
        else _build_cases_with_join(dated_series.cut).unionByName(non_skewed_df)
    )


def run_walk_forward(cases: DataFrame) -> DataFrame:
    """Add each case's ``probability`` and its model's ``train_rows``, skipping years whose training data lacks a class.

    All yearly models are fitted in shared passes over the data, so each case is stored once and read once per pass,
    regardless of how many models train on it.
    """
    cases = stage(cases.withColumn(TARGET_YEAR, F.year("target_date")))
    training_sets = dict(_iter_yearly_training_sets(cases))
    problems = {
        year: partial(_before, year, train_set.problem)
        for year, train_set in training_sets.items()
    }
    train_df = cases.where(F.col(TARGET_YEAR) < max(training_sets, default=0)).select(
        TARGET_YEAR, feature_array().alias("x"), LABEL_COL
    )
    fits = fit_together(train_df, problems, len(FEATURES), penalty=1.0)
    regressions = [
        (
            year,
            train_set.size,
            train_set.extremes,
            train_set.means,
            train_set.deviations,
            fit.coefficients.tolist(),
            fit.objective,
        )
        for (year, train_set), fit in zip(training_sets.items(), fits.values())
    ]
    regressions_df = stage(
        cases.sparkSession.createDataFrame(regressions, _REGRESSIONS_SCHEMA)
    )
    return score_with_regressions(cases, regressions_df, [TARGET_YEAR])


def _build_cases_with_window(df: DataFrame) -> DataFrame:
    """Build cases for non-skewed stations. Their wide rows are already partitioned and sorted, so need no shuffle."""
    window = (
        f"OVER (PARTITION BY {STATION_COL} ORDER BY {', '.join(OBSERVATION_ORDER)})"
    )
    lead_df = df.withColumns(
        {
            "next_day": F.expr(f"lead(day) {window}"),
            "next_extreme_day": F.expr(
                f"lead(if({LABEL_COL} = 1, day, NULL)) IGNORE NULLS {window}"
            ),
        }
    )
    label = indicator(F.col("next_extreme_day") == F.col("target_date"))
    return lead_df.where("next_day = target_date").select(
        *_CASE_KEYS, "seq", *FEATURES, label.alias(LABEL_COL)
    )


def _build_cases_with_join(df: DataFrame) -> DataFrame:
    """Build cases for skewed stations. A day may span many partitions, each reduced to one row before the shuffle."""
    labels_df = df.groupBy(STATION_COL, F.col("day").alias("target_date")).agg(
        F.max(LABEL_COL).alias(LABEL_COL)
    )
    return (
        last_per_key(df, _CASE_KEYS, OBSERVATION_ORDER)
        .select(*_CASE_KEYS, "seq", *FEATURES)
        .join(labels_df, _CASE_KEYS)
    )


def _iter_yearly_training_sets(cases: DataFrame) -> Iterator[tuple[int, TrainingSet]]:
    """Yield each year with a training set of all earlier cases, provided they contain both classes.

    Feature means and variances are merged incrementally, one year at a time.
    """
    num_rows = num_extremes = means = sum_sq_dev = 0
    for year, year_rows, year_extremes, year_means, year_variances in sorted(
        feature_moments(cases, [TARGET_YEAR]).collect()
    ):
        if 0 < num_extremes < num_rows:
            stddevs = np.sqrt(sum_sq_dev / num_rows)
            scaling = (
                means.tolist(),
                np.where(stddevs < MIN_STDDEV, 1.0, stddevs).tolist(),
            )
            yield year, TrainingSet(
                cases.where(F.col(TARGET_YEAR) < year),
                FEATURES,
                num_rows,
                num_extremes,
                *scaling,
            )
        mean_delta = np.array(year_means) - means
        year_weight = year_rows / (num_rows + year_rows)
        sum_sq_dev = (
            sum_sq_dev
            + year_rows * np.array(year_variances)
            + num_rows * year_weight * mean_delta**2
        )
        num_rows = num_rows + year_rows
        num_extremes = num_extremes + year_extremes
        means = means + year_weight * mean_delta


def _before(
    year: int, problem: ProblemBuilder, cases: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    is_earlier = np.asarray(cases[TARGET_YEAR]) < year
    return tuple(array[is_earlier] for array in problem(cases))
