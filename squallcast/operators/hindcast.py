"""Backtest the alert rule on historical data to measure what it would have detected and to tune its limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import step_reached
from squallcast.functions.status import (
    RED,
    STATUS_COLOURS,
    reaches,
    red_alert_conditions,
)
from squallcast.operators.series import Series
from squallcast.operators.settings import LIMIT_RANGES
from squallcast.schema import LABEL_COL, STATION_COL


def summarize_status_history(graded_df: DataFrame) -> DataFrame:
    """Count rows by status, red alert triggers and missed extreme events per station and year."""
    triggers = red_alert_conditions()
    only_probability = (
        triggers["by_probability"] & ~triggers["by_precip"] & ~triggers["by_score"]
    )
    return graded_df.groupBy(STATION_COL, "year").agg(
        *[
            F.count_if(F.col("status") == status).alias(f"{status.lower()}_rows")
            for status in STATUS_COLOURS
        ],
        *[F.count_if(trigger).alias(name) for name, trigger in triggers.items()],
        F.count_if(only_probability).alias("by_probability_only"),
        F.count_if((F.col(LABEL_COL) == 1) & (F.col("status") != RED)).alias(
            "missed_extremes"
        ),
    )


def compute_warning_lead_times(graded: Series) -> DataFrame:
    """Return, for each run of extreme rows, the start of the earliest overlapping red run and its lead time.

    A red run starts at a red row whose previous row is not red. A running maximum forward-fills the latest start to
    every red row, which avoids a range join between red runs and episodes.
    """
    is_red = F.col("is_red")
    sort_key = F.struct(*graded.order)
    flagged = (
        graded.with_columns({"is_red": F.col("status") == RED})
        .select("is_red", LABEL_COL)
        .settled()
    )
    red_run_start = F.when(is_red & ~F.col("was_red").eqNullSafe(True), sort_key)
    episodes_df = (
        flagged.with_lags({"was_red": ("is_red", 1)})
        .with_previous_max("red_since", red_run_start)
        .with_running_sums({"episode": 1 - F.col(LABEL_COL)})
        .where(F.col(LABEL_COL) == 1)
        .aggregate(
            {
                "start": F.min(sort_key),
                "row_count": F.count("*"),
                "red_rows": F.count_if(is_red),
                "warning": F.min(
                    F.when(is_red, F.coalesce(red_run_start, "red_since"))
                ),
            },
            by=["episode"],
        )
    )
    start, warning = F.col("start"), F.col("warning")
    timing = (
        F.when(warning < start, "ahead")
        .when(warning == start, "at_start")
        .when(warning > start, "late")
    )
    return episodes_df.select(
        start["seq"].alias("first_seq"),
        STATION_COL,
        start["obs_ts"].alias("start_ts"),
        "row_count",
        "red_rows",
        warning["seq"].alias("warning_seq"),
        warning["obs_ts"].alias("warning_ts"),
        (start["obs_ts"] - warning["obs_ts"]).cast("long").alias("lead_seconds"),
        timing.otherwise("missed").alias("timing"),
    )


def sweep_alert_limits(graded_df: DataFrame, steps: int = 20) -> DataFrame:
    """Count detected events, false alarms and misses over a grid of probability limits and score limits.

    History is pre-aggregated to the few hundred combinations the limits can distinguish before being expanded over
    the grid. A zero-count placeholder row keeps every grid point in the result when the input is empty.
    """
    counts_df = graded_df.groupBy(
        LABEL_COL,
        "live_score",
        reaches("precip", "precip_limit").alias("by_precip"),
        step_reached(F.col("probability"), steps).alias("step_reached"),
    ).count()
    placeholder_df = graded_df.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("count")
    )
    grid_df = (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("prob_step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn(
            "score_limit",
            F.explode(F.sequence(*map(F.lit, LIMIT_RANGES["score_limit"]))),
        )
    )
    is_red = (
        F.col("by_precip")
        | reaches("step_reached", "prob_step")
        | reaches("live_score", "score_limit")
    )
    is_extreme = F.col(LABEL_COL) == 1
    outcomes = {
        "caught_extremes": is_red & is_extreme,
        "false_alarms": is_red & ~is_extreme,
        "missed_extremes": ~is_red & is_extreme,
    }
    return grid_df.groupBy(
        "prob_step", "score_limit", (F.col("prob_step") / steps).alias("prob_limit")
    ).agg(
        *[
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ]
    )
