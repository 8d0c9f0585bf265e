"""What-if analysis: override a station's current readings and grade the result."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import finite_or_null
from squallcast.functions.risk import threshold_flags
from squallcast.functions.status import live_score, red_alert_conditions
from squallcast.operators.features import temp_range
from squallcast.operators.labels import LABEL_QUANTILES
from squallcast.operators.settings import LIVE_QUANTILES
from squallcast.operators.situations import LIVE_READINGS
from squallcast.schema import STATION_COL

OVERRIDES_COL = "_what_if"
MAX_BROADCAST_SCENARIOS = 100_000
_SCENARIOS_PER_BUCKET = 100


def apply_scenarios(current_df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return one row per station and scenario, with the scenario's finite values overriding the current readings.

    Only ``temp_range`` is recomputed; all other features stay as observed. If ``scenarios`` has a station column,
    each scenario applies only to that station.
    """
    overrides_df = scenarios.withColumn(OVERRIDES_COL, F.struct(*LIVE_READINGS))
    if STATION_COL in scenarios.columns:
        joined_df = current_df.join(
            overrides_df.select(STATION_COL, "scenario_id", OVERRIDES_COL), STATION_COL
        )
    else:
        joined_df = _cross_join_scenarios(
            current_df, overrides_df.select("scenario_id", OVERRIDES_COL)
        )
    return with_scenario_overrides(joined_df)


def with_scenario_overrides(df: DataFrame) -> DataFrame:
    """Override each row's readings with the finite values in the ``OVERRIDES_COL`` struct and recompute ``temp_range``."""
    readings = {
        name: F.coalesce(finite_or_null(F.col(OVERRIDES_COL)[name]), name)
        for name in LIVE_READINGS
    }
    return (
        df.withColumns(readings)
        .withColumn("temp_range", temp_range())
        .drop(OVERRIDES_COL)
    )


def with_recomputed_flags(df: DataFrame, label_thresholds_df: DataFrame) -> DataFrame:
    """Recompute the six flags from the overridden readings so that the model's flag inputs reflect the scenario."""
    # Temporarily nest the live thresholds in a struct to avoid column name collisions with the label thresholds.
    nested_df = df.withColumn("_live", F.struct(*LIVE_QUANTILES)).drop(*LIVE_QUANTILES)
    flagged_df = nested_df.join(
        label_thresholds_df.select(STATION_COL, *LABEL_QUANTILES), STATION_COL
    ).withColumns(threshold_flags())
    return flagged_df.drop(*LABEL_QUANTILES).select("*", "_live.*").drop("_live")


def with_rule_based_status(situations: DataFrame) -> DataFrame:
    """Add ``live_score`` and ``red_by_rules``, which is true if the station is red regardless of the model's prediction."""
    triggers = red_alert_conditions()
    scored_df = situations.withColumn("live_score", live_score())
    return scored_df.withColumn(
        "red_by_rules", triggers["by_precip"] | triggers["by_score"]
    )


def _cross_join_scenarios(current_df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join stations and scenarios via hash buckets, using a broadcast join for few scenarios, else a shuffle."""
    num_scenarios = scenarios.count()
    num_buckets = max(math.ceil(num_scenarios / _SCENARIOS_PER_BUCKET), 1)
    bucketed_df = scenarios.withColumn(
        "_bucket", F.pmod(F.hash("scenario_id"), F.lit(num_buckets))
    )
    replicated_df = current_df.withColumn(
        "_bucket", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    right_df = (
        F.broadcast(bucketed_df)
        if num_scenarios <= MAX_BROADCAST_SCENARIOS
        else bucketed_df
    )
    return replicated_df.join(right_df, "_bucket").drop("_bucket")
