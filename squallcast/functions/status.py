"""Scoring rules for current conditions: live score, four-level status and the bands of the two risk gauges.

The expressions expect a situation row joined with its station's limits and live thresholds. Missing values are null
and never satisfy a condition.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from squallcast.functions.risk import LONG_WET_STREAK, sum_rule_points

# Points each condition adds to the live score. Unlike the historical risk score, it has no term for persistent rain
# and uses a stricter cold threshold.
LIVE_RULE_POINTS = {
    "precip >= precip_limit": 2,
    "wind_max >= wind_max_q90": 1,
    "temp_max >= temp_max_q95": 1,
    "temp_min <= temp_min_q05": 1,
    f"wet_days >= {LONG_WET_STREAK}": 1,
}

RED = "RED"
ORANGE_PROBABILITY = 0.60
YELLOW_PROBABILITY = 0.40

# Display colour and banner for each status, from most to least severe.
STATUS_COLOURS = {RED: "red", "ORANGE": "orange", "YELLOW": "gold", "NORMAL": "green"}
STATUS_BANNERS = {
    RED: "Red alert: a limit has been reached.",
    "ORANGE": "Orange alert: extreme weather is likely.",
    "YELLOW": "Yellow alert: extreme weather is possible.",
    "NORMAL": "No alert.",
}

# Gauge bands from lowest to highest, and the lower bound of each band after the first.
BAND_COLOURS = ("lightgreen", "yellow", "orange", "red")
PROBABILITY_BAND_EDGES = (0.40, 0.60, 0.80)
SCORE_BAND_EDGES = (1, 2, 4)


def reaches(value_col: str, limit_col: str) -> Column:
    """Return whether ``value_col >= limit_col``; false rather than null if either is null."""
    return F.expr(f"coalesce({value_col} >= {limit_col}, false)")


def live_score() -> Column:
    """Return a score from 0 to 6 for the current readings, or null for a station without history."""
    return F.when(F.col("precip_limit").isNotNull(), sum_rule_points(LIVE_RULE_POINTS))


def red_alert_conditions() -> dict[str, Column]:
    """Return the three conditions, any of which triggers the RED status."""
    return {
        "by_precip": reaches("precip", "precip_limit"),
        "by_probability": reaches("probability", "prob_limit"),
        "by_score": reaches("live_score", "score_limit"),
    }


def status() -> Column:
    """Return the most severe of RED, ORANGE and YELLOW whose condition is met, else NORMAL."""
    by_precip, by_probability, by_score = red_alert_conditions().values()
    is_one_below_limit = F.col("live_score") == F.col("score_limit") - 1
    return (
        F.when(by_precip | by_probability | by_score, RED)
        .when(
            (F.col("probability") >= ORANGE_PROBABILITY) | is_one_below_limit, "ORANGE"
        )
        .when(F.col("probability") >= YELLOW_PROBABILITY, "YELLOW")
        .otherwise("NORMAL")
    )


def colour() -> Column:
    """Return the display colour for the row's ``status``."""
    return _lookup_by_status(STATUS_COLOURS)


def banner() -> Column:
    """Return the banner text for the row's ``status``."""
    return _lookup_by_status(STATUS_BANNERS)


def gauge_columns() -> dict[str, Column]:
    """Return the probability as a percentage and the band of each gauge. Lower bounds are inclusive."""
    return {
        "probability_pct": F.col("probability") * 100,
        "probability_band": _band_colour(F.col("probability"), PROBABILITY_BAND_EDGES),
        "score_band": _band_colour(F.col("live_score"), SCORE_BAND_EDGES),
    }


def _lookup_by_status(mapping: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("status")
    ]


def _band_colour(value: Column, edges: Sequence[float]) -> Column:
    band_index = sum((value >= edge).cast("int") for edge in edges)
    return F.get(F.lit(list(BAND_COLOURS)), band_index)
