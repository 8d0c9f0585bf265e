"""Labeling rules for historical data: six threshold flags, the risk score and the extreme-event label."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each flag compares a value with a label threshold column in the same row.
FLAG_RULES = {
    "is_hot": "temp_max >= temp_max_q90",
    "is_very_hot": "temp_max >= temp_max_q95",
    "is_cold": "temp_min <= temp_min_q10",
    "is_windy": "wind_max >= wind_max_q90",
    "is_heavy_rain": "precip >= precip_q90",
    "is_persistent_rain": "precip_sum_7 >= precip_sum_7_q90",
}

# Points each flag adds to the risk score. ``is_hot`` does not contribute.
FLAG_POINTS = {
    "is_heavy_rain": 2,
    "is_persistent_rain": 2,
    "is_windy": 1,
    "is_very_hot": 1,
    "is_cold": 1,
}
LONG_WET_STREAK = 3
EXTREME_SCORE_THRESHOLD = 2


def sum_rule_points(rules: Mapping[str, int]) -> Column:
    """Sum the points of the SQL conditions that are true. A null condition scores 0."""
    return F.expr(
        " + ".join(
            f"if({condition}, {points}, 0)" for condition, points in rules.items()
        )
    )


def threshold_flags() -> dict[str, Column]:
    """Return the six threshold flags as 0/1 columns."""
    return {
        flag: sum_rule_points({condition: 1}) for flag, condition in FLAG_RULES.items()
    }


def risk_score(flag_points: Mapping[str, int] = FLAG_POINTS) -> Column:
    """Return the weighted sum of the flags plus one point for a long wet streak (0 to 8 by default)."""
    flag_rules = {f"{flag} = 1": weight for flag, weight in flag_points.items()}
    return sum_rule_points({**flag_rules, f"wet_streak >= {LONG_WET_STREAK}": 1})


def extreme_label(min_score: int = EXTREME_SCORE_THRESHOLD) -> Column:
    """Return 1 if the risk score is at least ``min_score``, else 0."""
    return sum_rule_points({f"risk_score >= {min_score}": 1})
