"""Expressions that format an alert message from a situation and its status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNAVAILABLE = "unavailable"
ADVICE_TEXT = "Review this station's reports and keep watching how conditions develop."

# Labels for the lines of the message body, in display order.
_FIELD_LABELS = {
    "probability_text": "Probability of an extreme event",
    "score_text": "Risk score",
    "precip_text": "Precipitation",
    "temp_max_text": "Maximum temperature",
    "wind_text": "Maximum wind speed",
    "streak_text": "Wet days in a row",
}


def format_two_decimals(value: Column) -> Column:
    """Format with two decimals, rounding half away from zero. Rounding to six first ensures 2.675 becomes 2.68."""
    decimal_text = F.round(value.try_cast("decimal(38,6)"), 2).cast("string")
    return F.when(
        value.isNotNull(), F.coalesce(decimal_text, F.format_string("%.2f", value))
    )


def message_columns() -> dict[str, Column]:
    """Return the formatted value columns, ``subject`` and ``body``.

    A null probability, score or precipitation is shown as "unavailable". Other null values are omitted from the body.
    """
    unavailable = F.lit(UNAVAILABLE)
    text_cols = {
        "probability_text": F.coalesce(
            F.concat(format_two_decimals(F.col("probability") * 100), F.lit("%")),
            unavailable,
        ),
        "score_text": F.coalesce(F.col("live_score").cast("string"), unavailable),
        "precip_text": F.coalesce(
            F.concat(format_two_decimals(F.col("precip")), F.lit(" mm")), unavailable
        ),
        "temp_max_text": F.concat(format_two_decimals(F.col("temp_max")), F.lit(" °C")),
        "wind_text": format_two_decimals(F.col("wind_max")),
        "streak_text": F.col("wet_days").cast("string"),
    }
    lines = [
        F.concat(F.lit(f"{label}: "), text_cols[name])
        for name, label in _FIELD_LABELS.items()
    ]
    return {
        **text_cols,
        "subject": F.format_string(
            "%s: extreme weather warning for station %d", "status", "station_id"
        ),
        "body": F.concat_ws(
            "\n", F.concat(F.lit("Status: "), "status"), *lines, F.lit(ADVICE_TEXT)
        ),
    }
