"""Strict parsing of raw input strings. Malformed values become null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from squallcast.functions.numeric import finite_or_null

# Spark's casts alone would also accept "2021-03", zone offsets, "NaN" or "1d".
_ISO_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
)
_DECIMAL_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_time(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, without a time zone.

    Surrounding spaces are ignored. ``other_formats`` are fallback Spark datetime patterns, tried in order.
    """
    iso_ts = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Parse as UTC so that DST transitions in the session time zone cannot shift the timestamp.
    utc_instants = [
        F.try_to_timestamp(F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X"))
        for pattern in other_formats
    ]
    fallbacks = [
        F.convert_timezone(None, F.lit("UTC"), instant) for instant in utc_instants
    ]
    return F.coalesce(iso_ts, *[F.when(F.year(ts) > 0, ts) for ts in fallbacks])


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, decimal point, exponent and surrounding spaces."""
    return F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )
