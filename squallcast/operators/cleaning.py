"""Validation and cleaning of raw observations, with data quality reports on rejected rows and date coverage."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from squallcast.functions.numeric import is_finite
from squallcast.functions.parsing import parse_number, parse_time
from squallcast.operators.series import Series
from squallcast.schema import (
    FILE_HEADER_ALIASES,
    OBSERVATION_ORDER,
    READINGS,
    STATION_COL,
    TEMPERATURES,
    WARM_UP_ROWS,
    require_columns,
)

REJECTION_REASONS = ("bad_date", "missing_reading", "out_of_range")

# Counting distinct timestamps keeps state for almost every row, so the partition count scales with the row count.
COVERAGE_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules. Temperature bounds are exclusive. Timestamp strings must be ISO or match one of ``date_formats``."""

    coldest: float = -50.0
    hottest: float = 60.0
    date_formats: tuple[str, ...] = ()


DEFAULT_RULES = CleaningRules()


def conform_schema(
    raw_df: DataFrame,
    extra_required_cols: Sequence[str] = (),
    aliases: Mapping[str, str] = FILE_HEADER_ALIASES,
) -> DataFrame:
    """Trim column names and apply ``aliases``, check that the required columns exist, and cast readings to double."""
    trimmed_names = [name.strip() for name in raw_df.columns]
    renamed_df = raw_df.toDF(*[aliases.get(name, name) for name in trimmed_names])
    require_columns(
        renamed_df, dict.fromkeys([*extra_required_cols, "obs_ts", *READINGS])
    )
    dtypes = dict(renamed_df.dtypes)
    return renamed_df.withColumns(
        {
            name: (
                parse_number(F.col(name))
                if dtypes[name] == "string"
                else F.col(name).try_cast("double")
            )
            for name in READINGS
            if dtypes[name] != "double"
        }
    )


def clean(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows with a valid timestamp, five finite readings and in-range temperatures.

    Parses ``obs_ts`` and clips negative precipitation to 0. Does not impute values or deduplicate rows.
    """
    # Predicate pushdown would copy the parse expression into the filter. Wrapping it in a generator evaluates it once.
    parsed_df = raw_df.withColumn(
        "obs_ts", F.explode(F.array(_parse_timestamp(raw_df, rules)))
    )
    valid_df = parsed_df.where(
        reduce(and_, _build_validity_checks(F.col("obs_ts"), rules).values())
    )
    return valid_df.withColumn(
        "precip", F.when(F.col("precip") > 0, F.col("precip")).otherwise(0.0)
    )


def clean_series(
    raw_df: DataFrame,
    keys: Sequence[str] = (STATION_COL,),
    order: Sequence[str] = OBSERVATION_ORDER,
    rules: CleaningRules = DEFAULT_RULES,
) -> Series:
    """Return the cleaned rows as one time-ordered series per key."""
    return Series.of(clean(raw_df, rules), keys, order, sized_by=raw_df)


def get_rejected_rows(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that ``clean`` drops, annotated with the first rejection ``reason`` and all ``bad_columns``."""
    checks = _build_validity_checks(_parse_timestamp(raw_df, rules), rules)
    invalid_cols = [
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    ]
    annotated_df = raw_df.withColumns(
        {
            "reason": _rejection_reason(checks),
            "bad_columns": F.concat_ws(",", *invalid_cols),
        }
    )
    return annotated_df.where(F.col("reason").isNotNull())


def compute_cleaning_funnel(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the raw rows dropped at each preparation step, and those that remain, per station and source file.

    A single aggregation counts every row as if there were no warm-up. Adjustment rows then reclassify each station's
    first clean rows as warm-up. Spark selects those with a top-k that runs before the shuffle.
    """
    time = _parse_timestamp(raw_df, rules)
    reason = _rejection_reason(_build_validity_checks(time, rules))
    valid_row_step = F.when(F.col("remark").isNull(), "missing_extra").otherwise(
        "processed_rows"
    )
    group_cols = [STATION_COL, "source_file"]
    classified_df = raw_df.select(
        *group_cols,
        F.coalesce(reason, valid_row_step).alias("step"),
        (F.col("precip") < 0).alias("negative"),
        F.lit(1).alias("n"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(STATION_COL).orderBy(*OBSERVATION_ORDER)
    )
    count_deltas = F.create_map(valid_row_step, F.lit(-1), F.lit("warm_up"), F.lit(1))
    adjustments_df = (
        clean(raw_df, rules)
        .withColumn("row_pos", row_number)
        .where(F.col("row_pos") <= WARM_UP_ROWS)
        .select(
            *group_cols,
            F.explode(count_deltas).alias("step", "n"),
            F.lit(False).alias("negative"),
        )
    )
    steps = (*REJECTION_REASONS, "warm_up", "missing_extra", "processed_rows")
    return (
        classified_df.unionByName(adjustments_df)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("raw_rows"),
            *[
                F.sum(F.when(F.col("step") == step, F.col("n")).otherwise(0)).alias(
                    step
                )
                for step in steps
            ],
            F.count_if(
                F.col("negative") & ~F.col("step").isin(*REJECTION_REASONS)
            ).alias("precip_clipped"),
        )
    )


def count_raw_and_clean_rows(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``raw_rows`` and ``clean_rows`` counts for each station."""
    is_clean = reduce(
        and_, _build_validity_checks(_parse_timestamp(raw_df, rules), rules).values()
    )
    return raw_df.groupBy(STATION_COL).agg(
        F.count("*").alias("raw_rows"), F.count_if(is_clean).alias("clean_rows")
    )


def compute_date_coverage(
    clean_rows: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Check the one-row-per-day assumption per station: date range, gaps, multi-row days and duplicate timestamps.

    Rows are aggregated by date first, so each station's window partition is bounded by the number of calendar days.
    ``sized_by`` is a DataFrame of similar size that is cheaper to count, such as the raw input.
    """
    num_rows = (clean_rows if sized_by is None else sized_by).count()
    num_partitions = max(
        math.ceil(num_rows / COVERAGE_ROWS_PER_TASK),
        clean_rows.sparkSession.sparkContext.defaultParallelism,
    )
    dated_df = clean_rows.select(
        STATION_COL, "obs_ts", F.col("obs_ts").cast("date").alias("day")
    )
    timestamp_counts_df = (
        dated_df.repartition(num_partitions, STATION_COL, "day")
        .groupBy(STATION_COL, "day", "obs_ts")
        .count()
    )
    daily_df = timestamp_counts_df.groupBy(STATION_COL, "day").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("times"),
        F.min("obs_ts").alias("first_ts"),
        F.max("obs_ts").alias("last_ts"),
    )
    previous_day = F.lag("day").over(Window.partitionBy(STATION_COL).orderBy("day"))
    return (
        daily_df.repartition(num_partitions, STATION_COL)
        .withColumn(
            "gap",
            F.coalesce(F.datediff("day", previous_day) - 1, F.lit(0)).cast("long"),
        )
        .groupBy(STATION_COL)
        .agg(
            F.sum("rows").alias("clean_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count("*").alias("days_observed"),
            F.sum("gap").alias("days_missing"),
            F.max("gap").alias("longest_gap_days"),
            F.count_if(F.col("rows") > 1).alias("crowded_days"),
            F.sum(F.col("rows") - F.col("times")).alias("repeated_times"),
        )
    )


def _parse_timestamp(raw_df: DataFrame, rules: CleaningRules) -> Column:
    if isinstance(raw_df.schema["obs_ts"].dataType, StringType):
        return parse_time(F.col("obs_ts"), rules.date_formats)
    return F.col("obs_ts").cast("timestamp_ntz")


def _build_validity_checks(time: Column, rules: CleaningRules) -> dict[str, Column]:
    """Map each required column to its validity predicate. A null result counts as a failure."""
    checks = {"obs_ts": time.isNotNull()}
    for name in READINGS:
        value = F.col(name)
        checks[name] = (
            (value > rules.coldest) & (value < rules.hottest)
            if name in TEMPERATURES
            else is_finite(value)
        )
    return checks


def _rejection_reason(checks: Mapping[str, Column]) -> Column:
    """Return the first applicable rejection reason, or null for a valid row."""
    all_readings_finite = reduce(and_, [is_finite(F.col(name)) for name in READINGS])
    return (
        F.when(~checks["obs_ts"], "bad_date")
        .when(reduce(and_, [checks[name] for name in READINGS]), None)
        .when(all_readings_finite, "out_of_range")
        .otherwise("missing_reading")
    )
