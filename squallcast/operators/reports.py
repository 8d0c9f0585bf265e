"""Station report tables: daily flags, monthly aggregates, distributions and episodes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallcast.functions.calendar import month_end
from squallcast.functions.numeric import round6
from squallcast.functions.status import reaches
from squallcast.operators.quantiles import SKETCH_ACCURACY, with_quantiles
from squallcast.operators.series import Series, alias_columns
from squallcast.operators.settings import LIMITS
from squallcast.schema import LABEL_COL, STATION_COL

BOX_MEASURES = ("precip", "temp_max")
QUARTILES = {"q1": 0.25, "median": 0.50, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def alert_flags() -> dict[str, Column]:
    """Return flags for whether precipitation, probability and historical risk score reach their limits."""
    return {
        "precip_alert": reaches("precip", "precip_limit"),
        "prob_alert": reaches("probability", "prob_limit"),
        "score_alert": reaches("risk_score", "score_limit"),
    }


def daily_flags(df: DataFrame, id_cols: Sequence[str] = ("seq",)) -> DataFrame:
    """Return each row's precipitation, probability and historical risk score with their limits and alert flags."""
    flags = alert_flags()
    return df.select(
        *id_cols,
        STATION_COL,
        "obs_ts",
        "precip",
        "probability",
        "risk_score",
        *LIMITS,
        *alias_columns(flags),
        F.when(flags["precip_alert"], "above threshold")
        .otherwise("normal")
        .alias("precip_class"),
    )


def monthly_history(df: DataFrame) -> DataFrame:
    """Aggregate row count, rainfall, extreme events and mean risk score per station and month."""
    totals = {
        "row_count": F.count("*"),
        "precip_total": F.sum("precip"),
        "extreme_events": F.sum(LABEL_COL),
    }
    return _aggregate_by_month(df, totals, {"mean_risk_score": F.avg("risk_score")})


def monthly_outlook(df: DataFrame) -> DataFrame:
    """Aggregate rainfall, extreme events, mean risk score, and mean probability with its limit per station and month."""
    totals = {"precip_total": F.sum("precip"), "extreme_events": F.sum(LABEL_COL)}
    means = {
        "mean_probability": F.avg("probability"),
        "mean_risk_score": F.avg("risk_score"),
    }
    return _aggregate_by_month(df, totals, means, constants=["prob_limit"])


def histogram(df: DataFrame, bins: int = 16) -> DataFrame:
    """Count probabilities in equal-width bins per station and label. A probability of 1 falls in the last bin."""
    bin_no = F.least(F.floor(F.col("probability") * bins) + 1, F.lit(bins)).cast("int")
    counts_df = (
        df.where(F.col("probability").isNotNull())
        .groupBy(STATION_COL, LABEL_COL, bin_no.alias("bin_no"))
        .count()
    )
    return counts_df.select(
        STATION_COL,
        LABEL_COL,
        "bin_no",
        ((F.col("bin_no") - 1) / bins).alias("bin_low"),
        (F.col("bin_no") / bins).alias("bin_high"),
        F.col("count").alias("row_count"),
    )


def box_plot_summary(
    series: Series, measures: Sequence[str] = BOX_MEASURES
) -> DataFrame:
    """Compute exact quartiles, whisker bounds and the outlier count per station, measure and label."""
    inlier_reading = F.when(F.col("side").isNull(), F.col("reading"))
    return (
        _with_outlier_fences(series, measures)
        .groupBy(STATION_COL, "measure", LABEL_COL)
        .agg(
            F.count("*").alias("row_count"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.min(inlier_reading).alias("whisker_low"),
            F.max(inlier_reading).alias("whisker_high"),
            F.count("side").alias("outliers"),
        )
    )


def outliers(series: Series, measures: Sequence[str] = BOX_MEASURES) -> DataFrame:
    """Return the readings strictly outside their group's IQR fences, with the ``side`` and the ``fence`` crossed."""
    outliers_df = _with_outlier_fences(series, measures).where(
        F.col("side").isNotNull()
    )
    fence = F.when(F.col("side") == "low", F.col("low_fence")).otherwise(
        F.col("high_fence")
    )
    return outliers_df.select(
        *series.order[1:],
        "measure",
        STATION_COL,
        "obs_ts",
        LABEL_COL,
        "reading",
        "side",
        fence.alias("fence"),
    )


def network_quartiles(
    df: DataFrame, measures: Sequence[str] = BOX_MEASURES
) -> DataFrame:
    """Compute exact count and range, and approximate quartiles, per measure, season and label across all stations."""
    summary_df = (
        df.unpivot(["season", LABEL_COL], list(measures), "measure", "reading")
        .groupBy("measure", "season", LABEL_COL)
        .agg(
            F.count("*").alias("row_count"),
            F.min("reading").alias("least_value"),
            F.percentile_approx(
                "reading", list(QUARTILES.values()), SKETCH_ACCURACY
            ).alias("quartiles"),
            F.max("reading").alias("greatest_value"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary_df.select(
        "measure",
        "season",
        LABEL_COL,
        "row_count",
        "least_value",
        *quartiles,
        "greatest_value",
    )


def find_extreme_episodes(processed: Series) -> DataFrame:
    """Return one row per run of consecutive extreme rows, grouping by the running count of normal rows."""
    extremes = processed.with_running_sums({"_episode": 1 - F.col(LABEL_COL)}).where(
        F.col(LABEL_COL) == 1
    )
    return extremes.aggregate(
        {
            **{
                f"first_{name}": F.min(F.struct(*processed.order))[name]
                for name in processed.order[1:]
            },
            "start_ts": F.min("obs_ts"),
            "end_ts": F.max("obs_ts"),
            "row_count": F.count("*"),
            "precip_total": F.sum("precip"),
            "peak_score": F.max("risk_score"),
            "peak_ts": F.min_by("obs_ts", F.struct(-F.col("risk_score"), "obs_ts")),
        },
        by=["_episode"],
    ).drop("_episode")


def summarize_districts_daily(df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return the share of reporting stations with an extreme event and the highest-risk station per district and date."""
    station_days_df = df.groupBy(
        STATION_COL, F.col("obs_ts").cast("date").alias("obs_date")
    ).agg(F.max(LABEL_COL).alias(LABEL_COL), F.max("risk_score").alias("risk_score"))
    districts_df = stations_df.select(
        STATION_COL, F.lower("district").alias("district")
    )
    return (
        station_days_df.join(districts_df, STATION_COL, "left")
        .fillna("unknown", ["district"])
        .groupBy("district", "obs_date")
        .agg(
            F.count("*").alias("reporting_stations"),
            F.sum(LABEL_COL).alias("extreme_stations"),
            F.avg(LABEL_COL).alias("extreme_share"),
            F.max("risk_score").alias("peak_score"),
            F.min_by(STATION_COL, F.struct(-F.col("risk_score"), STATION_COL)).alias(
                "peak_station_id"
            ),
        )
    )


def _aggregate_by_month(
    df: DataFrame,
    totals: Mapping[str, Column],
    means: Mapping[str, Column],
    constants: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per station and month, filling gaps between months with zero totals and null means."""
    monthly_df = df.groupBy(
        STATION_COL, month_end(F.col("obs_ts")).alias("month_end")
    ).agg(
        *alias_columns(totals),
        *alias_columns(means),
        *[F.first(name).alias(name) for name in constants],
    )
    next_month_end = F.lead("month_end").over(
        Window.partitionBy(STATION_COL).orderBy("month_end")
    )
    gap_months = F.coalesce(
        F.months_between(next_month_end, "month_end").cast("int") - 1, F.lit(0)
    )
    expanded_df = monthly_df.withColumn("_skipped", gap_months).withColumn(
        "_ahead", F.explode(F.sequence(F.lit(0), "_skipped"))
    )
    has_rows = F.col("_ahead") == 0
    return expanded_df.select(
        STATION_COL,
        F.last_day(F.add_months("month_end", "_ahead")).alias("month_end"),
        *[F.when(has_rows, F.col(name)).otherwise(0).alias(name) for name in totals],
        *[F.when(has_rows, F.col(name)).alias(name) for name in means],
        *constants,
    )


def _with_outlier_fences(series: Series, measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and measure, adding its group's quartiles, IQR fences and outlier ``side``."""
    quantile_specs = {
        f"_{measure}_{name}": (measure, level)
        for measure in measures
        for name, level in QUARTILES.items()
    }
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("reading"),
            *[F.col(f"_{measure}_{name}").alias(name) for name in QUARTILES],
        )
        for measure in measures
    ]
    readings_df = with_quantiles(series, quantile_specs, by=[LABEL_COL]).rows.select(
        "*", F.inline(F.array(*measure_structs))
    )
    iqr_margin = f"{WHISKER_IQR_MULTIPLIER} * (q3 - q1)"
    fences_df = readings_df.withColumns(
        {
            "low_fence": round6(f"q1 - {iqr_margin}"),
            "high_fence": round6(f"q3 + {iqr_margin}"),
        }
    )
    side = F.when(F.col("reading") < F.col("low_fence"), "low").when(
        F.col("reading") > F.col("high_fence"), "high"
    )
    return fences_df.withColumn("side", side)
