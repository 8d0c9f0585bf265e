import numpy as np
import pytest
from pyspark.sql import functions as F

from squallcast.functions.calendar import calendar_parts
from squallcast.functions.numeric import round6, step_reached
from squallcast.operators import labels
from squallcast.operators.features import with_features
from squallcast.operators.settings import build_live_threshold_table, with_profile
from squallcast.operators.situations import as_situations, with_status
from squallcast.queries import features, inputs, reports
from tests.samples import NAN, observation
from tests.support import collect_column, table

# Twenty days of rising temperatures, few enough to compute the expected values by hand.
PRECIP = [0, 2, 0, 0, 5, 1, 3, 0, 0, 0, 12, 0, 0, 4, 6, 8, 20, 0, 0, 1]
WIND = [3, 4, 5, 3, 4, 5, 3, 4, 5, 3, 4, 5, 3, 4, 5, 3, 15, 4, 12, 3]


def make_series(spark, rows):
    return labels.prepare_observations(table(spark, "observations", rows))


def precip_observations(amounts):
    return [
        observation(seq, precip=float(amount)) for seq, amount in enumerate(amounts, 1)
    ]


def is_within_quantile_tolerance(estimate, values, quantile):
    count_below = (values < estimate).sum()
    count_at_or_below = (values <= estimate).sum()
    in_range = values.min() <= estimate <= values.max()
    return (
        in_range
        and count_below <= (quantile + 0.001) * len(values) + 1
        and count_at_or_below >= (quantile - 0.001) * len(values) - 1
    )


def test_features_and_labels_match_hand_computed_values(spark, either_way):
    days = precip_observations(PRECIP)
    for day, row in enumerate(days, 1):
        row.update(
            temp_min=-10.0 if day == 18 else day - 5.0,
            temp_mean=float(day),
            temp_max=day + 5.0,
        )
        row.update(wind_max=float(WIND[day - 1]))
    series = make_series(spark, days)
    assert labels.build_threshold_table(with_features(series)).collect() == [
        (1, 20, 8.4, 23.1, 24.05, -3.1, 5.7, 38.0)
    ]
    processed = labels.build_features_and_labels(series)
    assert build_live_threshold_table(processed).collect() == [
        (1, 6, 14.0, 13.5, 24.75, -5.0)
    ]
    profiled_df = with_profile(processed, table(spark, "stations", [])).rows.withColumn(
        "probability", F.lit(0.0)
    )
    rows = with_status(as_situations(profiled_df)).orderBy("seq").toPandas()
    assert rows.precip_sum_7.tolist() == [16, 22, 30, 50, 38, 38]
    assert rows.precip_sum_14.tolist() == [27, 33, 39, 59, 59, 54]
    assert rows.temp_std_7.tolist() == pytest.approx([2.160247] * 6)
    assert rows.wet_streak.tolist() == [1, 2, 3, 4, 0, 0]
    assert rows.is_persistent_rain.tolist() == [0, 0, 0, 1, 1, 1]
    assert rows.risk_score.tolist() == [0, 0, 4, 4, 3, 3]
    assert rows.live_score.tolist() == [0, 0, 4, 2, 0, 1]


def test_wet_streak_excludes_current_row(spark):
    features_df = with_features(
        make_series(spark, precip_observations([1, 1, 0, 1, 1, 1, 0]))
    ).rows
    assert collect_column(features_df, "wet_streak", "seq") == [0, 1, 2, 0, 1, 2, 3]


def test_rolling_precip_sum_is_independent_of_summation_order(spark):
    features_df = with_features(
        make_series(spark, precip_observations([0.1, 0.2, 0.3] * 3))
    ).rows
    assert collect_column(features_df, "precip_sum_3", "seq") == [None] * 3 + [0.6] * 6


def test_all_rows_are_extreme_when_precip_is_always_zero(spark):
    assert collect_column(
        labels.build_features_and_labels(
            make_series(spark, precip_observations([0] * 17))
        ).rows,
        "is_extreme",
    ) == [1, 1, 1]


def test_missing_value_in_extra_column_drops_row_only_in_strict_mode(spark):
    rows = [
        *precip_observations([0] * 15),
        observation(16, remark=None),
        observation(17),
    ]
    raw_df = table(spark, "observations", rows).withColumn(
        "rel. humidity", F.when(F.col("seq") == 17, NAN).otherwise(0.5)
    )
    series = labels.prepare_observations(raw_df)
    assert collect_column(
        labels.select_processed_columns(labels.build_features_and_labels(series).rows),
        "seq",
    ) == [15]
    assert collect_column(
        labels.build_features_and_labels(series, strict=False).rows, "seq"
    ) == [15, 16, 17]


def test_calendar_parts_at_year_and_season_boundaries(spark):
    days = [
        "2019-12-30",
        "2020-02-29",
        "2020-03-01",
        "2020-11-30",
        "2020-12-31",
        "2021-01-01",
    ]
    dates_df = table(spark, "day string", [{"day": day} for day in days]).orderBy("day")
    assert dates_df.select(
        *calendar_parts(F.col("day").cast("timestamp_ntz")).values()
    ).collect() == [
        (2019, 12, 364, 1, 1),
        (2020, 2, 60, 9, 1),
        (2020, 3, 61, 9, 2),
        (2020, 11, 335, 49, 4),
        (2020, 12, 366, 53, 1),
        (2021, 1, 1, 53, 1),
    ]


def test_round6_matches_spark_round(spark):
    random_df = spark.range(20_000).select(
        ((F.rand(1) - 0.5) * F.pow(10.0, F.col("id") % 24 - 8)).alias("value")
    )
    ties_df = spark.range(-5_000, 5_000).select(
        ((F.col("id") * 10 + 5) / 1e7).alias("value")
    )
    values_df = random_df.union(ties_df).union(spark.sql("SELECT 1e308D"))
    assert values_df.where(round6("value") != F.round("value", 6)).collect() == []


def test_step_reached_is_exact_at_floating_point_boundaries(spark):
    values = [
        float(np.nextafter(step / 20, toward))
        for step in range(21)
        for toward in (-1, step / 20, 2)
    ]
    df = table(spark, "value double", [{"value": value} for value in values])
    for value, step in df.select("value", step_reached(F.col("value"), 20)).collect():
        assert step / 20 <= value < (step + 1) / 20


def test_approx_thresholds_and_flags_are_within_rank_error(spark, small_dir):
    rows = inputs.load_featured_series(spark, small_dir).rows.toPandas()
    estimates = (
        features.approx_label_thresholds(spark, small_dir)
        .toPandas()
        .set_index("station_id")
    )
    for station, series in rows.groupby("station_id"):
        assert estimates.clean_rows[station] == len(series)
        for name, (source_col, quantile) in labels.LABEL_QUANTILES.items():
            values = series[source_col].dropna()
            estimate = estimates[name][station]
            assert (
                is_within_quantile_tolerance(estimate, values, quantile)
                if len(values)
                else np.isnan(estimate)
            )
    flagged = (
        features.approx_risk_labels(spark, small_dir)
        .toPandas()
        .merge(rows)
        .join(estimates, on="station_id")
    )
    assert len(flagged) == features.risk_labels(spark, small_dir).count()
    assert (flagged.is_cold == (flagged.temp_min <= flagged.temp_min_q10)).all()
    assert (
        flagged.is_persistent_rain == (flagged.precip_sum_7 >= flagged.precip_sum_7_q90)
    ).all()


def test_approx_labels_use_single_threshold_for_skewed_station(
    spark, awkward_dir, either_way
):
    rows = (
        inputs.load_featured_series(spark, awkward_dir)
        .rows.where("station_id = 1")
        .toPandas()
    )
    flagged = features.approx_risk_labels(spark, awkward_dir).toPandas().merge(rows)
    windy = flagged.wind_max[flagged.is_windy == 1]
    calm = flagged.wind_max[flagged.is_windy == 0]
    candidate_thresholds = rows.wind_max[
        (rows.wind_max > calm.max()) & (rows.wind_max <= windy.min())
    ]
    assert any(
        is_within_quantile_tolerance(value, rows.wind_max, 0.9)
        for value in candidate_thresholds
    )


def test_approx_network_quartiles_are_within_rank_error(spark, small_dir):
    groups = (
        inputs.processed(spark, small_dir)
        .rows.toPandas()
        .groupby(["season", "is_extreme"])
    )
    estimates = reports.approx_network_quartiles(spark, small_dir).collect()
    assert len(estimates) == 2 * groups.ngroups
    for row in estimates:
        values = groups.get_group((row.season, row.is_extreme))[row.measure]
        assert (row.row_count, row.least_value, row.greatest_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
            assert is_within_quantile_tolerance(estimate, values, quantile)
