"""Tests that check reports on small synthetic datasets against hand-computed values."""

from datetime import date, datetime

from squallcast.functions.status import gauge_columns
from squallcast.operators import evaluation, hindcast, reports, requests, settings
from squallcast.operators.cleaning import compute_date_coverage
from squallcast.operators.series import Series
from tests.support import collect_column, table

HISTORY_SCHEMA = (
    "seq bigint, station_id bigint, obs_ts timestamp_ntz, year int, temp_min double, temp_max double, wind_max double, "
    "precip double, wet_streak int, risk_score int, is_extreme int, probability double, live_score int, status string, "
    "precip_limit double, prob_limit double, score_limit int"
)
CALM_DEFAULTS = {
    "station_id": 1,
    "year": 2021,
    "precip": 0.0,
    "risk_score": 0,
    "is_extreme": 0,
    "live_score": 0,
}
THRESHOLDS = {"precip_limit": 10.0, "prob_limit": 0.8, "score_limit": 2}


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2021, 1, day_of_month, hour)


def make_history(spark, **columns: list):
    """Build a DataFrame with one row per day from January 1, overriding the calm-weather defaults with ``columns``."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return table(
        spark,
        HISTORY_SCHEMA,
        [
            {"seq": n, "obs_ts": day(n), **CALM_DEFAULTS, **THRESHOLDS, **row}
            for n, row in enumerate(rows, 1)
        ],
    )


def test_empty_month_has_zero_totals_and_null_means(spark):
    timestamps = [day(1), day(31, 23), datetime(2021, 3, 1)]
    labels = {"risk_score": [0, 3, 1], "is_extreme": [0, 1, 0]}
    df = make_history(
        spark,
        obs_ts=timestamps,
        precip=[1.5, 2.0, 4.0],
        probability=[0.5, None, None],
        **labels,
    )
    assert sorted(reports.monthly_history(df).collect()) == [
        (1, date(2021, 1, 31), 2, 3.5, 1, 1.5),
        (1, date(2021, 2, 28), 0, 0.0, 0, None),
        (1, date(2021, 3, 31), 1, 4.0, 0, 1.0),
    ]
    outlook_df = (
        reports.monthly_outlook(df).orderBy("month_end").drop("station_id", "month_end")
    )
    assert outlook_df.collect() == [
        (3.5, 1, 0.5, 1.5, 0.8),
        (0.0, 0, None, None, 0.8),
        (4.0, 0, None, 1.0, 0.8),
    ]


def test_value_on_iqr_fence_is_whisker_and_value_beyond_is_outlier(spark, either_way):
    # The quartiles are 10 and 12, so the 1.5 * IQR fences are 7 and 15.
    series = Series.of(make_history(spark, precip=[6.9, 10.0, 11.0, 12.0, 15.0]))
    assert reports.box_plot_summary(series, ["precip"]).collect() == [
        (1, "precip", 0, 5, 10.0, 11.0, 12.0, 10.0, 15.0, 1)
    ]
    assert reports.outliers(series, ["precip"]).collect() == [
        (1, "precip", 1, day(1), 0, 6.9, "low", 7.0)
    ]


def test_histogram_puts_probability_of_one_in_last_bin(spark):
    bins_df = reports.histogram(
        make_history(spark, probability=[0.0, 0.0624, 0.0625, 0.9375, 1.0, None])
    )
    assert sorted(row[2:] for row in bins_df.collect()) == [
        (1, 0, 0.0625, 2),
        (2, 0.0625, 0.125, 1),
        (16, 0.9375, 1, 2),
    ]


def test_gauge_band_lower_bound_is_inclusive(spark):
    df = make_history(
        spark, probability=[0.39, 0.4, 0.6, 0.8, None], live_score=[0, 1, 3, 4, None]
    )
    for band in ("probability_band", "score_band"):
        assert collect_column(df.withColumns(gauge_columns()), band, "seq") == [
            "lightgreen",
            "yellow",
            "orange",
            "red",
            None,
        ]


def test_episode_peak_is_first_row_with_max_score(spark):
    df = make_history(
        spark,
        is_extreme=[1, 1, 1, 0, 1],
        risk_score=[2, 4, 4, 0, 3],
        precip=[1.0, 2.0, 3.0, 9.0, 5.0],
    )
    assert sorted(reports.find_extreme_episodes(Series.of(df)).collect()) == [
        (1, 1, day(1), day(3), 3, 6.0, 4, day(2)),
        (1, 5, day(5), day(5), 1, 5.0, 3, day(5)),
    ]


def test_warning_is_start_of_first_red_run_overlapping_episode(spark, either_way):
    statuses = ["RED" if char == "R" else "NORMAL" for char in "RRRR.R..R.R.."]
    df = make_history(
        spark,
        status=statuses,
        is_extreme=[int(char == "E") for char in ".E.E.E.EEEE.E"],
    )
    lead_times_df = hindcast.compute_warning_lead_times(Series.of(df))
    assert sorted(
        lead_times_df.select(
            "first_seq", "red_rows", "warning_seq", "lead_seconds", "timing"
        ).collect()
    ) == [
        (2, 1, 1, 86_400, "ahead"),
        (4, 1, 1, 259_200, "ahead"),
        (6, 1, 6, 0, "at_start"),
        (8, 2, 9, -86_400, "late"),
        (13, 0, None, None, "missed"),
    ]


def test_station_is_counted_once_per_district_and_day(spark):
    scores = {"risk_score": [2, 3, 3, 0, 0], "is_extreme": [1, 1, 1, 0, 0]}
    df = make_history(
        spark,
        obs_ts=[day(1, hour) for hour in range(5)],
        station_id=[2, 2, 1, 3, 4],
        **scores,
    )
    station_rows = [
        {"station_id": station, "district": name}
        for station, name in enumerate(["North", "NORTH", "north"], 1)
    ]
    assert sorted(
        reports.summarize_districts_daily(df, table(spark, "stations", station_rows))
        .drop("obs_date")
        .collect()
    ) == [
        ("north", 3, 2, 2 / 3, 3, 1),
        ("unknown", 1, 0, 0.0, 0, 4),
    ]


def test_date_coverage_counts_gaps_multi_row_days_and_duplicates(spark):
    df = make_history(spark, obs_ts=[day(1), day(1), day(1, 6), day(3), day(7)])
    assert compute_date_coverage(df).collect() == [
        (1, 5, day(1), day(7), 3, 4, 3, 1, 1)
    ]


def test_invalid_limits_fall_back_to_defaults_and_period_ends_at_midnight(spark):
    df = make_history(
        spark, obs_ts=[day(1), day(2), day(2, 12)], precip=[0.0, 10.0, 20.0]
    ).drop(*THRESHOLDS)
    period = {
        "station_id": 1,
        "period_start": date(2021, 1, 2),
        "period_end": date(2021, 1, 2),
    }
    stations_df = table(
        spark,
        "stations",
        [{**period, "precip_limit": 200.5, "prob_limit": 1.0, "score_limit": -1}],
    )
    effective_settings_df = settings.build_settings_table(Series.of(df), stations_df)
    assert effective_settings_df.collect() == [
        (1, 18.0, 1.0, 2, day(1), day(2, 12), day(2), day(2), 1)
    ]

    report_requests = [
        period,
        {**period, "period_start": None},
        {**period, "period_start": date(2021, 1, 3)},
    ]
    report_requests = table(
        spark,
        "report_requests",
        [
            {"request_id": request_id, **row}
            for request_id, row in enumerate(report_requests)
        ],
    )
    assert collect_column(
        requests.get_latest_row_per_request(df, report_requests), "seq", "request_id"
    ) == [2, 3, None]

    run_settings = settings.RunSettings(
        prob_limit=0.5, period=(date(2021, 1, 1), date(2021, 1, 1))
    )
    overridden_df = settings.report_rows(Series.of(df), stations_df, run_settings).rows
    assert overridden_df.select("seq", *THRESHOLDS).collect() == [(1, 18.0, 0.5, 2)]


def test_status_history_summary_and_alert_limit_sweep(spark):
    df = make_history(
        spark,
        status=["RED", "RED", "ORANGE", "NORMAL"],
        precip=[10.0, 0.0, 0.0, 0.0],
        probability=[None, 0.8, 0.5, 0.1],
        live_score=[2, 0, 1, 0],
        is_extreme=[1, 0, 1, 0],
    )
    assert hindcast.summarize_status_history(df).collect() == [
        (1, 2021, 2, 1, 0, 1, 1, 1, 1, 1, 1)
    ]
    outcomes = {
        (row.prob_limit, row.score_limit): row[3:]
        for row in hindcast.sweep_alert_limits(df).collect()
    }
    limits = [(0.8, 2), (0.85, 10), (0.5, 2), (1.0, 1), (1.0, 0)]
    assert [outcomes[pair] for pair in limits] == [
        (1, 1, 1),
        (1, 0, 1),
        (2, 1, 0),
        (2, 0, 0),
        (2, 2, 0),
    ]


def test_classification_report_and_threshold_sweep(spark):
    scored = [
        (1, 0.3),
        (1, 0.29),
        (0, 1.0),
        (0, 0.5),
        (0, 0.5),
        (0, 0.0),
        (0, 0.0),
        (0, 0.0),
    ]
    predictions_df = spark.createDataFrame(
        [("m", *case) for case in scored],
        "model string, outcome int, probability double",
    )
    report_df = evaluation.classification_report(
        evaluation.compute_confusion_metrics(predictions_df, ["model"]), ["model"]
    )
    assert {row.report_row: row[2:] for row in report_df.collect()} == {
        "0": (0.75, 0.5, 0.6, 6),
        "1": (0.25, 0.5, 1 / 3, 2),
        "accuracy": (None, None, 0.5, 8),
        "macro avg": (0.5, 0.5, (0.6 + 1 / 3) / 2, 8),
        "weighted avg": (0.625, 0.5, (0.6 * 6 + 2 / 3) / 8, 8),
    }
    sweep = {
        row.threshold: (row.tp, row.fp)
        for row in evaluation.threshold_sweep(predictions_df, ["model"]).collect()
    }
    assert [sweep[threshold] for threshold in (0.0, 0.25, 0.3, 0.35, 1.0)] == [
        (2, 6),
        (2, 3),
        (1, 3),
        (0, 3),
        (0, 1),
    ]
