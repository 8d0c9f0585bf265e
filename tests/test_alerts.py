from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from squallcast.functions.messages import (
    ADVICE_TEXT,
    message_columns,
    format_two_decimals,
)
from squallcast.functions.status import status
from squallcast.operators import scenarios as scenario_operators
from squallcast.operators.requests import compute_period_totals
from squallcast.operators.scenarios import apply_scenarios
from squallcast.operators.situations import grade_feed
from squallcast.plans.dispatch import send_first_reds, send_red_turns
from squallcast.queries import monitoring
from squallcast.queries.plain_sql import load_statement
from squallcast.sources import ledger
from squallcast.sources.alert_store import AlertStore
from tests.samples import NAN, situation
from tests.support import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    empty_profiles,
    table,
)

# NORMAL, RED, RED, RED, ORANGE, RED
PROBABILITIES = [0.1, 0.9, 0.9, 0.9, 0.7, 0.9]


def make_situations(spark, probabilities):
    return table(
        spark,
        "situations",
        [situation(i, probability) for i, probability in enumerate(probabilities, 1)],
    )


def store(spark, store_dir, **state_lines):
    states = [
        {"station_id": int(name[-1]), "state_line": line}
        for name, line in state_lines.items()
    ]
    return AlertStore(str(store_dir), table(spark, "alert_states", states))


def test_status_uses_first_matching_rule(spark):
    cases = [
        (14.0, 0.0, 0, "RED"),
        (0.0, 0.8, 0, "RED"),
        (0.0, None, 2, "RED"),
        (0.0, 0.6, 0, "ORANGE"),
        (0.0, 0.45, 1, "ORANGE"),
        (0.0, 0.4, 0, "YELLOW"),
        (13.9, 0.39, 0, "NORMAL"),
        (None, None, None, "NORMAL"),
    ]
    df = spark.createDataFrame(
        cases, "precip double, probability double, live_score int, expected string"
    )
    with_limits = df.withColumns(
        {"precip_limit": F.lit(14.0), "prob_limit": F.lit(0.8), "score_limit": F.lit(2)}
    )
    assert with_limits.where(status() != F.col("expected")).collect() == []


def test_format_two_decimals_rounds_half_away_from_zero(spark):
    expected = {
        2.675: "2.68",
        0.125: "0.13",
        -0.125: "-0.13",
        -0.001: "0.00",
        1234567.0: "1234567.00",
        None: None,
    }
    expected[1e40] = f"1{'0' * 40}.00"
    df = table(spark, "value double", [{"value": value} for value in expected])
    assert (
        dict(df.select("value", format_two_decimals(F.col("value"))).collect())
        == expected
    )


def test_message_omits_lines_for_missing_readings(spark):
    df = table(
        spark,
        "situations",
        [situation(1, 0.91, precip=35.4, temp_max=36.5, wind_max=NAN)],
    )
    message = (
        grade_feed(df, empty_profiles(spark)).withColumns(message_columns()).first()
    )
    assert message.subject.startswith("RED: ")
    assert message.body.splitlines() == [
        "Status: RED",
        "Probability of an extreme event: 91.00%",
        "Risk score: unavailable",
        "Precipitation: 35.40 mm",
        "Maximum temperature: 36.50 °C",
        ADVICE_TEXT,
    ]


def test_only_first_red_is_sent_across_runs(spark, tmp_path):
    for probabilities in (PROBABILITIES, PROBABILITIES, PROBABILITIES + [0.1, 0.9]):
        alert_store = store(
            spark, tmp_path, station_1="red|x", station_2=" kept|as|it was"
        )
        send_first_reds(
            make_situations(spark, probabilities), empty_profiles(spark), alert_store
        )
    assert alert_store.outbox().select("situation_id", "previous_status").collect() == [
        (2, "red")
    ]
    assert collect_column(alert_store.states(), "state_line", "station_id") == [
        "RED|2021-01-01 02:00:00",
        " kept|as|it was",
    ]


def test_retry_after_crash_before_commit_sends_exactly_once(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ledger, "publish", crash)
        send_first_reds(
            make_situations(spark, PROBABILITIES),
            empty_profiles(spark),
            store(spark, tmp_path),
        )
    assert store(spark, tmp_path).outbox().collect() == []
    send_first_reds(
        make_situations(spark, PROBABILITIES),
        empty_profiles(spark),
        store(spark, tmp_path),
    )
    assert collect_column(store(spark, tmp_path).outbox(), "situation_id") == [2]


def test_every_transition_to_red_sends_an_alert(spark, tmp_path):
    alerts = send_red_turns(
        make_situations(spark, PROBABILITIES),
        empty_profiles(spark),
        store(spark, tmp_path),
    )
    assert sorted(
        alerts.select(
            "situation_id", "previous_status", "alert_no", "red_run"
        ).collect()
    ) == [
        (2, "NORMAL", 1, 3),
        (6, "ORANGE", 2, 1),
    ]


def test_rerun_does_not_send_previously_suppressed_red(spark, tmp_path):
    for probabilities in (
        [0.9, 0.1, 0.9, 0.1],
        [0.9, 0.1, 0.9, 0.1],
        [0.9, 0.1, 0.9, 0.1, 0.9],
    ):
        alert_store = store(spark, tmp_path, station_1="RED")
        send_red_turns(
            make_situations(spark, probabilities), empty_profiles(spark), alert_store
        )
    assert collect_column(alert_store.outbox(), "situation_id") == [3, 5]


def test_late_arriving_red_is_sent_exactly_once(spark, tmp_path):
    full_feed = make_situations(spark, [0.1, 0.9, 0.1])
    for batch, expected_ids in [
        (full_feed.where("situation_id != 2"), []),
        (full_feed, [2]),
        (full_feed, [2]),
    ]:
        send_red_turns(batch, empty_profiles(spark), store(spark, tmp_path))
        assert (
            collect_column(store(spark, tmp_path).outbox(), "situation_id")
            == expected_ids
        )


def test_batches_of_only_new_or_only_old_situations_resume_from_stored_state(
    spark, tmp_path
):
    full_feed = make_situations(spark, [0.1, 0.9, 0.9, 0.1, 0.9])
    for batch_ids in ("2", "1", "3", "4, 5"):
        send_red_turns(
            full_feed.where(f"situation_id IN ({batch_ids})"),
            empty_profiles(spark),
            store(spark, tmp_path),
        )
    assert collect_column(store(spark, tmp_path).outbox(), "situation_id") == [2, 5]


def test_monitoring_writes_reports_and_sends_alerts_once(spark, awkward_dir, tmp_path):
    alerted = collect_column(
        monitoring.monitor_with_forecasts(spark, awkward_dir, tmp_path).where(
            "alert_sent"
        ),
        "station_id",
    )
    assert (
        monitoring.monitor_with_forecasts(spark, awkward_dir, tmp_path)
        .where("alert_sent")
        .collect()
        == []
    )
    assert (
        alerted
        and collect_column(store(spark, tmp_path / "alerts").outbox(), "station_id")
        == alerted
    )
    report_queries = {
        "daily_flags": "daily_alert_flags",
        "monthly_trend": "monthly_trend",
        "probability_histogram": "probability_histogram",
        "box_statistics": "box_stats",
    }
    for report, query_name in report_queries.items():
        report_df = spark.read.parquet(f"{tmp_path}/reports/{report}")
        assert_same_rows(
            report_df,
            connect_duckdb(awkward_dir)
            .sql(load_statement(query_name))
            .to_arrow_table(),
        )


def test_every_station_is_monitored_or_reported_as_unmonitored(
    spark, awkward_dir, tmp_path
):
    monitored = collect_column(
        monitoring.monitor_with_forecasts(spark, awkward_dir, tmp_path), "station_id"
    )
    report_df = spark.read.parquet(f"{tmp_path}/reports/unmonitored_stations").select(
        "station_id", "reason"
    )
    assert dict(report_df.collect()) == {4: "reversed_period", 8: "no_processed_rows"}
    unmonitored = collect_column(
        monitoring.unmonitored_stations(spark, awkward_dir), "station_id"
    )
    assert sorted(monitored + unmonitored) == list(range(1, 10))


def test_scenarios_above_broadcast_limit_apply_to_every_station(spark, monkeypatch):
    monkeypatch.setattr(scenario_operators, "MAX_BROADCAST_SCENARIOS", 10)
    current = table(
        spark,
        "situations",
        [situation(1, None, station_id=station) for station in (1, 2)],
    )
    scenarios = table(
        spark, "scenarios", [{"scenario_id": i, "precip": float(i)} for i in range(250)]
    )
    applied = apply_scenarios(current, scenarios).select("station_id", "precip")
    assert sorted(applied.collect()) == [
        (station, i) for station in (1, 2) for i in range(250)
    ]
    per_station = apply_scenarios(
        current, scenarios.withColumn("station_id", F.col("scenario_id"))
    )
    assert sorted(per_station.select("station_id", "precip").collect()) == [
        (1, 1.0),
        (2, 2.0),
    ]


@pytest.mark.parametrize("fill", [9.9e36, 1e305])
def test_precip_fill_value_affects_only_periods_containing_it(spark, fill):
    schema = "station_id bigint, obs_ts timestamp_ntz, precip double, is_extreme int, risk_score int"
    days = [(1, datetime(2021, 1, 1), fill, 1, 2), (1, datetime(2021, 1, 2), 0.1, 0, 0)]
    df = spark.createDataFrame(days, schema)
    second_day = {"period_start": date(2021, 1, 2), "period_end": date(2021, 1, 2)}
    requests = [
        {"request_id": 1, "station_id": 1},
        {"request_id": 2, "station_id": 1, **second_day},
    ]
    totals = compute_period_totals(df, table(spark, "report_requests", requests))
    assert collect_column(totals, "precip_total", "request_id") == [
        pytest.approx(fill),
        0.1,
    ]
