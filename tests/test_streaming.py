"""Streaming output is unaffected by micro-batch boundaries, restarts and redelivered batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from squallcast.ml.bundle import load_bundle
from squallcast.operators.cleaning import clean
from squallcast.plans.baseline import build_baseline
from squallcast.plans.dispatch import send_first_reds
from squallcast.queries import inputs, intake, models, streams
from squallcast.queries.plain_sql import load_statement
from squallcast.sources.alert_store import AlertStore
from squallcast.sources.tables import load_table
from squallcast.streaming.alerts import FirstRedAlerts, ObservationAlerts, RearmedAlerts
from squallcast.streaming.features import WindowFeatures
from squallcast.streaming.ingest import FolderIngest, UploadIngest
from squallcast.streaming.job import read_stream, replay
from squallcast.streaming.totals import MonthlyRainfall
from tests.samples import START, csv_text, observation, situation, upload
from tests.support import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    empty_profiles,
    pairwise_auc,
    table,
)


def run_job_on_rows(job, landing_dir, df):
    df.write.mode("append").parquet(str(landing_dir))
    job.start(
        read_stream(df.sparkSession, str(landing_dir), df.schema)
    ).awaitTermination()


def test_window_features_match_batch_features_for_on_time_rows(
    spark, awkward_dir, tmp_path, either_way
):
    job = WindowFeatures(spark, str(tmp_path))
    raw_df = load_table(spark, awkward_dir, "observations")
    replay(raw_df, job, batches=4)

    conn = connect_duckdb(awkward_dir)
    conn.execute(
        f"""CREATE TABLE timely AS
            SELECT * EXCLUDE (parsed_ts, reason), row_number() OVER (ORDER BY received_at, seq) AS arrival
            FROM ({load_statement("checked_observations")})
            WHERE reason IS NULL
            QUALIFY parsed_ts = max(parsed_ts) OVER (PARTITION BY station_id ORDER BY received_at, seq)"""
    )
    conn.execute(
        "CREATE OR REPLACE VIEW observations AS SELECT * REPLACE (arrival AS seq) FROM timely"
    )
    features_df = job.ledger.read("features")
    expected = conn.sql(f"""SELECT original AS seq, {", ".join(features_df.columns[1:])}
            FROM ({load_statement("lag_features")})
            JOIN ({load_statement("wet_streaks")}) USING (seq, station_id, obs_ts)
            JOIN ({load_statement("rolling_features")}) USING (seq, station_id)
            JOIN (SELECT arrival AS seq, seq AS original FROM timely) USING (seq)""")
    assert_same_rows(features_df, expected.to_arrow_table())
    late_seqs = collect_column(job.ledger.read("late_rows"), "seq")
    assert late_seqs and sorted(
        late_seqs + collect_column(features_df, "seq")
    ) == collect_column(clean(raw_df), "seq")


def test_wet_streak_continues_beyond_rows_retained_in_state(spark, tmp_path):
    rainy_rows = [observation(seq, precip=1.0) for seq in range(1, 61)]
    for batch in (rainy_rows[:20], rainy_rows[20:21], rainy_rows[21:]):
        job = WindowFeatures(spark, str(tmp_path / "job"))
        run_job_on_rows(job, tmp_path / "landing", table(spark, "observations", batch))
    assert collect_column(job.ledger.read("features"), "wet_streak", "seq") == list(
        range(60)
    )


def test_duplicate_in_later_batch_does_not_alert_again(spark, tmp_path):
    high_risk = situation(1, 0.9, observed_at=START)
    low_risk = situation(2, 0.1, observed_at=START)
    for batch in ([high_risk], [low_risk], [high_risk]):
        job = RearmedAlerts(
            str(tmp_path / "job"),
            empty_profiles(spark),
            table(spark, "alert_states", []),
        )
        run_job_on_rows(job, tmp_path / "landing", table(spark, "situations", batch))
    assert collect_column(job.store.outbox(), "situation_id") == [1]


def test_stream_does_not_duplicate_alert_from_concurrent_batch_job(spark, tmp_path):
    red_df = table(spark, "situations", [situation(1, 0.9)])
    empty_states_df = table(spark, "alert_states", [])

    class ConcurrentWriteJob(FirstRedAlerts):
        def apply(self, rows, batch):
            if not self.store.outbox().count():
                send_first_reds(
                    red_df,
                    empty_profiles(spark),
                    AlertStore(f"{tmp_path}/alerts", empty_states_df),
                )
            super().apply(rows, batch)

    job = ConcurrentWriteJob(str(tmp_path), empty_profiles(spark), empty_states_df)
    run_job_on_rows(job, tmp_path / "landing", red_df)
    assert collect_column(job.store.outbox(), "situation_id") == [1]


@pytest.mark.parametrize("stops_after_commit", [False, True])
def test_interrupted_batch_is_applied_exactly_once(spark, tmp_path, stops_after_commit):
    class InterruptedJob(MonthlyRainfall):
        def apply(self, rows, batch):
            if stops_after_commit:
                super().apply(rows, batch)
            raise InterruptedError("stopped for the test")

    job_dir = str(tmp_path / "job")
    rain_df = table(spark, "observations", [observation(1, precip=2.0)])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_job_on_rows(InterruptedJob(spark, job_dir), tmp_path / "landing", rain_df)
    job = MonthlyRainfall(spark, job_dir)
    run_job_on_rows(job, tmp_path / "landing", rain_df)
    assert job.ledger.read("months").select("row_count", "precip_total").collect() == [
        (2, 4.0)
    ]
    assert len(list((tmp_path / "job/_commits").glob("0*"))) == 2


def test_ingest_deduplicates_files_and_quarantines_invalid_input(spark, tmp_path):
    text = csv_text([observation(1, obs_ts="n/a"), observation(2, precip=-1.0)])
    original = upload(1, "a.csv", text)
    redelivered = {**original, "received_at": START + timedelta(days=9)}
    for batch in (
        [original, original, upload(2, "a.txt", text)],
        [redelivered, upload(3, "a.csv", text)],
    ):
        job = UploadIngest(spark, str(tmp_path / "job"))
        run_job_on_rows(job, tmp_path / "landing", table(spark, "uploads", batch))
    ingested_df = job.ledger.read("clean_rows").select("file_id", "row_no", "precip")
    assert sorted(ingested_df.collect()) == [(1, 2, 0), (3, 2, 0)]
    assert (
        job.ledger.read("rejected_rows").select("obs_text", "reason").collect()
        == [("n/a", "bad_date")] * 2
    )
    assert job.ledger.read("refused_files").select("file_id", "verdict").collect() == [
        (2, "unsupported_format")
    ]


def test_folder_ingest_validates_every_new_file(spark, tmp_path):
    input_dir = tmp_path / "inbox/station_id=4"
    input_dir.mkdir(parents=True)
    text = csv_text([observation(1)])
    for files in ({}, {"day 1.csv": text, "empty.csv": ""}, {"_day 2.csv": text}, {}):
        for name, content in files.items():
            (input_dir / name).write_text(content)
        job = FolderIngest(
            spark, str(tmp_path / "job"), str(input_dir.parent), batch_bytes=1
        )
        job.watch().awaitTermination()
    clean_df = job.ledger.read("clean_rows").select("station_id", "source_file")
    assert sorted(clean_df.collect()) == [(4, "_day 2.csv"), (4, "day 1.csv")]
    assert job.ledger.read("refused_files").select(
        "file_name", "verdict"
    ).collect() == [("empty.csv", "unreadable")]


def test_backlog_is_processed_in_bounded_batches_without_data_loss(spark, tmp_path):
    rain_df = table(
        spark, "observations", [observation(day, precip=1.0) for day in range(1, 10)]
    )
    rain_df.repartitionByRange(3, "seq").write.parquet(str(tmp_path / "landing"))
    job = MonthlyRainfall(spark, str(tmp_path / "job"))
    job.start(
        read_stream(spark, str(tmp_path / "landing"), rain_df.schema, batch_bytes=1)
    ).awaitTermination()
    assert collect_column(job.ledger.read("months"), "precip_total") == [9.0]
    assert len(list((tmp_path / "job/_commits").glob("0*"))) == 3


def test_streaming_ingest_matches_batch_read(spark, small_dir):
    batch_df = intake.read_csv_uploads(spark, small_dir).union(
        intake.read_workbook_uploads(spark, small_dir)
    )
    assert_same_rows(
        streams.stream_ingest_uploads(spark, small_dir), clean(batch_df).drop("remark")
    )


def test_model_stream_alerts_on_first_red_unless_station_is_already_red(
    spark, tiny_dir
):
    pdf = (
        streams.stream_model_alerts(spark, tiny_dir)
        .toPandas()
        .sort_values(["obs_ts", "seq"])
    )
    assert sorted(pdf.seq) == collect_column(
        models.temporal_split(spark, tiny_dir).where("side_80 = 'test'"), "seq"
    )
    assert pairwise_auc(pdf.is_extreme, pdf.probability) > 0.95
    conn = connect_duckdb(tiny_dir)
    scores = dict(
        conn.sql(
            f"SELECT seq, live_score FROM ({load_statement('graded_history')})"
        ).fetchall()
    )
    assert pdf.live_score.tolist() == [scores[seq] for seq in pdf.seq]
    already_red = conn.sql(
        "SELECT station_id FROM alert_states WHERE split_part(state_line, '|', 1) = 'RED'"
    ).df()
    first_reds = (
        pdf[(pdf.status == "RED") & ~pdf.station_id.isin(already_red.station_id)]
        .groupby("station_id")
        .head(1)
    )
    assert (
        len(first_reds) and pdf.seq[pdf.alert_sent].tolist() == first_reds.seq.tolist()
    )


def test_live_observations_are_scored_with_baseline_history_and_thresholds(
    spark, awkward_dir, tmp_path, either_way
):
    cutoff, job_dir = "2021-02-20", str(tmp_path)
    history_df, live_df = inputs.split_deliveries(spark, awkward_dir, cutoff)
    assert build_baseline(
        history_df, load_table(spark, awkward_dir, "stations"), job_dir
    )
    job = ObservationAlerts(job_dir, load_table(spark, awkward_dir, "alert_states"))
    replay(live_df, job, batches=3)
    scored_df = job.ledger.read("scored_rows")

    conn = connect_duckdb(awkward_dir)
    conn.execute(
        f"""CREATE TABLE timely AS
            SELECT * EXCLUDE (parsed_ts, reason), received_at >= '{cutoff}' AS is_new,
                   row_number() OVER (ORDER BY greatest(received_at, TIMESTAMP '{cutoff}'), is_new, seq) AS arrival
            FROM ({load_statement("checked_observations")})
            WHERE reason IS NULL
            QUALIFY NOT is_new OR parsed_ts = max(parsed_ts) OVER (PARTITION BY station_id ORDER BY received_at, seq);
            CREATE OR REPLACE VIEW observations AS FROM timely WHERE NOT is_new;
            CREATE TABLE fixed AS
            FROM ({load_statement("label_thresholds")}) SEMI JOIN ({load_statement("live_thresholds")}) USING (station_id);
            CREATE OR REPLACE VIEW observations AS SELECT * REPLACE (arrival AS seq) FROM timely"""
    )
    expected = conn.sql(f"""SELECT timely.seq, precip_sum_7, temp_std_14, wet_streak,
                   if(greatest(precip, 0) >= precip_q90, 2, 0) + if(precip_sum_7 >= precip_sum_7_q90, 2, 0)
                   + (wind_max >= wind_max_q90)::INT + (temp_max >= temp_max_q95)::INT
                   + (temp_min <= temp_min_q10)::INT + (wet_streak >= 3)::INT AS risk_score
            FROM timely
            JOIN fixed USING (station_id)
            JOIN ({load_statement("rolling_features")}) AS rolling ON rolling.seq = arrival
            JOIN ({load_statement("wet_streaks")}) AS streaks ON streaks.seq = arrival
            WHERE is_new AND remark IS NOT NULL""").to_arrow_table()
    assert_same_rows(scored_df.select(expected.column_names), expected)
    rescored_df = load_bundle(spark, f"{job_dir}/model").score(scored_df)
    assert_same_rows(
        scored_df.select("seq", "probability"), rescored_df.select("seq", "probability")
    )

    rejected_df = job.ledger.read("set_aside")
    assert {"late", "no_history", "bad_date"} <= set(
        collect_column(rejected_df, "reason")
    )
    assert sorted(
        collect_column(rejected_df, "seq") + collect_column(scored_df, "seq")
    ) == collect_column(live_df, "seq")
    red_df = live_df.join(
        scored_df.where("status = 'RED' AND station_id = 1"), "seq", "left_semi"
    )
    first_red = collect_column(red_df, "seq", "received_at", "seq")[:1]
    assert (
        first_red
        == collect_column(scored_df.where("alert_sent"), "seq")
        == collect_column(job.store.outbox(), "situation_id")
        != []
    )
