"""Tests that jobs avoid redundant input scans while still handling null keys and duplicate rows correctly."""

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squallcast.operators.series import Series
from squallcast.operators.settings import find_unmonitored_stations
from squallcast.operators.skew import find_heavy_keys
from squallcast.plans.monitor import monitor_forecasts
from squallcast.schema import STATION_COL, TABLE_SCHEMAS
from squallcast.sources.ledger import BatchId
from squallcast.streaming.features import WindowFeatures
from tests.samples import observation
from tests.support import assert_same_rows, collect_column, override_min_heavy_rows

EMPTY_PERIOD = {"period_start": date(1990, 1, 1), "period_end": date(1990, 2, 1)}


@pytest.fixture(params=["whole", "cut"])
def long_stations(request, spark):
    """Run a test twice: without skew handling, and with stations of over 100 rows treated as heavy keys."""
    with override_min_heavy_rows(spark, 100 if request.param == "cut" else 10**9):
        yield


def local_table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Build an input DataFrame from Arrow data so that scanning it needs no Python worker."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def row_counter(spark):
    """Return an accumulator and a DataFrame transform that increments it each time a row is evaluated."""
    row_count = spark.sparkContext.accumulator(0)

    def increment() -> bool:
        row_count.add(1)
        return True

    increment_udf = F.udf(increment, "boolean").asNondeterministic()
    return row_count, lambda df: df.coalesce(1).where(increment_udf())


def make_observations(sizes: dict[int | None, int]) -> list[dict]:
    """Generate synthetic daily observations, station by station. ``sizes`` maps each station ID to its row count."""
    stations = [station for station, size in sizes.items() for _ in range(size)]
    return [
        observation(seq, station_id=station, precip=seq % 3 * 1.5)
        for seq, station in enumerate(stations, 1)
    ]


def make_calm_history(spark, rows: list[dict]) -> Series:
    calm_rows = [
        {
            **row,
            "obs_ts": row["received_at"],
            "wet_streak": 0,
            "risk_score": 0,
            "is_extreme": 0,
        }
        for row in rows
    ]
    return Series.of(local_table(spark, "processed", calm_rows))


def test_monitoring_scans_history_and_forecasts_once(spark, tmp_path, long_stations):
    rows = make_observations({1: 150, 2: 20, 3: 20})
    (history_row_count, count_history), (forecast_row_count, count_forecasts) = (
        row_counter(spark),
        row_counter(spark),
    )
    history = make_calm_history(spark, rows)
    current_df = monitor_forecasts(
        replace(history, whole=count_history(history.whole)),
        count_forecasts(
            local_table(
                spark,
                "forecasts",
                [{"seq": row["seq"], "probability": 0.5} for row in rows],
            )
        ),
        local_table(spark, "stations", [{"station_id": 3, **EMPTY_PERIOD}]),
        local_table(spark, "alert_states", []),
        str(tmp_path),
    )
    assert sorted(current_df.select("station_id", "seq", "probability").collect()) == [
        (1, 150, 0.5),
        (2, 170, 0.5),
    ]
    assert (history_row_count.value, forecast_row_count.value) == (
        history.whole.count(),
        len(rows),
    )


def test_unmonitored_stations_report_matches_history_with_null_and_duplicate_ids(
    spark, tmp_path, long_stations
):
    rows = make_observations({1: 150, 2: 20, 3: 2, None: 2, 4: 3, 5: 20})
    history = make_calm_history(spark, rows + rows[-2:] + rows[40:42])
    one_day_period = {
        "period_start": date(2021, 6, 18),
        "period_end": date(2021, 6, 18),
    }
    station_rows = [
        {"station_id": station, **EMPTY_PERIOD}
        for station in (1, 1, 2, 4, 5, 5, 6, None)
    ]
    stations_df = local_table(
        spark, "stations", [*station_rows, {"station_id": 2, **one_day_period}]
    )
    forecasts_df, states_df = (
        local_table(spark, name, []) for name in ("forecasts", "alert_states")
    )
    monitor_forecasts(history, forecasts_df, stations_df, states_df, str(tmp_path))
    unmonitored_df = spark.read.parquet(f"{tmp_path}/reports/unmonitored_stations")
    assert collect_column(unmonitored_df, "station_id") == [None, 1, 1, 4, 5, 5, 6]
    assert_same_rows(unmonitored_df, find_unmonitored_stations(history, stations_df))
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/reports/daily_flags"), "seq"
    ) == [169, 169, 171, 172, 173, 174]


def test_find_heavy_keys_scans_once_and_counts_null_keys_toward_limit(spark):
    row_count, count_rows = row_counter(spark)
    with override_min_heavy_rows(spark, 10):
        heavy_keys = find_heavy_keys(
            count_rows(
                local_table(
                    spark, "observations", make_observations({1: 150, 2: 50, None: 200})
                )
            ),
            [STATION_COL],
        )
        assert (
            find_heavy_keys(local_table(spark, "observations", []), [STATION_COL])
            is None
        )
    assert (heavy_keys.sizes, heavy_keys.limit) == ({1: 150}, 50)
    assert row_count.value == 400


def test_skewed_series_is_extracted_in_one_scan_and_keeps_duplicates(spark):
    rows = make_observations({1: 150, 2: 90, 3: 90, None: 200})
    (row_count, count_rows), source_df = row_counter(spark), local_table(
        spark, "observations", rows + rows[:2]
    )
    with override_min_heavy_rows(spark, 100):
        series = Series.of(count_rows(source_df), sized_by=source_df)
    scanned_count = row_count.value
    numbered_rows = series.with_position().rows.orderBy("row_pos").collect()
    assert len(numbered_rows) == len(rows) + 2
    skewed_positions = [
        (row.row_pos, row.seq) for row in numbered_rows if row.station_id == 1
    ]
    assert skewed_positions == list(enumerate([1, 1, 2, *range(2, 151)], 1))
    assert scanned_count == len(rows) + 2


def test_features_and_late_rows_share_one_sort_per_batch(
    spark, tmp_path, long_stations, monkeypatch
):
    (row_count, count_rows), with_previous_max = (
        row_counter(spark),
        Series.with_previous_max,
    )

    def with_previous_max_spy(series, name, value):
        result = with_previous_max(series, name, value)
        return result.transform(count_rows) if name == "newest" else result

    monkeypatch.setattr(Series, "with_previous_max", with_previous_max_spy)
    on_time_rows = make_observations({1: 150, 2: 5, None: 5})
    on_time_rows += on_time_rows[:1]
    late_rows = [
        {
            **on_time_rows[i],
            "seq": 200 + i,
            "received_at": on_time_rows[-2]["received_at"],
        }
        for i in (3, 3, 155)
    ]
    job = WindowFeatures(spark, str(tmp_path))
    batch_df = local_table(
        spark,
        "observations",
        [*on_time_rows, *late_rows, observation(999, obs_ts=None)],
    )
    job.apply(job.prepare(batch_df), BatchId("stream", 0))
    assert collect_column(job.ledger.read("features"), "seq") == [1, *range(1, 161)]
    assert collect_column(job.ledger.read("late_rows"), "seq") == [203, 203, 355]
    assert dict(
        job.ledger.read("recent").select(STATION_COL, F.size("rows")).collect()
    ) == {1: 14, 2: 5, None: 5}
    assert row_count.value == len(on_time_rows) + len(late_rows)
