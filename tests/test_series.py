"""Check windows, running aggregates and quantiles against local reference results, with and without block splitting."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from squallcast.operators import series as series_module
from squallcast.operators import skew
from squallcast.operators.quantiles import build_quantile_table, with_quantiles
from squallcast.operators.series import BLOCKS_PER_TASK, Series
from squallcast.operators.skew import (
    MAX_LIGHT_ROWS,
    find_heavy_keys,
    skew_aware_join,
    compute_row_limit,
)
from tests.support import override_min_heavy_rows, setting, table

SERIES_SIZES = {1: 400, 2: 150, 3: 30, 4: 1}


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    keys = [key for key, size in SERIES_SIZES.items() for _ in range(size)]
    rng.shuffle(keys)
    return [
        {"key": key, "time": rng.randrange(3), "id": id, "value": rng.random()}
        for id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return table(spark, "key int, time int, id int, value double", records)


def group_by_series(records) -> dict[int, list]:
    sorted_records = sorted(records, key=lambda row: (row["time"], row["id"]))
    return {
        key: [row for row in sorted_records if row["key"] == key]
        for key in {row["key"] for row in records}
    }


@pytest.mark.parametrize("share_kept", [1.0, 0.15])
def test_lookback_and_running_values(rows, records, either_way, share_kept):
    series = (
        Series.of(rows, ["key"], ["time", "id"])
        .where(F.col("value") < share_kept)
        .with_lags({"far": ("id", 14)})
        .with_position()
        .with_running_sums({"total": F.col("id")})
        .with_previous_max("record", F.col("value"))
        .with_aggregates({"length": F.count("*")})
    )
    result = group_by_series(series.rows.collect())
    for key, expected in group_by_series(
        [row for row in records if row["value"] < share_kept]
    ).items():
        ids = [row["id"] for row in expected]
        values = [row["value"] for row in expected]
        assert [row.far for row in result[key]] == ([None] * 14 + ids)[: len(ids)]
        assert [row.row_pos for row in result[key]] == list(range(1, len(ids) + 1))
        assert [row.total for row in result[key]] == list(accumulate(ids))
        assert [row.record for row in result[key]] == [
            None,
            *accumulate(values[:-1], max),
        ]
        assert {row.length for row in result[key]} == {len(ids)}


def test_quantiles_of_distinct_values_match_numpy(rows, records, either_way):
    specs = {
        "least": ("value", 0.0),
        "low": ("value", 0.05),
        "middle": ("value", 0.5),
        "most": ("value", 1.0),
    }
    series = Series.of(rows, ["key"], ["time", "id"])
    expected = {
        key: pytest.approx(
            np.quantile([row["value"] for row in group], [0, 0.05, 0.5, 1]).tolist(),
            abs=1e-12,
        )
        for key, group in group_by_series(records).items()
    }
    summary = build_quantile_table(series, specs).collect()
    assert {row.key: row.row_count for row in summary} == SERIES_SIZES
    for row in summary + with_quantiles(series, specs).rows.collect():
        assert [row[name] for name in specs] == expected[row.key]


def test_no_partition_keys_yields_single_series(rows, records):
    result_df = Series.of(rows, [], ["id"]).with_position().rows
    assert result_df.columns == [*rows.columns, "row_pos"]
    assert sorted((row.id, row.row_pos) for row in result_df.collect()) == [
        (id, id + 1) for id in range(len(records))
    ]


def test_heavy_series_block_size_is_bounded(spark, rows):
    with override_min_heavy_rows(spark, 1):
        heavy_keys = find_heavy_keys(rows, ["key"])
        block_sizes_df = (
            Series.of(rows, ["key"], ["time", "id"])
            .cut.groupBy("key", "_block")
            .count()
        )
    assert heavy_keys.sizes == {1: 400, 2: 150}
    assert (
        block_sizes_df.agg(F.max("count")).first()[0]
        <= heavy_keys.limit / BLOCKS_PER_TASK + 1
    )


def test_row_limit_per_task_is_capped_for_large_inputs(spark):
    assert compute_row_limit(spark, 10**14) == MAX_LIGHT_ROWS
    assert compute_row_limit(spark, 10**12, 250_000) == 250_000


@pytest.mark.parametrize("broadcast_up_to", [0, 1_000])
def test_heavy_keys_over_list_or_broadcast_limit_fall_back_to_join(
    spark, rows, records, monkeypatch, broadcast_up_to
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    for module in (skew, series_module):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", broadcast_up_to)
    with override_min_heavy_rows(spark, 1):
        assert dict(find_heavy_keys(rows, ["key"]).sizes.collect()) == {1: 400, 2: 150}
        test_lookback_and_running_values(rows, records, None, 0.5)
        test_joins_without_broadcast_match_each_row_once(spark, rows, records, None)


def test_joins_without_broadcast_match_each_row_once(spark, rows, records, either_way):
    names_df = table(
        spark,
        "key int, name string",
        [{"key": 1, "name": "a"}, {"key": 3, "name": "c"}, {"key": 9}],
    )
    expected = [(row["id"], {1: "a", 3: "c"}.get(row["key"])) for row in records]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for df in (
            skew_aware_join(rows, names_df, ["key"], "id"),
            Series.of(rows, ["key"], ["id"]).join(names_df).rows,
        ):
            assert sorted((row.id, row.name) for row in df.collect()) == expected
