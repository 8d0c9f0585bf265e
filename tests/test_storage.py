import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from squallcast.sources import ledger as ledger_module
from squallcast.sources.ledger import BatchId, TableStore, TableSpec
from squallcast.sources.scratch import (
    OUTPUT_SETTING,
    new_output_folder,
    get_shared_folder,
    short_lived,
    stage,
)
from squallcast.sources.tables import read_input_table, read_csv, read_table, write_csv
from tests.support import setting, table

PAIR_SCHEMA = "key int, value int"
FIRST_BATCH = BatchId("stream", 0)


def pairs(spark, mapping: dict):
    return table(
        spark,
        PAIR_SCHEMA,
        [{"key": key, "value": value} for key, value in mapping.items()],
    )


def open_table_store(spark, path):
    return TableStore(
        str(path),
        log=TableSpec(pairs(spark, {})),
        state=TableSpec(pairs(spark, {0: 0, 1: 0}), ["key"]),
    )


def test_csv_round_trip_preserves_text_and_float_precision(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " ",
        "null",
        '""',
        "\\",
        "\r",
        "\r\n",
        "#a",
        "é",
        "﻿a",
        "x" * 50_000,
    ]
    texts += [
        "".join(rng.choices('a,"\\\r\n\t\0 é', k=rng.randrange(8)))
        for _ in range(2_000)
    ]
    schema = "id int, text string, value double, time timestamp_ntz, last string"
    time = datetime(2021, 9, 5, 0, 30, 1, 7)
    rows = [
        {
            "id": id,
            "text": text,
            "value": rng.random() * 10.0 ** rng.randrange(-300, 300),
            "time": time,
            "last": text,
        }
        for id, text in enumerate(texts)
    ]
    for _ in range(2):
        write_csv(table(spark, schema, rows), str(tmp_path / "export"))
    actual = read_csv(spark, str(tmp_path / "export"), schema).orderBy("id").collect()
    assert [row.asDict() for row in actual] == rows


def test_csv_inputs_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x, y\n1,2\n")
    (tmp_path / "b.CSV").write_text("y,x,z\n2,1,3\n")
    union_df = read_table(spark, [tmp_path / "a.csv", tmp_path / "b.CSV"])
    assert union_df.orderBy("z").collect() == [("1", "2", None), ("1", "2", "3")]


def test_rejects_unsupported_file_format(spark, tmp_path):
    (tmp_path / "days.json").write_text("{}")
    with pytest.raises(ValueError, match="days.json"):
        read_table(spark, tmp_path / "days.json")


def test_input_table_requires_only_id_columns(spark, tmp_path):
    (tmp_path / "limits.csv").write_text(
        "score_limit,station_id,prob_limit\n3,7,high\n"
    )
    (station,) = read_input_table(spark, tmp_path / "limits.csv", "stations").collect()
    assert (
        station.station_id,
        station.score_limit,
        station.prob_limit,
        station.period_end,
    ) == (7, 3, None, None)
    with pytest.raises(ValueError, match="scenario_id"):
        read_input_table(spark, tmp_path / "limits.csv", "scenarios")


def test_upserts_match_dict_updates_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger_module, "MERGE_EVERY", 3)
    rng = random.Random(5)
    state = {0: 0, 1: 0}
    log = []
    for version in range(1, 11):
        updates = dict.fromkeys(rng.sample(range(1, 6), 2), version)
        open_table_store(spark, tmp_path).commit(
            dict.fromkeys(["log", "state"], pairs(spark, updates))
        )
        state = state | updates
        log = [*log, *updates.items()]
        assert sorted(
            open_table_store(spark, tmp_path).read("state").collect()
        ) == sorted(state.items())
    assert sorted(open_table_store(spark, tmp_path).read("log").collect()) == sorted(
        log
    )


def test_commit_is_atomic_on_partial_failure(spark, tmp_path):
    valid_df = pairs(spark, {1: 1})
    failing_df = valid_df.withColumn(
        "value", F.raise_error("stopped for the test").cast("int")
    )
    with pytest.raises(Exception, match="stopped for the test"):
        open_table_store(spark, tmp_path).commit(
            {"log": valid_df, "state": failing_df}, FIRST_BATCH
        )
    store = open_table_store(spark, tmp_path)
    assert not store.has(FIRST_BATCH) and store.read("log").collect() == []
    store.commit({"log": valid_df, "state": valid_df}, FIRST_BATCH)
    assert store.has(FIRST_BATCH) and store.read("log").collect() == [(1, 1)]


def test_compaction_limits_directories_scanned_after_many_batches(spark, tmp_path):
    log_spec = TableSpec(spark.range(0))
    store = TableStore(str(tmp_path), log=log_spec)
    for batch_id in range(100):
        store.commit(
            {"log": spark.range(batch_id, batch_id + 1, numPartitions=1)},
            BatchId("stream", batch_id),
        )
    reopened = TableStore(str(tmp_path), log=log_spec)
    assert reopened.has(BatchId("stream", 99)) and not reopened.has(
        BatchId("another", 0)
    )
    assert sorted(row.id for row in reopened.read("log").collect()) == list(range(100))
    assert len({Path(file).parent for file in reopened.read("log").inputFiles()}) == 9


def test_stale_writer_cannot_commit_until_refreshed(spark, tmp_path):
    writer = open_table_store(spark, tmp_path)
    stale_writer = open_table_store(spark, tmp_path)
    writer.commit({"log": pairs(spark, {1: 1})})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"log": pairs(spark, {2: 2})})
    stale_writer.refresh()
    stale_writer.commit({"log": pairs(spark, {2: 2})})
    assert sorted(stale_writer.read("log").collect()) == [(1, 1), (2, 2)]


def test_persistent_output_uses_warehouse_or_configured_directory(spark):
    assert new_output_folder(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    with setting(spark, OUTPUT_SETTING, "hdfs:///weather"):
        assert new_output_folder(spark).startswith("hdfs:///weather/")


def test_short_lived_removes_only_tables_staged_in_its_scope(spark):
    outer_df = stage(spark.range(1))
    with short_lived(spark):
        scoped_df = stage(spark.range(1))
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists() for df in (outer_df, scoped_df)
    ] == [True, False]


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
