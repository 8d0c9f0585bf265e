from datetime import datetime

import pytest
from pyspark.sql import functions as F

from squallcast.functions.parsing import parse_number, parse_time
from squallcast.operators.cleaning import (
    CleaningRules,
    clean,
    conform_schema,
    get_rejected_rows,
)
from squallcast.schema import FILE_HEADER_ALIASES
from tests.samples import INF, NAN, observation
from tests.support import collect_column, table


def parse_texts(spark, parser, texts):
    df = table(spark, "text string", [{"text": text} for text in texts])
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "  2021-09-05 00:30:00 ": datetime(2021, 9, 5, 0, 30),
        "0001-01-01T23:59:59": datetime(1, 1, 1, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "n/a",
        "2021-02-29",
        "2021-3-4",
        "2021-03",
        "04.03.2021",
        "0000-01-01",
        "2021-03-04\n",
    ]
    invalid += [
        f"2021-03-04{suffix}"
        for suffix in (
            "T",
            " 24:00:00",
            " 10:00",
            " 10:00:60",
            " 10:00:00Z",
            " 10:00:00.5",
        )
    ]
    assert parse_texts(spark, parse_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "3,5",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "1_0",
        "\t1",
        "٣",
    ]
    assert parse_texts(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_custom_date_formats_ignore_dst_transitions(spark):
    raw_df = table(
        spark,
        "observations",
        [observation(1, obs_ts="05.09.2021"), observation(2, obs_ts="31.09.2021")],
    )
    assert collect_column(
        clean(raw_df, CleaningRules(date_formats=("dd.MM.yyyy",))), "obs_ts"
    ) == [datetime(2021, 9, 5)]


def test_every_row_is_kept_or_rejected_with_a_reason(spark):
    overrides = [
        {
            "temp_min": -49.9,
            "temp_max": 59.9,
            "precip": -0.1,
            "wind_max": -1.0,
            "remark": None,
        },
        {"temp_min": -50.0},
        {"temp_max": 60.0, "precip": NAN},
        {"obs_ts": "n/a", "temp_mean": INF, "wind_max": None},
    ]
    raw_df = table(
        spark,
        "observations",
        [observation(seq, **values) for seq, values in enumerate(overrides, 1)],
    )
    assert clean(raw_df).select("seq", "precip", "wind_max").collect() == [
        (1, 0.0, -1.0)
    ]
    assert sorted(
        get_rejected_rows(raw_df).select("seq", "reason", "bad_columns").collect()
    ) == [
        (2, "out_of_range", "temp_min"),
        (3, "missing_reading", "temp_max,precip"),
        (4, "bad_date", "obs_ts,temp_mean,wind_max"),
    ]


def test_conform_schema_trims_headers_and_renames_and_casts_columns(spark):
    raw_df = spark.createDataFrame(
        [("2021-01-01", "1", "2", "x", 4, 5.0)],
        [f" {name} " for name in FILE_HEADER_ALIASES],
    )
    assert conform_schema(raw_df).first().asDict() == dict(
        zip(FILE_HEADER_ALIASES.values(), ["2021-01-01", 1.0, 2.0, None, 4.0, 5.0])
    )


def test_conform_schema_reports_all_missing_columns_in_one_error(spark):
    with pytest.raises(ValueError, match="seq, temp_mean, precip"):
        conform_schema(
            table(spark, "observations", []).drop("seq", "temp_mean", "precip"), ["seq"]
        )
