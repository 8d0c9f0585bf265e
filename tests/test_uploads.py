"""Tests for parsing uploaded files. All files are synthetic, and many are deliberately malformed."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squallcast.queries import intake
from squallcast.schema import FILE_HEADER_ALIASES, READINGS
from squallcast.sources.deliveries import read_files
from squallcast.sources.sheets import (
    UnreadableFileError,
    parse_csv_records,
    parse_workbook_records,
)
from squallcast.sources.uploads import column_coverage, data_rows, parse_files
from tests.samples import HEADER, upload, workbook, write_tables
from tests.support import collect_column, table

VALUE_COLUMNS = ("row_no", "obs_ts", *READINGS, "remark")


def parse_uploads(spark, *uploads):
    return parse_files(table(spark, "uploads", list(uploads)))


def values(spark, file_name, content):
    return sorted(
        data_rows(parse_uploads(spark, upload(1, file_name, content)))
        .select(*VALUE_COLUMNS)
        .collect()
    )


def test_validates_uploads_and_quarantines_rejected_files(spark, tmp_path):
    xlsx_bytes = workbook([list(FILE_HEADER_ALIASES)])
    all_columns = ",".join(FILE_HEADER_ALIASES)
    cases = [
        ("a.CSV", "﻿" + HEADER.replace(",", " ,\t"), "csv", "accepted", None),
        ("a.Xlsx", xlsx_bytes, "xlsx", "accepted", None),
        ("a.csv.bak", HEADER, None, "unsupported_format", None),
        ("csv", None, None, "unsupported_format", None),
        ("a.csv", None, "csv", "unreadable", None),
        ("a.csv", b"", "csv", "unreadable", None),
        ("a.csv", HEADER.encode("utf-16"), "csv", "unreadable", None),
        ("a.csv", HEADER.encode() + b"\n\xc8", "csv", "unreadable", None),
        ("a.xlsx", xlsx_bytes[:-30], "xlsx", "unreadable", None),
        ("a.xlsx", HEADER, "xlsx", "unreadable", None),
        (
            "a.csv",
            HEADER.replace("data", "DATA")[:-1],
            "csv",
            "missing_columns",
            "data,cant_precipitatii",
        ),
        ("a.csv", "\n" + HEADER, "csv", "missing_columns", all_columns),
        ("a.xlsx", workbook([]), "xlsx", "missing_columns", all_columns),
    ]
    uploads = [
        upload(file_id, name, content)
        for file_id, (name, content, *_) in enumerate(cases)
    ]
    validation_df = intake.validate_uploads(
        spark, write_tables(tmp_path, uploads=uploads), tmp_path / "out"
    )
    assert [row[3:] for row in validation_df.orderBy("file_id").collect()] == [
        case[2:] for case in cases
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine/files"))
    assert collect_column(quarantine_df, "file_bytes", "file_id") == [
        row["file_bytes"] for row in uploads[2:]
    ]


def test_csv_columns_are_mapped_by_header(spark):
    text = (
        "remark, cant_precipitatii,data,temp_aer_max,temp_aer_medie,temp_aer_min,viteza_vant_max,data\r\n"
        '"a,""b""\r\nc",5,2021-01-01,3,2,1,4,ignored,beyond\r\n'
        "\n,,,\n"
        'lone\rreturn,"3,5",n/a,NaN, 2e1 \n'
        " "
    )
    assert values(spark, "a.csv", text) == [
        (1, datetime(2021, 1, 1), 1.0, 2.0, 3.0, 4.0, 5.0, 'a,"b"\r\nc'),
        (2, None, None, 20.0, None, None, None, "lone\rreturn"),
        (3, None, None, None, None, None, None, " "),
    ]


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize(("from_1904", "new_year"), [(False, 44197), (True, 42735)])
def test_parses_all_workbook_cell_types(spark, shared, from_1904, new_year):
    rich_text_cell = (
        "inlineStr",
        "<is><r><t>a</t></r><r><t>_x000D_b</t></r><rPh><t>hint</t></rPh></is>",
    )
    rows = [
        [*FILE_HEADER_ALIASES, " remark"],
        [
            new_year + 0.4999999,
            1,
            None,
            "3",
            ("e", "<v>#N/A</v>"),
            1.5e-7,
            rich_text_cell,
        ],
        [None, ("e", "<v>#N/A</v>"), ""],
        [
            " 2021-01-02 ",
            ("str", "<f>1+1</f><v>2</v>"),
            ("b", "<v>1</v>"),
            None,
            None,
            None,
            " <x> ",
        ],
        [str(new_year)],
        [1e30],
    ]
    assert values(spark, "a.xlsx", workbook(rows, shared, from_1904)) == [
        (1, datetime(2021, 1, 1, 12), 1.0, None, 3.0, None, 1.5e-7, "a\rb"),
        (2, datetime(2021, 1, 2), 2.0, None, None, None, None, " <x> "),
        (3, *[None] * 7),
        (4, *[None] * 7),
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text('a,"\r\n é'), min_size=1), max_size=5))
def test_csv_round_trip_preserves_records(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert list(parse_csv_records(buffer.getvalue().encode())) == records


def test_corrupted_workbook_parses_unchanged_or_raises_unreadable_error():
    xlsx_bytes = workbook([list(FILE_HEADER_ALIASES), [44197, 1, 2, 3, 4, 5]])
    for offset in range(len(xlsx_bytes)):
        for bit_mask in (0x01, 0x04, 0x06, 0xFF):
            corrupted = (
                xlsx_bytes[:offset]
                + bytes([xlsx_bytes[offset] ^ bit_mask])
                + xlsx_bytes[offset + 1 :]
            )
            try:
                assert parse_workbook_records(
                    corrupted, "data"
                ) == parse_workbook_records(xlsx_bytes, "data")
            except UnreadableFileError:
                continue


def test_column_coverage_counts_files_without_the_column(spark):
    files_df = parse_uploads(
        spark,
        upload(1, "a.csv", f"{HEADER},remark,,remark\nx,,,,,, ,y,z\nx,,,,,,,y,z"),
        upload(2, "b.csv", f"{HEADER},humidity"),
        upload(3, "c.xlsx", workbook([list(FILE_HEADER_ALIASES), [None, 1]])),
        upload(4, "d.csv", "other\n1"),
    )
    coverage = {row.column_name: row[2:] for row in column_coverage(files_df).collect()}
    assert set(coverage) == {*FILE_HEADER_ALIASES, "remark", "humidity"}
    assert coverage["data"] == (True, 3, 0, 2, 1)
    assert coverage["remark"] == (False, 1, 2, 1, 2)
    assert coverage["humidity"] == (False, 1, 2, 0, 3)


def test_large_file_is_read_in_chunks_and_counted_once(spark):
    row_nums = range(1, 12_001)
    text = "\n\n".join([HEADER, *(f"2021-01-01,{row_num}" for row_num in row_nums)])
    xlsx_bytes = workbook(
        [list(FILE_HEADER_ALIASES), *([44197, row_num] for row_num in row_nums)]
    )
    files_df = parse_uploads(
        spark, upload(1, "a.csv", text), upload(2, "a.xlsx", xlsx_bytes)
    )
    assert files_df.count() == 6
    assert (
        collect_column(
            data_rows(files_df).where("row_no = temp_min"),
            "row_no",
            "file_id",
            "row_no",
        )
        == [*row_nums] * 2
    )
    assert column_coverage(files_df).where("column_name = 'data'").first()[3:] == (
        2,
        0,
        24_000,
        0,
    )


def test_files_read_by_path_have_station_id_and_validation_status(spark, tmp_path):
    station_dir = tmp_path / "station_id=7"
    station_dir.mkdir()
    (station_dir / "ceață 100%+.csv").write_text(HEADER)
    (station_dir / "empty file.csv").touch()
    (station_dir / ".late").mkdir()
    for path in (
        station_dir / "_x.csv",
        station_dir / ".late/[a].csv",
        tmp_path / "notes.txt",
    ):
        path.write_text(HEADER)
    files_df = parse_files(
        read_files(spark, [station_dir, station_dir / "_x.csv", tmp_path / "notes.txt"])
    )
    assert sorted(files_df.select("file_name", "station_id", "verdict").collect()) == [
        ("[a].csv", 7, "accepted"),
        ("_x.csv", 7, "accepted"),
        ("ceață 100%+.csv", 7, "accepted"),
        ("empty file.csv", 7, "unreadable"),
        ("notes.txt", 0, "unsupported_format"),
    ]


def test_error_lists_all_missing_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="one.csv.*two.csv"):
        read_files(spark, [tmp_path, tmp_path / "one.csv", tmp_path / "two.csv"])


def test_csv_and_workbook_row_counts_match_column_coverage(spark, small_dir):
    df = intake.read_csv_uploads(spark, small_dir).union(
        intake.read_workbook_uploads(spark, small_dir)
    )
    counts_df = (
        df.groupBy("station_id")
        .agg({"remark": "count"})
        .join(df.groupBy("station_id").count(), "station_id")
    )
    coverage_df = intake.union_column_coverage(spark, small_dir).where(
        "column_name = 'remark' AND filled_rows > 0"
    )
    expected = [
        (row.station_id, row.filled_rows, row.filled_rows + row.empty_rows)
        for row in coverage_df.collect()
    ]
    assert expected and sorted(row for row in counts_df.collect() if row[1]) == sorted(
        expected
    )
