"""Validate uploaded CSV files and workbooks and read their rows by header name.

``parse_files`` distributes the files across tasks and parses them; the other functions consume its output.
"""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallcast.functions.parsing import parse_number, parse_time
from squallcast.operators.series import alias_columns
from squallcast.schema import (
    FILE_HEADER_ALIASES,
    READINGS,
    STATION_COL,
    require_columns,
)
from squallcast.sources.sheets import (
    Record,
    UnreadableFileError,
    parse_csv_records,
    parse_workbook_records,
)

ACCEPTED = "accepted"
VALIDATION_COLUMNS = (
    "file_id",
    STATION_COL,
    "file_name",
    "file_format",
    "verdict",
    "missing_headers",
)

_DATE_HEADER = next(
    header for header, column in FILE_HEADER_ALIASES.items() if column == "obs_ts"
)
_PARSED_SCHEMA = (
    "file_id bigint, station_id bigint, file_name string, file_format string, "
    "header array<string>, records_before bigint, records array<array<string>>"
)
_RECORDS_PER_CHUNK = 5_000
_CHUNKS_PER_BATCH = 16


def file_format() -> Column:
    """Infer csv or xlsx from the extension of ``file_name``, ignoring case. Other extensions yield null."""
    file_name = F.col("file_name")
    return F.when(file_name.rlike(r"(?i)\.csv\z"), "csv").when(
        file_name.rlike(r"(?i)\.xlsx\z"), "xlsx"
    )


def parse_files(uploads: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse each upload into ``file_format``, ``verdict``, ``missing_headers``, trimmed ``header`` and ``records``.

    The verdict is the first match among unsupported_format, unreadable, missing_columns and accepted.
    Corrupt files never fail the job. A large file is split into chunks, one per row, with ``records_before`` holding
    each chunk's zero-based record offset.
    """
    require_columns(uploads, ["file_id", STATION_COL, "file_name", "file_bytes"])
    files = uploads.select(
        "file_id",
        STATION_COL,
        "file_name",
        file_format().alias("file_format"),
        "file_bytes",
    )
    # Parsing costs far more per byte than scanning, so repartition first when there are fewer input files than cores.
    parallelism = uploads.sparkSession.sparkContext.defaultParallelism
    if 0 < len(uploads.inputFiles()) < parallelism:
        files = files.repartition(parallelism, "file_id")
    parsed_df = files.mapInArrow(
        partial(_parse_batches, with_records=with_records), _PARSED_SCHEMA
    )
    missing_headers = F.nullif(
        F.array_join(F.array_except(F.lit(list(FILE_HEADER_ALIASES)), "header"), ","),
        F.lit(""),
    )
    verdict = (
        F.when(F.col("file_format").isNull(), "unsupported_format")
        .when(F.col("header").isNull(), "unreadable")
        .when(missing_headers.isNotNull(), "missing_columns")
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumns(
        {"verdict": verdict, "missing_headers": missing_headers}
    )


def refused_files(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the rejected uploads with their verdict and raw content, for quarantining."""
    rejected_df = files.where(F.col("verdict") != ACCEPTED).select(*VALIDATION_COLUMNS)
    return rejected_df.join(uploads.select("file_id", "file_bytes"), "file_id")


def data_rows(files: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per record in the accepted files, without range checks or deduplication.

    Timestamps are parsed as ISO or with one of ``date_formats``. Unparseable values become null; ``obs_text`` keeps
    the raw timestamp string. ``extras`` maps each additional header to its value, omitting empty cells. For duplicate
    headers, the first occurrence is used.
    """
    header_to_column = {**FILE_HEADER_ALIASES, "remark": "remark"}
    index_cols = {
        f"_{column}_at": _header_index(F.lit(header))
        for header, column in header_to_column.items()
    }
    extra_indices = F.map_from_arrays(
        _extra_headers(), F.transform(_extra_headers(), _header_index)
    )
    records_df = (
        _filter_accepted(files)
        .withColumns({**index_cols, "_extras_at": extra_indices})
        .select("*", F.posexplode("records").alias("_at", "_cells"))
    )

    def get_cell(index: Column) -> Column:
        return F.nullif(F.get("_cells", index), F.lit(""))

    extras = F.transform_values("_extras_at", lambda _, index: get_cell(index))
    return records_df.select(
        "file_id",
        (F.col("records_before") + F.col("_at") + 1).alias("row_no"),
        STATION_COL,
        parse_time(get_cell(F.col("_obs_ts_at")), date_formats).alias("obs_ts"),
        *[
            parse_number(get_cell(F.col(f"_{name}_at"))).alias(name)
            for name in READINGS
        ],
        get_cell(F.col("_remark_at")).alias("remark"),
        F.col("file_name").alias("source_file"),
        get_cell(F.col("_obs_ts_at")).alias("obs_text"),
        F.map_filter(extras, lambda _, value: value.isNotNull()).alias("extras"),
    )


def summarize_dates(files: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Count ISO, ``date_formats`` and unparseable timestamps per accepted file, and report the earliest and latest."""
    is_iso = parse_time(F.col("obs_text")).isNotNull()
    counts = {
        "data_rows": F.count("*"),
        "standard_dates": F.count_if(is_iso),
        "local_dates": F.count_if(~is_iso & F.col("obs_ts").isNotNull()),
        "unread_dates": F.count_if(F.col("obs_ts").isNull()),
    }
    aggregations = {**counts, "first_ts": F.min("obs_ts"), "last_ts": F.max("obs_ts")}
    file_stats_df = (
        data_rows(files, date_formats)
        .groupBy("file_id")
        .agg(*alias_columns(aggregations))
    )
    accepted_df = (
        _filter_accepted(files)
        .where("records_before = 0")
        .select("file_id", STATION_COL, "file_name")
    )
    return accepted_df.join(file_stats_df, "file_id", "left").fillna(0, list(counts))


def count_extra_columns(files: DataFrame) -> DataFrame:
    """Count the distinct extra headers in each station's accepted files. Stations with none are omitted."""
    headers_df = _filter_accepted(files).select(
        STATION_COL, F.explode(_extra_headers()).alias("name")
    )
    return headers_df.groupBy(STATION_COL).agg(
        F.count_distinct("name").alias("extra_columns")
    )


def column_coverage(files: DataFrame) -> DataFrame:
    """Count, per station and header, the accepted files that have the column and the rows that populate it.

    Each file is also counted under a null column name. That row holds the station's totals, which are used to derive
    ``files_without`` and ``empty_rows``.
    """

    def count_non_empty(name: Column) -> Column:
        non_empty = F.filter(
            "records",
            lambda record: name.isNull() | (F.get(record, _header_index(name)) != ""),
        )
        return F.struct(name.alias("column_name"), F.size(non_empty).alias("filled"))

    column_names = F.array_append(
        F.array_remove(F.array_distinct("header"), ""), F.lit(None).cast("string")
    )
    counts_df = (
        _filter_accepted(files)
        .select(
            STATION_COL,
            "records_before",
            F.inline(F.transform(column_names, count_non_empty)),
        )
        .groupBy(STATION_COL, "column_name")
        .agg(
            F.count_if(F.col("records_before") == 0).alias("files_with"),
            F.sum("filled").alias("filled_rows"),
        )
    )
    station_window = Window.partitionBy(STATION_COL)
    return counts_df.select(
        STATION_COL,
        "column_name",
        F.col("column_name").isin(*FILE_HEADER_ALIASES).alias("is_required"),
        "files_with",
        (F.max("files_with").over(station_window) - F.col("files_with")).alias(
            "files_without"
        ),
        "filled_rows",
        (F.max("filled_rows").over(station_window) - F.col("filled_rows")).alias(
            "empty_rows"
        ),
    ).where(F.col("column_name").isNotNull())


def _filter_accepted(files: DataFrame) -> DataFrame:
    return files.where(F.col("verdict") == ACCEPTED)


def _header_index(header: Column) -> Column:
    """Return the zero-based index of a header in its file, or -1 if it is missing."""
    return (F.array_position("header", header) - 1).cast("int")


def _extra_headers() -> Column:
    return F.array_except("header", F.lit([*FILE_HEADER_ALIASES, ""]))


def _parse_batches(
    batches: Iterator[pa.RecordBatch], with_records: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = (
            (index, *chunk)
            for index, (fmt, content) in enumerate(
                zip(batch["file_format"], batch["file_bytes"])
            )
            for chunk in _parse_chunks(fmt.as_py(), content.as_py(), with_records)
        )
        for chunk_group in batched(chunks, _CHUNKS_PER_BATCH):
            indices, headers, records_before, records = zip(*chunk_group)
            yield (
                batch.drop_columns("file_bytes")
                .take(list(indices))
                .append_column("header", pa.array(headers, pa.list_(pa.string())))
                .append_column("records_before", pa.array(records_before, pa.int64()))
                .append_column(
                    "records", pa.array(records, pa.list_(pa.list_(pa.string())))
                )
            )


def _parse_chunks(
    fmt: str | None, content: bytes | None, with_records: bool
) -> Iterator[tuple[Record | None, int, tuple]]:
    """Yield at least one ``(header, record offset, records)`` chunk. The header is trimmed, or None if unreadable."""
    header, records = None, iter(())
    if fmt and content:
        with suppress(UnreadableFileError):
            records = iter(
                parse_csv_records(content)
                if fmt == "csv"
                else parse_workbook_records(content, _DATE_HEADER)
            )
            header = [name.strip() for name in next(records, [])]
    chunks = batched(filter(any, records) if with_records else (), _RECORDS_PER_CHUNK)
    yield header, 0, next(chunks, ())
    for chunk_index, chunk in enumerate(chunks, 1):
        yield header, chunk_index * _RECORDS_PER_CHUNK, chunk
