"""Run the weather-warning jobs from the command line."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from squallcast.operators.cleaning import CleaningRules
from squallcast.operators.settings import RunSettings
from squallcast.plans import dispatch, layout
from squallcast.plans.baseline import build_baseline
from squallcast.plans.end_to_end import run_files
from squallcast.plans.incremental import merge_corrections, refresh_processed
from squallcast.plans.monitor import (
    load_processed,
    monitor_saved_model,
    load_station_profiles,
)
from squallcast.plans.prepare import prepare_files, prepare_table
from squallcast.plans.train import train
from squallcast.queries import catalog
from squallcast.schema import STATION_COL, TABLE_SCHEMAS
from squallcast.session import get_session
from squallcast.sources.alert_store import AlertStore
from squallcast.sources.tables import (
    empty_table,
    read_input_table,
    write_csv,
    write_table,
)
from squallcast.streaming.job import MAX_BATCH_BYTES
from squallcast.streaming.launch import STREAMS, start_stream

# Help text for the optional input tables, each a Parquet table or a CSV file.
_TABLE_HELP = {
    "stations": "each station's limits and report period",
    "alert_states": "the gate's memory from before the first run",
    "scenarios": "what-if readings to try on every station",
}
_DATE_FORMAT_HELP = (
    "a form of date to accept besides ISO, such as dd.MM.yyyy; may be repeated"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its summary."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        summary_df = options.job(get_session(), options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{error}\n")
    if summary_df is not None:
        summary_df.show(truncate=24)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="squallcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *tables: str, input_nargs: int | str | None = "+"
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if input_nargs:
            subparser.add_argument(
                "--input", nargs=input_nargs, required=True, metavar="PATH"
            )
        subparser.add_argument("--output", required=True, metavar="FOLDER")
        for table in tables:
            subparser.add_argument(
                f"--{table.replace('_', '-')}", metavar="TABLE", help=_TABLE_HELP[table]
            )
        return subparser

    run_parser = add_command("run", _run_training_pipeline, "stations", "alert_states")
    run_parser.add_argument(
        "--monitor", action="store_true", help="monitor with the winner afterwards"
    )
    files_parser = add_command("prepare-files", _prepare_from_files)
    table_parser = add_command("prepare", _prepare_from_tables)
    table_parser.add_argument(
        "--single-series", action="store_true", help="treat all stations as one series"
    )
    for subparser in (files_parser, table_parser):
        subparser.add_argument(
            "--keep-sparse-rows",
            action="store_true",
            help="keep rows with gaps in extra columns",
        )
    add_command("export", _export_processed, input_nargs=None)
    add_command("refresh", _refresh_processed)
    add_command("merge", _merge)
    add_command("train", _train)
    monitor_parser = add_command(
        "monitor",
        _monitor_stations,
        "stations",
        "alert_states",
        "scenarios",
        input_nargs=None,
    )
    dispatch_parser = add_command(
        "dispatch", _dispatch_alerts, "stations", "alert_states"
    )
    dispatch_parser.add_argument(
        "--rearm",
        action="store_true",
        help="alert each time a station turns red, not just once",
    )
    add_command("judge", _score_and_alert, "stations", "alert_states")
    add_command("baseline", _build_baseline, "stations")
    stream_parser = add_command(
        "stream", _run_stream, "stations", "alert_states", input_nargs=1
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "1 minute" or so',
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="bytes of a backlog per batch",
    )
    for subparser in (run_parser, files_parser, table_parser, stream_parser):
        subparser.add_argument(
            "--date-format",
            action="append",
            default=[],
            metavar="PATTERN",
            help=_DATE_FORMAT_HELP,
        )
    for subparser in (run_parser, monitor_parser):
        overrides = subparser.add_argument_group(
            "settings for all stations, in place of their own"
        )
        overrides.add_argument("--precip-limit", type=float, metavar="MM")
        overrides.add_argument("--prob-limit", type=float, metavar="PROBABILITY")
        overrides.add_argument("--score-limit", type=int, metavar="POINTS")
        overrides.add_argument(
            "--period", nargs=2, type=date.fromisoformat, metavar=("START", "END")
        )
    query_parser = add_command("query", _run_query, input_nargs=None)
    query_parser.add_argument("name", choices=sorted(catalog()), metavar="NAME")
    query_parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds <table>.parquet for each input table",
    )
    return parser


def _run_training_pipeline(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read CSV files and workbooks, compare the models and save the best one."""
    optional_dfs = _read_optional_table(
        spark, options, "stations"
    ), _read_optional_table(spark, options, "alert_states")
    run_kwargs = {"rules": _rules(options), "run": _build_run_settings(options)}
    result = run_files(
        spark,
        options.input,
        options.output,
        options.monitor,
        *optional_dfs,
        **run_kwargs,
    )
    return (
        result.leaderboard.orderBy("place")
        if result.statuses is None
        else _select_key_metrics(result.statuses)
    )


def _prepare_from_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the processed table from CSV files and workbooks."""
    return _summarize_row_counts(
        prepare_files(
            spark,
            options.input,
            options.output,
            not options.keep_sparse_rows,
            _rules(options),
        )
    )


def _prepare_from_tables(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the processed table from tables of observations."""
    keys = () if options.single_series else (STATION_COL,)
    strict = not options.keep_sparse_rows
    return _summarize_row_counts(
        prepare_table(
            spark, options.input, options.output, keys, strict, _rules(options)
        )
    )


def _export_processed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the stored processed table as CSV."""
    processed_df = load_processed(spark, options.output)
    write_csv(processed_df, f"{options.output}/{layout.EXPORT}")
    return _summarize_row_counts(processed_df)


def _refresh_processed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a processed table with new and late-arriving observations."""
    incoming_df = read_input_table(spark, options.input, "observations")
    return (
        refresh_processed(incoming_df, f"{options.output}/{layout.REFRESHED}")
        .groupBy("change_kind")
        .count()
    )


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert resent and corrected observations into a table with one row per station and time."""
    incoming_df = read_input_table(spark, options.input, "observations")
    return merge_corrections(
        incoming_df, f"{options.output}/{layout.MERGED}"
    ).selectExpr("count(*) AS readings")


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare the models on tables of observations and save the best one."""
    return train(spark, options.input, options.output).orderBy("place")


def _monitor_stations(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report on every station with the saved model and send red alerts."""
    optional_dfs = _read_optional_table(
        spark, options, "stations"
    ), _read_optional_table(spark, options, "alert_states")
    scenarios_df = (
        _read_optional_table(spark, options, "scenarios") if options.scenarios else None
    )
    return _select_key_metrics(
        monitor_saved_model(
            spark,
            options.output,
            *optional_dfs,
            scenarios_df,
            _build_run_settings(options),
        )
    )


def _dispatch_alerts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Classify a table of situations against historical thresholds and send red alerts."""
    situations_df = read_input_table(spark, options.input, "situations")
    profiles_df = load_station_profiles(
        spark, options.output, _read_optional_table(spark, options, "stations")
    )
    store = AlertStore(
        f"{options.output}/{layout.ALERTS}",
        _read_optional_table(spark, options, "alert_states"),
    )
    send_alerts = dispatch.send_red_turns if options.rearm else dispatch.send_first_reds
    send_alerts(situations_df, profiles_df, store)
    return store.outbox().drop("body")


def _score_and_alert(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score a table of situations with the saved model and send red alerts."""
    optional_dfs = _read_optional_table(
        spark, options, "stations"
    ), _read_optional_table(spark, options, "alert_states")
    scored_df = dispatch.dispatch_model_alerts(
        read_input_table(spark, options.input, "situations"),
        options.output,
        *optional_dfs,
    )
    return write_table(scored_df, f"{options.output}/{layout.LIVE_VERDICTS}")


def _build_baseline(spark: SparkSession, options: Namespace) -> None:
    """Build the thresholds and the model that the live stream uses to score observations."""
    history_df = read_input_table(spark, options.input, "observations")
    if not build_baseline(
        history_df, _read_optional_table(spark, options, "stations"), options.output
    ):
        raise ValueError(
            "The history needs both normal and extreme rows to train a model"
        )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job on the files that land in a folder."""
    optional_dfs = _read_optional_table(
        spark, options, "stations"
    ), _read_optional_table(spark, options, "alert_states")
    stream_args = options.every, _rules(options), options.batch_bytes
    start_stream(
        spark, options.name, *options.input, options.output, *optional_dfs, *stream_args
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query and store its result."""
    query = catalog()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, options.data, options.output)
        if accepts_output_dir
        else query(spark, options.data)
    )
    return write_table(result_df, f"{options.output}/{options.name}")


def _rules(options: Namespace) -> CleaningRules:
    return CleaningRules(date_formats=tuple(options.date_format))


def _build_run_settings(options: Namespace) -> RunSettings:
    return RunSettings(
        options.precip_limit, options.prob_limit, options.score_limit, options.period
    )


def _read_optional_table(
    spark: SparkSession, options: Namespace, name: str
) -> DataFrame:
    path = getattr(options, name)
    return (
        read_input_table(spark, path, name)
        if path
        else empty_table(spark, TABLE_SCHEMAS[name])
    )


def _summarize_row_counts(processed_df: DataFrame) -> DataFrame:
    return processed_df.selectExpr(
        "count(*) AS processed_rows", "sum(is_extreme) AS extreme_rows"
    )


def _select_key_metrics(statuses_df: DataFrame) -> DataFrame:
    metric_cols = (
        "probability_pct",
        "precip",
        "wind_max",
        "live_score",
        "extreme_events",
        "status",
        "alert_sent",
    )
    return statuses_df.select(STATION_COL, "obs_ts", *metric_cols)
