"""Build the fixed baseline that the live observation stream is evaluated against."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.functions.numeric import indicator
from squallcast.operators.continuation import get_lookback_rows
from squallcast.operators.features import with_features
from squallcast.operators.labels import (
    LABEL_QUANTILES,
    is_complete_row,
    prepare_observations,
    with_labels,
    with_thresholds,
)
from squallcast.operators.series import Series
from squallcast.operators.settings import build_station_profiles
from squallcast.operators.situations import LIVE_READINGS
from squallcast.plans import layout
from squallcast.plans.train import train_one
from squallcast.schema import OBSERVATION_ORDER, STATION_COL, WARM_UP_ROWS
from squallcast.session import run_concurrently
from squallcast.sources.scratch import stage
from squallcast.sources.tables import write_table


def build_baseline(history: DataFrame, stations: DataFrame, output_dir: str) -> bool:
    """Build and save a model and each station's label thresholds, profile and lookback rows from raw observations.

    Returns False if no model could be trained because a class is missing from the training set.
    """
    prepared_df = stage(
        _prepare_baseline_rows(
            prepare_observations(history.drop("received_at"), keep_extras=False)
        )
    )
    examples_df = prepared_df.where(is_complete_row()).withColumn(
        "row_pos", F.col("finished_pos")
    )
    readings = Series.of(
        examples_df.select(STATION_COL, *OBSERVATION_ORDER, *LIVE_READINGS)
    )
    tables = {
        layout.LABEL_THRESHOLDS: prepared_df.where("row_pos = 1").select(
            STATION_COL, "thresholds.*"
        ),
        layout.PROFILES: build_station_profiles(readings, stations),
        layout.RECENT_ROWS: get_lookback_rows(
            prepared_df.where(F.col("row_pos") > F.col("clean_rows") - WARM_UP_ROWS)
        ),
    }
    write_jobs = [
        partial(write_table, df, f"{output_dir}/{subdir}")
        for subdir, df in tables.items()
    ]
    is_trained, *_ = run_concurrently(
        history.sparkSession, [partial(train_one, examples_df, output_dir), *write_jobs]
    )
    return is_trained


def _prepare_baseline_rows(observations: Series) -> DataFrame:
    """Label all clean rows and add the columns needed by every baseline output, so preparation runs only once.

    ``thresholds`` is set on each station's first row. ``finished_pos`` and ``station_rows`` count processed rows only.
    """
    thresholds = F.when(F.col("row_pos") == 1, F.struct(*LABEL_QUANTILES))
    return (
        with_labels(
            with_thresholds(with_features(observations)).with_columns(
                {"thresholds": thresholds}
            )
        )
        .with_running_sums({"finished_pos": indicator(is_complete_row())})
        .with_aggregates(
            {"clean_rows": F.count("*"), "station_rows": F.count_if(is_complete_row())}
        )
        .rows
    )
