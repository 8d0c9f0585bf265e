"""Compute lags, rolling statistics and wet streaks incrementally for streaming observations."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from squallcast.operators.cleaning import clean
from squallcast.operators.continuation import (
    RECENT_SCHEMA,
    compute_incremental_features,
    get_lookback_rows,
)
from squallcast.schema import READINGS, STATION_COL, TABLE_SCHEMAS, WINDOW_FEATURES
from squallcast.sources.ledger import BatchId, TableStore, TableSpec
from squallcast.sources.tables import empty_table
from squallcast.streaming.job import StreamJob


class WindowFeatures(StreamJob):
    """Append one row per clean observation to ``features``, in arrival order. Written rows are never updated.

    Out-of-order rows, whose event time precedes that of an earlier arrival, go to ``late_rows`` and are excluded from
    all windows. The state table, ``recent``, holds each station's last 14 accepted rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        empty_df = empty_table(spark, TABLE_SCHEMAS["processed"])
        ledger = TableStore(
            folder,
            features=TableSpec(
                empty_df.select("seq", STATION_COL, "obs_ts", *WINDOW_FEATURES)
            ),
            late_rows=TableSpec(
                self.prepare(empty_table(spark, TABLE_SCHEMAS["observations"]))
            ),
            recent=TableSpec(empty_table(spark, RECENT_SCHEMA), [STATION_COL]),
        )
        super().__init__(folder, ledger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean(stream).select(
            "seq", STATION_COL, "obs_ts", *READINGS, "received_at"
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        with ExitStack() as cache_stack:
            accepted, late_df = compute_incremental_features(
                rows, self.ledger.read("recent"), cache_stack
            )
            features_df = accepted.rows
            updates = {
                "features": features_df.where("turn = 0"),
                "late_rows": late_df,
                "recent": get_lookback_rows(features_df),
            }
            self.ledger.commit(updates, batch)
