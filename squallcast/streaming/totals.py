"""Tables maintained by streaming aggregations. Partial aggregation mitigates station skew before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.functions.calendar import month_end
from squallcast.operators.cleaning import clean
from squallcast.operators.gate import EVENT_ORDER
from squallcast.operators.situations import with_status, nullify_invalid_values
from squallcast.schema import STATION_COL
from squallcast.sources.ledger import BatchId, TableStore, TableSpec
from squallcast.sources.scratch import stage
from squallcast.sources.tables import empty_table
from squallcast.streaming.job import StreamJob


class MonthlyRainfall(StreamJob):
    """Upsert row counts, wet row counts and total rainfall per station and month into ``months`` from raw observations.

    There is no watermark, so late rows always count toward their event-time month. State is one row per station-month.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        schema = "station_id bigint, month_end date, row_count bigint, wet_rows bigint, precip_total double"
        super().__init__(
            folder,
            TableStore(
                folder,
                months=TableSpec(
                    empty_table(spark, schema), [STATION_COL, "month_end"]
                ),
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_station_month = clean(stream).groupBy(
            STATION_COL, month_end(F.col("obs_ts")).alias("month_end")
        )
        return by_station_month.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("precip") > 0).alias("wet_rows"),
            F.sum("precip").alias("precip_total"),
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        self.ledger.commit({"months": rows}, batch)


class CurrentStatus(StreamJob):
    """Upsert each station's latest situation by event time into ``statuses``, graded against ``profiles``."""

    output_mode = "update"

    def __init__(self, folder: str, profiles: DataFrame):
        schema = (
            "station_id bigint, situation_id bigint, observed_at timestamp_ntz, live_score int, "
            "status string, colour string"
        )
        super().__init__(
            folder,
            TableStore(
                folder,
                statuses=TableSpec(
                    empty_table(profiles.sparkSession, schema), [STATION_COL]
                ),
            ),
        )
        self._profiles = stage(profiles)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*stream.columns), F.struct(*EVENT_ORDER))
        return (
            stream.groupBy(STATION_COL).agg(latest.alias("latest")).select("latest.*")
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        graded_df = with_status(
            nullify_invalid_values(rows).join(self._profiles, STATION_COL, "left")
        )
        self.ledger.commit({"statuses": graded_df}, batch)
