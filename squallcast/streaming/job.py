"""Shared streaming infrastructure: checkpointing, idempotent micro-batch commits and replay of stored rows."""

import math
from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from squallcast.session import cached
from squallcast.sources.ledger import BatchId, TableStore
from squallcast.sources.scratch import short_lived, create_temp_folder
from squallcast.sources.tables import read_json

# A backlog is processed in micro-batches of this size. Excess data is deferred to the next batch, never dropped.
MAX_BATCH_BYTES = 8 << 30
_MAX_REPLAYED_ROWS = 200_000_000


class StreamJob(ABC):
    """Base streaming job that checkpoints under ``folder`` and keeps its output and extra state in a ``TableStore``.

    Each micro-batch is a single commit tagged with the query ID and batch number, which makes writes idempotent. After
    a restart, Spark replays the unfinished batch, and it is skipped if it was already committed.
    """

    output_mode = "append"

    def __init__(self, folder: str, ledger: TableStore):
        self.folder = folder
        self.ledger = ledger

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        It processes the available data and stops, or keeps running if ``trigger_interval`` (e.g. "1 minute") is set.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.take)
            .trigger(**trigger)
            .start()
        )

    def take(self, rows: DataFrame, batch_number: int) -> None:
        batch = BatchId(
            read_json(rows.sparkSession, f"{self.folder}/checkpoint/metadata")["id"],
            batch_number,
        )
        with cached(rows), short_lived(rows.sparkSession):
            # Spark commits its state stores only once a batch is fully consumed, so count even batches that are skipped.
            has_rows = rows.count() > 0
            self.ledger.refresh()
            while has_rows and not self.ledger.has(batch):
                try:
                    self.apply(rows, batch)
                except FileExistsError:
                    # Commit conflict with a concurrent batch job: refresh and retry against the latest state.
                    self.ledger.refresh()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        """Commit the prepared rows of one micro-batch to the table store."""


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they land in ``folder``, oldest first and about ``batch_bytes`` per trigger."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay(
    rows: DataFrame, job: StreamJob, arrival: str = "received_at", batches: int = 2
) -> None:
    """Replay a stored table through a new job, split into roughly equal micro-batches on the ``arrival`` timestamp.

    ``batches`` is the minimum number of batches; large tables use more. The job stops after each batch and resumes
    from its checkpoint for the next.
    """
    spark = rows.sparkSession
    arrival_ts = F.col(arrival)
    landing_dir = create_temp_folder(spark, "landing")
    batches = max(batches, math.ceil(rows.count() / _MAX_REPLAYED_ROWS))
    quantiles = [(batch + 1) / batches for batch in range(batches)]
    upper_bounds = (
        rows.agg(
            F.percentile_approx(arrival_ts, quantiles, 50 * batches).cast(
                "array<string>"
            )
        ).first()[0]
        or []
    )
    split_points = [F.lit(bound).cast("timestamp_ntz") for bound in upper_bounds[:-1]]
    for lower, upper in pairwise([F.lit(None), *split_points, F.lit(None)]):
        in_range = (lower.isNull() | (arrival_ts > lower)) & (
            upper.isNull() | (arrival_ts <= upper)
        )
        rows.where(in_range).write.mode("append").parquet(landing_dir)
        # The files within a time range are not ordered by arrival, so they must be read as a single micro-batch.
        job.start(
            read_stream(spark, landing_dir, rows.schema, batch_bytes=None)
        ).awaitTermination()
