"""Ingest uploaded files incrementally as they arrive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squallcast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    get_rejected_rows,
)
from squallcast.operators.skew import MAX_BROADCAST_ROWS
from squallcast.session import cached
from squallcast.sources.deliveries import list_files, load_files
from squallcast.sources.ledger import BatchId, TableStore, TableSpec
from squallcast.sources.scratch import short_lived, stage
from squallcast.sources.tables import empty_table
from squallcast.sources.uploads import data_rows, parse_files, refused_files
from squallcast.streaming.job import MAX_BATCH_BYTES, StreamJob

_ROW_SCHEMA = (
    "file_id bigint, row_no bigint, station_id bigint, obs_ts timestamp_ntz, temp_min double, temp_mean double, "
    "temp_max double, wind_max double, precip double, source_file string"
)
_SCHEMAS = {
    "taken_files": "file_id bigint",
    "clean_rows": _ROW_SCHEMA,
    "rejected_rows": f"{_ROW_SCHEMA}, obs_text string, reason string, bad_columns string",
    "refused_files": (
        "file_id bigint, station_id bigint, file_name string, file_format string, verdict string, "
        "missing_headers string, file_bytes binary"
    ),
}


class UploadIngest(StreamJob):
    """Validate, parse and clean a stream of uploads, processing each ``file_id`` exactly once.

    Writes ``clean_rows``, the quarantine tables ``rejected_rows`` and ``refused_files``, and ``taken_files``, which
    tracks the IDs of all processed files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        table_specs = {
            name: TableSpec(empty_table(spark, schema))
            for name, schema in _SCHEMAS.items()
        }
        super().__init__(folder, TableStore(folder, **table_specs))
        self._rules = rules

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        # Detect new files by ID alone, so deduplication only shuffles the contents of files repeated within a batch.
        new_ids_df = stage(self._untaken(rows.groupBy("file_id").count()))
        new_df = rows.join(
            (
                F.broadcast(new_ids_df)
                if new_ids_df.count() <= MAX_BROADCAST_ROWS
                else new_ids_df
            ),
            "file_id",
        )
        self._take_in(
            new_df.where("count = 1").union(
                new_df.where("count > 1").dropDuplicates(["file_id"])
            ),
            batch,
        )

    def _untaken(self, files: DataFrame) -> DataFrame:
        return files.join(self.ledger.read("taken_files"), "file_id", "left_anti")

    def _take_in(self, uploads: DataFrame, batch: BatchId | None = None) -> None:
        with cached(parse_files(uploads)) as parsed_df:
            rows = data_rows(parsed_df, self._rules.date_formats)
            updates = {
                "taken_files": parsed_df.where("records_before = 0"),
                "clean_rows": clean(rows, self._rules),
                "rejected_rows": get_rejected_rows(rows, self._rules),
                "refused_files": refused_files(parsed_df, uploads),
            }
            self.ledger.commit(updates, batch)


class FolderIngest(UploadIngest):
    """Ingest the files that appear under ``landing``, regardless of name or size.

    A rate source acts as the polling timer. Each trigger lists the directory and ingests the new files, about
    ``batch_bytes`` per commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing: str,
        rules: CleaningRules = DEFAULT_RULES,
        batch_bytes: int = MAX_BATCH_BYTES,
    ):
        super().__init__(spark, folder, rules)
        self._spark = spark
        self._landing = landing
        self._batch_bytes = batch_bytes

    def watch(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Ingest the available files and stop, or keep polling if ``trigger_interval`` is set."""
        return self.start(
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load(),
            trigger_interval,
        )

    def take(self, rows: DataFrame, batch_number: int) -> None:
        with short_lived(self._spark):
            self.ledger.refresh()
            new_files_df = stage(self._untaken(list_files(self._spark, self._landing)))
            num_files, total_bytes = new_files_df.agg(
                F.count("*"), F.zeroifnull(F.sum(F.col("size") + 1))
            ).first()
            num_buckets = min(num_files, math.ceil(total_bytes / self._batch_bytes))
            for bucket in range(num_buckets):
                with cached(
                    load_files(
                        new_files_df.where(
                            F.pmod("file_id", F.lit(num_buckets)) == bucket
                        )
                    )
                ) as uploads:
                    self._take_in(uploads)
