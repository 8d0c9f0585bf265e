"""Atomic multi-table appends and upserts on plain Parquet.

A commit writes its rows to new folders, then publishes a small numbered manifest listing every table's folders. Readers
use only the latest manifest, so a job that fails mid-commit has no visible effect and is safe to retry. Files are
never overwritten or deleted. Only one writer per store is supported at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squallcast.session import run_concurrently
from squallcast.sources.filesystem import exists, publish
from squallcast.sources.tables import read_json, write_json

# Compaction threshold: this many folders of one generation merge into one of the next; keyed tables are fully compacted.
# After a million commits, a reader scans fewer than 50 folders and each appended row has been rewritten at most 6 times.
MERGE_EVERY = 8


@dataclass(frozen=True)
class TableSpec:
    """A table's initial contents and its upsert ``keys``. A table without keys is append-only.

    Filters on the ``partition`` column use partition pruning. For a keyed table, it must be one of the keys.
    """

    initial: DataFrame
    keys: Sequence[str] = ()
    partition: str | None = None


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch by stream name and batch number."""

    stream: str
    number: int


class TableStore:
    """A set of named ``tables`` stored under ``base_path``. Jobs sharing a path need only declare the tables they use."""

    def __init__(self, base_path: str, **tables: TableSpec):
        self._folder, self._tables = base_path, tables
        self._spark = next(iter(tables.values())).initial.sparkSession
        self._commits = 0
        self._folders = {}
        self._batches = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, including those by other jobs. Uses exponential search to avoid listing all commits."""
        search_span = 1
        while not self._is_unused(self._commits + search_span - 1):
            search_span *= 2
        if num_new_commits := bisect_left(
            range(self._commits, self._commits + search_span), True, key=self._is_unused
        ):
            self._commits += num_new_commits
            manifest = read_json(self._spark, self._commit_file(self._commits - 1))
            self._folders, self._batches = manifest["folders"], manifest["batches"]

    def has(self, batch: BatchId) -> bool:
        """Return whether the batch is already committed. Streaming jobs use this to skip redelivered batches."""
        return batch.number <= self._batches.get(batch.stream, -1)

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        spec = self._tables[name]
        folders = list(self._folders.get(name, ()))
        if not folders:
            return spec.initial
        if not spec.keys or len(folders) == 1:
            return self._scan(name, folders)
        return _upsert(
            self._scan(name, folders[:1]), self._newest(name, folders[1:]), spec.keys
        )

    def commit(
        self, changes: Mapping[str, DataFrame], batch: BatchId | None = None
    ) -> None:
        """Atomically apply changes to one or more tables. Changes to a keyed table must not contain duplicate keys."""
        table_names = [
            name
            for name in self._tables
            if name in changes or name not in self._folders
        ]
        updated_folders = run_concurrently(
            self._spark,
            [partial(self._write, name, changes.get(name)) for name in table_names],
        )
        manifest = {
            "folders": self._folders | dict(zip(table_names, updated_folders)),
            "batches": self._batches | ({batch.stream: batch.number} if batch else {}),
        }
        temp_path = f"{self._folder}/_commits/draft-{uuid.uuid4().hex}"
        write_json(self._spark, temp_path, manifest)
        publish(self._spark, temp_path, self._commit_file(self._commits))
        self._commits, self._folders, self._batches = (
            self._commits + 1,
            manifest["folders"],
            manifest["batches"],
        )

    def _write(self, name: str, changes: DataFrame | None) -> dict[str, int]:
        """Write a table's changes, compacting earlier folders if needed. Return its folder-to-generation mapping."""
        spec, folders, generation = (
            self._tables[name],
            dict(self._folders.get(name, {})),
            0,
        )
        rows = (spec.initial.limit(0) if changes is None else changes).to(
            spec.initial.schema.toNullable()
        )
        if not folders or (spec.keys and len(folders) == MERGE_EVERY):
            rows, folders = _upsert(self.read(name), rows, spec.keys), {}
        while (
            not spec.keys
            and len(to_compact := [f for f in folders if folders[f] == generation])
            == MERGE_EVERY - 1
        ):
            rows, generation = (
                rows.unionByName(self._scan(name, to_compact)),
                generation + 1,
            )
            folders = {
                folder: gen
                for folder, gen in folders.items()
                if folder not in to_compact
            }
        new_folder = f"{self._commits:09d}-{uuid.uuid4().hex[:12]}"
        partition_cols = [spec.partition] if spec.partition else []
        output_df = (
            rows.hint("rebalance", *partition_cols)
            if partition_cols or generation
            else rows
        )
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{self._folder}/{name}/{new_folder}"
        )
        return folders | {new_folder: generation}

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        spec = self._tables[name]
        paths = [f"{self._folder}/{name}/{folder}" for folder in folders]
        reader = self._spark.read.schema(spec.initial.schema)
        # Spark's partition discovery supports only one root path per read.
        scans = (
            [reader.parquet(path) for path in paths]
            if spec.partition
            else [reader.parquet(*paths)]
        )
        return reduce(DataFrame.unionByName, scans)

    def _newest(self, name: str, folders: list[str]) -> DataFrame:
        """Deduplicate ``folders`` by key, keeping the row from the latest commit."""
        if len(folders) == 1:
            return self._scan(name, folders)
        commit_dfs = [
            self._scan(name, [folder]).withColumn("_commit", F.lit(folder))
            for folder in folders
        ]
        recency_rank = F.row_number().over(
            Window.partitionBy(*self._tables[name].keys).orderBy(F.desc("_commit"))
        )
        return (
            reduce(DataFrame.unionByName, commit_dfs)
            .withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_commit", "_age")
        )

    def _commit_file(self, number: int) -> str:
        return f"{self._folder}/_commits/{number:09d}.json"

    def _is_unused(self, number: int) -> bool:
        return not exists(self._spark, self._commit_file(number))


def _upsert(rows: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.unionByName(
        rows.join(changes, list(keys), "left_anti") if keys else rows
    )
