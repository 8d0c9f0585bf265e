"""Exact deduplication using Grace hashing.

Texts are hash-partitioned, first by Spark's shuffle and then recursively into spill files within each task, until the
distinct texts of a partition fit in an open-addressing hash table. The table compares full contents, so a hash
collision never merges two different texts.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squallcast.llm.batches import map_rows
from squallcast.llm.storage import materialize
from squallcast.sources.filesystem import resolve_arrow_path
from squallcast.sources.scratch import create_temp_folder

MAX_HASH_TABLE_BYTES = 32 << 20

_SPILL_FAN_OUT = 16
# Memory overhead per hash table entry, excluding the text itself.
_ENTRY_BYTES = 160
# Each spilled record has a header (document ID, fingerprint, content length) followed by the content.
_SPILL_HEADER_FORMAT = "<qqq"

Record = tuple[int, int, bytes]


def find_exact_duplicates(
    docs: DataFrame,
    fold_ascii_case: bool = False,
    keep_largest: bool = False,
    table_bytes: int = MAX_HASH_TABLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the canonical ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Each duplicate group keeps its smallest ``doc_id``, or its largest if ``keep_largest`` is set. ``fold_ascii_case``
    lowercases A-Z before texts are compared and hashed. ``table_bytes`` limits the size of a task's hash table; a text
    that exceeds the limit gets its own table.

    A map-side combine emits each text once per hash table, so a heavily duplicated text is neither shuffled in bulk
    nor concentrated in a single task.

    Null and empty texts are treated as equal. Rows with a null ``doc_id`` are dropped. Duplicate rows each count toward
    ``group_size`` and get the same result. Other columns are ignored, and empty input produces no rows.
    """
    spill_root = create_temp_folder(docs.sparkSession, "spill")
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", content.alias("content")
    )

    def combine_duplicates(rows: Iterator[tuple]) -> Iterator[tuple]:
        table = ContentHashTable(table_bytes)
        for doc_id, text in rows:
            text = text.lower() if fold_ascii_case else text
            record = doc_id, xxhash.xxh3_64_intdigest(text) >> 1, text
            existing_id = table.find(record)
            if existing_id is None:
                if not table.has_room(record):
                    table = ContentHashTable(table_bytes)
                table.add(record)
            yield doc_id, record[1], doc_id if existing_id is None else existing_id, (
                text if existing_id is None else None
            )

    def resolve_canonical_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Rows without content are sorted first and passed through.
        for doc_id, fingerprint, representative_id, text in rows:
            if text is not None:
                break
            yield doc_id, fingerprint, representative_id, None, None
        else:
            return
        records = chain(
            [(doc_id, fingerprint, text)], ((row[0], row[1], row[3]) for row in rows)
        )
        filesystem, root = resolve_arrow_path(spill_root)
        for (doc_id, fingerprint, text), canonical_id in assign_canonical_ids(
            records, table_bytes, filesystem, root
        ):
            yield doc_id, fingerprint, doc_id, canonical_id, hashlib.sha256(
                text
            ).digest()

    combined = map_rows(
        texts,
        combine_duplicates,
        "doc_id long, fingerprint long, delegate long, content binary",
    )
    has_text = F.col("content").isNotNull()
    partitioned = combined.repartition(
        F.when(has_text, F.col("fingerprint")).otherwise(F.col("doc_id"))
    )
    schema = "doc_id long, fingerprint long, delegate long, leader long, digest binary"
    id_mapping = materialize(
        map_rows(
            partitioned.sortWithinPartitions(has_text), resolve_canonical_ids, schema
        )
    )

    keep_id_agg = F.max if keep_largest else F.min
    group_window = Window.partitionBy("fingerprint", "leader")
    representatives = (
        id_mapping.groupBy("fingerprint", "delegate")
        .agg(
            keep_id_agg("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            F.max("leader").alias("leader"),
            F.max("digest").alias("digest"),
        )
        .withColumns(
            {
                "keep_id": keep_id_agg("keep_id").over(group_window),
                "group_size": F.sum("group_size").over(group_window),
            }
        )
    )
    return (
        id_mapping.select("doc_id", "fingerprint", "delegate")
        .join(representatives, ["fingerprint", "delegate"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


class ContentHashTable:
    """Open-addressing hash table of distinct texts, with linear probing and a maximum load factor of 0.5."""

    def __init__(self, capacity_bytes: int):
        self._free_bytes = capacity_bytes
        self._slots: list[Record | None] = [None] * (
            2 * (capacity_bytes // _ENTRY_BYTES) + 3
        )
        self._is_empty = True

    def find(self, record: Record) -> int | None:
        """Return the document ID stored for the record's text, or None if the text is not in the table."""
        entry = self._slots[self._slot(record)]
        return entry[0] if entry else None

    def has_room(self, record: Record) -> bool:
        return self._is_empty or len(record[2]) + _ENTRY_BYTES <= self._free_bytes

    def add(self, record: Record) -> None:
        self._slots[self._slot(record)] = record
        self._free_bytes -= len(record[2]) + _ENTRY_BYTES
        self._is_empty = False

    def _slot(self, record: Record) -> int:
        _, fingerprint, text = record
        slot = fingerprint % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry[1] != fingerprint or entry[2] != text
        ):
            slot = (slot + 1) % len(self._slots)
        return slot


def assign_canonical_ids(
    records: Iterator[Record],
    table_bytes: int,
    system: fs.FileSystem,
    spill_root: str,
    depth: int = 1,
) -> Iterator[tuple[Record, int]]:
    """Yield each record in a partition with the ID of the first record that has the same text.

    Once full, the hash table still serves lookups for the texts it contains. Other records are hash-partitioned into
    spill files, using a different seed at each depth, and each file is processed recursively.
    """
    table = ContentHashTable(table_bytes)
    spill_dir = f"{spill_root}/{uuid.uuid4().hex}"
    spill_files = {}
    try:
        with ExitStack() as stack:
            for record in records:
                doc_id, fingerprint, text = record
                if (canonical_id := table.find(record)) is not None:
                    yield record, canonical_id
                elif table.has_room(record):
                    table.add(record)
                    yield record, doc_id
                else:
                    path = f"{spill_dir}/{xxhash.xxh3_64_intdigest(text, depth) % _SPILL_FAN_OUT}"
                    if path not in spill_files:
                        system.create_dir(spill_dir)
                        spill_files[path] = stack.enter_context(
                            system.open_output_stream(path, "lz4", 1 << 16)
                        )
                    spill_files[path].write(
                        struct.pack(
                            _SPILL_HEADER_FORMAT, doc_id, fingerprint, len(text)
                        )
                        + text
                    )
        del table
        for path in spill_files:
            yield from assign_canonical_ids(
                _read_spill(system, path), table_bytes, system, spill_root, depth + 1
            )
    finally:
        if spill_files:
            system.delete_dir(spill_dir)


def _read_spill(system: fs.FileSystem, path: str) -> Iterator[Record]:
    with system.open_input_stream(path, "lz4", 1 << 16) as file:
        while header := file.read(struct.calcsize(_SPILL_HEADER_FORMAT)):
            doc_id, fingerprint, length = struct.unpack(_SPILL_HEADER_FORMAT, header)
            yield doc_id, fingerprint, file.read(length)
