"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterator, Sequence
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squallcast.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    offsets_to_segment_ids,
    array_from_buffer,
    sanitize_text,
)
from squallcast.llm.bpe import BpeCodec
from squallcast.llm.packing_plan import Configuration, plan_packing
from squallcast.llm.storage import materialize

# Pieces of the same length are numbered within salt buckets. There are at most this many buckets, plus one per length.
_MAX_SALT_BUCKETS = 1 << 16
_MIN_ROWS_PER_SALT_BUCKET = 256

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | PathLike, capacity: int, separator_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``separator_id``, and split the result into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and the token
    ``ids`` as little-endian uint32 values. Null or empty text produces one piece containing only the separator. Every
    row is processed, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces
    no pieces.
    """
    codec = BpeCodec(tokenizer_file)

    def tokenize_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            encoded = codec.encode(batch["text"])
            token_offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy(), token_offsets[1:], separator_id
            ).astype("<u4")
            doc_lengths = np.diff(token_offsets) + 1
            first_piece_indices = sizes_to_offsets(-(-doc_lengths // capacity))
            row_indices = offsets_to_segment_ids(first_piece_indices)
            piece_indices = (
                np.arange(len(row_indices)) - first_piece_indices[row_indices]
            )
            piece_offsets = np.append(
                sizes_to_offsets(doc_lengths)[row_indices] + piece_indices * capacity,
                len(token_ids),
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": array_from_buffer(
                    token_ids, piece_offsets * token_ids.itemsize, pa.binary()
                ),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", sanitize_text()), tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, carry: Sequence[str] = ("ids",)
) -> DataFrame:
    """Assign each row from ``tokenize_and_split`` a ``sequence_id`` and an ``offset``, both contiguous from 0.

    The driver plans from the length histogram alone and allocates slots to each length. Pieces of each length are then
    numbered in parallel, and the n-th piece takes the n-th slot. Columns listed in ``carry`` are passed through.

    Assignment is deterministic, and equal-length pieces and duplicate rows each get their own slot. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input produces no sequences.
    """
    pieces = materialize(pieces.select(*_PIECE_COLUMNS, *carry))
    demand = _length_histogram(pieces, capacity)
    run_starts, sequence_ids, start_offsets, slots_per_sequence = _plan_to_slot_runs(
        plan_packing(demand)
    )

    def assign_slots(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            piece_numbers = batch["number"].to_numpy()
            lengths = batch["item"].field("length").to_numpy()
            run_idx = np.searchsorted(run_starts, piece_numbers, side="right") - 1
            sequence_idx, slot_idx = np.divmod(
                piece_numbers - run_starts[run_idx], slots_per_sequence[run_idx]
            )
            offsets = start_offsets[run_idx] + slot_idx * lengths
            yield {
                "item": batch["item"],
                "sequence_id": sequence_ids[run_idx] + sequence_idx,
                "offset": offsets,
            }

    schema = f"item struct<{pieces.schema.toDDL()}>, sequence_id long, offset long"
    return map_batches(_number_by_length(pieces, demand), assign_slots, schema).select(
        "item.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Group ``pack_pieces`` output by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")
    return demand


def _number_by_length(pieces: DataFrame, demand: np.ndarray) -> DataFrame:
    """Return each row as ``item`` with a zero-based ``number`` ordered by length. Lengths are salted to avoid skew."""
    rows_per_bucket = max(
        _MIN_ROWS_PER_SALT_BUCKET, -(-int(demand.sum()) // _MAX_SALT_BUCKETS)
    )
    num_buckets = F.from_json(
        F.lit(str((demand // rows_per_bucket + 1).tolist())), "array<int>"
    )[F.col("length").cast("int")]
    salted = pieces.select(
        F.struct("*").alias("item"),
        "length",
        F.pmod(F.hash("doc_id", "piece"), num_buckets).alias("lane"),
    )
    bucket_sizes = (
        salted.groupBy("length", "lane")
        .count()
        .toArrow()
        .sort_by([("length", "ascending"), ("lane", "ascending")])
    )
    bucket_offsets = bucket_sizes.drop_columns("count").append_column(
        "before", [sizes_to_offsets(bucket_sizes["count"].to_numpy())[:-1]]
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("item")) - 1
    )
    return (
        salted.withColumn("in_lane", index_in_bucket)
        .join(
            F.broadcast(pieces.sparkSession.createDataFrame(bucket_offsets)),
            ["length", "lane"],
        )
        .select("item", (F.col("before") + F.col("in_lane")).alias("number"))
    )


def _plan_to_slot_runs(plan: Counter[Configuration]) -> tuple[np.ndarray, ...]:
    """Run-length encode the plan's slots, ordered by length. The number of runs does not grow with the counts.

    Each run covers slots of one length. Returns four arrays with one entry per run: its first piece number, its first
    sequence ID, its start offset within each sequence, and the number of consecutive slots it fills per sequence.
    """
    runs, sequence_id = [], 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, slots_per_sequence in Counter(configuration).items():
            runs.append(
                (
                    length,
                    sequence_id,
                    offset,
                    slots_per_sequence,
                    slots_per_sequence * num_sequences,
                )
            )
            offset += length * slots_per_sequence
        sequence_id += num_sequences
    _, sequence_ids, offsets, slots_per_sequence, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return sizes_to_offsets(run_sizes)[:-1], sequence_ids, offsets, slots_per_sequence
