"""Integer encoding, sharding and shuffle compression for word trigrams.

The vocabulary is unbounded: frequent words get short IDs, and all other words get an ID from 47 bits of their hash.
Integer tables are columnar, with one array row per column, so trigrams have three rows: first, middle and last word.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from squallcast.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    offsets_to_segment_ids,
    find_run_offsets,
    split_words,
)
from squallcast.llm.shingles import generate_hash_multipliers
from squallcast.llm.storage import settled

# Reserved IDs for the start or end of a text, and for a word that is absent from the training data.
BOUNDARY, UNSEEN = 0, 1

_ESCAPE_CODE = 0xFFFF
MAX_SHORT_IDS = _ESCAPE_CODE - 2

_MAX_SHORT_WORD_BYTES = 100
_HASHED_ID_BASE = 1 << 47
_KEY_OFFSET, *_KEY_FACTORS = generate_hash_multipliers(4, 4).view(np.int64)
# The header of a compressed table stores its column and row counts.
_SHAPE_HEADER_FORMAT = "<BQ"


@dataclass(frozen=True)
class Codebook:
    """The frequent ``words``, with short IDs starting at 2, and the partitioning of n-grams into ``shards``.

    The codebook affects a trigram's encoded size and which task processes it, but never its probability. Trigrams are
    partitioned by their middle word. A frequent word is salted across ``spread`` consecutive shards, with the last
    word as the salt.
    """

    words: pa.StringArray
    shards: int
    spread: np.ndarray

    def trigrams(
        self, texts: pa.Array, distrust_repeats: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram ending at each word and at each end of text, along with the index of its text.

        With ``distrust_repeats``, the third identical word in a row is treated as unseen. Otherwise, repeating a
        high-probability word would score as high-probability text.
        """
        words, offsets = split_words(texts)
        # Pad each text with two leading boundary tokens and one trailing boundary token.
        padded = np.full(len(words) + 3 * len(texts), BOUNDARY, np.int64)
        padded[np.arange(len(words)) + 3 * offsets_to_segment_ids(offsets) + 2] = (
            self._ids(words)
        )
        first = padded[:-2]
        middle = padded[1:-1]
        last = padded[2:]
        if distrust_repeats:
            last[(first == last) & (middle == last) & (last != BOUNDARY)] = UNSEEN
        text_indices = offsets_to_segment_ids(offsets + np.arange(len(offsets)))
        starts = np.arange(len(text_indices)) + 2 * text_indices
        return np.stack([first[starts], middle[starts], last[starts]]), text_indices

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        middle, last = trigrams[1:3]
        spread = np.append(self.spread, 1)
        spread_indices = np.minimum(middle, len(self.spread))
        return (
            middle
            + sizes_to_offsets(spread - 1)[spread_indices]
            + last % spread[spread_indices]
        ) % self.shards

    def roaming_words(self) -> np.ndarray:
        """Return the middle word IDs a shard may need to look up even if they were observed only in other shards."""
        return np.append(np.flatnonzero(self.spread > 1), BOUNDARY)

    def _ids(self, words: pa.StringArray) -> np.ndarray:
        vocab_indices = pc.index_in(words, self.words)
        ids = vocab_indices.fill_null(-2).to_numpy().astype(np.int64) + 2
        rare_words = (
            words.filter(vocab_indices.is_null())
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        ids[ids == 0] = (
            np.fromiter(map(xxh3_64_intdigest, rare_words), np.uint64, len(rare_words))
            % _HASHED_ID_BASE
            + _HASHED_ID_BASE
        )
        return ids


def build_codebook(texts: DataFrame, words_per_shard: int, short_ids: int) -> Codebook:
    """Assign short IDs to the ``short_ids`` most frequent words and salt each in proportion to its frequency."""

    def count_words(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            counts = pc.value_counts(split_words(batch["text"])[0])
            yield {"word": counts.field("values"), "uses": counts.field("counts")}
            yield {"word": [None], "uses": [len(batch)]}

    partial_counts = map_batches(
        texts.select("text"), count_words, "word string, uses long"
    )
    with settled(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    ) as counts:
        num_tokens, num_texts = counts.selectExpr(
            "nvl(sum(uses), 1)", "nvl(max(if(word is null, uses, 0)), 1)"
        ).first()
        short_words = counts.where(F.octet_length("word") <= _MAX_SHORT_WORD_BYTES)
        top_words = (
            short_words.orderBy(F.desc("uses"), "word").limit(short_ids).toArrow()
        )
    frequencies = (
        np.concatenate([[num_texts, 0], top_words["uses"].to_numpy()]) / num_tokens
    )
    num_shards = math.ceil(num_tokens / words_per_shard)
    spread = np.clip(np.ceil(4 * num_shards * frequencies), 1, num_shards).astype(
        np.int64
    )
    return Codebook(top_words["word"].combine_chunks(), num_shards, spread)


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash each bigram or trigram to a 64-bit key."""
    return sum((ids * factor for ids, factor in zip(ngrams, _KEY_FACTORS)), _KEY_OFFSET)


def representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each code. Every code from 0 to the maximum must be present."""
    indices = np.empty(codes.max(initial=-1) + 1, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices where it occurs, in ascending order."""
    codes, unique_labels = pd.factorize(labels, sort=True)
    # Downcast so that NumPy can use radix sort, which only applies to narrow integer types.
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_labels))), kind="stable"
    )
    for label, (start, end) in zip(
        unique_labels.tolist(), pairwise(find_run_offsets(codes[order]))
    ):
        yield label, order[start:end]


def split_by_language(batches: Batches) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Split each batch by its ``lang`` column and yield (language, batch) pairs."""
    for batch in batches:
        languages = batch["lang"].dictionary_encode("encode")
        for code, row_indices in group_indices_by_label(languages.indices.to_numpy()):
            yield languages.dictionary[code].as_py(), batch.take(row_indices)


def compress_table(table: np.ndarray) -> bytes:
    """Compress an integer table by byte plane. Values wider than two bytes are escaped and stored separately."""
    values = np.ascontiguousarray(table, "<i8").view("<u8")
    short_values = np.minimum(values, _ESCAPE_CODE).astype(np.uint16)
    wide_bytes = values[short_values == _ESCAPE_CODE].view(np.uint8).reshape(-1, 8)
    planes = [
        *short_values.astype(np.uint8),
        *(short_values >> 8).astype(np.uint8),
        *wide_bytes.T,
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        short_values.nbytes + wide_bytes.nbytes
    )
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join(
        [struct.pack(_SHAPE_HEADER_FORMAT, *values.shape), *blocks, compressor.flush()]
    )


def decompress_table(compressed: bytes) -> np.ndarray:
    """Restore a table compressed by ``compress_table``."""
    shape = struct.unpack_from(_SHAPE_HEADER_FORMAT, compressed)
    body = compressed[struct.calcsize(_SHAPE_HEADER_FORMAT) :]
    size = math.prod(shape)
    planes = np.frombuffer(zstandard.decompress(body), np.uint8)
    short_values = planes[size : 2 * size].astype(np.uint16) << 8 | planes[:size]
    values = short_values.astype(np.int64)
    values[short_values == _ESCAPE_CODE] = (
        planes[2 * size :].reshape(8, -1).T.flatten().view("<i8")
    )
    return values.reshape(shape)


def sum_trigram_counts(partial_counts: Iterable[np.ndarray]) -> np.ndarray:
    """Sum counts per distinct trigram across tables whose fourth column is the count.

    Tables are merged incrementally, so memory use scales with the output size rather than the input size.
    """
    buffered = [np.empty((4, 0), np.int64)]
    pending_rows = 0
    for table in partial_counts:
        buffered.append(table)
        pending_rows += table.shape[1]
        if pending_rows > max(buffered[0].shape[1], 1 << 20):
            buffered = [_merge_counts(buffered)]
            pending_rows = 0
    return _merge_counts(buffered) if pending_rows else buffered[0]


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    table = np.concatenate(partial_counts, axis=1)
    partial_counts.clear()
    codes, _ = pd.factorize(ngram_keys(table[:3]))
    merged = table.take(representative_indices(codes), axis=1)
    merged[3] = np.bincount(codes, table[3])
    return merged
