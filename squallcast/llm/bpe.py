"""Byte-pair encoding and decoding with a contiguous rank array.

A short word is stored as an array of token ids and a parallel array with the merge rank of each adjacent pair. Each
step scans for the lowest rank, merges that pair and recomputes the ranks of the two neighbouring pairs. The step is
vectorized: all words in a batch with the same token count are processed as one matrix.

The operators return one row per input row, regardless of ``doc_id``. Null or empty text produces no ids, and text is
never truncated. Special tokens within a text map to their own ids, and rank ties are resolved leftmost first. Other
columns are ignored, and empty input produces no rows.
"""

import heapq
import json
from collections.abc import Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from squallcast.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    to_list_array,
    array_from_buffer,
    expand_list_ids,
    sanitize_text,
    to_utf8_buffer,
)
from squallcast.llm.pretokens import PreTokenizer, byte_symbols

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 256

_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_file: str | PathLike) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and the token ``ids``."""
    codec = BpeCodec(tokenizer_file)

    def encode_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}

    return map_batches(
        docs.select("doc_id", sanitize_text()),
        encode_batches,
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | PathLike) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Null lists count as empty; null or unknown ids are skipped."""
    codec = BpeCodec(tokenizer_file)

    def decode_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batches, "doc_id long, text string"
    )


def round_trip(docs: DataFrame, tokenizer_file: str | PathLike) -> DataFrame:
    """Encode and decode ``text`` in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    codec = BpeCodec(tokenizer_file)

    def round_trip_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            ids = codec.encode(batch["text"])
            yield {"doc_id": batch["doc_id"], "ids": ids, "decoded": codec.decode(ids)}

    return map_batches(
        docs.select("doc_id", sanitize_text()),
        round_trip_batches,
        "doc_id long, ids array<int>, decoded string",
    )


class BpeCodec:
    """BPE codec that loads a ``tokenizers`` JSON file's vocabulary and merges into arrays serialized with each task."""

    def __init__(self, tokenizer_file: str | PathLike):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"Not a plain byte-pair model: {tokenizer_file}")
        self.pre_tokenizer = PreTokenizer(config)
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self._inner_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self._final_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in symbols], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = _MergeRankTable(
            [(vocab[left], vocab[right]) for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._spellings = _spellings(vocab, self.pre_tokenizer.special_ids, word_suffix)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct pre-token in the batch is encoded only once."""
        segments_per_text, words_per_segment, words = self.pre_tokenizer.split(texts)
        return expand_list_ids(
            segments_per_text,
            expand_list_ids(words_per_segment, self.encode_words(words)),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        data, offsets = to_utf8_buffer(words)
        ids = np.full(len(data), -1, np.int32)
        for rows, tokens in self._merge(words):
            ids[offsets[rows, None] + np.arange(tokens.shape[1])] = tokens
        is_token = ids >= 0
        return to_list_array(sizes_to_offsets(is_token)[offsets], ids[is_token])

    def count_pieces(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        counts = np.zeros(len(words), np.int64)
        for rows, tokens in self._merge(words):
            counts[rows] = tokens.shape[1]
        return counts

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids. End-of-word suffixes become spaces; invalid UTF-8 becomes replacement characters."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        _, token_offsets, data = token_bytes.buffers()
        text_offsets = np.frombuffer(token_offsets, np.int32)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            text.decode(errors="replace")
            for text in array_from_buffer(data, text_offsets, pa.binary()).to_pylist()
        ]

    def _merge(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply the merges, yielding the row indices of fully merged words and the matrix of their token ids."""
        data, offsets = to_utf8_buffer(words)
        lengths = np.diff(offsets)
        byte_ids = self._inner_ids[data]
        word_ends = offsets[1:][lengths > 0] - 1
        byte_ids[word_ends] = self._final_ids[data[word_ends]]
        for text, special_id in self.pre_tokenizer.special_ids.items():
            rows = np.flatnonzero(pc.equal(words, text))
            lengths[rows] = 0
            yield rows, np.full((len(rows), 1), special_id)
        for row in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            yield np.array([row]), np.array(
                [self._merge_long(byte_ids[offsets[row] : offsets[row + 1]])]
            )
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=1)
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_tokens = byte_ids[offsets[new_rows, None] + np.arange(width)]
            rows = np.concatenate([rows, new_rows])
            tokens = np.concatenate([tokens, new_tokens])
            if width == 1:
                yield rows, tokens
                return
            ranks = np.concatenate(
                [ranks, self._ranks.of(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(rows)), merge_pos] != _NO_MERGE_RANK
            yield rows[~can_merge], tokens[~can_merge]
            rows = rows[can_merge]
            tokens, ranks = self._delete_boundary(
                tokens[can_merge], ranks[can_merge], merge_pos[can_merge]
            )

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge tokens ``pos`` and ``pos + 1`` of each word, shift the rest left and recompute the adjacent ranks."""
        rows = np.arange(len(tokens))
        merged_ids = self._merged_ids[ranks[rows, pos]]
        is_before = np.arange(ranks.shape[1]) < pos[:, None]
        tokens = np.where(is_before, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, pos] = merged_ids
        for neighbour_pos in (pos - 1, pos):
            valid_rows = np.flatnonzero(
                (neighbour_pos >= 0) & (neighbour_pos < ranks.shape[1])
            )
            cols = neighbour_pos[valid_rows]
            ranks[valid_rows, cols] = self._ranks.of(
                tokens[valid_rows, cols], tokens[valid_rows, cols + 1]
            )
        return tokens, ranks

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Merge one long word using a heap and a linked list, in the same order as the vectorized path."""
        tokens, size = byte_ids.tolist(), len(byte_ids)
        ranks = [*self._ranks.of(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_MERGE_RANK]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos] or rank == _NO_MERGE_RANK:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                int(self._merged_ids[rank]),
                None,
                _NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                right = next_pos[left]
                ranks[left] = (
                    self._ranks.of_one(tokens[left], tokens[right])
                    if right < size
                    else _NO_MERGE_RANK
                )
                heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


class _MergeRankTable:
    """Sparse hash table from token id pairs to merge ranks, with linear probing and vectorized lookups."""

    _FREE = -1

    def __init__(self, pairs: list[tuple[int, int]]):
        self._mask = (1 << (4 * len(pairs) + 1).bit_length()) - 1
        self._keys = np.full(self._mask + 1, self._FREE, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_MERGE_RANK, np.int32)
        for rank, (left, right) in enumerate(pairs):
            slot = self._slot(left, right)
            self._keys[slot], self._ranks[slot] = left << 32 | right, rank

    def of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        left = left_ids.astype(np.int64).ravel()
        right = right_ids.astype(np.int64).ravel()
        keys = left << 32 | right
        slots = self._home(left, right)
        stored_keys = self._keys[slots]
        unresolved = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while len(unresolved):
            slots[unresolved] = (slots[unresolved] + 1) & self._mask
            stored_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys != keys[unresolved]) & (stored_keys != self._FREE)
            ]
        return self._ranks[slots].reshape(left_ids.shape)

    def of_one(self, left: int, right: int) -> int:
        return self._ranks.item(self._slot(left, right))

    def _slot(self, left: int, right: int) -> int:
        slot = self._home(left, right)
        while self._keys.item(slot) not in (self._FREE, left << 32 | right):
            slot = (slot + 1) & self._mask
        return slot

    def _home(self, left, right):
        return (left * 0x9E3779B1 + right * 0x85EBCA6B) >> 13 & self._mask


def _spellings(
    vocab: dict[str, int], special_ids: dict[str, int], word_suffix: str
) -> pa.BinaryArray:
    """Build the lookup from token id to bytes, with a trailing empty entry for unknown ids."""
    to_latin1 = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
    token_bytes = [b""] * (max(*vocab.values(), *special_ids.values()) + 2)
    for token, token_id in vocab.items():
        stem = token.removesuffix(word_suffix)
        token_bytes[token_id] = stem.translate(to_latin1).encode("latin-1") + b" " * (
            stem != token
        )
    for text, token_id in special_ids.items():
        token_bytes[token_id] = text.encode()
    return pa.array(token_bytes, pa.binary())
