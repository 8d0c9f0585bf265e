"""MinHash signatures and exact Jaccard similarity over word shingles.

Texts are lowercased and split on whitespace. A text with fewer words than the shingle size becomes a single shingle,
so it matches only its exact duplicates.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from squallcast.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    split_words,
)

# Sized so that a block of shingles stays in the CPU cache while all permutations are applied to it.
_SHINGLE_BLOCK_SIZE = 1 << 15
_BIT_BATCH_SIZE = 1 << 15
_WORD_BATCH_SIZE = 1 << 18


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Return pseudorandom odd multipliers that are deterministic across machines."""
    return np.array(
        [xxh3_64_intdigest(str(n).encode(), seed) | 1 for n in range(count)], np.uint64
    )


def sign(
    texts: pa.Array, shingle_size: int, num_hashes: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return each text's 128-bit word digest, shingle count and signature of ``num_hashes`` 16-bit MinHash values."""
    words, offsets = split_words(pc.utf8_lower(texts))
    encoded_words = words.dictionary_encode()
    vocabulary = encoded_words.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded_words.indices.to_numpy()
    ]
    digests = [
        xxh3_128_digest(word_hashes[start:end].tobytes())
        for start, end in pairwise(offsets)
    ]

    windows, starts, offsets = _sliding_windows(word_hashes, offsets, shingle_size)
    combined_hashes = sum(
        windows[:, i] * multiplier
        for i, multiplier in enumerate(generate_hash_multipliers(shingle_size, 1))
    )[starts]
    shingle_hashes = (combined_hashes >> 32).astype(np.uint32)
    minhashes = np.empty((num_hashes, len(texts)), np.uint32)
    multipliers = generate_hash_multipliers(num_hashes, 2).astype(np.uint32)
    for lo, hi in pairwise(find_run_offsets(offsets[:-1] // _SHINGLE_BLOCK_SIZE)):
        block = shingle_hashes[offsets[lo] : offsets[hi]]
        block_offsets = offsets[lo:hi] - offsets[lo]
        for hash_index, multiplier in enumerate(multipliers):
            minhashes[hash_index, lo:hi] = np.minimum.reduceat(
                block * multiplier, block_offsets
            )
    # Minimum values are small and their high bits have little entropy, so rehash before truncating to 16 bits.
    return (
        digests,
        np.diff(offsets),
        np.ascontiguousarray((minhashes * multipliers[0] >> 16).T, "<u2"),
    )


def jaccard_similarity(
    texts: pa.Array, shingle_size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of the text pairs at the given indices, comparing words, not hashes."""
    words, offsets = split_words(pc.utf8_lower(texts))
    windows, starts, offsets = _sliding_windows(
        words.dictionary_encode().indices.to_numpy() + 1, offsets, shingle_size
    )
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(4 * shingle_size), len(starts), [None, pa.py_buffer(windows[starts])]
    )
    encoded_shingles = (
        shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    shingle_text_keys = np.sort(
        encoded_shingles * len(texts) + offsets_to_segment_ids(offsets)
    )
    shingle_ids, text_ids = np.divmod(
        shingle_text_keys[find_run_offsets(shingle_text_keys)[:-1]], len(texts)
    )
    set_sizes = np.bincount(text_ids).astype(np.int32)

    # Only shingles shared by two or more texts can be in an intersection. Assign each one a bit in every text's bitset.
    is_shared = np.bincount(shingle_ids) > 1
    bit_ids = sizes_to_offsets(is_shared)[shingle_ids][is_shared[shingle_ids]]
    text_ids = text_ids[is_shared[shingle_ids]]
    intersection_sizes = np.zeros(len(left), np.int32)
    for lo, hi in pairwise(find_run_offsets(bit_ids // _BIT_BATCH_SIZE)):
        bits = bit_ids[lo:hi] % _BIT_BATCH_SIZE
        bitsets = np.zeros((len(texts), bits[-1] // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets,
            (text_ids[lo:hi], bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        batch_size = _WORD_BATCH_SIZE // bitsets.shape[1]
        for start in range(0, len(left), batch_size):
            intersection = (
                bitsets[left[start : start + batch_size]]
                & bitsets[right[start : start + batch_size]]
            )
            intersection_sizes[start : start + batch_size] += np.bitwise_count(
                intersection
            ).sum(axis=1, dtype=np.int32)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _sliding_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a view of all ``width``-word windows, the indices of those within one text, and their offsets per text."""
    padded_offsets = sizes_to_offsets(np.maximum(np.diff(offsets), width))
    text_ids = offsets_to_segment_ids(offsets)
    padded = np.zeros(padded_offsets[-1], values.dtype)
    padded[np.arange(len(values)) + (padded_offsets - offsets)[text_ids]] = values
    shingle_offsets = padded_offsets - (width - 1) * np.arange(len(offsets))
    starts = np.arange(shingle_offsets[-1]) + (width - 1) * offsets_to_segment_ids(
        shingle_offsets
    )
    return sliding_window_view(padded, width), starts, shingle_offsets
