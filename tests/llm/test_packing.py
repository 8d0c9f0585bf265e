import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from squallcast.llm import queries
from squallcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from squallcast.llm.packing_plan import (
    best_fit_decreasing,
    iter_fractional_covers,
    knapsack_values,
    plan_packing,
)
from tests.llm.corpus import documents, edge_case_documents, sort_rows

WORD_TOKENIZER_FILE = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
PIECES_SCHEMA = "doc_id long, piece int, start long, length long"


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(WORD_TOKENIZER_FILE))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def sequence_lengths(packed_rows) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 100, 10**11]), min_size=1, max_size=40))
def test_plan_has_exactly_one_slot_per_item(counts):
    slot_counts = Counter()
    for configuration, num_sequences in plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(configuration) <= len(counts)
        for length in configuration:
            slot_counts[length] += num_sequences
    assert [slot_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_knapsack_matches_exhaustive_search():
    prices = np.r_[
        0,
        np.random.default_rng(1).random(30)
        * np.arange(1, 31)
        * (np.arange(30) % 3 > 0),
    ]

    @cache
    def max_value(capacity: int) -> float:
        return max(
            [
                0,
                *(
                    prices[length] + max_value(capacity - length)
                    for length in range(1, capacity + 1)
                ),
            ]
        )

    assert knapsack_values(prices).tolist() == pytest.approx(
        [max_value(capacity) for capacity in range(31)]
    )


def test_linear_program_finds_optimum_that_best_fit_misses():
    # The optimum is 200 sequences of 40 + 30 + 30, but best-fit decreasing pairs up the length-40 items.
    demand = np.bincount([40] * 200 + [30] * 400, minlength=101)
    assert (
        plan_packing(demand).total()
        == 200
        < best_fit_decreasing(Counter(), demand.tolist()).total()
    )


def test_bimodal_lengths_are_packed_into_shared_sequences():
    demand = np.bincount([3_000] * 10_000 + [512] * 20_000, minlength=4097)
    assert plan_packing(demand).total() == 10_000
    assert min(
        sum(cover.values()) for cover in iter_fractional_covers(demand)
    ) == pytest.approx(10_000)


def test_plan_is_never_worse_than_best_fit():
    rng = np.random.default_rng(3)
    for _ in range(30):
        demand = np.bincount(
            np.repeat(rng.integers(5, 100, 4), rng.integers(1, 3_000, 4)), minlength=129
        )
        assert (
            plan_packing(demand).total()
            <= best_fit_decreasing(Counter(), demand.tolist()).total()
        )


def test_lengths_near_one_third_of_capacity_pack_within_one_percent_of_lower_bound():
    lengths = np.random.default_rng(2).integers(250, 425, 20_000)
    assert (
        plan_packing(np.bincount(lengths, minlength=1025)).total()
        <= 1.01 * lengths.sum() / 1024
    )


def test_packs_every_token_of_edge_case_documents_exactly_once(spark):
    rows = edge_case_documents()
    packed_rows = pack_pieces(
        tokenize_and_split(documents(spark, rows), WORD_TOKENIZER_FILE, 64, 1), 64
    ).collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in packed_rows) == sort_rows(
        expected_pieces(rows, 64)
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 64 and len(lengths) <= sum(lengths) / 64 + 4


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, edge_case_documents()[:8]), WORD_TOKENIZER_FILE, 16, 1
        ),
        16,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packing_of_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = documents(
        spark,
        [(n, 0, 0, 3 if n % 4 else n % 10 + 1) for n in range(2_000)],
        PIECES_SCHEMA,
    )
    first, second = (
        pack_pieces(pieces_df.repartition(partitions), 10, carry=[]).collect()
        for partitions in (1, 5)
    )
    assert sort_rows(first) == sort_rows(second) and max(sequence_lengths(first)) == 10


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), WORD_TOKENIZER_FILE, 8, 1), 8
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(documents(spark, [(1, 0, 0, length)], PIECES_SCHEMA), 8, carry=[])


def test_query_matches_reference_on_sample_documents(spark, tiny_dir):
    packed_rows = queries.packed_sequences(spark, tiny_dir).collect()
    pieces = expected_pieces(
        queries.read(spark, tiny_dir, "documents").select("doc_id", "text").collect(),
        4096,
    )
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 + 2
