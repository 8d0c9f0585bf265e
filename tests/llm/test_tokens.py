"""Check that encoding, decoding and token counts match the ``tokenizers`` library."""

import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from squallcast.llm import bpe, queries
from squallcast.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from squallcast.llm.token_counts import count_tokens
from tests.llm.corpus import documents, edge_case_documents, sort_rows

BYTES = resolve_tokenizer_path(BYTE_TOKENIZER)
WORDS = resolve_tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {file: Tokenizer.from_file(str(file)) for file in (BYTES, WORDS)}
CODECS = {file: bpe.BpeCodec(file) for file in (BYTES, WORDS)}
BOUNDARY_FRAGMENTS = [*" \n'.sStré<|", "<|endoftext|>"]

parametrize_tokenizers = pytest.mark.parametrize(
    "file", REFERENCE_TOKENIZERS, ids=lambda file: file.stem
)


def reference_token_ids(file, text: str | None) -> list[int]:
    return REFERENCE_TOKENIZERS[file].encode(text or "", add_special_tokens=False).ids


@parametrize_tokenizers
@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.characters(codec="utf-8") | st.sampled_from(BOUNDARY_FRAGMENTS)),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(file, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    assert CODECS[file].encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(file, text) for text in texts
    ]


@parametrize_tokenizers
def test_latin_and_whitespace_character_classes_match_reference(file):
    characters = map(chr, [*range(0x250), 0x1680, *range(0x2000, 0x2070), 0x3000])
    texts = [f"a{c}b {c}1{c} {c}{c}.'{c}  {c}" for c in characters]
    assert CODECS[file].encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(file, text) for text in texts
    ]


@parametrize_tokenizers
def test_encodes_edge_case_documents_without_truncation(spark, file):
    rows = edge_case_documents()
    expected = [(doc_id, reference_token_ids(file, text)) for doc_id, text in rows]
    assert sort_rows(bpe.encode(documents(spark, rows), file)) == sort_rows(expected)


def test_encode_decode_round_trips(spark):
    rows = edge_case_documents()
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), BYTES), BYTES)
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_matches_reference_for_partial_characters_and_unknown_ids(spark):
    partial_char_ids = reference_token_ids(BYTES, "a😀")[:2]
    rows = [(1, partial_char_ids), (2, None), (3, [64, None, -1, 10**6, 65]), (4, [])]
    decoded_df = bpe.decode(
        documents(spark, rows, "doc_id long, ids array<int>"), BYTES
    )
    assert dict(decoded_df.collect()) == {
        1: REFERENCE_TOKENIZERS[BYTES].decode(partial_char_ids),
        2: "",
        3: "ab",
        4: "",
    }


def test_end_of_word_markers_decode_as_spaces():
    assert CODECS[WORDS].decode(CODECS[WORDS].encode(pa.array(["Heavy\n rain!"]))) == [
        "heavy rain ! "
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(BYTES.read_text()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        bpe.BpeCodec(tmp_path / "other.json")


@pytest.mark.parametrize(
    ("file", "common_words"), [(WORDS, 0), (WORDS, 5), (WORDS, 10_000), (BYTES, 50)]
)
def test_counts_do_not_depend_on_which_words_are_broadcast(spark, file, common_words):
    rows = edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(file, text)))
        for doc_id, text in rows
    ]
    assert sort_rows(
        count_tokens(documents(spark, rows), file, common_words)
    ) == sort_rows(expected)


@pytest.mark.parametrize("operator", [bpe.encode, bpe.round_trip, count_tokens])
def test_handles_empty_input_and_null_text(spark, operator):
    assert operator(documents(spark, []), BYTES).collect() == []
    assert operator(documents(spark, [(1, None)]), BYTES).count() == 1


def test_queries_match_reference_on_sample_documents(spark, tiny_dir):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_counts, expected_digests = [], []
    for doc_id, text in (
        queries.read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    ):
        num_tokens = len(reference_token_ids(WORDS, text))
        ids = reference_token_ids(BYTES, text)
        expected_counts.append(
            (doc_id, len(text.encode()), num_tokens, num_tokens > 2048)
        )
        expected_digests.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        )
    assert sort_rows(queries.token_counts(spark, tiny_dir)) == sort_rows(
        expected_counts
    )
    assert sort_rows(queries.token_round_trip(spark, tiny_dir)) == sort_rows(
        expected_digests
    )
