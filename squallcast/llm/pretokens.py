"""Pre-tokenization: split texts into the units that byte-pair encoding (BPE) processes independently."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from squallcast.llm.batches import to_list_array, array_from_buffer, to_utf8_buffer

# Split patterns of the two supported tokenizer families: one prefixes words with a space, the other drops whitespace.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Matches characters whose composition, case mapping or character class may differ between Unicode versions.
_NON_PLAIN_LATIN_PATTERN = r"[^\t\n\r -~\x{A1}-\x{17F}]"

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_WORD_TERMINATOR = np.isin(_BYTE_VALUES, list(b".,;:!?\n"))
# The four excluded values are the UTF-8 lead bytes of non-ASCII whitespace.
_IS_VISIBLE_LEAD_BYTE = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


def byte_symbols() -> list[str]:
    """Return each byte's vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class PreTokenizer:
    """Applies the normalizer, split pattern and special tokens of a ``tokenizers`` JSON file.

    Texts are first split into segments at boundaries that no pre-token can span, so the pattern runs once per distinct
    segment in a batch instead of once per occurrence.
    """

    def __init__(self, config: dict):
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._lower, pattern = _detect_tokenizer_family(config)
        self._pattern = regex.compile(pattern)
        special_pattern = "|".join(
            regex.escape(text)
            for text in sorted(self.special_ids, key=len, reverse=True)
        )
        self._specials = regex.compile(f"({special_pattern or '(?!)'})")
        self._unusual = (
            f"{_NON_PLAIN_LATIN_PATTERN}|{special_pattern}"
            if special_pattern
            else _NON_PLAIN_LATIN_PATTERN
        )
        self._byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        empty_model_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def split(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.StringArray]:
        """Return the segment ids per text, the pre-token ids per distinct segment, and the distinct pre-tokens."""
        data, text_offsets = to_utf8_buffer(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        segments = array_from_buffer(
            data, segment_offsets, pa.string()
        ).dictionary_encode()
        fallback_mask = pc.match_substring_regex(
            segments.dictionary, self._unusual
        ).to_numpy(zero_copy_only=False)
        findall = self._pattern.findall
        lowercase = self._lower
        segment_words = [
            (
                self._split_unusual(text)
                if needs_fallback
                else findall(text.lower() if lowercase else text)
            )
            for text, needs_fallback in zip(
                segments.dictionary.to_numpy(zero_copy_only=False),
                fallback_mask.tolist(),
            )
        ]
        word_lists = pa.array(segment_words, pa.list_(pa.string()))
        words = word_lists.values.dictionary_encode()
        segments_by_text = to_list_array(
            np.searchsorted(segment_offsets, text_offsets), segments.indices
        )
        return (
            segments_by_text,
            pa.ListArray.from_arrays(word_lists.offsets, words.indices),
            words.dictionary,
        )

    def _split_unusual(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                words.append(part)
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for symbols, _ in self._splitter.pre_tokenize_str(normalized):
                words.append(bytes(map(self._byte_of.get, symbols)).decode())
        return words


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark safe split points: before a space followed by a visible character, and between a letter and a terminator."""
    mask = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == 0x20)
    mask[space_positions[_IS_VISIBLE_LEAD_BYTE[data[space_positions + 1]]]] = True
    before_terminators = np.flatnonzero(_IS_WORD_TERMINATOR[data[1:]])
    mask[before_terminators[_IS_LETTER[data[before_terminators]]] + 1] = True
    return mask


def _detect_tokenizer_family(config: dict) -> tuple[bool, str]:
    """Return whether the tokenizer lowercases, and its split pattern. Raises ValueError if pre-splitting is unsafe."""
    for token in config["added_tokens"]:
        has_split_point = _safe_split_mask(
            np.frombuffer(f"{token['content']}a".encode(), np.uint8)
        ).any()
        is_word = any(
            regex.fullmatch(pattern, token["content"])
            for pattern in (_SPACE_PREFIXED_WORD_PATTERN, _BARE_WORD_PATTERN)
        )
        if (
            has_split_point
            or is_word
            or any(
                token[flag]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(f"Unsupported added token: {token['content']!r}")
    match config["normalizer"], config["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return False, _SPACE_PREFIXED_WORD_PATTERN
        case (
            {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        ) if (
            pattern == _BARE_WORD_PATTERN
        ):
            return True, _BARE_WORD_PATTERN
    raise ValueError(
        "Only byte-level tokenizers with leading spaces, or with lower case and word ends, are supported"
    )
