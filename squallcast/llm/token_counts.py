"""Count tokens without producing token ids: count once per distinct pre-token, then join back to the documents."""

from collections.abc import Iterator
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.llm.batches import (
    Batches,
    map_batches,
    offsets_to_segment_ids,
    expand_list_ids,
    sanitize_text,
)
from squallcast.llm.bpe import BpeCodec
from squallcast.llm.pretokens import PreTokenizer
from squallcast.llm.storage import materialize

# Together, these limits cap the broadcast table at 11 MB.
MAX_COMMON_WORDS = 250_000
_MAX_COMMON_WORD_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and the token count ``n_tokens`` of each ``text``.

    The ``common_words`` most frequent pre-tokens are the hot keys of the join, so they are broadcast and summed
    map-side. All others go through a shuffle join. The counts do not depend on this split.

    Each input row produces one output row, even if ``doc_id`` is null or duplicated. Null and empty texts count as 0,
    and texts are never truncated. Other columns are ignored, and empty input produces no rows.
    """
    codec = BpeCodec(tokenizer_file)
    texts = docs.select("doc_id", sanitize_text()).withColumn("variant", F.hash("text"))
    word_stats = materialize(_count_tokens_per_word(texts, codec))
    short_words = word_stats.where(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    common_lookup = (
        _select_most_frequent(short_words, common_words)
        .select("word", "pieces")
        .toArrow()
    )
    frequencies = _count_word_frequencies(texts, codec.pre_tokenizer, common_lookup)
    # Subtotal rows have a null join key. Salt it with the document id so they do not all land in one partition.
    salted = frequencies.withColumn(
        "word", F.coalesce("word", F.concat_ws(" ", "doc_id", "variant"))
    )
    token_count = F.coalesce("subtotal", F.col("frequency") * F.col("pieces"))
    return (
        salted.join(word_stats.select("word", "pieces"), "word", "left")
        .groupBy("doc_id", "variant")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("tokens"),
            F.count("subtotal").alias("rows"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .select("doc_id", "n_bytes", F.expr("tokens div rows").alias("n_tokens"))
    )


def _count_tokens_per_word(texts: DataFrame, codec: BpeCodec) -> DataFrame:
    """Return each distinct pre-token with its corpus ``frequency`` and its number of BPE tokens (``pieces``)."""
    pre_tokenizer = codec.pre_tokenizer

    def count_words(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            segments_by_text, words_by_segment, words = pre_tokenizer.split(
                batch["text"]
            )
            weights = np.bincount(segments_by_text.values.to_numpy())[
                offsets_to_segment_ids(words_by_segment.offsets.to_numpy())
            ]
            yield {
                "word": words,
                "frequency": np.bincount(
                    words_by_segment.values.to_numpy(), weights
                ).astype(np.int64),
            }

    def add_token_counts(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield {
                "word": batch["word"],
                "frequency": batch["frequency"],
                "pieces": codec.count_pieces(batch["word"]),
            }

    partial_counts = map_batches(
        texts.select("text"), count_words, "word string, frequency long"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_batches(
        word_counts, add_token_counts, "word string, frequency long, pieces long"
    )


def _select_most_frequent(words: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words. A histogram gives the cutoff, avoiding a single-task sort."""
    histogram = (
        words.groupBy("frequency")
        .count()
        .orderBy(F.desc("frequency"))
        .limit(limit)
        .toArrow()
    )
    top_frequencies = histogram["frequency"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return (
        words.where(F.col("frequency") >= int(top_frequencies[-1]))
        if len(top_frequencies)
        else words.limit(0)
    )


def _count_word_frequencies(
    texts: DataFrame, pre_tokenizer: PreTokenizer, common_lookup: pa.Table
) -> DataFrame:
    """For each document, return a token ``subtotal`` for its common pre-tokens and a ``frequency`` row per rare one."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(common_lookup)

    def join_common_words(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            segments_by_text, words_by_segment, words = pre_tokenizer.split(
                batch["text"]
            )
            words_by_text = expand_list_ids(segments_by_text, words_by_segment)
            row_word_keys = (
                offsets_to_segment_ids(words_by_text.offsets.to_numpy()) << 32
                | words_by_text.values.to_numpy()
            )
            unique_keys, frequencies = np.unique(row_word_keys, return_counts=True)
            row_ids = unique_keys >> 32
            word_ids = unique_keys & 0xFFFFFFFF
            token_counts = (
                broadcast_lookup.value["pieces"]
                .take(pc.index_in(words, broadcast_lookup.value["word"]))
                .fill_null(0)
                .to_numpy()[word_ids]
            )
            yield {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "word": pa.nulls(len(batch)),
                "frequency": pa.nulls(len(batch)),
                "subtotal": np.bincount(
                    row_ids, frequencies * token_counts, len(batch)
                ).astype(np.int64),
                "n_bytes": pc.binary_length(batch["text"]),
            }
            rare_indices = np.flatnonzero(token_counts == 0)
            yield {
                "doc_id": batch["doc_id"].take(row_ids[rare_indices]),
                "variant": batch["variant"].take(row_ids[rare_indices]),
                "word": words.take(word_ids[rare_indices]),
                "frequency": frequencies[rare_indices],
                "subtotal": pa.nulls(len(rare_indices)),
                "n_bytes": pa.nulls(len(rare_indices)),
            }

    schema = "doc_id long, variant int, word string, frequency long, subtotal long, n_bytes long"
    return map_batches(texts, join_common_words, schema)
