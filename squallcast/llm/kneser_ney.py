"""Sharded, per-language word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is a table of counts for every word and n-gram in the training text. It grows with the training data and is
never collected on a single node. Scoring joins document trigrams to the model by shard: a task loads one shard's
counts and streams that shard's trigrams through them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.llm.batches import (
    Batches,
    map_batches_to_rows,
    sizes_to_offsets,
    map_batches,
    map_rows,
    find_run_offsets,
    sanitize_text,
)
from squallcast.llm.kneser_ney_shard import ShardCounts, ShardWeights, count_of_counts
from squallcast.llm.ngrams import (
    BOUNDARY,
    MAX_SHORT_IDS,
    Codebook,
    sum_trigram_counts,
    build_codebook,
    split_by_language,
    group_indices_by_label,
    ngram_keys,
    compress_table,
    decompress_table,
)
from squallcast.llm.storage import materialize

WORDS_PER_SHARD = 2_000_000
# A shard expected to score more words than this is replicated across multiple tasks.
WORDS_PER_TASK = 40_000_000
# A corpus's trigrams are larger than its compressed text, so they are shuffled in multiple passes.
SCORING_PASSES = 3

# Part IDs in the order a task reads them: count-of-counts, trigram counts, totals, then lookup requests. The totals
# are split into one part per aggregation partition.
_SPECTRA = 0
_TRIGRAMS = 1
_FIRST_TOTALS = 2
_QUESTIONS = 2**31 - 1
_MAX_LISTED_SHARDS = 1_000_000
_UNSCORED_PER_TASK = 2_000_000
_PARTS_SCHEMA = "lang string, shard int, part int, packed binary"
_COUNTS_SCHEMA = f"{_PARTS_SCHEMA}, spectra array<long>"
_COUNT_OF_COUNTS_SHAPE = (3, 5)
_ROUTING_KEYS = ("lang", "shard", "lane")
_DOCUMENT_KEYS = ("doc_id", "variant", "lang")
_SUM_COLUMNS = ("logs", "predicted", "ends")

ReplicaCounts = defaultdict[str | None, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: serialized shard ``parts``, training ``words`` per shard, and the number of ``texts``."""

    codebook: Codebook
    parts: DataFrame
    words: DataFrame
    texts: int


def train(
    training_docs: DataFrame,
    words_per_shard: int = WORDS_PER_SHARD,
    max_short_ids: int = MAX_SHORT_IDS,
) -> LanguageModel:
    """Train one model per ``lang`` on the full ``text`` of every row.

    A null language is treated as a separate language, and duplicate rows are each counted. ``words_per_shard`` and
    ``max_short_ids`` only control how the counts are stored and do not affect probabilities.
    """
    texts = training_docs.select(F.col("lang").cast("string"), sanitize_text())
    codebook = build_codebook(texts, words_per_shard, max_short_ids)
    trigrams = materialize(_count_trigrams(texts, codebook))
    counts = trigrams.drop("words").union(
        materialize(_aggregate_shard_counts(trigrams, codebook))
    )
    parts = (
        counts.drop("spectra")
        .dropna(subset="packed")
        .union(materialize(_aggregate_count_of_counts(counts, codebook.shards)))
    )
    return LanguageModel(
        codebook, parts, trigrams.select("lang", "shard", "words"), texts.count()
    )


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    words_per_task: int = WORDS_PER_TASK,
    passes: int = SCORING_PASSES,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each document.

    Perplexity covers every word of ``text`` plus the end-of-text token, and is null for languages without training
    data. A null or empty text consists of the end-of-text token only. Duplicate rows produce a single row, and a null
    ID is treated like any other ID.

    The input is scanned ``passes`` times, each time for a subset of the shards. More passes use less disk but take
    longer.
    """
    texts = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text()
    ).withColumn("variant", F.hash("text"))
    replica_counts = _plan_shard_replicas(model, docs.count(), words_per_task)
    num_shards, passes = model.codebook.shards, min(passes, model.codebook.shards)
    shard_ranges = [
        range(num_shards * i // passes, num_shards * (i + 1) // passes)
        for i in range(passes)
    ]
    return (
        reduce(
            DataFrame.union,
            [
                materialize(_score_shards(texts, model, replica_counts, shards))
                for shards in shard_ranges
            ],
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            (F.sum("predicted") / F.sum("ends") - 1).cast("long").alias("n_words"),
            F.nanvl(F.exp(-F.sum("logs") / F.sum("predicted")), F.lit(None)).alias(
                "perplexity"
            ),
        )
        .drop("variant")
    )


def _count_trigrams(texts: DataFrame, codebook: Codebook) -> DataFrame:
    """Return ``packed`` trigram counts, count-of-counts (``spectra``) and total ``words`` per language and shard."""

    def count_batches(batches: Batches) -> Iterator[tuple]:
        for lang, batch in split_by_language(batches):
            trigrams, row_indices = codebook.trigrams(batch["text"])
            table = sum_trigram_counts(
                [np.vstack([trigrams, np.ones_like(row_indices)])]
            )
            for shard, indices in group_indices_by_label(codebook.shards_of(table)):
                yield lang, shard, compress_table(table.take(indices, axis=1))

    def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (lang, shard), group in groupby(rows, itemgetter(0, 1)):
            table = sum_trigram_counts(
                decompress_table(packed) for _, _, packed in group if packed
            )
            table = table.take(np.lexsort((table[2], table[1])), axis=1)
            count_histograms = np.zeros(_COUNT_OF_COUNTS_SHAPE, np.int64)
            count_histograms[1:] = count_of_counts(
                np.diff(find_run_offsets(ngram_keys(table[1:3])))
            ), count_of_counts(table[3])
            yield lang, shard, _TRIGRAMS, compress_table(
                table
            ), count_histograms.ravel(), int(table[3].sum())

    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(codebook.shards - 1)))
    placeholders = (
        texts.select("lang").distinct().select("lang", shard_ids, F.lit(None))
    )
    partial_counts = map_batches_to_rows(
        texts, count_batches, "lang string, shard int, packed binary"
    ).union(placeholders)
    return map_rows(
        _repartition_and_sort(partial_counts, ["lang", "shard"]),
        merge_counts,
        f"{_COUNTS_SCHEMA}, words long",
    )


def _aggregate_shard_counts(trigrams: DataFrame, codebook: Codebook) -> DataFrame:
    """Sum partial counts by key across shards, and return the totals for each shard's keys in that shard's key order.

    Each shard emits one partial count per key, regardless of the key's frequency. Rows with a null shard hold the
    unigram count-of-counts in ``spectra``.
    """

    def emit_partial_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, shard, packed in rows:
            counts = ShardCounts(decompress_table(packed), codebook.roaming_words())
            keys, key_counts = counts.keys, counts.tallies()
            for part, indices in _partition_total_keys(keys, codebook):
                yield lang, shard, part, compress_table(
                    np.vstack([keys[indices], key_counts.take(indices, axis=1)])
                )

    def sum_partial_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (lang, part), group in groupby(rows, itemgetter(0, 2)):
            tables_by_shard = {
                shard: decompress_table(packed) for _, shard, _, packed in group
            }
            columns = (
                np.concatenate(column) for column in zip(*tables_by_shard.values())
            )
            key_codes, _ = pd.factorize(next(columns))
            totals = np.stack(
                [np.bincount(key_codes, column).astype(np.int64) for column in columns]
            )
            offsets = sizes_to_offsets(
                [table.shape[1] for table in tables_by_shard.values()]
            )
            for shard, shard_codes in zip(
                tables_by_shard, np.split(key_codes, offsets[1:-1])
            ):
                yield lang, shard, part, compress_table(
                    totals.take(shard_codes, axis=1)
                ), None
            yield lang, None, None, None, count_of_counts(totals[4])

    partial_counts = map_rows(
        trigrams.select("lang", "shard", "packed"), emit_partial_counts, _PARTS_SCHEMA
    )
    return map_rows(
        _repartition_and_sort(partial_counts, ["lang", "part"]),
        sum_partial_counts,
        _COUNTS_SCHEMA,
    )


def _partition_total_keys(
    keys: np.ndarray, codebook: Codebook
) -> Iterator[tuple[int, np.ndarray]]:
    return group_indices_by_label(_FIRST_TOTALS + keys % codebook.shards)


def _aggregate_count_of_counts(counts: DataFrame, num_shards: int) -> DataFrame:
    """Sum each language's count-of-counts for every n-gram order and replicate the result to all of its shards."""

    def replicate_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, *count_histograms in rows:
            packed = compress_table(
                np.reshape(count_histograms, _COUNT_OF_COUNTS_SHAPE)
            )
            yield from ((lang, shard, _SPECTRA, packed) for shard in range(num_shards))

    sums = [
        F.sum(F.get("spectra", i)) for i in range(math.prod(_COUNT_OF_COUNTS_SHAPE))
    ]
    return map_rows(
        counts.groupBy("lang").agg(*sums), replicate_to_shards, _PARTS_SCHEMA
    )


def _plan_shard_replicas(
    model: LanguageModel, num_docs: int, words_per_task: int
) -> ReplicaCounts:
    """Return the replica count of each shard per language, estimated from the shard's share of the training text.

    A language without a model has no statistics to identify hot shards. It also has no data to replicate, so it gets
    enough replicas to handle the whole corpus.
    """
    num_shards = model.codebook.shards
    tasks_per_word = num_docs / max(model.texts, 1) / words_per_task
    largest_shards = model.words.orderBy(F.desc("words"), "lang", "shard").limit(
        _MAX_LISTED_SHARDS
    )
    replica_counts = defaultdict(partial(np.ones, num_shards, np.int64))
    for lang, shard, words in largest_shards.collect():
        replica_counts[lang][shard] = max(math.ceil(words * tasks_per_word), 1)
    return defaultdict(
        partial(np.full, num_shards, num_docs // _UNSCORED_PER_TASK + 1), replica_counts
    )


def _score_shards(
    texts: DataFrame, model: LanguageModel, replica_counts: ReplicaCounts, shards: range
) -> DataFrame:
    """Compute each document's partial score sums for the given ``shards``."""

    def replicate_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*row, replica)
            for row in rows
            for replica in range(replica_counts[row[0]][row[1]])
        )

    parts = model.parts.where(F.col("shard").between(shards[0], shards[-1]))
    replicas = map_rows(parts, replicate_parts, f"{_PARTS_SCHEMA}, lane int")
    combined = _build_lookup_requests(
        texts, model.codebook, replica_counts, shards
    ).unionByName(replicas, allowMissingColumns=True)
    extra_partitions = sum(
        int((counts[shards] - 1).sum()) for counts in replica_counts.values()
    )
    return _sum_scores_by_document(
        _score_lookup_requests(
            _repartition_and_sort(combined, _ROUTING_KEYS, ["part"], extra_partitions),
            model.codebook,
        )
    )


def _build_lookup_requests(
    texts: DataFrame, codebook: Codebook, replica_counts: ReplicaCounts, shards: range
) -> DataFrame:
    """Build one request per document batch and routing key, with ``packed`` trigrams and per-document start offsets."""

    def build_requests(batches: Batches) -> Iterator[tuple]:
        for lang, batch in split_by_language(batches):
            trigrams, row_indices = codebook.trigrams(
                batch["text"], distrust_repeats=True
            )
            shard_ids = codebook.shards_of(trigrams)
            variants = batch["variant"].to_numpy()
            salts = batch["doc_id"].fill_null(0).to_numpy() ^ variants
            in_range = np.flatnonzero(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )
            for routing_key, indices in group_indices_by_label(
                shard_ids[in_range] << 32
                | salts[row_indices[in_range]]
                % replica_counts[lang][shard_ids[in_range]]
            ):
                indices = in_range[indices]
                starts = find_run_offsets(row_indices[indices])[:-1]
                doc_indices = row_indices[indices[starts]]
                request_ids = (
                    int(salts[0]),
                    batch["doc_id"].take(doc_indices).to_pylist(),
                    variants[doc_indices],
                )
                packed = compress_table(trigrams.take(indices, axis=1))
                yield lang, routing_key >> 32, _QUESTIONS, packed, routing_key & 0xFFFFFFFF, starts, *request_ids

    schema = f"{_PARTS_SCHEMA}, lane int, starts array<long>, batch long, doc_id array<long>, variant array<int>"
    return map_batches_to_rows(texts, build_requests, schema)


def _score_lookup_requests(
    parts_and_requests: DataFrame, codebook: Codebook
) -> DataFrame:
    """Score each lookup request against its shard.

    For each document in a request, return the sum of log probabilities (``logs``), the number of ``predicted`` tokens
    and the number of end-of-text tokens (``ends``).
    """

    def score_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, replica_rows in groupby(rows, itemgetter(0, 1, 4)):
            weights = None
            for is_request, group in groupby(
                replica_rows, lambda row: row[2] == _QUESTIONS
            ):
                if not is_request:
                    weights = _load(
                        (decompress_table(part_row[3]) for part_row in group), codebook
                    )
                    continue
                for lang, _, _, packed, _, starts, *request_ids in group:
                    trigrams = decompress_table(packed)
                    log_probs = (
                        weights.of(trigrams)
                        if weights
                        else np.full(trigrams.shape[1], np.nan)
                    )
                    terms = log_probs, np.ones_like(log_probs), trigrams[2] == BOUNDARY
                    yield lang, *request_ids, *(
                        np.add.reduceat(term, starts, dtype=float) for term in terms
                    )

    sums_schema = ", ".join(f"{name} array<double>" for name in _SUM_COLUMNS)
    return map_rows(
        parts_and_requests,
        score_requests,
        f"lang string, batch long, doc_id array<long>, variant array<int>, {sums_schema}",
    )


def _load(parts: Iterator[np.ndarray], codebook: Codebook) -> ShardWeights:
    count_histograms = next(parts)
    counts = ShardCounts(next(parts), codebook.roaming_words())
    keys = counts.keys
    totals = np.empty((5, len(keys)), np.int64)
    for (_, indices), part in zip(
        _partition_total_keys(keys, codebook), parts, strict=True
    ):
        totals[:, indices] = part
    return ShardWeights(counts, totals, count_histograms)


def _sum_scores_by_document(scores: DataFrame) -> DataFrame:
    """Partition shard scores by batch and pre-aggregate them, to avoid producing one row per document and shard.

    The batch ID only affects partitioning. The sums remain correct even if a retried task splits its batches
    differently.
    """

    def sum_scores(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            columns = {
                name: batch[name].flatten()
                for name in ("doc_id", "variant", *_SUM_COLUMNS)
            }
            table = pa.table(
                columns
                | {"lang": batch["lang"].take(pc.list_parent_indices(batch["doc_id"]))}
            )
            totals = table.group_by(_DOCUMENT_KEYS, use_threads=False).aggregate(
                [(name, "sum") for name in _SUM_COLUMNS]
            )
            yield {
                name.removesuffix("_sum"): totals[name].combine_chunks()
                for name in totals.column_names
            }

    schema = "doc_id long, variant int, lang string, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    return map_batches(
        scores.repartition("batch").sortWithinPartitions("batch"), sum_scores, schema
    )


def _repartition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str] = (),
    extra_partitions: int = 0,
) -> DataFrame:
    # Packed rows are small but expensive to process, so set an explicit partition count to stop Spark from coalescing.
    num_partitions = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + extra_partitions
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *sort_columns
    )
