"""Jaccard similarity self-join on word shingles with Bayesian pruning (Satuluri and Parthasarathy, 2012).

Texts whose MinHash signatures match on a full LSH band become candidate pairs. Their signatures are then compared
incrementally, and a pair is pruned as soon as its posterior probability of reaching the threshold falls below a
tolerance. The remaining pairs are verified against their full texts.

Pairs are never materialized as rows. Each LSH bucket is split into blocks of bounded size, and each tile (a pair of
blocks) is processed within one task. A tile outputs only each text's match count and one edge to the smallest ID in
its local connected component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.llm import shingles
from squallcast.llm.batches import (
    Batches,
    map_batches,
    map_rows,
    array_from_buffer,
    sanitize_text,
)
from squallcast.llm.components import connected_components, local_connected_components
from squallcast.llm.storage import materialize, settled
from squallcast.operators.skew import skew_aware_join

_TILE_KEYS = ("bucket", "band", "low", "high")
_HASHES_PER_STEP = 32
_PAIR_BATCH_SIZE = 1 << 17
# Join hint for a narrow build side that grows with the corpus. A shuffle hash join avoids broadcasting it, however
# well it compresses, and avoids sorting the wide side.
_SHUFFLE_HASH_HINT = "shuffle_hash"


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Similarity threshold and MinHash LSH parameters.

    With the defaults, a pair exactly at the threshold is missed by LSH with probability 3e-6 and is even less likely
    to be pruned. ``block_texts`` and ``block_shingles`` are approximate limits on block size and do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 5
    tolerance: float = 1e-7
    block_texts: int = 2048
    block_shingles: int = 1_000_000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes


def find_near_duplicates(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per ``doc_id``.

    ``n_links`` is the number of other documents that meet the similarity threshold, ``class_id`` is the smallest ID in
    the document's connected component, and ``kept`` is true for the document with that ID.

    Exact duplicates are collapsed into one weighted text before the join. Null, empty and blank texts are treated as
    duplicates of each other. Rows with a null ID are dropped. Rows that share an ID are treated as one document, with
    one of their texts chosen deterministically. Texts are never truncated, other columns are ignored, and empty input
    produces no rows.
    """
    texts = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", sanitize_text())
        .withColumn("variant", F.hash("text"))
    )
    with settled(_compute_signatures(texts, settings)) as signatures:
        doc_digests = materialize(signatures.select("doc_id", "digest"))
        representative = F.min(
            F.struct("doc_id", "variant", "size", "signature")
        ).alias("first")
        deduplicated = signatures.groupBy("digest").agg(
            representative, F.count("*").alias("copies")
        )
        nodes = materialize(deduplicated.select("digest", "copies", "first.*"))
    with settled(
        _prune_candidates(_assign_tiles(nodes, settings), settings)
    ) as candidates:
        edges = materialize(
            _verify_candidates(
                candidates.hint(_SHUFFLE_HASH_HINT).join(texts, ["doc_id", "variant"]),
                settings,
            )
        )
    clusters = (
        nodes.select("digest", "copies", F.col("doc_id").alias("node"))
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "digest",
            "coalesce(component, node) as class_id",
            "copies - 1 + coalesce(links, 0) as n_links",
        )
    )
    return skew_aware_join(doc_digests, clusters, ["digest"], "doc_id").select(
        "doc_id",
        "class_id",
        "n_links",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def min_required_matches(num_hashes: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of ``num_hashes`` MinHashes for a pair's posterior to reach ``tolerance``.

    Under a uniform prior, the posterior similarity after m matches is Beta(m + 1, num_hashes - m + 1). Its mass above
    the threshold equals the binomial probability of at most m successes in ``num_hashes`` + 1 trials with success
    probability ``threshold``.
    """
    trials = num_hashes + 1
    binomial_pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(num_hashes)
    )
    return sum(posterior < tolerance for posterior in accumulate(binomial_pmf))


def _compute_signatures(texts: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Return the ``digest`` of each document's words, its ``size`` in shingles and its MinHash ``signature``."""

    def compute_minhashes(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            digests, sizes, minhashes = shingles.sign(
                batch["text"], settings.shingle_words, settings.hashes
            )
            signatures = array_from_buffer(
                minhashes, np.arange(len(batch) + 1) * minhashes[0].nbytes, pa.binary()
            )
            id_columns = {"doc_id": batch["doc_id"], "variant": batch["variant"]}
            yield id_columns | {
                "digest": digests,
                "size": sizes,
                "signature": signatures,
            }

    hashed = map_batches(
        texts,
        compute_minhashes,
        "doc_id long, variant int, digest binary, size long, signature binary",
    )
    min_variant = F.min(F.struct("variant", "digest", "size", "signature")).alias("one")
    return hashed.groupBy("doc_id").agg(min_variant).select("doc_id", "one.*")


def _assign_tiles(nodes: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Replicate each text that shares an LSH bucket to every tile that includes its block.

    Both sides of the bucket join are plain shuffles, which lets adaptive query execution split a skewed bucket.
    """
    band_bytes = 2 * settings.band_hashes
    bands = [
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(settings.bands)
    ]
    bucket_keys = [
        F.xxhash64(F.lit(band_index), band) for band_index, band in enumerate(bands)
    ]
    entries = nodes.select(
        "doc_id", "size", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    required_blocks = F.greatest(
        F.count("*") / settings.block_texts, F.sum("size") / settings.block_shingles
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("texts"),
            F.least(F.ceil(required_blocks), F.count("*")).alias("blocks"),
        )
        .where("texts > 1")
    )
    return (
        entries.drop("size")
        .join(
            materialize(shared_buckets.drop("texts")).hint(_SHUFFLE_HASH_HINT), "bucket"
        )
        .join(nodes.select("doc_id", "variant", "copies", "signature"), "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "doc_id", "variant", "copies", "signature")
    )


def _prune_candidates(tiles: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Return the texts in each tile that belong to a candidate pair after pruning.

    ``place`` is the text's index among those texts, and ``partners`` is a bitmap of the later ones it is paired with.
    """
    step_ends = [
        *range(_HASHES_PER_STEP, settings.hashes, _HASHES_PER_STEP),
        settings.hashes,
    ]
    min_matches_by_step = {
        end: min_required_matches(end, settings.threshold, settings.tolerance)
        for end in step_ends
    }
    multipliers = shingles.generate_hash_multipliers(settings.band_hashes, 3)

    def prune_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile, group in groupby(rows, lambda row: row[: len(_TILE_KEYS)]):
            _, band, low, high = tile
            blocks, ids, variants, copies, packed = zip(
                *[row[len(_TILE_KEYS) :] for row in group]
            )
            signatures = np.frombuffer(b"".join(packed), "<u2").reshape(len(ids), -1)
            low_size = blocks.count(low)
            band_keys = (
                signatures.reshape(len(ids), settings.bands, -1)[:, : band + 1]
                @ multipliers
            ).T.copy()
            pair_mask = _candidate_pair_mask(
                signatures,
                band_keys,
                low_size,
                0 if low == high else low_size,
                min_matches_by_step,
            )
            (paired_indices,) = np.nonzero(
                pair_mask.any(axis=0) | pair_mask.any(axis=1)
            )
            for position, i in enumerate(paired_indices):
                yield *tile, position, ids[i], variants[i], copies[i], np.packbits(
                    pair_mask[i, paired_indices]
                ).tobytes()

    candidate_schema = (
        "place int, doc_id long, variant int, copies long, partners binary"
    )
    return map_rows(
        _partition_by_tile(tiles, "block", "doc_id"),
        prune_tiles,
        f"bucket long, band int, low int, high int, {candidate_schema}",
    )


def _candidate_pair_mask(
    signatures: np.ndarray,
    band_keys: np.ndarray,
    left_end: int,
    right_start: int,
    min_matches_by_step: dict[int, int],
) -> np.ndarray:
    """Return a mask of the pairs (i, j) that pass pruning, where i < ``left_end``, j >= ``right_start`` and i < j.

    A pair is assigned to its first matching band, so it is evaluated once regardless of how many buckets it shares.
    """
    size = len(signatures)
    pair_mask = np.zeros((size, size), bool)
    batch_rows = max(_PAIR_BATCH_SIZE // size, 1)
    for row_start in range(0, left_end, batch_rows):
        col_start = max(right_start, row_start)
        band_matches = (
            band_keys[:, row_start : min(row_start + batch_rows, left_end), None]
            == band_keys[:, None, col_start:]
        )
        left, right = np.nonzero(band_matches[-1] & ~band_matches[:-1].any(axis=0))
        left, right, matches, num_compared = (
            left + row_start,
            right + col_start,
            np.zeros(len(left), np.int64),
            0,
        )
        is_candidate = left < right
        for end, min_matches in min_matches_by_step.items():
            if not is_candidate.any():
                break
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            matches += (
                signatures[left, num_compared:end]
                == signatures[right, num_compared:end]
            ).sum(axis=1)
            is_candidate = matches >= min_matches
            num_compared = end
        pair_mask[left[is_candidate], right[is_candidate]] = True
    return pair_mask


def _verify_candidates(
    candidates: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Verify candidate pairs on their full texts and return one row per tile and matched ``node``.

    ``links`` counts the node's matching documents in the tile, and ``parent`` is the smallest ID in its local
    connected component.
    """

    def verify_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, lambda row: row[: len(_TILE_KEYS)]):
            rows_by_position = {
                row[len(_TILE_KEYS)]: row[len(_TILE_KEYS) + 1 :] for row in group
            }
            ids, copies, pair_bitmaps, texts = zip(*rows_by_position.values())
            pair_mask = np.unpackbits(
                np.frombuffer(b"".join(pair_bitmaps), np.uint8).reshape(len(ids), -1),
                axis=1,
            )
            left, right = np.divmod(
                np.flatnonzero(pair_mask).astype(np.int32), pair_mask.shape[1]
            )
            is_similar = (
                shingles.jaccard_similarity(
                    pa.array(texts), settings.shingle_words, left, right
                )
                >= settings.threshold
            )
            left = left[is_similar]
            right = right[is_similar]
            weights = np.array(copies, float)
            match_counts = np.bincount(left, weights[right], len(ids)) + np.bincount(
                right, weights[left], len(ids)
            )
            roots = local_connected_components(len(ids), left, right)
            min_ids = np.array(ids)
            np.minimum.at(min_ids, roots, ids)
            for i in np.flatnonzero(match_counts):
                yield ids[i], int(match_counts[i]), int(min_ids[roots[i]])

    tile_rows = candidates.select(
        *_TILE_KEYS, "place", "doc_id", "copies", "partners", "text"
    )
    return map_rows(
        _partition_by_tile(tile_rows, "place"),
        verify_tiles,
        "node long, links long, parent long",
    )


def _partition_by_tile(df: DataFrame, *sort_columns: str) -> DataFrame:
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, *sort_columns
    )
