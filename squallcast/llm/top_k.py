"""Exact top-k inner product search. Vectors are sharded, and each block of queries searches one M-tree per shard."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallcast.llm.metric_tree import MetricTree

PAGE_SIZE = 256
# Approximate number of vector components per shard and per query block. A task holds one of each in memory.
SHARD_COMPONENTS = 1 << 19

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and vectors whose norm is
    large enough for inner products to overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The norm check also drops invalid vectors: nulls propagate, and NaN and infinity compare greater than any number.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    page_size: int = PAGE_SIZE,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per ``query_id``, as a 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize``. Ties go to the smaller ``vec_id``, and rows with the query's own
    id are excluded. Shorter vectors are zero-padded. Duplicate rows in ``vectors`` are separate candidates, while
    queries are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored, and the
    result is empty if either input is empty.

    Rows are hash-partitioned into shards by id, so duplicate vectors are distributed evenly. Each (shard, block) pair
    is a task that emits up to ``k`` rows per query.
    """
    if k < 1 or page_size < 2:
        raise ValueError("k must be at least 1 and page_size at least 2")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    num_shards, num_blocks = (
        _count_shards(df, shard_components) for df in (vectors, queries)
    )
    candidates = vectors.select(
        "vec_id",
        "vector",
        _hash_shard_id(num_shards).alias("shard"),
        _explode_shard_ids(num_blocks).alias("block"),
    )
    replicated_queries = queries.select(
        "vec_id", "vector", _explode_shard_ids(num_shards), _hash_shard_id(num_blocks)
    ).toDF("query_id", "query", "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(block):
            shard_vectors = shard["vector"].combine_chunks()
            query_vectors = block["query"].combine_chunks()
            dim = max(
                array.value_lengths().to_numpy().max()
                for array in (shard_vectors, query_vectors)
            )
            tree = MetricTree(
                shard["vec_id"].to_numpy(),
                _to_padded_matrix(shard_vectors, dim),
                page_size,
            )
            for query_id, query in zip(
                block["query_id"].to_pylist(), _to_padded_matrix(query_vectors, dim)
            ):
                results += [(query_id, *hit) for hit in tree.search(query, k, query_id)]
        return pa.table(
            list(np.array(results, np.int64).reshape(-1, 3).T),
            ["query_id", "score", "vec_id"],
        )

    # Each (shard, block) pair is small but compute-heavy, so set the partition count instead of relying on data size.
    num_partitions = min(
        2 * num_shards * num_blocks,
        64 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    left, right = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (candidates, replicated_queries)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        left.cogroup(right)
        .applyInArrow(search_shard, "query_id long, score long, vec_id long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _count_shards(df: DataFrame, shard_components: int) -> int:
    return math.ceil(
        (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / shard_components
    )


def _hash_shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_shards).cast("int")


def _explode_shard_ids(num_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
