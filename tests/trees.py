"""Helpers that generate binned feature data for the tree ensemble tests."""

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from squallcast.ml.trees import MAX_BINS, Block


def noisy_block(num_rows: int, width: int) -> Block:
    """Generate a block of random rows whose label is a noisy function of the first two features."""
    rng = np.random.default_rng(5)
    bins = rng.integers(MAX_BINS, size=(width, num_rows), dtype=np.uint8)
    labels = np.hypot(bins[0] - 16.0, bins[1] - 16.0) + rng.normal(0, 2, num_rows) > 14
    return Block(bins, labels.astype(np.uint8), rng.integers(-(2**63), 2**63, num_rows))


def spread(spark: SparkSession, block: Block, num_blocks: int) -> RDD[Block]:
    """Split the block into an RDD of `num_blocks` blocks, one per partition, plus one empty partition."""
    blocks = [
        Block(*(values[..., i::num_blocks].copy() for values in block))
        for i in range(num_blocks)
    ]
    return spark.sparkContext.parallelize(blocks, num_blocks + 1)
