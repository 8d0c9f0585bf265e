"""Turn raw documents into packed training sequences: quality filtering, exact and near deduplication, and packing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from squallcast.llm import stages
from squallcast.llm.queries import read
from squallcast.llm.storage import materialize_and_clean_up

STAGES = [
    ("quality", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
