"""Pipeline stages from raw documents to packed training sequences. Each takes ``(spark, docs, data_dir)``.

Filter stages return the retained rows with all their columns, one row per ``doc_id``. Rows with a null id are dropped.
Null, empty and very long texts are handled as documented by each stage's operator. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squallcast.llm import quality
from squallcast.llm.exact_dedup import find_exact_duplicates
from squallcast.llm.jaccard_join import find_near_duplicates
from squallcast.llm.queries import read, build_sequence_layout


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by perplexity under a model trained on those marked as high quality in the ``labels`` table."""
    return _drop_rejected_documents(
        docs,
        quality.classify_quality(
            docs,
            quality.select_trusted_documents(docs, read(spark, data_dir, "labels")),
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id in each group."""
    return _drop_rejected_documents(
        docs, find_exact_duplicates(docs, fold_ascii_case=True, keep_largest=True)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each cluster."""
    return _drop_rejected_documents(docs, find_near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence."""
    return build_sequence_layout(docs)


def _drop_rejected_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` whose filter results are all ``kept``.

    The input columns are wrapped in a struct to avoid name collisions with helper columns.
    """
    kept_ids = (
        filter_results.groupBy("doc_id")
        .agg(F.every("kept").alias("kept"))
        .where("kept")
    )
    kept_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    return kept_rows.withColumn("place", row_number).where("place = 1").select("row.*")
