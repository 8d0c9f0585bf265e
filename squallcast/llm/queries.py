"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.llm import bpe, packing, quality, web_archives
from squallcast.llm.exact_dedup import find_exact_duplicates
from squallcast.llm.jaccard_join import find_near_duplicates
from squallcast.llm.line_chunks import remove_repeated_chunks
from squallcast.llm.site_templates import extract_main_text
from squallcast.llm.token_counts import count_tokens
from squallcast.llm.top_k import quantize, top_k
from squallcast.sources.scratch import create_temp_folder
from squallcast.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SEQUENCE_LENGTH = 4096
SEPARATOR_ID = 1

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
    WHERE doc_id IS NOT NULL
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY content)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with the site template removed, and its length in code points."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_subtrees",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP packages, read them back and return each page's record metadata. Fails on corruption."""
    packages = web_archives.write_packages(
        read(spark, data_dir, "pages"), create_temp_folder(spark, "packages")
    )
    records = web_archives.resolve_revisits(web_archives.read_records(packages))
    valid_records = records.where(
        F.assert_true(
            F.col("error").isNull(), F.concat_ws(": ", "path", "error")
        ).isNull()
    )
    return valid_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks already seen in an earlier document, and report which lines were removed."""
    return remove_repeated_chunks(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = quantize(read(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into sequences of ``SEQUENCE_LENGTH`` tokens."""
    return build_sequence_layout(read(spark, data_dir, "documents"), tokenizer_dir)


def quality_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    return quality.classify_quality(
        docs, quality.select_trusted_documents(docs, read(spark, data_dir, "labels"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(
        read(spark, data_dir, "documents"), fold_ascii_case=True, keep_largest=True
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's position, with a checksum instead of its token ids."""
    pieces = packing.tokenize_and_split(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        SEPARATOR_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_LENGTH,
        carry=["ids_crc32"],
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
