"""Quality classifier that rejects documents with high perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.llm import kneser_ney
from squallcast.llm.batches import sanitize_text
from squallcast.llm.storage import materialize, settled
from squallcast.operators.skew import skew_aware_join

_MOST_BROADCAST_IDS = 2_000_000


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``lang`` and ``text`` of the documents labelled with ``quality`` 1 and not labelled ``toxic``.

    A null ``quality`` excludes the document. A null ``toxic`` is treated as non-toxic.
    """
    trusted_ids = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    if trusted_ids.count() <= _MOST_BROADCAST_IDS:
        trusted_ids = F.broadcast(trusted_ids)
    return (
        docs.select("doc_id", "lang", "text")
        .join(trusted_ids, "doc_id", "left_semi")
        .drop("doc_id")
    )


def classify_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    quantile: float = 0.98,
    margin: float = 10.0,
    held_out_fraction: float = 0.1,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``limit`` and a ``kept`` flag for each document.

    The texts in ``trusted_docs`` are deduplicated and split by hash into a training set and a held-out set of
    ``held_out_fraction``. The held-out set calibrates the model on unseen high-quality text: the limit is ``margin``
    times the ``quantile`` of the held-out perplexities.

    The limit is inclusive. A language with no held-out text uses the highest limit of the other languages, and
    documents in a language with no trusted text are kept unscored. A null language is treated as a separate language.
    Null, empty and blank texts are rejected. Duplicate rows produce one output row. Texts are never truncated, other
    columns are ignored, and empty input produces no rows.
    """
    has_words = F.col("text").rlike(r"(?U)\S")
    texts = (
        trusted_docs.select("lang", sanitize_text())
        .where(has_words)
        .distinct()
        .withColumn("doc_id", F.xxhash64("text"))
    )
    is_held_out = F.pmod("doc_id", F.lit(1000)) < 1000 * held_out_fraction
    with settled(texts) as distinct_texts:
        model = kneser_ney.train(distinct_texts.where(~is_held_out))
        # Rounding to 1% steps leaves a few thousand distinct values per language, regardless of the number of texts.
        log_quantile = F.percentile(F.round(F.log("perplexity"), 2), quantile)
        held_out_scores = kneser_ney.compute_perplexities(
            distinct_texts.where(is_held_out), model, passes=1
        )
        limits = materialize(
            held_out_scores.groupBy(F.struct("lang").alias("key")).agg(
                (margin * F.exp(log_quantile)).alias("limit")
            )
        )
    scores = materialize(
        kneser_ney.compute_perplexities(docs, model).withColumn("key", F.struct("lang"))
    )
    max_limit = F.lit(limits.agg(F.max("limit")).first()[0])
    limit = F.when(F.col("perplexity").isNotNull(), F.coalesce("limit", max_limit))
    is_within_limit = F.coalesce(F.col("perplexity") <= limit, F.lit(True))
    return skew_aware_join(scores, limits, ["key"], "doc_id").select(
        "doc_id",
        "lang",
        "perplexity",
        limit.alias("limit"),
        (is_within_limit & (F.col("n_words") > 0)).alias("kept"),
    )
