import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squallcast.llm import kneser_ney, quality, queries
from squallcast.llm.ngrams import sum_trigram_counts, compress_table, decompress_table
from tests.llm.corpus import documents, prose, sort_rows

DOCUMENTS_SCHEMA = "doc_id long, lang string, text string"
EDGE, UNSEEN = "<s>", "<unseen>"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str]):
        self.vocabulary = {
            EDGE,
            *(word for text in texts for word in (text or "").split()),
        }
        counts = {
            3: Counter(
                trigram
                for text in texts
                for trigram in self.trigrams((text or "").split())
            )
        }
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.following = defaultdict(dict)
        self.discounts = {}
        for order, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n = Counter(ngram_counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in range(1, 5)):
                estimated = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[order][1:] = (
                    estimated if min(estimated) > 0 else self.discounts[order][1:]
                )

    def trigrams(self, words: list[str]) -> list[tuple]:
        padded = [EDGE, EDGE, *words, EDGE]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.vocabulary) + 10**7)
        counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count, discount_mass = counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in counts.values()
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text: str | None) -> float:
        words = (text or "").split()
        words = [
            UNSEEN if words[max(i - 2, 0) : i] == [word, word] else word
            for i, word in enumerate(words)
        ]
        trigrams = Counter(self.trigrams(words))
        probabilities = [self.probability(ngram) for ngram in trigrams]
        return math.exp(
            -np.average(np.log(probabilities), weights=list(trigrams.values()))
        )


@pytest.mark.parametrize(
    ("words_per_shard", "short_ids", "words_per_task", "passes"),
    [(10**6, 65_000, 10**6, 3), (1_500, 20, 100, 3), (700, 0, 10**6, 1)],
)
def test_sharded_perplexities_match_reference(
    spark, words_per_shard, short_ids, words_per_task, passes
):
    rng = random.Random(5)
    train_rows = [
        (n, lang, prose(rng, 100, str(lang)))
        for n, lang in enumerate(["en"] * 70 + [None] * 20)
    ]
    train_rows += [(1, "tiny", "one two one"), (2, "en", None), train_rows[0]]
    texts = [
        None,
        "",
        "never seen",
        "en1 " * 30,
        train_rows[3][2],
        " en1\n\ten2 ",
        prose(rng, 30, "en") * 2_000,
    ]
    docs = [(n, "en", text) for n, text in enumerate(texts)]
    docs += [
        (20, None, prose(rng, 50, "None")),
        (None, "tiny", "one one"),
        (21, "other", "en1"),
        (2, "en", "en2"),
    ]

    model = kneser_ney.train(
        documents(spark, train_rows, DOCUMENTS_SCHEMA), words_per_shard, short_ids
    )
    result = kneser_ney.compute_perplexities(
        documents(spark, docs + docs[3:5], DOCUMENTS_SCHEMA),
        model,
        words_per_task,
        passes,
    )

    ref_models = {
        lang: ReferenceKneserNey([row[2] for row in train_rows if row[1] == lang])
        for lang in ("en", None, "tiny")
    }
    assert ref_models["en"].discounts[3][1] != 0.5
    oov_prob, *vocab_probs = [
        ref_models["en"].probability(("en1", "en2", word))
        for word in [UNSEEN, *ref_models["en"].vocabulary]
    ]
    assert sum(vocab_probs) + 10**7 * oov_prob == pytest.approx(1)
    expected = [
        (
            n,
            lang,
            len((text or "").split()),
            (
                pytest.approx(ref_models[lang].perplexity(text))
                if lang in ref_models
                else None
            ),
        )
        for n, lang, text in docs
    ]
    assert sort_rows(result) == sort_rows(expected)


def test_words_outside_short_id_range_are_scored_consistently(spark):
    words = [f"w{i:06d}" for i in range(150_000)]
    model = kneser_ney.train(
        documents(spark, [(1, "en", " ".join(words))] * 2, DOCUMENTS_SCHEMA), 50_000
    )
    docs = [
        (start, "en", " ".join(words[start : start + 20]))
        for start in (10, 40_000, 65_520, 149_000)
    ]
    reversed_doc = (150_000, "en", " ".join(words[149_020:149_000:-1]))
    result = sorted(
        kneser_ney.compute_perplexities(
            documents(spark, [*docs, reversed_doc], DOCUMENTS_SCHEMA), model
        ).collect()
    )
    low_id_ppl, *high_id_ppls, reversed_ppl = [row.perplexity for row in result]
    assert (
        high_id_ppls == pytest.approx([low_id_ppl] * 3)
        and reversed_ppl > 100 * low_id_ppl
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.sampled_from([0, 1, 300, 65_534, 65_535, 2**47, -1, -(2**63)])] * 3
        )
    )
)
def test_table_compression_round_trips(rows):
    table = np.array(rows, np.int64).reshape(-1, 3).T
    assert decompress_table(compress_table(table)).tolist() == table.tolist()


def test_sums_trigram_counts_across_tables():
    table = np.array([(0, 0, 2, 1), (0, 2, 0, 2**40), (2**47, 0, 2, 3)]).T
    assert sorted(sum_trigram_counts([table[:, 1:], table]).T.tolist()) == [
        [0, 0, 2, 1],
        [0, 2, 0, 2**41],
        [2**47, 0, 2, 6],
    ]


def test_rejects_low_quality_text_using_per_language_thresholds(spark):
    rng = random.Random(6)
    train_rows = [
        (n, lang, prose(rng, 80, str(lang)))
        for n, lang in enumerate(["en", None] * 150)
    ]
    # The low-quality samples are synthetic.
    expected_kept = {
        ("en", prose(rng, 80, "en")): True,
        (None, prose(rng, 80, "None")): True,
        ("en", prose(rng, 80, "None")): False,
        (None, "BUY!! NOW!! $$$ ### " * 20): False,
        ("en", "en1 " * 80): False,
        ("en", None): False,
        ("unlabelled", " \n"): False,
        ("unlabelled", "anything at all"): True,
    }
    docs = [(n, *row) for n, row in enumerate(expected_kept)]
    result = sorted(
        quality.classify_quality(
            documents(spark, docs * 2, DOCUMENTS_SCHEMA),
            documents(spark, train_rows, DOCUMENTS_SCHEMA),
        ).collect()
    )
    assert [row.kept for row in result] == list(expected_kept.values())
    assert len({row.limit for row in result}) == 3


def test_handles_empty_input(spark):
    empty_df = documents(spark, [], DOCUMENTS_SCHEMA)
    single_doc_df = documents(spark, [(1, "en", "some words")], DOCUMENTS_SCHEMA)
    assert quality.classify_quality(empty_df, single_doc_df).collect() == []
    assert quality.classify_quality(single_doc_df, empty_df).collect() == [
        (1, "en", None, None, True)
    ]


@pytest.mark.parametrize("broadcast_up_to", [0, 100])
def test_selects_only_high_quality_non_toxic_documents(
    spark, monkeypatch, broadcast_up_to
):
    monkeypatch.setattr(quality, "_MOST_BROADCAST_IDS", broadcast_up_to)
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, None, 0),
        (3, 1, 1),
        (4, 0, 0),
        (None, 1, 0),
    ]
    labels_df = documents(spark, label_rows, "doc_id long, quality int, toxic int")
    docs_df = documents(
        spark, [(n, "en", str(n)) for n in [*range(6), None]], DOCUMENTS_SCHEMA
    )
    assert sort_rows(quality.select_trusted_documents(docs_df, labels_df)) == [
        ("en", "0"),
        ("en", "1"),
    ]


def test_accuracy_on_held_out_labels(spark, small_dir):
    docs_df, labels_df = (
        queries.read(spark, small_dir, name) for name in ("documents", "labels")
    )
    predictions_df = quality.classify_quality(
        docs_df,
        quality.select_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0")),
    )
    holdout_pdf = predictions_df.join(
        labels_df.where("doc_id % 2 = 1 OR quality = 0"), "doc_id"
    ).toPandas()
    retention_rates = holdout_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.15
