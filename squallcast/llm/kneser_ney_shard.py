"""Partial counts and scoring weights for one shard of a Kneser-Ney language model.

A text's log probability is decomposed into one weight per word, per observed bigram and per observed trigram. Each
n-gram's weight includes its backoff penalty up front, and an observed higher-order n-gram cancels that penalty
(Heafield, Koehn and Lavie, 2012). The sum is unchanged, and a shard can score without looking up n-grams in other
shards.
"""

import math

import numpy as np
import pandas as pd

from squallcast.llm.ngrams import BOUNDARY, ngram_keys, representative_indices

# Unigrams back off to a uniform distribution over the observed vocabulary plus this many unseen words.
UNSEEN_WORDS = 10**7

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_START_KEY = ngram_keys(np.full((2, 1), BOUNDARY))


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with a count of 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the count-of-counts ``spectrum``."""
    if spectrum[:4].all():
        counts = np.arange(1, 4)
        estimate = (
            counts
            - (counts + 1)
            * spectrum[0]
            / (spectrum[0] + 2 * spectrum[1])
            * spectrum[1:4]
            / spectrum[:3]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.append(0, _DEFAULT_DISCOUNTS)


class ShardCounts:
    """Trigram counts for one shard, with the distinct word ``pairs`` and ``words`` they contain.

    For each trigram, ``context`` and ``bigram`` are indices into ``pairs``. Bigrams come first in ``pairs``, and for
    each one, ``middle`` and ``last`` are indices into ``words``. All trigrams ending in the same bigram are colocated
    in one shard, so ``continuations``, the number of distinct words preceding each bigram, is already a global count.
    """

    def __init__(self, table: np.ndarray, shared_words: np.ndarray):
        self.trigrams = ngram_keys(table[:3])
        self.counts = table[3].copy()
        num_trigrams = len(self.counts)
        codes, self.pairs = pd.factorize(
            np.concatenate([ngram_keys(table[1:3]), ngram_keys(table[:2]), _START_KEY])
        )
        self.bigram, self.context, (self.start,) = np.split(
            codes, [num_trigrams, 2 * num_trigrams]
        )
        self.continuations = np.bincount(self.bigram)
        bigram_words = table[1:3].take(representative_indices(self.bigram), axis=1)
        codes, self.words = pd.factorize(np.concatenate([*bigram_words, shared_words]))
        self.middle, self.last = codes[: bigram_words.size].reshape(bigram_words.shape)

    @property
    def keys(self) -> np.ndarray:
        """The pair and word keys whose counts must be aggregated across shards."""
        return np.concatenate([self.pairs, self.words])

    def tallies(self) -> np.ndarray:
        """Return this shard's five partial counts for each of the ``keys``.

        These are the total count of n-grams with the key as their context, the number of those n-grams with a count
        of 1, 2 and 3+, and, for a word, the number of distinct words preceding it.
        """
        partial_counts = np.zeros((5, len(self.pairs) + len(self.words)), np.int64)
        pair_stats, word_stats = np.split(partial_counts, [len(self.pairs)], axis=1)
        orders = (pair_stats, self.context, self.counts), (
            word_stats,
            self.middle,
            self.continuations,
        )
        for stats, contexts, counts in orders:
            stats[0] = np.bincount(contexts, counts, stats.shape[1])
            for bucket in (1, 2, 3):
                stats[bucket] = np.bincount(
                    contexts[np.minimum(counts, 3) == bucket], minlength=stats.shape[1]
                )
        word_stats[4] = np.bincount(self.last, minlength=len(self.words))
        return partial_counts


class ShardWeights:
    """Scoring weights for one shard, built from the global ``totals`` and per-order count-of-counts ``spectra``."""

    def __init__(self, shard: ShardCounts, totals: np.ndarray, spectra: np.ndarray):
        unigram_discounts, bigram_discounts, trigram_discounts = map(discounts, spectra)
        pair_totals, word_totals = np.split(totals, [len(shard.pairs)], axis=1)
        vocab_size, num_bigrams, _ = spectra.sum(axis=1)

        p_unseen = (
            spectra[0]
            @ unigram_discounts[[1, 2, 3, 3, 3]]
            / num_bigrams
            / (vocab_size + UNSEEN_WORDS)
        )
        p_unigram = (
            _apply_discounts(word_totals[4], unigram_discounts) / num_bigrams + p_unseen
        )
        word_backoff = _backoff_weights(word_totals, bigram_discounts)
        pair_backoff = _backoff_weights(pair_totals, trigram_discounts)
        p_bigram_lower = word_backoff[shard.middle] * p_unigram[shard.last]
        p_bigram = (
            _apply_discounts(shard.continuations, bigram_discounts)
            / word_totals[0, shard.middle]
            + p_bigram_lower
        )
        p_trigram_lower = pair_backoff[shard.context] * p_bigram[shard.bigram]
        p_trigram = (
            _apply_discounts(shard.counts, trigram_discounts)
            / pair_totals[0, shard.context]
            + p_trigram_lower
        )

        # No bigram leads to a text's initial context, so the boundary token carries that context's backoff weight.
        # Bigrams that end a text need no backoff weight, since nothing follows them.
        is_boundary = shard.words == BOUNDARY
        word_backoff[is_boundary] *= pair_backoff[shard.start]
        bigram_backoff = np.where(
            is_boundary[shard.last], 1, pair_backoff[: len(p_bigram)]
        )
        self._words = _LogWeightTable(shard.words, p_unigram * word_backoff, p_unseen)
        self._bigrams = _LogWeightTable(
            shard.pairs[: len(p_bigram)], p_bigram / p_bigram_lower * bigram_backoff, 1
        )
        self._trigrams = _LogWeightTable(shard.trigrams, p_trigram / p_trigram_lower, 1)

    def of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the log weight of each trigram. The weights of a whole text sum to its log probability."""
        lower_order_weights = self._words.of(trigrams[1]) + self._bigrams.of(
            ngram_keys(trigrams[1:])
        )
        return lower_order_weights + self._trigrams.of(ngram_keys(trigrams))


class _LogWeightTable:
    """Lookup table from key to log weight, with a default for missing keys."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, default: float):
        self._keys = pd.Index(keys)
        self._logs = np.append(np.log(weights), math.log(default))

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._logs[self._keys.get_indexer(keys)]


def _apply_discounts(counts: np.ndarray, discount_values: np.ndarray) -> np.ndarray:
    return counts - discount_values[np.minimum(counts, 3)]


def _backoff_weights(totals: np.ndarray, discount_values: np.ndarray) -> np.ndarray:
    """Return the probability mass each context reserves for the next lower order, or 1 for an unseen context."""
    discounted_mass = sum(
        discount_values[bucket] * totals[bucket] for bucket in (1, 2, 3)
    )
    return np.divide(
        discounted_mass,
        totals[0],
        out=np.ones(len(discounted_mass)),
        where=totals[0] > 0,
    )
