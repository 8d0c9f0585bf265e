"""Check that boosting matches a brute-force split search while using far fewer passes than one per tree level."""

from unittest.mock import Mock

import numpy as np
import pytest

from squallcast.ml import boosting
from squallcast.ml.learners import boosted_trees, score
from squallcast.ml.trees import MAX_BINS, sum_leaf_values
from tests.test_footprint import points
from tests.trees import noisy_block, spread


def reference_tree_predictions(bins, gradients, hessians, node_mask, depth):
    """Grow a tree of up to ``depth`` levels by brute-force split search and predict the rows in ``node_mask``."""

    def leaf_gain(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    splits = [
        (node_mask & (column <= cut), node_mask & (column > cut))
        for column in bins
        for cut in range(MAX_BINS)
        if depth
    ]
    valid_splits = [
        children
        for children in splits
        if min(hessians[mask].sum() for mask in children) >= 1
    ]
    best_split = max(
        [[node_mask], *valid_splits], key=lambda children: sum(map(leaf_gain, children))
    )
    if len(best_split) == 1:
        return node_mask * float(
            np.float32(
                -0.05 * gradients[node_mask].sum() / (hessians[node_mask].sum() + 1)
            )
        )
    return sum(
        reference_tree_predictions(bins, gradients, hessians, mask, depth - 1)
        for mask in best_split
    )


def test_boosted_trees_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 3)
    block = noisy_block(900, width=3)
    margins = np.full(900, -0.5)
    trees = boosting.fit_boosted_trees(
        spread(spark, block, 3), width=3, rounds=8, start=-0.5, seed=1
    )
    for tree_index in range(8):
        prob = 1 / (1 + np.exp(-margins))
        sampled = block.draws(1, tree_index) < 0.85
        derivatives = (
            np.rint(
                np.array([prob - block.labels, prob * (1 - prob)]) * sampled * 2**24
            )
            / 2**24
        )
        margins += reference_tree_predictions(
            block.bins, *derivatives, np.ones(900, bool), depth=4
        )
    assert len(trees) == 8 and sum_leaf_values(
        trees, block.bins
    ) - 0.5 == pytest.approx(margins, abs=1e-9)


def test_trees_with_repeated_splits_take_about_one_job_each(spark):
    training = points(spark, "a > 0 AND b > 0")
    sc = spark.sparkContext
    signs = training.of(
        training.rows.selectExpr("seq", "sign(a) AS a", "sign(b) AS b", "is_extreme"),
        ["a", "b"],
    )
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        model = boosted_trees(signs, trees=30)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 30 <= len(sc.statusTracker().getJobIdsForGroup("boosting")) < 45
    assert (
        score(model, signs.rows).where("int(probability > 0.5) != is_extreme").count()
        == 0
    )


@pytest.mark.parametrize(
    "size, splits, sweeps", [(40_000, 2, 3), (300_000, 7, 3), (900, 2, 5)]
)
def test_gradient_sums_are_exact_and_large_blocks_take_one_pass_per_feature_pair(
    monkeypatch, size, splits, sweeps
):
    block = noisy_block(size, width=8)
    columns = np.array([0, 2, 3, 6, 7])
    add_spy = Mock(wraps=np.add)
    cuts = [(feature, 15) for feature in range(splits)]
    with monkeypatch.context() as patch:
        patch.setattr(np, "add", add_spy)
        sums = boosting._compute_gradient_sums(
            [], cuts, columns, (1, 0), (block, np.zeros(size))
        )
    assert sum(len(call.args[1]) for call in add_spy.at.call_args_list) == sweeps * size
    cells = 2 ** np.arange(splits) @ (block.bins[:splits] > 15)
    sampled = block.draws(1, 0) < 0.85
    assert sorted(sums) == np.unique(cells).tolist()
    for cell, histograms in sums.items():
        rows = np.flatnonzero(sampled & (cells == cell))
        for feature, histogram in zip(columns, histograms, strict=True):
            assert (
                histogram.real
                == np.bincount(
                    block.bins[feature, rows], 0.5 - block.labels[rows], MAX_BINS
                )
            ).all()
            assert (
                histogram.imag
                == np.bincount(block.bins[feature, rows], minlength=MAX_BINS) / 4
            ).all()
