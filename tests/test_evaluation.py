import json
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from squallcast.functions.metrics import metric_columns
from squallcast.ml.calibration import fit_sigmoids
from squallcast.operators.evaluation import (
    estimate_roc_auc,
    evaluate,
    filter_valid_cases,
    rank_candidates,
)
from squallcast.queries import evaluation
from squallcast.sources.tables import load_table
from tests.support import assert_same_rows, pairwise_auc


def cases(spark, **groups):
    frames = [
        pd.DataFrame({"group": name, "outcome": y, "probability": p})
        for name, (y, p) in groups.items()
    ]
    return spark.createDataFrame(pd.concat(frames))


def test_metrics_match_hand_computed_values(spark):
    outcomes = [0, 0, 0, 1, 0, 1, 0, 1, 1, 0]
    probabilities = [0.05, 0.1, 0.2, 0.2, 0.3, 0.3, 0.6, 0.7, 0.9, 0.1]
    result = evaluate(cases(spark, only=(outcomes, probabilities)), ["group"]).first()
    assert (result.tn, result.fp, result.fn, result.tp) == (4, 2, 1, 3)
    metric_names = (
        "accuracy",
        "balanced_accuracy",
        "precision",
        "recall",
        "f1",
        "mcc",
        "roc_auc",
    )
    metrics = [result[name] for name in metric_names]
    assert metrics == pytest.approx(
        [0.7, 0.708333, 0.6, 0.75, 0.666667, 0.408248, 0.833333], abs=1e-6
    )


def test_metrics_do_not_overflow_on_trillions_of_rows(spark):
    counts = spark.createDataFrame(
        [[count * 10**12 for count in (4, 2, 1, 3)]], ["tn", "fp", "fn", "tp"]
    )
    assert counts.withColumns(metric_columns()).first().mcc == pytest.approx(
        0.408248, abs=1e-6
    )


def test_ranking_distinguishes_fractions_that_are_equal_as_doubles(spark):
    n = 10**12
    assert (n - 1) / n == n / (n + 1)
    rows = [
        ("80/20", "a", n - 1, 1, 0, n, n, Decimal(n**2)),
        ("80/20", "b", n, 1, 9, n, n, Decimal(n**2)),
        ("70/30", "c", n, 1, 9, n, n, Decimal(n**2 + 1)),
        ("80/20", "d", n, 1, 9, n, 0, Decimal(0)),
        ("70/30", "a", n, 1, 9, n, n, Decimal(n**2)),
    ]
    counts_schema = "tp long, fn long, fp long, positives long, negatives long, half_pairs_won decimal(38,0)"
    ranked = rank_candidates(
        spark.createDataFrame(
            rows, f"split_name string, model_name string, {counts_schema}"
        )
    )
    assert [row[:2] for row in ranked.orderBy("place").collect()] == [
        rows[index][:2] for index in (2, 1, 4, 3, 0)
    ]


def test_estimated_auc_is_accurate_for_clustered_or_tied_probabilities(spark):
    rng = np.random.default_rng(0)
    outcomes = (rng.random(30_000) < 0.03).astype(int)
    scores = rng.normal(outcomes, 1)
    groups = {
        "near_zero": (outcomes, np.exp(8 * scores - 90)),
        "near_one": (outcomes, 1 - 1e-12 * np.exp(-scores)),
        "tied": (outcomes, (scores > 1) / 2),
        "few": ([0, 1, 0], [0.1, 0.2, 0.3]),
    }
    for row in estimate_roc_auc(cases(spark, **groups), ["group"]).collect():
        assert row.positives == sum(groups[row.group][0])
        assert row.roc_auc == pytest.approx(pairwise_auc(*groups[row.group]), abs=0.001)


def test_estimated_auc_is_close_to_exact_on_edge_case_backtests(spark, awkward_dir):
    exact = evaluation.holdout_roc_auc(spark, awkward_dir)
    assert_same_rows(
        evaluation.approx_roc_auc(spark, awkward_dir), exact, tolerance=0.0005
    )


def test_calibration_converges_to_optimum(spark, awkward_dir, either_way):
    grouped = (
        filter_valid_cases(load_table(spark, awkward_dir, "backtests"))
        .toPandas()
        .groupby(["split_name", "model_name"])
    )
    curves = evaluation.calibrate_probabilities(spark, awkward_dir).collect()
    assert len(curves) == grouped.ngroups
    for curve in curves:
        group = grouped.get_group((curve.split_name, curve.model_name))
        assert (curve.positives, curve.negatives) == (
            group.outcome.sum(),
            (1 - group.outcome).sum(),
        )
        target = np.where(
            group.outcome == 1,
            (curve.positives + 1) / (curve.positives + 2),
            1 / (curve.negatives + 2),
        )
        fitted = 1 / (1 + np.exp(-(curve.slope * group.probability + curve.intercept)))
        gradient = [
            (fitted - target).mean(),
            ((fitted - target) * group.probability).mean(),
        ]
        assert gradient == pytest.approx([0, 0], abs=1e-9)
        assert curve.log_loss == pytest.approx(
            -(target * np.log(fitted) + (1 - target) * np.log(1 - fitted)).mean()
        )


def test_calibration_handles_constant_and_perfectly_separating_scores(spark):
    groups = {
        "constant": ([0, 0, 1], [0.5] * 3),
        "separating": ([0] * 8 + [1] * 8, [0.5] * 8 + [0.5 + 2**-20] * 8),
    }
    curves = {
        row.group: row
        for row in fit_sigmoids(cases(spark, **groups), ["group"]).collect()
    }
    assert (curves["constant"].slope, curves["constant"].intercept) == (
        0,
        pytest.approx(np.log(7 / 11)),
    )
    assert curves["separating"].slope == pytest.approx(2 * np.log(9) * 2**20, abs=0.001)


def test_leaderboard_writes_ranked_csv_and_best_model(spark, small_dir, tmp_path):
    best = (
        evaluation.model_leaderboard(spark, small_dir, tmp_path)
        .where("is_best")
        .first()
    )
    (csv_path,) = (tmp_path / "leaderboard").glob("*.csv")
    assert pd.read_csv(csv_path).place.tolist() == list(range(1, 11))
    winner = json.loads((tmp_path / "winner.json").read_text())
    assert (winner["split_name"], winner["model_name"], winner["threshold"]) == (
        best.split_name,
        best.model_name,
        0.3,
    )
