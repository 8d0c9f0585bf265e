"""Distributed solvers fit the data correctly regardless of how it is partitioned."""

import numpy as np
import pyarrow as pa
import pytest

from squallcast.ml import linear
from squallcast.ml.arrays import sum_over_tasks, to_list_array, to_probability
from squallcast.ml.linear import fit_pooled, log_loss, squared_hinge
from squallcast.ml.network import NeuralNetwork
from tests.support import pairwise_auc

REFERENCE_LOSSES = {
    log_loss: lambda margins: np.logaddexp(0, -margins),
    squared_hinge: lambda margins: np.maximum(1 - margins, 0) ** 2,
}


def test_sum_over_tasks_supports_variable_length_vectors(spark):
    def count_and_sum(batches):
        ids = np.array(
            [value for batch in batches for value in batch["id"].to_pylist()], float
        )
        return {-5: np.array([len(ids), ids.sum()]), 7: np.ones(1)} if len(ids) else {}

    totals = sum_over_tasks(spark.range(0, 3, numPartitions=5), count_and_sum)
    assert {key: vector.tolist() for key, vector in totals.items()} == {
        -5: [3, 3],
        7: [3],
    }


@pytest.mark.parametrize("loss", REFERENCE_LOSSES)
def test_pooled_solution_is_local_minimum(spark, loss):
    rng = np.random.default_rng(1)
    # Include a constant column, a duplicate column and an extreme outlier, with nearly separable classes.
    x = rng.normal(size=(400, 2)) @ [[1, 0, 0, 1], [0, 1, 0, 0]]
    y = (x[:, 0] + 0.1 * rng.normal(size=400) > 0.5).astype(float)
    x[0, 1] = 500
    train_df = spark.createDataFrame(
        pa.table({"x": to_list_array(x), "for_one": 3 * y, "for_zero": 1 - y})
    )
    solution = fit_pooled(train_df.repartition(3), width=4, penalty=0.5, loss=loss)

    def objective(coefficients):
        losses = REFERENCE_LOSSES[loss](
            (2 * y - 1) * (coefficients[0] + x @ coefficients[1:])
        )
        return (1 + 2 * y) @ losses + 0.25 * coefficients[1:] @ coefficients[1:]

    minimum = objective(solution.coefficients)
    assert solution.objective == pytest.approx(minimum)
    assert all(
        minimum < objective(solution.coefficients + delta)
        for delta in 1e-4 * rng.normal(size=(200, 5))
    )


def test_model_averaging_learns_circular_decision_boundary(spark):
    x = np.random.default_rng(2).normal(size=(6_000, 3))
    y = (np.hypot(x[:, 0], x[:, 1]) > 1.6).astype(int)
    train_df = spark.createDataFrame(
        pa.table({"x": to_list_array(x[:5_000]), "y": y[:5_000]})
    )
    network = NeuralNetwork((3, 64, 32, 1), max_epochs=100)
    # Include a single-row partition and an empty partition.
    weights = network.fit(
        train_df.repartition(3).union(train_df.limit(1).repartition(2)),
        [0, 0, 0],
        [1, 1, 1],
    )
    assert (
        pairwise_auc(y[5_000:], to_probability(network.margins(weights, x[5_000:])))
        > 0.99
    )


def test_raises_when_solver_does_not_converge(monkeypatch):
    monkeypatch.setattr(linear, "MAX_STEPS", 2)
    y = np.arange(10) >= 5
    with pytest.raises(ArithmeticError, match="not converged after 2 steps"):
        linear.solve_locally(np.arange(10.0)[:, None], 1.0 * y, 1.0 * ~y, penalty=0.01)


def test_loss_is_evaluated_only_for_nonzero_class_weights():
    rng, eval_sizes = np.random.default_rng(3), []
    x = rng.normal(size=(40, 2))
    coefficients = rng.normal(size=3)
    pos_weights, neg_weights = np.repeat(
        [[2.0, 0, 0.7, 0], [0, 1.5, 0.3, 0]], 10, axis=1
    )

    def log_loss_spy(margins):
        eval_sizes.append(margins.size)
        return log_loss(margins)

    (terms,) = linear.compute_loss_terms(
        x, pos_weights, neg_weights, coefficients[None], log_loss_spy
    )
    design_matrix = np.column_stack([np.ones(40), x])
    probs = to_probability(design_matrix @ coefficients)
    loss = -pos_weights @ np.log(probs) - neg_weights @ np.log(1 - probs)
    gradient = (neg_weights * probs - pos_weights * (1 - probs)) @ design_matrix
    hessian = (
        design_matrix.T
        * ((pos_weights + neg_weights) * probs * (1 - probs))
        @ design_matrix
    )
    assert (
        terms == pytest.approx([loss, *gradient, *hessian.ravel()])
        and sum(eval_sizes) == 50
    )


def test_local_solver_computes_one_hessian_per_step(monkeypatch):
    rng = np.random.default_rng(4)
    hessian_calls = []
    original_with_ones = linear.with_ones
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + 0.2 * rng.normal(size=300) > 0.5).astype(float)
    reference = linear.NewtonState(3, penalty=1.0)
    while not reference.done:
        reference.advance(
            linear.compute_loss_terms(x, y, 1 - y, reference.trials, log_loss)
        )
    monkeypatch.setattr(
        linear,
        "with_ones",
        lambda rows: hessian_calls.append(len(rows)) or original_with_ones(rows),
    )
    solution = linear.solve_locally(x, y, 1 - y, penalty=1.0)
    assert solution.coefficients == pytest.approx(reference.coefficients, rel=1e-10)
    assert len(hessian_calls) == solution._steps_taken == reference._steps_taken
