"""Linear classifiers fitted to convergence with Newton's method, either one pooled model or one model per group.

Rows stay distributed, and each iteration is one pass in which tasks sum the loss, gradient and Hessian. The classes
are almost separable, so MLlib's first-order solvers need hundreds of passes where Newton's method needs a few.
MLlib also fits only one model per job, whereas here every group small enough for one task is solved in that task.

Each row has a feature vector ``x`` and two weights: ``for_one`` for the class 1 loss and ``for_zero`` for the
class 0 loss. The objective is the weighted loss plus ``penalty / 2`` times the sum of squared coefficients,
excluding the intercept.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from squallcast.ml.arrays import Batches, sum_over_tasks, to_matrix, with_ones
from squallcast.operators.series import alias_columns
from squallcast.operators.skew import find_heavy_keys
from squallcast.session import cached
from squallcast.sources.scratch import stage

# Maps margins to the loss for a class 1 row and its first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Converts a batch to one model's ``x``, ``for_one`` and ``for_zero``, excluding rows the model must not train on.
ProblemBuilder = Callable[
    [pa.Table | pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]
]

# With 40 features, this many rows use 80 MB in a task.
MAX_ROWS_IN_TASK = 250_000

# A pass over the data costs far more than its arithmetic, so each pass evaluates several Newton step sizes.
_STEP_SIZES = np.array([[3], [1], [1 / 3], [1 / 9]])
MAX_STEPS = 2_000
_TOLERANCE = 1e-9
_HEAVY_GROUPS_PER_PASS = 500

# The Hessian only guides the step, so it can omit rows whose curvature is negligible relative to the largest.
_MIN_CURVATURE = 1e-10

# A full fit is warm-started from the optimum on a small sample, which saves most passes without changing the optimum.
_START_ROWS, _START_SHARE = 100_000, 0.25
_INITIAL_STEP_SIZES = np.array([[1], [1 / 2], [0]])

# For large tables, the warm start is first refined on a materialized 10% sample, where passes cost a tenth as much.
_WARM_START_FRACTION = 0.1
_REHEARSE_FROM_ROWS = 5_000_000


def log_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    odds = np.exp(-np.abs(margin))
    error_probability = np.where(margin > 0, odds, 1) / (1 + odds)
    return (
        np.log1p(odds) - np.minimum(margin, 0),
        -error_probability,
        odds / (1 + odds) ** 2,
    )


def squared_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge loss and its derivatives. This SVM loss is smooth enough for Newton steps (Chapelle, 2007)."""
    slack = np.maximum(1 - margin, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


class NewtonState:
    """Newton solver state: the best ``coefficients`` so far (intercept first) and the ``trials`` to evaluate next."""

    def __init__(self, width: int, penalty: float):
        self.coefficients = np.zeros(width + 1)
        self.objective = np.inf
        self.trials = self.coefficients[None]
        self.done = False
        self._penalties = np.r_[0.0, np.full(width, penalty)]
        self._gradient = self._step = np.zeros(width + 1)
        self._steps_taken = 0

    def keep_best(self, losses: np.ndarray) -> int:
        """Given each trial's loss, keep only the trial with the lowest objective and return its index."""
        objectives = losses + self.trials**2 @ self._penalties / 2
        best = int(np.where(np.isnan(objectives), np.inf, objectives).argmin())
        self.trials = self.trials[best, None]
        return best

    def advance(self, terms: np.ndarray) -> None:
        """Given the output of ``compute_loss_terms``, accept the best trial, or backtrack if none lowers the objective."""
        num_coefficients = len(self.coefficients)
        objectives = terms[:, 0] + self.trials**2 @ self._penalties / 2
        objectives[~np.isfinite(terms).all(axis=1)] = np.inf
        best = objectives.argmin()
        if objectives[best] < self.objective:
            self.coefficients, self.objective = self.trials[best], float(
                objectives[best]
            )
            self._gradient = (
                terms[best, 1 : num_coefficients + 1]
                + self._penalties * self.coefficients
            )
            hessian = terms[best, num_coefficients + 1 :].reshape(
                num_coefficients, num_coefficients
            ) + np.diag(self._penalties + 1e-12)
            self._step = np.linalg.solve(hessian, self._gradient)
        else:
            self._step = self._step * _STEP_SIZES.min() ** 2
        self._steps_taken += 1
        self.trials = self.coefficients - _STEP_SIZES * self._step
        self.done = self._gradient @ self._step <= _TOLERANCE * self.objective
        if self.done:
            self.coefficients = self.coefficients - self._step
        elif self._steps_taken == MAX_STEPS:
            raise ArithmeticError(f"The fit has not converged after {MAX_STEPS} steps")


def compute_loss_terms(
    x: np.ndarray,
    for_one: np.ndarray,
    for_zero: np.ndarray,
    trials: np.ndarray,
    loss: LossFunction,
) -> np.ndarray:
    """Return the loss, gradient and flattened Hessian as one vector per trial. Results are additive across batches."""
    return _sum_loss_terms(
        x, *_compute_row_loss_terms(x, for_one, for_zero, trials, loss)
    )


def solve_locally(
    x: np.ndarray,
    for_one: np.ndarray,
    for_zero: np.ndarray,
    penalty: float,
    loss: LossFunction = log_loss,
) -> NewtonState:
    """Fit one model to in-memory rows. The Hessian is computed only for the best trial of each step."""
    state = NewtonState(x.shape[1], penalty)
    while not state.done:
        terms = _compute_row_loss_terms(x, for_one, for_zero, state.trials, loss)
        best = state.keep_best(terms[0].sum(axis=1))
        state.advance(_sum_loss_terms(x, *(term[best, None] for term in terms)))
    return state


def fit_pooled(
    rows: DataFrame,
    width: int,
    penalty: float,
    loss: LossFunction = log_loss,
    problem: ProblemBuilder | None = None,
) -> NewtonState:
    """Fit one model with ``width`` features to all rows.

    If ``problem`` is omitted, ``rows`` must have the columns ``x``, ``for_one`` and ``for_zero``.
    """
    return fit_together(
        rows, {0: problem or _to_training_arrays}, width, penalty, loss
    )[0]


def fit_together(
    rows: DataFrame,
    problems: Mapping[int, ProblemBuilder],
    width: int,
    penalty: float,
    loss: LossFunction = log_loss,
) -> dict[int, NewtonState]:
    """Fit one model per problem in shared passes over materialized rows. A row may belong to several problems.

    Feature vectors are built one batch at a time, and no rows are shuffled or cached. Sampling only affects the
    warm start: each fit converges to the optimum over all rows.
    """
    return _optimize_problems(
        rows,
        problems,
        _compute_warm_starts(rows, problems, width, penalty, loss),
        width,
        penalty,
        loss,
    )


def fit_per_group(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    problem: Mapping[str, Column],
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression per key and return ``summary_df`` with ``coefficients`` and ``objective`` added.

    ``problem`` defines ``x``, ``for_one`` and ``for_zero`` as expressions over ``rows`` joined with ``summary_df``.
    """
    heavy_keys = find_heavy_keys(rows, keys, MAX_ROWS_IN_TASK)
    schema = StructType([rows.schema[key] for key in keys]).toNullable()
    schema.add("coefficients", ArrayType(DoubleType())).add("objective", DoubleType())

    def solve_group(group: pa.Table) -> pa.Table:
        state = solve_locally(*_to_training_arrays(group), penalty)
        solution = (
            group.select(keys)
            .slice(0, 1)
            .append_column("coefficients", pa.array([state.coefficients]))
        )
        return solution.append_column("objective", pa.array([state.objective]))

    training_cols = [*keys, *alias_columns(problem)]
    light_df = rows if heavy_keys is None else heavy_keys.without(rows)
    solutions_df = (
        light_df.join(summary_df, list(keys))
        .select(*training_cols)
        .groupBy(*keys)
        .applyInArrow(solve_group, schema)
    )
    if heavy_keys is not None:
        heavy_df = heavy_keys.only(rows).repartition(
            heavy_keys.tasks(rows.sparkSession)
        )
        num_buckets = math.ceil(heavy_keys.count / _HEAVY_GROUPS_PER_PASS)
        for bucket in range(num_buckets):
            in_bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)) == bucket
            bucket_df = heavy_df.where(in_bucket).join(
                F.broadcast(heavy_keys.only(summary_df).where(in_bucket)), list(keys)
            )
            bucket_solutions = _solve_heavy_groups(
                bucket_df.select(*training_cols), keys, penalty
            )
            solutions_df = solutions_df.unionByName(
                stage(rows.sparkSession.createDataFrame(bucket_solutions, schema))
            )
    return solutions_df.join(summary_df, list(keys))


def _compute_row_loss_terms(
    x: np.ndarray,
    for_one: np.ndarray,
    for_zero: np.ndarray,
    trials: np.ndarray,
    loss: LossFunction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the weighted loss and its two derivatives per trial and row. Most rows have weight for only one class."""
    margins = trials[:, :1] + trials[:, 1:] @ x.T
    is_positive = for_one != 0
    signs = np.where(is_positive, 1.0, -1.0)
    weights = np.where(is_positive, for_one, for_zero)
    losses, gradients, curvatures = loss(margins * signs)
    terms = losses * weights, gradients * (signs * weights), curvatures * weights
    if len(mixed_rows := np.flatnonzero(is_positive & (for_zero != 0))):
        for term, sign, negative_class_term in zip(
            terms, (1, -1, 1), loss(-margins[:, mixed_rows])
        ):
            term[:, mixed_rows] += sign * negative_class_term * for_zero[mixed_rows]
    return terms


def _sum_loss_terms(
    x: np.ndarray, losses: np.ndarray, gradients: np.ndarray, curvatures: np.ndarray
) -> np.ndarray:
    hessians = []
    for curvature in curvatures:
        is_significant = curvature > _MIN_CURVATURE * curvature.max(initial=0)
        weighted_x = with_ones(x if is_significant.all() else x[is_significant])
        weighted_x *= np.sqrt(curvature[is_significant, None])
        hessians.append((weighted_x.T @ weighted_x).ravel())
    return np.column_stack(
        [losses.sum(axis=1), gradients.sum(axis=1), gradients @ x, hessians]
    )


def _compute_warm_starts(
    rows: DataFrame,
    problems: Mapping[int, ProblemBuilder],
    width: int,
    penalty: float,
    loss: LossFunction,
) -> dict[int, np.ndarray]:
    """Return coefficients fitted on a sample of the rows, for each problem whose sample contains both classes."""
    row_count, warm_starts = rows.count(), {}
    if row_count >= _REHEARSE_FROM_ROWS:
        sample_df = stage(rows.sample(fraction=_WARM_START_FRACTION, seed=row_count))
        scaled_penalty = penalty * _WARM_START_FRACTION
        coarse_starts = _compute_warm_starts(
            sample_df, problems, width, scaled_penalty, loss
        )
        states = _optimize_problems(
            sample_df,
            {problem_id: problems[problem_id] for problem_id in coarse_starts},
            coarse_starts,
            width,
            scaled_penalty,
            loss,
        )
        return {problem_id: state.coefficients for problem_id, state in states.items()}
    fraction = min(_START_SHARE, _START_ROWS / max(row_count, 1))
    sample_table = rows.sample(fraction=fraction, seed=0).toArrow()
    for problem_id, problem in problems.items() if len(sample_table) else ():
        x, for_one, for_zero = problem(sample_table)
        if for_one.any() and for_zero.any():
            warm_starts[problem_id] = solve_locally(
                x, for_one, for_zero, penalty * fraction, loss
            ).coefficients
    return warm_starts


def _optimize_problems(
    rows: DataFrame,
    problems: Mapping[int, ProblemBuilder],
    warm_starts: Mapping,
    width: int,
    penalty: float,
    loss: LossFunction,
) -> dict[int, NewtonState]:
    """Fit each problem to convergence, starting from its warm start or from zero if it has none."""
    states = {problem_id: NewtonState(width, penalty) for problem_id in problems}
    for problem_id, warm_start in warm_starts.items():
        states[problem_id].trials = _INITIAL_STEP_SIZES * warm_start
    for state_batch in batched(states.items(), _HEAVY_GROUPS_PER_PASS):
        _run_newton_iterations(
            rows, dict(state_batch), partial(_sum_terms_by_problem, problems, loss)
        )
    return states


def _solve_heavy_groups(
    rows: DataFrame, keys: Sequence[str], penalty: float
) -> list[tuple]:
    """Fit a bounded number of groups that are each too large for a single task."""
    with cached(rows.withColumn("_group", F.xxhash64(*keys))) as keyed_df:
        groups = keyed_df.select("_group", F.size("x"), *keys).distinct().collect()
        states = {
            group_id: NewtonState(width, penalty) for group_id, width, *_ in groups
        }
        _run_newton_iterations(keyed_df, states, partial(_sum_terms_by_group, log_loss))
    return [
        (*key, states[group_id].coefficients.tolist(), states[group_id].objective)
        for group_id, _, *key in groups
    ]


def _run_newton_iterations(
    rows: DataFrame, states: dict[int, NewtonState], sum_partition_terms: Callable
) -> None:
    """Iterate until every solver has converged. All unconverged solvers share each pass over the rows."""
    while trials := {
        group_id: state.trials for group_id, state in states.items() if not state.done
    }:
        for group_id, terms in sum_over_tasks(
            rows, partial(sum_partition_terms, trials)
        ).items():
            states[group_id].advance(terms.reshape(len(trials[group_id]), -1))


def _sum_terms_by_problem(
    problems: Mapping[int, ProblemBuilder],
    loss: LossFunction,
    trials: dict[int, np.ndarray],
    batches: Batches,
) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for problem_id, problem_trials in trials.items():
            totals[problem_id] = (
                totals.get(problem_id, 0)
                + compute_loss_terms(
                    *problems[problem_id](batch), problem_trials, loss
                ).ravel()
            )
    return totals


def _sum_terms_by_group(
    loss: LossFunction, trials: dict[int, np.ndarray], batches: Batches
) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        group_ids, columns = batch["_group"].to_numpy(), _to_training_arrays(batch)
        for group_id in trials.keys() & set(np.unique(group_ids).tolist()):
            terms = compute_loss_terms(
                *(column[group_ids == group_id] for column in columns),
                trials[group_id],
                loss,
            )
            totals[group_id] = totals.get(group_id, 0) + terms.ravel()
    return totals


def _to_training_arrays(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return to_matrix(rows["x"]), rows["for_one"].to_numpy(), rows["for_zero"].to_numpy()
