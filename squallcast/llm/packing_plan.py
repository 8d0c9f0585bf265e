"""Bin packing over a length histogram, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of sequences, allowing
fractional configurations, subject to covering the demand for every length (Gilmore and Gomory, 1961). It is solved by
multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a price, a knapsack solver finds the
highest-value configuration, and the prices of its lengths decay with the fraction of their demand that it covers. Each
iteration covers the demand once. The next one starts with higher prices for lengths that were packed inefficiently.

Time and memory depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of any length's demand covered in one step, unless that is less than one item.
_STEP_FRACTION = 0.125
# A length's price decays by a factor of exp(-_DECAY) from zero to full coverage. A small rate keeps prices stable
# within an iteration; large updates happen between iterations.
_DECAY = 0.02
# Recompute the knapsack table once a configuration's value drops below this fraction of the cached optimum.
_STALE_THRESHOLD = 1 - _DECAY / 5
# Stop once a cover is provably within _TOLERANCE (relative) of the optimum, or after _PATIENCE consecutive iterations
# that improve by less than that.
_TOLERANCE, _PATIENCE = 0.001, 12


def plan_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration such that each length ``n`` has exactly ``demand[n]`` slots.

    The capacity is ``len(demand) - 1``. Each fractional cover is rounded with several strategies, and the leftover
    items are packed with best-fit decreasing. Withholding the least-filled configurations, or a fraction of all of
    them, leaves best-fit small items to fill gaps with. Withholding everything is plain best-fit decreasing, so the
    plan is never worse than that baseline. The rounding with the fewest sequences is chosen, with ties going to the one
    that withholds the least.
    """
    capacity, plans = len(demand) - 1, []
    lower_bound = -(
        -sum(length * count for length, count in enumerate(demand.tolist())) // capacity
    )
    rounding_params = [
        *product((1, 15 / 16, 3 / 4), (capacity, capacity // 256, 0)),
        (0, 0),
    ]
    for solution in iter_fractional_covers(demand):
        plans.append(
            min(
                (
                    _round_solution(solution, demand, fraction, max_gap)
                    for fraction, max_gap in rounding_params
                ),
                key=Counter.total,
            )
        )
        if plans[-1].total() <= lower_bound * (1 + _TOLERANCE):
            break
    return min(plans, key=Counter.total, default=Counter())


def iter_fractional_covers(demand: np.ndarray) -> Iterator[dict[Configuration, float]]:
    """Yield fractional solutions that cover the demand, each using fewer sequences than the last.

    No sequence's value exceeds the knapsack optimum, so at any prices, the total item value divided by that optimum is
    a lower bound on the number of sequences.
    """
    prices = np.where(demand > 0, np.arange(len(demand)) / (len(demand) - 1), 0.0)
    best_total = np.inf
    lower_bound = 0.0
    stalled_iterations = 0
    while (
        demand.any()
        and stalled_iterations < _PATIENCE
        and best_total > np.ceil(lower_bound) * (1 + _TOLERANCE)
    ):
        solution = _cover_demand(demand, prices)
        total = sum(solution.values())
        stalled_iterations = (
            0 if total < best_total * (1 - _TOLERANCE) else stalled_iterations + 1
        )
        if total < best_total:
            best_total = total
            yield solution
        lower_bound = max(lower_bound, demand @ prices / knapsack_values(prices)[-1])
        prices = _update_prices(
            prices, solution, demand, rate=(1 + stalled_iterations) ** -0.5
        )


def _update_prices(
    prices: np.ndarray,
    solution: dict[Configuration, float],
    demand: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Move each length's price toward its average cost per item, allocating each sequence's cost pro rata by price."""
    costs = np.zeros(len(prices))
    for configuration, amount in solution.items():
        lengths = list(configuration)
        np.add.at(costs, lengths, amount * prices[lengths] / prices[lengths].sum())
    return prices ** (1 - rate) * (costs / np.maximum(demand, 1)) ** rate


def _cover_demand(demand: np.ndarray, prices: np.ndarray) -> dict[Configuration, float]:
    """Build one fractional cover of the demand, starting from the given prices."""
    prices = prices.copy()
    remaining_demand = demand.astype(float)
    solution = defaultdict(float)
    while prices.any():
        best_values = knapsack_values(prices)
        while prices.any():
            configuration = _backtrack_configuration(prices, best_values)
            if prices[list(configuration)].sum() < _STALE_THRESHOLD * best_values[-1]:
                break
            length_counts = Counter(configuration).items()
            amount = min(
                min(max(_STEP_FRACTION * demand[n], count), remaining_demand[n]) / count
                for n, count in length_counts
            )
            amount = np.floor(amount) or amount
            solution[configuration] += amount
            for n, count in length_counts:
                remaining_demand[n] -= amount * count
                prices[n] *= np.exp(-_DECAY * amount * count / demand[n]) * (
                    remaining_demand[n] > 1e-9
                )
    return solution


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Return the optimal unbounded knapsack value for each size up to the capacity, given a price per length."""
    best_values = np.maximum.accumulate(prices)
    for size in range(2, len(prices)):
        half = size // 2
        best_values[size] = max(
            best_values[size],
            (
                best_values[1 : half + 1] + best_values[size - 1 : size - half - 1 : -1]
            ).max(),
        )
    return best_values


def _backtrack_configuration(
    prices: np.ndarray, best_values: np.ndarray
) -> Configuration:
    """Backtrack through the knapsack table to build a configuration at the current prices.

    Prices only decrease, so a stale table is still an upper bound and can be reused to find many good configurations.
    """
    free_space = len(prices) - 1
    selected = []
    candidates = np.flatnonzero(prices)[::-1]
    while len(candidates := candidates[candidates <= free_space]):
        selected.append(
            int(
                candidates[
                    (prices[candidates] + best_values[free_space - candidates]).argmax()
                ]
            )
        )
        free_space -= selected[-1]
    return tuple(sorted(selected, reverse=True))


def _round_solution(
    solution: dict[Configuration, float],
    demand: np.ndarray,
    fraction: float,
    max_gap: int,
) -> Counter[Configuration]:
    """Keep ``fraction`` of each configuration with at most ``max_gap`` free space, then pack the rest with best-fit.

    Amounts are rounded down, and the remainder carries over to the next configuration.
    """
    capacity = len(demand) - 1
    remaining = demand.tolist()
    plan = Counter()
    remainder = 0.0
    for configuration, amount in solution.items():
        if capacity - sum(configuration) <= max_gap:
            rounded_amount, remainder = divmod(fraction * amount + remainder, 1)
            length_counts = Counter(configuration).items()
            plan[configuration] = min(
                int(rounded_amount),
                *(remaining[n] // count for n, count in length_counts),
            )
            for n, count in length_counts:
                remaining[n] -= plan[configuration] * count
    return best_fit_decreasing(plan, remaining)


def best_fit_decreasing(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Add ``remaining[n]`` items of each length ``n``, longest first, each to the sequence with the tightest fit.

    Sequences with the same configuration are filled in bulk, so the counts can be arbitrarily large.
    """
    capacity, groups = len(remaining) - 1, []

    def add_group(configuration: Configuration, num_sequences: int) -> None:
        if num_sequences and configuration:
            insort(
                groups, (capacity - sum(configuration), configuration, num_sequences)
            )

    for configuration, num_sequences in plan.items():
        add_group(configuration, num_sequences)
    for length in range(capacity, 0, -1):
        num_items = remaining[length]
        while num_items:
            idx = bisect_left(groups, (length,))
            free_space, configuration, num_sequences = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), num_items)
            )
            items_per_sequence = min(free_space // length, num_items)
            num_filled = min(num_sequences, num_items // items_per_sequence)
            add_group(configuration + (length,) * items_per_sequence, num_filled)
            add_group(configuration, num_sequences - num_filled)
            num_items -= num_filled * items_per_sequence
    result = Counter()
    for _, configuration, num_sequences in groups:
        result[tuple(sorted(configuration, reverse=True))] += num_sequences
    return result
