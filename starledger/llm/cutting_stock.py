"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961). Problem size depends only on capacity."""

import numpy as np

_EPSILON = 1e-9
_PIVOTS_PER_KNAPSACK = 12


def solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, gap: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional counts that meet the demands with a near-minimal number of bins.

    The revised simplex method starts from a basis of single-size patterns. A knapsack subproblem over the dual prices
    generates candidates to enter the basis. The best candidate's value also gives a lower bound on the optimum, which
    is used to stop once the relative optimality `gap` is reached.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to avoid ties in the ratio test, which prevents cycling.
    counts = basis_inverse @ (
        demands + np.random.default_rng(0).uniform(1e-7, 1e-6, len(sizes))
    )
    lower_bound = sizes @ demands / capacity
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, counts.sum() / (candidates @ dual_prices).max())
        if counts.sum() <= lower_bound * (1 + gap):
            return patterns, counts
        for _ in range(_PIVOTS_PER_KNAPSACK):
            candidate_values = candidates @ basis_inverse.sum(axis=0)
            if candidate_values.max() <= 1 + gap / 2:
                break
            pattern = candidates[candidate_values.argmax()]
            direction = basis_inverse @ pattern
            ratios = np.divide(
                counts,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _EPSILON,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            counts = np.maximum(counts - ratios[leaving] * direction, 0)
            patterns[leaving], basis_inverse[leaving], counts[leaving] = (
                pattern,
                pivot_row,
                ratios[leaving],
            )


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(dual_prices, 0)
    one_hot_by_size = np.zeros((capacity + 1, len(sizes)))
    one_hot_by_size[sizes] = np.diag(dual_prices > 0)
    best_values = np.zeros(capacity)
    best_patterns = np.zeros((capacity, len(sizes)))
    for limit in range(1, capacity):
        values = best_values[:limit] + price_by_size[limit:0:-1]
        prev = values.argmax()
        best_values[limit], best_patterns[limit] = (
            values[prev],
            best_patterns[prev] + one_hot_by_size[limit - prev],
        )
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, demands: np.ndarray
) -> np.ndarray:
    """Round pattern counts to integers without exceeding any demand.

    All counts are rounded down, then those with the largest fractional parts are rounded up while demand remains.
    """
    remaining = demands.copy()
    rounded = np.zeros(len(counts), np.int64)
    for targets in (np.floor(counts + 1e-4), np.ceil(counts)):
        for row in np.argsort(rounded - counts, kind="stable"):
            in_pattern = patterns[row] > 0
            delta = min(
                int(targets[row]) - rounded[row],
                (remaining[in_pattern] // patterns[row, in_pattern]).min(),
            )
            rounded[row] += delta
            remaining -= delta * patterns[row]
    return rounded
