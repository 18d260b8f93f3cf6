"""Plan sequence packing from a length histogram using the configuration linear program (LP).

A pattern is a multiset of lengths that fits in one sequence. The LP chooses how often to use each
pattern to cover all pieces with the fewest sequences. It is solved with multiplicative updates: a
length's dual price rises while it is under-covered and falls while it is over-covered, and a
pattern's weight rises if the total price of its lengths exceeds the cost of a sequence. New
patterns come from a knapsack over the prices (column generation). Runtime depends on the capacity,
not on the number of pieces.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import chain, compress

import numpy as np

Pattern = tuple[int, ...]

_ROUNDING_PASSES = 4
_MAX_PRICING_ROUNDS = 24
_UPDATES_PER_PRICING = 50
# An unrestricted knapsack fills every pattern with the same scarce short length. Each pricing
# round therefore solves it once per quantile, excluding the shortest pieces up to that quantile.
_FILLER_QUANTILES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.45, 0.6)
# Step size for price updates, which grows with the gap between coverage and demand.
_LEAST_RESPONSE, _RESPONSE_PER_MISFIT = 0.005, 0.4
_CONVERGENCE_TOLERANCE = 0.001
# A pattern's initial weight and pruning threshold, as fractions of the maximum number of uses
# that its scarcest length allows.
_ENTRY_SHARE, _EXIT_SHARE = 0.01, 0.001
_ROUND_UP_THRESHOLD = 0.3


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, covering exactly the pieces in ``histogram``.

    Each pass solves the LP for the remaining pieces and rounds the solution. Packing the leftovers
    with best-fit decreasing gives one candidate plan per pass, and the plan with the fewest
    sequences is returned. Lengths must be between 1 and ``capacity``.
    """
    lower_bound = -(-sum(length * n for length, n in histogram.items()) // capacity)
    remaining, plan, candidate_plans = +Counter(histogram), Counter(), []
    for _ in range(_ROUNDING_PASSES):
        for pattern, weight in solve_relaxation(remaining, capacity).most_common():
            length_counts = Counter(pattern)
            max_uses = min(
                remaining[length] // n for length, n in length_counts.items()
            )
            n_uses = min(int(weight + 1 - _ROUND_UP_THRESHOLD), max_uses)
            plan[pattern] += n_uses
            remaining.subtract(
                {length: n * n_uses for length, n in length_counts.items()}
            )
        remaining = +remaining
        candidate_plans.append(_pack_best_fit_decreasing(+plan, remaining, capacity))
        if candidate_plans[-1].total() == lower_bound:
            break
    return min(candidate_plans, key=Counter.total)


def solve_relaxation(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Solve the LP relaxation, returning near-feasible, near-optimal fractional pattern counts."""
    if not histogram:
        return Counter()
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths.tolist()], float)
    # Cap each price at the per-piece cost of a sequence packed with only that length.
    prices = lengths / capacity
    max_prices = 1 / (capacity // lengths)
    filler_starts = np.unique(
        np.searchsorted(np.cumsum(demand) / demand.sum(), _FILLER_QUANTILES)
    )
    weights: dict[Pattern, float] = {}
    step_size = _LEAST_RESPONSE
    for _ in range(_MAX_PRICING_ROUNDS):
        for filler_start in filler_starts:
            for pattern in find_best_patterns(lengths, prices, capacity, filler_start):
                weights.setdefault(pattern, 0.0)
        pool = _PatternPool(list(weights), lengths)
        uses = np.array(list(weights.values()))
        max_uses = pool.most_uses(demand)
        uses = np.where(uses > 0, uses, _ENTRY_SHARE * max_uses)
        base_prices = np.minimum(prices, max_prices)
        for _ in range(_UPDATES_PER_PRICING):
            prices = base_prices * (demand / pool.cover(uses)) ** step_size
            uses *= np.exp(np.clip(np.log(pool.worth(prices)) / step_size, -1, 1))
        keep_mask = (uses > _EXIT_SHARE * max_uses).tolist()
        weights = dict(compress(zip(weights, uses.tolist()), keep_mask))
        coverage = pool.cover(uses)
        if np.abs(coverage - demand) @ lengths < _CONVERGENCE_TOLERANCE * (
            demand @ lengths
        ):
            break
        coverage_error = (
            np.abs(coverage / (coverage @ lengths) - demand / (demand @ lengths))
            @ lengths
        )
        step_size = max(_LEAST_RESPONSE, _RESPONSE_PER_MISFIT * coverage_error)
    return Counter(weights)


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int, filler_start: int = 0
) -> list[Pattern]:
    """Return the highest-value pattern containing each length, using an unbounded knapsack.

    ``lengths`` must be in ascending order. Remaining space is filled from ``lengths[filler_start:]``.
    """
    fillers = lengths[filler_start:]
    prices = prices[filler_start:]
    best_value = np.zeros(capacity + 1)
    best_fill: list[Pattern] = [()] * (capacity + 1)
    n_fitting = np.searchsorted(fillers, np.arange(capacity + 1), "right").tolist()
    for free_space in range(fillers[0], capacity - lengths[0] + 1):
        totals = (
            prices[: n_fitting[free_space]]
            + best_value[free_space - fillers[: n_fitting[free_space]]]
        )
        best_index = totals.argmax()
        length = int(fillers[best_index])
        best_value[free_space], best_fill[free_space] = totals[best_index], (
            length,
            *best_fill[free_space - length],
        )
    return [
        _to_pattern((length, *best_fill[capacity - length]))
        for length in lengths.tolist()
    ]


class _PatternPool:
    """Sparse pattern-by-length matrix of piece counts, in coordinate (COO) format."""

    def __init__(self, patterns: Sequence[Pattern], lengths: np.ndarray) -> None:
        pattern_indices = np.repeat(
            np.arange(len(patterns)), [len(pattern) for pattern in patterns]
        )
        length_indices = np.searchsorted(
            lengths, np.fromiter(chain.from_iterable(patterns), int)
        )
        flat_indices, self._copies = np.unique(
            pattern_indices * len(lengths) + length_indices, return_counts=True
        )
        self._pattern, self._length = np.divmod(flat_indices, len(lengths))

    def cover(self, uses: np.ndarray) -> np.ndarray:
        return np.bincount(self._length, self._copies * uses[self._pattern])

    def worth(self, prices: np.ndarray) -> np.ndarray:
        return np.bincount(self._pattern, self._copies * prices[self._length])

    def most_uses(self, demand: np.ndarray) -> np.ndarray:
        pattern_starts = np.flatnonzero(np.diff(self._pattern, prepend=-1))
        return np.minimum.reduceat(demand[self._length] / self._copies, pattern_starts)


def _pack_best_fit_decreasing(
    plan: Counter[Pattern], remaining: Counter[int], capacity: int
) -> Counter[Pattern]:
    """Pack remaining pieces longest first into the tightest fit, batching identical sequences."""
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for pattern, n_sequences in (*plan.items(), ((), remaining.total())):
        by_free_space[capacity - sum(pattern)].append((pattern, n_sequences))
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            pattern, n_sequences = by_free_space[free_space].pop()
            n_per_sequence = min(free_space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // n_per_sequence)
            by_free_space[free_space - n_per_sequence * length].append(
                (pattern + (length,) * n_per_sequence, n_filled)
            )
            if n_filled < n_sequences:
                by_free_space[free_space].append((pattern, n_sequences - n_filled))
            n_pieces -= n_per_sequence * n_filled
    completed_plan = Counter()
    for pattern, n_sequences in chain.from_iterable(by_free_space[:capacity]):
        completed_plan[_to_pattern(pattern)] += n_sequences
    return completed_plan


def _to_pattern(lengths: Pattern) -> Pattern:
    return tuple(sorted(lengths, reverse=True))
