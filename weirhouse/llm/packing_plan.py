"""Plan which piece lengths share a sequence, using only the length histogram.

Patterns of a few lengths that fill a sequence exactly are enumerated, and non-negative least squares finds how often
to repeat each so that together they match the histogram (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The repeat counts are rounded, and the remaining pieces are packed by best-fit decreasing.
The cost depends on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# The (length, number of copies) pairs in one sequence.
Pattern = tuple[tuple[int, int], ...]

# Exact patterns can use up short pieces that would otherwise fill the padding beside long ones. While a plan exceeds
# the lower bound on the sequence count by more than this tolerance, retry with these fractions of the fitted repeats.
_WASTE_TOLERANCE = 0.001
_FIT_FRACTIONS = (1.0, 0.98, 0.9, 0.7, 0.4, 0.0)


@dataclass(frozen=True)
class PatternSearchConfig:
    """Pattern search settings: at most ``depth`` lengths per pattern, and ``steps`` iterations for the fit.

    All patterns of one or two lengths are enumerated. There are too many deeper ones, so at each depth every length is
    combined with ``partners`` sets of other lengths, sampled from the histogram with a fixed seed.
    """

    depth: int = 8
    partners: int = 4
    steps: int = 500


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    search: PatternSearchConfig = PatternSearchConfig(),
) -> Counter:
    """Return the number of sequences per ``Pattern`` that together hold exactly the pieces in the length histogram."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    if not counts.any():
        return Counter()
    patterns = generate_exact_patterns(counts, search)
    repeats = fit_repeat_counts(patterns, counts, search.steps)
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for fraction in _FIT_FRACTIONS:
        rounded_plan, remaining = round_repeat_counts(
            patterns, fraction * repeats, counts
        )
        plans.append(rounded_plan + pack_best_fit_decreasing(remaining))
        if plans[-1].total() <= lower_bound * (1 + _WASTE_TOLERANCE):
            break
    return min(plans, key=Counter.total)


def generate_exact_patterns(
    counts: np.ndarray, search: PatternSearchConfig
) -> np.ndarray:
    """Return distinct rows of observed lengths that sum to the capacity, each sorted descending and zero-padded."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    rng = np.random.default_rng(0)
    samples = np.zeros((len(lengths) * search.partners, search.depth), np.int64)
    samples[:, 0] = np.tile(lengths, search.partners)
    cumulative_counts = np.cumsum(counts)
    patterns = [samples[samples[:, 0] == capacity]]
    for depth in range(2, search.depth + 1):
        for slot in range(1, depth - 1):
            free_space = capacity - samples[:, :slot].sum(axis=1)
            max_length = np.clip(2 * free_space // (depth - slot), 0, capacity)
            samples[:, slot] = np.searchsorted(
                cumulative_counts,
                rng.random(len(samples)) * cumulative_counts[max_length],
                side="right",
            )
        remainder = samples[:, depth - 1] = capacity - samples[:, : depth - 1].sum(
            axis=1
        )
        patterns.append(samples[counts[np.maximum(remainder, 0)] > 0])
    return -np.unique(np.sort(-np.concatenate(patterns), axis=1), axis=0)


def fit_repeat_counts(
    patterns: np.ndarray, counts: np.ndarray, steps: int
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the length histogram by accelerated projected gradient descent.

    Each squared error is weighted by the inverse of its count, so that rare lengths are fitted as well as common ones.
    """
    weights = 1 / np.maximum(counts, 1)
    weights[0] = 0

    def compute_usage(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(
            patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts)
        )

    # These step sizes never overshoot, and each is scaled to its pattern's expected repeat count.
    pieces_per_slot = counts / np.maximum(compute_usage(np.ones(len(patterns))), 1)
    expected_repeats = np.where(patterns > 0, pieces_per_slot[patterns], np.inf).min(
        axis=1
    )
    step_sizes = expected_repeats / (weights * compute_usage(expected_repeats))[
        patterns
    ].sum(axis=1)
    repeats = lookahead = expected_repeats
    for step in range(steps):
        gradient = (weights * (compute_usage(lookahead) - counts))[patterns].sum(axis=1)
        previous, repeats = repeats, np.maximum(lookahead - step_sizes * gradient, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> tuple[Counter, list[int]]:
    """Return integer repeat counts that do not exceed the available pieces, and the remaining count per length.

    Uses the largest remainder method: repeats are rounded down, then rounded up in descending order of their fractional
    parts until their sum is restored.
    """
    remaining = counts.tolist()
    plan = Counter()

    def allocate(index: int, requested: int) -> int:
        pattern = tuple(Counter(filter(None, patterns[index].tolist())).items())
        allocated = min(
            requested, *(remaining[length] // copies for length, copies in pattern)
        )
        for length, copies in pattern:
            remaining[length] -= allocated * copies
        plan[pattern] += allocated
        return allocated

    shortfall = round(repeats.sum()) - sum(
        allocate(index, int(repeats[index])) for index in np.flatnonzero(repeats >= 1)
    )
    for index in np.argsort(-(repeats % 1), kind="stable")[
        : np.count_nonzero(repeats % 1)
    ]:
        if shortfall <= 0:
            break
        shortfall -= allocate(index, 1)
    return +plan, remaining


def pack_best_fit_decreasing(counts: list[int]) -> Counter:
    """Pack pieces, longest first, where they leave the least free space. Identical sequences are filled as a batch."""
    capacity = len(counts) - 1
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), sum(counts))]
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            free_space, pattern, sequence_count = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            filled_count = min(sequence_count, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    (*pattern, (length, copies)),
                    filled_count,
                ),
            )
            if filled_count < sequence_count:
                insort(bins, (free_space, pattern, sequence_count - filled_count))
            remaining -= filled_count * copies
    return Counter(
        {pattern: sequence_count for _, pattern, sequence_count in bins if pattern}
    )
