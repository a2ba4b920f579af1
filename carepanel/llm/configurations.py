"""Plan sequence packing using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The linear program (LP) minimises
the number of sequences needed to cover the histogram, allowing fractional configurations (Gilmore and
Gomory, 1961). It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each step
solves a knapsack problem for the highest-value configuration, adds a fraction of it to the solution,
and lowers the weights of its lengths. Similar lengths are bucketed into one constraint. Rounding then
processes the configurations from the longest pieces down, substitutes actual lengths, and fills each
sequence's remaining capacity with the best-fitting pieces.

Runtime depends on the capacity, not on the number of pieces.
"""

import math
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 128

# Early phases estimate prices with large steps and later ones refine them; only the last phase produces the solution.
_PHASES = ((0.3, 2), (0.1, 2), (0.03, 8))
_MAX_DROPPED_ITEMS = 4
_PRICE_TOLERANCE = 0.02


class PackingPattern(NamedTuple):
    """A set of ``repeats`` identical sequences, each holding ``copies[length]`` pieces of each length."""

    copies: Mapping[int, int]
    repeats: int


def solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the item counts that maximise value within ``capacity``."""
    best_values = np.zeros(capacity + 1)
    candidates = []
    for item in np.argsort(sizes).tolist():
        size = int(sizes[item])
        value = float(values[item])
        if value > best_values[size]:
            candidates.append(item)
            while size <= capacity:
                np.maximum(
                    best_values[size:],
                    best_values[:-size] + value,
                    out=best_values[size:],
                )
                size, value = 2 * size, 2 * value
    item_counts = np.zeros(len(sizes), np.int64)
    candidates = np.array(candidates)
    remaining = capacity
    while best_values[remaining] > 0:
        candidates = candidates[sizes[candidates] <= remaining]
        item = candidates[
            np.argmax(best_values[remaining - sizes[candidates]] + values[candidates])
        ]
        item_counts[item] += 1
        remaining -= sizes[item]
    return item_counts


def solve_fractional_cover(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[dict[tuple, float], np.ndarray]:
    """Return fractional sequence counts that approximately meet ``demands``, and each size's final price per token.

    Counts are keyed by configuration: a tuple of item indices, largest first.
    """
    log_weights = np.zeros(len(sizes))
    for learning_rate, steps_per_size in _PHASES:
        amounts, total_tokens = Counter(), 0.0
        for _ in range(steps_per_size * max(len(sizes), 32)):
            item_counts = solve_knapsack(
                sizes, sizes * np.exp(log_weights - log_weights.max()), capacity
            )
            amount = 1 / (item_counts / demands).max()
            log_weights -= learning_rate * amount * item_counts / demands
            amounts[
                tuple(np.repeat(np.arange(len(sizes)), item_counts)[::-1].tolist())
            ] += amount
            total_tokens += amount * (item_counts @ sizes)
    cover = {
        configuration: amount * (demands @ sizes) / total_tokens
        for configuration, amount in amounts.items()
    }
    return cover, np.exp(log_weights - log_weights.max())


class _PieceInventory:
    """Counts of unassigned pieces, indexed by length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(histogram)] = list(histogram.values())

    def _closing(self, remaining: int) -> int:
        """Return the best-fitting piece length for the ``remaining`` capacity, or 0 if nothing fits.

        Prefer an exact fit, then the longer of two pieces that fit exactly, then the longest piece that fits.
        """
        is_available = self.left[: remaining + 1] > 0
        has_complement = is_available & is_available[::-1]
        has_complement[remaining // 2] &= remaining % 2 or self.left[remaining // 2] > 1
        candidates = np.flatnonzero(
            has_complement
            if has_complement.any() and not is_available[remaining]
            else is_available
        )
        return int(candidates[-1]) if len(candidates) else 0

    def _trial(
        self, first_length: int, length_ranges: list[slice]
    ) -> tuple[int, Counter[int]]:
        """Simulate packing one sequence and return its remaining capacity and piece counts.

        Take ``first_length``, then the most common length that fits from each range, then best-fitting pieces.
        """
        copies, remaining, length, range_iter = (
            Counter(),
            len(self.left) - 1,
            first_length,
            iter(length_ranges),
        )
        while length:
            self.left[length] -= 1
            copies[length] += 1
            remaining -= length
            candidates = (
                (length_range.start, self.left[: remaining + 1][length_range])
                for length_range in range_iter
            )
            length = next(
                (
                    start + int(counts.argmax())
                    for start, counts in candidates
                    if counts.any()
                ),
                0,
            )
            length = length or self._closing(remaining)
        self.left[list(copies)] += list(copies.values())
        return remaining, copies

    def fill(
        self, length_ranges: list[slice], max_repeats: int, prices: np.ndarray
    ) -> PackingPattern:
        """Pack up to ``max_repeats`` identical sequences with one piece from each length range.

        The first range contributes its longest available piece. Actual lengths differ slightly from the
        planned ones, so trailing ranges are dropped if that fills the sequence better without lowering its
        value at the LP's ``prices`` by more than ``_PRICE_TOLERANCE``.
        """

        def compute_value(piece_counts: Counter[int]) -> float:
            return sum(prices[length] * count for length, count in piece_counts.items())

        first_length = length_ranges[0].start + int(
            np.flatnonzero(self.left[length_ranges[0]])[-1]
        )
        remaining, copies = self._trial(first_length, length_ranges[1:])
        for n_dropped in range(1, min(len(length_ranges), _MAX_DROPPED_ITEMS + 1)):
            if not remaining:
                break
            trial_remaining, trial_copies = self._trial(
                first_length, length_ranges[1:-n_dropped]
            )
            if trial_remaining < remaining and compute_value(trial_copies) >= (
                1 - _PRICE_TOLERANCE
            ) * compute_value(copies):
                remaining, copies = trial_remaining, trial_copies
        repeats = min(
            max_repeats,
            *(int(self.left[length]) // count for length, count in copies.items()),
        )
        self.left[list(copies)] -= repeats * np.array(list(copies.values()))
        return PackingPattern(copies, repeats)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, n_classes: int = LENGTH_CLASSES
) -> list[PackingPattern]:
    """Return packing patterns that exactly cover ``histogram``, a mapping from piece length to count.

    Lengths are bucketed into at most about ``n_classes`` classes for the LP; rounding uses the actual lengths.
    """
    if not histogram:
        return []
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    lengths = np.flatnonzero(inventory.left)
    classes = lengths if len(lengths) <= n_classes else lengths * n_classes // capacity
    class_starts = np.unique(classes, return_index=True)[1]
    demands = np.add.reduceat(inventory.left[lengths], class_starts)
    sizes = np.rint(
        np.add.reduceat(inventory.left[lengths] * lengths, class_starts) / demands
    ).astype(np.int64)
    class_ranges = [
        slice(low, high)
        for low, high in pairwise([*lengths[class_starts].tolist(), capacity + 1])
    ]

    cover, token_prices = solve_fractional_cover(sizes, demands, capacity)
    prices = np.interp(np.arange(capacity + 1), sizes, token_prices) * np.arange(
        capacity + 1
    )
    for class_id in reversed(range(len(sizes))):
        # Allocate the class's remaining pieces proportionally to the configurations in which it is the largest item.
        class_cover = {
            items: amount for items, amount in cover.items() if items[0] == class_id
        } or {(class_id,): 1.0}
        for items in sorted(class_cover, reverse=True):
            quota = math.ceil(
                inventory.left[class_ranges[class_id]].sum()
                * (class_cover[items] / sum(class_cover.values()))
            )
            while quota > 0 and inventory.left[class_ranges[class_id]].any():
                length_ranges = [class_ranges[item] for item in items]
                patterns.append(
                    inventory.fill(
                        length_ranges, math.ceil(quota / items.count(class_id)), prices
                    )
                )
                quota -= patterns[-1].repeats * items.count(class_id)
            del class_cover[items]
        while n_unassigned := int(inventory.left[class_ranges[class_id]].sum()):
            patterns.append(
                inventory.fill([class_ranges[class_id]], n_unassigned, prices)
            )
    return patterns
