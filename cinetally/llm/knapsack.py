"""Bounded knapsack solver that selects document counts per length to meet a token budget."""

from __future__ import annotations

import numpy as np

# Tokens of the budget reserved for the initial knapsack pass, which is usually enough for an exact fit.
FITTED_TOKENS = 2**16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents to select per length. ``lengths`` must be positive and ascending.

    Most of a large budget is allocated proportionally across lengths, to avoid a bias towards short
    or long documents. A bounded knapsack then fits the remainder as closely as the unselected documents
    allow. If that misses the budget, selected documents are exchanged for unselected ones. The result
    is the closest achievable total, with ties resolved below the budget.
    """
    if budget >= counts @ lengths:
        return counts.copy()
    selected = _approximate_fit(lengths, counts, budget, rng)
    return selected + _refine_by_exchange(
        lengths, selected, counts - selected, budget - int(selected @ lengths), rng
    )


def _approximate_fit(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the budget to within half the maximum length. The DP table scales with that length, not the budget."""
    selected = _allocate_proportionally(
        lengths, counts, max(budget - FITTED_TOKENS, 0), rng
    )
    counts = counts - selected
    remaining = budget - int(selected @ lengths)
    lengths_needed = _reachable_sums(
        lengths, counts, remaining + min(remaining, int(lengths.max(initial=0)))
    )
    sums = np.flatnonzero(lengths_needed <= len(lengths))
    remaining = int(sums[np.argmin(np.abs(sums - remaining))])
    available = int(counts @ lengths)
    for i in reversed(range(len(lengths))):
        length, count = int(lengths[i]), int(counts[i])
        candidates = np.arange(min(count, remaining // length) + 1)
        candidates = candidates[lengths_needed[remaining - candidates * length] <= i]
        chosen = int(
            candidates[
                np.argmin(
                    np.abs(
                        candidates
                        - _proportional_count(count, remaining, available, rng)
                    )
                )
            ]
        )
        selected[i] += chosen
        remaining = remaining - chosen * length
        available = available - count * length
    return selected


def _refine_by_exchange(
    lengths: np.ndarray,
    selected: np.ndarray,
    unselected: np.ndarray,
    gap: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the per-length count adjustments that change the total by as close to ``gap`` as possible.

    Solves a knapsack in which deselecting a document contributes a negative length. Only reachable sums
    are stored, within a search radius that grows until the result is known to be optimal.
    """
    gcd = int(np.gcd.reduce(lengths))
    adjustments = np.zeros_like(selected)
    max_length = int(lengths[-1])
    if -gcd < 2 * gap <= gcd:
        return adjustments
    # Any larger set of changes contains a zero-sum subset that can be dropped.
    max_changes = 2 * max_length // gcd
    bundles = _split_binary_bundles(
        np.minimum(selected, max_changes), np.minimum(unselected, max_changes), rng
    )
    deltas = [count * int(lengths[i]) for i, count in bundles]
    target = _nearest_feasible_gap(
        deltas, lengths[np.argsort((selected + unselected) * lengths)[-3:]], gap
    )
    if not target:
        return adjustments
    max_radius = (
        min(sum(d for d in deltas if d > 0), -sum(d for d in deltas if d < 0))
        + max_length
    )
    radius = 2 * max_length
    while True:
        sums, backpointers = _signed_sums(deltas, radius, target)
        remaining = int(sums[np.argmin(np.abs(sums - gap))])
        if remaining == target or radius >= max_radius:
            break
        radius *= 4
    while remaining:
        bundle_idx = backpointers[np.searchsorted(sums, remaining)]
        i, count = bundles[bundle_idx]
        adjustments[i] += count
        remaining -= deltas[bundle_idx]
    return adjustments


def _split_binary_bundles(
    selected: np.ndarray, unselected: np.ndarray, rng: np.random.Generator
) -> list[tuple[int, int]]:
    """Return (length index, signed count) bundles of 1, 2, 4, ... documents, small first and otherwise shuffled."""
    bundles = []
    remaining = np.concatenate((-selected, unselected))
    size = 1
    while remaining.any():
        counts = np.clip(remaining, -size, size)
        bundles += [
            (i % len(selected), int(counts[i]))
            for i in rng.permutation(np.flatnonzero(counts))
        ]
        remaining, size = remaining - counts, 2 * size
    return bundles


def _nearest_feasible_gap(deltas: list[int], moduli: np.ndarray, gap: int) -> int:
    """Return the value closest to ``gap`` whose residue under each modulus is reachable by summing deltas.

    No subset sum can be closer. This bound avoids a long, futile search when all but a few lengths share a divisor.
    """
    candidates = np.arange(gap - abs(gap), gap + abs(gap) + 1)
    for modulus in moduli.tolist():
        reachable = np.arange(modulus) == 0
        for delta in deltas:
            reachable |= np.roll(reachable, delta)
            if reachable.all():
                break
        candidates = candidates[reachable[candidates % modulus]]
    return int(candidates[np.argmin(np.abs(candidates - gap))])


def _signed_sums(
    deltas: list[int], radius: int, target: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted subset sums within ``radius`` of 0 and the last delta index of each, stopping at ``target``."""
    sums = np.zeros(1, np.int64)
    backpointers = np.zeros(1, np.int32)
    for i, delta in enumerate(deltas):
        shifted = (
            sums[
                np.searchsorted(sums, -radius - delta) : np.searchsorted(
                    sums, radius - delta, "right"
                )
            ]
            + delta
        )
        positions = np.searchsorted(sums, shifted)
        is_new = sums.take(positions, mode="clip") != shifted
        shifted = shifted[is_new]
        positions = positions[is_new]
        sums = np.insert(sums, positions, shifted)
        backpointers = np.insert(backpointers, positions, i)
        if target in shifted:
            break
    return sums, backpointers


def _proportional_count(
    count: int, budget: int, available: int, rng: np.random.Generator
) -> int:
    """Scale ``count`` by ``budget / available`` with stochastic rounding."""
    return int(count * budget / max(available, 1) + rng.random())


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate proportional counts within the budget, longest first so shorter lengths absorb rounding errors."""
    selected = np.zeros_like(counts)
    available = int(counts @ lengths)
    for i in reversed(range(len(lengths))):
        length, count = int(lengths[i]), int(counts[i])
        selected[i] = chosen = min(
            _proportional_count(count, budget, available, rng), count, budget // length
        )
        budget = budget - chosen * length
        available = available - count * length
    return selected


def _reachable_sums(lengths: np.ndarray, counts: np.ndarray, limit: int) -> np.ndarray:
    """Return how many leading lengths each sum up to ``limit`` needs, or ``len(lengths) + 1`` if unreachable."""
    lengths_needed = np.full(limit + 1, len(lengths) + 1, np.int32)
    reachable = np.zeros(limit + 1, bool)
    reachable[0], lengths_needed[0] = True, 0
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        if reachable[length:].all():
            break
        prev_reachable = reachable.copy()
        count = min(count, limit // length)
        bundle_size = 1
        # Binary splitting: every count is a subset sum of bundles of 1, 2, 4, ... documents.
        while bundle_size := min(bundle_size, count):
            reachable[bundle_size * length :] |= reachable[: -bundle_size * length]
            count = count - bundle_size
            bundle_size = 2 * bundle_size
        lengths_needed[reachable & ~prev_reachable] = i + 1
    return lengths_needed
