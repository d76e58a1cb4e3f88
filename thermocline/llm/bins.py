"""Bin packing within one task: best-fit decreasing, and a lower bound on the number of bins."""

import numpy as np

_STAIRCASES = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first into the fullest bin that has room."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity)]
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bin_ids[item] = bin_id
    return bin_ids


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins needed for ``counts[n]`` items of each length n.

    ``counts`` covers every length from 0 to the bin capacity.

    A dual-feasible function maps lengths so that any items that fit in one bin still do, so the
    mapped total gives a lower bound. This composes two families from Fekete and Schepers, "New
    classes of fast lower bounds for bin packing problems" (2001). One ignores items below a
    threshold and rounds up items that leave less free space than the threshold; the other rounds
    lengths down with a step function.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    dual_feasible_functions = [lengths]
    for steps in range(1, _STAIRCASES + 1):
        quotient, remainder = np.divmod(lengths * (steps + 1), capacity)
        dual_feasible_functions.append(
            np.where(remainder == 0, lengths * steps, quotient * capacity)
        )

    cumulative_counts = np.append(0, np.cumsum(counts))
    best_bound = 0
    for mapped_lengths in dual_feasible_functions:
        cumulative_weights = np.append(0, np.cumsum(counts * mapped_lengths))
        medium_weight = (
            cumulative_weights[capacity + 1 - thresholds]
            - cumulative_weights[thresholds]
        )
        num_large = cumulative_counts[-1] - cumulative_counts[capacity + 1 - thresholds]
        best_bound = max(
            best_bound,
            int((num_large - (-medium_weight // mapped_lengths[capacity])).max()),
        )
    return best_bound
