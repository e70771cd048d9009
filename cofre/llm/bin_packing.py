"""Best-fit decreasing bin packing and lower bounds on the bin count, within a single partition."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# The bound is valid for any values; these only limit the computation time.
_MAX_THRESHOLDS = 512
_MAX_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin with enough free space.

    Returns:
        Each item's bin ID (the index of the first item placed in that bin) and offset in the bin.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while at least one bin has exactly r units of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        free_space, bin_id = capacity, item
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids, offsets


def lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, given distinct item ``sizes`` and their ``counts``."""
    mappings = _dual_feasible_functions(sizes, capacity)
    return max(
        -(-int(counts @ mapped_sizes) // mapped_capacity)
        for mapped_sizes, mapped_capacity in mappings
    )


def _dual_feasible_functions(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield mapped ``(sizes, capacity)`` pairs under which every feasible bin remains feasible.

    Uses the families from Fekete and Schepers (2001) and Carlier, Clautiaux and Moukrim (2007).
    They round up hard-to-pack sizes, which can give a tighter bound than the sum of the raw sizes.
    """
    yield sizes, capacity
    for steps in range(1, _MAX_STEPS + 1):
        quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
        yield np.where(
            remainders == 0, sizes * steps, quotients * capacity
        ), steps * capacity
    small_sizes = sizes[2 * sizes <= capacity]
    for threshold in small_sizes[
        :: len(small_sizes) // (_MAX_THRESHOLDS + 1) + 1
    ].tolist():
        yield np.where(
            sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
        ), capacity
        units = capacity // threshold
        large_item_values = 2 * (units - (capacity - sizes) // threshold)
        conditions = [2 * sizes > capacity, 2 * sizes == capacity]
        yield np.select(
            conditions, [large_item_values, units], 2 * (sizes // threshold)
        ), 2 * units
