"""Multikey quicksort (Bentley and Sedgewick, 1997) of the rows of a matrix."""

import numpy as np

_LESS, _EQUAL, _GREATER = range(3)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` lexicographically.

    Each range of rows is partitioned three ways on one column, and only the partition equal to the
    pivot advances to the next column. All unsorted ranges are partitioned at once, so each step is
    vectorized. The order of equal rows is unspecified.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    # Concatenated row indices of the unsorted ranges, and their positions in ``order``.
    rows, positions = order.copy(), order.copy()
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while len(rows):
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[rows, columns[range_ids]]
        pivots = values[np.cumsum(sizes) - 1 - rng.integers(sizes)][range_ids]
        sides = (values >= pivots).astype(np.int8) + (values > pivots)

        partition_sides = np.tile(np.int8([_LESS, _EQUAL, _GREATER]), len(sizes))
        sizes = np.bincount(3 * range_ids + sides, minlength=len(partition_sides))
        columns = np.repeat(columns, 3) + (partition_sides == _EQUAL)
        position_sides = np.repeat(partition_sides, sizes)
        partitioned = np.empty_like(rows)
        for side in (_LESS, _EQUAL, _GREATER):
            partitioned[position_sides == side] = rows.compress(sides == side)
        order[positions] = partitioned

        active = (sizes > 1) & (columns < keys.shape[1])
        mask = np.repeat(active, sizes)
        rows = partitioned[mask]
        positions = positions[mask]
        sizes = sizes[active]
        columns = columns[active]
    return order


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of rows."""
    differs = left != right
    return np.where(differs.any(axis=1), differs.argmax(axis=1), differs.shape[1])
