"""NumPy helpers for ragged arrays: many short lists stored in one flat array.

``offsets`` has one more entry than there are lists, and list ``i`` is
``offsets[i]:offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def take_lists(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices of the selected lists and their new offsets."""
    sizes = np.diff(offsets)[list_indices]
    return concat_ranges(offsets[list_indices], sizes), sizes_to_offsets(sizes)


def sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.add.reduceat(values, offsets[:-1][non_empty])
    totals = np.zeros(len(non_empty), sums.dtype)
    totals[non_empty] = sums
    return totals


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def value_counts_per_list(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct 32-bit IDs, their counts, and the offsets of the result."""
    keys, counts = np.unique(parent_indices(offsets) << 32 | ids, return_counts=True)
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def runs(
    mask: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values within each list.

    An element that is also true in ``split_mask`` starts a new run.
    """
    is_boundary = np.zeros(len(mask) + 1, bool)
    np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
    if split_mask is not None:
        is_boundary[:-1] |= split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    true_runs = np.flatnonzero(mask[boundaries[:-1]])
    return boundaries[true_runs], boundaries[true_runs + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, factor in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` elements starting at each index, truncating at the end of the array."""
    combined = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        combined[:-step] *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return combined


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of ``width`` elements within a single list."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def label_components(sources: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node ID in its connected component."""
    labels = np.arange(size)
    while not np.array_equal(labels[sources], labels[targets]):
        endpoint_labels = labels[sources], labels[targets]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def to_list_array(
    values: np.ndarray | pa.Array | dict, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array. A dict of arrays produces lists of structs."""
    if isinstance(values, dict):
        values = pa.RecordBatch.from_pydict(values).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return column.flatten(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
