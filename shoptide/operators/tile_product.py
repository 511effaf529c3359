"""Sparse matrix product that computes one tile of the item-item co-occurrence matrix."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of pairs, or dense matrix cells, held in memory at once.
_CHUNK = 2**21

# Approximate cost of enumerating one pair and the extra overhead per dense output cell, both
# measured in scalar multiplications of a dense product.
_PAIR_COST, _CELL_COST = 400, 100
_DENSE_CELLS = 2**24

# An item's largest group is probed, not enumerated, if it exceeds the rest combined by this factor.
_DOMINANCE_RATIO = 8

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


class TileProduct:
    """Counts the groups shared by each pair of left and right items.

    Each side is given as memberships: parallel arrays of item IDs and zero-based group indices.
    """

    def __init__(
        self, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
    ):
        self._items, rows = np.unique(left[0], return_inverse=True)
        self._others, columns = np.unique(right[0], return_inverse=True)
        self._width = len(self._others)
        self._cells = np.sort(right[1].astype(np.int64) * self._width + columns)
        self._lengths = np.bincount(right[1], minlength=left[1].max(initial=0) + 1)
        # Sort memberships by item, then by descending group size.
        order = np.lexsort((-self._lengths[left[1]], rows))
        self._rows = rows[order]
        self._groups = left[1][order].astype(np.int64)
        self._bounds = np.searchsorted(self._rows, np.arange(len(self._items) + 1))

    def shared_by(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the number of shared groups for each given pair."""
        counts = np.zeros(len(left_ids), np.int64)
        matched = np.flatnonzero(
            np.isin(left_ids, self._items) & np.isin(right_ids, self._others)
        )
        rows = np.searchsorted(self._items, left_ids[matched])
        columns = np.searchsorted(self._others, right_ids[matched])
        sizes = np.diff(self._bounds)[rows]
        for chunk in _chunk_slices(sizes):
            groups = self._groups[
                _concat_ranges(self._bounds[rows[chunk]], sizes[chunk])
            ]
            is_member = self._holds(groups, np.repeat(columns[chunk], sizes[chunk]))
            counts[matched[chunk]] = np.add.reduceat(
                is_member, np.cumsum(sizes[chunk]) - sizes[chunk]
            )
        return counts

    def strong_pairs(self, min_shared: int, top: int | None) -> Iterator[Counts]:
        """Yield ``(left_ids, right_ids, counts)`` chunks for pairs sharing at least ``min_shared`` groups.

        If ``top`` is set, keep that many pairs per left item, by descending count and then by ID.
        """
        if not len(self._items):
            return
        fanout = self._lengths[self._groups]
        item_starts = self._bounds[:-1]
        # A pair sharing two groups also occurs outside the largest, so a huge group (e.g. a crawler) need not be enumerated.
        has_dominant_group = (_DOMINANCE_RATIO + 1) * fanout[
            item_starts
        ] > _DOMINANCE_RATIO * np.add.reduceat(fanout, item_starts)
        needs_probe = has_dominant_group & (min_shared > 1)
        fanout[item_starts[needs_probe]] = 0
        fanout[np.diff(self._bounds)[self._rows] < min_shared] = 0

        num_groups = len(self._lengths)
        dense_cost = len(self._items) * self._width * (num_groups + _CELL_COST)
        if num_groups * self._width <= _DENSE_CELLS and dense_cost < _PAIR_COST * int(
            fanout.sum()
        ):
            chunks = self._multiplied(min_shared, top)
        else:
            chunks = self._counted(fanout, needs_probe, min_shared, top)
        for rows, columns, counts in chunks:
            yield self._items[rows], self._others[columns], counts.astype(np.int64)

    def _multiplied(self, min_shared: int, top: int | None) -> Iterator[Counts]:
        num_groups = len(self._lengths)
        right = np.zeros((num_groups, self._width), np.float32)
        right.flat[self._cells] = 1
        for chunk in _chunk_slices(np.full(len(self._items), self._width + num_groups)):
            membership_slice = slice(
                self._bounds[chunk.start], self._bounds[chunk.stop]
            )
            left = np.zeros((chunk.stop - chunk.start, num_groups), np.float32)
            left[
                self._rows[membership_slice] - chunk.start,
                self._groups[membership_slice],
            ] = 1
            rows, columns, counts = _select_top_cells(left @ right, min_shared, top)
            yield rows + chunk.start, columns, counts

    def _counted(
        self,
        fanout: np.ndarray,
        needs_probe: np.ndarray,
        min_shared: int,
        top: int | None,
    ) -> Iterator[Counts]:
        members = self._cells % self._width
        group_starts = np.cumsum(self._lengths) - self._lengths
        for chunk in _chunk_slices(np.add.reduceat(fanout, self._bounds[:-1])):
            membership_slice = slice(
                self._bounds[chunk.start], self._bounds[chunk.stop]
            )
            pairs = np.repeat(
                self._rows[membership_slice] * self._width, fanout[membership_slice]
            )
            pairs += members[
                _concat_ranges(
                    group_starts[self._groups[membership_slice]],
                    fanout[membership_slice],
                )
            ]
            pairs, counts = np.unique(pairs, return_counts=True)
            candidates = np.flatnonzero(counts >= min_shared - needs_probe[chunk].any())
            (rows, columns), counts = (
                np.divmod(pairs[candidates], self._width),
                counts[candidates],
            )
            to_probe = np.flatnonzero(needs_probe[rows])
            counts[to_probe] += self._holds(
                self._groups[self._bounds[rows[to_probe]]], columns[to_probe]
            )
            selected = np.flatnonzero(counts >= min_shared)
            if top is not None:
                selected = selected[np.lexsort((-counts[selected], rows[selected]))]
                selected = selected[
                    np.arange(len(selected))
                    - np.searchsorted(rows[selected], rows[selected])
                    < top
                ]
            yield rows[selected], columns[selected], counts[selected]

    def _holds(self, groups: np.ndarray, columns: np.ndarray) -> np.ndarray:
        flat_indices = groups * self._width + columns
        return (
            self._cells.take(np.searchsorted(self._cells, flat_indices), mode="clip")
            == flat_indices
        )


def _select_top_cells(matrix: np.ndarray, min_count: int, top: int | None) -> Counts:
    """Return cells of at least ``min_count``, optionally limited to the ``top`` largest per row."""
    if top is None:
        rows, columns = np.nonzero(matrix >= min_count)
        return rows, columns, matrix[rows, columns]
    row_indices = np.arange(len(matrix))
    top_cells = []
    for _ in range(top):
        best_columns = matrix.argmax(axis=1)
        top_cells.append((row_indices, best_columns, matrix[row_indices, best_columns]))
        matrix[row_indices, best_columns] = 0
    rows, columns, counts = map(np.concatenate, zip(*top_cells, strict=True))
    meets_threshold = counts >= min_count
    return rows[meets_threshold], columns[meets_threshold], counts[meets_threshold]


def _chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    starts = np.unique((np.cumsum(sizes) - sizes) // _CHUNK, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
