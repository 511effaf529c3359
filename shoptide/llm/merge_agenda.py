"""Byte-pair encoding (BPE) merges using a priority queue of adjacent symbol pairs.

Each word starts with one symbol per character. Every adjacent pair that forms a vocabulary piece is
a merge candidate. The highest-scoring pair is merged, with ties broken leftmost first, and the
pairs the new symbol forms with its neighbours are enqueued. This repeats until the queue is empty.
"""

import heapq

import numpy as np
import pandas as pd

from shoptide.llm import arrays

# Longer words use a per-word heap, because the vectorised path scans a full matrix row per merge.
_MAX_MATRIX_WORD_LENGTH = 48

_NO_MERGE = np.iinfo(np.int32).max
_NUM_CODE_POINTS = 0x110000


class MergeTable:
    """BPE merge table. An out-of-vocabulary character maps to the symbol ``size + code point``."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self.size = len(scores)
        char_ids = {ord(piece): id_ for piece, id_ in ids.items() if len(piece) == 1}
        self._symbols = np.arange(
            self.size, self.size + _NUM_CODE_POINTS, dtype=np.int32
        )
        self._symbols[list(char_ids)] = list(char_ids.values())

        def get_symbol(part: str) -> int | None:
            return int(self._symbols[ord(part)]) if len(part) == 1 else ids.get(part)

        self._merged = {
            left << 32 | right: id_
            for piece, id_ in ids.items()
            for pos in range(1, len(piece))
            if (left := get_symbol(piece[:pos])) is not None
            if (right := get_symbol(piece[pos:])) is not None
        }
        self._ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self._pairs = pd.Index(list(self._merged), dtype=np.int64)
        self._pair_pieces = np.fromiter(self._merged.values(), np.int32)
        self._pair_ranks = np.append(
            self._ranks[self._pair_pieces], np.int32(_NO_MERGE)
        )

    def merge(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to each word delimited by ``offsets``; return the symbols and new offsets."""
        symbols = self._symbols[code_points]
        starts, sizes = offsets[:-1], np.diff(offsets)
        merged_sizes = self._merge_short_words(symbols, starts, sizes)
        for word_idx in np.flatnonzero(sizes > _MAX_MATRIX_WORD_LENGTH):
            merged = self._merge_word(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            symbols[starts[word_idx] : starts[word_idx] + len(merged)] = merged
            merged_sizes[word_idx] = len(merged)
        return symbols[
            arrays.concat_ranges(starts, merged_sizes)
        ], arrays.sizes_to_offsets(merged_sizes)

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Apply BPE to one word using a heap of candidate pairs, skipping stale entries."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                left, right = symbols[pos], symbols[next_pos[pos]]
                if (piece_id := self._merged.get(left << 32 | right)) is not None:
                    heapq.heappush(
                        heap, (self._ranks.item(piece_id), pos, left, right, piece_id)
                    )

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, left, right, piece_id = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = piece_id, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol is not None]

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Apply vectorised BPE to all short words in place and return each word's symbol count.

        Words of equal length form one matrix and their candidate pairs another. Each iteration
        merges one pair per row, then appends the words whose original length matches the new width.
        """
        merged_sizes = sizes.copy()
        max_size = min(sizes.max(initial=1), _MAX_MATRIX_WORD_LENGTH)
        word_indices = np.empty(0, np.intp)
        rows = np.empty((0, max_size), np.int32)
        candidates = np.empty((0, max_size - 1), np.int32)
        for size in range(max_size, 0, -1):
            new_indices = np.flatnonzero(sizes == size)
            new_rows = symbols[starts[new_indices, None] + np.arange(size)]
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate([rows, new_rows])
            candidates = np.concatenate(
                [candidates, self._find(new_rows[:, :-1], new_rows[:, 1:])]
            )
            can_merge = candidates.max(axis=1, initial=-1) >= 0
            symbols[starts[word_indices[~can_merge], None] + np.arange(size)] = rows[
                ~can_merge
            ]
            merged_sizes[word_indices[~can_merge]] = size
            if size > 1:
                word_indices = word_indices[can_merge]
                rows, candidates = self._merge_best(
                    rows[can_merge], candidates[can_merge]
                )
        return merged_sizes

    def _merge_best(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_indices = np.arange(len(rows))
        col_indices = np.arange(candidates.shape[1])
        best_pos = self._pair_ranks[candidates].argmin(axis=1)
        prefix_mask = col_indices < best_pos[:, None]
        rows = np.where(prefix_mask, rows[:, :-1], rows[:, 1:])
        rows[row_indices, best_pos] = self._pair_pieces[
            candidates[row_indices, best_pos]
        ]
        candidates = np.where(
            prefix_mask[:, :-1], candidates[:, :-1], candidates[:, 1:]
        )
        for adjacent_pos in (best_pos - 1, best_pos):
            valid_rows = np.flatnonzero(
                (adjacent_pos >= 0) & (adjacent_pos < candidates.shape[1])
            )
            pos = adjacent_pos[valid_rows]
            candidates[valid_rows, pos] = self._find(
                rows[valid_rows, pos], rows[valid_rows, pos + 1]
            )
        return rows, candidates

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 if it does not form a piece."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.int32).reshape(keys.shape)
        )
