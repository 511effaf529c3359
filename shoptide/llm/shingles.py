"""Word shingle sets, prefix filtering, and the similarity join within a single tile.

If two sets meet a Jaccard threshold, their prefixes overlap under any global ordering of the
shingles. Dissimilar sets may pass this filter by chance under one ordering, but rarely under
several. See Rong et al., "Efficient and Scalable Processing of String Similarity Join".
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from shoptide.llm import arrays
from shoptide.llm.words import PackedTexts, Words

# Number of one-byte hash buckets used to count shingles, which bounds the broadcast size.
FREQUENCY_SLOTS = 2**22

# A shingle hash's top bits encode how far its mean word length is below _LONG_WORD_BYTES.
_SHORTNESS_BITS = 3
_LONG_WORD_BYTES = 6
_LEVEL_BITS = 6

# Prefixes are extended by one item per this many, and the required overlap grows accordingly.
_EXTENSION_ONE_IN = 20

_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: a Jaccard threshold of ``percent`` on shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Need a word, an order and 1 to 100 percent: {self}")

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self._least_overlaps(sizes) + 1 + sizes // _EXTENSION_ONE_IN

    def least_in_prefixes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum prefix overlap between each set and any set similar to it."""
        return 1 + self._least_overlaps(sizes) // _EXTENSION_ONE_IN

    def _least_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit hashes, stored as a flat array with offsets."""

    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, column: pa.Array, width: int) -> Self:
        """Shingle each ASCII-lowercased text. Texts under ``width`` words yield one shingle."""
        words = PackedTexts.of(column).lower().words()
        ranked_hashes = _prefix_with_ranks(
            _score_shortness(words, width),
            _SHORTNESS_BITS,
            arrays.window_hashes(words.hashes, width),
        )

        def get_shingles(start: int, end: int) -> np.ndarray:
            if end - start < width:
                return arrays.window_hashes(words.hashes[start:end], width)[:1]
            return np.sort(ranked_hashes[start : end - width + 1])

        shingles = cls._joined(
            list(map(get_shingles, words.bounds[:-1], words.bounds[1:]))
        )
        is_new_value = shingles.items != np.roll(shingles.items, 1)
        run_starts, _ = arrays.runs(
            np.ones(len(is_new_value), bool), shingles.bounds, is_new_value
        )
        return cls(
            shingles.items[run_starts], np.searchsorted(run_starts, shingles.bounds)
        )

    @classmethod
    def _joined(cls, sets: list[np.ndarray]) -> Self:
        items = np.concatenate([np.empty(0, np.uint64), *sets])
        return cls(
            items, arrays.sizes_to_offsets(np.fromiter(map(len, sets), np.int64))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def slots(self) -> np.ndarray:
        return (self.items % FREQUENCY_SLOTS).astype(np.intp)

    def take(self, indices: np.ndarray) -> Self:
        item_indices, offsets = arrays.take_lists(self.bounds, indices)
        return type(self)(self.items[item_indices], offsets)

    def prefixes(
        self, levels: np.ndarray, order: int, similarity: SimilarityConfig
    ) -> Self:
        """Return the prefix of each set under one global ordering, as sort keys.

        Every ordering puts rare shingles first: by the frequency ``levels`` of their buckets, then
        by length, since short words tend to be common. A hash seeded by ``order`` breaks ties.
        """
        keys = arrays.mix64(self.items ^ arrays.mix64(np.array([order])))
        keys = _prefix_with_ranks(
            self.items >> np.uint64(64 - _SHORTNESS_BITS), _SHORTNESS_BITS, keys
        )
        keys = _prefix_with_ranks(levels[self.slots], _LEVEL_BITS, keys)
        lengths = similarity.prefix_lengths(self.sizes)
        spans = zip(self.bounds[:-1], self.bounds[1:], lengths, strict=True)
        return self._joined(
            [np.sort(keys[start:end])[:length] for start, end, length in spans]
        )

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
        n_sets = len(self.sizes)
        sort_order = np.argsort(self.items)
        items = self.items[sort_order]
        set_ids = arrays.parent_indices(self.bounds)[sort_order]
        is_repeat = np.append(False, items[1:] == items[:-1])[: len(items)]
        is_shared = is_repeat | np.roll(is_repeat, -1)
        set_ids = set_ids[is_shared]
        columns = np.cumsum(~is_repeat[is_shared]) - 1
        counts = np.zeros((n_sets, n_sets), np.int64)
        block_width = _MATRIX_CELLS // max(n_sets, 1)
        for block_start in range(0, columns.max(initial=-1) + 1, block_width):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            incidence = np.zeros(
                (n_sets, columns[block][-1] - block_start + 1), np.float32
            )
            incidence[set_ids[block], columns[block] - block_start] = 1
            counts += (incidence @ incidence.T).astype(np.int64)
        return counts


def find_similar_pairs(
    sets: ShingleSets,
    candidate_mask: np.ndarray,
    levels: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a boolean matrix of the pairs in ``candidate_mask`` that meet the Jaccard threshold.

    A set is verified only if it belongs to a pair that passes the size filter and the prefix filter
    under every ordering.
    """
    percent, sizes = similarity.percent, sets.sizes
    passes_size_filter = 100 * sizes[:, None] >= percent * sizes
    pairs = candidate_mask & passes_size_filter & passes_size_filter.T
    for order in range(similarity.orders):
        candidates = np.flatnonzero(pairs.any(axis=0))
        overlaps = sets.take(candidates).prefixes(levels, order, similarity).overlaps()
        passes_prefix_filter = overlaps >= similarity.least_in_prefixes(
            sizes[candidates]
        )
        pairs[np.ix_(candidates, candidates)] &= (
            passes_prefix_filter & passes_prefix_filter.T
        )
    candidates = np.flatnonzero(pairs.any(axis=0))
    overlaps = sets.take(candidates).overlaps()
    union_sizes = sizes[candidates, None] + sizes[candidates] - overlaps
    pairs[np.ix_(candidates, candidates)] &= 100 * overlaps >= percent * union_sizes
    return pairs


def _score_shortness(words: Words, width: int) -> np.ndarray:
    offsets = words.packed.bounds
    long_shingle_bytes = _LONG_WORD_BYTES * width
    shingle_bytes = (
        offsets.take(np.arange(len(words)) + width, mode="clip") - offsets[:-1]
    )
    return (
        np.maximum(long_shingle_bytes - shingle_bytes, 0)
        * (2**_SHORTNESS_BITS - 1)
        // long_shingle_bytes
    )


def _prefix_with_ranks(ranks: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    """Shift the hashes right and pack the ranks into the top bits, so they sort by rank first."""
    return ranks.astype(np.uint64) << np.uint64(64 - bits) | hashes >> np.uint64(bits)
