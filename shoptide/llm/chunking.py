"""Content-defined chunking of text, with boundaries at local minima of a gear rolling hash.

Each boundary depends only on the few words around it, so a passage is split the same way wherever
it appears, and an insertion affects only the adjacent chunks.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from shoptide.llm import arrays
from shoptide.llm.words import WHITE_SPACE, PackedTexts, Words

# A boundary has the minimum hash within this many words on either side. Chunks then have at least
# five words and nine on average, and long chunks are far rarer than with bit mask boundaries.
LOCAL_MIN_RADIUS = 4

# A run of one repeated word has no local minimum, so force a boundary after this many words.
MAX_CHUNK_WORDS = 24

# With a 2-bit shift per byte, the 32-bit hash covers a sliding window of 16 bytes.
GEAR_SHIFT = 2
GEAR_BYTES = 32 // GEAR_SHIFT
GEAR = arrays.mix64(np.arange(256)).astype(np.uint32)

# UTF-8 lead bytes of Chinese and Japanese characters, each of which is tokenized as a word.
_UNSPACED_SCRIPTS = bytes(range(0xE3, 0xEA))


def tokenize_passages(column: pa.Array) -> Words:
    texts = PackedTexts.of(column)
    return Words(texts, ~texts.marks(WHITE_SPACE), texts.marks(_UNSPACED_SCRIPTS))


def gear_hashes(byte_values: np.ndarray) -> np.ndarray:
    """Return the value of ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` after each byte.

    Each vectorized pass doubles the window size, which avoids a per-byte loop.
    """
    hashes, window_size = GEAR[byte_values], 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(
            GEAR_SHIFT * window_size
        )
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """Batch-relative word spans and 64-bit digests of chunks, with per-text offsets in ``bounds``.

    Whitespace is excluded from both the rolling hash and the digests, so rewrapping has no effect.

    A chunk's context is the words that determine its boundaries: any text containing those words
    produces the chunk. If a boundary depends on the start or end of the text, the context extends
    past that edge.
    """

    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    bounds: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    @classmethod
    def of(cls, words: Words, min_words: int = 1) -> Self:
        """Chunk every text that has at least ``min_words`` words."""
        is_eligible = np.repeat(words.counts >= min_words, words.counts)
        run_starts, run_ends = arrays.runs(
            is_eligible, words.bounds, np.roll(_is_local_minimum(words), 1)
        )
        chunk_counts = -((run_starts - run_ends) // MAX_CHUNK_WORDS)
        run_starts = np.repeat(run_starts, chunk_counts)
        run_ends = np.repeat(run_ends, chunk_counts)
        starts = run_starts + MAX_CHUNK_WORDS * arrays.concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        ends = np.minimum(starts + MAX_CHUNK_WORDS, run_ends)
        word_indices = arrays.concat_ranges(starts, ends - starts)
        sizes = ends - starts
        positions = (word_indices - np.repeat(starts, sizes)).astype(np.uint64)
        positional_hashes = arrays.mix64(words.hashes[word_indices] + positions)
        digests = arrays.sum_per_list(
            positional_hashes, arrays.sizes_to_offsets(sizes)
        ).view(np.int64)
        bounds = np.searchsorted(starts, words.bounds)
        return cls(
            starts, ends, digests, bounds, *_context_spans(words, run_starts, run_ends)
        )


def _context_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the spans between local minima to cover the words ``_is_local_minimum`` depends on."""
    offsets = words.packed.bounds
    start_bytes = offsets[np.maximum(starts - LOCAL_MIN_RADIUS, 0)] - GEAR_BYTES
    return (
        np.searchsorted(offsets, start_bytes, "right") - 1,
        ends + LOCAL_MIN_RADIUS + 1,
    )


def _is_local_minimum(words: Words) -> np.ndarray:
    packed = words.packed
    hashes = gear_hashes(packed.codes)[packed.bounds[1:] - 1]
    # Hashes whose window still overlaps the previous text in the batch must not affect boundaries.
    bytes_hashed = packed.bounds[1:] - np.repeat(
        packed.bounds[words.bounds[:-1]], words.counts
    )
    hashes[bytes_hashed < GEAR_BYTES] = np.iinfo(np.uint32).max
    is_minimum = np.zeros(len(words), bool)
    is_minimum[
        arrays.window_starts(words.bounds, 2 * LOCAL_MIN_RADIUS + 2) + LOCAL_MIN_RADIUS
    ] = True
    for step in range(1, LOCAL_MIN_RADIUS + 1):
        is_minimum[step:] &= hashes[step:] < hashes[:-step]
        is_minimum[:-step] &= hashes[:-step] <= hashes[step:]
    return is_minimum
