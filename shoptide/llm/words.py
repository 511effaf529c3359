"""Flat-array representations of text batches and their words, for vectorised processing."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shoptide.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(0x80, 0x100))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Hashing is vectorised over 8-byte chunks. The few words longer than this are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class PackedTexts:
    """UTF-8 texts stored in one contiguous buffer, delimited by the byte offsets in ``bounds``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | list) -> Self:
        """Pack a string or binary column, treating nulls as empty strings."""
        if isinstance(column, list):
            column = pa.array(column, pa.large_binary())
        if len(column) == 0:
            return cls(b"", np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(bytes(memoryview(data)[bounds[0] : bounds[-1]]), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return type(self)(self.data.lower(), self.bounds)

    def marks(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return arrays.count_true(self.marks(byte_set), self.bounds)

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        return Words(self, ~self.marks(WHITE_SPACE))


class Words:
    """Word spans in a batch of texts, defined by runs of true values in ``word_mask``.

    A byte flagged in ``start_mask`` starts a new word. ``starts`` and ``ends`` are byte offsets,
    and ``bounds`` holds each text's offset into those arrays.
    """

    def __init__(
        self,
        texts: PackedTexts,
        word_mask: np.ndarray,
        start_mask: np.ndarray | None = None,
    ):
        self.texts, self._inside = texts, word_mask
        self.starts, self.ends = arrays.runs(word_mask, texts.bounds, start_mask)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def packed(self) -> PackedTexts:
        """The words as ``PackedTexts``, with one entry per word."""
        data = self.texts.codes[self._inside].tobytes()
        return PackedTexts(data, arrays.sizes_to_offsets(self.ends - self.starts))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.packed.to_arrow().dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words of the batch."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """Each word's 64-bit hash, stable across batches."""
        data = self.texts.data
        sizes = self.ends - self.starts
        uint64_windows = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)
        hashes = arrays.mix64(sizes)
        pending = np.arange(len(sizes))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = uint64_windows[
                self.starts[pending] + offset
            ] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending] = arrays.mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxh3_64_intdigest(
                data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def cut(self, remove_mask: np.ndarray) -> tuple[list[list[dict]], list[str | None]]:
        """Remove each run of words flagged in ``remove_mask``, along with its trailing separator.

        Returns each text's removed spans, as ``start`` and ``end`` code point offsets, and the
        remaining text, which is None if nothing was removed.
        """
        run_starts, run_ends = arrays.runs(remove_mask, self.bounds)
        run_bounds = np.searchsorted(run_starts, self.bounds)
        spans = [[] for _ in self.counts]
        remainders = [None] * len(self.counts)
        for text_idx in np.flatnonzero(np.diff(run_bounds)):
            runs = slice(run_bounds[text_idx], run_bounds[text_idx + 1])
            spans[text_idx], remainders[text_idx] = self._cut_text(
                text_idx, run_starts[runs], run_ends[runs]
            )
        return spans, remainders

    def _cut_text(
        self, text_idx: int, run_starts: np.ndarray, run_ends: np.ndarray
    ) -> tuple[list, str]:
        data = self.texts.data
        last_word = self.bounds[text_idx + 1] - 1
        byte_pos, text_end = self.texts.bounds[text_idx : text_idx + 2]
        spans, segments, char_pos = [], [], 0
        for run_start, run_end in zip(run_starts, run_ends, strict=True):
            start = self.starts[run_start]
            end = self.ends[run_end - 1]
            segments.append(data[byte_pos:start].decode())
            byte_pos = self.starts[run_end] if run_end <= last_word else text_end
            char_start = char_pos + len(segments[-1])
            spans.append(
                {"start": char_start, "end": char_start + len(data[start:end].decode())}
            )
            char_pos = spans[-1]["end"] + len(data[end:byte_pos].decode())
        remainder = "".join(segments) + data[byte_pos:text_end].decode()
        return spans, (
            remainder if byte_pos < text_end else remainder.rstrip(WHITE_SPACE.decode())
        )
