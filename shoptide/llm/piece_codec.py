"""Encode text to token ids and decode it back using SentencePiece BPE models.

The sentencepiece library loads the model and normalises the text. BPE merges are applied here, once
per distinct word in an Arrow batch. A sample of each batch is validated against the library, so an
unsupported model fails the job instead of silently corrupting the data.
"""

import re
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptide.llm import arrays
from shoptide.llm.batches import (
    Columns,
    broadcast,
    sanitize_utf8,
    with_computed_columns,
)
from shoptide.llm.merge_agenda import MergeTable
from shoptide.llm.tokenizer_files import read_tokenizer
from shoptide.llm.words import CONTINUATION_BYTES, PackedTexts, Words

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

CHECK_EVERY = 64

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame,
    model_path: str,
    *,
    add_ends: bool = True,
    decode: bool = False,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Add ``ids``, the untruncated token ids of each text, with BOS and EOS ids if ``add_ends``.

    If ``decode`` is set, also add the round-tripped text as ``decoded`` in the same pass. The
    first of every ``check_every`` rows in a batch is validated against the sentencepiece library.

    Null and empty texts produce no pieces. Ties between pairs are broken leftmost first.
    Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """
    codec = broadcast(
        docs.sparkSession, PieceCodec(read_tokenizer(model_path), check_every)
    )
    schema = "ids array<int>" + ", decoded string" * decode
    return with_computed_columns(
        docs, partial(_encode, codec, add_ends, decode), schema, sanitize_utf8()
    )


def decode_ids(
    df: DataFrame, model_path: str, check_every: int = CHECK_EVERY
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``ids``.

    Null or empty arrays decode to empty text, and control ids are skipped. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    codec = broadcast(
        df.sparkSession, PieceCodec(read_tokenizer(model_path), check_every)
    )
    return with_computed_columns(
        df, partial(_decode, codec), "decoded string", F.col("ids")
    )


def _encode(codec: Broadcast, add_ends: bool, decode: bool, text: pa.Array) -> Columns:
    ids = codec.value.encode(text, add_ends)
    return {"ids": ids, **(_decode(codec, ids) if decode else {})}


def _decode(codec: Broadcast, ids: pa.ListArray) -> Columns:
    return {"decoded": codec.value.decode(ids)}


def get_normal_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map each non-special piece to its id, replacing the space marker with a literal space."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_
        for id_ in range(processor.get_piece_size())
        if not any(is_special(id_) for is_special in special_checks)
    }


class PieceCodec:
    """Encodes and decodes Arrow batches with one SentencePiece model."""

    def __init__(self, model: bytes, check_every: int = CHECK_EVERY):
        self._model = model
        self._check_every = check_every
        processor = SentencePieceProcessor(model_proto=model)
        vocab_size = processor.get_piece_size()
        piece_to_id = get_normal_piece_ids(processor)
        self._table = MergeTable(
            piece_to_id,
            np.array([processor.get_score(id_) for id_ in range(vocab_size)]),
        )
        self._words_merge_apart = not any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._begin = processor.bos_id()
        self._end = processor.eos_id()
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        self._has_bytes = self._unknown not in self._byte_ids

        id_to_bytes = {id_: piece.encode() for piece, id_ in piece_to_id.items()}
        self._opens_word = np.array(
            [id_to_bytes.get(id_, b"").startswith(b" ") for id_ in range(vocab_size)]
        )
        id_to_bytes |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(vocab_size)]
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def encode(self, column: pa.Array, add_ends: bool = True) -> pa.ListArray:
        texts = PackedTexts.of(column).to_arrow().to_pylist()
        words = self._words(texts)
        piece_ids, piece_offsets = self._encode_words(PackedTexts.of(words.vocabulary))
        ids_per_word = arrays.to_list_array(piece_ids, piece_offsets).take(words.ids)
        ids, word_offsets = arrays.from_list_array(ids_per_word)
        ids = ids.to_numpy()
        offsets = word_offsets[words.bounds]
        for row in range(0, len(texts), self._check_every):
            row_ids = ids[offsets[row] : offsets[row + 1]].tolist()
            _check_matches_library(
                row_ids, self._library.encode(texts[row].decode()), texts[row]
            )
        if add_ends:
            insert_positions = np.stack([offsets[:-1], offsets[1:]], axis=1).ravel()
            ids = np.insert(
                ids, insert_positions, np.tile([self._begin, self._end], len(texts))
            )
            offsets = offsets + 2 * np.arange(len(offsets))
        return arrays.to_list_array(ids, offsets)

    def decode(self, column: pa.ListArray) -> list[str]:
        values, offsets = arrays.from_list_array(column)
        ids = values.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._table.size), ids, self._unknown)
        piece_bytes = PackedTexts.of(self._spellings.take(ids))
        starts = piece_bytes.bounds[offsets[:-1]]
        ends = piece_bytes.bounds[offsets[1:]]
        if self._adds_space:
            nonempty_rows = np.flatnonzero(starts < ends)
            first_piece_pos = (
                np.searchsorted(piece_bytes.bounds, starts[nonempty_rows], "right") - 1
            )
            starts[nonempty_rows] += self._opens_word[ids[first_piece_pos]]
        # Bytes separated by a control id must not be decoded as a single character.
        control_offsets = piece_bytes.bounds[:-1][np.diff(piece_bytes.bounds) == 0]

        def decode_span(start: int, end: int) -> str:
            splits = control_offsets[
                slice(*np.searchsorted(control_offsets, [start, end]))
            ]
            return "".join(
                _decode_utf8(piece_bytes.data[a:b])
                for a, b in pairwise([start, *splits, end])
            )

        texts = list(map(decode_span, starts, ends))
        for row in range(0, len(texts), self._check_every):
            if row_ids := ids[offsets[row] : offsets[row + 1]].tolist():
                _check_matches_library(
                    texts[row], self._library.decode(row_ids), row_ids
                )
        return texts

    def _words(self, texts: list[bytes]) -> Words:
        """Normalise texts and split before each run of spaces, unless a piece can span words."""
        space_marker = SPACE_MARK.encode()
        normalize = self._library.normalize
        normalized = PackedTexts.of(
            [
                normalize(text).replace(space_marker, b" ") if text else b""
                for text in texts
            ]
        )
        is_space = normalized.marks(b" ")
        is_word_start = (
            is_space & ~np.roll(is_space, 1) if self._words_merge_apart else None
        )
        return Words(normalized, np.ones(len(is_space), bool), is_word_start)

    def _encode_words(self, words: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(words.data.decode().encode("utf-32-le"), "<u4")
        sizes = np.diff(words.bounds) - words.count(CONTINUATION_BYTES)
        symbols, offsets = self._table.merge(
            code_points, arrays.sizes_to_offsets(sizes)
        )
        is_oov = symbols >= self._table.size
        if not is_oov.any():
            return symbols, offsets
        # Out-of-vocabulary characters use byte fallback if the model supports it. Otherwise, each
        # run of them collapses to one unknown piece.
        sizes = (~is_oov).astype(np.int64)
        if self._has_bytes:
            oov_bytes = PackedTexts.of(
                [chr(code) for code in symbols[is_oov] - self._table.size]
            )
            sizes[is_oov], fallback_ids = (
                np.diff(oov_bytes.bounds),
                self._byte_ids[oov_bytes.codes],
            )
        else:
            sizes[arrays.runs(is_oov, offsets)[0]], fallback_ids = 1, self._unknown
        ids = np.repeat(symbols, sizes)
        ids[ids >= self._table.size] = fallback_ids
        return ids, arrays.sizes_to_offsets(sizes)[offsets]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _check_matches_library(
    actual: object, expected: object, input_value: bytes | list
) -> None:
    if actual != expected:
        raise ValueError(
            f"The sentencepiece library disagrees on {input_value[:60]!r}. "
            "Is the model of the merge type, without user-defined pieces?"
        )
