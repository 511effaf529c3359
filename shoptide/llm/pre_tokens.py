"""Split text into pre-tokens (spans that no piece crosses) as defined by a ``tokenizers`` file."""

import json
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from shoptide.llm import arrays
from shoptide.llm.words import PackedTexts, Words

# UTF-8 leading bytes that never start a whitespace character.
_WORD_START_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])

# Sentinel bytes that never occur in UTF-8: a pre-token delimiter and an added-token placeholder.
_SEPARATOR, _ADDED_TOKEN = b"\xff", b"\xfe"

# Latin text without combining marks. It can be normalised character by character, and its
# character classes are stable across Unicode versions.
_PLAIN_CHARACTERS = "\t\n\r" + "".join(
    map(chr, [*range(0x20, 0x7F), *range(0xC0, 0x180)])
)

# Sample text for validating the fast paths against the tokenizers library before using them.
_PROBE_TEXT = f" It's 42  (or\n 7.5)? We'll see:\tÉté {_PLAIN_CHARACTERS} {' '.join(_PLAIN_CHARACTERS)} "


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts. ``ids`` index into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """Reproduces a tokenizer's pre-tokenization and counts the pieces in each pre-token.

    Pre-tokens are stored as normalised text. The tokenizer must start a new pre-token at a space
    before a word and match its added tokens verbatim; otherwise ``ValueError`` is raised.
    """

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        if any(
            t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in added_tokens
        ):
            raise ValueError("Added tokens must be matched exactly as they are written")
        added_texts = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        added_pattern = "|".join(map(re.escape, added_texts)) or "(?!)"
        self._added = re.compile(added_pattern)
        self._unusual = re.compile(f"[^{re.escape(_PLAIN_CHARACTERS)}]|{added_pattern}")
        self._normal_forms = {ord(c): self._normalized(c) for c in _PLAIN_CHARACTERS}
        split_pattern = _get_split_pattern(config["pre_tokenizer"] or {})
        self._pattern = split_pattern and regex.compile(split_pattern)
        if self._pattern and self._by_pattern(_PROBE_TEXT) != self._by_library(
            _PROBE_TEXT
        ):
            self._pattern = None
        self._require_agreement(_PROBE_TEXT + "x".join(added_texts))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, column: pa.Array) -> PreTokens:
        """Split texts into chunks before spaces, then pre-tokenize each distinct chunk once."""
        texts = PackedTexts.of(column)
        is_chunk_start = texts.marks(b" ") & np.roll(texts.marks(_WORD_START_BYTES), -1)
        chunks = Words(texts, np.ones(len(is_chunk_start), bool), is_chunk_start)
        distinct_chunks = chunks.vocabulary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        delimited = PackedTexts.of(list(map(self._parted, distinct_chunks)))
        pre_tokens = Words(delimited, ~delimited.marks(_SEPARATOR))
        indices, chunk_offsets = arrays.take_lists(pre_tokens.bounds, chunks.ids)
        return PreTokens(
            pre_tokens.vocabulary, pre_tokens.ids[indices], chunk_offsets[chunks.bounds]
        )

    def count_pieces(self, pre_token: bytes) -> int:
        if pre_token == _ADDED_TOKEN:
            return 1
        tokenize = self._library.model.tokenize
        return sum(
            len(tokenize(part)) for part, _ in self._pre_tokenized(pre_token.decode())
        )

    def _parted(self, text: str) -> bytes:
        # Prefer the regex: the library tracks character alignments, making it several times slower.
        if self._pattern and not self._unusual.search(text):
            return self._by_pattern(text)
        return self._by_library(text)

    def _by_pattern(self, text: str) -> bytes:
        pre_tokens = self._pattern.findall(text.translate(self._normal_forms))
        return _SEPARATOR.join(map(str.encode, pre_tokens))

    def _by_library(self, text: str) -> bytes:
        pre_tokens = []
        for part in map(self._normalized, self._added.split(text)):
            pre_tokens += [
                part[start:end].encode()
                for _, (start, end) in self._pre_tokenized(part)
            ]
            pre_tokens.append(_ADDED_TOKEN)
        return _SEPARATOR.join(pre_tokens[:-1])

    def _normalized(self, text: str) -> str:
        normalizer = self._library.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _pre_tokenized(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        if self._library.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokenizer")
        return self._library.pre_tokenizer.pre_tokenize_str(text)

    def _require_agreement(self, text: str) -> None:
        pre_tokens = self.split(pa.array([text]))
        piece_count = sum(
            map(
                self.count_pieces,
                pre_tokens.vocabulary.take(pre_tokens.ids).to_pylist(),
            )
        )
        if piece_count != len(self._library.encode(text, add_special_tokens=False)):
            raise ValueError(
                "This tokenizer's pieces cannot be counted one pre-token at a time"
            )


def _get_split_pattern(pre_tokenizer: dict) -> str | None:
    """Return the split regex from the pre-tokenizer config, or None if it has none."""
    for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        if pattern := step.get("pattern", {}).get("Regex"):
            return pattern
    return None
