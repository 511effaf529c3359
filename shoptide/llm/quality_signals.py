"""Text quality signals and the heuristic filtering rules built on them."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.batches import Columns, sanitize_utf8, with_computed_columns
from shoptide.llm.words import CONTINUATION_BYTES, PackedTexts, Words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_stutters",
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when the ratio ``count`` / ``per`` exceeds a cutoff.

    Calibration searches over multiples of the default, ``usual_cutoff``.
    """

    name: str
    count: str
    per: str
    usual_cutoff: float

    @property
    def signal(self) -> Column:
        return F.zeroifnull(F.try_divide(self.count, self.per))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.3),
    QualityRule("digits", "n_digits", "word_chars", 0.4),
    QualityRule("exclamations", "n_exclamations", "n_words", 0.2),
    QualityRule("stutters", "n_stutters", "n_words", 0.25),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.7),
    QualityRule("long_words", "word_chars", "n_words", 15.0),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add ``SIGNAL_COLUMNS`` for each full text, and ``base_failed`` if too short or repetitive.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, ``n_stutters`` counts words equal to the previous word, and
    ``n_repeat_words`` counts words covered by an 8-gram that repeats within the text. All counts
    are 0 for a null text.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNAL_COLUMNS)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return with_computed_columns(
        docs, _compute_signals, schema, sanitize_utf8()
    ).withColumn("base_failed", base_failed)


def _compute_signals(column: pa.Array) -> Columns:
    texts = PackedTexts.of(column)
    words = texts.words()
    n_lines, n_distinct_lines = _count_lines(texts, words)
    bigram_starts = arrays.window_starts(words.bounds, 2)
    repeat_starts = bigram_starts[
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    ]
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.packed.bounds[words.bounds])
        - texts.count(CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": arrays.count_true(_flag_repeated_words(words), words.bounds),
        "n_lines": n_lines,
        "n_capitals": texts.count(string.ascii_uppercase.encode()),
        "n_digits": texts.count(string.digits.encode()),
        "n_exclamations": texts.count(b"!?"),
        "n_stutters": np.diff(np.searchsorted(repeat_starts, words.bounds)),
    }


def _count_lines(texts: PackedTexts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = Words(texts, ~texts.marks(b"\n"))
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    counts = arrays.count_true(has_words, lines.bounds)
    _, _, distinct_offsets = arrays.value_counts_per_list(
        lines.ids[has_words], arrays.sizes_to_offsets(counts)
    )
    return counts, np.diff(distinct_offsets)


def _flag_repeated_words(words: Words) -> np.ndarray:
    per_text_keys = arrays.mix64(arrays.parent_indices(words.bounds) << 32 | words.ids)
    starts = arrays.window_starts(words.bounds, REPEAT_WINDOW)
    hashes = arrays.window_hashes(per_text_keys, REPEAT_WINDOW)[starts]
    _, window_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeat_starts = starts[counts[window_ids] > 1]
    return arrays.ranges_to_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
    )
