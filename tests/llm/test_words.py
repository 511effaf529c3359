"""Tests for the array representations of texts and words against a plain Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm import arrays
from shoptide.llm.batches import sanitize_utf8, with_computed_columns
from shoptide.llm.words import PackedTexts
from tests.llm.support import create_docs_df
from tests.support import collect_sorted_rows

batches = st.lists(st.none() | st.text("aB é漢\n\t\x00", max_size=12), max_size=6)


def split(text):
    return re.findall(r"[^ \t\n]+", text or "")


@settings(derandomize=True, deadline=None)
@given(batches)
def test_tokenization_respects_text_boundaries(texts):
    words = PackedTexts.of(pa.array(["sliced off", *texts])[1:]).words()
    tokens = arrays.to_list_array(
        words.vocabulary.take(words.ids).cast(pa.string()), words.bounds
    )
    assert tokens.to_pylist() == list(map(split, texts))


@settings(derandomize=True, deadline=None)
@given(batches, st.randoms())
def test_cut_preserves_other_words_and_returns_removed_spans(texts, rng):
    words = PackedTexts.of(texts).words()
    removal_mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    for row, (text, spans, remaining) in enumerate(
        zip(texts, *words.cut(removal_mask), strict=True)
    ):
        word_flags = list(
            zip(split(text), removal_mask[words.bounds[row] :], strict=False)
        )
        assert split(text if remaining is None else remaining) == [
            word for word, removed in word_flags if not removed
        ]
        span_words = [
            word for span in spans for word in split(text[span["start"] : span["end"]])
        ]
        assert span_words == [word for word, removed in word_flags if removed]


def test_word_hashes_match_only_for_identical_words():
    distinct_words = [
        "a" * length + suffix for length in range(45) for suffix in ("b", "\x00", "é")
    ]
    words = PackedTexts.of(
        [" ".join(distinct_words), "\n".join(reversed(distinct_words))]
    ).words()
    assert len(set(words.hashes)) == len(distinct_words)
    assert list(words.hashes) == list(words.hashes[::-1])
    assert len(PackedTexts.of([None]).words().hashes) == 0


def test_batch_size_is_limited_by_bytes(spark):
    def get_batch_sizes(texts):
        return {"size": [len(texts)] * len(texts)}

    docs_df = create_docs_df(spark.newSession(), ["x" * 2**20] * 12).coalesce(1)
    assert max(
        collect_sorted_rows(
            with_computed_columns(
                docs_df, get_batch_sizes, "size int", sanitize_utf8()
            ).select("size")
        )
    ) <= (4,)
