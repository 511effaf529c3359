"""Tests for token counting per pre-token against the tokenizers library."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptide.llm import arrays
from shoptide.llm.pre_tokens import PreTokenizer
from shoptide.llm.queries import WORD_TOKENIZER
from shoptide.llm.tokenizer_files import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, needs_tokenizers

pytestmark = needs_tokenizers

TEXT_FRAGMENTS = [*"  \n\t\xa0 'sStlİẞJ̌é1².<|>漢", "'re", "<|endoftext|>"]
texts = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = read_tokenizer(request.param)
    return PreTokenizer(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(derandomize=True, deadline=None, max_examples=400)
@given(batch=st.lists(texts, min_size=1, max_size=8))
@example(batch=[text or "" for text in EDGE_CASE_TEXTS])
@example(batch=[f"a{chr(code)}'S {chr(code)}." for code in range(0x3100)])
def test_summed_pre_token_counts_match_reference_tokenizer(tokenizers, batch):
    pre_tokenizer, reference_tokenizer = tokenizers
    pre_tokens = pre_tokenizer.split(pa.array(batch))
    piece_counts = np.array(
        list(map(pre_tokenizer.count_pieces, pre_tokens.vocabulary.to_pylist())), int
    )
    expected = [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in batch
    ]
    assert (
        list(arrays.sum_per_list(piece_counts[pre_tokens.ids], pre_tokens.bounds))
        == expected
    )


def test_pre_token_variants_share_one_vocabulary_entry():
    pre_tokens = PreTokenizer(read_tokenizer(WORD_TOKENIZER)).split(
        pa.array(["Cat, cat", "CAT,\ncat"])
    )
    assert pre_tokens.vocabulary.to_pylist() == [b"cat", b","]


def test_rejects_tokenizer_with_non_additive_counts():
    config = json.loads(read_tokenizer(WORD_TOKENIZER))
    config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    with pytest.raises(ValueError, match="one pre-token at a time"):
        PreTokenizer(json.dumps(config).encode())
