"""Tests for BPE encoding and decoding against the sentencepiece library."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shoptide.llm.piece_codec import PieceCodec, decode_ids, encode_texts
from shoptide.llm.queries import PIECE_MODEL
from shoptide.llm.tokenizer_files import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    needs_tokenizers,
    create_docs_df,
    generate_words,
)
from tests.support import collect_sorted_rows

pytestmark = needs_tokenizers

texts = (
    st.text()
    | st.text("  ▁\n\r;aeht-=é😀", max_size=120)
    | st.text("aeinrst", max_size=200)
)
id_lists = st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_tokenizer(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))


@settings(derandomize=True, deadline=None, max_examples=300)
@given(batch=st.lists(texts, min_size=1, max_size=8))
@example(batch=[text or "" for text in EDGE_CASE_TEXTS])
@example(
    batch=[*(" " * n + "=" * n for n in range(70)), "".join(generate_words(0, 3000))]
)
def test_encode_and_decode_match_sentencepiece(codec, library, batch):
    ids = codec.encode(pa.array(batch))
    assert ids.to_pylist() == [
        library.encode(text, add_bos=True, add_eos=True) for text in batch
    ]
    assert codec.decode(ids) == list(map(library.decode, ids.to_pylist()))


@settings(derandomize=True, deadline=None)
@given(batch=st.lists(id_lists, min_size=1))
@example(batch=[[3 + 0xC3, 2, 3 + 0xA9], [1, 3 + 0x20, 264], [1, 1, 28705, 264]])
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, batch):
    assert codec.decode(pa.array(batch, pa.list_(pa.int32()))) == list(
        map(library.decode, batch)
    )


def test_encode_raises_on_sentencepiece_mismatch(codec, monkeypatch):
    monkeypatch.setattr(codec._table, "_pair_pieces", codec._table._pair_pieces[::-1])
    with pytest.raises(ValueError, match="disagrees"):
        codec.encode(pa.array(["some words"]))


def test_encode_decode_round_trip_preserves_text(spark):
    input_texts = [None, "", " two  spaces\n", "漢😀\x00"]
    encoded_df = encode_texts(
        create_docs_df(spark, input_texts), PIECE_MODEL, add_ends=False, check_every=1
    )
    decoded_df = decode_ids(encoded_df, PIECE_MODEL).select("doc_id", "decoded")
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(input_texts)
    ]


def test_decode_handles_null_and_out_of_range_ids(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(-1)), (array(NULL, 99999)) AS t(ids)"
    )
    assert collect_sorted_rows(decode_ids(ids_df, PIECE_MODEL).drop("ids")) == [
        ("",),
        (" ⁇ ",),
        (" ⁇  ⁇ ",),
    ]
