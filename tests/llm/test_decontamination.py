"""Decontamination tests using synthetic benchmark items injected into documents."""

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm import arrays, decontamination
from shoptide.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import create_docs_df, generate_words, text_of
from tests.support import create_df, collect_sorted_rows

ITEM = generate_words(1, 15)
OTHER = generate_words(2, 12)
BEFORE = generate_words(3, 5)
AFTER = generate_words(4, 5)
TEXTS = [
    text_of(BEFORE, ITEM, AFTER),
    "É " + ",\n".join(ITEM[2:12]).upper() + "!",
    text_of(ITEM[:9], BEFORE, ITEM[9:]),
    text_of(ITEM[:5]),
    text_of(ITEM[5:10]),
    text_of(OTHER, ["and", "who", "won"], ITEM),
    "whoever won",
]


@pytest.fixture
def benchmark(spark):
    items = [
        (2, text_of(ITEM)),
        (10, text_of(OTHER)),
        (3, "Who won?"),
        (4, "?!"),
        (5, None),
    ]
    return create_df(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 60])
def test_matches_full_ngrams_regardless_of_shard_count(spark, benchmark, shard_bytes):
    hits = find_contamination(
        create_docs_df(spark, TEXTS), benchmark, shard_bytes=shard_bytes
    )
    assert collect_sorted_rows(
        hits.select("doc_id", "n_hit", "item_ids", "clean_text")
    ) == [
        (0, 15, ["2"], text_of(BEFORE, AFTER)),
        (1, 10, ["2"], "É"),
        *((n, 0, [], TEXTS[n]) for n in (2, 3, 4)),
        (5, 29, ["10", "2", "3"], "and"),
        (6, 0, [], TEXTS[6]),
    ]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = create_docs_df(spark, [TEXTS[0], TEXTS[2], None])
    clean_rows = [(1, TEXTS[2]), (2, None)]
    assert collect_sorted_rows(decontaminate(docs, benchmark)) == clean_rows
    spans_removed = decontaminate(docs, benchmark, "spans")
    assert collect_sorted_rows(spans_removed) == [
        (0, text_of(BEFORE, AFTER)),
        *clean_rows,
    ]


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        arrays, "window_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["red green", "green blue"]})
    words = decontamination._words(pa.array(["green red", "blue green blue"]))
    hit_mask, item_ids = decontamination._NgramIndex(items, 2).find(words)
    assert (list(hit_mask), item_ids) == (
        [False, False, False, True, True],
        [[], ["2"]],
    )
