"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shoptide.llm.queries import PIECE_MODEL
from shoptide.llm.tokenizer_files import read_tokenizer
from tests.llm.support import needs_tokenizers, generate_words, text_of, write_corpus
from tests.support import collect_sorted_rows

pytestmark = needs_tokenizers


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [generate_words(n, 80) for n in range(120)]
    benchmark_words = generate_words(200, 12)
    dirty_docs = [
        [f"{word}$$$" for word in generate_words(201, 80)],
        ["too", "short"],
        clean_docs[0],
        [*clean_docs[1], "more"],
        [*generate_words(202, 40), *benchmark_words],
        [*generate_words(203, 40), *clean_docs[2][:60]],
    ]
    texts = list(map(text_of, clean_docs + dirty_docs))
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, int(doc_id < len(clean_docs)), 0)
            for doc_id in range(len(clean_docs) + 1)
        ],
        benchmark=[(1, text_of(benchmark_words))],
    )
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer(PIECE_MODEL)
    )

    def build_expected_row(doc_id, text):
        ids = reference_tokenizer.encode(text, add_bos=True, add_eos=True)
        return doc_id, text, "en", "web", len(text), ids, len(ids), True

    expected_docs = [
        *enumerate(texts[: len(clean_docs)]),
        (len(texts) - 1, text_of(generate_words(203, 40))),
    ]
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)) == [
        build_expected_row(*doc) for doc in expected_docs
    ]


@pytest.mark.parametrize(
    ("tables", "doc_ids"),
    [("empty_corpus_dir", []), ("awkward_corpus_dir", [None, 4, 13, 17, 18])],
)
def test_pipeline_handles_empty_and_edge_case_tables(request, spark, tables, doc_ids):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(tables))
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df.select("doc_id"))
    ] == doc_ids
