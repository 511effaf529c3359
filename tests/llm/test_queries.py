"""Tests for reports against reference SQL or tokenizers on shared, edge-case and empty tables."""

import struct
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptide.llm import queries
from shoptide.llm.tokenizer_files import read_tokenizer
from shoptide.session import temporary_settings
from tests.llm.support import (
    LARGE_CORPUS_CONF,
    needs_tokenizers,
    read_records,
    run_statement,
)
from tests.support import create_arrow_table, assert_same_table

pytestmark = needs_tokenizers


def piece_digests(folder):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer(queries.PIECE_MODEL)
    )

    def build_expected_row(doc):
        ids = reference_tokenizer.encode(doc["text"] or "", add_bos=True, add_eos=True)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        decoded_bytes = reference_tokenizer.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            sha256(packed_ids).hexdigest(),
            sha256(decoded_bytes).hexdigest(),
        )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return create_arrow_table(
        schema, list(map(build_expected_row, read_records(folder, "documents")))
    )


def token_counts(folder):
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer(queries.WORD_TOKENIZER))

    def build_expected_row(doc):
        text = doc["text"] or ""
        num_tokens = len(reference_tokenizer.encode(text, add_special_tokens=False))
        return doc["doc_id"], len(text.encode()), num_tokens, num_tokens > 2048

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return create_arrow_table(
        schema, list(map(build_expected_row, read_records(folder, "documents")))
    )


def every_id(folder, name="documents", key="doc_id"):
    return pa.table({key: [record[key] for record in read_records(folder, name)]})


# Expected output builders by report, covering only the columns that can be checked exactly.
EXPECTED = {
    "page_main_texts": partial(every_id, name="pages", key="page_id"),
    "document_languages": every_id,
    "benchmark_contamination": partial(run_statement, name="benchmark_contamination"),
    "document_likelihoods": partial(run_statement, name="add_one_word_scores"),
    "piece_round_trips": piece_digests,
    "repeated_passage_cuts": every_id,
    "quality_verdicts": partial(run_statement, name="base_quality_counts"),
    "document_token_counts": token_counts,
    "document_licences": every_id,
    "near_copy_groups": partial(run_statement, name="near_copy_groups"),
}


def check(spark, name, folder, settings):
    with temporary_settings(spark, settings):
        result = getattr(queries, name)(spark, folder).toArrow()
        expected = EXPECTED[name](folder)
        assert_same_table(
            spark.createDataFrame(result.select(expected.column_names)), expected
        )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected test cases concurrently, since a small query leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for name, fixture_name in (
        item.callspec.params.values() for item in selected_items
    ):
        folder = request.getfixturevalue(fixture_name)
        settings = LARGE_CORPUS_CONF if fixture_name == "awkward_corpus_dir" else {}
        futures[name, fixture_name] = pool.submit(
            check, spark.newSession(), name, folder, settings
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["data_dir", "awkward_corpus_dir", "empty_corpus_dir"]
)
@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_reference(outcomes, name, tables):
    outcomes[name, tables].result()
