"""Tests for every operator and stage with nulls, duplicate rows and column name collisions."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from shoptide import llm
from shoptide.llm.decontamination import find_contamination
from shoptide.llm.jaccard_join import cluster_near_duplicates
from shoptide.llm.language_mixture import identify_languages, train_profiles
from shoptide.llm.lattice_scoring import UnigramModel, score_documents
from shoptide.llm.licence_model import train_licence_model
from shoptide.llm.licence_scan import scan_licences
from shoptide.llm.main_text import extract_main_text
from shoptide.llm.piece_codec import encode_texts
from shoptide.llm.quality_rules import calibrate_cutoffs, evaluate_quality
from shoptide.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from shoptide.llm.repeated_passages import find_repeated_passages
from shoptide.llm.tables import read_corpus_table as table
from shoptide.llm.token_counts import count_tokens
from tests.llm.support import needs_tokenizers
from tests.support import assert_same_table

pytestmark = needs_tokenizers


def quote_identifiers(names):
    return [f"`{name}`" for name in names]


def likelihoods(spark, docs, folder):
    model = UnigramModel.from_file(PIECE_MODEL)
    return score_documents(docs, model, F.col("doc_id") > 3, docs.columns, rounds=0)


OPERATORS = {
    "main text": lambda spark, docs, folder: extract_main_text(
        docs.withColumn("html", docs.text)
    ),
    "languages": lambda spark, docs, folder: identify_languages(
        docs, train_profiles(docs)
    ),
    "contamination": lambda spark, docs, folder: find_contamination(
        docs, table(spark, folder, "benchmark")
    ),
    "likelihoods": likelihoods,
    "pieces": lambda spark, docs, folder: encode_texts(docs, PIECE_MODEL, decode=True),
    "passages": lambda spark, docs, folder: find_repeated_passages(docs),
    "quality": lambda spark, docs, folder: evaluate_quality(
        docs, calibrate_cutoffs(docs, table(spark, folder, "labels"))
    ),
    "token counts": lambda spark, docs, folder: count_tokens(
        docs, WORD_TOKENIZER, docs.columns
    ),
    "licences": lambda spark, docs, folder: scan_licences(
        docs, train_licence_model(spark)
    ),
    "near copies": lambda spark, docs, folder: cluster_near_duplicates(docs),
}
STEPS = OPERATORS | dict(STAGES)


def find_column_names_in_source():
    sources = (path.read_text() for path in Path(llm.__file__).parent.glob("*.py"))
    column_pattern = r'(?:alias|withColumn|col|groupBy)\("(\w+)"|"(\w+)": '
    return {
        "".join(groups).lower()
        for source in sources
        for groups in re.findall(column_pattern, source)
    }


def check(spark, name, folder):
    docs = table(spark, folder, "documents")
    extra_columns = sorted(find_column_names_in_source() - {*docs.columns} | {"a.b c"})
    baseline_df = STEPS[name](spark, docs, folder)
    wide_df = STEPS[name](
        spark, docs.withColumns(dict.fromkeys(extra_columns, F.lit("own"))), folder
    )

    assert_same_table(wide_df.select(*baseline_df.columns), baseline_df.toArrow())
    assert sorted(wide_df.columns) == sorted({*baseline_df.columns, *extra_columns})
    passthrough_table = wide_df.select(
        *quote_identifiers(set(extra_columns) - {*baseline_df.columns})
    ).toArrow()
    assert {value for column in passthrough_table for value in column.to_pylist()} == {
        "own"
    }
    if name in OPERATORS:
        assert baseline_df.count() == docs.count()


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_corpus_dir):
    """Run the selected test cases concurrently, since a small table leaves most cores idle."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        step_names = (item.callspec.params["name"] for item in selected_items)
        yield {
            name: pool.submit(check, spark.newSession(), name, awkward_corpus_dir)
            for name in step_names
        }


@pytest.mark.parametrize("name", STEPS)
def test_extra_columns_pass_through_without_affecting_results(outcomes, name):
    outcomes[name].result()
