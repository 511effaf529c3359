"""Tests for binomial bounds, the risk guarantee (simulated) and calibration on synthetic data."""

import math

import numpy as np
import pytest

from shoptide.llm import binomial, quality_rules, queries
from shoptide.llm.quality_rules import calibrate_cutoffs, evaluate_quality
from tests.llm.support import generate_words, read_records, text_of
from tests.support import create_df, collect_sorted_rows


def generate_text_with_symbols(seed, num_symbols):
    return text_of(
        [
            f"{word}#" if n < num_symbols else word
            for n, word in enumerate(generate_words(seed, 50))
        ]
    )


def create_labelled_corpus(spark, *groups):
    """Create documents and labels from ``(lang, quality, num_docs, symbols per 50 words)`` groups."""
    doc_specs = [
        (lang, quality, num_symbols)
        for lang, quality, num_docs, num_symbols in groups
        for _ in range(num_docs)
    ]
    rows = [
        (n, generate_text_with_symbols(n, num_symbols), lang, quality)
        for n, (lang, quality, num_symbols) in enumerate(doc_specs)
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, lang string, quality int", rows
    )
    return docs, docs.select("doc_id", "quality")


def collect_verdicts(verdicts_df):
    return collect_sorted_rows(
        verdicts_df.select("lang", "quality", "guarantee", "kept").distinct()
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 59), (3, 100), (40, 900)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial.clopper_pearson_upper_bound(failures, trials, 0.05)
    counts = range(failures + 1)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in counts
    )
    assert sum(terms) == pytest.approx(0.05)


def test_risk_guarantee_holds_when_quality_classes_overlap():
    rng = np.random.default_rng(0)
    levels = np.arange(-8, 17)
    level_probs = (
        0.75 ** np.arange(len(levels)) / (0.75 ** np.arange(len(levels))).sum()
    )
    risks = []
    for _ in range(500):
        good_counts = rng.multinomial(200, level_probs)
        bad_counts = np.full(len(levels), 100)
        choice = quality_rules._choose_level(
            0.05, 0.1, levels, good_counts, good_counts, bad_counts
        )
        risks.append(level_probs[levels > choice["level"]].sum())
    assert np.mean(np.array(risks) > 0.05) <= 0.1
    assert np.mean(risks) > 0.015


@pytest.mark.usefixtures("any_size")
def test_cutoffs_are_per_stratum_with_pooled_fallback_for_small_strata(spark):
    groups = [
        ("prose", 1, 150, 0),
        ("prose", 0, 20, 10),
        (None, 1, 150, 10),
        (None, 0, 20, 50),
    ]
    docs, labels = create_labelled_corpus(
        spark, *groups, ("rare", 1, 5, 0), ("rare", 0, 5, 50)
    )
    cutoffs = calibrate_cutoffs(docs, labels)
    assert collect_verdicts(evaluate_quality(docs, cutoffs)) == [
        (None, 0, "stratum", False),
        (None, 1, "stratum", True),
        ("prose", 0, "stratum", False),
        ("prose", 1, "stratum", True),
        ("rare", 0, "pooled", False),
        ("rare", 1, "pooled", True),
    ]
    unpooled_df = evaluate_quality(
        docs.filter("lang = 'rare'"), cutoffs, pool_small_strata=False
    )
    assert collect_verdicts(unpooled_df) == [
        ("rare", 0, "none", True),
        ("rare", 1, "none", True),
    ]
    for num_good, num_rejected, risk_bound in collect_sorted_rows(
        cutoffs.table["n_good", "n_rejected", "risk_bound"]
    ):
        assert risk_bound == pytest.approx(
            binomial.clopper_pearson_upper_bound(num_rejected, num_good, 0.1 / 3)
        )


def test_duplicates_of_one_good_document_produce_no_cutoffs(spark):
    duplicates = [
        (doc_id, generate_text_with_symbols(0, 0), "en", 1) for doc_id in range(200)
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, lang string, quality int", duplicates
    )
    assert calibrate_cutoffs(docs, docs).table.isEmpty()


def test_verdicts_agree_with_labels_on_shared_dataset(spark, data_dir):
    labels = {
        label["doc_id"]: label["quality"] for label in read_records(data_dir, "labels")
    }
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    outcomes = [
        (labels[doc_id], kept)
        for doc_id, kept in collect_sorted_rows(verdicts_df["doc_id", "kept"])
        if doc_id in labels
    ]
    assert outcomes.count((1, False)) <= 0.01 * outcomes.count((1, True))
    assert outcomes.count((0, True)) <= 0.1 * outcomes.count((0, False))
