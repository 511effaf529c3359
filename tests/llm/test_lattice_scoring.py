"""Tests for the forward algorithm against brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptide.llm.lattice_scoring import UnigramModel, score_documents
from shoptide.llm.piece_lattice import Lattice, PieceTrie
from shoptide.llm.queries import PIECE_MODEL
from shoptide.llm.tables import read_corpus_table
from shoptide.llm.words import PackedTexts
from tests.llm.support import needs_tokenizers, create_docs_df
from tests.support import collect_sorted_rows, get_shared_data_dir


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_file(PIECE_MODEL)


def enumerate_segmentations(word, piece_probs):
    """Return every segmentation of the word as a ``(pieces, probability)`` pair."""
    if not word:
        return [((), 1.0)]
    prefixes = (
        word[:size] for size in range(1, len(word) + 1) if word[:size] in piece_probs
    )
    return [
        ((prefix, *rest), piece_probs[prefix] * prob)
        for prefix in prefixes
        for rest, prob in enumerate_segmentations(word[len(prefix) :], piece_probs)
    ]


def test_marginals_and_expected_counts_match_brute_force():
    piece_probs = {
        b"a": 0.3,
        b"b": 0.2,
        b"ab": 0.25,
        b"aba": 0.1,
        b"bb": 0.1,
        b"babb": 0.05,
    }
    word_counts = {b"a": 3, b"ababb": 2, b"bbbabbaba": 1}
    lattice = Lattice(
        PackedTexts.of(list(word_counts)),
        PieceTrie(list(piece_probs)),
        np.log([*piece_probs.values()]),
    )
    marginals, piece_counts = [], Counter()
    for word, count in word_counts.items():
        segmentations = enumerate_segmentations(word, piece_probs)
        marginals.append(sum(prob for _, prob in segmentations))
        for piece, prob in (
            (piece, prob) for pieces, prob in segmentations for piece in pieces
        ):
            piece_counts[piece] += count * prob / marginals[-1]
    assert np.exp(lattice.log_marginals()) == pytest.approx(marginals)
    expected = [piece_counts[piece] for piece in piece_probs]
    assert lattice.expected_uses(np.array([*word_counts.values()])) == pytest.approx(
        expected
    )


def test_very_long_word_does_not_underflow():
    lattice = Lattice(
        PackedTexts.of([b"a" * 70_000]), PieceTrie([b"a"]), np.log([0.001])
    )
    assert lattice.log_marginals() == pytest.approx([70_000 * math.log(0.001)])


@needs_tokenizers
@pytest.mark.usefixtures("any_size")
def test_score_sums_word_and_eos_log_probabilities(spark, model):
    *piece_probs, eos_prob = np.exp(model.log_probabilities)
    assert sum(piece_probs) + eos_prob == pytest.approx(1)
    piece_probs = dict(zip(model.pieces, piece_probs, strict=True))

    def compute_expected_score(text):
        word_segmentations = (
            enumerate_segmentations(b" " + word, piece_probs)
            for word in text.encode().lower().split()
        )
        return math.log10(eos_prob) + sum(
            math.log10(sum(prob for _, prob in segmentations))
            for segmentations in word_segmentations
        )

    texts = [
        "",
        "The  the\tlattice",
        "É 😀 \x00",
        " ".join(f"w{n} of" for n in range(40)),
    ]
    scored_df = score_documents(
        create_docs_df(spark, texts), model, F.lit(True), rounds=0
    )
    scores = [score for _, score in collect_sorted_rows(scored_df["doc_id", "score"])]
    assert scores == pytest.approx([*map(compute_expected_score, texts)])


@needs_tokenizers
def test_adaptation_improves_held_out_likelihood_over_baseline_and_noise(spark, model):
    docs = read_corpus_table(spark, get_shared_data_dir("sf0.001"), "documents")
    split_col = F.when(docs.doc_id % 4 == 0, "held").otherwise("train")
    docs = docs.select("text", split_col.alias("part"))
    docs = docs.union(
        docs.filter("part = 'held'").select(F.reverse("text"), F.lit("noise"))
    )

    def sum_scores_by_split(rounds):
        scored_df = score_documents(docs, model, docs.part == "train", ["part"], rounds)
        return dict(collect_sorted_rows(scored_df.groupBy("part").sum("score")))

    baseline = sum_scores_by_split(0)
    adapted = sum_scores_by_split(2)
    assert adapted["held"] > 0.8 * baseline["held"]
    assert adapted["held"] > 0.8 * adapted["noise"]
