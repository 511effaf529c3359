"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm import jaccard_join
from shoptide.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shoptide.llm.shingles import FREQUENCY_SLOTS, ShingleSets, SimilarityConfig
from tests.llm.support import create_docs_df, generate_words, text_of
from tests.support import create_df, collect_sorted_rows


def apply_random_edits(words, rng, num_edits):
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def generate_overlapping_texts():
    """Generate borderline near-duplicates (about a third), a chain, boilerplate and short texts."""
    rng = random.Random(0)
    base = generate_words(0, 100)
    boilerplate = generate_words(1, 60)
    texts = [apply_random_edits(base, rng, rng.randint(0, 3)) for _ in range(60)]
    chain = generate_words(2, 400)
    texts += [chain[start : start + 60] for start in range(0, 200, 5)]
    texts += [boilerplate + generate_words(10 + n, n) for n in range(50)]
    texts += [generate_words(3, 14)[:size] for size in range(15)] * 2
    rng.shuffle(texts)
    return list(map(text_of, texts))


def brute_force_clusters(texts, config):
    shingle_size = config.shingle_words
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in map(str.split, texts)
    ]
    neighbours = [
        {
            n
            for n, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= config.percent * len(a | b)
        }
        for a in shingle_sets
    ]
    for doc_id, shingles in enumerate(shingle_sets):
        component = {doc_id}
        while frontier := set().union(*(neighbours[n] for n in component)) - component:
            component |= frontier
        yield doc_id, len(shingles), min(component), len(component), len(
            neighbours[doc_id] - {doc_id}
        )


@pytest.mark.usefixtures("any_size")
def test_connected_components_match_brute_force(spark):
    texts = generate_overlapping_texts()
    clusters_df = cluster_near_duplicates(create_docs_df(spark, texts)).drop("text")
    assert collect_sorted_rows(clusters_df) == [
        row[:-1] for row in brute_force_clusters(texts, SimilarityConfig())
    ]


@pytest.mark.usefixtures("as_if_large")
def test_link_counts_match_brute_force_with_custom_config(spark):
    texts = generate_overlapping_texts()
    config = SimilarityConfig(shingle_words=3, percent=65, orders=2)
    clusters_df = cluster_near_duplicates(
        create_docs_df(spark, texts), config, count_links=True
    ).drop("text")
    assert collect_sorted_rows(clusters_df) == list(brute_force_clusters(texts, config))


@pytest.mark.usefixtures("as_if_large")
def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(1)
    base = generate_words(0, 100)
    member_counts = []
    original_compare = jaccard_join._SimilarityJoin._compared

    def compare_spy(join, members):
        member_counts.append(members.count())
        return original_compare(join, members)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_compared", compare_spy)
    texts = [text_of(apply_random_edits(base, rng, 2)) for _ in range(600)] + [
        text_of(base)
    ]
    clusters_df = cluster_near_duplicates(create_docs_df(spark, texts)).select(
        "component_id", "component_size"
    )
    assert collect_sorted_rows(clusters_df.distinct()) == [(0, 601)]
    assert sum(member_counts) < 1.5 * len(texts)


@pytest.mark.parametrize("percent", [1, 50, 80, 95, 100])
def test_prefixes_meet_min_overlap_in_worst_case_ordering(percent):
    config = SimilarityConfig(percent=percent)
    sizes = np.arange(1, 500)
    min_overlaps = -(-percent * (sizes[:, None] + sizes) // (100 + percent))
    # In the worst case, all items outside the intersection of the two sets sort first.
    shared_in_prefix = np.minimum(
        config.prefix_lengths(sizes) - (sizes - min_overlaps), min_overlaps
    )
    is_feasible = min_overlaps <= np.minimum(sizes[:, None], sizes)
    passes_filter = np.minimum(
        shared_in_prefix, shared_in_prefix.T
    ) >= config.least_in_prefixes(sizes)
    assert passes_filter[is_feasible].all()


def test_additional_orderings_prune_dissimilar_pairs():
    texts = [
        text_of(generate_words(0, 8), generate_words(seed, 60))
        for seed in range(1, 200)
    ]
    shingle_sets = ShingleSets.of_shingles(pa.array(texts), 2)
    frequency_levels = np.zeros(FREQUENCY_SLOTS, np.uint8)
    candidate_masks = [
        shingle_sets.prefixes(frequency_levels, order, SimilarityConfig()).overlaps()
        > 0
        for order in range(6)
    ]
    assert np.all(candidate_masks, axis=0).sum() < 0.5 * max(
        map(np.sum, candidate_masks)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = text_of(generate_words(0, 30))
    text_b = text_of(generate_words(1, 30))
    expected = [
        (None, text_b, None),
        (2, text_a, "a"),
        (8, "", "a"),
        (8, "", "a"),
        (9, None, "a"),
    ]
    duplicates = [
        (2, text_a, "a"),
        (3, text_a.upper(), "b"),
        (None, text_a, "c"),
        (None, text_b, None),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, key string", duplicates + expected
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == expected
