"""Tests for chunking, and for passage deduplication against a brute-force sliding window search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm import chunking
from shoptide.llm.chunking import Chunks, tokenize_passages
from shoptide.llm.repeated_passages import (
    MIN_WORDS,
    find_repeated_passages,
    remove_repeated_passages,
)
from shoptide.llm.tables import read_corpus_table
from tests.llm.support import create_docs_df, generate_words, read_records, text_of
from tests.support import create_df, collect_sorted_rows


def digests(*texts):
    chunks = Chunks.of(tokenize_passages(pa.array(texts)))
    return [
        doc_digests.tolist()
        for doc_digests in np.split(chunks.digests, chunks.bounds[1:-1])
    ]


def brute_force_deduplicate_windows(texts, window_size=MIN_WORDS):
    """Return each text's words, excluding those in a window seen earlier in the corpus."""
    seen_hashes, remaining_words = set(), []
    for words in map(str.split, texts):
        duplicate_indices = set()
        for start in range(len(words) - window_size + 1):
            window_hash = hash(tuple(words[start : start + window_size]))
            if window_hash in seen_hashes:
                duplicate_indices.update(range(start, start + window_size))
            seen_hashes.add(window_hash)
        remaining_words.append(
            [word for index, word in enumerate(words) if index not in duplicate_indices]
        )
    return remaining_words


def collect_remaining_words(spark, texts, window_size=MIN_WORDS):
    result_df = find_repeated_passages(
        create_docs_df(spark, texts).repartition(3), window_size
    )
    return [
        text.split()
        for _, text in collect_sorted_rows(result_df.select("doc_id", "clean_text"))
    ]


def test_gear_hashes_match_reference_rolling_hash():
    byte_values = np.frombuffer(random.Random(0).randbytes(200), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in byte_values:
        rolling_hash = (
            (rolling_hash << chunking.GEAR_SHIFT) + int(chunking.GEAR[byte])
        ) % 2**32
        expected.append(rolling_hash)
    assert chunking.gear_hashes(byte_values).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    words = generate_words(0, 2000)
    before, after = digests(text_of(words), text_of(words[:700], ["new"], words[700:]))
    assert len(before) > 150
    assert len(set(before) - set(after)) <= 3


def test_chunks_are_independent_of_whitespace_and_batching():
    texts = [text_of(generate_words(seed, 40)) for seed in range(200)]
    assert digests(*texts) == [digests(text.replace(" ", " \n"))[0] for text in texts]


@pytest.mark.usefixtures("any_size")
def test_removes_exact_duplicate_spans_and_keeps_first_occurrence(spark):
    rng = random.Random(1)
    passages = [
        generate_words(-n, size)
        for n, size in enumerate([30, 49, 50, 51, 51, 64, 200], 1000)
    ]
    texts = []
    for n in range(300):
        unique_words = [f"{word}{n}" for word in generate_words(n, rng.randint(2, 90))]
        insert_at = rng.randrange(1, len(unique_words))
        passage = passages[3] if n % 3 else rng.choice(passages)
        texts.append(
            text_of(unique_words[:insert_at], passage, unique_words[insert_at:])
            if n % 7
            else text_of(unique_words)
        )
    texts += [
        texts[1],
        text_of(generate_words(400, 60) * 3),
        text_of(passages[5], ["and"], passages[6]),
    ]

    rows = (
        find_repeated_passages(create_docs_df(spark, texts).repartition(3))
        .sort("doc_id")
        .collect()
    )
    assert [row.clean_text.split() for row in rows] == brute_force_deduplicate_windows(
        texts
    )
    assert all(row.clean_text == row.text for row in rows if not row.n_removed_words)
    removed_passages = [
        rows[-1].text[start:end].split() for start, end in rows[-1].removed_spans
    ]
    assert removed_passages == passages[5:]


def test_short_repeats_from_different_documents_are_not_merged(spark):
    words = generate_words(0, 70)
    texts = [
        text_of(words[:45], generate_words(1, 9)),
        text_of(generate_words(2, 9), words[25:]),
        text_of(words),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(create_docs_df(spark, texts))
    ) == list(enumerate(texts))


def test_removes_full_duplicates_after_two_partial_matches(spark):
    passage = generate_words(0, 55)
    texts = [
        text_of(passage[:49], generate_words(1, 9)),
        text_of(generate_words(2, 9), passage[6:]),
    ]
    texts += [
        text_of(generate_words(n, 5), passage, generate_words(n + 10, 5))
        for n in range(3, 7)
    ]
    remaining_words = collect_remaining_words(spark, texts)
    assert remaining_words == brute_force_deduplicate_windows(texts)
    assert list(map(len, remaining_words)) == [58, 58, 65, 10, 10, 10]


@pytest.mark.parametrize("width", [8, 25, MIN_WORDS])
def test_deduplicates_overlapping_excerpts_with_or_without_full_chunks(spark, width):
    rng = random.Random(3)
    sources = [
        generate_words(0, 3000),
        rng.choices("abc", k=1000),
        ["echo"] * 200,
        generate_words(1, 3) * 70,
    ]

    def sample_excerpt():
        (source,) = rng.choices(sources, map(len, sources))
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(width - 5, width + 15)]

    texts = [
        text_of(*(sample_excerpt() for _ in range(rng.randint(1, 3))))
        for _ in range(300)
    ]
    assert collect_remaining_words(
        spark, texts, width
    ) == brute_force_deduplicate_windows(texts, width)


def test_text_without_spaces_is_deduplicated_by_character(spark):
    passage = "".join(map(chr, random.Random(2).sample(range(0x4E00, 0x9000), 80)))
    docs = create_docs_df(spark, [f"一{passage}二", f"三{passage}四"])
    assert collect_sorted_rows(remove_repeated_passages(docs)) == [
        (0, f"一{passage}二"),
        (1, "三四"),
    ]


def test_duplicate_ids_tie_and_null_ids_sort_last(spark):
    passage = text_of(generate_words(0, 60))
    unchanged_rows = [
        (5, passage),
        (5, passage),
        (5, f"{passage} more"),
        (7, None),
        (8, ""),
    ]
    later_rows = [(None, f"own {passage}"), (6, passage)]
    docs = create_df(spark, "doc_id bigint, text string", later_rows + unchanged_rows)
    assert collect_sorted_rows(remove_repeated_passages(docs)) == [
        (None, "own"),
        *unchanged_rows,
    ]


def test_removed_word_counts_match_brute_force_on_shared_dataset(spark, data_dir):
    texts = [doc["text"] for doc in read_records(data_dir, "documents")]
    remaining_words = brute_force_deduplicate_windows(texts)
    expected = np.array(
        [
            len(text.split()) - len(words)
            for text, words in zip(texts, remaining_words, strict=True)
        ]
    )
    result_df = find_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    removed_counts = np.array(
        [
            count
            for _, count in collect_sorted_rows(
                result_df.select("doc_id", "n_removed_words")
            )
        ]
    )
    assert list(removed_counts) == list(expected)
