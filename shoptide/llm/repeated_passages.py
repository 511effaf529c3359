"""Passage-level deduplication across a corpus.

A word is removed if it is covered by a window of ``min_words`` words that occurred earlier. To
prune most windows, texts are split into content-defined chunks: a window cannot be a duplicate if
it contains a unique chunk along with the words that determine that chunk's boundaries. All other
windows are candidates, and are grouped by hash to find the first document containing each.

A chunk or window shared by millions of documents is partially aggregated before the shuffle, and
adaptive query execution handles the skewed join on such a chunk.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.attach import join_lookup
from shoptide.llm.batches import (
    SPANS_TYPE,
    Columns,
    sanitize_utf8,
    with_computed_columns,
)
from shoptide.llm.chunking import Chunks, tokenize_passages
from shoptide.llm.words import Words
from shoptide.sources.workspace import materialize, release, work_scope

MIN_WORDS = 50

_REMOVAL_SCHEMA = f"n_words bigint, n_removed_words bigint, removed_spans {SPANS_TYPE}, clean_text string"


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``clean_text``, the text without duplicate passages of at least ``min_words`` words.

    The first occurrence is kept, ordered by ``doc_id`` and then by position. Also adds ``n_words``,
    ``n_removed_words`` and ``removed_spans`` (in code points). Words are split on ASCII whitespace,
    and each Chinese or Japanese character is a word. Matching is case- and punctuation-sensitive.

    The result is equivalent to comparing the 64-bit hashes of all windows of ``min_words`` words.

    Null, empty and short texts are unchanged, and long texts are not truncated. Rows with the same
    id are each processed but not deduplicated against each other. Rows with a null id sort last,
    ordered by text hash. Output columns overwrite any of the same name.
    """
    texts = docs.select(_corpus_position().alias("place"), "text")
    with work_scope() as keep_result:
        duplicate_chunks = _find_duplicate_chunks(texts, min_words)
        first_seen = _find_first_seen_windows(texts, duplicate_chunks, min_words)
        lookup = keep_result(
            duplicate_chunks.join(first_seen.hint("merge"), "place", "full")
        )
    joined, lookup_col = join_lookup(docs, lookup, place=_corpus_position())
    hash_cols = F.col(lookup_col)["shared"], F.col(lookup_col)["firsts"]
    deduped = with_computed_columns(
        joined,
        partial(_remove_repeated_spans, min_words),
        _REMOVAL_SCHEMA,
        sanitize_utf8(),
        *hash_cols,
    )
    return deduped.withColumn("clean_text", F.coalesce("clean_text", "text")).drop(
        lookup_col
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Replace ``text`` with ``clean_text``, dropping documents that had all their words removed."""
    nested = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    deduped = find_repeated_passages(nested, min_words)
    retained = deduped.filter(
        (deduped.n_removed_words == 0) | (deduped.n_removed_words < deduped.n_words)
    )
    return retained.withColumn(
        "doc", F.col("doc").withField("text", deduped.clean_text)
    ).select("doc.*")


def _corpus_position() -> Column:
    """Return a row's sort key: its ``doc_id``, or a text hash that sorts last if the id is null."""
    fallback_position = F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62
    return F.coalesce(F.col("doc_id").cast("bigint"), fallback_position)


def _find_duplicate_chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """For each corpus position, collect the digests of chunks that repeat in the corpus."""
    with work_scope() as keep_result:
        chunked = with_computed_columns(
            texts,
            partial(_hash_chunks, min_words),
            "digests array<bigint>",
            sanitize_utf8(),
        )
        chunked = materialize(chunked.drop("text"))
        chunks = chunked.select("place", F.explode("digests").alias("digest"))
        counts = chunks.groupBy("digest").agg(F.count("*").alias("n"))
        duplicate_digests = materialize(counts.filter(F.col("n") > 1).drop("n"))
        duplicate_chunks = chunks.join(duplicate_digests.hint("merge"), "digest")
        return keep_result(
            duplicate_chunks.groupBy("place").agg(
                F.collect_set("digest").alias("shared")
            )
        )


def _find_first_seen_windows(
    texts: DataFrame, shared: DataFrame, min_words: int
) -> DataFrame:
    """For each corpus position, collect the hashes of candidate windows that first occur there."""
    joined, lookup_col = join_lookup(texts, shared, place=F.col("place"))
    inputs = sanitize_utf8(), F.col(lookup_col)["shared"]
    hashed = with_computed_columns(
        joined,
        partial(_hash_candidate_windows, min_words),
        "windows array<bigint>",
        *inputs,
    )
    hashed = materialize(hashed.select("place", "windows"))
    windows = hashed.select("place", F.explode("windows").alias("window"))
    first_seen = materialize(
        windows.groupBy("window").agg(F.min("place").alias("place"))
    )
    release(hashed)
    return first_seen.groupBy("place").agg(F.collect_list("window").alias("firsts"))


def _hash_chunks(min_words: int, text: pa.Array) -> Columns:
    chunks = Chunks.of(tokenize_passages(text), min_words)
    return {"digests": arrays.to_list_array(chunks.digests, chunks.bounds)}


def _candidates(
    words: Words, width: int, shared: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and hashes of windows that do not cover a unique chunk's full context."""
    chunks = Chunks.of(words, width)
    is_unique = ~_hash_isin(chunks.digests, shared.flatten())
    prune_starts = np.maximum(chunks.context_ends[is_unique] - width, 0)
    prune_ends = chunks.context_starts[is_unique] + 1
    is_nonempty = prune_starts < prune_ends
    starts = arrays.window_starts(words.bounds, width)
    starts = starts[
        ~arrays.ranges_to_mask(
            prune_starts[is_nonempty], prune_ends[is_nonempty], len(words)
        )[starts]
    ]
    covered_indices = np.flatnonzero(
        arrays.ranges_to_mask(starts, starts + width, len(words))
    )
    hashes = arrays.window_hashes(words.hashes[covered_indices], width)
    return starts, hashes[np.searchsorted(covered_indices, starts)].view(np.int64)


def _hash_candidate_windows(
    min_words: int, text: pa.Array, shared: pa.ListArray
) -> Columns:
    words = tokenize_passages(text)
    starts, hashes = _candidates(words, min_words, shared)
    return {
        "windows": arrays.to_list_array(hashes, np.searchsorted(starts, words.bounds))
    }


def _remove_repeated_spans(
    min_words: int, text: pa.Array, shared: pa.ListArray, firsts: pa.ListArray
) -> Columns:
    words = tokenize_passages(text)
    starts, hashes = _candidates(words, min_words, shared)
    keys = _build_per_text_keys(hashes, np.searchsorted(starts, words.bounds))
    distinct_keys, first_indices = np.unique(keys, return_index=True)
    is_first = _hash_isin(
        distinct_keys, _build_per_text_keys(*arrays.from_list_array(firsts))
    )
    duplicate_starts = np.delete(starts, first_indices[is_first])
    removal_mask = arrays.ranges_to_mask(
        duplicate_starts, duplicate_starts + min_words, len(words)
    )
    spans, clean_texts = words.cut(removal_mask)
    return {
        "n_words": words.counts,
        "n_removed_words": arrays.count_true(removal_mask, words.bounds),
        "removed_spans": spans,
        "clean_text": clean_texts,
    }


def _build_per_text_keys(
    hashes: np.ndarray | pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Salt each hash with its text's index, so that keys match only within the same text."""
    return np.asarray(hashes) ^ arrays.mix64(arrays.parent_indices(offsets)).view(
        np.int64
    )


def _hash_isin(values: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    """Test membership like ``np.isin``, using a hash lookup instead of sorting."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
