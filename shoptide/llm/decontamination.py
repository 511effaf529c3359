"""Detect and remove benchmark contamination in training documents.

All word n-grams of the benchmark items are indexed in a broadcast hash set. A single pass over the
documents probes it with their n-grams and verifies each hit word by word.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
is insensitive to case, spacing and punctuation.
"""

import string
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.attach import join_lookup
from shoptide.llm.batches import (
    SPANS_TYPE,
    Columns,
    broadcast,
    text_key,
    sanitize_utf8,
    with_computed_columns,
)
from shoptide.llm.words import NON_ASCII, PackedTexts, Words
from shoptide.sources.workspace import materialize

NGRAM_SIZE = 10

# The hash set takes about 5x the size of the items it indexes.
SHARD_BYTES = 16 * 2**20

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + NON_ASCII
_SLOTS_PER_NGRAM = 8

_HITS_SCHEMA = (
    "n_words bigint, n_hit bigint, hit_words array<int>, item_ids array<string>,"
    f" hit_spans {SPANS_TYPE}, clean_text string"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie inside a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than ``window_words`` words is one
    window. This adds ``n_words``, ``n_hit``, ``hit_words`` (word positions), ``hit_spans`` (code
    points), ``item_ids`` (sorted, as strings) and ``clean_text``, which lacks the hit words.

    About ``shard_bytes`` of items are collected and broadcast at a time. A larger benchmark takes
    one pass over the documents for each shard, with the same result.

    Null and empty texts have no words, in either table, and an empty benchmark hits nothing. Texts
    are scanned whole. Repeated documents each get their row, a repeated item id is listed once, and
    an item without an id hits words but is not listed. Results replace columns of the same name.
    """
    if ngram_size < 1:
        raise ValueError(f"A window needs at least one word, got {ngram_size}")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8().alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id"))
    num_shards = 1 + (items.agg(F.sum(item_bytes)).first()[0] or 0) // shard_bytes
    no_hits = F.lit(None).cast("array<int>")

    def scan_shard(df: DataFrame, shard: int, hit_before: Column) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        ngram_index = broadcast(
            docs.sparkSession, _NgramIndex(shard_items.toArrow(), ngram_size)
        )
        hits = with_computed_columns(
            df,
            partial(_scan_batch, ngram_index),
            _HITS_SCHEMA,
            sanitize_utf8(),
            hit_before,
        )
        return hits.withColumn("clean_text", F.coalesce("clean_text", "text"))

    if num_shards == 1:
        return scan_shard(docs, 0, no_hits)
    shard_hits = [
        _get_contaminated_texts(scan_shard(docs.select("text"), n, no_hits))
        for n in range(1, num_shards)
    ]
    joined_docs, prior_hits_col = join_lookup(docs, _merged(shard_hits), key=text_key())
    all_item_ids = F.concat(
        "item_ids", F.coalesce(F.col(prior_hits_col)["item_ids"], F.array())
    )
    hits = scan_shard(joined_docs, 0, F.col(prior_hits_col)["hit_words"])
    return hits.withColumn(
        "item_ids", F.sort_array(F.array_distinct(all_item_ids))
    ).drop(prior_hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Drop documents that contain benchmark text, or remove only the matching spans.

    The output has the same columns as ``docs``. See ``find_contamination`` for edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Remove either 'documents' or 'spans', not {remove!r}")
    nested_docs = docs.select("text", F.struct("*").alias("doc"))
    hits = find_contamination(nested_docs, benchmark, ngram_size)
    if remove == "documents":
        return hits.filter(F.col("n_hit") == 0).select("doc.*")
    return hits.withColumn(
        "doc", F.col("doc").withField("text", hits.clean_text)
    ).select("doc.*")


def _get_contaminated_texts(hits: DataFrame) -> DataFrame:
    contaminated = hits.filter(F.col("n_hit") > 0)
    return materialize(
        contaminated.select(text_key().alias("key"), "hit_words", "item_ids").distinct()
    )


def _merged(shard_hits: list[DataFrame]) -> DataFrame:
    """Merge hits into one row per text key. Each shard contributes at most one row per key."""
    aggs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return materialize(reduce(DataFrame.union, shard_hits).groupBy("key").agg(*aggs))


def _words(column: pa.Array) -> Words:
    texts = PackedTexts.of(column).lower()
    return Words(texts, texts.marks(_WORD_BYTES))


@dataclass(frozen=True)
class _NgramTable:
    """Distinct n-grams of one width, sorted by hash, with the benchmark items that contain them."""

    width: int
    hashes: np.ndarray
    starts: np.ndarray
    taken_slots: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, starts: np.ndarray, items: np.ndarray, width: int
    ) -> Self:
        hashes = arrays.window_hashes(arrays.mix64(word_ids), width)[starts]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        is_duplicate = _ngrams_equal(word_ids, starts[1:], word_ids, starts[:-1], width)
        unique_indices = np.flatnonzero(np.concatenate([[True], ~is_duplicate]))
        items, _, item_bounds = arrays.value_counts_per_list(
            items[order], np.append(unique_indices, len(order))
        )
        taken_slots = np.zeros(_SLOTS_PER_NGRAM * len(unique_indices), bool)
        taken_slots[hashes % len(taken_slots)] = True
        return cls(
            width,
            hashes[unique_indices],
            starts[unique_indices],
            taken_slots,
            items,
            item_bounds,
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired indices into ``hashes`` and this table for every hash match."""
        candidates = np.flatnonzero(self.taken_slots[hashes % len(self.taken_slots)])
        match_starts = np.searchsorted(self.hashes, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self.hashes, hashes[candidates], "right") - match_starts
        )
        return np.repeat(candidates, match_counts), arrays.concat_ranges(
            match_starts, match_counts
        )


class _NgramIndex:
    """N-gram index over a shard of benchmark items."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = _words(items["text"].combine_chunks())
        self._vocabulary = words.vocabulary
        self._word_ids = words.ids
        self.item_ids = items["item_id"].unique().sort()
        text_to_item = pc.index_in(items["item_id"], self.item_ids).to_numpy()
        word_to_text = arrays.parent_indices(words.bounds)
        widths = np.minimum(words.counts, ngram_size)
        self._tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            starts = arrays.window_starts(words.bounds, width)
            starts = starts[widths[word_to_text[starts]] == width]
            self._tables.append(
                _NgramTable.of(
                    words.ids, starts, text_to_item[word_to_text[starts]], width
                )
            )

    def find(self, words: Words) -> tuple[np.ndarray, list[list[str]]]:
        """Marks on the words inside a window, and each text's item ids."""
        word_ids = (
            pc.index_in(words.packed.to_arrow(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        word_hashes = arrays.mix64(word_ids)
        hit_mask = np.zeros(len(words), bool)
        items_per_text = [set() for _ in words.counts]
        for table in self._tables:
            starts = arrays.window_starts(words.bounds, table.width)
            matches, ngram_ids = table.probe(
                arrays.window_hashes(word_hashes, table.width)[starts]
            )
            starts = starts[matches]
            is_exact = _ngrams_equal(
                word_ids, starts, self._word_ids, table.starts[ngram_ids], table.width
            )
            starts = starts[is_exact]
            hit_mask[starts[:, None] + np.arange(table.width)] = True
            ngram_ids, _, offsets = arrays.value_counts_per_list(
                ngram_ids[is_exact], np.searchsorted(starts, words.bounds)
            )
            for text_idx in np.flatnonzero(np.diff(offsets)):
                text_ngram_ids = ngram_ids[offsets[text_idx] : offsets[text_idx + 1]]
                items_per_text[text_idx].update(
                    table.items[arrays.take_lists(table.item_bounds, text_ngram_ids)[0]]
                )
        return hit_mask, [
            self._named(indices) if indices else [] for indices in items_per_text
        ]

    def _named(self, item_indices: set[int]) -> list[str]:
        return self.item_ids.take(sorted(item_indices)).drop_null().to_pylist()


def _ngrams_equal(
    ids: np.ndarray,
    starts: np.ndarray,
    other_ids: np.ndarray,
    other_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    return np.all(
        [ids[starts + n] == other_ids[other_starts + n] for n in range(width)], axis=0
    )


def _scan_batch(
    windows: Broadcast, text: pa.Array, hit_before: pa.ListArray
) -> Columns:
    words = _words(text)
    hit_mask, item_ids = windows.value.find(words)
    prior_hits, prior_offsets = arrays.from_list_array(hit_before)
    hit_mask[
        prior_hits.to_numpy() + words.bounds[arrays.parent_indices(prior_offsets)]
    ] = True
    hit_indices = np.flatnonzero(hit_mask)
    offsets = np.searchsorted(hit_indices, words.bounds)
    spans, clean_texts = words.cut(hit_mask)
    return {
        "n_words": words.counts,
        "n_hit": np.diff(offsets),
        "hit_words": arrays.to_list_array(
            hit_indices - words.bounds[arrays.parent_indices(offsets)], offsets
        ),
        "item_ids": item_ids,
        "hit_spans": spans,
        "clean_text": clean_texts,
    }
