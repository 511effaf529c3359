"""Language identification with support for mixed-language documents.

Each language has a distribution over hashed byte n-grams, which gives every word a likelihood. A
document is modelled as a mixture of languages, with weights fitted by expectation-maximisation
(EM). Languages are then added in descending order of weight, and the set with the best penalised
likelihood is selected, so that a few ambiguous words do not add a language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.batches import (
    Columns,
    broadcast,
    map_batches,
    sanitize_utf8,
    with_computed_columns,
)
from shoptide.llm.words import NON_ASCII, PackedTexts, Words
from shoptide.sources.workspace import materialize, work_scope

UNDETERMINED = "und"

# Bounds the size of the broadcast model, which takes half a megabyte per language.
MAX_LANGUAGES = 256

_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_LETTER_BYTES = bytes(range(ord("a"), ord("z") + 1)) + NON_ASCII

# Probability mass spread uniformly over all buckets to cover n-grams unseen in a language.
_SMOOTHING_WEIGHT = 0.001

# Maximum log-likelihood penalty, in nats, that a single word can give a language.
_MAX_EVIDENCE = 12.0

_EM_ITERATIONS = 10

# With more languages than this, a batch is processed in chunks to keep its matrices small.
_LANGUAGES_PER_PART = 8

_MIXTURE_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities of each n-gram bucket, with a trailing 0 for "no n-gram"."""

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a (languages, words) likelihood matrix, relative to each word's best language."""
        buckets, offsets = _ngram_buckets(vocabulary)
        byte_scores = (
            profile[buckets].sum(axis=0) for profile in self.log_probabilities
        )
        scores = np.stack(
            [arrays.sum_per_list(lang_scores, offsets) for lang_scores in byte_scores]
        )
        # Every byte is counted once per n-gram size.
        scores /= _MAX_NGRAM_SIZE
        return np.exp(np.maximum(scores - scores.max(axis=0), -_MAX_EVIDENCE))


def train_profiles(
    labelled: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Train n-gram profiles on the full ``text`` of each row with a ``lang``, including duplicates.

    Languages whose texts have no words are skipped. Raises ``ValueError`` if there are more than
    ``max_languages``, since that means the column holds something other than language labels.
    """
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_utf8().alias("text")
    )
    counts = map_batches(texts, _count_ngrams, "lang string, bucket int, n bigint")
    with work_scope():
        totals = materialize(
            counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        if (n_languages := totals.select("lang").distinct().count()) > max_languages:
            raise ValueError(
                f"Found {n_languages} languages, but max_languages is {max_languages}"
            )
        table = totals.toArrow()
    languages = table["lang"].unique().sort()
    bucket_counts = np.zeros((len(languages), _BUCKETS), np.float32)
    bucket_counts[
        pc.index_in(table["lang"], languages).to_numpy(), table["bucket"].to_numpy()
    ] = table["n"]
    frequencies = bucket_counts / bucket_counts.sum(axis=1, keepdims=True)
    smoothed = np.log(
        (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / _BUCKETS
    )
    return LanguageProfiles(languages.to_pylist(), np.pad(smoothed, ((0, 0), (0, 1))))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 4.0
) -> DataFrame:
    """Add each document's ``languages`` with their shares of its words, in descending order.

    Each additional language must raise the log likelihood by ``penalty * log(1 + words)``.
    ``lang_pred`` is the top language, and ``score`` is its share before any language is pruned.

    Only the text is used, and it is not truncated. If it is null or has no letters, or if
    ``profiles`` has no languages, ``lang_pred`` is ``und`` with a score of 0. Ties are broken by
    language name. Duplicate rows each get a result. Output columns overwrite existing columns of
    the same name.
    """
    identify = partial(_identify_batch, broadcast(docs.sparkSession, profiles), penalty)
    return with_computed_columns(docs, identify, _MIXTURE_SCHEMA, sanitize_utf8())


def _words(column: pa.Array) -> Words:
    texts = PackedTexts.of(column).lower()
    return Words(texts, texts.marks(_LETTER_BYTES))


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams starting at each byte of the space-padded words.

    Returns an (n-gram sizes, byte positions) matrix of buckets and the word offsets.
    """
    lowercased = pc.utf8_lower(vocabulary.cast(pa.string()))
    padded = PackedTexts.of(pc.binary_join_element_wise(" ", lowercased, " ", ""))
    codes = padded.codes
    remaining_bytes = np.repeat(padded.bounds[1:], np.diff(padded.bounds)) - np.arange(
        len(codes)
    )
    buckets = np.empty((_MAX_NGRAM_SIZE, len(codes)), np.intp)
    ngrams = np.ones(len(codes), np.uint64)
    for step in range(_MAX_NGRAM_SIZE):
        ngrams = ngrams << np.uint64(8) | np.roll(codes, -step)
        buckets[step] = ngrams * arrays.GOLDEN_RATIO_64 >> np.uint64(64 - _BUCKET_BITS)
        buckets[step, remaining_bytes <= step] = _BUCKETS
    return buckets, padded.bounds


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS + 1))

    def flush_counts() -> Iterator[Columns]:
        while totals:
            lang, counts = totals.popitem()
            nonzero = np.flatnonzero(counts[:_BUCKETS])
            yield {
                "lang": [lang] * len(nonzero),
                "bucket": nonzero,
                "n": counts[nonzero].astype(np.int64),
            }

    for batch in batches:
        for lang in batch["lang"].unique():
            words = _words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            buckets, offsets = _ngram_buckets(words.vocabulary)
            weights = np.repeat(np.bincount(words.ids).astype(float), np.diff(offsets))
            for bucket_ids in buckets:
                totals[lang.as_py()] += np.bincount(bucket_ids, weights, _BUCKETS + 1)
            if len(totals) > _LANGUAGES_PER_PART**2:
                yield from flush_counts()
    yield from flush_counts()


@dataclass(frozen=True)
class _Evidence:
    """Likelihoods and counts of each document's distinct words. Every document must have words."""

    likelihoods: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def of_documents(self, doc_indices: np.ndarray) -> Self:
        indices, offsets = arrays.take_lists(self.bounds, doc_indices)
        return type(self)(
            self.likelihoods.take(indices, axis=1), self.counts[indices], offsets
        )

    def fit(
        self, language_mask: np.ndarray, rounds: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit mixture weights by EM, using only the languages enabled in ``language_mask``.

        Returns a (languages, documents) matrix of weights and each document's log likelihood.
        """
        weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
        for _ in range(rounds):
            scaled_likelihoods = self.likelihoods * (self.counts / self._mixed(weights))
            weights = weights * np.add.reduceat(
                scaled_likelihoods, self.bounds[:-1], axis=1
            )
            # Clamp the weights to avoid denormal numbers, which make arithmetic very slow.
            weights = (
                np.maximum(weights / weights.sum(axis=0), np.float32(1e-12))
                * language_mask
            )
        return weights, arrays.sum_per_list(
            self.counts * np.log(self._mixed(weights)), self.bounds
        )

    def _mixed(self, weights: np.ndarray) -> np.ndarray:
        return (
            self.likelihoods * np.repeat(weights, np.diff(self.bounds), axis=1)
        ).sum(axis=0)


def _select_mixtures(
    evidence: _Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture weights over its best language set and over all languages."""
    shape = len(evidence.likelihoods), len(evidence.bounds) - 1
    full_weights, upper_bound = evidence.fit(np.ones(shape, bool), _EM_ITERATIONS)
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    cost = penalty * np.log1p(arrays.sum_per_list(evidence.counts, evidence.bounds))
    weights, best_scores = evidence.fit(ranks == 0, rounds=0)
    for n_extra in range(1, shape[0]):
        # The fit over all languages is an upper bound on the fit of any subset.
        active = np.flatnonzero(upper_bound - n_extra * cost > best_scores)
        if len(active) == 0:
            break
        new_weights, scores = evidence.of_documents(active).fit(
            ranks[:, active] <= n_extra, _EM_ITERATIONS
        )
        scores -= n_extra * cost[active]
        improved = scores > best_scores[active]
        weights[:, active[improved]], best_scores[active[improved]] = (
            new_weights[:, improved],
            scores[improved],
        )
    return weights, full_weights


def _identify_batch(shared: Broadcast, penalty: float, text: pa.Array) -> Columns:
    profiles: LanguageProfiles = shared.value
    languages = profiles.languages
    mixtures = [[] for _ in range(len(text))]
    scores = np.zeros(len(text))
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(text, r"\pL"))
    n_chunks = min(-(-len(languages) // _LANGUAGES_PER_PART), len(rows_with_letters))
    for rows in np.array_split(rows_with_letters, n_chunks) if n_chunks else ():
        words = _words(text.take(rows))
        ids, counts, offsets = arrays.value_counts_per_list(words.ids, words.bounds)
        likelihoods = profiles.likelihoods(words.vocabulary).take(ids, axis=1)
        evidence = _Evidence(likelihoods, counts.astype(np.float32), offsets)
        weights, full_weights = _select_mixtures(evidence, penalty)
        scores[rows] = full_weights[weights.argmax(axis=0), np.arange(len(rows))]
        for row, doc_weights in zip(rows, weights.T.tolist(), strict=True):
            detected = [
                (lang, weight)
                for lang, weight in zip(languages, doc_weights, strict=True)
                if weight
            ]
            mixtures[row] = sorted(detected, key=lambda pair: -pair[1])
    predictions = [mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures]
    return {"lang_pred": predictions, "score": scores.clip(0, 1), "languages": mixtures}
