"""Score documents by their probability under a unigram model of subword pieces.

The pieces and their initial scores come from an existing SentencePiece vocabulary, which is never
modified. A text's probability is the sum over all its segmentations, computed with the forward
algorithm in log space. No piece spans a space, so the sum is computed once per distinct word.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptide.llm.batches import Columns, broadcast, map_batches, with_computed_columns
from shoptide.llm.piece_codec import get_normal_piece_ids
from shoptide.llm.piece_lattice import Lattice, PieceTrie
from shoptide.llm.term_sums import count_terms, select_kept_with_results, sum_over_terms
from shoptide.llm.tokenizer_files import read_tokenizer
from shoptide.llm.words import PackedTexts, Words
from shoptide.session import get_parallelism
from shoptide.sources.workspace import materialize, release, work_scope

# Prior strength: in re-estimation, the vocabulary's scores count as this many observed pieces.
_PRIOR_PIECES = 10_000

# Assumed document length in pieces, which sets the initial end-of-document probability.
_USUAL_PIECES = 1_000

# Input bytes per lattice. A lattice takes about 200 times as much memory as its words.
_LATTICE_BYTES = 2**18


@dataclass(frozen=True)
class UnigramModel:
    """Natural log probabilities of the pieces, with the end-of-document token as the last entry."""

    trie: PieceTrie
    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_file(cls, model_path: str) -> Self:
        """Load a SentencePiece vocabulary, adding missing bytes as low-probability fallback pieces.

        The scores of a unigram model are log probabilities. Those of a BPE model are integers that
        only rank the pieces, so the ranks are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=read_tokenizer(model_path))
        ids = {
            piece.encode(): id_
            for piece, id_ in get_normal_piece_ids(processor).items()
        }
        scores = np.array([processor.get_score(id_) for id_ in ids.values()])
        if np.all(scores == scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        missing = [piece for byte in range(256) if (piece := bytes([byte])) not in ids]
        weights = np.exp(np.append(scores, np.full(len(missing), scores.min())))
        weights = np.append(weights, weights.sum() / _USUAL_PIECES)
        pieces = [*ids, *missing]
        return cls(PieceTrie(pieces), pieces, np.log(weights / weights.sum()))

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield bounded-size lattices over consecutive words, each word prefixed with a space."""
        prefixed = pc.binary_join_element_wise(b" ", words, b"")
        chunk_ids = PackedTexts.of(prefixed).bounds[:-1] // _LATTICE_BYTES
        starts = np.unique(chunk_ids, return_index=True)[1].tolist()
        for chunk in map(slice, starts, [*starts[1:], None]):
            yield chunk, Lattice(
                PackedTexts.of(prefixed[chunk]), self.trie, self.log_probabilities
            )


def score_documents(
    docs: DataFrame,
    model: UnigramModel,
    training: Column,
    keep: Sequence[str] = ("doc_id",),
    rounds: int = 2,
) -> DataFrame:
    """Return each row's ``keep`` columns and ``score``, the log10 probability of its text.

    The score includes an end-of-document token. Words are split on ASCII whitespace, with A to Z
    lowercased. Before scoring, piece probabilities are adapted with ``rounds`` iterations of
    expectation-maximisation on all documents where ``training`` is true. With zero rounds, the
    vocabulary's scores are used unchanged.

    ``base_score`` is a baseline that uses add-one smoothed counts of the whole words and end tokens
    in the ``train_tokens``. ``n_known`` is how many of the document's ``n_tokens`` occur in those.

    A null or empty text has only the end token, and a null in ``training`` is treated as false.
    Without training documents the model is unchanged. Texts and words are never truncated.
    Duplicate rows are each counted and each get a result. Output columns overwrite ``keep`` columns
    of the same name.
    """
    with work_scope() as keep_result:
        words = materialize(count_terms(docs, _words, training))
        counts = _TrainingCounts.of(words, ends=docs.filter(training).count())
        model = _adapt_model(model, words, counts.ends, rounds)
        score_words = partial(_log10_marginals, broadcast(docs.sparkSession, model))
        train_count = F.col("n_selected")
        baseline_cols = {
            "base_score": counts.log10_share(train_count),
            "n_known": (train_count > 0).cast("int"),
        }
        scored = with_computed_columns(
            _repartition_words(words), score_words, "score double", F.col("term")
        )
        scored = materialize(scored.withColumns(baseline_cols))
        release(words)
        sums = sum_over_terms(docs, _words, scored, ["score", *baseline_cols], keep)
        output_cols = {
            "n_tokens": F.col("n_terms") + 1,
            "n_known": F.col("n_known").cast("bigint") + int(counts.ends > 0),
            "train_tokens": F.lit(counts.total).cast("bigint"),
            "base_score": F.col("base_score") + counts.log10_share(F.lit(counts.ends)),
            "score": F.col("score") + float(model.log_probabilities[-1] / math.log(10)),
        }
        return keep_result(select_kept_with_results(sums, **output_cols))


@dataclass(frozen=True)
class _TrainingCounts:
    """Token counts for the training set, including end-of-document tokens."""

    ends: int
    total: int
    distinct: int

    @classmethod
    def of(cls, words: DataFrame, ends: int) -> Self:
        total, distinct = words.agg(
            F.sum("n_selected"), F.count_if(words.n_selected > 0)
        ).first()
        return cls(ends, (total or 0) + ends, distinct + (ends > 0))

    def log10_share(self, count: Column) -> Column:
        return F.log10((count + 1.0) / float(self.total + self.distinct + 1))


def _words(column: pa.Array) -> Words:
    return PackedTexts.of(column).lower().words()


def _repartition_words(words: DataFrame) -> DataFrame:
    """Repartition to full parallelism, as lattices cost far more than the input size suggests."""
    return words.repartition(get_parallelism(words.sparkSession), "term")


def _adapt_model(
    model: UnigramModel, words: DataFrame, ends: int, rounds: int
) -> UnigramModel:
    prior = _PRIOR_PIECES * np.exp(model.log_probabilities)
    train_words = _repartition_words(
        words.filter(F.col("n_selected") > 0).select("term", "n_selected")
    )
    for _ in range(rounds):
        e_step = partial(_compute_expected_counts, broadcast(words.sparkSession, model))
        by_piece = map_batches(train_words, e_step, "piece int, uses double").groupBy(
            "piece"
        )
        expected_counts = by_piece.agg(F.sum("uses").alias("uses")).toArrow()
        counts = prior.copy()
        counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        counts[-1] += ends
        model = replace(model, log_probabilities=np.log(counts / counts.sum()))
    return model


def _compute_expected_counts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(len(model.value.log_probabilities))
    for batch in batches:
        for chunk, lattice in model.value.lattices(batch["term"]):
            counts += lattice.expected_uses(batch["n_selected"].to_numpy()[chunk])
    piece_ids = np.flatnonzero(counts)
    yield {"piece": piece_ids, "uses": counts[piece_ids]}


def _log10_marginals(model: Broadcast, words: pa.Array) -> Columns:
    marginals = [lattice.log_marginals() for _, lattice in model.value.lattices(words)]
    return {"score": np.concatenate(marginals) / math.log(10)}
