"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split into a small tuning set and a holdout set. The tuning set fixes the
rules' relative cutoffs within each stratum, leaving a single level that scales them all. On the
holdout, levels are tested from lenient to strict with an exact binomial test until one fails.
Fixed-sequence testing needs no correction within a stratum, and a Bonferroni correction is applied
across strata. Every level that passes satisfies the guarantee, so the one that misclassifies the
fewest labelled documents is used. See Angelopoulos et al., "Learn then Test".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm import binomial
from shoptide.llm.attach import join_small_lookup
from shoptide.llm.batches import Columns, with_computed_columns
from shoptide.llm.quality_signals import RULES, QualityRule, with_signals
from shoptide.operators.joins import fits_broadcast, lookup_join
from shoptide.sources.workspace import materialize, work_scope

# A level is a log-scale multiplier on the default cutoffs, starting at 0.25x. The top level
# rejects nothing.
_LEVELS_PER_DOUBLING = 4
_LOWEST_LEVEL, _TOP_LEVEL = -8, 16

_TUNING_ONE_IN = 4

# If good documents approach a default cutoff, raise it to this quantile plus some headroom.
_TUNING_QUANTILE = 0.95
_HEADROOM_LEVELS = 3

_POOLED_STRATUM = "all"
_LEVEL_CHOICE_SCHEMA = "level int, n_good bigint, n_rejected bigint, risk_bound double"


@dataclass(frozen=True)
class RiskTarget:
    """Maximum ``false_rejection`` rate, met by all strata with probability ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(f"Both must lie between 0 and 1: {self}")


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated cutoffs. ``table`` has one row per certified stratum, plus a pooled row.

    Its columns are ``stratum``, the per-rule ``cutoffs``, and the holdout metrics ``n_good``,
    ``n_rejected`` and ``risk_bound``.
    """

    table: DataFrame
    strata: Sequence[str]
    rules: Sequence[QualityRule]


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: RiskTarget = RiskTarget(),
    rules: Sequence[QualityRule] = RULES,
) -> Cutoffs:
    """Calibrate cutoffs on all documents labelled with a ``quality`` of 1 (good) or 0 (bad).

    The guarantee applies to good documents that pass the base rules. Texts are deduplicated, since
    duplicates are not independent samples. Labels containing a null are ignored, and a document
    with conflicting labels counts as good. Null is treated as its own stratum. Ties between levels
    are broken by taking the median.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    with work_scope() as keep_result:
        doc_labels = materialize(doc_labels.agg((F.max("quality") > 0).alias("good")))
        examples = materialize(
            _build_labelled_examples(docs, doc_labels, strata, rules)
        )
        shifts = materialize(_compute_level_shifts(examples, rules))
        histograms = materialize(_build_level_histograms(examples, shifts, rules, risk))
        alpha = (1 - risk.confidence) / max(histograms.count(), 1)
        choose_levels = partial(_choose_levels, risk.false_rejection, alpha)
        chosen_levels = with_computed_columns(
            histograms, choose_levels, _LEVEL_CHOICE_SCHEMA, F.col("histogram")
        )
        cutoffs = F.struct(
            *(_cutoff_at_level(rule).alias(rule.name) for rule in rules)
        ).alias("cutoffs")
        table = chosen_levels.filter(F.col("risk_bound") <= risk.false_rejection).join(
            shifts, "stratum"
        )
        table = table.select("stratum", cutoffs, "n_good", "n_rejected", "risk_bound")
        return Cutoffs(keep_result(table), strata, rules)


def evaluate_quality(
    docs: DataFrame, cutoffs: Cutoffs, pool_small_strata: bool = True
) -> DataFrame:
    """Add the ``with_signals`` columns, the names of the ``failed_rules``, and a ``kept`` flag.

    ``guarantee`` records which cutoffs were applied: ``stratum`` for the stratum's own, or
    ``pooled`` if it has too few labels and ``pool_small_strata`` is enabled. Pooled cutoffs are
    certified only for all strata combined. Otherwise it is ``none`` and only the base rules apply.

    Null and empty texts fail the base rules, long texts are not truncated, and a signal equal to
    its cutoff passes. Duplicate rows are preserved. Output columns overwrite any of the same name.
    """
    pooled_row = (
        pool_small_strata
        and cutoffs.table.filter(F.col("stratum") == _POOLED_STRATUM).first()
    )
    joined, lookup_col = join_small_lookup(
        with_signals(docs), cutoffs.table, stratum=_stratum_key(cutoffs.strata)
    )

    def name_if_failed(rule: QualityRule) -> Column:
        fallback = F.lit(pooled_row["cutoffs"][rule.name] if pooled_row else None)
        cutoff = F.coalesce(F.col(lookup_col)["cutoffs"][rule.name], fallback)
        return F.when(rule.signal > cutoff, rule.name)

    guarantee = F.when(F.col(lookup_col).isNotNull(), "stratum").otherwise(
        "pooled" if pooled_row else "none"
    )
    return (
        joined.withColumn(
            "failed_rules",
            F.array_compact(F.array(*map(name_if_failed, cutoffs.rules))),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .withColumn("guarantee", guarantee)
        .drop(lookup_col)
    )


def drop_low_quality(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with their columns unchanged."""
    nested = docs.select("text", *cutoffs.strata, F.struct("*").alias("_doc"))
    return evaluate_quality(nested, cutoffs).filter("kept").select("_doc.*")


def _stratum_key(strata: Sequence[str]) -> Column:
    return F.to_json(F.struct(*strata), {"ignoreNullFields": "false"})


def _strictest_passing_level(rule: QualityRule) -> Column:
    """Return the strictest level at which a document passes the rule, before any shift."""
    level = F.ceil(_LEVELS_PER_DOUBLING * F.log2(rule.signal / rule.usual_cutoff))
    return F.greatest(level, F.lit(_LOWEST_LEVEL))


def _cutoff_at_level(rule: QualityRule) -> Column:
    level = F.col("level") + F.col("shifts")[rule.name]
    cutoff = rule.usual_cutoff * F.pow(2.0, level / _LEVELS_PER_DOUBLING)
    return F.when(F.col("level") < _TOP_LEVEL, cutoff).otherwise(float("inf"))


def _build_labelled_examples(
    docs: DataFrame,
    doc_labels: DataFrame,
    strata: Sequence[str],
    rules: Sequence[QualityRule],
) -> DataFrame:
    """Return per-rule levels for each distinct labelled text, in its own and the pooled stratum."""
    texts = docs.select("doc_id", "text", _stratum_key(strata).alias("stratum"))
    # Labels too large to broadcast are only joined after computing signals, to avoid shuffling text.
    if fits_broadcast(doc_labels):
        texts = texts.join(F.broadcast(doc_labels), "doc_id", "semi")
    signals = with_signals(texts.withColumn("text_hash", F.xxhash64("text")))
    return (
        signals.filter(~F.col("base_failed"))
        .join(doc_labels, "doc_id")
        .withColumn("stratum", F.explode(F.array("stratum", F.lit(_POOLED_STRATUM))))
        .groupBy("stratum", "text_hash")
        .agg(
            F.max("good").alias("good"),
            F.struct(
                *(
                    F.max(_strictest_passing_level(rule)).alias(rule.name)
                    for rule in rules
                )
            ).alias("levels"),
        )
        .withColumn("held_out", F.pmod("text_hash", F.lit(_TUNING_ONE_IN)) != 0)
    )


def _compute_level_shifts(
    examples: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Compute the number of levels by which to relax each rule's default cutoff, per stratum."""

    def compute_shift(rule: QualityRule) -> Column:
        tuning_level = F.when(
            F.col("good") & ~F.col("held_out"), F.col("levels")[rule.name]
        )
        shift = F.ceil(F.percentile(tuning_level, _TUNING_QUANTILE)) + _HEADROOM_LEVELS
        return F.greatest(shift, F.lit(0)).alias(rule.name)

    return examples.groupBy("stratum").agg(
        F.struct(*map(compute_shift, rules)).alias("shifts")
    )


def _build_level_histograms(
    examples: DataFrame,
    shifts: DataFrame,
    rules: Sequence[QualityRule],
    risk: RiskTarget,
) -> DataFrame:
    """Count texts by strictest passing level, for each stratum with enough labels to test."""
    shifted_levels = (
        F.col("levels")[rule.name] - F.col("shifts")[rule.name] for rule in rules
    )
    required_level = F.least(
        F.greatest(F.lit(_LOWEST_LEVEL), *shifted_levels), F.lit(_TOP_LEVEL)
    ).alias("need")
    is_good = F.col("good")
    bins = lookup_join(examples, shifts, ["stratum"]).groupBy("stratum", required_level)
    bins = bins.agg(
        F.count_if(is_good & F.col("held_out")).alias("tested"),
        F.count_if(is_good).alias("good"),
        F.count_if(~is_good).alias("bad"),
    )
    histogram = F.collect_list(F.struct("need", "tested", "good", "bad")).alias(
        "histogram"
    )
    min_trials = binomial.min_trials_required(risk.false_rejection, 1 - risk.confidence)
    histograms = bins.groupBy("stratum").agg(histogram, F.sum("tested").alias("tested"))
    return histograms.filter(F.col("tested") >= min_trials)


def _choose_levels(rate: float, error: float, histograms: pa.ListArray) -> Columns:
    choices = [
        _choose_level(
            rate, error, *(field.to_numpy() for field in histogram.values.flatten())
        )
        for histogram in histograms
    ]
    return {name: [choice[name] for choice in choices] for name in choices[0]}


def _choose_level(
    rate: float,
    error: float,
    required_levels: np.ndarray,
    holdout_counts: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
) -> dict:
    trials = int(holdout_counts.sum())

    def count_rejected(level: int) -> int:
        return int(holdout_counts[required_levels > level].sum())

    def is_certified(level: int) -> bool:
        return binomial.binomial_cdf(count_rejected(level), trials, rate) <= error

    lenient_to_strict = range(_TOP_LEVEL - 1, _LOWEST_LEVEL - 1, -1)
    levels = np.array([_TOP_LEVEL, *takewhile(is_certified, lenient_to_strict)])
    n_misclassified = np.where(
        required_levels > levels[:, None], good_counts, bad_counts
    ).sum(axis=1)
    best_levels = levels[n_misclassified == n_misclassified.min()]
    level = int(best_levels[len(best_levels) // 2])
    bound = binomial.clopper_pearson_upper_bound(count_rejected(level), trials, error)
    return {
        "level": level,
        "n_good": trials,
        "n_rejected": count_rejected(level),
        "risk_bound": bound,
    }
