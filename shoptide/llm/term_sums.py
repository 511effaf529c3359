"""Corpus-wide term counts and per-document sums of term values.

A few frequent terms make up most of any text, so their values are broadcast and joined map-side.
Only the per-document counts of the remaining terms go through a shuffle join, and none of those
terms is a hot key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.batches import (
    Columns,
    broadcast,
    map_batches,
    sanitize_utf8,
    with_computed_columns,
)
from shoptide.sources.workspace import materialize

FREQUENT_TERMS_SETTING = "spark.shoptide.frequentTerms"
DEFAULT_FREQUENT_TERMS = 2**18

# Together with the setting above, this bounds the broadcast size.
_MAX_FREQUENT_TERM_LENGTH = 64


class Terms(Protocol):
    """The terms in a batch of texts, dictionary-encoded as indices into the batch's vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


Splitter = Callable[[pa.Array], Terms]


def count_terms(
    docs: DataFrame, split: Splitter, selected: Column | None = None
) -> DataFrame:
    """Count each distinct ``term`` overall (``n``) and in selected documents (``n_selected``)."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            terms = split(batch["text"])
            is_selected = np.repeat(
                np.asarray(batch["selected"]), np.diff(terms.bounds)
            )
            count_ids = partial(np.bincount, minlength=len(terms.vocabulary))
            counts = {
                "n": count_ids(terms.ids),
                "n_selected": count_ids(terms.ids[is_selected]),
            }
            yield {"term": terms.vocabulary, **counts}

    selected = F.lit(False) if selected is None else selected.eqNullSafe(True)
    texts = docs.select(sanitize_utf8().alias("text"), selected.alias("selected"))
    counts = map_batches(
        texts, count_per_batch, "term binary, n bigint, n_selected bigint"
    )
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_selected"))
    )


def sum_over_terms(
    docs: DataFrame,
    split: Splitter,
    terms: DataFrame,
    value_cols: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return each row's ``keep_cols`` as a ``kept`` struct, ``n_terms``, and ``value_cols`` sums.

    ``terms`` must be the materialized ``count_terms`` output for ``docs``, plus the value columns.
    """
    min_count = _find_broadcast_threshold(terms)
    is_frequent = (F.col("n") >= min_count) & (
        F.length("term") <= _MAX_FREQUENT_TERM_LENGTH
    )
    frequent = terms.filter(is_frequent).select("term", *value_cols).toArrow()
    schema = "n_terms bigint, rest array<struct<term: binary, times: int>>"
    frequent_sums = with_computed_columns(
        docs.select("text", F.struct(*map(_named, keep_cols)).alias("kept")),
        partial(_sum_frequent_terms, split, broadcast(docs.sparkSession, frequent)),
        ", ".join([schema, *(f"{name} double" for name in value_cols)]),
        sanitize_utf8(),
    )
    # Materialize so that the generated row ids are stable across task retries.
    indexed = materialize(
        frequent_sums.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums = (
        indexed.select("row", F.inline("rest"))
        .join(terms.filter(~is_frequent).hint("merge"), "term")
        .groupBy("row")
        .agg(
            F.struct(
                *(F.sum(F.col("times") * F.col(c)).alias(c) for c in value_cols)
            ).alias("rare")
        )
    )
    totals = (
        (F.col(name) + F.zeroifnull(F.col("rare")[name])).alias(name)
        for name in value_cols
    )
    joined = indexed.join(rare_sums.hint("merge"), "row", "left")
    return joined.select("kept", "n_terms", *totals)


def select_kept_with_results(sums: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``kept`` struct and add ``results``, overwriting columns of the same name."""
    output_struct = F.col("kept")
    for name, result in results.items():
        output_struct = output_struct.withField(name, result)
    return sums.select(output_struct.alias("kept")).select("kept.*")


def _named(name: str) -> Column:
    """Reference a column by its quoted name, so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _find_broadcast_threshold(terms: DataFrame) -> int:
    """Return the lowest power-of-two count at which the frequent terms fit the broadcast limit."""
    capacity = int(
        terms.sparkSession.conf.get(FREQUENT_TERMS_SETTING, str(DEFAULT_FREQUENT_TERMS))
    )
    histogram = terms.groupBy(F.length(F.bin("n"))).count().collect()
    for bit_length, n_terms in sorted(histogram, reverse=True):
        capacity -= n_terms
        if capacity < 0:
            return 2**bit_length
    return 1


def _sum_frequent_terms(
    split: Splitter, frequent: Broadcast, text: pa.Array
) -> Columns:
    terms, lookup = split(text), frequent.value
    lookup_indices = (
        pc.index_in(terms.vocabulary.cast(pa.binary()), lookup["term"])
        .fill_null(-1)
        .to_numpy()
    )
    ids, counts, offsets = arrays.value_counts_per_list(terms.ids, terms.bounds)
    lookup_indices = lookup_indices[ids]
    is_rare = lookup_indices < 0
    rare_terms = {"term": terms.vocabulary.take(ids[is_rare]), "times": counts[is_rare]}
    return {
        "n_terms": np.diff(terms.bounds),
        "rest": arrays.to_list_array(
            rare_terms, arrays.sizes_to_offsets(arrays.count_true(is_rare, offsets))
        ),
        **{
            name: arrays.sum_per_list(
                np.append(lookup[name].to_numpy(), 0.0)[lookup_indices] * counts,
                offsets,
            )
            for name in lookup.column_names[1:]
        },
    }
