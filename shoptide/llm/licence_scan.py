"""Detect licence notices in documents using only DataFrame functions.

Each distinct paragraph containing legal terms is classified once. A predicted family is confirmed
if the paragraph contains the family's name or key phrase and most of one of its templates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.attach import join_lookup
from shoptide.llm.batches import text_key
from shoptide.llm.licence_model import (
    LicenceModel,
    matches_family_pattern,
    templates,
    with_ngrams,
    bigrams,
)
from shoptide.llm.licence_templates import LEGAL_TERMS_PATTERN
from shoptide.sources.workspace import materialize, work_scope

MIN_TEMPLATE_SHARE = 0.6

# Split on a line without words or a newline after a sentence. Other newlines are just line wraps.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n|(?<=[.!?])\r?\n"


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_template_share: float = MIN_TEMPLATE_SHARE
) -> DataFrame:
    """Add ``licences``, the confirmed families in each document, and the underlying ``notices``.

    Each notice has the paragraph's ``position``, its predicted ``family`` (or ``unknown``), the
    prediction's ``probability``, the fraction of template bigrams it contains (``template_share``)
    and a ``confirmed`` flag.

    Null and empty texts have no notices, and long texts are not truncated. A family needs a
    probability above 0.5, so a tie is unknown. Duplicate rows each get a result. Output columns
    overwrite existing columns of the same name.
    """
    with work_scope() as keep_result:
        paragraphs = materialize(_extract_legal_paragraphs(docs))
        distinct = paragraphs.groupBy("key").agg(
            F.first("paragraph").alias("paragraph")
        )
        predictions = _compared(
            model.classify(materialize(with_ngrams(distinct).drop("paragraph")))
        )
        is_confirmed = F.col("marked") & (F.col("template_share") >= min_template_share)
        predictions = materialize(predictions.withColumn("confirmed", is_confirmed))
        notice = F.struct(
            "position", "family", "probability", "template_share", "confirmed"
        )
        notices = paragraphs.join(predictions, "key").groupBy("text_key")
        notices = keep_result(
            notices.agg(F.sort_array(F.collect_set(notice)).alias("notices"))
        )
    joined, lookup_col = join_lookup(docs, notices, text_key=text_key())
    joined = joined.withColumn(
        "notices", F.coalesce(F.col(lookup_col)["notices"], F.array())
    ).drop(lookup_col)
    families = F.filter("notices", lambda notice: notice["confirmed"])["family"]
    return joined.withColumn("licences", F.sort_array(F.array_distinct(families)))


def _extract_legal_paragraphs(docs: DataFrame) -> DataFrame:
    has_legal_terms = F.lower("text").rlike(LEGAL_TERMS_PATTERN)
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
        "position", "text"
    )
    return (
        docs.filter(has_legal_terms)
        .select(text_key().alias("text_key"), "text")
        .select("text_key", paragraphs)
        .filter(has_legal_terms)
        .select(
            "text_key",
            "position",
            text_key().alias("key"),
            F.col("text").alias("paragraph"),
        )
    )


def _compared(classified: DataFrame) -> DataFrame:
    """Compare each paragraph with the templates of its predicted family."""
    template_bigrams = with_ngrams(templates(classified.sparkSession)).groupBy("family")
    template_bigrams = template_bigrams.agg(
        F.collect_list(bigrams(F.col("words"))).alias("templates")
    )
    overlap_ratios = F.transform(
        "templates",
        lambda template: F.size(F.array_intersect("grams", template))
        / F.size(template),
    )
    return classified.join(F.broadcast(template_bigrams), "family", "left").select(
        "key",
        "family",
        "probability",
        F.zeroifnull(F.array_max(overlap_ratios)).alias("template_share"),
        matches_family_pattern().alias("marked"),
    )
