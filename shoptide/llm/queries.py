"""Predefined corpus reports, each computed over a full table in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.batches import Columns, with_computed_columns
from shoptide.llm.decontamination import find_contamination
from shoptide.llm.jaccard_join import cluster_near_duplicates
from shoptide.llm.language_mixture import identify_languages, train_profiles
from shoptide.llm.lattice_scoring import UnigramModel, score_documents
from shoptide.llm.licence_model import train_licence_model
from shoptide.llm.licence_scan import scan_licences
from shoptide.llm.main_text import extract_main_text
from shoptide.llm.piece_codec import encode_texts
from shoptide.llm.quality_rules import calibrate_cutoffs, evaluate_quality
from shoptide.llm.repeated_passages import find_repeated_passages
from shoptide.llm.tables import read_corpus_table
from shoptide.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, training on the labels of two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    predictions = identify_languages(
        docs, train_profiles(docs.filter(~F.col("held_out")))
    )
    languages = F.array_join(F.col("languages.lang"), ",").alias("languages")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", languages)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword model adapted on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=7)
    )
    model = UnigramModel.from_file(PIECE_MODEL)
    keep_cols = ["doc_id", "held_out"]
    scored = score_documents(docs, model, training=~F.col("held_out"), keep=keep_cols)
    return scored.select(
        *keep_cols, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, PIECE_MODEL, decode=True)
    return with_computed_columns(
        encoded, _hash_token_ids, "ids_sha256 string", F.col("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without long passages that occur earlier in the corpus."""
    return find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed_words",
        F.size("removed_spans").cast("bigint").alias("n_removed_spans"),
        (F.col("n_removed_words") > 0).alias("has_repeats"),
        F.col("clean_text").alias("text"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules calibrated for its language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cutoffs = calibrate_cutoffs(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "guarantee",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn(
        "n_bytes", F.zeroifnull(F.octet_length("text")).cast("bigint")
    )
    token_counts = count_tokens(
        docs_with_size, WORD_TOKENIZER, keep=["doc_id", "n_bytes"]
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences and how many notices need manual review."""
    docs = read_corpus_table(spark, data_dir, "documents")
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scan_licences(docs, train_licence_model(spark)).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        F.array_min(confirmed["probability"]).alias("probability"),
        F.size(confirmed).cast("bigint").alias("n_confirmed"),
        (F.size("notices") - F.size(confirmed)).cast("bigint").alias("n_unconfirmed"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership with a deterministic hash of ``doc_id``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _hash_token_ids(column: pa.ListArray) -> Columns:
    values, offsets = arrays.from_list_array(column)
    ids = values.to_numpy().astype("<u4")
    spans = zip(offsets[:-1], offsets[1:], strict=True)
    return {
        "ids_sha256": [
            hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans
        ]
    }
