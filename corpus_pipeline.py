"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Quality filtering runs first so that deduplication never keeps a low-quality copy. Near-duplicate
documents are dropped before repeated passages are removed, since passage removal would leave their
differences behind as fragments.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, including extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.decontamination import decontaminate
from shoptide.llm.jaccard_join import drop_near_duplicates
from shoptide.llm.piece_codec import encode_texts
from shoptide.llm.quality_rules import calibrate_cutoffs, drop_low_quality
from shoptide.llm.queries import PIECE_MODEL
from shoptide.llm.repeated_passages import remove_repeated_passages
from shoptide.llm.tables import read_corpus_table
from shoptide.session import build_session
from shoptide.sources.published import ParquetTable
from shoptide.sources.workspace import release, work_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with cutoffs calibrated on the ``labels`` table.

    Null and empty texts are dropped, but nulls in other columns never cause a rejection. Duplicate
    rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Identical rows collapse to one, and null ids sort last. Texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are unchanged, and rows
    with the same id are not deduplicated against each other.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Texts are never truncated. A null or empty text encodes to just the BOS and EOS ids.
    """
    packed_docs = docs.select("text", F.struct("*").alias("doc"))
    encoded = encode_texts(packed_docs, PIECE_MODEL, decode=True)
    doc = (
        encoded.doc.withField("ids", encoded.ids)
        .withField("n_tokens", F.size("ids").cast("bigint"))
        .withField("lossless", encoded.decoded == F.coalesce("text", F.lit("")))
    )
    return encoded.withColumn("doc", doc).select("doc.*")


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor
    recomputes at most one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with work_scope() as checkpoint:
            previous_docs, docs = docs, checkpoint(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder in which to write training_documents"
    )
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        ParquetTable(spark, args.output, "training_documents").replace(
            run(spark, args.data_dir)
        )


if __name__ == "__main__":
    main()
