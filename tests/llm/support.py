"""Helpers for generating synthetic corpora and running SQL against them."""

import os
import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shoptide.llm.batches import BATCH_BYTES_SETTING
from shoptide.llm.jaccard_join import BLOCK_BYTES_SETTING
from shoptide.llm.statements import read_corpus_statement
from shoptide.llm.tables import CORPUS_SCHEMAS
from shoptide.llm.term_sums import FREQUENT_TERMS_SETTING
from shoptide.llm.tokenizer_files import TOKENIZER_DIR_ENV_VAR
from shoptide.sources.tables import table_path
from tests.support import LARGE_INPUT_CONF, create_arrow_table, create_df

# Lower every size threshold so that small corpora exercise the large-input code paths.
LARGE_CORPUS_CONF = LARGE_INPUT_CONF | {
    BATCH_BYTES_SETTING: 20_000,
    BLOCK_BYTES_SETTING: 40_000,
    FREQUENT_TERMS_SETTING: 20,
}

needs_tokenizers = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ,
    reason=f"{TOKENIZER_DIR_ENV_VAR} names no folder of tokenizers",
)

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  Two  WORDS ",
    "a\x00b\x1fc\x7f d\x85e\xa0f g　h",
    "Ünï çÖdé İSTANBUL ΟΔΟΣ straße é ́x ﬁn",
    "漢字かな交じり文、한글 😀👍🏽 \U0010ffff �",
    "it's 3.14 or 1,000... <s>▁x</s> <|endoftext|>y<|ENDOFTEXT|> <|startoftext|>",
    "line\nline\r\nline\n\n \n \nline",
    "x" * 3000,
    "echo " * 400,
]


def generate_words(
    seed: int, count: int, letters: str = "aeioubdfgklmnprst"
) -> list[str]:
    """Generate random words, with negligible overlap between different seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def generate_edge_case_corpus() -> dict[str, list]:
    """Generate nulls in every column, duplicate rows and ids, near-duplicates and a very long text."""
    base = generate_words(0, 120)
    item = generate_words(1, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        text_of(base),
        text_of(base).upper(),
        text_of(base[:-3], item[:3]),
        text_of(generate_words(2, 30), item, generate_words(3, 30)),
        text_of(generate_words(4, 80), base[:70]),
        text_of(generate_words(5, 20_000, letters="aeiubdfgklm")),
    ]
    docs = [
        (n, text, ("en", "xx", None)[n % 3], "web", 0) for n, text in enumerate(texts)
    ]
    docs += [docs[0], docs[13], (4, text_of(generate_words(6, 40)), "en", None, None)]
    docs += [
        (None, text, None, None, None)
        for text in (None, texts[13], text_of(generate_words(7, 60)))
    ]
    pages = [(1, "u", "<p>Text.</p>")] * 2 + [
        (2, None, None),
        (None, "u", ""),
        (3, "u", "<"),
    ]
    items = [
        (10, text_of(item)),
        (9, text_of(item)),
        (9, "One!"),
        (None, "two"),
        (1, None),
    ]
    return {
        "documents": docs,
        "pages": pages,
        "benchmark": items,
        "labels": [(13, 1, 0), (13, 0, 0), (14, None, None), (None, 1, 0), (99, 1, 0)],
    }


def write_corpus(folder: Path, **tables: list) -> str:
    """Write the corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_statement(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda t: zlib.crc32(t.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in CORPUS_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return conn.sql(read_corpus_statement(name)).to_arrow_table()
