"""Independent DuckDB SQL reference queries that define the corpus reports' expected results."""

from pathlib import Path


def read_corpus_statement(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
