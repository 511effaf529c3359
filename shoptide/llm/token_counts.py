"""Per-document token counts, computed without encoding documents to token ids.

A text's token count is the sum of its pre-tokens' counts, so the tokenizer model runs once per
distinct pre-token in the corpus. The counts are then joined to per-document pre-token frequencies.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.batches import Columns, broadcast, with_computed_columns
from shoptide.llm.pre_tokens import PreTokenizer, PreTokens
from shoptide.llm.term_sums import count_terms, select_kept_with_results, sum_over_terms
from shoptide.llm.tokenizer_files import read_tokenizer
from shoptide.sources.workspace import materialize, work_scope


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``n_tokens``, matching the ``tokenizers`` library.

    No BOS or EOS tokens are added, and a special token that appears in a text counts as one token.

    Null and empty texts have zero tokens, and long texts are never truncated. Duplicate rows are
    preserved. ``n_tokens`` overwrites a ``keep`` column of the same name.
    """
    tokenizer = broadcast(
        docs.sparkSession, PreTokenizer(read_tokenizer(tokenizer_path))
    )

    def pre_tokenize(texts: pa.Array) -> PreTokens:
        return tokenizer.value.split(texts)

    def count_pieces(pre_tokens: pa.Array) -> Columns:
        return {
            "n_tokens": list(map(tokenizer.value.count_pieces, pre_tokens.to_pylist()))
        }

    with work_scope() as keep_result:
        terms = count_terms(docs, pre_tokenize)
        tokens_per_term = materialize(
            with_computed_columns(terms, count_pieces, "n_tokens int", F.col("term"))
        )
        sums = sum_over_terms(docs, pre_tokenize, tokens_per_term, ["n_tokens"], keep)
        return keep_result(
            select_kept_with_results(sums, n_tokens=F.col("n_tokens").cast("bigint"))
        )
