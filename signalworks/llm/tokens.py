"""Token counts of documents for a SentencePiece BPE model.

The count is that of the initial symbols less one for each merge, so no ids are made.
Defined cases: a NULL or empty text has no tokens; repeated rows are counted alike and all
returned; an empty table gives an empty result; existing columns with the names of the new
ones are replaced.  Special strings inside a text are ordinary text.
"""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.bpe import piece_model
from signalworks.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default that named by the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_count(docs: DataFrame, model_path: str, text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``over_limit`` (more tokens than ``limit``)."""
    blob = Path(model_path).read_bytes()

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        model = piece_model(blob)
        return pd.Series([model.count(t or "") for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", counts(F.col(text_col))).withColumn("over_limit", F.col("n_tokens") > limit)


# ---- jobs over a folder of tables -------------------------------------------------


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return with_token_count(docs.withColumn("n_bytes", n_bytes), tokenizer_path()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
