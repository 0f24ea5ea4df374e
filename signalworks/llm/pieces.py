"""Encode documents to SentencePiece ids that know their place in the text, and decode them.

Encoding keeps, through normalisation and merging, which bytes of the original text each piece
stands for, so labels or masks on the text can be carried over to tokens.  Ids are stored
packed, four bytes each, as training shards hold them; ``unpacked`` turns them into arrays.

Defined cases: a NULL or empty text has only the begin and end ids; repeated rows are encoded
alike and all returned; an empty table gives an empty result; existing columns with the names
of the new ones are replaced.  Special strings inside a text are ordinary text.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.bpe import PieceModel, piece_model
from signalworks.llm.tokens import tokenizer_path
from signalworks.sources.tables import read_table


def with_ids(docs: DataFrame, model_path: str, text_col: str = "text", ends: bool = True, decoded_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` and ``spans``, both packed as little-endian unsigned 32-bit integers.

    ``spans`` has two numbers for each id: the first byte of its piece in the UTF-8 text and
    the byte after its last.  With ``ends``, the begin and end ids stand around the others,
    with empty spans.  ``decoded_col`` names a further column for the text decoded from the ids
    again; the process that encodes a text decodes it, so the model is loaded once for both.
    """
    blob = Path(model_path).read_bytes()

    new = ["ids", "spans", *([decoded_col] if decoded_col else [])]

    @F.pandas_udf(", ".join(f"`{c}` {'string' if c == decoded_col else 'binary'}" for c in new))
    def encode(texts: pd.Series) -> pd.DataFrame:
        model = piece_model(blob)
        first, last = (np.array([i], "<u4").tobytes() if ends else b"" for i in (model.library.bos_id(), model.library.eos_id()))
        rows = []
        for text in texts:
            ids, spans = model.encode(text or "")
            if ends:
                size = len((text or "").encode())
                spans = np.concatenate([[[0, 0]], spans, [[size, size]]])
            packed = first + ids + last
            rows.append((packed, spans.astype("<u4").tobytes(), *([text_of(packed, model)] if decoded_col else [])))
        return pd.DataFrame(rows, columns=new)

    encoded = docs.withColumn("_encoded", encode(F.col(text_col))).drop(*new)
    return encoded.select("*", "_encoded.*").drop("_encoded")


def text_of(packed: bytes, model: PieceModel) -> str:
    return model.library.decode(np.frombuffer(packed, "<u4").tolist())


def decoded(ids: Column, model_path: str) -> Column:
    """The text of packed ids, as the model's library decodes them."""
    blob = Path(model_path).read_bytes()

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        model = piece_model(blob)
        return pd.Series([None if x is None else text_of(x, model) for x in packed], dtype="object")

    return decode(ids)


def unpacked(packed: Column) -> Column:
    """Packed numbers as an array."""

    @F.pandas_udf("array<long>")
    def unpack(values: pd.Series) -> pd.Series:
        return values.map(lambda x: None if x is None else np.frombuffer(x, "<u4").astype(np.int64))

    return unpack(packed)


# ---- jobs over a folder of tables -------------------------------------------------


def run_encode_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_ids(docs, tokenizer_path(), decoded_col="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
