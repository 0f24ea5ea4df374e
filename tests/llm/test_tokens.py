import hashlib
import struct

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalworks.llm import bpe, pieces, tokens
from tests.llm.rows import documents, texts


@pytest.fixture(scope="module")
def model():
    with open(tokens.tokenizer_path(), "rb") as file:
        return bpe.piece_model(file.read())


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_counts_and_ids_are_the_librarys(spark, data_root, model, where):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{where}/documents.parquet").collect()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.run_token_counts(spark, f"{data_root}/{where}").collect()}
    encoded = {r.doc_id: tuple(r)[1:] for r in pieces.run_encode_decode(spark, f"{data_root}/{where}").collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=tokens.tokenizer_path())
    for i, text in docs.items():
        ids = library.encode(text)
        assert counts[i] == (len(text.encode()), len(ids), len(ids) > 4096)
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert encoded[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abe t▁ \n\té中😀<>/s\0"), max_size=60) | st.text(max_size=40))
def test_any_text_is_encoded_as_by_the_library(model, text):
    ids, spans = model.encode(text)
    want = model.library.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == want and model.count(text) == len(want)
    # Spans follow each other and cover the text.
    raw = text.encode()
    assert b"".join(raw[a:b] for a, b in spans.tolist()) == raw


def test_pieces_know_their_place(model):
    ids, spans = model.encode("hello  straße 中")
    raw = "hello  straße 中".encode()
    found = [(model.library.id_to_piece(int(i)), raw[a:b].decode(errors="replace")) for i, (a, b) in zip(np.frombuffer(ids, "<u4"), spans.tolist())]
    assert all(piece.replace(bpe.SPACE, " ").lstrip() == part.lstrip() for piece, part in found if not piece.startswith("<0x"))


@pytest.mark.parametrize("flags", [{}, {"add_dummy_prefix": False}, {"escape_whitespaces": False}, {"remove_extra_whitespaces": False}])
def test_compiled_character_map(flags):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", **flags)
    rules = dict(bpe._fields(library.serialized_model_proto()))[3]
    normalise = bpe.Normaliser(rules)
    for text in ["", " ", "x", "  ﬁne ① a　b ", "가각 ｱﾞ Å ㍿", *[t or "" for t in texts()]]:
        result, source = normalise(text)
        assert result == library.normalize(text)
        assert len(source) == len(result.encode()) + 1 and (np.diff(source) >= 0).all()
    result, source = bpe.Normaliser(rules)("ﬁne")
    assert source[result.encode().index(b"n")] == 3  # the ligature's three bytes became two letters


def test_odd_rows(spark):
    docs = documents(spark, extra=True)
    counted = tokens.with_token_count(docs, tokens.tokenizer_path())
    encoded = pieces.with_ids(docs, tokens.tokenizer_path())
    assert counted.count() == encoded.count() == docs.count()
    assert {*counted.columns} == {*docs.columns, "over_limit"} and {*encoded.columns} == {*docs.columns}
    assert {r.n_tokens for r in counted.filter("text is null or text = ''").collect()} == {0}
    assert {tuple(r.x) for r in encoded.filter("text is null").select(pieces.unpacked(encoded["ids"]).alias("x")).collect()} == {(1, 2)}
    assert pieces.with_ids(docs.limit(0), tokens.tokenizer_path()).count() == 0
    again = pieces.with_ids(docs, tokens.tokenizer_path(), decoded_col="again").withColumn("apart", pieces.decoded(F.col("ids"), tokens.tokenizer_path()))
    assert again.filter("again is null or again <> apart").count() == 0


def test_remembered_chunks_are_forgotten_when_too_many(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 3)
    sizes = bpe.Remembered(len)
    assert [sizes[c] for c in ("a", "bb", "a", "ccc", "dddd", "x" * 99, "a")] == [1, 2, 1, 3, 4, 99, 1]
    assert {*sizes} == {"dddd", "a"}
