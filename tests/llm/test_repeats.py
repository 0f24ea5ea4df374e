import hashlib
import random

import pytest

from signalworks.llm import repeats
from tests.llm.rows import documents, texts


def expected(given, size):
    """By document: bytes removed, runs, and what is left."""
    raws = [(t or "").encode() for t in given]
    count = {}
    for raw in raws:
        for i in range(len(raw) - size + 1):
            count[raw[i : i + size]] = count.get(raw[i : i + size], 0) + 1
    result = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            if count[raw[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        result.append((sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return result


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_search_for_every_string(spark, data_root, where):
    docs = spark.read.parquet(f"{data_root}/{where}/documents.parquet").select("doc_id", "text").collect()
    docs = docs[:400]  # the search for every string takes memory; all of these are given to the operator
    table = spark.createDataFrame([tuple(r) for r in docs], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(table).collect()}
    want = {r.doc_id: e for r, e in zip(docs, expected([r.text for r in docs], 400))}
    assert got == want and sum(n for n, _, _ in want.values())


def test_edited_copies(spark):
    # Copies of one text with edits at every distance from each other, and passages cut at every place.
    rnd = random.Random(9)
    base = "".join(rnd.choice("abcdefgh ") for _ in range(3000))
    made = []
    for k in range(60):
        letters = list(base[rnd.randrange(0, 1500) : rnd.randrange(1600, 3000)])
        for _ in range(k % 7):
            letters[rnd.randrange(len(letters))] = rnd.choice("XYZ")
        made.append("".join(letters))
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    for size in (100, 400):
        got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(table, min_bytes=size).collect()}
        assert got == dict(enumerate(expected(made, size)))


def test_odd_rows(spark):
    docs = documents(spark, extra=True)
    got = repeats.without_repeats(docs)
    assert {*got.columns} == {*docs.columns, "n_removed", "n_spans"}
    want = expected([r.text for r in docs.collect()], 400)
    found = sorted((r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest()) for r in got.collect())
    assert found == sorted((n, s, hashlib.md5(k).hexdigest()) for n, s, k in want)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_long_texts_are_handled_in_slices(monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 1000)
    raw = texts()[15].encode()
    covered = sorted((int(f), int(f + n)) for _, _, first, windows in repeats.anchors(raw) for f, n in zip(first, windows))
    assert covered[0][0] == 0 and covered[-1][1] == len(raw) - 399
    assert all(a[1] == b[0] for a, b in zip(covered, covered[1:]))


def test_shared_prefixes_equal_comparing_sorted_texts():
    import random

    from signalworks.llm.repeats import shared_prefixes

    rnd = random.Random(8)
    for _ in range(200):
        texts = [bytes(rnd.choices(b"ab\x00", weights=(8, 1, 1), k=rnd.randrange(12))) for _ in range(rnd.randrange(1, 30))]
        order, shared = shared_prefixes(texts, 7)
        ordered = [texts[i] for i in order]
        assert ordered == sorted(texts) or all(a[:7] <= b[:7] for a, b in zip(ordered, ordered[1:]))
        assert sorted(order.tolist()) == list(range(len(texts)))
        for a, b, n in zip(ordered, ordered[1:], shared[1:].tolist()):
            common = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert n == min(common, 7)
