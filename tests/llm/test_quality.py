import re
from collections import Counter

import pytest

from signalworks.llm import quality
from tests.llm.rows import documents, texts


def measures(text):
    """The definitions, word by word."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_measures_and_verdicts(spark, data_root, where):
    docs = spark.read.parquet(f"{data_root}/{where}/documents.parquet").select("doc_id", "text").collect()
    got = {r[0]: r[1:] for r in quality.run_quality(spark, f"{data_root}/{where}").collect()}
    assert len(got) == len({r.doc_id for r in docs})
    for r in docs:
        want = measures(r.text)
        assert got[r.doc_id][:5] == want
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert got[r.doc_id][5] == failed and not (failed and got[r.doc_id][6])


def test_order_of_rules_changes_no_verdict(spark):
    docs = documents(spark)
    for order in (quality.RULES, quality.RULES[::-1]):
        got = {r.doc_id: r.kept for r in quality.judge(docs, order).collect()}
        assert got == {i: not any(rule(quality.Measures(t)) for rule in quality.RULES) for i, t in enumerate(texts())}


def test_cheap_rules_that_reject_most_run_first(spark):
    def slow_and_useless(m):
        return m.n_repeat_words < 0

    def quick_and_strict(m):
        return True

    assert quality.rules_by_worth(documents(spark), (slow_and_useless, quick_and_strict))[0].__name__ == "quick_and_strict"


def test_odd_rows(spark):
    docs = documents(spark, extra=True)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.kept for r in kept.collect()} == {"own"}
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(4) == 2 and not {0, 1, 2, 3, 11, 12, 13} & set(ids)
    judged = quality.judge(docs, quality.RULES, report=("n_words",))
    assert judged.count() == docs.count() and dict(judged.dtypes)["kept"] == "boolean"
    assert quality.keep_good(docs.limit(0)).count() == 0
