"""Small documents for the tests: plain ones, copies and odd cases."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = "the of and river stone light garden über straße año window market quiet paper train cloud winter letter".split()


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    made = [rnd.choice(VOCABULARY) + rnd.choice(["", "", "s", "ly", ",", "."]) + rnd.choice(["", "", "er"]) for _ in range(words)]
    return " ".join(w + ("\n" if rnd.random() < 0.05 else "") for w in made)


def texts() -> list[str | None]:
    long = prose(1, 900)
    passage = prose(2, 120)  # some 700 bytes that several texts share
    near = long.split(" ")
    near[450] = "changed"
    return [
        None,
        "",
        " \n\t ",
        "one",
        long,
        long,
        " ".join(near),
        prose(3, 300) + " " + passage + " " + prose(4, 300),
        passage,
        prose(5, 40) + passage[20:] + prose(6, 40),
        "ab" * 900,
        "x" * 1500,
        "# * $ " * 60,
        prose(7, 30) * 6,
        "日本語のテキスト ﬁ 😀 " * 30,
        prose(8, 9000),
    ]


def documents(spark, extra: bool = False):
    """The texts as documents; with repeated rows and clashing columns if asked for."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts())]
    if not extra:
        return spark.createDataFrame(rows, DOC_SCHEMA)
    names = "fingerprint anchor kept ids spans n_tokens n_hit items host path text_2 value run _x".split()
    rows = [(*r, *["own"] * len(names)) for r in [*rows, rows[4], (None, texts()[4], None, None, None), (None, None, None, None, None)]]
    return spark.createDataFrame(rows, DOC_SCHEMA + "".join(f", {n} string" for n in names))
