import json

import pytest
from pyspark.sql import functions as F

from signalworks.plans import posts, posts_sql
from tests.oracle import assert_same, rows_of

TABLES = ["posts", "lexicon"]

CASES = [
    (posts.run_sentiment, posts_sql.POST_SENTIMENT_SQL),
    (posts.run_sentiment_compat, posts_sql.POST_SENTIMENT_COMPAT_SQL),
    (posts.run_lexicon_lookup, posts_sql.LEXICON_LOOKUP_SQL),
    (posts.run_hashtag_counts, posts_sql.HASHTAG_COUNTS_SQL),
    (posts.run_hashtags_top, posts_sql.HASHTAGS_TOP_SQL),
    (posts.run_hashtags_least, posts_sql.HASHTAGS_LEAST_SQL),
    (posts.run_top_retweets, posts_sql.TOP_RETWEETS_SQL),
    (posts.run_track_filter, posts_sql.POST_TRACK_FILTER_SQL),
    (posts.run_token_lengths, posts_sql.TOKEN_LENGTHS_SQL),
    (posts.run_user_names, posts_sql.POST_USER_NAMES_SQL),
    (posts.run_json_scan, posts_sql.POSTS_JSON_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir, TABLES)


def test_odd_rows_match_sql(spark, data_root):
    # Lexicon lookup does not depend on which copy of a repeated post id is kept.
    odd = f"{data_root}/odd"
    assert_same(posts.run_lexicon_lookup(spark, odd), posts_sql.LEXICON_LOOKUP_SQL, odd, TABLES)


def test_odd_rows_keep_one_row_per_post(spark, data_root):
    out = posts.run_sentiment(spark, f"{data_root}/odd")
    assert out.count() == out.select("id").distinct().count() > 0


def _posts(spark, texts):
    rows = [(i, t, "Tue Mar 05 14:07:09 +0000 2024", str(1709647629000 + i), "en", 0, (1, "u", "u", 1), None, None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, posts.POST_SCHEMA)


def _lexicon(spark):
    rows = [("superb", 5), ("good", 3), ("fine", 1), ("slow", -1), ("bad", -3), ("awful", -4), ("not good", -2)]
    return spark.createDataFrame(rows, "word string, score int")


@pytest.mark.parametrize(
    "text,default,compat",
    [
        ("Good good bad", 3, 3),
        ("superb day", 5, 0),
        ("so good! not good today", 3, 3),
        ("line\nbreak good\tfine", 4, 0),
        ("", 0, 0),
    ],
)
def test_sentiment_rules(spark, text, default, compat):
    p, lex = _posts(spark, [text]), _lexicon(spark)
    assert posts.sentiment(p, lex).collect()[0].sentiment == default
    assert posts.sentiment(p, lex, compat=True).collect()[0].sentiment == compat


def test_hashtag_rules(spark):
    p = _posts(spark, ["#a x #B! #c", "go\n#one #two\nNow end", "# #café #Topic1 #topic1"])
    got = dict(rows_of(posts.hashtag_counts(p)))
    assert got == {"a": 1, "B": 1, "c": 1, "one": 1, "two": 1, "caf": 1, "Topic1": 1, "topic1": 1}


def test_track_filter_matches_whole_words(spark):
    p = _posts(spark, ["#Topic3!", "topic30", "about SPARK_TIPS.", "data eng", None])
    assert sorted(r.text for r in posts.track_filter(p).collect()) == ["#Topic3!", "about SPARK_TIPS."]


def test_archive_round_trip_and_replace(spark, tmp_path):
    # Texts with quotes, a backslash, an emoji and a line break are made up for the test.
    p = _posts(spark, ['quote " and \\ and emoji 🙂\nnew line', "plain"])
    root = str(tmp_path / "archive")
    posts.archive_posts(p, root, parts=4)
    got = {r.id: json.loads(r.json) for r in posts.read_archive(spark, root).collect()}
    assert got[0]["text"] == 'quote " and \\ and emoji 🙂\nnew line'
    again = p.withColumn("text", F.when(F.col("id") == 1, F.lit("edited")).otherwise(F.col("text"))).filter("id = 1")
    posts.archive_posts(again, root, parts=4)
    rows = posts.read_archive(spark, root).collect()
    assert sorted(r.id for r in rows) == [0, 1]
    assert {r.id: json.loads(r.json)["text"] for r in rows}[1] == "edited"
    assert {r.id: json.loads(r.json)["text"] for r in rows}[0] == got[0]["text"]


def test_archive_parses_back_to_same_values(spark, sf_dir):
    raw = posts.run_archive(spark, sf_dir)
    parsed = raw.select(F.from_json("json", posts.POST_SCHEMA).alias("p")).select("p.*")
    want = spark.read.parquet(f"{sf_dir}/posts.parquet").dropDuplicates(["id"])
    assert raw.count() == want.count()
    assert parsed.exceptAll(want.select(*posts.POST_FIELDS)).count() == 0


def test_hashtag_compat_reproduces_printed_row_tokens(spark):
    p = _posts(spark, ["#a x #B! #c", "go\n#one #two\nNow end"])
    assert dict(rows_of(posts.hashtag_counts(p, compat=True))) == {"B": 1, "c": 1, "twoNow": 1}


def test_newest_copy_is_chosen_before_it_is_tested(spark):
    from signalworks.plans.posts import POST_SCHEMA

    repost = (9, "original", 50)
    rows = [
        (1, "about topic3", "x", "1000", "en", 0, None, None, repost),
        (1, "about nothing", "x", "2000", "en", 0, None, None, None),
        (2, "nothing", "x", "1000", "en", 0, None, None, None),
        (2, "Topic3!", "x", "2000", "en", 0, None, None, repost),
    ]
    table = spark.createDataFrame(rows, POST_SCHEMA)
    assert [tuple(r) for r in posts.track_filter(table).collect()] == [(2, "Topic3!")]
    assert [tuple(r) for r in posts.top_retweets(table).collect()] == [(2, 50, "Topic3!")]
