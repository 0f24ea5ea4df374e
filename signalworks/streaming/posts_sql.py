"""Check SQL (DuckDB dialect) stating what the windowed post reports return, used by the tests.

Windows are computed arithmetically: a post at ``t`` ms lies in the windows starting at
``(t // slide) * slide - k * slide`` for ``k`` below ``length / slide``.
"""


def _windows(length: int, slide: int, distinct: bool) -> str:
    src = "(SELECT DISTINCT ON (id) * FROM posts WHERE text IS NOT NULL)" if distinct else "posts"
    return f"""
WITH p AS (SELECT id, text, retweeted_status, TRY_CAST(timestamp_ms AS BIGINT) AS t FROM {src}),
w AS (SELECT (t // {slide * 1000}) * {slide} - k * {slide} AS window_start, id, text, retweeted_status
      FROM p CROSS JOIN (SELECT unnest(range(0, {length // slide})) AS k) ks WHERE t IS NOT NULL)
"""


_TOK = r"list_filter(string_split_regex(text, '\s+'), lambda x: x <> '')"

STREAM_WORD_COUNT_SQL = _windows(1, 1, False) + (
    f"SELECT window_start, unnest({_TOK}) AS word, 1 AS one FROM w"
)
STREAM_WORD_COUNT_SQL = (
    f"SELECT window_start, word, count(*)::BIGINT AS occurrences FROM ({STREAM_WORD_COUNT_SQL}) x GROUP BY ALL"
)
STREAM_WINDOW_TOKENS_SQL = _windows(30, 10, False) + f"SELECT window_start, unnest({_TOK}) AS token FROM w"
STREAM_WINDOW_TOKEN_COUNT_SQL = _windows(30, 10, False) + (
    f"SELECT window_start, sum(coalesce(len({_TOK}), 0))::BIGINT AS tokens FROM w GROUP BY ALL"
)
STREAM_TRACKED_TEXT_SQL = _windows(30, 2, True) + (
    r"SELECT window_start, id, text FROM w WHERE list_has_any(string_split_regex(lower(text), '[^\p{L}\p{Nd}_]+'), "
    "['topic3', 'spark_tips', 'dataeng'])"
)
STREAM_SENTIMENT_SQL = _windows(60, 30, True) + f""",
t AS (SELECT window_start, id, unnest({_TOK}) AS tok FROM w)
SELECT w.window_start, w.id, coalesce(sum(l.score), 0)::BIGINT AS sentiment, w.text
FROM w LEFT JOIN t ON w.window_start = t.window_start AND w.id = t.id LEFT JOIN lexicon l ON lower(t.tok) = l.word
GROUP BY w.window_start, w.id, w.text
"""
_TAG_COUNTS = _windows(60, 30, True) + f""",
t AS (SELECT window_start, unnest({_TOK}) AS tok FROM w),
h AS (SELECT window_start, regexp_replace(tok, '[^A-Za-z0-9]', '', 'g') AS hashtag FROM t WHERE starts_with(tok, '#')),
c AS (SELECT window_start, hashtag, count(*)::BIGINT AS occurrences FROM h WHERE hashtag <> '' GROUP BY ALL)
"""
STREAM_HASHTAG_RANKS_SQL = _TAG_COUNTS + """
SELECT * FROM (
  SELECT window_start, 'top' AS direction, row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, hashtag)::INTEGER AS rank, hashtag, occurrences FROM c
  UNION ALL
  SELECT window_start, 'least', row_number() OVER (PARTITION BY window_start ORDER BY occurrences ASC, hashtag)::INTEGER, hashtag, occurrences FROM c)
WHERE rank <= 5
"""
STREAM_TOP_RETWEETS_SQL = _windows(60, 30, True) + """
SELECT * FROM (
  SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY retweeted_status.retweet_count DESC NULLS LAST, id)::INTEGER AS rank,
         id, retweeted_status.retweet_count AS retweet_count, text
  FROM w WHERE retweeted_status IS NOT NULL) WHERE rank <= 10
"""
POST_REPORT_STREAM_SQL = _windows(60, 30, True) + f""",
last AS (SELECT max(window_start) AS ws FROM w),
lw AS (SELECT w.* FROM w, last WHERE w.window_start = last.ws),
t AS (SELECT id, unnest({_TOK}) AS tok FROM lw),
s AS (SELECT lw.id, lw.text, coalesce(sum(l.score), 0)::BIGINT AS sentiment FROM lw LEFT JOIN t ON lw.id = t.id
      LEFT JOIN lexicon l ON lower(t.tok) = l.word GROUP BY lw.id, lw.text),
h AS (SELECT regexp_replace(tok, '[^A-Za-z0-9]', '', 'g') AS hashtag FROM t WHERE starts_with(tok, '#')),
c AS (SELECT hashtag, count(*)::BIGINT AS n FROM h WHERE hashtag <> '' GROUP BY ALL)
SELECT 'sentiment' AS report, row_number() OVER (ORDER BY sentiment DESC, id)::INTEGER AS rank, text AS item, sentiment AS value FROM s
UNION ALL SELECT * FROM (SELECT 'top_tags', row_number() OVER (ORDER BY n DESC, hashtag)::INTEGER AS r, hashtag, n FROM c) WHERE r <= 5
UNION ALL SELECT * FROM (SELECT 'least_tags', row_number() OVER (ORDER BY n ASC, hashtag)::INTEGER AS r, hashtag, n FROM c) WHERE r <= 5
UNION ALL SELECT * FROM (SELECT 'retweets', row_number() OVER (ORDER BY retweeted_status.retweet_count DESC NULLS LAST, id)::INTEGER AS r,
                                text, retweeted_status.retweet_count FROM lw WHERE retweeted_status IS NOT NULL) WHERE r <= 10
"""
