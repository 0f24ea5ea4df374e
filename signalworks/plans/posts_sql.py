"""Check SQL (DuckDB dialect) stating what the batch post reports return, used by the tests."""

_POSTS = "WITH p AS (SELECT DISTINCT ON (id) * FROM posts WHERE text IS NOT NULL)\n"


def _sentiment(tokens: str) -> str:
    return _POSTS + f""",
t AS (SELECT id, unnest({tokens}) AS tok FROM p)
SELECT p.id, coalesce(sum(l.score), 0)::BIGINT AS sentiment, p.text
FROM p LEFT JOIN t ON p.id = t.id LEFT JOIN lexicon l ON lower(t.tok) = l.word
GROUP BY p.id, p.text
"""


POST_SENTIMENT_SQL = _sentiment(r"list_filter(string_split_regex(text, '\s+'), lambda x: x <> '')")
POST_SENTIMENT_COMPAT_SQL = _sentiment("string_split('[' || text || ']', ' ')")

LEXICON_LOOKUP_SQL = r"""
WITH w AS (SELECT DISTINCT unnest(list_filter(string_split_regex(lower(text), '\s+'), lambda x: x <> '')) AS word
           FROM posts WHERE text IS NOT NULL)
SELECT w.word, l.score FROM w LEFT JOIN lexicon l ON w.word = l.word
"""

_TAGS = _POSTS + r""",
t AS (SELECT unnest(list_filter(string_split_regex(text, '\s+'), lambda x: x <> '')) AS tok FROM p),
h AS (SELECT regexp_replace(tok, '[^A-Za-z0-9]', '', 'g') AS hashtag FROM t WHERE starts_with(tok, '#'))
"""
HASHTAG_COUNTS_SQL = _TAGS + "SELECT hashtag, count(*)::BIGINT AS occurrences FROM h WHERE hashtag <> '' GROUP BY 1"
HASHTAGS_TOP_SQL = HASHTAG_COUNTS_SQL + " ORDER BY 2 DESC, 1 LIMIT 5"
HASHTAGS_LEAST_SQL = HASHTAG_COUNTS_SQL + " ORDER BY 2 ASC, 1 LIMIT 5"

TOP_RETWEETS_SQL = _POSTS + (
    "SELECT id, retweeted_status.retweet_count AS retweet_count, text FROM p "
    "WHERE retweeted_status IS NOT NULL ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10"
)
POST_TRACK_FILTER_SQL = _POSTS + (
    r"SELECT id, text FROM p WHERE list_has_any(string_split_regex(lower(text), '[^\p{L}\p{Nd}_]+'), "
    "['topic3', 'spark_tips', 'dataeng'])"
)
TOKEN_LENGTHS_SQL = _POSTS + (
    ", t AS (SELECT unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS token FROM p) "
    "SELECT token, length(token)::INTEGER AS length FROM t"
)
POST_USER_NAMES_SQL = "SELECT DISTINCT ON (id) id, \"user\".name AS user_name FROM posts ORDER BY id LIMIT 10"
POSTS_JSON_SCAN_SQL = (
    "SELECT DISTINCT ON (id) id, text, timestamp_ms, \"user\".screen_name AS screen_name, "
    "retweeted_status.id AS retweeted_id FROM posts "
    "ORDER BY id, timestamp_ms::BIGINT DESC, posts.text DESC NULLS LAST"
)
