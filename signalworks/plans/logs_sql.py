"""Check SQL (DuckDB dialect) stating what the access-log and web-log reports return.

Used by the tests to check the Spark jobs against an independent engine.
"""

_PAT = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'

_ACCESS = f"""
WITH a AS (
  SELECT regexp_extract(line, '{_PAT}', 1) AS ip_address, regexp_extract(line, '{_PAT}', 2) AS client_identd,
         regexp_extract(line, '{_PAT}', 3) AS user_id, regexp_extract(line, '{_PAT}', 4) AS date_time,
         regexp_extract(line, '{_PAT}', 5) AS method, regexp_extract(line, '{_PAT}', 6) AS endpoint,
         regexp_extract(line, '{_PAT}', 7) AS protocol,
         CAST(regexp_extract(line, '{_PAT}', 8) AS INTEGER) AS response_code,
         TRY_CAST(regexp_extract(line, '{_PAT}', 9) AS BIGINT) AS content_size
  FROM log_lines WHERE regexp_matches(line, '{_PAT}'))
"""

ACCESS_LOG_TABLE_SQL = _ACCESS + "SELECT * FROM a"
ACCESS_LOG_REJECTS_SQL = f"SELECT line AS value FROM log_lines WHERE NOT regexp_matches(line, '{_PAT}')"
ACCESS_SIZE_STATS_SQL = _ACCESS + (
    "SELECT (sum(content_size) // count(content_size))::BIGINT AS avg_size, min(content_size) AS min_size, "
    "max(content_size) AS max_size FROM a"
)
ACCESS_STATUS_COUNTS_SQL = _ACCESS + (
    "SELECT response_code, count(*)::BIGINT AS hits FROM a GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100"
)
ACCESS_FREQUENT_IPS_SQL = _ACCESS + (
    "SELECT ip_address, count(*)::BIGINT AS hits FROM a GROUP BY 1 HAVING count(*) > 10 ORDER BY 2 DESC, 1 LIMIT 100"
)
ACCESS_TOP_ENDPOINTS_SQL = _ACCESS + (
    "SELECT endpoint, count(*)::BIGINT AS hits FROM a GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
ACCESS_LOG_ANALYZER_SQL = _ACCESS + """
SELECT 'size' AS report, 'avg' AS item, (sum(content_size) // count(*))::BIGINT AS value FROM a
UNION ALL SELECT 'size', 'min', min(content_size) FROM a
UNION ALL SELECT 'size', 'max', max(content_size) FROM a
UNION ALL SELECT 'status', response_code::VARCHAR, count(*) FROM a GROUP BY response_code
UNION ALL SELECT * FROM (SELECT 'client', ip_address, count(*) FROM a GROUP BY ip_address
                         HAVING count(*) > 10 ORDER BY 3 DESC, 2 LIMIT 100)
UNION ALL SELECT * FROM (SELECT 'endpoint', endpoint, count(*) FROM a GROUP BY endpoint ORDER BY 3 DESC, 2 LIMIT 10)
"""

_WEBLOG = r"""
WITH l AS (SELECT line, string_split(line, '"') AS p FROM log_lines),
f AS (SELECT line, p[2] AS request, p[3] AS after_req, p[4] AS referrer, p[6] AS agent,
             regexp_extract(line, '\[([^\]]*)\]', 1) AS inside
      FROM l WHERE len(p) >= 7),
g AS (SELECT *, NOT contains(request, ' ') AS site,
             CASE WHEN NOT contains(request, ' ') THEN request ELSE referrer END AS source,
             split_part(inside, ':', 1) AS date_text,
             nullif(regexp_extract(inside, '^[^:]*:(\d{2}:\d{2}:\d{2})', 1), '') AS log_time
      FROM f),
w AS (SELECT split_part(source, '/', 1) AS url,
             TRY_CAST(string_split(trim(after_req), ' ')[1] AS INTEGER) AS status,
             split_part(agent, '/', 1) AS browser,
             trim(replace(string_split(string_split(agent, '(')[2], ';')[3], ')', '')) AS os,
             coalesce(try_strptime(date_text, '%Y/%b/%d'), try_strptime(date_text, '%d/%b/%Y'))::DATE AS log_date,
             log_time,
             CASE WHEN site THEN (CASE WHEN contains(request, 'search/keyword=')
                                       THEN nullif(substr(request, instr(request, 'search/keyword=') + 15), '') END)
                  ELSE (CASE WHEN contains(referrer, 'search-keyword=')
                             THEN nullif(substr(referrer, instr(referrer, 'search-keyword=') + 15), '') END) END AS keyword,
             source,
             coalesce(try_strptime(date_text || ' ' || log_time, '%Y/%b/%d %H:%M:%S'),
                      try_strptime(date_text || ' ' || log_time, '%d/%b/%Y %H:%M:%S')) AS ts
      FROM g)
"""

WEBLOG_TABLE_SQL = _WEBLOG + "SELECT url, status, browser, os, log_date, log_time, keyword, source FROM w"
WEBLOG_TABLE_WITH_TIME_SQL = _WEBLOG + (
    "SELECT url, status, browser, os, log_date, log_time, keyword, source, day(ts)::INTEGER AS day, hour(ts)::INTEGER AS hour FROM w"
)


def _top(key: str, where: str, n: int, asc: bool = False) -> str:
    order = "ASC" if asc else "DESC"
    return _WEBLOG + (
        f"SELECT {key}, count(*)::BIGINT AS hits FROM w WHERE {key} IS NOT NULL AND {where} "
        f"GROUP BY 1 ORDER BY 2 {order}, 1 LIMIT {n}"
    )


_DAY = "day(ts) = 5"
_HOUR = "day(ts) = 5 AND hour(ts) = 14"
WEBLOG_TOP_URLS_SQL = _top("url", "TRUE", 10)
WEBLOG_LEAST_URLS_SQL = _top("url", "TRUE", 10, asc=True)
WEBLOG_TOP_URLS_BY_DAY_SQL = _top("url", _DAY, 10)
WEBLOG_TOP_KEYWORDS_BY_DAY_SQL = _top("keyword", _DAY, 10)
WEBLOG_TOP_OS_BY_HOUR_SQL = _top("os", _HOUR, 3)
WEBLOG_TOP_BROWSERS_BY_HOUR_SQL = _top("browser", _HOUR, 3)
WEBLOG_TOP_ERROR_URLS_BY_HOUR_SQL = _top("url", _HOUR + " AND status BETWEEN 400 AND 599", 10)
