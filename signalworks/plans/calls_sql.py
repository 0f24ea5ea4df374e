"""Check SQL (DuckDB dialect) stating what the call reports return, used to test them.

Each constant reads the raw ``call_records`` view and is independent of the Spark code.
"""

# Distinct calls with provider, forwarded flag, day and seconds; shared by the reports below.
_CALLS = """
WITH d AS (SELECT DISTINCT * FROM call_records),
c AS (
  SELECT call_id, calling, substr(calling, 1, 5) AS provider,
         (original_called IS NOT NULL AND final_called IS NOT NULL AND original_called <> final_called) AS fwd,
         try_strptime(called_date, '%Y-%m-%d')::DATE AS day,
         CASE WHEN date_diff('second', try_strptime(start_time, '%Y-%m-%d %H:%M:%S'),
                             try_strptime(end_time, '%Y-%m-%d %H:%M:%S')) >= 0
              THEN date_diff('second', try_strptime(start_time, '%Y-%m-%d %H:%M:%S'),
                             try_strptime(end_time, '%Y-%m-%d %H:%M:%S')) END::BIGINT AS secs
  FROM d)
"""

_HMS = "printf('%02d:%02d:%02d', {s} // 3600, ({s} % 3600) // 60, {s} % 60)"


def _summary(keys: str, where: str = "TRUE", calls: bool = True) -> str:
    tot = "coalesce(sum(secs), 0)::BIGINT"
    count = "count(*)::BIGINT AS total_calls, " if calls else ""
    return (
        _CALLS
        + f"SELECT {keys}, {count}{tot} AS total_seconds, {_HMS.format(s=tot)} AS total_duration "
        + f"FROM c WHERE calling IS NOT NULL AND {where} GROUP BY ALL"
    )


PROVIDER_SUMMARY_SQL = _summary("provider")
PROVIDER_SUMMARY_2024_SQL = _summary("provider", "year(day) = 2024")
MONTHLY_PROVIDER_SUMMARY_SQL = _summary("strftime(day, '%Y-%m') AS period, provider", "day IS NOT NULL")
YEARLY_PROVIDER_SUMMARY_SQL = _summary("strftime(day, '%Y') AS period, provider", "day IS NOT NULL")
DAILY_PROVIDER_SUMMARY_SQL = _summary("strftime(day, '%Y-%m-%d') AS period, provider", "day IS NOT NULL")
RANGE_SUMMARY_SQL = _summary("strftime(day, '%Y-%m') AS period, provider", "day BETWEEN '2023-02-15' AND '2024-11-14'")
CONSUMER_SUMMARY_SQL = _summary("calling AS phone_number", "provider = '55503'", calls=False)
FORWARDED_PROVIDER_SUMMARY_SQL = _summary("provider", "fwd")
FORWARDED_CONSUMER_SUMMARY_SQL = _summary("calling AS phone_number", "provider = '55503' AND fwd")

TOP_CALLERS_SQL = (
    _CALLS
    + "SELECT calling AS phone_number, count(*)::BIGINT AS call_count FROM c "
    + "WHERE provider = '55503' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
TOP_FORWARDED_CALLERS_SQL = (
    _CALLS
    + "SELECT calling AS phone_number, count(*)::BIGINT AS call_count FROM c "
    + "WHERE provider = '55503' AND fwd GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
CALL_DURATIONS_SQL = (
    _CALLS + "SELECT call_id, provider, secs AS seconds, " + _HMS.format(s="secs") + " AS duration FROM c"
)
FORWARDED_SHARE_SQL = (
    _CALLS
    + "SELECT provider, count(*)::BIGINT AS total_calls, count(*) FILTER (WHERE fwd)::BIGINT AS forwarded_calls, "
    + "(count(*) FILTER (WHERE fwd))::DOUBLE / count(*) AS forwarded_share FROM c WHERE calling IS NOT NULL GROUP BY 1"
)
INVALID_CALLS_SQL = """
WITH d AS (SELECT DISTINCT * FROM call_records),
t AS (SELECT call_id, calling, called_date,
             try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS s,
             try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS e FROM d)
SELECT call_id, CASE WHEN calling IS NULL THEN 'no_caller' WHEN s IS NULL THEN 'bad_start'
                     WHEN e IS NULL THEN 'bad_end' WHEN e < s THEN 'negative'
                     WHEN try_strptime(called_date, '%Y-%m-%d') IS NULL THEN 'no_date' END AS reason
FROM t WHERE reason IS NOT NULL
"""
DURATION_TEXT_SUM_SQL = (
    _CALLS
    + "SELECT strftime(day, '%Y-%m-%d') AS called_date, coalesce(sum(secs), 0)::BIGINT AS total_seconds, "
    + _HMS.format(s="coalesce(sum(secs), 0)::BIGINT")
    + " AS total_duration FROM c WHERE day IS NOT NULL GROUP BY 1"
)
TYPED_CALLS_SQL = """
SELECT DISTINCT call_id, orig_leg_id, dest_leg_id, calling, original_called, final_called,
       try_strptime(called_date, '%Y-%m-%d')::DATE AS called_date,
       try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS end_time,
       last_redirect, orig_cause, dest_cause, orig_payload, orig_bandwidth, dest_payload, dest_bandwidth
FROM call_records
"""

_TOTALS = "count(*)::BIGINT AS total_calls, coalesce(sum(secs), 0)::BIGINT AS total_seconds, " + _HMS.format(
    s="coalesce(sum(secs), 0)::BIGINT"
) + " AS total_duration"
SQL_REPORTS_SQL = (
    _CALLS
    + f"SELECT 'provider' AS report, provider AS key, {_TOTALS} FROM c WHERE calling IS NOT NULL GROUP BY provider "
    + f"UNION ALL SELECT 'provider_year', provider, {_TOTALS} FROM c WHERE calling IS NOT NULL AND year(day) = 2024 GROUP BY provider "
    + f"UNION ALL SELECT 'consumer', calling, {_TOTALS} FROM c WHERE provider = '55503' GROUP BY calling "
    + f"UNION ALL SELECT 'forwarded', provider, {_TOTALS} FROM c WHERE calling IS NOT NULL AND fwd GROUP BY provider"
)
