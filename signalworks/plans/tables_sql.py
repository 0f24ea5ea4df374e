"""Check SQL (DuckDB dialect) stating what the table, keyed-store and grid jobs return."""

GOODS_WITH_COMPANY_SQL = """
SELECT g.id, g.name AS goods_name, g.unit, g.company_id, c.name AS company_name, c.city
FROM company_goods g JOIN companies c ON g.company_id = c.company_id
"""

_INT = "CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}) AS INTEGER) END"
MEMBER_AGE_SCORES_SQL = f"""
SELECT a.name, {_INT.format(c='a.age')} AS age, {_INT.format(c='s.score')} AS score
FROM member_ages a JOIN member_scores s ON a.name = s.name
"""

KEYED_TABLE_LOAD_SQL = "SELECT key, value1, value2, value3, version FROM keyed_puts UNION ALL SELECT key, value1, value2, value3, version FROM keyed_puts"
KEYED_INSERT_OVERWRITE_SQL = "SELECT key, value1, CAST(value2 AS VARCHAR) AS value2, value3 FROM keyed_puts"

_CELLS = """
WITH p AS (SELECT DISTINCT key, value1, value2, value3, version FROM keyed_puts),
c AS (SELECT CAST(key AS VARCHAR) AS row_key, 'a' AS family, 'b' AS qualifier, value1 AS value, version FROM p WHERE value1 IS NOT NULL
      UNION ALL SELECT CAST(key AS VARCHAR), 'a', 'c', CAST(value2 AS VARCHAR), version FROM p WHERE value2 IS NOT NULL
      UNION ALL SELECT CAST(key AS VARCHAR), 'd', 'e', CAST(value3 AS VARCHAR), version FROM p WHERE value3 IS NOT NULL)
"""
KEYED_CELLS_SQL = _CELLS + "SELECT * FROM c"
KEYED_LOAD_JOB_SQL = _CELLS + "SELECT row_key, family, qualifier, arg_max(value, version) AS value FROM c GROUP BY ALL"
KEYED_STORE_ROWS_SQL = _CELLS + """,
l AS (SELECT row_key, qualifier, arg_max(value, version) AS value FROM c GROUP BY ALL)
SELECT row_key, max(value) FILTER (WHERE qualifier = 'b') AS b, max(value) FILTER (WHERE qualifier = 'c') AS c,
       max(value) FILTER (WHERE qualifier = 'e') AS e FROM l GROUP BY row_key
"""
KEYED_UPSERT_LATEST_SQL = """
SELECT key, arg_max(value1, version) FILTER (WHERE value1 IS NOT NULL) AS value1,
       arg_max(value2, version) FILTER (WHERE value2 IS NOT NULL) AS value2,
       arg_max(value3, version) FILTER (WHERE value3 IS NOT NULL) AS value3,
       max(version) AS version
FROM keyed_puts GROUP BY key
"""

GRID_ELEMENTWISE_MAX_SQL = """
WITH e AS (SELECT grid, unnest(generate_series(0, len(cells) - 1)) AS position, cells FROM matrix_rows WHERE len(cells) > 0)
SELECT grid, position::INTEGER AS position, max(cells[position + 1])::INTEGER AS value FROM e GROUP BY ALL
"""
GRID_ELEMENTWISE_MAX_FLOOR_SQL = """
WITH e AS (SELECT grid, unnest(generate_series(0, len(cells) - 1)) AS position, cells FROM matrix_rows WHERE len(cells) > 0)
SELECT grid, position::INTEGER AS position, greatest(coalesce(max(cells[position + 1]), 1), 1)::INTEGER AS value FROM e GROUP BY ALL
"""
