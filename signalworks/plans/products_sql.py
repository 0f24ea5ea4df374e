"""Check SQL (DuckDB dialect) stating what the catalogue reports return, used by the tests."""

_CRLF = "chr(13) || chr(10)"

_RECORDS = f"""
WITH b AS (SELECT DISTINCT block FROM product_blocks),
r AS (SELECT string_split(block, {_CRLF}) AS lines FROM b),
k AS (SELECT lines FROM r WHERE len(list_filter(lines, lambda l: starts_with(l, 'Id:'))) > 0),
f AS (SELECT lines,
             list_filter(lines, lambda l: starts_with(l, 'Id:'))[1] AS id_line,
             list_filter(lines, lambda l: starts_with(ltrim(l), 'ASIN:'))[1] AS asin_line,
             list_filter(lines, lambda l: starts_with(ltrim(l), 'title:'))[1] AS title_line,
             list_filter(lines, lambda l: starts_with(ltrim(l), 'group:'))[1] AS group_line,
             list_filter(lines, lambda l: starts_with(ltrim(l), 'salesrank:'))[1] AS rank_line,
             list_filter(lines, lambda l: starts_with(ltrim(l), 'similar:'))[1] AS similar_line
      FROM k),
p AS (SELECT CASE WHEN regexp_matches(trim(substr(id_line, 4)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(id_line, 4)) AS BIGINT) END AS id,
             trim(substr(ltrim(asin_line), 6)) AS asin,
             trim(substr(ltrim(title_line), 7)) AS title,
             trim(substr(ltrim(group_line), 7)) AS product_group,
             CASE WHEN regexp_matches(trim(substr(ltrim(rank_line), 11)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(substr(ltrim(rank_line), 11)) AS BIGINT) END AS salesrank,
             list_filter(string_split_regex(trim(substr(ltrim(similar_line), 9)), '\\s+'), lambda x: x <> '') AS sim
      FROM f)
"""

PRODUCT_ITEMS_SQL = _RECORDS + "SELECT id, asin, title, product_group, salesrank FROM p"
PRODUCT_SIMILAR_SQL = _RECORDS + "SELECT id, unnest(sim[2:]) AS similar_asin FROM p WHERE len(sim) > 1"
PARAGRAPH_WORD_COUNT_SQL = (
    "SELECT word, count(*)::BIGINT AS occurrences FROM (SELECT unnest(list_filter(string_split_regex(block, '\\s+'), "
    "lambda x: x <> '')) AS word FROM product_blocks) GROUP BY word"
)
WORD_COUNT_SQL = f"""
WITH l AS (SELECT unnest(string_split(block, {_CRLF})) AS line FROM product_blocks)
SELECT word, count(*)::BIGINT AS occurrences
FROM (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM l) GROUP BY word
"""
CATEGORY_REPORT_SQL = f"""
WITH l AS (
  SELECT row_number() OVER () AS r, ln
  FROM (SELECT DISTINCT string_split(block, {_CRLF}) AS ln FROM product_blocks)
  WHERE len(list_filter(ln, lambda x: starts_with(x, 'Id:'))) > 0),
s AS (
  SELECT r, ln, list_position(list_transform(ln, lambda x: starts_with(ltrim(x, ' '), 'categories:')), true) AS c,
         list_position(list_transform(ln, lambda x: starts_with(ltrim(x, ' '), 'reviews:')), true) AS v FROM l),
reviews AS (
  SELECT r, count(*) AS n, sum(TRY_CAST(regexp_extract(x, 'rating:\\s*([0-9]+)', 1) AS BIGINT)) AS stars,
         count(TRY_CAST(regexp_extract(x, 'rating:\\s*([0-9]+)', 1) AS BIGINT)) AS rated
  FROM (SELECT r, unnest(ln[v + 1:]) AS x FROM s WHERE v > 0) WHERE contains(x, 'rating:') GROUP BY r),
parts AS (
  SELECT r, string_split(trim(x, ' '), '|') AS p
  FROM (SELECT r, unnest(ln[c + 1:]) AS x FROM s WHERE c > 0) WHERE starts_with(ltrim(x, ' '), '|')),
named AS (
  SELECT DISTINCT r, array_to_string(p[:k], '|') AS category, (k - 1)::INT AS depth
  FROM (SELECT r, p, unnest(range(2, len(p) + 1)) AS k FROM parts))
SELECT category, depth, count(*) AS products, coalesce(sum(n), 0)::BIGINT AS reviews, sum(stars) / sum(rated) AS avg_rating
FROM named LEFT JOIN reviews USING (r) GROUP BY category, depth
"""
