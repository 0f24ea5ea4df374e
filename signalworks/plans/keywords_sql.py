"""Check SQL (DuckDB dialect) stating what the keyword reports return, used by the tests."""

_COLS = [
    "project_id", "project_name", "base_location", "project_manager", "description",
    "mail_id", "comment", "contact_number", "swon_no", "no_members",
]
_KW = "(VALUES ('Velmora'), ('Kestrel Bay'), ('TELECOM'), ('ENERGY'), ('Orlan Teska'), ('Quarrystone'), ('velmora'), ('HEALTH'), ('Port Anselm')) kw(k)"
_FIELDS = "WITH f AS (SELECT unnest([" + ", ".join(_COLS) + "]) AS field FROM projects)\n"

KEYWORD_COUNTS_SQL = _FIELDS + f"SELECT k AS keyword, count(*)::BIGINT AS occurrences FROM f, {_KW} WHERE trim(field) = k GROUP BY k"
KEYWORD_COUNTS_CONTAINS_SQL = (
    _FIELDS + f"SELECT k AS keyword, count(*)::BIGINT AS occurrences FROM f, {_KW} WHERE contains(field, k) GROUP BY k"
)
KEYWORD_COUNT_SINGLE_SQL = _FIELDS + (
    "SELECT 'TELECOM' AS keyword, count(*) FILTER (WHERE trim(field) = 'TELECOM')::BIGINT AS occurrences FROM f"
)
KEYWORD_MATCHING_ROWS_SQL = (
    "SELECT * FROM projects WHERE "
    + " OR ".join(f"trim({c}) IN (SELECT k FROM {_KW})" for c in _COLS)
)
