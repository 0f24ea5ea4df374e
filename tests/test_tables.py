import pytest

from signalworks.plans import grids, tables, tables_sql
from tests.oracle import assert_same, rows_of

CASES = [
    (tables.run_goods_with_company, tables_sql.GOODS_WITH_COMPANY_SQL, ["company_goods", "companies"]),
    (tables.run_member_age_scores, tables_sql.MEMBER_AGE_SCORES_SQL, ["member_ages", "member_scores"]),
    (tables.run_keyed_table_load, tables_sql.KEYED_TABLE_LOAD_SQL, ["keyed_puts"]),
    (tables.run_keyed_insert_overwrite, tables_sql.KEYED_INSERT_OVERWRITE_SQL, ["keyed_puts"]),
    (tables.run_keyed_cells, tables_sql.KEYED_CELLS_SQL, ["keyed_puts"]),
    (tables.run_keyed_upsert_latest, tables_sql.KEYED_UPSERT_LATEST_SQL, ["keyed_puts"]),
    (tables.run_keyed_load_job, tables_sql.KEYED_LOAD_JOB_SQL, ["keyed_puts"]),
    (tables.run_keyed_store_rows, tables_sql.KEYED_STORE_ROWS_SQL, ["keyed_puts"]),
    (grids.run_elementwise_max, tables_sql.GRID_ELEMENTWISE_MAX_SQL, ["matrix_rows"]),
    (grids.run_elementwise_max_floor, tables_sql.GRID_ELEMENTWISE_MAX_FLOOR_SQL, ["matrix_rows"]),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,names", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, where, job, sql, names):
    d = f"{data_root}/{where}"
    assert_same(job(spark, d), sql, d, names)


def test_upsert_updates_win_ties_and_nulls_write_nothing(spark):
    base = spark.createDataFrame([(1, "old", 5, None, 10), (2, "keep", 1, 1, 10)], tables.KEYED_DDL)
    upd = spark.createDataFrame([(1, None, 6, 7, 10), (1, "new", None, None, 9)], tables.KEYED_DDL)
    got = rows_of(tables.keyed_upsert(base, upd, ["key"], "version", ["value1", "value2", "value3"]))
    assert got == [(1, "old", 6, 7, 10), (2, "keep", 1, 1, 10)]


def test_store_put_replaces_cells_and_keeps_other_keys(spark, tmp_path):
    root = str(tmp_path / "store")
    first = spark.createDataFrame([("1", "a", "b", "x", 1), ("2", "a", "b", "y", 1)], "row_key string, family string, qualifier string, value string, version bigint")
    tables.store_put(spark, root, first)
    second = spark.createDataFrame([("1", "a", "b", "z", 2), ("1", "a", "c", "w", 1)], first.schema)
    tables.store_put(spark, root, second)
    got = rows_of(tables.read_store(spark, root).select("row_key", "qualifier", "value"))
    assert got == [("1", "b", "z"), ("1", "c", "w"), ("2", "b", "y")]
    older = spark.createDataFrame([("1", "a", "b", "old", 1)], first.schema)
    tables.store_put(spark, root, older)
    assert ("1", "b", "z") in rows_of(tables.read_store(spark, root).select("row_key", "qualifier", "value"))


def test_store_put_leaves_earlier_files_alone(spark, tmp_path):
    root = tmp_path / "store"
    cells = spark.range(200).selectExpr("cast(id as string) as row_key", "'a' as family", "'b' as qualifier", "'x' as value", "1L as version")
    tables.store_put(spark, str(root), cells)
    before = {f: f.stat().st_mtime_ns for f in root.glob("*.parquet")}
    tables.store_put(spark, str(root), cells.limit(1).selectExpr("row_key", "family", "qualifier", "'y' as value", "2L as version"))
    after = {f: f.stat().st_mtime_ns for f in root.glob("*.parquet")}
    assert before.items() < after.items()
    store = tables.read_store(spark, str(root))
    assert store.count() == 200 and store.filter("value = 'y'").count() == 1


def test_mapping_parse():
    assert tables.parse_mapping(":key,a:b,a:c,d:e") == (0, [(1, "a", "b"), (2, "a", "c"), (3, "d", "e")])


def test_matrix_max_with_floor(spark):
    df = spark.createDataFrame([([[1, -2], [3, 4]],), ([[0, 5], [-1, None]],)], "matrix array<array<int>>")
    got = rows_of(grids.matrix_max(df, floor=1))
    assert got == [(0, 0, 1), (0, 1, 5), (1, 0, 3), (1, 1, 4)]


def test_cells_of_two_families_stay_apart(spark):
    cells = spark.createDataFrame([("k", "a", "b", "1"), ("k", "d", "b", "2")], "row_key string, family string, qualifier string, value string")
    assert [tuple(r) for r in tables.cells_to_rows(cells, ["a:b", "d:b"]).collect()] == [("k", "1", "2")]


def test_store_scan_has_no_replaced_cells(spark, tmp_path):
    schema = "row_key string, family string, qualifier string, value string, version long"
    for version in (1, 2):
        tables.store_put(spark, str(tmp_path), spark.createDataFrame([("k", "a", "b", f"v{version}", version)], schema))
    assert [r.value for r in tables.read_store(spark, str(tmp_path)).collect()] == ["v2"]


def test_archive_keeps_one_line_per_hot_id(spark, tmp_path):
    from signalworks.plans import posts

    rows = [(1, "same", "c", "1", "en", 0, (1, "u", "u", 1), None, None)] * 50 + [(2, "x", "c", "2", "en", 0, (1, "u", "u", 1), None, None)]
    df = spark.createDataFrame(rows, posts.POST_SCHEMA).repartition(4)
    out = posts.read_archive(spark, posts.archive_posts(df, str(tmp_path / "a")))
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_member_files_with_short_rows_and_bad_numbers(spark, tmp_path):
    # Names and numbers are made up for this test.
    (tmp_path / "ages.csv").write_text('name,age\nann,31\nbob\n"lee, jo",x7\nann,40\n')
    (tmp_path / "scores.csv").write_text('name,score\nann,5\nbob,n/a\n"lee, jo",9\nzoe,1\n')
    got = tables.member_file_scores(spark, str(tmp_path / "ages.csv"), str(tmp_path / "scores.csv"))
    assert {tuple(r) for r in got.collect()} == {("ann", 31, 5), ("ann", 40, 5), ("bob", None, None), ("lee, jo", None, 9)}


def test_archive_replaces_only_partitions_with_new_posts(spark, tmp_path):
    from signalworks.plans import posts

    rows = [(i, "old", "c", "1", "en", 0, (1, "u", "u", 1), None, None) for i in range(200)]
    table = spark.createDataFrame(rows, posts.POST_SCHEMA)
    posts.archive_posts(table, str(tmp_path / "a"), parts=8)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "a").rglob("part-*.txt")}
    posts.archive_posts(table.filter("id = 7").withColumn("text", posts.F.lit("new")), str(tmp_path / "a"), parts=8)
    same = [f for f, t in before.items() if f.exists() and f.stat().st_mtime_ns == t]
    assert len({f.parent for f in same}) == 7
    texts = {r.id: r.json for r in posts.read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(texts) == 200 and [i for i, t in texts.items() if '"text":"new"' in t] == [7]


def test_an_empty_put_leaves_a_readable_store(spark, tmp_path):
    root, none = str(tmp_path / "store"), spark.createDataFrame([], tables.CELL_SCHEMA)
    tables.store_put(spark, root, none)
    assert tables.read_store(spark, root).count() == 0
    one = spark.createDataFrame([("1", "a", "b", "x", 1)], tables.CELL_SCHEMA)
    for cells in (one, none):
        tables.store_put(spark, root, cells)
        assert rows_of(tables.read_store(spark, root)) == [("1", "a", "b", "x", 1)]
