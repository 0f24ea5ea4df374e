import uuid

from signalworks.sources import delimited, tables, text
from tests.oracle import rows_of


def test_lexicon_scan(spark, tmp_path):
    p = tmp_path / "lexicon.txt"
    p.write_text("good\t3\nnot good\t-2\nbad\t-3\n")
    assert rows_of(delimited.scan_lexicon(spark, str(p))) == [("bad", -3), ("good", 3), ("not good", -2)]


def test_plain_and_tuple_sinks(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b c", 2)], "w string, n bigint")
    out = delimited.sink_delimited(df, str(tmp_path / "tsv"))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a\t1", "b c\t2"]
    delimited.sink_delimited(df.limit(1), out)
    assert spark.read.text(out).count() == 1
    out2 = delimited.sink_tuple_text(df, str(tmp_path / "tuples"))
    assert sorted(r.value for r in spark.read.text(out2).collect()) == ["(a,1)", "(b c,2)"]


def test_paragraphs_and_lines(spark, tmp_path):
    p = tmp_path / "lf.txt"
    p.write_text("rec one\nline two\n\nrec two\n\nrec three")
    assert [r.value for r in text.scan_paragraphs(spark, str(p), sep="\n\n").collect()] == ["rec one\nline two", "rec two", "rec three"]
    assert text.scan_text_lines(spark, str(p)).count() == 6


def test_table_create_load_and_overwrite(spark, tmp_path):
    name = f"kv_{uuid.uuid4().hex[:8]}"
    tables.create_table_if_absent(spark, name, "key INT, value STRING", str(tmp_path / "kv"))
    tables.create_table_if_absent(spark, name, "key INT, value STRING", str(tmp_path / "kv"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string")
    tables.table_load(df, name)
    assert tables.table_load(df, name).count() == 4
    src = f"{name}_src"
    df.createOrReplaceTempView(src)
    out = tables.table_insert_overwrite(spark, name, f"SELECT key + 10, upper(value) FROM {src}")
    assert rows_of(out) == [(11, "A"), (12, "B")]


def test_sql_over_views_binds_parameters(spark):
    df = spark.createDataFrame([("5550300001", "2024-01-01 00:00:00", "2024-01-01 01:00:05")], "calling string, s string, e string")
    out = tables.sql_over_views(
        spark,
        "SELECT calling, format_hms(call_seconds(s, e)) AS d FROM calls_view WHERE substr(calling, 1, 5) = :p",
        {"calls_view": df},
        {"p": "55503"},
    )
    assert rows_of(out) == [("5550300001", "01:00:05")]


def test_tuple_lines_stay_whole(spark, tmp_path):
    rows = spark.createDataFrame([("a\r\nb", 1), ("c", 2)], "x string, n int")
    delimited.sink_tuple_text(rows, str(tmp_path / "t"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "t")).collect()) == ["(a\\r\\nb,1)", "(c,2)"]
