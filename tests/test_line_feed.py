from signalworks.streaming import line_feed
from tests.oracle import rows_of


def test_feed_resumes_without_loss_or_repeats(spark, tmp_path):
    feed, work = tmp_path / "feed", str(tmp_path / "work")
    lines = [f"line {i}" for i in range(2500)]

    def land():
        return line_feed.land_feed(line_feed.stream_line_feed(spark, str(feed), max_files=1), work)

    for name, part in (("f1", lines[:1000]), ("f2", lines[1000:1700])):
        spark.createDataFrame([(x,) for x in part], "value string").coalesce(1).write.parquet(str(feed / name))
    assert land().count() == 1700
    spark.createDataFrame([(x,) for x in lines[1700:]], "value string").coalesce(1).write.parquet(str(feed / "f3"))
    landed = land().collect()
    assert sorted(r.value for r in landed) == sorted(lines)
    assert len({(r.file, r.offset) for r in landed}) == 2500
    assert land().count() == 2500


def test_feed_over_log_lines(spark, sf_dir):
    landed = line_feed.run_line_feed(spark, sf_dir)
    want = spark.read.parquet(f"{sf_dir}/log_lines.parquet")
    assert landed.count() == want.count()
    assert landed.select("value").exceptAll(want.select("line")).count() == 0


def test_batch_read_equals_streamed_lines(spark, sf_dir, tmp_path):
    where = {"column": "line", "glob": "log_lines.parquet"}
    streamed = line_feed.land_feed(line_feed.stream_line_feed(spark, sf_dir, **where), str(tmp_path / "w"))
    assert rows_of(line_feed.read_line_feed(spark, sf_dir, **where)) == rows_of(streamed)
