from signalworks.plans.posts import POST_SCHEMA
from signalworks.streaming import live
from tests.oracle import rows_of


def _land(spark, folder, name, rows):
    """Land one file of posts made up for the test, given as (epoch second, text)."""
    posts = [{"id": i, "text": text, "timestamp_ms": str(second * 1000)} for i, (second, text) in enumerate(rows)]
    spark.createDataFrame(posts, POST_SCHEMA).coalesce(1).write.parquet(str(folder / name))


def _stream(spark, folder):
    reader = spark.readStream.schema(POST_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1")
    return reader.parquet(str(folder))


def _rows(spark, path):
    return rows_of(spark.read.option("recursiveFileLookup", "true").parquet(str(path)).select("window_start", "word", "occurrences"))


def test_no_posts_give_no_counts(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert live.count_to_end(_stream(spark, tmp_path / "in"), str(tmp_path / "work")).count() == 0
