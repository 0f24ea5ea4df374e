import corpus_pipeline
from signalworks.llm.simhash import MAX_BITS
from tests.llm.rows import documents


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, folder).cache()
        assert 0 < docs.count() <= before and name
        assert docs.columns[:5] == given.columns
    assert MAX_BITS == 3 and docs.count() == corpus_pipeline.run(spark, folder).count() > 0.4 * given.count()


def test_odd_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    given = documents(spark, extra=True)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, given.limit(0), folder).count() == 0
        assert {*given.columns} <= {*stage(spark, given, folder).columns} and stage(spark, given, folder).count() > 0
