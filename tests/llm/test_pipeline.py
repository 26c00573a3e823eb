import corpus_pipeline
from sitecensus.llm.tables import DOCUMENT_COLUMNS


def test_stages_narrow_the_corpus_and_keep_its_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.written(stage(spark, docs, small_dir), name)
        assert out.columns == list(DOCUMENT_COLUMNS) and 0 < out.count() <= docs.count()
        assert out.select("doc_id").distinct().count() == out.count()
        docs = out
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert mixed.count() > 0 and mixed.join(docs, "doc_id", "left_anti").isEmpty()
