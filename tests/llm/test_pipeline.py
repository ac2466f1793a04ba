"""The corpus pipeline on small tables, and on an empty one."""

import corpus_pipeline
from loadflex.llm.corpus import read_documents


def test_stages_pass_on_documents(spark, sf001):
    docs = read_documents(spark, sf001)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_empty_table(spark, sf001):
    docs = read_documents(spark, sf001).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0
