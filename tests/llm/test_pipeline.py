"""All stages in a row, over clean and odd tables."""

import pytest

import corpus_pipeline
from spendlens.llm.tables import table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages(spark, request, folder):
    path = request.getfixturevalue(folder)
    start = table(spark, path, "documents")
    out = corpus_pipeline.run(spark, path)
    assert out.columns[:len(start.columns)] == start.columns
    assert 0 < out.select("doc_id").distinct().count() < start.count()


def test_no_documents(spark, sf0001):
    docs = table(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0
