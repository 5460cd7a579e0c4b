"""Weights, budgets and order of a source mix."""

import os
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from spendlens.llm.mixing import document_mix, mixed


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "big", 10) for i in range(800)] + [(1000 + i, "mid", 20) for i in range(100)]
    rows += [(2000 + i, None, 7) for i in range(71)] + [(3000, "", 3), (3001, "empty", 0), (3002, "empty", None)]
    return spark.createDataFrame(rows, "doc_id long, source string, n long").repartition(4)


def summed(rows):
    tokens, times = defaultdict(int), Counter()
    for r in rows:
        tokens[r.source or ""] += r.n_tokens
        times[r.doc_id] += 1
    return tokens, times


def test_every_document_is_read_and_repeats_are_limited(spark, docs):
    rows = mixed(docs, F.col("n"), repeats=2.0, block_tokens=300).collect()
    tokens, times = summed(rows)
    assert len(times) == docs.count() and max(times.values()) == 2
    sizes = {"big": 8000, "mid": 2000, "": 500}
    readings = {s: tokens[s] / n for s, n in sizes.items()}
    assert readings["big"] == 1 and readings[""] == pytest.approx(2, abs=0.02)
    alpha = 1 - log(2) / log(16)
    assert readings["mid"] == pytest.approx(4 ** (1 - alpha), abs=0.02)
    assert all(0 <= r.place <= 1 for r in rows)
    half = summed(r for r in rows if r.place < 0.5)[0]
    assert all(half[s] == pytest.approx(tokens[s] / 2, rel=0.15) for s in sizes)


def test_entropy_and_budget(spark, docs):
    rows = mixed(docs, F.col("n"), entropy=1.0, budget=3000, block_tokens=300).collect()
    tokens, times = summed(rows)
    total = sum(tokens.values())
    assert total == pytest.approx(3000, abs=45)
    assert -sum(n / total * log(n / total) for n in tokens.values() if n) == pytest.approx(1.0, abs=0.02)
    assert {r.weight for r in rows if r.source == "empty"} == {0.0}


def test_empty_tables(spark, docs):
    assert mixed(docs.limit(0), F.col("n")).count() == 0
    assert mixed(docs.where("source = 'empty'"), F.col("n")).count() == 2


def test_sources_without_spaces_get_their_share(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, "spaced", "one two three four five " * 40) for i in range(40)]
    rows += [(100 + i, "unspaced", "近年来人工智能技术快速发展" * 40) for i in range(40)] + [(200, "unspaced", None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_mix(spark, str(tmp_path)).collect()
    weights = {r.source: r.weight for r in got}
    assert weights["unspaced"] > weights["spaced"] and {r.doc_id for r in got} == {r[0] for r in rows}
