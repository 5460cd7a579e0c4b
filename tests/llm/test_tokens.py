"""Prefix token counts equal the tokenizer's own on whole texts and on every prefix."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.tokens import WORD_TOKENIZER, PrefixTable, WordCounts, document_tokens, token_counts, token_totals

TEXTS = ["it's  a\r\n tést ' ́x <|endoftext|>a b<|startoftext|>", "", "　x y 'LL ẞß İ Σας", "  a ", "😀 don’t 12 345", "ab" * 300,
         "近年来人工智能技术快速发展," * 20, "\n\n", "éé " * 9]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, WORD_TOKENIZER)


@pytest.fixture(scope="module")
def size(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix(path, size):
    counts = WordCounts(Tokenizer.from_file(path))
    rng = random.Random(4)
    parts = ["the", "ing", "'", "s", "Ü", "7", "--", " ", "人", "工", "😀", "\n", "un", "believ", "able"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)]
    for text in texts:
        table = PrefixTable.of(text, counts)
        sizes = [size(text[:i]) for i in range(len(text) + 1)]
        assert [table.count(i) for i in range(len(text) + 1)] == sizes
        for limit in range(table.total + 1):
            assert table.fit(limit) == max(i for i, n in enumerate(sizes) if n <= limit), (text, limit)


def test_words_that_share_a_slot(path, size, monkeypatch):
    monkeypatch.setattr(WordCounts, "SLOTS", 2)
    counts = WordCounts(Tokenizer.from_file(path))
    text = "one seventeen antidisestablishment x seventeen one unbelievably x " * 3
    assert [PrefixTable.of(text, counts).total for _ in range(3)] == [size(text)] * 3


def test_column(spark, path, size):
    texts = [*TEXTS, None, "A very long text, " * 50_000, "長" * 9_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(2)
    for row in docs.select("i", token_counts(F.col("text"), path, 2048).alias("t")).collect():
        text = texts[row.i] or ""
        assert row.t.n_tokens == size(text)
        assert size(text[: row.t.fit_chars]) <= 2048 < row.t.n_tokens or row.t.fit_chars == len(text)
        assert row.t.fit_chars > 0 or not text


def test_documents(spark, path, size, tmp_path):
    rows = [(1, None), (2, "é b"), (2, "é b"), (3, "word " * 3000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r)[:4] for r in document_tokens(spark, str(tmp_path), path).collect())
    assert got == sorted((i, len((t or "").encode()), size(t or ""), size(t or "") > 2048) for i, t in rows)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert document_tokens(spark, str(tmp_path / "none"), path).count() == 0


def test_totals_equal_another_library_on_the_same_vocabulary(spark, path):
    """The byte-level vocabulary is there in two formats, each for its own library."""
    folder = os.path.dirname(path)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*TEXTS, None, "word " * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(2)
    totals = docs.select("i", token_totals(F.col("text"), os.path.join(folder, "byte_bpe_50k.tiktoken")).alias("n"))
    assert dict(map(tuple, totals.collect())) == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
