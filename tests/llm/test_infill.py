"""Fill-in-the-middle texts against a plain Python version; every text can be restored."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spendlens.llm import infill
from spendlens.llm.infill import Layout, Units, restored, with_infilling

TEXTS = ["A short text.", "", None, "é😀\r\n\tü\x00x" * 30, "has a <M> mark", "a", "<P", "<<S" * 9, "P><S", " \n ", "same", "same", "x<" * 60_000]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_a_plain_version(spark):
    rows = [(i, t, "other", "column") for i, t in enumerate(TEXTS * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, form string")
    out = with_infilling(docs, "made").withColumn("back", restored(F.col("made.output"), F.col("made.form")))
    got = {r.doc_id: r for r in out.collect()}
    for i, text, *_ in rows:
        assert tuple(got[i].made) == expected(i, text)
        assert got[i].back == (text or "") and got[i].n == "other" and got[i].form == "column"
    assert {r.made.form for r in got.values()} == {"plain", "psm", "spm"}


def test_cuts_between_words(spark):
    layout = Layout(plain=0, suffix_first=0)
    docs = spark.createDataFrame([(i, "one two  three four") for i in range(40)] + [(99, " starts with a space"), (None, "no id")], "doc_id long, text string")
    for r in with_infilling(docs, "x", layout, unit=r"\S+\s*").collect():
        if r.doc_id == 99:
            assert (r.x.form, r.x.n, r.x.output) == ("plain", 0, " starts with a space")
            continue
        assert r.x.form == "psm" and r.x.n == len(r.text.split())
        assert r.x.prefix_chars in (0, 4, 9, 15, 19)


def test_long_texts_are_matched_in_strides(monkeypatch):
    text = "some words, and\nmore of them " * 50
    for unit in (".", r"\w+|\W"):
        whole = Units(unit).ends(text)
        monkeypatch.setattr(infill, "STRIDE", 7)
        assert list(Units(unit).ends(text)) == whole
        monkeypatch.undo()
    monkeypatch.setattr(infill, "STRIDE", 7)
    assert Units("[a-z]").ends(text) is None


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_all_documents(spark, request, folder):
    path = request.getfixturevalue(folder)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    texts = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    got = {tuple(r) for r in infill.document_infilling(spark, path).collect()}
    want = {(i, *expected(i, t)[:4], sha(expected(i, t)[4]), sha(t or "")) for i, t in texts}
    assert got == want
    assert infill.document_infilling(spark, path).count() == len(texts)
