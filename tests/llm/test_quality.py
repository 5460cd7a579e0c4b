"""Document statistics against their plain definitions, and the rules' accuracy on documents held out."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.quality import Marks, fitted, learned_rules, statistics


def plain(text):
    data = (text or "").encode()
    words = data.split()
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in data.split(b"\n") if x.split()]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(again)


def test_statistics(spark):
    rng = random.Random(1)
    texts = [None, "", "\n \n", "a a a a", "x # y\nx # y\n \n"]
    texts += [rng.choice([" ", "\n"]).join(rng.choice(["a", "é", "b|", "c", "dd"]) for _ in range(rng.randint(1, 60))) for _ in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", statistics(F.col("text"), Marks()).alias("s")).collect():
        assert tuple(row.s)[:5] == plain(row.text), row.text


def test_rules_hold_on_unseen_documents(spark):
    """The marking words are made up for the test."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words, kind = [f"w{rng.randrange(3000)}" for _ in range(80)], rng.choice(["good", "good", "toxic", "symbols"])
        if kind == "toxic":
            words[::25] = rng.choices(["zork", "blarg", "gnarf" + "abc"[i % 3]], k=4)
        rows.append((i, " ".join(w + "##" * (kind == "symbols") for w in words), int(kind != "symbols"), int(kind == "toxic")))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    rules = fitted(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "quality", "toxic"))
    judged = rules.judged(docs.where("doc_id >= 800"), "v").select("quality", "toxic", "v.kept").collect()
    assert sum(r.kept == (r.quality == 1 and r.toxic == 0) for r in judged) >= 0.97 * len(judged)


def test_nothing_to_learn(spark):
    assert learned_rules(np.empty((0, 3)), np.empty(0, bool)) == []
    docs = spark.createDataFrame([(1, "a " * 60), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in fitted(docs, labels).judged(docs, "v").select("doc_id", "v.kept").collect()}
    assert kept == {1: False, 2: False}
