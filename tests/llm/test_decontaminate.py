"""Benchmark matching against a brute-force search for windows."""

import pickle
import random
import re

import pytest
from pyspark.sql import functions as F

from spendlens.llm import decontaminate
from spendlens.llm.decontaminate import contamination, decontaminated, is_contaminated, matcher

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    w, hit, found = words(text), set(), set()
    for name, item in items:
        v = words(item)
        size = min(window, len(v))
        wanted = {tuple(v[i:i + size]) for i in range(len(v) - size + 1)} if size else set()
        for i in range(len(w) - size + 1):
            if tuple(w[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("most", [decontaminate.MOST_ITEM_WORDS, 9])
def test_matches_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "MOST_ITEM_WORDS", most)
    rng = random.Random(7)
    vocabulary = ["a", "b", "c", "É", "é1", "Zz"]
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([0, 1, 3, 5, 9, 20]))) for i in range(12)] + [(98, None), (99, "!")]
    items = [x for x in items if len(words(x[1])) != 1] + [(100, "only")]
    texts = [say(rng.randint(0, 60)) for _ in range(150)] + [None, "", "only", items[3][1], "x " * 3000 + "only"]
    index = matcher(spark.createDataFrame(items, "item_id long, text string"), window=5)
    assert (len(index) > 3) == (most == 9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("text", contamination(F.col("text"), index).alias("m")).collect():
        assert (row.m.n_words, row.m.n_hit, row.m["items"]) == brute(row.text, items, 5), row.text


def test_cuts_passages_and_drops_mostly_copied_documents(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame(
        [(1, item, 0), (2, "x " * 200 + item.upper() + "! End", 0), (3, None, None), (4, "one two three", 0)],
        "doc_id long, text string, n_hit int")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    out = {r.doc_id: r for r in decontaminated(docs, items, window=5).collect()}
    assert sorted(out) == [2, 3, 4] and decontaminated(docs, items).columns == docs.columns
    assert out[2].text == "x " * 200 + "! End" and out[3].text is None and out[4].text == "one two three"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    row = docs.select(contamination(F.col("text"), matcher(none)).alias("m")).select(
        "m.*", is_contaminated(F.col("m")).alias("bad")).first()
    assert (row.n_words, row.n_hit, row.bad) == (3, 0, False)
    assert decontaminated(docs.limit(0), none).count() == 0


def test_index_is_sent_without_classes_of_this_package(spark):
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    assert b"spendlens" not in pickle.dumps([part.value for part in matcher(items)])


def test_words_apart_by_anything_count_towards_the_size_limit(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MOST_ITEM_WORDS", 3)
    say = lambda text: spark.createDataFrame([("q", text)], "item_id string, text string")
    assert len(matcher(say("One\nZwölf - three"), window=3)) == 1
    assert len(matcher(say("One\nZwölf-three_4"), window=3)) == 2
