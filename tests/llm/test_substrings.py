"""Repeated passages against a plain search for the first place of every window."""

import random

from spendlens.llm.substrings import WINDOW, without_repeats


def brute(texts):
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out[doc] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


def test_matches_brute_force(spark):
    rng = random.Random(5)
    say = lambda n, size=4000: [f"w{rng.randrange(size)}é" for _ in range(n)]
    passages = [say(n) for n in (19, 20, 21, 40, 150)] + [["a", "b"] * 30, ["x"] * 45]
    texts = {0: None, 7: "", 8: " \n\t"}
    for i in range(10, 250):
        parts = [say(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            a = rng.randrange(len(passage))
            parts += [passage[a:a + rng.randint(1, 200)], say(rng.randint(0, 3))]
        texts[i * 7 % 251 + 10] = rng.choice([" ", "\n ", "  "]).join(w for p in parts for w in p)
    texts |= {900 + i: texts[20] for i in range(5)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect()}
    assert got == brute(texts)


def test_rows_that_repeat_a_doc_id(spark):
    text, other = " ".join(map(str, range(30))), " ".join(map(str, range(100, 150)))
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (2, other), (1, "short")], "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in without_repeats(docs).collect())
    assert got == [(1, 1, 0), (1, 30, 0), (1, 30, 30), (1, 50, 0), (2, 50, 50)]


def test_odd_tables(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text, 1), (1, text, 1), (None, text, 1)], "doc_id long, text string, places int")
    assert [r.n_removed for r in without_repeats(docs).collect()] == [0, 0, 0]
    assert without_repeats(docs.limit(0)).count() == 0
