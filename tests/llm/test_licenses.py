"""Licence names and notices against a plain search for consecutive words."""

import random
import re

import numpy as np

from spendlens.llm import notices
from spendlens.llm.licenses import TEMPLATES, Lexicon, PositionalIndex, Template, license_matches
from spendlens.llm.words import ALNUM, words_of


def test_names_match_plain_search(spark):
    rng = random.Random(2)
    bits = ["Apache License", "MIT  license", "CC-BY", "gnu General Public License", "license", "mit", "gnu", "x", "é", "by", "cc"]
    texts = [None, "", "(c) All rights reserved.", "Licensed under the Apache License, Version 2.0"]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, m int").repartition(3)
    for row in docs.select("text", license_matches(docs).alias("found")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        want = sorted((t.label, i) for t in TEMPLATES if t.base for i in range(len(words))
                      if words[i:i + len(t.text.split())] == t.text.split())
        assert sorted((m.label, m.word) for m in row.found.matches if m.base) == want, row.text
        assert row.found.n_words == len(words)
        if row.text and "rights" in row.text:
            assert [m.label for m in row.found.matches] == ["reserved"]
        if row.text and "Version" in row.text:
            assert {m.label for m in row.found.matches} == {"apache", "apache-2.0"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(license_matches(docs)).count() == 0


def test_whole_notices_are_told_apart(spark):
    texts = {"mit-full": notices.MIT, "isc-full": notices.ISC, "bsd-2-full": notices.BSD_2_CLAUSE, "bsd-3-full": notices.BSD_3_CLAUSE,
             "zlib-full": notices.ZLIB, "unlicense-full": notices.UNLICENSE, "apache-2.0-header": notices.APACHE_2_HEADER,
             "gpl-header": notices.GPL_HEADER, "mpl-2.0-header": notices.MPL_2_HEADER}
    commented = [(label, "#!/bin/sh\n" + text.replace("\n", "\n# ") + "\nexit 0") for label, text in texts.items()]
    cut = [("", text[: len(text) // 5]) for text in texts.values()]
    docs = spark.createDataFrame(commented + cut, "label string, text string")
    for row in docs.select("label", license_matches(docs).alias("found")).collect():
        whole = [(m.label, m.score) for m in row.found.matches if m.label in texts]
        assert whole == ([(row.label, 1.0)] if row.label else [])


def test_many_templates_match_plain_search():
    """Made-up templates that share common words, in texts that also cut them off or change a word."""
    rng = random.Random(4)
    say = lambda n: [f"c{rng.randrange(12)}" if rng.random() < 0.7 else f"r{rng.randrange(400)}" for _ in range(n)]
    templates = []
    for i in range(300):
        words = say(rng.randint(1, 25))
        a = rng.randrange(len(words))
        templates.append(Template(str(i), " ".join(words), " ".join(words[a:a + rng.randint(1, 6)])))
    lexicon = Lexicon(tuple(templates))
    weights = np.array([0.1 if w[0] == "c" else 5.0 for w in lexicon.words])
    index = PositionalIndex(tuple(templates), lexicon, weights)
    texts = [[]]
    for _ in range(60):
        text = say(5)
        for t in rng.sample(templates, 4):
            words = list(t.words)
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "other"
            text += words[rng.randint(0, 1):] + say(rng.randint(0, 3))
        texts.append(text)
    got = [(text, m["label"], m["word"]) for text, m in index.matches(words_of([" ".join(t).encode() for t in texts], ALNUM), 0.6)]
    want = []
    weight = dict(zip(lexicon.words, weights))
    for n, text in enumerate(texts):
        for t in templates:
            key = next(k for k in range(len(t.words)) if t.words[k:k + len(t.key_words)] == t.key_words)
            for start in range(-key, len(text)):
                if text[start + key:start + key + len(t.key_words)] == t.key_words:
                    same = sum(weight[w] for i, w in enumerate(t.words) if 0 <= start + i < len(text) and text[start + i] == w)
                    if same / sum(weight[w] for w in t.words) >= 0.6:
                        want.append((n, t.label, start))
    assert sorted(got) == sorted(want) and len(want) > 200
