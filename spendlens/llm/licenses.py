"""Finding licence notices in texts through a positional index of their rarest words.

Each template is a licence name, a sentence of a notice or a whole licence text, with a key phrase that
must stand in the text word for word. How rare the templates' words are is counted over the whole corpus.

The index has a posting (template, offset) under the rarest word of each key phrase. A file is looked up by
the rare licence words that it holds: every place of such a word tells where the template would have to start,
and only starts at which the next rarest words of the key phrase stand in their places too are verified. So a file's
time depends on the rare licence words in it, hardly on the number of templates. The score of a match is the
share of the template's words found in their places, rare words weighing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import notices
from spendlens.llm.tables import table
from spendlens.llm.words import ALNUM, Words, encoded, pieces, words_of


@dataclass(frozen=True)
class Template:
    """A label, the notice, and the phrase in it that must be there in full (by default all of it)."""

    label: str
    text: str
    key: str = ""
    base: bool = False

    @cached_property
    def words(self) -> list[str]:
        return _template_words(self.text)

    @cached_property
    def key_words(self) -> list[str]:
        return _template_words(self.key) or self.words


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


#: Licence names, wherever they stand, sentences by which notices tell versions and variants apart, and whole notices.
TEMPLATES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("public-domain", "free and unencumbered software released into the public domain",
             "released into the public domain"),
    Template("reserved", "all rights reserved"),
    Template("mit-full", notices.MIT, "to deal in the software without restriction"),
    Template("isc-full", notices.ISC, "for any purpose with or without fee is hereby granted"),
    Template("bsd-2-full", notices.BSD_2_CLAUSE, "provided with the distribution this software is provided by"),
    Template("bsd-3-full", notices.BSD_3_CLAUSE, "may be used to endorse or promote products derived from this software"),
    Template("zlib-full", notices.ZLIB, "the origin of this software must not be misrepresented"),
    Template("unlicense-full", notices.UNLICENSE, "this is free and unencumbered software"),
    Template("apache-2.0-header", notices.APACHE_2_HEADER, "you may not use this file except in compliance with the license"),
    Template("gpl-header", notices.GPL_HEADER, "under the terms of the gnu general public license"),
    Template("mpl-2.0-header", notices.MPL_2_HEADER, "this source code form is subject to the terms of the mozilla public license"),
)


class Lexicon:
    """Numbers for the words that occur in templates; any other word is -1."""

    def __init__(self, templates: tuple[Template, ...]) -> None:
        self.words = sorted({w for t in templates for w in t.words})
        hashes = words_of([" ".join(self.words).encode()], ALNUM).hashes()
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def numbers(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[near] == hashes, self.order[near], -1)


def rarities(docs: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Inverse document frequency of each lexicon word over all documents."""
    size = len(lexicon.words)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(size + 1, np.int64)  # last: documents
        for batch in batches:
            data = [encoded(t, lower=True) for t in batch["text"]]
            found[size] += len(data)
            for piece in pieces(data):
                words = words_of(data[piece], ALNUM)
                numbers = lexicon.numbers(words)
                known = np.flatnonzero(numbers >= 0)
                found[:size] += np.bincount(np.unique(words.text_of()[known] * size + numbers[known]) % size, minlength=size)
        yield pd.DataFrame({"word": np.arange(size + 1), "docs": found})

    parts = docs.select("text").mapInPandas(counted, "word long, docs long")
    counts = {row.word: row.docs for row in parts.groupBy("word").agg(F.sum("docs").alias("docs")).collect()}  # one row a word
    found = np.array([counts.get(i, 0) for i in range(size)])
    return np.log((counts.get(size, 0) + 1) / (found + 1)) + 1e-6


class PositionalIndex:
    """Postings (template, offset) under the rarest word of each template's key phrase."""

    def __init__(self, templates: tuple[Template, ...], lexicon: Lexicon, weights: np.ndarray, rare: int = 3) -> None:
        self.lexicon, self.templates, self.entries = lexicon, templates, []
        number = {w: i for i, w in enumerate(lexicon.words)}
        # For each template, the offsets and words of the rarest words of its key phrase, the rarest first.
        self.offsets, self.rarest = np.empty((2, len(templates), rare), np.int64)
        for i, t in enumerate(templates):
            ids, key = (np.array([number[w] for w in words]) for words in (t.words, t.key_words))
            at = next(k for k in range(len(ids) - len(key) + 1) if (ids[k : k + len(key)] == key).all())
            self.offsets[i] = at + np.resize(np.argsort(-weights[key], kind="stable")[:rare], rare)
            self.rarest[i] = ids[self.offsets[i]]
            self.entries.append((ids, np.arange(at, at + len(key)), weights[ids] / weights[ids].sum()))
        self.postings = np.argsort(self.rarest[:, 0], kind="stable")
        self.first = np.searchsorted(self.rarest[self.postings, 0], np.arange(len(lexicon.words) + 1))

    def starts(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Template and first word of every place where a template's rarest words stand as far apart as in it."""
        numbers_of = np.append(np.diff(self.first), 0)  # postings of each word; none for other words, which are -1
        hits = np.flatnonzero(numbers_of[numbers])
        count = numbers_of[numbers[hits]]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        template = self.postings[np.repeat(self.first[numbers[hits]], count) + nth]
        start = np.repeat(hits, count) - self.offsets[template, 0]
        for k in range(1, self.offsets.shape[1]):
            at = start + self.offsets[template, k]
            agree = (at >= 0) & (at < len(numbers))
            agree[agree] = numbers[at[agree]] == self.rarest[template[agree], k]
            template, start = template[agree], start[agree]
        return template, start

    def matches(self, words: Words, least: float) -> Iterator[tuple[int, dict]]:
        """Text number and match, for every place of a template with at least that score."""
        numbers, text_of = self.lexicon.numbers(words), words.text_of()
        templates, starts = self.starts(numbers)
        for i in np.unique(templates):
            ids, key, weights = self.entries[i]
            at = starts[templates == i]
            for offset in key:
                place = at + offset
                inside = (place >= 0) & (place < len(numbers))
                at = at[inside][numbers[place[inside]] == ids[offset]]
            at = at[text_of[at + key[0]] == text_of[at + key[-1]]]
            scores = np.zeros(len(at))
            for offset, weight in enumerate(weights):
                place = np.clip(at + offset, 0, len(numbers) - 1)
                same = (place == at + offset) & (numbers[place] == ids[offset]) & (text_of[place] == text_of[at + key[0]])
                scores += weight * same
            for start, score in zip(at, scores):
                if score >= least:
                    text = int(text_of[start + key[0]])
                    yield text, {"label": self.templates[i].label, "base": self.templates[i].base,
                                 "word": int(start - words.first[text]), "score": round(float(score), 6)}


def license_matches(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least: float = 0.6) -> Column:
    """Column expression over docs.text: struct of n_words and matches (label, base, word, score).

    word is the place of the template's first word, counted from 0 (below 0 if the text starts inside
    the notice). A null or empty text has no words. Reads all documents once to weigh the words.
    """
    lexicon = Lexicon(templates)
    index = PositionalIndex(templates, lexicon, rarities(docs, lexicon))

    @F.pandas_udf("n_words long, matches array<struct<label:string,base:boolean,word:long,score:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        data, sizes, found = [encoded(t, lower=True) for t in texts], [], []
        for piece in pieces(data):
            words = words_of(data[piece], ALNUM)
            own = [[] for _ in data[piece]]
            for text, match in index.matches(words, least):
                own[text].append(match)
            sizes += np.diff(words.first).tolist()
            found += own
        return pd.DataFrame({"n_words": pd.Series(sizes, dtype="int64"), "matches": pd.Series(found, dtype=object)})

    return scan("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence names and notices, with where the names stand."""
    docs = table(spark, folder, "documents")
    base = F.filter("m.matches", lambda x: x.base)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x.label))), ",")
    return docs.select("doc_id", license_matches(docs).alias("m")).select(
        "doc_id",
        "m.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x.word)).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x.word)).alias("last_word"),
        labels(base).alias("base_labels"),
        labels("m.matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("m.matches", lambda x: x.score)), F.lit(0.0)).alias("score"),
    )
