"""Quality rules learned from labelled documents as a short, readable decision list.

Every document gets a few statistics: how long, how many symbols, how much repetition, and how many of
the words that mark toxic texts, known by the whole word or by how it begins. The rules are learned from labelled documents by sequential covering:
grow one conjunction of thresholds that picks out bad documents, prune it on held-back rows, keep it if
it is precise there, set aside what it covers, and go on. The rules become one CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import stored, table
from spendlens.llm.words import ALNUM, SPACED, inside_texts, mixed, text_pieces, window_hashes, words_of

SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\r\x0b\x0c"
#: Bytes of a word's beginning; longer words are also known by it, whatever their ending.
STEM = 4
#: Labelled rows that the rules are fitted on, picked by a hash of doc_id.
FIT_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marked")


def repeated_words(data: list[bytes], size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """For each text: its words, and those inside any run of `size` words that occurs twice or more."""
    words = words_of(data, SPACED)
    text_of = words.text_of()
    starts = np.flatnonzero(inside_texts(words.first, size))
    keys = window_hashes(words.hashes(), size)[starts] ^ mixed(text_of[starts].astype(np.uint64))
    order = np.argsort(keys)
    again = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.append(again, False) | np.insert(again, 0, False)]] if len(order) else starts
    covered = np.zeros(len(text_of), bool)
    for offset in range(size):
        covered[twice + offset] = True
    return np.diff(words.first), np.bincount(text_of[covered], minlength=len(data))


@dataclass(frozen=True)
class Marks:
    """Words, and beginnings of longer words, that mark a text; all lower-case UTF-8."""

    words: tuple[bytes, ...] = ()
    stems: tuple[bytes, ...] = ()


def statistics(text: Column, marks: Marks) -> Column:
    """Struct of COUNTS for a text; a null text counts as empty. n_marked: words known by the marks."""
    known, stems = (np.unique(words_of([b" ".join(x)], ALNUM).hashes()) for x in (marks.words, marks.stems))

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        parts = [np.empty((len(COUNTS), 0), np.int64)]
        for _, own in text_pieces(texts):
            n_words, repeats = repeated_words(own)
            lines = [[line for line in t.split(b"\n") if line.strip()] for t in own]
            words = words_of([t.lower() for t in own], ALNUM)
            begun = replace(words, ends=np.minimum(words.ends, words.starts + STEM))
            marked = np.isin(words.hashes(), known) | ((begun.ends < words.ends) & np.isin(begun.hashes(), stems))
            hits = words.text_of()[marked]
            parts.append(np.array([
                n_words,
                [len(t.translate(None, SPACES).decode("utf-8", "replace")) for t in own],
                [len(t) - len(t.translate(None, SYMBOLS)) for t in own],
                [len(x) - len(set(x)) for x in lines],
                repeats,
                [len(x) for x in lines],
                np.bincount(hits, minlength=len(own)),
            ], np.int64))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts, axis=1))), list(COUNTS))

    return count(text)


def measures(counts: Column) -> dict[str, Column]:
    """The figures that rules set thresholds on; shares of nothing are 0."""
    share = lambda part, whole: F.coalesce(counts[part] / F.nullif(counts[whole], F.lit(0)), F.lit(0.0))
    return {
        "words": counts.n_words.cast("double"),
        "characters a word": share("word_chars", "n_words"),
        "symbols a word": share("n_symbols", "n_words"),
        "share of repeated lines": share("n_dup_lines", "n_lines"),
        "share of repeated words": share("n_repeat_words", "n_words"),
        "words a line": share("n_words", "n_lines"),
        "marked words": counts.n_marked.cast("double"),
        "share of marked words": share("n_marked", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    measure: int
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, self.measure]
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(and_, (c.holds(rows) for c in rule), np.ones(len(rows), bool))


def _grown(rows: np.ndarray, bad: np.ndarray, longest: int) -> Rule:
    """Adds the threshold with the largest information gain until only bad rows are left."""
    rule: Rule = ()
    while len(rule) < longest and bad.any() and not bad.all():
        best, before = (0.0, None), math.log2(bad.mean())
        for m in range(rows.shape[1]):
            values = np.unique(np.quantile(rows[:, m], np.linspace(0, 1, 65)[:-1], method="lower"))
            for value in values:
                for above in (True, False):
                    new = Condition(m, above, float(value))
                    p = bad[new.holds(rows)]
                    if p.any() and (gain := p.sum() * (math.log2(p.mean()) - before)) > best[0] + 1e-9:
                        best = (gain, new)
        if best[1] is None:
            break
        same = lambda c: (c.measure, c.above) == (best[1].measure, best[1].above)
        rule = (*(c for c in rule if not same(c)), best[1])  # the new threshold is the tighter one
        held = best[1].holds(rows)
        rows, bad = rows[held], bad[held]
    return rule


def learned_rules(
    rows: np.ndarray, bad: np.ndarray, precision: float = 0.9, longest: int = 4, most: int = 20, support: int = 3
) -> list[Rule]:
    """An ordered list of rules for bad rows; every third row is held back to prune and test them.

    What a rejected rule was grown from is not used to grow another, so learning ends.
    """
    held_back = np.arange(len(rows)) % 3 == 2
    grow = ~held_back
    rules: list[Rule] = []
    for _ in range(2 * most):
        if len(rules) == most or not bad[grow].any():
            break
        rule = whole = _grown(rows[grow], bad[grow], longest)
        tested, truth = rows[held_back], bad[held_back]

        def worth(r: Rule) -> tuple[float, int]:
            hits = truth[covered(r, tested)]
            return (2 * hits.mean() - 1 if len(hits) else -1.0), int(hits.sum())

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        value, hits = worth(rule) if rule else (-1.0, 0)
        if hits < support or value < 2 * precision - 1:
            grow &= ~covered(whole, rows)
            continue
        rules.append(rule)
        left = ~covered(rule, rows)
        rows, bad, held_back, grow = rows[left], bad[left], held_back[left], grow[left]
    return rules


def verdict(rules: list[Rule], values: list[Column]) -> Column:
    """False for what any rule picks out, else true: one CASE with a branch for each rule."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        tests = [values[c.measure] > c.threshold if c.above else values[c.measure] <= c.threshold for c in rule]
        out = out.when(reduce(and_, tests), F.lit(False))
    return out.otherwise(F.lit(True))


def toxic_marks(labelled: DataFrame, most: int = 2000, evidence: float = 20.0, support: int = 2) -> Marks:
    """The few words and beginnings by which toxic texts are known (labelled: doc_id, text, toxic).

    Candidates stand mostly in toxic texts, more often than chance allows even among millions of words
    (log-likelihood ratio). Of these, the one that explains most toxic texts is taken, then the one that
    explains most of the rest, and so on; words that only happen to be in the same texts drop out.
    """
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.transform(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: F.encode(w, "UTF-8"))
    stems = F.transform(F.filter(words, lambda w: F.octet_length(w) > STEM), lambda w: F.substring(w, 1, STEM))
    tagged = lambda found, stem: F.transform(
        F.array_distinct(found), lambda w: F.struct(w.alias("word"), F.lit(stem).alias("stem")))
    rate = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if not 0 < rate < 1:
        return Marks()
    held = labelled.select("doc_id", "toxic", F.explode(F.concat(tagged(words, False), tagged(stems, True))).alias("x"))
    k, n = F.col("k"), F.col("n")
    surplus = k * F.log(k / (n * rate)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - rate)))).otherwise(0.0)
    candidates = (
        held.where(F.octet_length("x.word") > 0)
        .groupBy("x").agg(F.count("*").alias("n"), F.sum(F.col("toxic").cast("int")).alias("k"))
        .where((2 * k >= n) & (surplus > evidence)).orderBy(surplus.desc(), "x").limit(most).select("x", (k / n).alias("share"))
    )
    texts: dict[tuple[bytes, bool], set[int]] = {}
    shares = {}
    for row in held.where("toxic").join(F.broadcast(candidates), "x").collect():  # bounded by the labelled sample
        mark = bytes(row.x.word), row.x.stem
        texts.setdefault(mark, set()).add(row.doc_id)
        shares[mark] = row.share
    chosen: list[tuple[bytes, bool]] = []
    while texts:
        mark = max(texts, key=lambda m: (len(texts[m]) * shares[m], m))
        explained = texts.pop(mark)
        if len(explained) < support:
            break
        chosen.append(mark)
        texts = {m: left for m, ids in texts.items() if (left := ids - explained)}
    return Marks(*(tuple(word for word, is_stem in chosen if is_stem == stem) for stem in (False, True)))


@dataclass(frozen=True)
class QualityRules:
    """A fitted decision list and the marks it counts."""

    marks: Marks
    rules: list[Rule]

    def judged(self, docs: DataFrame, name: str) -> DataFrame:
        """The documents with a struct column of their counts, base_failed and kept.

        base_failed: under 50 words, or over half of them in repeated runs of three. Such documents
        are not kept, nor are those that a learned rule picks out.
        """
        counted = docs.withColumn(name, statistics(F.col("text"), self.marks))
        s = F.col(f"`{name}`")
        failed = (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)
        kept = ~failed & verdict(self.rules, list(measures(s).values()))
        return counted.withColumn(name, F.struct(f"`{name}`.*", failed.alias("base_failed"), kept.alias("kept")))

    def describe(self) -> list[str]:
        names = list(measures(F.struct(*(F.lit(0).alias(c) for c in COUNTS))))
        return [" and ".join(f"{names[c.measure]} {'>' if c.above else '<='} {c.threshold:g}" for c in r) for r in self.rules]


def fitted(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityRules:
    """Learns rules from labels (doc_id, quality 0/1, toxic 0/1) on at most `fit_rows` labelled rows.

    A document is bad if its quality is 0 or it is toxic. A null label says nothing; without any usable
    labels the list of rules is empty.
    """
    known = labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)").select(
        "doc_id",
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
        F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.col("quality") == 0, F.lit(False)).alias("bad"),
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic", "bad").limit(fit_rows)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")
    marks = toxic_marks(rows)
    counted = rows.select("doc_id", "bad", statistics(F.col("text"), marks).alias("s"))
    values = counted.select("bad", *(v.alias(k) for k, v in measures(F.col("s")).items()), F.xxhash64("doc_id").alias("order"))
    values = values.toPandas().sort_values(["order", "bad"], kind="stable")
    return QualityRules(marks, learned_rules(values.iloc[:, 1:-1].to_numpy(float), values["bad"].to_numpy(bool)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and verdict under rules learned from the labelled documents."""
    docs = table(spark, folder, "documents")
    judged = fitted(docs, table(spark, folder, "labels")).judged(docs.select("doc_id", "text"), "s")
    return judged.select("doc_id", *(f"s.{c}" for c in COUNTS[:5]), "s.base_failed", "s.kept", "s.n_marked")
