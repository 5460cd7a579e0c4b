"""Threshold sketches against sets of all shingles."""

import random

from pyspark.sql import functions as F

from spendlens.llm.fingerprints import SHINGLE, containment, likeness, merged, printed, sketch


def shingles(text):
    text = text or ""
    return {text[i:i + SHINGLE] for i in range(max(1, len(text) - SHINGLE + 1))} if text else set()


def made_up(n, seed, letters="abcdefg 漢字é😀"):
    return "".join(random.Random(seed).choices(letters, k=n))


def compared(spark, pairs):
    docs = spark.createDataFrame([(i, a, b, f"{a or ''}{'#' * SHINGLE}{b or ''}") for i, (a, b) in enumerate(pairs)], "i int, a string, b string, both string")
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    docs = docs.repartition(2).select("i", a.alias("a"), b.alias("b"), sketch(F.col("both")).alias("both"))
    a, b = F.col("a"), F.col("b")
    rows = docs.select("*", likeness(a, b).alias("like"), containment(a, b).alias("part"), merged(a, b).alias("union"), printed(a).alias("print"))
    return [r for r in sorted(rows.collect())]


def test_estimates_come_near_the_true_shares(spark):
    own = [made_up(40_000, i) for i in range(6)]
    pairs = [(own[0], own[0][:20_000] + own[1][:20_000]), (own[2][5_000:9_000], own[2]), (own[3], own[4]), (own[5], own[5])]
    for r, (a, b) in zip(compared(spark, pairs), pairs):
        x, y = shingles(a), shingles(b)
        assert abs(r.like - len(x & y) / len(x | y)) < 0.08
        assert abs(r.part - len(x & y) / len(x)) < 0.08
        assert 0.7 < len(r.a) / (len(x) / 64) < 1.4 and r.a == sorted(set(r.a))
        assert r.print.count(",") == len(r.a) - 1


def test_union_is_the_sketch_of_both(spark):
    pairs = [("ab" * 12, "cd" * 12), (made_up(3_000, 1), made_up(24, 2)), (made_up(24, 3), made_up(2_000, 4)), ("", made_up(900, 5))]
    for r, (a, b) in zip(compared(spark, pairs), pairs):
        across = len(shingles(f"{a}{'#' * SHINGLE}{b}") - shingles(a) - shingles(b))
        assert len(set(r.both) - set(r.union)) <= across and (len(r.union) == 1 or set(r.union) <= set(r.both))


def test_odd_texts(spark):
    pairs = [(None, ""), ("", "text"), ("short", "short"), ("short", "other"), (" ", "  "), ("short", made_up(5_000, 6)), ("漢" * 500, "漢" * 900)]
    got = compared(spark, pairs)
    assert [r.like for r in got] == [1, 0, 1, 0, 0, 0, 1]
    assert got[0].a == [] and got[0].print == "" and [len(r.a) for r in got[1:]] == [0, 1, 1, 1, 1, 1]
    assert got[0].part == 1 and got[5].part is None
    assert compared(spark, []) == []
