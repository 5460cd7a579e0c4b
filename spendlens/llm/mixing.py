"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the shares,
0 gives all sources the same. The exponent is found by repeated section: the largest that reaches a target
entropy, or the smallest that repeats no source more often than allowed. A token budget then says how
often each source is read. Whole rounds read all of it. For the last, partial round its blocks are
permuted anew, and read until the budget is used up.

Blocks are hashed groups of documents of about the same size, so no source has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import stored, table
from spendlens.llm.tokens import token_totals

BLOCK_TOKENS = 1_000_000
SALTS = 256
#: How often the smallest source may be read for one reading of the largest.
MOST_REPEATS = 2.0


@dataclass(frozen=True)
class Figures:
    """For an exponent: the entropy of the weights (nats), and the most and fewest readings of a source."""

    exponent: float
    entropy: float
    most: float
    fewest: float


def _figures(sources: DataFrame, exponents: list[float], budget: float) -> list[Figures]:
    """Evaluates exponents in one aggregation over the sources (tokens, share)."""
    x = F.log("share")
    row = sources.agg(*(
        F.struct(F.sum(F.exp(a * x)), F.sum(F.exp(a * x) * x), F.max(F.exp((a - 1) * x)), F.min(F.exp((a - 1) * x)),
                 F.sum("tokens")).alias(str(i))
        for i, a in enumerate(exponents)
    )).first()
    out = []
    for a, (total, weighted, most, fewest, tokens) in zip(exponents, row):
        entropy = float(log(total) - a * weighted / total)
        out.append(Figures(a, entropy, budget / tokens * most / total, budget / tokens * fewest / total))
    return out


def exponent(sources: DataFrame, entropy: float | None = None, repeats: float | None = None,
             budget: float | None = None) -> Figures:
    """The exponent in [0, 1] for a target entropy in nats or, without one, for a repetition limit.

    Entropy falls as the exponent grows, and so do the repeats of the smallest source. Without a budget,
    repeats are counted for one reading of the most thinly read source. If even 0 or 1 misses the target,
    that end is used.
    """
    def fits(f: Figures) -> bool:  # true from some exponent on
        return f.entropy <= entropy if entropy is not None else (f.most if budget else f.most / f.fewest) <= repeats + 1e-9

    low, high = 0.0, 1.0
    best = None
    while high - low > 1e-9:
        grid = _figures(sources, [low + (high - low) * i / 32 for i in range(33)], budget or 1.0)
        at = next((i for i, f in enumerate(grid) if fits(f)), 32)
        best = grid[at]
        if at == 0:
            break
        low, high = grid[at - 1].exponent, grid[at].exponent
    return best


def mixed(docs: DataFrame, tokens: Column, entropy: float | None = None, repeats: float = MOST_REPEATS,
          budget: int | None = None, seed: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """What to read, in which order: doc_id, source, n_tokens, round, place, weight.

    docs: doc_id, source and what `tokens` counts. A document has a row for every time it is read; sorting
    by place (0 to 1) gives the training order, in which all sources keep their weights throughout. Without
    a budget, it is the smallest that reads every source in full once, so no document is left out.

    Null and empty sources are one source. Documents without tokens take part in the rounds of their
    block. A source's readings end with the document that uses up its budget. Rows that repeat a doc_id are
    documents of their own.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    docs = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("mix"), "source",
                              F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"), key.alias("key")), "counted")
    sources = docs.groupBy("mix").agg(F.sum("n_tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    sources = sources.withColumn("share", F.col("tokens") / F.lit(max(total, 1)))
    known = sources.where("tokens > 0").checkpoint()
    found = exponent(known, entropy, repeats, budget) if total else Figures(1.0, 0.0, 1.0, 1.0)
    weight = F.when(F.col("tokens") > 0, F.pow("share", F.lit(found.exponent)))
    norm = known.agg(F.sum(F.pow("share", F.lit(found.exponent)))).first()[0] or 1.0
    budget = budget or (1.0 / found.fewest if total else 0.0)
    sources = sources.select(
        "mix", "tokens", (weight / norm).alias("weight"),
        F.coalesce(F.lit(float(budget)) * weight / norm, F.lit(0.0)).alias("budget"),
        F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens)).alias("blocks"),
    ).withColumn("rounds", F.when(F.col("tokens") > 0, F.round(F.col("budget") / F.col("tokens"), 9)).otherwise(F.lit(1.0)))

    # Each source's figures are joined under many salts, so that a large source is spread over tasks.
    salted = sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    docs = docs.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int")).join(salted, ["mix", "salt"])
    docs = docs.drop("salt").withColumn("block", F.pmod("key", "blocks"))
    blocks = docs.groupBy("mix", "block").agg(
        F.sum("n_tokens").alias("size"), *(F.first(c).alias(c) for c in ("tokens", "budget", "rounds")))
    turns = blocks.withColumn("round", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("rounds") - 1).cast("int"))))
    order = Window.partitionBy("mix", "round").orderBy(F.xxhash64(F.lit(seed), "round", "block"), "block")
    before = F.sum("size").over(order) - F.col("size")
    left = F.when(F.col("round") + 1 > F.col("rounds"), F.col("budget") - F.col("round") * F.col("tokens") - F.col("before"))
    turns = turns.withColumn("before", before).withColumn("left", left).where("left IS NULL OR left > 0").select(
        F.col("mix").alias("m"), F.col("block").alias("b"), "round", "before", "size",
        F.when(F.col("left") < F.col("size"), F.col("left")).alias("left"))

    read = docs.join(turns, (F.col("mix") == F.col("m")) & (F.col("block") == F.col("b")))
    inside = Window.partitionBy("mix", "block").orderBy(F.xxhash64("key", F.lit(1)), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = read.where("left IS NOT NULL").withColumn("read", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    read = read.where("left IS NULL").unionByName(cut.where("read < left").drop("read"))
    within = F.pmod(F.xxhash64("key", "round"), F.lit(1 << 20)) / (1 << 20)
    reached = F.col("round") * F.col("tokens") + F.col("before") + within * F.least("size", F.coalesce("left", "size"))
    place = F.try_divide(reached, F.col("budget"))
    return read.select("doc_id", "source", "n_tokens", "round", F.coalesce(place, within).alias("place"),
                       F.coalesce("weight", F.lit(0.0)).alias("weight"))


def document_mix(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """The reading order of all documents, with no source read more than twice as often as another.

    Tokens are those of a tokenizer for many languages, so that scripts without spaces get their true share.
    """
    return mixed(table(spark, folder, "documents"), token_totals(F.col("text"), ranks_file))
