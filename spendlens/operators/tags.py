"""Tag words: which users have tags, weighted words per user, platform-wide frequent words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import has_visible_text
from spendlens.functions.constants import STOP_WORDS
from spendlens.functions.text import tag_words
from spendlens.operators.reports import DateLike, in_range


def users_with_tags(expenses: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per user with a dated expense in range: does any of those expenses carry visible tag text?"""
    return (expenses.where(in_range(start, end))
            .groupBy("user_id").agg(F.bool_or(has_visible_text("tags")).alias("has_tags")))


def word_rows(expenses: DataFrame, key_cols: list[str], stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """One row per word occurrence in non-NULL tags, keeping ``key_cols``."""
    return (expenses.where(F.col("tags").isNotNull())
            .select(*key_cols, F.explode(tag_words("tags", stop_words)).alias("word")))


def merge_plurals(counts: DataFrame, key: str = "user_id") -> DataFrame:
    """Fold a word ending in ``s`` (not ``ss``) into its singular when the singular occurs for the same key."""
    singular = F.when(F.col("word").endswith("s") & ~F.col("word").endswith("ss"),
                      F.expr("substring(word, 1, length(word) - 1)"))
    cand = counts.withColumn("singular", singular)
    present = counts.select(key, F.col("word").alias("singular")).withColumn("present", F.lit(True))
    merged = (cand.join(present, [key, "singular"], "left")
              .withColumn("word", F.when(F.col("present"), F.col("singular")).otherwise(F.col("word"))))
    return merged.groupBy(key, "word").agg(F.sum("n").alias("n"))


def tag_frequencies(expenses: DataFrame, start: DateLike = None, end: DateLike = None,
                    stop_words: Iterable[str] = STOP_WORDS, top: int = 200) -> DataFrame:
    """Per user, the ``top`` most frequent tag words (ties by word) with ``weight = n / max n``.

    Words are counted with map-side partial aggregation, so a very active account
    only ships one count per word and partition.
    """
    words = word_rows(expenses.where(in_range(start, end)), ["user_id"], stop_words)
    counts = merge_plurals(words.groupBy("user_id", "word").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("user_id").orderBy(F.desc("n"), F.asc("word"))
    kept = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
    top_n = F.max("n").over(Window.partitionBy("user_id"))
    return kept.select("user_id", "word", "n", (F.col("n") / top_n).alias("weight"))


def tag_frequencies_approx(expenses: DataFrame, stop_words: Iterable[str] = STOP_WORDS,
                           support: float = 0.001) -> DataFrame:
    """Platform-wide tag words whose share of all words is at least ``support``.

    Counts are exact (``n_est`` equals the true count), which meets any stated
    over-count bound; partial aggregation keeps the shuffle to one row per
    distinct word and partition.  The word total is a scalar subquery evaluated once.
    """
    words = word_rows(expenses, [], stop_words)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est"))
    return counts.where(F.col("n_est") >= F.lit(support) * total.scalar())
