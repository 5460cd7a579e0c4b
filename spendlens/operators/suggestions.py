"""Categories for expenses whose own is missing or unknown, learned from how users file similar descriptions.

The model counts, for each word of a description, how often it stands in every built-in category, and takes
words as independent of each other (naive Bayes). Training is one aggregation over all expenses. Equal
descriptions are scored once.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.constants import BUILTIN_CATEGORIES
from spendlens.operators.validation import category_ok, with_owner
from spendlens.session import checkpoint_dir

HELD_OUT = 10  # one labelled expense in so many


def _words(description: str = "description") -> Column:
    return F.transform(F.regexp_extract_all(description, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


@dataclass(frozen=True)
class CategoryModel:
    """words: a row for each word, with its count in every category. The rest are totals."""

    words: DataFrame
    rows: dict[str, int]
    occurrences: dict[str, int]
    vocabulary: int

    def suggested(self, descriptions: DataFrame) -> DataFrame:
        """Each different description with its likeliest category as `likeliest` (null if nothing was learned).

        Words that were never learned are skipped. Scores equal to nine decimals go to the first name.
        """
        descriptions = descriptions.select("description").distinct()
        if not self.rows:
            return descriptions.withColumn("likeliest", F.lit(None).cast("string"))
        found = descriptions.select("description", F.explode(_words()).alias("word")).join(self.words, "word")
        sums = found.groupBy("description").agg(*(
            F.sum(F.log((F.col(c) + 1) / F.lit(float(self.occurrences[c] + self.vocabulary)))).alias(c) for c in self.rows))
        everything = sum(self.rows.values())
        scores = [F.struct((-F.round(F.coalesce(F.col(c), F.lit(0.0)) + log(n / everything), 9)).alias("cost"), F.lit(c).alias("name"))
                  for c, n in self.rows.items()]
        scored = descriptions.join(sums.withColumnRenamed("description", "known"), F.col("description") == F.col("known"), "left")
        return scored.select("description", F.array_min(F.array(*scores))["name"].alias("likeliest"))


def fit_categories(expenses: DataFrame) -> CategoryModel:
    """Learns from all expenses whose category is exactly a built-in name."""
    labelled = expenses.where(F.col("category").isin(BUILTIN_CATEGORIES)).select("category", "description")
    checkpoint_dir(expenses.sparkSession)
    words = labelled.select("category", F.explode(_words()).alias("word")).groupBy("word").agg(
        *(F.count_if(F.col("category") == c).alias(c) for c in BUILTIN_CATEGORIES)).checkpoint()
    totals = words.agg(F.count(F.lit(1)).alias("vocabulary"), *(F.sum(c).alias(c) for c in BUILTIN_CATEGORIES)).first()
    rows = {r.category: r["count"] for r in labelled.groupBy("category").count().collect()}  # one row a category
    return CategoryModel(words, rows, {c: totals[c] or 0 for c in rows}, totals.vocabulary)


def _with_likeliest(rows: DataFrame, model: CategoryModel) -> DataFrame:
    likeliest = model.suggested(rows).withColumnRenamed("description", "scored")
    return rows.join(likeliest, F.col("description").eqNullSafe(F.col("scored")), "left").drop("scored")


def held_out_accuracy(expenses: DataFrame) -> DataFrame:
    """Per category: labelled expenses kept out of a trial fit, and how many of them it files correctly."""
    held = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    model = fit_categories(expenses.where(~held))
    tried = expenses.where(held & F.col("category").isin(BUILTIN_CATEGORIES)).select("category", "description")
    return _with_likeliest(tried, model).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("likeliest") == F.col("category")).alias("n_right"))


def category_suggestions(expenses: DataFrame, users: DataFrame, custom_categories: DataFrame) -> DataFrame:
    """A built-in category for every expense whose own is neither built in nor one of its user's names.

    A category that is a built-in name but for case and outer white space gets that name.
    """
    others = expenses.where(~F.coalesce(F.col("category").isin(BUILTIN_CATEGORIES), F.lit(False)))
    bad = with_owner(others, users, custom_categories).where(~category_ok()).select("id", "user_id", "category", "description")
    plain = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+$", ""))
    meant = F.coalesce(*(F.when(plain == c.lower(), F.lit(c)) for c in BUILTIN_CATEGORIES))
    judged = _with_likeliest(bad, fit_categories(expenses))
    return judged.select("id", "user_id", "category", F.coalesce(meant, "likeliest").alias("suggestion"))
