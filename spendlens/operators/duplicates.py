"""Expenses that were probably entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date

KEYS = ["user_id", "amount", "currency"]
#: Longer blocks need fewer copies of expenses, but more pairs of them meet that are too many days apart.
BLOCK_DAYS = 4


def _block(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BLOCK_DAYS)


def duplicate_expenses(expenses: DataFrame) -> DataFrame:
    """Pairs that look like one purchase: first_id, second_id, user_id, days_apart (0 or 1), edits.

    User, amount and currency agree, dates are at most a day apart, and at most a fifth of the longer
    description has to be edited to get the other, whatever the case. Expenses meet by user, amount, currency
    and block of days, so a large account is spread over tasks. One on the last day of a block stands in the next
    block too. Both sides of the join are the same table, which Spark then shuffles once. Descriptions whose lengths
    differ too much aren't compared.
    """
    entries = expenses.withColumn("day", iso_date("date")).dropna(subset=[*KEYS, "day"]).select(
        "id", *KEYS, "day", F.lower(F.coalesce("description", F.lit(""))).alias("text"))
    blocks = F.array_distinct(F.array(_block(F.col("day")), _block(F.date_add("day", 1))))
    placed = entries.withColumn("block", F.explode(blocks))
    apart = F.date_diff("b.day", "a.day")
    same_day = (apart == 0) & (F.col("a.id") < F.col("b.id")) & (F.col("block") == _block(F.col("a.day")))
    pairs = placed.alias("a").join(placed.alias("b"), [*KEYS, "block"]).where((apart == 1) | same_day).select(
        "a.id", F.col("b.id").alias("other_id"), "user_id", "a.text", F.col("b.text").alias("other"), apart.alias("days_apart"))
    a, b = F.length("text"), F.length("other")
    most = F.floor(F.greatest(a, b) / 5).cast("int")
    begun = F.startswith("text", "other") | F.startswith("other", "text")  # then only the ending is edited
    # Counting stops above `most`, with -1.
    edits = F.when(F.abs(a - b) <= most, F.when(begun, F.abs(a - b)).otherwise(F.call_function("levenshtein", "text", "other", most)))
    return pairs.withColumn("edits", edits).where("edits >= 0").select(
        F.least("id", "other_id").alias("first_id"), F.greatest("id", "other_id").alias("second_id"), "user_id", "days_apart", "edits")
