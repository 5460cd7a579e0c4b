"""The spending summary placed in a saving-advice request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spending_summary(expenses: DataFrame, top: int = 3) -> DataFrame:
    """Per user: the ``top`` categories by summed amount, the total, and an advice request text.

    Amounts are summed as stored, whatever their currency; pass converted rows for
    one-currency figures.
    """
    totals = expenses.groupBy("user_id").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))
    per_cat = (expenses.where(F.col("category").isNotNull())
               .groupBy("user_id", "category").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("s")))
    w = Window.partitionBy("user_id").orderBy(F.desc("s"), F.asc("category"))
    ranked = per_cat.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top)
    tops = ranked.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "category"))), lambda x: x["category"])
        .alias("top_categories"))
    out = totals.join(tops, "user_id", "left").withColumn(
        "top_categories", F.coalesce("top_categories", F.array().cast("array<string>")))
    prompt = F.format_string(
        "My biggest spending categories are %s, and I have spent %s in total. "
        "What practical steps could I take to save money?",
        F.array_join("top_categories", ", "), F.format_string("%.2f", F.col("total")))
    return out.select("user_id", "top_categories", "total", prompt.alias("prompt"))
