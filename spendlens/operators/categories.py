"""Category lists: each user's selectable categories and custom category display string."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.constants import BUILTIN_CATEGORIES


def category_catalog(users: DataFrame, custom_categories: DataFrame) -> DataFrame:
    """Per users row: the built-in categories at positions 1-11, then the user's own names by id.

    Repeats are kept, so a custom name equal to a built-in one appears twice.
    """
    builtins = users.select(F.col("id").alias("user_id"),
                            F.posexplode(F.array(*[F.lit(c) for c in BUILTIN_CATEGORIES])).alias("p", "name"))
    builtins = builtins.select("user_id", (F.col("p") + 1).cast("int").alias("position"), "name")
    own = (custom_categories.where(F.col("name").isNotNull())
           .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    w = Window.partitionBy("user_id").orderBy("id")
    own = own.select("user_id", (F.row_number().over(w) + len(BUILTIN_CATEGORIES)).cast("int").alias("position"),
                     "name")
    return builtins.unionByName(own)


def custom_category_list(custom_categories: DataFrame) -> DataFrame:
    """Per user: the non-NULL custom names in code-point order joined by ``', '``, and their count."""
    names = custom_categories.where(F.col("name").isNotNull())
    return names.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("names"))
