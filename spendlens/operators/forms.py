"""Newly filled-in forms for recurring templates, savings goals and category names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import reasons
from spendlens.functions.ids import derived_uuid
from spendlens.operators.validation import goal_reasons, recurring_reasons, with_owner


def name_reasons(names: DataFrame, users: DataFrame) -> DataFrame:
    """Category names with ``reasons``; blank, repeated and built-in names pass."""
    return with_owner(names, users).withColumn("reasons", reasons(
        (F.col("name").isNull(), "bad_name"), (~F.col("user_known"), "unknown_user")))


def judged_forms(kind: str, forms: DataFrame, users: DataFrame, custom_categories: DataFrame) -> DataFrame:
    """Forms of one kind (template, goal or category) with ``reasons`` and ``new_id``.

    ``new_id`` is the id of the row to append, NULL for rejected forms.  It is derived
    from ``form_id``, so a form that comes again gets the id it already has.
    """
    judged = {"template": lambda: recurring_reasons(forms, users, custom_categories),
              "goal": lambda: goal_reasons(forms, users),
              "category": lambda: name_reasons(forms, users)}[kind]()
    new_id = F.when(F.size("reasons") == 0, derived_uuid(f"{kind}-form", F.col("form_id")))
    return judged.select(F.lit(kind).alias("kind"), *forms.columns, "reasons", new_id.alias("new_id"))


def append_forms(stored: DataFrame, judged: DataFrame) -> DataFrame:
    """``stored`` plus a row for each accepted form that it does not hold yet."""
    values = [c for c in stored.columns if c != "id"]
    new = judged.where(F.col("new_id").isNotNull()).select(F.col("new_id").alias("id"), *values)
    return stored.unionByName(new.dropDuplicates(["id"]).join(stored.select("id"), "id", "left_anti"))
