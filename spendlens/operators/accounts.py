"""Account lookups and recurring-template listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date
from spendlens.functions.constants import FREQUENCIES


def lookup_users(users: DataFrame, names: DataFrame, column: str = "username") -> DataFrame:
    """Users rows whose username equals exactly one of ``names[column]`` (case and spaces count)."""
    wanted = names.select(F.col(column).alias("username")).where(F.col("username").isNotNull())
    return users.join(wanted, "username", "left_semi").select("id", "username", "budget", "currency")


def recurring_listing(recurring: DataFrame) -> DataFrame:
    """Every recurring template with typed dates; templates are listed, never expanded."""
    return recurring.select(
        "id", "user_id", "amount", "category", "description", "frequency",
        iso_date("start_date").alias("start_date"), iso_date("end_date").alias("end_date"),
        F.coalesce(F.col("frequency").isin(FREQUENCIES), F.lit(False)).alias("valid_frequency"))


def goal_listing(goals: DataFrame) -> DataFrame:
    """Every financial goal as stored, with its target date typed (NULL unless a real yyyy-MM-dd date)."""
    return goals.select("id", "user_id", "name", "target_amount", "current_amount",
                        iso_date("target_date").alias("target_date"))
