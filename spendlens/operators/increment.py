"""Keeping spending totals up to date after edits, without adding everything up again.

All totals of a dashboard are sums over one table of cells: a user's spending by category and day. An edit touches
few cells. Those are added up anew from the edited expenses, and all others stay as stored. Nothing is added to or
taken from a stored sum, so a total never drifts from what a full refresh gives.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date
from spendlens.operators.currency import spend_by, user_rates
from spendlens.sources.rates import RateBook

CELL = {"category": F.col, "day": lambda _: iso_date("date")}
MONTH_KEYS = ["user_id", "month", "category"]


# Slots of the filter below, and how many of them share one row of it: 8 MB in all, however many keys there are.
SLOTS, SLOTS_PER_ROW = 1 << 26, 1 << 15


def split_by_keys(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``keys`` may stand in ``wanted``, and those whose keys surely don't.

    Keys are compared by a hash of 26 bits, so the first part has all matches and a few others. Only that part
    needs to be shuffled for an exact join. NULL counts as a value.
    """
    def slot(of: DataFrame) -> Column:
        return F.xxhash64(*[of[k] for k in keys]).bitwiseAND(SLOTS - 1)

    place = F.col("__slot") % SLOTS_PER_ROW
    taken = wanted.select(slot(wanted).alias("__slot")).groupBy((F.col("__slot") - place).alias("__first")).agg(
        F.bitmap_construct_agg(place).alias("__taken"))
    hashed = rows.withColumn("__slot", slot(rows)).withColumn("__first", F.col("__slot") - place)
    byte = F.conv(F.hex(F.substring("__taken", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.expr("shiftright(__byte, cast(__slot % 8 AS int)) & 1") == 1, F.lit(False))
    marked = hashed.join(F.broadcast(taken), "__first", "left").withColumn("__byte", byte).withColumn("__found", found)
    return tuple(marked.where(part).select(*rows.columns) for part in ("__found", "NOT __found"))


def split_by_months(cells: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``cells`` in two parts: all of each user, month and category with a ``changed`` cell (and a few others), and the rest."""
    def dated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", F.trunc("day", "month"))

    return tuple(part.drop("month") for part in split_by_keys(dated(cells), dated(changed), MONTH_KEYS))


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(and_, (a[k].eqNullSafe(b[k]) for k in keys))


def spend_cells(expenses: DataFrame, users: DataFrame, book: RateBook) -> DataFrame:
    """user_id, category, day, n and total; category and day may be NULL."""
    cells = spend_by(expenses, users, book, {name: make(name) for name, make in CELL.items()})
    return cells.select("user_id", *CELL, F.col("n_expenses").alias("n"), "total")


def changed_cells(before: DataFrame, after: DataFrame, users: DataFrame, book: RateBook) -> DataFrame:
    """user_id, category, day and in_month of cells whose counted expenses differ between two states of the same ids.

    in_month: a difference is left even when an expense may move to another day of its month.
    """
    def counted(rows: DataFrame, sign: int) -> DataFrame:
        rows = book.attach(rows.where("amount IS NOT NULL"), "currency", "rate").where("rate IS NOT NULL")
        day = iso_date("date").alias("day")
        return rows.select("id", "user_id", "category", day, F.trunc(day, "month").alias("month"), "amount", "currency", F.lit(sign).alias("sign"))

    rows = counted(before, -1).unionByName(counted(after, 1)).join(user_rates(users, book).select("user_id"), "user_id", "left_semi")
    content = ["id", "user_id", "category", "month", "amount", "currency"]
    entries = rows.groupBy(*content, "day").agg(F.sum("sign").alias("sign")).where("sign != 0")
    entries = entries.groupBy(*content).agg(F.collect_list("day").alias("days"), F.max(F.col("day").isNull()).alias("undated"), F.sum("sign").alias("sign"))
    days = F.when(F.col("undated"), F.array(F.lit(None).cast("date"))).otherwise(F.col("days"))
    return entries.select("user_id", "category", F.explode(days).alias("day"), (F.col("sign") != 0).alias("in_month")).groupBy(
        "user_id", *CELL).agg(F.max("in_month").alias("in_month"))


def updated_cells(cells: DataFrame, changed: DataFrame, expenses: DataFrame, users: DataFrame, book: RateBook) -> DataFrame:
    """The stored cells with the changed ones added up anew from the edited expenses."""
    keys = ["user_id", *CELL]
    dated = expenses.withColumn("day", iso_date("date"))
    near, _ = split_by_keys(dated, changed, keys)
    touched = near.join(changed, _same(near, changed, keys), "left_semi").drop("day")
    near, kept = split_by_keys(cells, changed, keys)
    return kept.unionByName(near.join(changed, _same(near, changed, keys), "left_anti")).unionByName(
        spend_cells(touched, users, book))


def dashboard_totals(cells: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's tables: totals by category, by day and by month."""
    total = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    dated = cells.where("day IS NOT NULL")
    return {
        "category_totals": cells.where("category IS NOT NULL").groupBy("user_id", "category").agg(*total),
        "daily_totals": dated.groupBy("user_id", "day").agg(*total),
        "monthly_totals": dated.groupBy("user_id", F.trunc("day", "month").alias("month")).agg(*total),
    }


def changed_months(old: DataFrame, new: DataFrame, changed: DataFrame) -> DataFrame:
    """Count and total before and after for every user, month and category whose counted expenses changed."""
    month = F.trunc("day", "month").alias("month")
    wanted = changed.where("in_month AND day IS NOT NULL AND category IS NOT NULL").select("user_id", month, "category").distinct()

    def figures(cells: DataFrame, name: str) -> DataFrame:
        near, _ = split_by_keys(cells.select("user_id", month, "category", "n", "total"), wanted, MONTH_KEYS)
        return near.join(wanted, MONTH_KEYS, "left_semi").groupBy(*MONTH_KEYS).agg(
            F.sum("n").alias(f"n_{name}"), F.sum("total").alias(f"total_{name}"))

    both = wanted.join(figures(old, "before"), MONTH_KEYS, "left").join(figures(new, "after"), MONTH_KEYS, "left")
    return both.fillna(0).select(*MONTH_KEYS, "n_before", "total_before", "n_after", "total_after")
