"""Spending reports per user: totals, categories, trends, histogram and top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import as_of_month_start, iso_date, parse_as_of
from spendlens.operators.currency import convert_expenses, spend_by
from spendlens.sources.rates import RateBook

DateLike = str | dt.date | None


def _date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_range(start: DateLike = None, end: DateLike = None, column: str = "date") -> Column:
    """True for a real ``yyyy-MM-dd`` date within ``[start, end]``; an omitted bound sets no limit.

    Such dates sort as text, so the bounds are compared with the stored text and reach the Parquet scan.
    """
    cond = iso_date(column).isNotNull()
    if _date(start) is not None:
        cond = (F.col(column) >= F.lit(_date(start).isoformat())) & cond
    if _date(end) is not None:
        cond = (F.col(column) <= F.lit(_date(end).isoformat())) & cond
    return cond


def filter_date_range(expenses: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Expenses with a real date in ``[start, end]``, the date typed; invalid dates never pass."""
    return (expenses.where(in_range(start, end))
            .withColumn("date", iso_date("date"))
            .select("id", "user_id", "date", "amount", "category", "description", "currency", "tags"))


def date_bounds(expenses: DataFrame) -> DataFrame:
    """First and last real expense date per user, with the number of dated rows."""
    d = expenses.select("user_id", iso_date("date").alias("d")).where(F.col("d").isNotNull())
    return d.groupBy("user_id").agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"),
                                    F.count(F.lit(1)).alias("n_dated"))


def total_spend(expenses: DataFrame, users: DataFrame, book: RateBook, fx: str = "standard") -> DataFrame:
    """All-time converted spend per user: ``n_expenses`` and ``total``."""
    return spend_by(expenses, users, book, fx=fx).select("user_id", "n_expenses", "total")


def average_expense(expenses: DataFrame, users: DataFrame, book: RateBook,
                    fx: str = "standard") -> DataFrame:
    """Mean converted amount per expense row (not per day)."""
    s = spend_by(expenses, users, book, fx=fx)
    return s.select("user_id", (F.col("total") / F.col("n_expenses")).alias("avg_per_expense"))


def this_month_condition(as_of, month: str = "calendar") -> Column:
    """Rows dated in the month of ``as_of``: same year and month, or (``any_year``) same month number."""
    d = iso_date("date")
    if month == "calendar":
        return F.trunc(d, "month") == F.lit(as_of_month_start(as_of))
    if month == "any_year":
        return F.month(d) == F.lit(parse_as_of(as_of).month)
    raise ValueError("month must be 'calendar' or 'any_year'")


def month_spend(expenses: DataFrame, users: DataFrame, book: RateBook, as_of,
                month: str = "calendar", fx: str = "standard") -> DataFrame:
    """Converted spend in the month of ``as_of`` (later days included), 0 when none."""
    s = spend_by(expenses, users, book, fx=fx, conditions={"this_month": this_month_condition(as_of, month)})
    return s.select("user_id", "this_month")


def category_totals(expenses: DataFrame, users: DataFrame, book: RateBook, start: DateLike = None,
                    end: DateLike = None, fx: str = "standard") -> DataFrame:
    """Converted spend per user and exact category; NULL categories left out.

    Without bounds dates do not matter; with a bound only real dates in range count.
    """
    where = F.col("category").isNotNull()
    if _date(start) is not None or _date(end) is not None:
        where = where & in_range(start, end)
    s = spend_by(expenses, users, book, keys={"category": F.col("category")}, where=where, fx=fx)
    return s.select("user_id", "user_currency", "category", "n_expenses", "total")


def with_share(totals: DataFrame) -> DataFrame:
    """Add ``share_pct``: each row's total as a percentage of its user's sum (NULL if that sum is 0).

    The window runs over the already aggregated per-category rows.
    """
    user_sum = F.sum("total").over(Window.partitionBy("user_id"))
    return totals.withColumn("share_pct", F.when(user_sum != 0, F.col("total") / user_sum * 100))


def daily_trend(expenses: DataFrame, users: DataFrame, book: RateBook, start: DateLike = None,
                end: DateLike = None, fx: str = "standard") -> DataFrame:
    """Converted spend per user and real calendar day; days without spending have no row."""
    s = spend_by(expenses, users, book, keys={"date": iso_date("date")}, where=in_range(start, end), fx=fx)
    return s.select("user_id", "date", "n_expenses", "total")


def monthly_totals(expenses: DataFrame, users: DataFrame, book: RateBook, start: DateLike = None,
                   end: DateLike = None, fx: str = "standard") -> DataFrame:
    """Converted spend per user and month, labelled by the month's first day."""
    s = spend_by(expenses, users, book, keys={"month": F.trunc(iso_date("date"), "month")},
                 where=in_range(start, end), fx=fx)
    return s.select("user_id", "month", "n_expenses", "total")


def amount_histogram(expenses: DataFrame, users: DataFrame, book: RateBook, bins: int = 20,
                     fx: str = "standard") -> DataFrame:
    """Counts of converted amounts in ``bins`` equal-width bins from each user's min to max.

    The largest amount falls in the last bin; when min equals max every amount is
    in bin 1.  Only non-empty bins get a row.  Equal amounts are counted before any
    join, so an account's join partition holds its distinct amounts, not its rows.
    """
    equal = expenses.where(F.col("amount").isNotNull()).groupBy("user_id", "currency", "amount").agg(
        F.count(F.lit(1)).alias("n"))
    converted = convert_expenses(equal, users, book, fx=fx).select("user_id", "amount_converted", "n")
    bounds = converted.groupBy("user_id").agg(F.min("amount_converted").alias("lo"),
                                              F.max("amount_converted").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.floor((F.col("amount_converted") - F.col("lo")) / width).cast("int") + 1
    binned = converted.join(bounds, "user_id").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))))
    counts = binned.groupBy("user_id", "bin", "lo", "hi").agg(F.sum("n").alias("n"))
    return counts.select("user_id", "bin",
                         (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                         (F.col("lo") + F.col("bin") * width).alias("bin_high"), "n")


def _top(rows: DataFrame, keys: list[str], amount: str, k: int) -> DataFrame:
    """The ``k`` largest rows per ``keys``, ties by id ascending, with their ``rank``.

    ``row_number() <= k`` lets Spark keep only the top ``k`` in each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(amount), F.asc("id"))
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_expenses(expenses: DataFrame, users: DataFrame, book: RateBook, k: int = 5,
                 fx: str = "standard") -> DataFrame:
    """Each user's ``k`` largest converted expenses, ties by id ascending.

    Conversion keeps the order of amounts in one currency, so the ``k`` largest per
    user and currency are found first and only those are joined to ``users``.
    """
    largest = _top(expenses.where(F.col("amount").isNotNull()), ["user_id", "currency"], "amount", k).drop("rank")
    ranked = _top(convert_expenses(largest, users, book, fx=fx), ["user_id"], "amount_converted", k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "id",
                         iso_date("date").alias("date"), "amount_converted", "category", "description")


def top_categories(totals: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` largest categories by total, ties by category in code-point order."""
    w = Window.partitionBy("user_id").orderBy(F.desc("total"), F.asc("category"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "category", "total")
