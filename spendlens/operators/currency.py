"""Currency conversion into each user's display currency.

Rates are units per US dollar.  The standard conversion of an amount into the
user's currency is ``amount * rate[user] / rate[expense]``.  ``fx="inverse"``
gives the legacy figure ``amount * rate[expense] / rate[user]``, kept only so old
displayed numbers can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date
from spendlens.sources.rates import RateBook

FX_MODES = ("standard", "inverse")


def _check(fx: str) -> None:
    if fx not in FX_MODES:
        raise ValueError(f"fx must be one of {FX_MODES}, got {fx!r}")


def user_rates(users: DataFrame, book: RateBook) -> DataFrame:
    """``(user_id, user_currency, budget, r_user)`` for users whose currency has a rate."""
    u = users.select(F.col("id").alias("user_id"), F.col("currency").alias("user_currency"), "budget")
    return book.attach(u, "user_currency", "r_user").where(F.col("r_user").isNotNull())


def convert_expenses(expenses: DataFrame, users: DataFrame, book: RateBook,
                     fx: str = "standard") -> DataFrame:
    """One row per convertible expense, with ``user_currency`` and ``amount_converted``.

    An expense converts when its amount is not NULL, its owner has a users row and
    both currencies have a rate.  All stored expense columns are kept.  This is a
    row-level join on ``user_id``.  Adaptive execution splits the partition of a very
    large account unless a later step groups by ``user_id``, so reports reduce their
    rows first.
    """
    _check(fx)
    e = book.attach(expenses.where(F.col("amount").isNotNull()), "currency", "r_exp")
    e = e.where(F.col("r_exp").isNotNull())
    j = e.join(user_rates(users, book).drop("budget"), "user_id")
    if fx == "standard":
        converted = F.col("amount") * F.col("r_user") / F.col("r_exp")
    else:
        converted = F.col("amount") * F.col("r_exp") / F.col("r_user")
    return j.withColumn("amount_converted", converted).drop("r_exp", "r_user")


def currency_effect(expenses: DataFrame, users: DataFrame, book: RateBook, daily: DataFrame) -> DataFrame:
    """What each user's foreign-currency spending cost at the rates of its day, and what it costs at current rates.

    ``daily`` holds ``(currency, day, rate)``; later dates use its last day.  An expense counts when it
    has an amount and a real date, and both currencies have a current rate and one on that date.
    Expenses are summed per user, currency and day before any join.
    """
    last = daily.agg(F.max("day")).first()[0]
    sums = (expenses.select("user_id", F.col("currency").alias("expense_currency"), "amount",
                            F.least(iso_date("date"), F.lit(last).cast("date")).alias("day"), iso_date("date").alias("date"))
            .where(F.col("amount").isNotNull() & F.col("date").isNotNull())
            .groupBy("user_id", "expense_currency", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    foreign = sums.join(user_rates(users, book).drop("budget"), "user_id").where(
        F.col("expense_currency") != F.col("user_currency"))
    foreign = book.attach(foreign, "expense_currency", "r_exp").where(F.col("r_exp").isNotNull())
    for currency, rate in (("expense_currency", "then_exp"), ("user_currency", "then_user")):
        foreign = foreign.join(daily.where("rate != 0").select(F.col("currency").alias(currency), "day", F.col("rate").alias(rate)),
                               [currency, "day"])
    return foreign.groupBy("user_id", "expense_currency", "user_currency").agg(
        F.sum("n").alias("n_expenses"), F.sum("amount").alias("amount"),
        F.sum(F.col("amount") * F.col("then_user") / F.col("then_exp")).alias("cost_then"),
        F.sum(F.col("amount") * F.col("r_user") / F.col("r_exp")).alias("cost_now"))


def spend_by(expenses: DataFrame, users: DataFrame, book: RateBook,
             keys: dict[str, Column] | None = None, where: Column | None = None,
             fx: str = "standard", conditions: dict[str, Column] | None = None) -> DataFrame:
    """Converted spend per user and ``keys``: ``n_expenses``, ``total`` and conditional sums.

    Each expense is first restated in US dollars and summed per user and key
    before any join, so the shuffle carries one partial sum per group instead of
    every row, however many rows one account holds.  Only then is the small
    result joined to ``users`` and scaled by the user's rate.  ``conditions`` maps
    output names to row predicates; their sums are 0, not NULL, when no row matches.
    """
    _check(fx)
    keys = keys or {}
    conditions = conditions or {}
    e = expenses.where(F.col("amount").isNotNull())
    if where is not None:
        e = e.where(where)
    e = book.attach(e, "currency", "r_exp").where(F.col("r_exp").isNotNull())
    unit = F.col("amount") / F.col("r_exp") if fx == "standard" else F.col("amount") * F.col("r_exp")
    e = e.select("user_id", *[c.alias(k) for k, c in keys.items()], unit.alias("unit"),
                 *[F.coalesce(c, F.lit(False)).alias(f"__c_{k}") for k, c in conditions.items()])
    partial = e.groupBy("user_id", *keys).agg(
        F.count(F.lit(1)).alias("n_expenses"),
        F.sum("unit").alias("unit_sum"),
        *[F.sum(F.when(F.col(f"__c_{k}"), F.col("unit"))).alias(f"__s_{k}") for k in conditions])
    j = partial.join(user_rates(users, book), "user_id")

    def scale(c: Column) -> Column:
        return c * F.col("r_user") if fx == "standard" else c / F.col("r_user")

    return j.select("user_id", "user_currency", "budget", *keys, "n_expenses",
                    scale(F.col("unit_sum")).alias("total"),
                    *[F.coalesce(scale(F.col(f"__s_{k}")), F.lit(0.0)).alias(k) for k in conditions])
