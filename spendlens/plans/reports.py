"""Report jobs over the stored ledger: conversion, totals, categories, trends and rankings.

Each function reads the tables of ``folder`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the stored tables;
the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import reports as R
from spendlens.operators.currency import convert_expenses, currency_effect, spend_by
from spendlens.plans import DEFAULT_AS_OF
from spendlens.plans.fx_sql import CONVERTED_SQL, DATED_SQL, FX_RATES_SQL
from spendlens.sources.rates import RateBook, daily_rates, load_fx_rates
from spendlens.sources.tables import Ledger

EXPENSE_COLUMNS = ["id", "user_id", "date", "amount", "category", "description", "currency", "tags"]


def fx_rates_load(spark: SparkSession, folder: str) -> DataFrame:
    """Current exchange rates (units per US dollar); warns when the defaults are used."""
    rates = load_fx_rates(Ledger(spark, folder).rate_snapshots)
    RateBook(rates)  # size check and default-rate warning
    return rates


def convert_currency(spark: SparkSession, folder: str, fx: str = "standard") -> DataFrame:
    """Every convertible expense restated in its owner's display currency."""
    led = Ledger(spark, folder)
    conv = convert_expenses(led.expenses, led.users, led.rates, fx=fx)
    return conv.select("id", "user_id", "user_currency", "amount_converted")


def convert_currency_inverse(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy inverted conversion, kept to reproduce old displayed figures."""
    return convert_currency(spark, folder, fx="inverse")


def currency_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and foreign currency: spending at the exchange rates of the day and at current ones.

    Only rates from stored snapshots are used, never the defaults.
    """
    led = Ledger(spark, folder)
    effect = currency_effect(led.expenses, led.users, led.rates, daily_rates(led.rate_snapshots))
    return effect.select("user_id", "expense_currency", "user_currency", "n_expenses", "amount", "cost_then",
                         "cost_now")


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Where each user's money went: converted total per category and its share of the user's total."""
    led = Ledger(spark, folder)
    totals = R.category_totals(led.expenses, led.users, led.rates)
    return (R.with_share(totals)
            .select("user_id", F.col("user_currency").alias("currency"), "category", "total", "share_pct"))


def total_spend(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return R.total_spend(led.expenses, led.users, led.rates)


def average_expense(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return R.average_expense(led.expenses, led.users, led.rates)


def month_spend(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Converted spend in the calendar month (and year) of ``as_of``."""
    led = Ledger(spark, folder)
    return R.month_spend(led.expenses, led.users, led.rates, as_of, month="calendar")


def month_spend_any_year(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Converted spend in the month number of ``as_of`` in any year (the legacy figure)."""
    led = Ledger(spark, folder)
    return R.month_spend(led.expenses, led.users, led.rates, as_of, month="any_year")


def category_totals(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    led = Ledger(spark, folder)
    return R.category_totals(led.expenses, led.users, led.rates, start, end).drop("user_currency")


def category_share(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    led = Ledger(spark, folder)
    totals = R.category_totals(led.expenses, led.users, led.rates, start, end)
    return R.with_share(totals).select("user_id", "category", "share_pct")


def daily_trend(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    led = Ledger(spark, folder)
    return R.daily_trend(led.expenses, led.users, led.rates, start, end).select("user_id", "date", "total")


def monthly_totals(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    led = Ledger(spark, folder)
    return R.monthly_totals(led.expenses, led.users, led.rates, start, end).select("user_id", "month", "total")


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return R.date_bounds(Ledger(spark, folder).expenses)


def filter_date_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return R.filter_date_range(Ledger(spark, folder).expenses, start, end)


def amount_histogram(spark: SparkSession, folder: str, start=None, end=None, bins: int = 20) -> DataFrame:
    led = Ledger(spark, folder)
    return R.amount_histogram(led.expenses.where(R.in_range(start, end)), led.users, led.rates, bins)


def top_expenses(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    led = Ledger(spark, folder)
    return R.top_expenses(led.expenses, led.users, led.rates, k)


def top_categories(spark: SparkSession, folder: str, k: int = 5, start=None, end=None) -> DataFrame:
    led = Ledger(spark, folder)
    where = F.col("category").isNotNull() & R.in_range(start, end)
    totals = spend_by(led.expenses, led.users, led.rates, keys={"category": F.col("category")}, where=where)
    return R.top_categories(totals, k)


def user_expenses(spark: SparkSession, folder: str, user_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """The chosen users' expenses, all eight stored columns, untyped and unvalidated.

    ``user_ids`` may be a list (pushed to the Parquet scan as an IN filter) or a
    DataFrame with a ``user_id`` column (semi-joined); ``None`` means every user.
    """
    expenses = Ledger(spark, folder).expenses
    if user_ids is None:
        return expenses
    if isinstance(user_ids, DataFrame):
        return expenses.join(user_ids.select("user_id").distinct(), "user_id", "left_semi").select(EXPENSE_COLUMNS)
    return expenses.where(F.col("user_id").isin(list(user_ids)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, with default parameters.

FX_RATES_LOAD_SQL = f"WITH {FX_RATES_SQL} SELECT currency, rate, fetched_at FROM fx_rates"

CONVERT_CURRENCY_SQL = f"""WITH {CONVERTED_SQL}
SELECT id, user_id, user_currency, amount_converted FROM conv"""

CONVERT_CURRENCY_INVERSE_SQL = f"""WITH {FX_RATES_SQL}
SELECT e.id, e.user_id, u.currency AS user_currency, e.amount * re.rate / ru.rate AS amount_converted
FROM expenses e JOIN users u ON u.id = e.user_id
JOIN fx_rates re ON re.currency = e.currency JOIN fx_rates ru ON ru.currency = u.currency
WHERE e.amount IS NOT NULL"""

CURRENCY_EFFECT_JOB_SQL = f"""WITH {CONVERTED_SQL},
docs AS (SELECT fetched_at, json_extract(payload, '$.rates') AS rates FROM rate_snapshots
         WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.rates') = 'OBJECT'),
named AS (SELECT fetched_at, k AS currency, json_extract(rates, '$."' || k || '"') AS v
          FROM docs, unnest(json_keys(rates)) AS t(k)),
past AS (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, fetched_at, currency,
                CAST(CAST(v AS VARCHAR) AS DOUBLE) AS rate
         FROM named WHERE json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')),
wanted AS (SELECT currency, d FROM conv UNION SELECT user_currency, d FROM conv),
then_rates AS (SELECT w.currency, w.d, arg_max(p.rate, p.fetched_at) AS rate
               FROM wanted w JOIN past p ON p.currency = w.currency AND p.day <= w.d GROUP BY 1, 2)
SELECT c.user_id, c.currency AS expense_currency, c.user_currency, count(*) AS n_expenses, sum(c.amount) AS amount,
       sum(c.amount * u.rate / e.rate) AS cost_then, sum(c.amount_converted) AS cost_now
FROM conv c JOIN then_rates e ON e.currency = c.currency AND e.d = c.d
JOIN then_rates u ON u.currency = c.user_currency AND u.d = c.d
WHERE c.currency <> c.user_currency GROUP BY 1, 2, 3"""

CATEGORY_BREAKDOWN_SQL = f"""WITH {CONVERTED_SQL},
t AS (SELECT user_id, user_currency AS currency, category, sum(amount_converted) AS total
      FROM conv WHERE category IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, currency, category, total,
       CASE WHEN sum(total) OVER (PARTITION BY user_id) <> 0
            THEN total / sum(total) OVER (PARTITION BY user_id) * 100 END AS share_pct
FROM t"""

TOTAL_SPEND_SQL = f"""WITH {CONVERTED_SQL}
SELECT user_id, count(*) AS n_expenses, sum(amount_converted) AS total FROM conv GROUP BY 1"""

AVERAGE_EXPENSE_SQL = f"""WITH {CONVERTED_SQL}
SELECT user_id, sum(amount_converted) / count(*) AS avg_per_expense FROM conv GROUP BY 1"""

MONTH_SPEND_SQL = f"""WITH {CONVERTED_SQL}
SELECT user_id, coalesce(sum(amount_converted) FILTER (WHERE d >= DATE '2024-12-01' AND d <= DATE '2024-12-31'), 0)
       AS this_month
FROM conv GROUP BY 1"""

MONTH_SPEND_ANY_YEAR_SQL = f"""WITH {CONVERTED_SQL}
SELECT user_id, coalesce(sum(amount_converted) FILTER (WHERE month(d) = 12), 0) AS this_month
FROM conv GROUP BY 1"""

CATEGORY_TOTALS_SQL = f"""WITH {CONVERTED_SQL}
SELECT user_id, category, count(*) AS n_expenses, sum(amount_converted) AS total
FROM conv WHERE category IS NOT NULL GROUP BY 1, 2"""

CATEGORY_SHARE_SQL = f"""WITH {CONVERTED_SQL},
t AS (SELECT user_id, category, sum(amount_converted) AS total FROM conv WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT user_id, category,
       CASE WHEN sum(total) OVER (PARTITION BY user_id) <> 0
            THEN total / sum(total) OVER (PARTITION BY user_id) * 100 END AS share_pct
FROM t"""

DAILY_TREND_SQL = f"""WITH {CONVERTED_SQL}
SELECT user_id, d AS date, sum(amount_converted) AS total FROM conv WHERE d IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TOTALS_SQL = f"""WITH {CONVERTED_SQL}
SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month, sum(amount_converted) AS total
FROM conv WHERE d IS NOT NULL GROUP BY 1, 2"""

DATE_BOUNDS_SQL = f"""WITH {DATED_SQL}
SELECT user_id, min(d) AS first_date, max(d) AS last_date, count(*) AS n_dated
FROM dated WHERE d IS NOT NULL GROUP BY 1"""

FILTER_DATE_RANGE_SQL = f"""WITH {DATED_SQL}
SELECT id, user_id, d AS date, amount, category, description, currency, tags FROM dated WHERE d IS NOT NULL"""

AMOUNT_HISTOGRAM_SQL = f"""WITH {CONVERTED_SQL},
c AS (SELECT * FROM conv WHERE d IS NOT NULL),
b AS (SELECT user_id, min(amount_converted) AS lo, max(amount_converted) AS hi FROM c GROUP BY 1),
x AS (SELECT c.user_id, lo, hi, (hi - lo) / 20 AS w,
             CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((amount_converted - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM c JOIN b USING (user_id))
SELECT user_id, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS n
FROM x GROUP BY user_id, bin, lo, hi, w"""

TOP_EXPENSES_SQL = f"""WITH {CONVERTED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY amount_converted DESC, id ASC) AS rank FROM conv)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, d AS date, amount_converted, category, description
FROM r WHERE rank <= 5"""

TOP_CATEGORIES_SQL = f"""WITH {CONVERTED_SQL},
t AS (SELECT user_id, category, sum(amount_converted) AS total FROM conv
      WHERE category IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category ASC) AS rank FROM t)
SELECT user_id, CAST(rank AS INTEGER) AS rank, category, total FROM r WHERE rank <= 5"""

USER_EXPENSES_SQL = "SELECT id, user_id, date, amount, category, description, currency, tags FROM expenses"
