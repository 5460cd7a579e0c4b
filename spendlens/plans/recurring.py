"""Jobs on recurring payments and repeated entries: which due dates were paid, which payments recur, what next
month brings, and which expenses stand twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.columns import as_of_month_start, parse_as_of
from spendlens.operators import duplicates, recurring
from spendlens.operators.accounts import goal_listing
from spendlens.operators.goals import goal_progress
from spendlens.plans import DEFAULT_AS_OF
from spendlens.plans.accounts import GOAL_PROGRESS_SQL, RECURRING_LISTING_SQL
from spendlens.session import run_dir
from spendlens.sources.tables import Ledger, write_table


def recurring_due_matches(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, expenses: DataFrame | None = None) -> DataFrame:
    """Every due date up to `as_of` with the expense that paid it, if any. `expenses` defaults to the stored ones."""
    led = Ledger(spark, folder)
    expenses = led.expenses if expenses is None else expenses
    return recurring.due_matches(led.recurring_expenses, expenses, led.users, led.rates, parse_as_of(as_of).date())


def recurring_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Regular payments among the stored expenses, as proposals for templates."""
    return recurring.regular_payments(Ledger(spark, folder).expenses)


def duplicate_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stored expenses that look like one purchase entered twice."""
    return duplicates.duplicate_expenses(Ledger(spark, folder).expenses)


def month_ahead_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Each user's bills, savings and what their budget leaves in the month after `as_of`.

    Writes the month's single payments with their dates as `due_payments`, and the result as `month_ahead`, to
    a new run folder or to `out`.
    """
    led = Ledger(spark, folder)
    goals = goal_progress(led.financial_goals, as_of).select("id", "daily_savings")
    savings = goal_listing(led.financial_goals).join(goals, "id")
    month = (as_of_month_start(as_of) + dt.timedelta(days=32)).replace(day=1)
    plan, payments = recurring.month_ahead(led.users, led.recurring_expenses, savings, month)
    out = out or run_dir(spark, "month_ahead_job")
    write_table(payments, out, "due_payments")
    return write_table(plan, out, "month_ahead")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.

#: Due dates through :until; a CTE named due.
DUE_DATES_SQL = f"""
listing AS ({RECURRING_LISTING_SQL}),
steps AS (
  SELECT *, least(coalesce(end_date, DATE ':until'), DATE ':until') AS last_date,
         CASE frequency WHEN 'Daily' THEN 1 WHEN 'Weekly' THEN 7 WHEN 'Bi-weekly' THEN 14 END AS days,
         CASE frequency WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 WHEN 'Yearly' THEN 12 END AS months
  FROM listing WHERE amount > 0 AND valid_frequency AND start_date IS NOT NULL),
due AS (
  SELECT id AS template_id, user_id, category, description, amount,
         CAST(CASE WHEN days IS NOT NULL THEN start_date + CAST(n * days AS INTEGER)
              ELSE start_date + to_months(CAST(n * months AS INTEGER)) END AS DATE) AS due_date
  FROM (SELECT *, unnest(range(0, CASE WHEN last_date < start_date THEN 0
                                  WHEN days IS NOT NULL THEN (last_date - start_date) // days + 1
                                  ELSE date_diff('month', start_date, last_date) // months + 1 END)) AS n FROM steps)
  WHERE CASE WHEN days IS NOT NULL THEN true
             ELSE CAST(start_date + to_months(CAST(n * months AS INTEGER)) AS DATE) <= last_date END)"""

MONTH_AHEAD_JOB_SQL = f"""WITH {DUE_DATES_SQL.replace(":until", "2025-01-31")},
bills AS (SELECT user_id, count(*) AS n_bills, sum(amount) AS bills FROM due WHERE due_date >= DATE '2025-01-01' GROUP BY 1),
progress AS ({GOAL_PROGRESS_SQL}),
savings AS (SELECT p.user_id, sum(p.daily_savings * greatest(0, date_diff('day', DATE '2025-01-01',
                   least(DATE '2025-02-01', try_strptime(g.target_date, '%Y-%m-%d')::DATE)))) AS savings
            FROM progress p JOIN financial_goals g USING (id) WHERE p.daily_savings > 0 GROUP BY 1)
SELECT u.id AS user_id, u.currency, u.budget, coalesce(b.n_bills, 0) AS n_bills, coalesce(b.bills, 0) AS bills,
       coalesce(s.savings, 0) AS savings,
       CASE WHEN u.budget <> 0 THEN u.budget - coalesce(b.bills, 0) - coalesce(s.savings, 0) END AS left_over
FROM users u LEFT JOIN bills b ON b.user_id = u.id LEFT JOIN savings s ON s.user_id = u.id"""

#: Regular payments among {expenses}.
REGULAR_PAYMENTS_SQL = """
days AS (SELECT DISTINCT user_id, category, description, currency, amount,
                CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
         FROM {expenses} WHERE amount > 0 AND user_id IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL AND currency IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id, category, description, currency, amount ORDER BY day) AS gap
         FROM days WHERE day IS NOT NULL),
g AS (SELECT user_id, category, description, currency, amount, count(*) AS n_dates, min(day) AS first_date, max(day) AS last_date,
             min(gap) AS a, max(gap) AS b FROM gaps GROUP BY ALL HAVING count(*) >= 4)
SELECT user_id, category, description, currency, amount, p.frequency, n_dates, first_date, last_date
FROM g JOIN (VALUES ('Daily', 1, 1), ('Weekly', 6, 8), ('Bi-weekly', 13, 15), ('Monthly', 27, 32), ('Quarterly', 88, 93),
             ('Yearly', 364, 367)) AS p(frequency, low, high) ON a >= low AND b <= high"""

#: Pairs that look alike among {expenses}, comparing all of a user's.
DUPLICATE_PAIRS_SQL = """
e AS (SELECT id, user_id, amount, currency, lower(coalesce(description, '')) AS t,
             CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
      FROM {expenses}),
p AS (SELECT a.id AS first_id, b.id AS second_id, a.user_id, CAST(abs(a.day - b.day) AS INTEGER) AS days_apart, a.t AS s, b.t
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.amount = b.amount AND a.currency = b.currency AND a.id < b.id
      WHERE abs(a.day - b.day) <= 1)
SELECT first_id, second_id, user_id, days_apart, CAST(levenshtein(s, t) AS INTEGER) AS edits FROM p
WHERE 5 * levenshtein(s, t) <= greatest(length(s), length(t))"""
