"""Account-page jobs: user lookup, categories, recurring templates, goals, budgets and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.constants import BUILTIN_CATEGORIES
from spendlens.operators import accounts, budgets, categories, goals, summary
from spendlens.plans import DEFAULT_AS_OF
from spendlens.plans.fx_sql import CONVERTED_SQL, FX_RATES_SQL
from spendlens.sources.tables import Ledger


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    """Existing users for the batch of usernames asked for in signups (exact match)."""
    led = Ledger(spark, folder)
    return accounts.lookup_users(led.users, led.signups)


def recurring_listing(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.recurring_listing(Ledger(spark, folder).recurring_expenses)


def goal_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's savings goals with typed target dates, the read behind the goals page."""
    return accounts.goal_listing(Ledger(spark, folder).financial_goals)


def category_catalog(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return categories.category_catalog(led.users, led.custom_categories)


def custom_category_list(spark: SparkSession, folder: str) -> DataFrame:
    return categories.custom_category_list(Ledger(spark, folder).custom_categories)


def goal_progress(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return goals.goal_progress(Ledger(spark, folder).financial_goals, as_of)


def budget_progress(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    led = Ledger(spark, folder)
    return budgets.budget_progress(led.expenses, led.users, led.rates, as_of)


def budget_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's spending against the budget and currency that were in force at its end."""
    led = Ledger(spark, folder)
    return budgets.budget_in_force(led.expenses, led.users, led.profile_updates, led.rates)


def spending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Top three categories and total on unconverted amounts, in an advice request text."""
    return summary.spending_summary(Ledger(spark, folder).expenses)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.

LOOKUP_USERS_SQL = """SELECT id, username, budget, currency FROM users
WHERE username IN (SELECT username FROM signups WHERE username IS NOT NULL)"""

_ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"

RECURRING_LISTING_SQL = f"""SELECT id, user_id, amount, category, description, frequency,
  {_ISO.format(c="start_date")} AS start_date, {_ISO.format(c="end_date")} AS end_date,
  coalesce(frequency IN ('Daily', 'Weekly', 'Bi-weekly', 'Monthly', 'Quarterly', 'Yearly'), false) AS valid_frequency
FROM recurring_expenses"""

GOAL_LISTING_SQL = f"""SELECT id, user_id, name, target_amount, current_amount,
  {_ISO.format(c="target_date")} AS target_date
FROM financial_goals"""

_BUILTIN_VALUES = ", ".join(f"({i}, '{name}')" for i, name in enumerate(BUILTIN_CATEGORIES, 1))

CATEGORY_CATALOG_SQL = f"""SELECT u.id AS user_id, CAST(b.position AS INTEGER) AS position, b.name
FROM users u CROSS JOIN (VALUES {_BUILTIN_VALUES}) AS b(position, name)
UNION ALL
SELECT user_id, CAST(11 + row_number() OVER (PARTITION BY user_id ORDER BY id) AS INTEGER) AS position, name
FROM custom_categories WHERE name IS NOT NULL AND user_id IN (SELECT id FROM users)"""

CUSTOM_CATEGORY_LIST_SQL = """SELECT user_id, count(*) AS n_names, string_agg(name, ', ' ORDER BY name) AS names
FROM custom_categories WHERE name IS NOT NULL GROUP BY user_id"""

GOAL_PROGRESS_SQL = f"""WITH g AS (
  SELECT *, date_diff('day', DATE '2024-12-15', {_ISO.format(c="target_date")}) - 1 AS raw,
         CASE WHEN target_amount <> 0 THEN current_amount / target_amount * 100 END AS progress
  FROM financial_goals)
SELECT id, user_id, progress, CASE WHEN progress IS NOT NULL THEN least(progress / 100, 1.0) END AS bar,
       CASE WHEN raw IS NOT NULL THEN CAST(greatest(raw, 0) AS INTEGER) END AS days_left,
       CASE WHEN raw > 0 THEN (target_amount - current_amount) / raw END AS daily_savings
FROM g"""

BUDGET_PROGRESS_SQL = f"""WITH {CONVERTED_SQL},
s AS (SELECT user_id, coalesce(sum(amount_converted) FILTER (WHERE d BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'), 0)
             AS this_month FROM conv GROUP BY 1)
SELECT s.user_id, u.budget, s.this_month, s.this_month / u.budget * 100 AS progress,
       least(s.this_month / u.budget, 1.0) AS bar
FROM s JOIN users u ON u.id = s.user_id WHERE u.budget IS NOT NULL AND u.budget <> 0"""

#: For each user and month, the latest valid update before the month's end is looked up among all of the user's.
BUDGET_IN_FORCE_SQL = f"""WITH {FX_RATES_SQL},
v AS (SELECT * FROM profile_updates p WHERE p.user_id IN (SELECT id FROM users) AND p.budget >= 0
      AND p.currency IN (SELECT currency FROM fx_rates)),
e AS (SELECT x.user_id, x.amount / r.rate AS dollars, CAST(date_trunc('month', {_ISO.format(c="x.date")}) AS DATE) AS month
      FROM expenses x JOIN fx_rates r ON r.currency = x.currency WHERE x.amount IS NOT NULL),
m AS (SELECT user_id, month, sum(dollars) AS dollars FROM e WHERE month IS NOT NULL GROUP BY 1, 2),
l AS (SELECT m.user_id, m.month, arg_max(struct_pack(budget := v.budget, currency := v.currency), struct_pack(v.updated_at, v.update_id)) AS s
      FROM m JOIN v ON v.user_id = m.user_id AND v.updated_at < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' GROUP BY 1, 2),
f AS (SELECT m.*, CASE WHEN l.user_id IS NULL THEN u.currency ELSE l.s.currency END AS currency,
             CASE WHEN l.user_id IS NULL THEN u.budget ELSE l.s.budget END AS budget
      FROM m JOIN users u ON u.id = m.user_id LEFT JOIN l ON l.user_id = m.user_id AND l.month = m.month)
SELECT user_id, month, f.currency, budget, dollars * r.rate AS spent,
       CASE WHEN budget <> 0 THEN dollars * r.rate / budget * 100 END AS progress
FROM f JOIN fx_rates r ON r.currency = f.currency"""

SPENDING_SUMMARY_SQL = """WITH t AS (SELECT user_id, coalesce(sum(amount), 0) AS total FROM expenses GROUP BY 1),
c AS (SELECT user_id, category, coalesce(sum(amount), 0) AS s FROM expenses WHERE category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, category ASC) AS rk FROM c),
k AS (SELECT user_id, list(category ORDER BY rk) AS top_categories FROM r WHERE rk <= 3 GROUP BY 1)
SELECT t.user_id, coalesce(k.top_categories, []) AS top_categories, t.total,
       printf('My biggest spending categories are %s, and I have spent %.2f in total. '
              || 'What practical steps could I take to save money?',
              array_to_string(coalesce(k.top_categories, []), ', '), t.total) AS prompt
FROM t LEFT JOIN k USING (user_id)"""
