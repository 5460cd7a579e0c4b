"""Validation and table-change jobs: form checks, edit merges, registrations, profile updates, ingest.

Jobs that change a table write the new snapshot (and any quarantine table) into
a fresh run folder under the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.functions.columns import iso_date, to_money
from spendlens.operators import changes, forms, validation
from spendlens.plans.fx_sql import FX_RATES_SQL
from spendlens.session import run_dir
from spendlens.sources.tables import LEDGER_TABLES, Ledger, create_tables, read_table, write_table


def validate_expenses(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return validation.validate_expenses(led.expenses, led.users, led.custom_categories, led.rates)


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return validation.validate_submissions(led.expense_submissions, led.users, led.custom_categories, led.rates)


def validate_recurring(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return validation.validate_recurring(led.recurring_expenses, led.users, led.custom_categories)


def validate_goals(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return validation.validate_goals(led.financial_goals, led.users)


def validate_profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return validation.validate_profile_updates(led.profile_updates, led.users, led.rates)


def update_expenses(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return changes.update_expenses(led.expenses, led.expense_edits)


def delete_expenses(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger(spark, folder)
    return changes.delete_expenses(led.expenses, led.expense_edits)


def expense_edit_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all grid-editor edits and write the new expenses snapshot."""
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "expense_edit_merge")
    return write_table(changes.merge_expense_edits(led.expenses, led.expense_edits), out, "expenses")


def user_registration(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Register signups; writes the new users table and the rejected requests, returns inserted rows."""
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "user_registration")
    inserted, rejected = changes.register_users(led.users, led.signups)
    inserted = write_table(inserted, out, "inserted_users")
    write_table(rejected, out, "rejected_signups")
    write_table(led.users.unionByName(inserted.drop("request_id")), out, "users")
    return inserted


def profile_update_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply valid profile updates (latest per user wins); writes new users and the quarantine."""
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "profile_update_merge")
    new_users, rejected = changes.merge_profile_updates(led.users, led.profile_updates, led.rates)
    write_table(rejected, out, "rejected_profile_updates")
    return write_table(new_users, out, "users")


def ledger_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read the five ledger tables with fixed schemas, type and check them, write typed tables.

    Missing source tables are read as empty.  Accepted rows go to typed tables,
    rejected rows to ``quarantine`` with table name, id and reasons.  Returns the
    accepted expenses as written.
    """
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "ledger_ingest")

    def source(name: str) -> DataFrame:
        if led.has_table(name):
            return read_table(spark, folder, name)
        return spark.createDataFrame([], schemas.STORED[name])

    users, custom = source("users"), source("custom_categories")
    typed = validation.typed_expenses(source("expenses"), users, custom, led.rates)
    recurring = validation.recurring_reasons(source("recurring_expenses"), users, custom)
    goals = validation.goal_reasons(source("financial_goals"), users)

    def quarantine(df: DataFrame, table: str) -> DataFrame:
        return df.where(F.size("reasons") > 0).select(F.lit(table).alias("table"), "id", "reasons")

    write_table(quarantine(typed, "expenses").unionByName(quarantine(recurring, "recurring_expenses"))
                .unionByName(quarantine(goals, "financial_goals")), out, "quarantine")
    write_table(users.select("id", "username", to_money("budget").alias("budget"), "currency"), out, "users")
    write_table(custom, out, "custom_categories")
    write_table(recurring.where(F.size("reasons") == 0).select(
        "id", "user_id", to_money("amount").alias("amount"), "category", "description", "frequency",
        iso_date("start_date").alias("start_date"), iso_date("end_date").alias("end_date")), out,
        "recurring_expenses")
    write_table(goals.where(F.size("reasons") == 0).select(
        "id", "user_id", "name", to_money("target_amount").alias("target_amount"),
        to_money("current_amount").alias("current_amount"), iso_date("target_date").alias("target_date")), out,
        "financial_goals")
    accepted = write_table(typed.where(F.size("reasons") == 0).drop("reasons"), out, "expenses")
    create_tables(spark, out, LEDGER_TABLES)
    return accepted


def settings_forms(spark: SparkSession, folder: str, templates: DataFrame, goals: DataFrame, names: DataFrame,
                   out: str | None = None) -> DataFrame:
    """Check new forms for recurring templates, goals and category names, and append the valid ones.

    The forms carry ``form_id`` and the columns of their table but ``id``.  Writes the new
    ``recurring_expenses``, ``financial_goals`` and ``custom_categories`` tables and the
    ``rejected_forms``; returns the decision on every form.  Forms that come again append nothing.
    """
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "settings_forms")
    decisions = []
    for kind, new, name in (("template", templates, "recurring_expenses"), ("goal", goals, "financial_goals"),
                            ("category", names, "custom_categories")):
        judged = write_table(forms.judged_forms(kind, new, led.users, led.custom_categories), out, f"{kind}_forms")
        write_table(forms.append_forms(led.table(name), judged), out, name)
        decisions.append(judged.select("kind", "form_id", "user_id", (F.size("reasons") == 0).alias("accepted"),
                                       "reasons", "new_id"))
    decided = write_table(decisions[0].union(decisions[1]).union(decisions[2]), out, "form_decisions")
    write_table(decided.where(~F.col("accepted")).drop("accepted", "new_id"), out, "rejected_forms")
    return decided


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ISO = "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"
_BUILTIN = "('Food', 'Transportation', 'Entertainment', 'Bills', 'Housing', 'Healthcare', 'Education', " \
           "'Shopping', 'Travel', 'Investments', 'Other')"
_FREQ = "('Daily', 'Weekly', 'Bi-weekly', 'Monthly', 'Quarterly', 'Yearly')"


def _reasons(*pairs: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{label}' END" for cond, label in pairs)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _custom(table: str, category: str = "category") -> str:
    return (f"EXISTS (SELECT 1 FROM custom_categories cc WHERE cc.user_id = {table}.user_id "
            f"AND cc.name = {table}.{category})")


def _cat_bad(t: str) -> str:
    return f"NOT (coalesce({t}.category IN {_BUILTIN}, false) OR {_custom(t)})"


_KNOWN = "EXISTS (SELECT 1 FROM users uu WHERE uu.id = {t}.user_id)"
_RATE = "EXISTS (SELECT 1 FROM fx_rates fr WHERE fr.currency = {t}.currency)"

VALIDATE_EXPENSES_SQL = f"""WITH {FX_RATES_SQL},
r AS (SELECT e.id, e.user_id, {_reasons(
    (f"{_ISO.format(c='e.date')} IS NULL", "bad_date"),
    ("e.amount IS NULL OR e.amount < 0.01", "bad_amount"),
    (f"NOT {_RATE.format(t='e')}", "bad_currency"),
    (_cat_bad("e"), "bad_category"),
    (f"NOT {_KNOWN.format(t='e')}", "unknown_user"))} AS reasons FROM expenses e)
SELECT id, user_id, reasons FROM r WHERE len(reasons) > 0"""

_MONEY = "(CASE WHEN regexp_full_match(trim(s.amount, ' \t\n\r\x0b\x0c'), '[0-9]+(\\.[0-9]{1,2})?') " \
         "THEN TRY_CAST(trim(s.amount, ' \t\n\r\x0b\x0c') AS DECIMAL(18,2)) END)"

VALIDATE_SUBMISSIONS_SQL = f"""WITH {FX_RATES_SQL},
j AS (SELECT s.*, {_ISO.format(c='s.date')} AS dv, {_MONEY} AS mv,
             {_KNOWN.format(t='s')} AS known, {_RATE.format(t='s')} AS rate_ok,
             (coalesce(s.category IN {_BUILTIN}, false) OR {_custom('s')}) AS cat_ok
      FROM expense_submissions s),
r AS (SELECT *, {_reasons(("NOT known", "unknown_user"), ("dv IS NULL", "bad_date"),
                          ("mv IS NULL OR mv < 0.01", "bad_amount"), ("NOT cat_ok", "bad_category"),
                          ("NOT rate_ok", "bad_currency"))} AS reasons FROM j)
SELECT submission_id, submitted_at, len(reasons) = 0 AS ok, reasons, dv AS date,
       CASE WHEN mv >= 0.01 THEN mv END AS amount
FROM r"""

VALIDATE_RECURRING_SQL = f"""WITH r AS (SELECT e.id, e.user_id, {_reasons(
    ("e.amount IS NULL OR e.amount < 0.01", "bad_amount"),
    (_cat_bad("e"), "bad_category"),
    (f"NOT coalesce(e.frequency IN {_FREQ}, false)", "bad_frequency"),
    (f"{_ISO.format(c='e.start_date')} IS NULL", "bad_start"),
    (f"{_ISO.format(c='e.end_date')} IS NULL", "bad_end"),
    (f"NOT {_KNOWN.format(t='e')}", "unknown_user"))} AS reasons FROM recurring_expenses e)
SELECT id, user_id, reasons FROM r WHERE len(reasons) > 0"""

VALIDATE_GOALS_SQL = f"""WITH r AS (SELECT g.id, g.user_id, {_reasons(
    ("g.target_amount IS NULL OR g.target_amount < 0.01", "bad_target"),
    ("g.current_amount IS NULL OR g.current_amount < 0", "bad_current"),
    (f"{_ISO.format(c='g.target_date')} IS NULL", "bad_date"),
    (f"NOT {_KNOWN.format(t='g')}", "unknown_user"))} AS reasons FROM financial_goals g)
SELECT id, user_id, reasons FROM r WHERE len(reasons) > 0"""

VALIDATE_PROFILE_UPDATES_SQL = f"""WITH {FX_RATES_SQL},
r AS (SELECT p.update_id, p.user_id, {_reasons(
    (f"NOT {_KNOWN.format(t='p')}", "unknown_user"),
    ("p.budget IS NULL OR p.budget < 0", "bad_budget"),
    (f"NOT {_RATE.format(t='p')}", "bad_currency"))} AS reasons FROM profile_updates p)
SELECT update_id, user_id, reasons FROM r WHERE len(reasons) > 0"""

_LATEST_UPDATE = """u AS (SELECT expense_id AS id, arg_max(struct_pack(date, amount, category, description, currency, tags),
                                            struct_pack(edited_at, edit_id)) AS v
      FROM expense_edits WHERE lower(action) = 'update' AND expense_id IS NOT NULL GROUP BY 1)"""

_APPLY = """SELECT e.id, e.user_id,
  CASE WHEN u.id IS NOT NULL THEN u.v.date ELSE e.date END AS date,
  CASE WHEN u.id IS NOT NULL THEN u.v.amount ELSE e.amount END AS amount,
  CASE WHEN u.id IS NOT NULL THEN u.v.category ELSE e.category END AS category,
  CASE WHEN u.id IS NOT NULL THEN u.v.description ELSE e.description END AS description,
  CASE WHEN u.id IS NOT NULL THEN u.v.currency ELSE e.currency END AS currency,
  CASE WHEN u.id IS NOT NULL THEN u.v.tags ELSE e.tags END AS tags
FROM {src} e LEFT JOIN u ON u.id = e.id"""

_DELETED = """(SELECT expense_id FROM expense_edits WHERE lower(action) = 'delete' AND expense_id IS NOT NULL)"""

UPDATE_EXPENSES_SQL = f"WITH {_LATEST_UPDATE}\n" + _APPLY.format(src="expenses")

DELETE_EXPENSES_SQL = f"SELECT * FROM expenses WHERE id NOT IN {_DELETED}"

EXPENSE_EDIT_MERGE_SQL = (f"WITH {_LATEST_UPDATE},\nkept AS (SELECT * FROM expenses WHERE id NOT IN {_DELETED})\n"
                          + _APPLY.format(src="kept"))

USER_REGISTRATION_SQL = """WITH f AS (
  SELECT username, arg_min(request_id, struct_pack(requested_at, request_id)) AS request_id,
         arg_min(currency, struct_pack(requested_at, request_id)) AS currency
  FROM signups WHERE username IS NOT NULL GROUP BY 1),
i AS (SELECT *, sha256('user' || chr(1) || request_id) AS h FROM f
      WHERE username NOT IN (SELECT username FROM users WHERE username IS NOT NULL))
SELECT request_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-a' || substr(h, 18, 3)
       || '-' || substr(h, 21, 12) AS id,
       username, CAST(NULL AS DOUBLE) AS budget, currency
FROM i"""

PROFILE_UPDATE_MERGE_SQL = f"""WITH {FX_RATES_SQL},
v AS (SELECT * FROM profile_updates p
      WHERE p.user_id IN (SELECT id FROM users) AND p.budget >= 0
        AND p.currency IN (SELECT currency FROM fx_rates)),
l AS (SELECT user_id, arg_max(struct_pack(budget, currency), struct_pack(updated_at, update_id)) AS v
      FROM v GROUP BY 1)
SELECT u.id, u.username, CASE WHEN l.user_id IS NOT NULL THEN l.v.budget ELSE u.budget END AS budget,
       CASE WHEN l.user_id IS NOT NULL THEN l.v.currency ELSE u.currency END AS currency
FROM users u LEFT JOIN l ON l.user_id = u.id"""

LEDGER_INGEST_SQL = f"""WITH {FX_RATES_SQL},
t AS (SELECT e.*, {_ISO.format(c='e.date')} AS dv, TRY_CAST(round(e.amount, 2) AS DECIMAL(18,2)) AS mv FROM expenses e)
SELECT id, user_id, dv AS date, mv AS amount, category, description, currency, tags FROM t
WHERE dv IS NOT NULL AND mv >= 0.01 AND {_RATE.format(t='t')} AND {_KNOWN.format(t='t')}
  AND (coalesce(t.category IN {_BUILTIN}, false) OR {_custom('t')})"""
