"""The job that brings stored dashboard totals up to date after a batch of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import increment
from spendlens.operators.changes import EXPENSE_COLUMNS, merge_expense_edits
from spendlens.plans.changes import EXPENSE_EDIT_MERGE_SQL
from spendlens.plans.fx_sql import CONVERTED_SQL
from spendlens.session import run_dir
from spendlens.sources.tables import Ledger, table_path, write_table


def dashboard_increment(spark: SparkSession, folder: str, out: str | None = None, before: str | None = None) -> DataFrame:
    """Applies waiting edits and returns each monthly category figure that they changed, before and after.

    Writes to `out` (a new run folder by default) the new `expenses`, `spend_cells`, and from these
    `category_totals`, `daily_totals` and `monthly_totals`; also `expenses_before`, the edited expenses as they were. before: the `out` of an earlier run, whose
    expenses and cells are carried on; without it, both start from the folder's expenses. Edits that were
    applied already change nothing.
    """
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "dashboard_increment")
    expenses = spark.read.parquet(table_path(before, "expenses")) if before else led.expenses
    cells = (spark.read.parquet(table_path(before, "spend_cells")) if before
             else write_table(increment.spend_cells(expenses, led.users, led.rates), out, "spend_cells_before"))
    ids = led.expense_edits.select(F.col("expense_id").alias("id"))
    near, untouched = increment.split_by_keys(expenses, ids, ["id"])
    near = write_table(near, out, "expenses_near")
    write_table(near.join(ids, "id", "left_semi"), out, "expenses_before")
    merged = write_table(merge_expense_edits(near, led.expense_edits), out, "expenses_merged")
    edited = write_table(untouched.select(EXPENSE_COLUMNS).unionByName(merged), out, "expenses")
    changed = write_table(increment.changed_cells(near, merged, led.users, led.rates), out, "changed_cells")
    # Only cells of changed months are compared and replaced; all others pass straight into the new table.
    old, kept = increment.split_by_months(cells, changed)
    old = write_table(old, out, "month_cells_before")
    new = write_table(increment.updated_cells(old, changed, edited, led.users, led.rates), out, "month_cells")
    updated = write_table(kept.unionByName(new), out, "spend_cells")
    for name, totals in increment.dashboard_totals(updated).items():
        write_table(totals, out, name)
    return increment.changed_months(old, new, changed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): everything added up before and after.

_COUNTED = """SELECT id, user_id, CAST(date_trunc('month', d) AS DATE) AS month, category, amount, currency, amount_converted
  FROM {conv} WHERE d IS NOT NULL AND category IS NOT NULL"""

_AFTER = "conv_after AS (" + CONVERTED_SQL.split("conv AS (")[1].replace("FROM expenses e", "FROM merged e")

DASHBOARD_INCREMENT_SQL = f"""WITH {CONVERTED_SQL},
merged AS ({EXPENSE_EDIT_MERGE_SQL}),
{_AFTER},
b AS ({_COUNTED.format(conv="conv")}),
a AS ({_COUNTED.format(conv="conv_after")}),
k AS (SELECT DISTINCT user_id, month, category FROM (
        (SELECT id, user_id, month, category, amount, currency FROM b EXCEPT SELECT id, user_id, month, category, amount, currency FROM a)
        UNION ALL
        (SELECT id, user_id, month, category, amount, currency FROM a EXCEPT SELECT id, user_id, month, category, amount, currency FROM b))),
sb AS (SELECT user_id, month, category, count(*) AS n, sum(amount_converted) AS total FROM b GROUP BY ALL),
sa AS (SELECT user_id, month, category, count(*) AS n, sum(amount_converted) AS total FROM a GROUP BY ALL)
SELECT k.user_id, k.month, k.category, coalesce(sb.n, 0) AS n_before, coalesce(sb.total, 0) AS total_before,
       coalesce(sa.n, 0) AS n_after, coalesce(sa.total, 0) AS total_after
FROM k LEFT JOIN sb USING (user_id, month, category) LEFT JOIN sa USING (user_id, month, category)"""
