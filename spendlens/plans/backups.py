"""Backup and export jobs: restore backup files, append their rows, write backups and CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import changes
from spendlens.session import run_dir
from spendlens.sources.backups import export_backups, restore_backups
from spendlens.sources.exports import csv_lines, expenses_csv, write_csv_files, write_user_files
from spendlens.sources.tables import Ledger, write_table

EXPENSE_COLUMNS = ["id", "user_id", "date", "amount", "category", "description", "currency", "tags"]
RECURRING_COLUMNS = ["id", "user_id", "amount", "category", "description", "frequency", "start_date", "end_date"]
GOAL_COLUMNS = ["id", "user_id", "name", "target_amount", "current_amount", "target_date"]


def backup_restore(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse backup files; writes restored templates, goals, names and rejected files, returns expenses."""
    restored = restore_backups(Ledger(spark, folder).backup_files)
    out = out or run_dir(spark, "backup_restore")
    for name in ("recurring_expenses", "financial_goals", "custom_categories", "rejected"):
        write_table(restored[name], out, name)
    expenses = restored["expenses"].select("file_name", "id", "user_id", "date", "amount", "category",
                                           "description", "currency", "tags")
    return write_table(expenses, out, "expenses")


def _restored_rows(restored: DataFrame, text_columns: list[str]) -> DataFrame:
    """Restored rows with the named columns taken as stored text."""
    for c in text_columns:
        restored = restored.withColumn(c, F.col(f"{c}_text"))
    return restored


def append_expenses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored expenses plus new ones recovered from readable backups; writes the new table."""
    led = Ledger(spark, folder)
    r = restore_backups(led.backup_files)["expenses"]
    r = r.withColumn("date", F.col("date_text")).select("file_name", "row_index", *EXPENSE_COLUMNS)
    new = changes.append_restored(led.expenses, r, EXPENSE_COLUMNS)
    return write_table(new, out or run_dir(spark, "append_expenses"), "expenses")


def append_recurring(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    led = Ledger(spark, folder)
    r = _restored_rows(restore_backups(led.backup_files)["recurring_expenses"], ["start_date", "end_date"])
    new = changes.append_restored(led.recurring_expenses, r.select("file_name", "row_index", *RECURRING_COLUMNS),
                                  RECURRING_COLUMNS)
    return write_table(new, out or run_dir(spark, "append_recurring"), "recurring_expenses")


def append_goals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored goals plus new goals with a numeric target from readable backups; writes the new table."""
    led = Ledger(spark, folder)
    r = _restored_rows(restore_backups(led.backup_files)["financial_goals"], ["target_date"])
    r = r.where(F.col("target_amount").isNotNull()).select("file_name", "row_index", *GOAL_COLUMNS)
    new = changes.append_restored(led.financial_goals, r, GOAL_COLUMNS)
    return write_table(new, out or run_dir(spark, "append_goals"), "financial_goals")


def append_custom_categories(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append each backup's custom names to its owner's list; writes the new table, returns appended rows."""
    led = Ledger(spark, folder)
    restored = restore_backups(led.backup_files)
    owners = changes.backup_owners(restored["expenses"], restored["recurring_expenses"])
    out = out or run_dir(spark, "append_custom_categories")
    appended = write_table(changes.append_custom_category_names(restored["custom_categories"], owners,
                                                                uuid.uuid4().hex), out, "appended")
    write_table(led.custom_categories.unionByName(appended.select("id", "user_id", "name")), out,
                "custom_categories")
    return appended


def backup_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One JSON backup per user, written as one file per user; returns ``(user_id, body)``."""
    led = Ledger(spark, folder)
    docs = export_backups(led.users, led.expenses, led.recurring_expenses, led.financial_goals,
                          led.custom_categories)
    out = out or run_dir(spark, "backup_export")
    docs = write_table(docs, out, "documents")
    write_user_files(docs.select("user_id", F.col("body").alias("value")), f"{out}/files")
    return docs


def csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's expenses as one CSV text, also written as one file per user.

    The lines are built once and stored; files and texts are made from them.
    """
    out = out or run_dir(spark, "csv_export")
    lines = write_table(csv_lines(Ledger(spark, folder).expenses), out, "lines")
    texts = write_table(expenses_csv(lines), out, "csv")
    write_csv_files(lines, texts, f"{out}/files")
    return texts


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FIELD = ("CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({c}, '[,\"\\r\\n]') "
          "THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END")

CSV_EXPORT_SQL = f"""WITH q AS (
  SELECT user_id, id, concat_ws(',', {_FIELD.format(c='id')}, {_FIELD.format(c='user_id')},
         {_FIELD.format(c='date')}, coalesce(printf('%.2f', amount), ''), {_FIELD.format(c='category')},
         {_FIELD.format(c='description')}, {_FIELD.format(c='currency')}, {_FIELD.format(c='tags')}) || chr(10) AS line
  FROM expenses)
SELECT user_id, count(*) AS n_rows,
       'id,user_id,Date,Amount,Category,Description,Currency,Tags' || chr(10) || string_agg(line, '' ORDER BY id) AS csv
FROM q GROUP BY user_id"""
