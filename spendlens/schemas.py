"""Schemas of the stored tables, as the jobs receive them.

Dates are ``yyyy-MM-dd`` text and money is a binary double in the row's own
currency; typing and validation happen in the jobs, never on read.
"""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS = StringType(), DoubleType(), TimestampType()

USERS = _schema(("id", S), ("username", S), ("budget", D), ("currency", S))
EXPENSES = _schema(("id", S), ("user_id", S), ("date", S), ("amount", D), ("category", S),
                   ("description", S), ("currency", S), ("tags", S))
RECURRING_EXPENSES = _schema(("id", S), ("user_id", S), ("amount", D), ("category", S),
                             ("description", S), ("frequency", S), ("start_date", S), ("end_date", S))
CUSTOM_CATEGORIES = _schema(("id", S), ("user_id", S), ("name", S))
FINANCIAL_GOALS = _schema(("id", S), ("user_id", S), ("name", S), ("target_amount", D),
                          ("current_amount", D), ("target_date", S))
RATE_SNAPSHOTS = _schema(("fetched_at", TS), ("payload", S))
EXPENSE_SUBMISSIONS = _schema(("submission_id", S), ("submitted_at", TS), ("user_id", S), ("date", S),
                              ("amount", S), ("category", S), ("description", S), ("currency", S),
                              ("tags", S))
EXPENSE_EDITS = _schema(("edit_id", S), ("edited_at", TS), ("action", S), ("expense_id", S),
                        ("date", S), ("amount", D), ("category", S), ("description", S),
                        ("currency", S), ("tags", S))
SIGNUPS = _schema(("request_id", S), ("requested_at", TS), ("username", S), ("currency", S))
PROFILE_UPDATES = _schema(("update_id", S), ("updated_at", TS), ("user_id", S), ("budget", D),
                          ("currency", S))
BACKUP_FILES = _schema(("file_name", S), ("body", S))

STORED = {
    "users": USERS,
    "expenses": EXPENSES,
    "recurring_expenses": RECURRING_EXPENSES,
    "custom_categories": CUSTOM_CATEGORIES,
    "financial_goals": FINANCIAL_GOALS,
    "rate_snapshots": RATE_SNAPSHOTS,
    "expense_submissions": EXPENSE_SUBMISSIONS,
    "expense_edits": EXPENSE_EDITS,
    "signups": SIGNUPS,
    "profile_updates": PROFILE_UPDATES,
    "backup_files": BACKUP_FILES,
}

# Typed ledger tables written by the ingest job: real dates and two-decimal money.
MONEY = DecimalType(18, 2)
TYPED_EXPENSES = _schema(("id", S), ("user_id", S), ("date", DateType()), ("amount", MONEY),
                         ("category", S), ("description", S), ("currency", S), ("tags", S))
