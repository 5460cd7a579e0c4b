"""Reminders for users who stop entering expenses, from the stream of expense forms.

Each micro-batch stores the earliest copy it holds of every form. Merging copies takes minimums and
maximums only, so late, repeated and replayed rows all lead to the same forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.session import run_dir
from spendlens.sources.tables import Ledger
from spendlens.streaming.io import BatchSink, SumLog, read_stream, run_available

PAUSE_DAYS = 14
FORM_SCHEMA = "submission_id string, first struct<submitted_at: timestamp, user_id: string>, last_copy_at timestamp"
REMINDER_SCHEMA = "user_id string, last_form_at timestamp, message string"


def _merged(copies: DataFrame) -> DataFrame:
    return copies.groupBy("submission_id").agg(F.min("first").alias("first"), F.max("last_copy_at").alias("last_copy_at"))


def _forms(spark: SparkSession, out: str) -> SumLog:
    return SumLog(spark, f"{out}/forms", FORM_SCHEMA, _merged)


def pauses(forms: DataFrame, users: DataFrame, days: int = PAUSE_DAYS) -> DataFrame:
    """user_id, last_form_at and resumed_at of every gap of more than `days` after a form.

    A gap without an end counts up to the latest copy of any form. Two forms within one span of `days` are
    never a pause apart, so each user is first reduced to the first and last form of each span.
    """
    length = days * 86_400_000_000
    known = forms.select("first.*").join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    spans = known.groupBy("user_id", F.floor(F.unix_micros("submitted_at") / length).alias("span")).agg(
        F.min("submitted_at").alias("start"), F.max("submitted_at").alias("last_form_at"))
    following = F.lead("start").over(Window.partitionBy("user_id").orderBy("span"))
    gaps = spans.select("user_id", "last_form_at", following.alias("resumed_at"))
    until = F.coalesce("resumed_at", forms.agg(F.max("last_copy_at")).scalar())
    return gaps.where(F.unix_micros(until) - F.unix_micros("last_form_at") > length)


def stream_spending_pause(spark: SparkSession, folder: str, out: str | None = None, trigger: str | None = None):
    """Every pause of more than 14 days between a user's expense forms, or since the last one.

    Reminders go to an `outbox`, one for each user and last form before a pause, checked against those already
    sent, also across restarts. They are never withdrawn, even if a form that arrives late ends the pause.
    With `trigger` the query keeps running and its handle is returned in a list.
    """
    out = out or run_dir(spark, "stream_spending_pause")
    forms, outbox = _forms(spark, out), BatchSink(spark, f"{out}/outbox")

    def current() -> DataFrame:
        return pauses(_merged(forms.read()), Ledger(spark, folder).users)

    def send() -> None:
        done, last = outbox.last(), forms.batches.last()
        if last <= done:
            return
        sent = outbox.read(REMINDER_SCHEMA).where(F.col("batch") <= done).select("user_id", "last_form_at")
        due = current().join(sent, ["user_id", "last_form_at"], "left_anti")
        outbox.write(due.select("user_id", "last_form_at", F.format_string(
            "You have entered no expense since %s.", F.date_format("last_form_at", "yyyy-MM-dd")).alias("message")), last)

    def handle(batch: DataFrame, batch_id: int) -> None:
        forms.write(_merged(batch), batch_id)
        if trigger:
            send()

    copies = read_stream(spark, folder, "expense_submissions").where("submitted_at IS NOT NULL").select(
        "submission_id", F.struct("submitted_at", "user_id").alias("first"), F.col("submitted_at").alias("last_copy_at"))
    query = run_available(copies, f"{out}/_checkpoint", handle, trigger=trigger)
    if query is not None:
        return [query]
    send()
    return current()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final result over the whole table.

STREAM_SPENDING_PAUSE_SQL = """WITH forms AS (
  SELECT submitted_at, user_id FROM expense_submissions WHERE submitted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY submitted_at, user_id NULLS FIRST) = 1),
g AS (SELECT user_id, submitted_at AS last_form_at, lead(submitted_at) OVER (PARTITION BY user_id ORDER BY submitted_at) AS resumed_at
      FROM forms WHERE user_id IN (SELECT id FROM users))
SELECT * FROM g
WHERE coalesce(resumed_at, (SELECT max(submitted_at) FROM expense_submissions)) > last_form_at + INTERVAL 336 HOUR"""
