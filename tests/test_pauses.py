"""Pauses between expense forms: reference SQL, late forms, and one reminder per pause across restarts."""

import datetime as dt
import os

import pytest

from spendlens import schemas
from spendlens.streaming.pauses import STREAM_SPENDING_PAUSE_SQL, stream_spending_pause
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(stream_spending_pause(spark, folder), duck(folder), STREAM_SPENDING_PAUSE_SQL, ["user_id", "last_form_at"])


def test_late_forms_change_pauses_but_not_reminders(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    spark.createDataFrame([("u", None, None, None), ("v", None, None, None)], schemas.STORED["users"]).write.parquet(f"{data}/users.parquet")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def arrive(*forms):
        """Appends made-up forms (id, user, day of the year) and returns the pauses as days."""
        fields = schemas.STORED["expense_submissions"].fieldNames()
        rows = [{"submission_id": i, "user_id": u, "submitted_at": start + dt.timedelta(days=day)} for i, u, day in forms]
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.STORED["expense_submissions"]).coalesce(
            1).write.mode("append").parquet(f"{data}/expense_submissions.parquet")
        days = "(unix_seconds({}) - unix_seconds(timestamp'2024-01-01 00:00:00')) / 86400"
        found = stream_spending_pause(spark, data, out=out).selectExpr("user_id", days.format("last_form_at"), days.format("resumed_at"))
        return sorted(map(tuple, found.collect()))

    def reminders():
        return sorted((r.user_id, r.last_form_at.timetuple().tm_yday - 1)
                      for r in spark.read.parquet(os.path.join(out, "outbox")).collect())

    assert arrive(("a", "u", 0), ("b", "u", 14), ("c", "v", 0), ("d", None, 2)) == []  # exactly 14 days is no pause
    assert arrive(("e", "u", 50), ("f", "stranger", 60)) == [("u", 14, 50), ("v", 0, None)]
    assert reminders() == [("u", 14), ("v", 0)]
    # A form in the middle splits the pause, and an earlier copy of another moves it.
    assert arrive(("g", "u", 32), ("e", "u", 48), ("h", "v", 70)) == [("u", 14, 32), ("u", 32, 48), ("u", 48, None), ("v", 0, 70)]
    assert reminders() == [("u", 14), ("u", 32), ("u", 48), ("v", 0)]
    # One more ends the first pause early; its reminder stays.
    assert arrive(("i", "u", 24), ("h", "v", 71)) == [("u", 32, 48), ("u", 48, None), ("v", 0, 70)]
    assert reminders() == [("u", 14), ("u", 32), ("u", 48), ("v", 0)]
