"""Validation and table-change jobs agree with their DuckDB reference SQL."""

import pytest

from spendlens.plans import changes
from tests.compare import assert_same, duck

CASES = [
    ("validate_expenses", ["id"]),
    ("validate_submissions", ["submission_id", "submitted_at"]),
    ("validate_recurring", ["id"]),
    ("validate_goals", ["id"]),
    ("validate_profile_updates", ["update_id"]),
    ("update_expenses", ["id"]),
    ("delete_expenses", ["id"]),
    ("expense_edit_merge", ["id"]),
    ("user_registration", ["request_id"]),
    ("profile_update_merge", ["id"]),
    ("ledger_ingest", ["id"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, key):
    folder = request.getfixturevalue(scale)
    sql = getattr(changes, name.upper() + "_SQL")
    assert_same(getattr(changes, name)(spark, folder), duck(folder), sql, key)
