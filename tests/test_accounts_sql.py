"""Account, category, goal, budget, summary and tag jobs agree with their DuckDB reference SQL."""

import pytest

from spendlens.plans import accounts, tags
from tests.compare import assert_same, duck

CASES = [
    (accounts, "lookup_users", ["id"]),
    (accounts, "recurring_listing", ["id"]),
    (accounts, "goal_listing", ["id"]),
    (accounts, "category_catalog", ["user_id", "position"]),
    (accounts, "custom_category_list", ["user_id"]),
    (accounts, "goal_progress", ["id"]),
    (accounts, "budget_progress", ["user_id"]),
    (accounts, "budget_in_force", ["user_id", "month"]),
    (accounts, "spending_summary", ["user_id"]),
    (tags, "users_with_tags", ["user_id"]),
    (tags, "tag_frequencies", ["user_id", "word"]),
    (tags, "tag_frequencies_approx", ["word"]),
]


@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, module, name, key):
    folder = request.getfixturevalue(scale)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, folder), duck(folder), sql, key)
