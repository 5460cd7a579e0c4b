"""Report jobs agree with their DuckDB reference SQL on the stored tables."""

import pytest

from spendlens.plans import reports as P
from tests.compare import assert_same, duck

CASES = [
    ("fx_rates_load", ["currency"]),
    ("convert_currency", ["id"]),
    ("convert_currency_inverse", ["id"]),
    ("currency_effect_job", ["user_id", "expense_currency"]),
    ("category_breakdown", ["user_id", "category"]),
    ("total_spend", ["user_id"]),
    ("average_expense", ["user_id"]),
    ("month_spend", ["user_id"]),
    ("month_spend_any_year", ["user_id"]),
    ("category_totals", ["user_id", "category"]),
    ("category_share", ["user_id", "category"]),
    ("daily_trend", ["user_id", "date"]),
    ("monthly_totals", ["user_id", "month"]),
    ("date_bounds", ["user_id"]),
    ("filter_date_range", ["id"]),
    ("amount_histogram", ["user_id", "bin"]),
    ("top_expenses", ["user_id", "rank"]),
    ("top_categories", ["user_id", "rank"]),
    ("user_expenses", ["id"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, key):
    folder = request.getfixturevalue(scale)
    sql = getattr(P, name.upper() + "_SQL")
    assert_same(getattr(P, name)(spark, folder), duck(folder), sql, key)
