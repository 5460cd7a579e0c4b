"""Suggested categories against reference SQL, and on a ledger small enough to work out by hand."""

import pytest

from spendlens import schemas
from spendlens.operators.suggestions import category_suggestions, held_out_accuracy
from spendlens.plans import suggestions
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(suggestions.category_suggestions(spark, folder), duck(folder), suggestions.CATEGORY_SUGGESTIONS_SQL, ["id"])


def _expenses(spark, rows):
    """Made-up expenses of user u from (category, description)."""
    named = [{"id": str(i), "user_id": "u", "category": c, "description": d} for i, (c, d) in enumerate(rows)]
    fields = schemas.STORED["expenses"].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in named], schemas.STORED["expenses"])


def test_words_decide_and_custom_names_stay(spark):
    users = spark.createDataFrame([("u",)], "id string")
    custom = spark.createDataFrame([("u", "Pets")], "user_id string, name string")
    labelled = [("Food", "Café Roma"), ("Food", "café"), ("Travel", "night train"), ("Bills", None)]
    asked = [(None, "CAFÉ, train? café!"), ("x", "the train"), (" bills\t", "café"), ("Pets", "café"), ("", "unseen"), ("", None)]
    got = category_suggestions(_expenses(spark, labelled + asked), users, custom).collect()
    assert {int(r.id) - 4: r.suggestion for r in got} == {0: "Food", 1: "Travel", 2: "Bills", 4: "Food", 5: "Food"}
    nothing = category_suggestions(_expenses(spark, [("x", "café"), ("FOOD", "")]), users, custom).collect()
    assert {r.category: r.suggestion for r in nothing} == {"x": None, "FOOD": "Food"}


def test_held_out_expenses_are_filed_as_before(spark):
    rows = [("Food", f"bakery {i}") for i in range(300)] + [("Travel", f"airline {i}") for i in range(200)]
    accuracy = {r.category: (r.n, r.n_right) for r in held_out_accuracy(_expenses(spark, rows)).collect()}
    assert set(accuracy) == {"Food", "Travel"} and all(0 < n == right for n, right in accuracy.values())
