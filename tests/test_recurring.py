"""Due dates, the payments matched to them, regular payments and double entries."""

import datetime as dt
import random

import pytest

from spendlens import schemas
from spendlens.operators import duplicates, recurring
from spendlens.plans import recurring as plans
from tests.compare import assert_same, duck

D = dt.date


def templates(spark, *rows):
    return spark.createDataFrame([(f"t{i}", "u", 10.0, "Bills", "rent", *row) for i, row in enumerate(rows)], schemas.STORED["recurring_expenses"])


def test_month_ends_and_leap_years(spark):
    rows = templates(spark, ("Monthly", "2024-01-31", "2024-05-01"), ("Yearly", "2020-02-29", None), ("Quarterly", "2023-11-30", None),
                     ("Bi-weekly", "2024-05-01", "2024-05-29"), ("Daily", "2024-05-30", "no date"), ("Weekly", "2024-05-09", "2024-05-01"),
                     ("Hourly", "2024-05-01", None), ("Weekly", "2024-02-30", None))
    got = {}
    for r in recurring.due_dates(rows, D(2024, 5, 31)).collect():
        got.setdefault(r.template_id, []).append(r.due_date)
    assert {k: sorted(v) for k, v in got.items()} == {
        "t0": [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)],
        "t1": [D(2020, 2, 29), D(2021, 2, 28), D(2022, 2, 28), D(2023, 2, 28), D(2024, 2, 29)],
        "t2": [D(2023, 11, 30), D(2024, 2, 29), D(2024, 5, 30)],
        "t3": [D(2024, 5, 1), D(2024, 5, 15), D(2024, 5, 29)],
        "t4": [D(2024, 5, 30), D(2024, 5, 31)]}


def test_pairs_are_taken_as_from_a_sorted_list(spark):
    dice = random.Random(3)
    pairs = sorted({(dice.randint(0, 3), dice.randint(0, 40), dice.randint(0, 40)) for _ in range(400)})
    sides, want = set(), []
    for apart, a, b in pairs:
        if not {("a", a), ("b", b)} & sides:
            sides |= {("a", a), ("b", b)}
            want.append((apart, a, b))
    got = recurring.one_to_one(spark.createDataFrame(pairs, "apart int, a int, b int"), ["a"], ["b"], ["apart", "a", "b"])
    assert sorted(map(tuple, got.collect())) == want
    assert recurring.one_to_one(got.limit(0), ["a"], ["b"], ["apart", "a", "b"]).count() == 0


def test_due_dates_are_matched_without_passing_the_driver(spark, sf0001):
    """Made-up chain of pairs in which each must wait for the one before, and a plan that broadcasts no due dates."""
    chain = [(i, i // 2, (i + 1) // 2) for i in range(120)]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("chain", "matching a long chain")
    got = recurring.one_to_one(spark.createDataFrame(chain, "place int, a int, b int"), ["a"], ["b"], ["place"]).collect()
    assert len(jobs.getJobIdsForGroup("chain")) < 10
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.place for r in got] == list(range(0, 120, 2))
    plan = plans.recurring_due_matches(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan


def test_regular_payments(spark):
    def paid(name, start, gaps):
        days = [start + dt.timedelta(sum(gaps[:i])) for i in range(len(gaps) + 1)]
        return [(f"{name}{i}", "u", str(d), 5.0, "Bills", name, "USD", None) for i, d in enumerate(days)] * 2

    rows = [*paid("weekly", D(2024, 1, 1), [7, 6, 8]), *paid("monthly", D(2024, 1, 31), [29, 31, 30, 31]), *paid("few", D(2024, 1, 1), [7, 7]),
            *paid("mixed", D(2024, 1, 1), [7, 7, 14]), *paid("irregular", D(2024, 1, 1), [9, 40, 3, 11, 25])]
    got = recurring.regular_payments(spark.createDataFrame(rows, schemas.STORED["expenses"])).collect()
    assert {(r.description, r.frequency, r.n_dates) for r in got} == {("weekly", "Weekly", 4), ("monthly", "Monthly", 5)}


def _edits(a, b):
    """How many characters to insert, delete or replace, counted in full."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_double_entries_meet_once_and_are_shuffled_once(spark):
    """Made-up entries of one amount around 1970, some with a repeated id, without a description or without a real date."""
    dice = random.Random(5)
    texts = [None, "", "tea", "Tea", "green tea", "green tee", "gren tea to go", "green tea to go", "\u00fcber \U0001f375 taxi", "uber \U0001f375 taxi", "\u00fcber taxi home"]
    rows = [(f"e{i % 140:03}", dice.choice("uv"), str(D(1969, 12, 22) + dt.timedelta(dice.randint(0, 20))), 5.0, None, dice.choice(texts), "USD", None) for i in range(150)]
    odd = [("x1", "u", "1970-01-01", None, None, "tea", "USD", None), ("x2", "u", "1970-01-32", 5.0, None, "tea", "USD", None),
           ("x3", "u", None, 5.0, None, "tea", "USD", None), ("x4", "u", "1970-01-01", 5.0, None, "tea", None, None)]
    want = []
    for a in rows:
        for b in rows:
            apart = (D.fromisoformat(b[2]) - D.fromisoformat(a[2])).days
            s, t = ((r[5] or "").lower() for r in (a, b))
            if a[1] == b[1] and (apart == 1 or apart == 0 and a[0] < b[0]) and 5 * _edits(s, t) <= max(len(s), len(t)):
                want.append((*sorted((a[0], b[0])), a[1], apart, _edits(s, t)))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        found = duplicates.duplicate_expenses(spark.createDataFrame(rows + odd, schemas.STORED["expenses"]))
        assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 100
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "ReusedExchange" in plan
        assert "levenshtein(" in plan and ", None)" not in plan  # edits are counted up to a limit only
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_match_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    con = duck(folder)
    assert_same(plans.month_ahead_job(spark, folder), con, plans.MONTH_AHEAD_JOB_SQL, ["user_id"])
    assert_same(plans.recurring_discovery(spark, folder), con, "WITH " + plans.REGULAR_PAYMENTS_SQL.format(expenses="expenses"))
    assert_same(plans.duplicate_expenses(spark, folder), con, "WITH " + plans.DUPLICATE_PAIRS_SQL.format(expenses="expenses"))
    matched = plans.recurring_due_matches(spark, folder)
    due = "WITH " + plans.DUE_DATES_SQL.replace(":until", "2024-12-15") + " SELECT template_id, user_id, due_date, amount FROM due"
    assert_same(matched.drop("expense_id", "paid_on"), con, due, ["template_id", "due_date"])
