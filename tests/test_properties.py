"""Properties of the reports on the stored tables: sums reconcile, and results do not depend on
partitioning or on other users' rows."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import reports as R
from spendlens.operators.currency import convert_expenses
from spendlens.operators.forecast import calendar_features, holdout_split
from spendlens.sources.tables import Ledger


@pytest.fixture(scope="module")
def led(spark, sf001):
    return Ledger(spark, sf001)


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_category_totals_reconcile_with_total_spend(led):
    totals = _map(R.total_spend(led.expenses, led.users, led.rates), "user_id", "total")
    by_cat = _map(R.category_totals(led.expenses, led.users, led.rates).groupBy("user_id").agg(
        F.sum("total").alias("t")), "user_id", "t")
    null_cat = _map(R.total_spend(led.expenses.where(F.col("category").isNull()), led.users, led.rates),
                    "user_id", "total")
    for user, total in totals.items():
        assert by_cat.get(user, 0.0) + null_cat.get(user, 0.0) == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_daily_and_monthly_totals_agree(led):
    daily = R.daily_trend(led.expenses, led.users, led.rates).groupBy("user_id").agg(F.sum("total").alias("t"))
    monthly = R.monthly_totals(led.expenses, led.users, led.rates).groupBy("user_id").agg(F.sum("total").alias("t"))
    d, m = _map(daily, "user_id", "t"), _map(monthly, "user_id", "t")
    assert d.keys() == m.keys()
    assert all(d[k] == pytest.approx(m[k], rel=1e-9, abs=1e-6) for k in d)


def test_histogram_counts_every_counted_expense(led):
    conv = convert_expenses(led.expenses.where(R.in_range()), led.users, led.rates)
    hist = _map(R.amount_histogram(led.expenses.where(R.in_range()), led.users, led.rates).groupBy("user_id").agg(F.sum("n").alias("n")), "user_id", "n")
    counted = _map(conv.groupBy("user_id").count(), "user_id", "count")
    assert hist == counted


def test_results_do_not_depend_on_partitioning(led):
    base = sorted(R.category_totals(led.expenses, led.users, led.rates).collect())
    shuffled = sorted(R.category_totals(led.expenses.repartition(13), led.users, led.rates).collect())
    assert len(base) == len(shuffled)
    for a, b in zip(base, shuffled):
        assert a[:3] == b[:3] and a.total == pytest.approx(b.total, rel=1e-12, abs=1e-9)
    split = holdout_split(calendar_features(led.expenses)).select("id", "is_test")
    again = holdout_split(calendar_features(led.expenses.repartition(5, "date"))).select("id", "is_test")
    assert split.exceptAll(again).count() == 0


def test_other_users_rows_change_nothing(led, spark):
    one = led.expenses.select("user_id").where(F.col("user_id").isNotNull()).first().user_id
    alone = led.expenses.where(F.col("user_id") == one)
    # Made-up rows of another user for the test.
    extra = spark.createDataFrame([(f"zz{i}", "someone-else", "2024-01-0%d" % (1 + i % 9), 10.0 + i, "Food", "",
                                    "USD", "x") for i in range(40)],
                                  "id string, user_id string, date string, amount double, category string, "
                                  "description string, currency string, tags string")
    a = R.top_expenses(alone, led.users, led.rates).collect()
    b = R.top_expenses(alone.unionByName(extra), led.users, led.rates).where(
        F.col("user_id") == one).collect()
    assert sorted(a) == sorted(b)
