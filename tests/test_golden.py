"""Small made-up ledgers with results worked out by hand: conversion modes, month rules, ties and boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.operators import  goals, reports as R, tags
from spendlens.operators.currency import convert_expenses, currency_effect, spend_by
from spendlens.operators.forecast import calendar, future_days
from spendlens.sources.rates import RateBook, daily_rates, load_fx_rates

AS_OF = "2024-03-15 12:00:00"
EXPENSES = "id string, user_id string, date string, amount double, category string, description string, " \
           "currency string, tags string"


@pytest.fixture(scope="module")
def ledger(spark):
    # Made-up users, expenses and goals for the test.
    users = spark.createDataFrame([
        ("u1", "mixed", 200.0, "USD"), ("u2", "no_budget", None, "EUR"), ("u3", "zero_budget", 0.0, "GBP"),
        ("u4", "at_ninety", 100.0, "USD"), ("u5", "no_expenses", 100.0, "USD"),
    ], "id string, username string, budget double, currency string")
    expenses = spark.createDataFrame([
        ("e1", "u1", "2024-03-01", 100.0, "Food", 'team "kickoff", lunch', "USD", "work,lunch"),
        ("e2", "u1", "2024-03-01", 85.0, "Travel", "train", "EUR", "Work trip"),
        ("e3", "u1", "2024-02-29", 1100.0, "Food", "ramen", "JPY", None),
        ("e4", "u1", "2023-03-10", 40.0, "Bills", "phone", "USD", ""),
        ("e5", "u1", "2024-01-31", 75.0, "Shopping", "scarf", "GBP", "the gift, gifts, 2024"),
        ("e6", "u2", "2024-02-05", 20.0, "Food", "", "USD", " "),
        ("e7", "u3", "2024-03-06", 30.0, "Other", "stamps", "GBP", ","),
        ("e8", "u4", "2024-03-31", 90.0, "Bills", "power", "USD", "home"),
    ], EXPENSES)
    goals_df = spark.createDataFrame([
        ("g1", "u1", "on track", 1000.0, 250.0, "2024-03-26"), ("g2", "u1", "due tomorrow", 500.0, 100.0, "2024-03-16"),
        ("g3", "u1", "overdue", 500.0, 0.0, "2024-03-01"), ("g4", "u1", "overfunded", 100.0, 150.0, "2024-03-21"),
    ], "id string, user_id string, name string, target_amount double, current_amount double, target_date string")
    rates = spark.createDataFrame([("USD", 1.0, dt.datetime(2024, 3, 1)), ("EUR", 0.85, dt.datetime(2024, 3, 1)),
                                   ("GBP", 0.75, dt.datetime(2024, 3, 1)), ("JPY", 110.0, dt.datetime(2024, 3, 1))],
                                  "currency string, rate double, fetched_at timestamp")
    return users, expenses, goals_df, RateBook(rates)


def _by(df, *cols):
    return {tuple(r[c] for c in cols[:-1]) if len(cols) > 2 else r[cols[0]]: r[cols[-1]] for r in df.collect()}


@pytest.mark.parametrize("fx,want", [("standard", {"e1": 100, "e2": 100, "e3": 10, "e4": 40, "e5": 100}),
                                     ("inverse", {"e1": 100, "e2": 72.25, "e3": 121000, "e4": 40, "e5": 56.25})])
def test_conversion_modes(ledger, fx, want):
    users, expenses, _, book = ledger
    got = _by(convert_expenses(expenses.where("user_id = 'u1'"), users, book, fx), "id", "amount_converted")
    assert got == pytest.approx(want)


def test_headline_figures(ledger):
    users, expenses, _, book = ledger
    assert _by(R.total_spend(expenses, users, book), "user_id", "total")["u1"] == pytest.approx(350)
    assert _by(R.total_spend(expenses, users, book, "inverse"), "user_id", "total")["u1"] == pytest.approx(121268.5)
    assert _by(R.average_expense(expenses, users, book), "user_id", "avg_per_expense")["u1"] == pytest.approx(70)
    month = _by(R.month_spend(expenses, users, book, AS_OF), "user_id", "this_month")
    assert month["u1"] == pytest.approx(200) and month["u2"] == 0.0
    legacy = _by(R.month_spend(expenses, users, book, AS_OF, month="any_year", fx="inverse"), "user_id", "this_month")
    assert legacy["u1"] == pytest.approx(212.25)


def test_categories_trend_months_and_ranks(ledger):
    users, expenses, _, book = ledger
    totals = R.category_totals(expenses.where("user_id = 'u1'"), users, book)
    assert _by(totals, "category", "total") == pytest.approx({"Food": 110, "Shopping": 100, "Travel": 100, "Bills": 40})
    top = R.top_categories(totals, 5).orderBy("rank").collect()
    assert [r.category for r in top] == ["Food", "Shopping", "Travel", "Bills"]
    shares = R.with_share(totals).agg(F.sum("share_pct")).first()[0]
    assert shares == pytest.approx(100)
    daily = _by(R.daily_trend(expenses, users, book), "user_id", "date", "total")
    assert daily[("u1", dt.date(2024, 3, 1))] == pytest.approx(200)
    months = _by(R.monthly_totals(expenses.where("user_id = 'u1'"), users, book), "month", "total")
    assert months == pytest.approx({dt.date(2023, 3, 1): 40, dt.date(2024, 1, 1): 100, dt.date(2024, 2, 1): 10,
                                    dt.date(2024, 3, 1): 200})
    inv = R.category_totals(expenses.where("user_id = 'u1'"), users, book, fx="inverse")
    assert [r.category for r in R.top_categories(inv, 5).orderBy("rank").collect()] == \
        ["Food", "Travel", "Shopping", "Bills"]


def test_histogram_and_top_expenses(ledger):
    users, expenses, _, book = ledger
    hist = {(r.user_id, r.bin): r.n for r in R.amount_histogram(expenses, users, book).collect()}
    assert {k[1]: v for k, v in hist.items() if k[0] == "u1"} == {1: 1, 7: 1, 20: 3}
    assert {k[1]: v for k, v in hist.items() if k[0] == "u4"} == {1: 1}
    top = R.top_expenses(expenses.where("user_id = 'u1'"), users, book, 5).orderBy("rank").collect()
    assert [r.id for r in top] == ["e1", "e2", "e5", "e4", "e3"]
    inv = R.top_expenses(expenses.where("user_id = 'u1'"), users, book, 5, "inverse")
    assert [r.id for r in inv.orderBy("rank").collect()] == ["e3", "e1", "e2", "e5", "e4"]


def test_currency_effect_uses_the_rate_of_the_day(spark):
    # Made-up rates and expenses: the euro goes from 0.5 to 0.8 per dollar.
    snapshots = spark.createDataFrame([
        (dt.datetime(2024, 1, 2, 9), '{"rates": {"USD": 1, "EUR": 0.5}}'), (dt.datetime(2024, 1, 5), "broken"),
        (dt.datetime(2024, 1, 4, 23), '{"rates": {"USD": 1, "EUR": 0.8, "GBP": "x"}}')],
        "fetched_at timestamp, payload string")
    users = spark.createDataFrame([("u", "EUR", None)], "id string, currency string, budget double")
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2030-01-01", "2024-1-3", None]
    expenses = spark.createDataFrame([("u", d, 10.0, "USD") for d in days] + [("u", days[2], 10.0, "EUR")],
                                     "user_id string, date string, amount double, currency string")
    rows = currency_effect(expenses, users, RateBook(load_fx_rates(snapshots)), daily_rates(snapshots)).collect()
    assert [tuple(r) for r in rows] == [("u", "USD", "EUR", 4, 40.0, 5 + 5 + 8 + 8, 32.0)]
    none = snapshots.where("payload = 'broken'")
    with pytest.warns(RuntimeWarning):
        assert currency_effect(expenses, users, RateBook(load_fx_rates(none)), daily_rates(none)).count() == 0


def test_bounds_and_date_range(ledger):
    _, expenses, _, _ = ledger
    b = R.date_bounds(expenses).where("user_id = 'u1'").first()
    assert (b.first_date, b.last_date) == (dt.date(2023, 3, 10), dt.date(2024, 3, 1))
    kept = R.filter_date_range(expenses.where("user_id = 'u1'"), "2024-01-31", "2024-02-29")
    assert sorted(r.id for r in kept.collect()) == ["e3", "e5"]
    assert R.filter_date_range(expenses, "2024-02-29", "2024-01-31").count() == 0


def test_goal_progress(ledger):
    _, _, goals_df, _ = ledger
    got = {r.id: (r.progress, r.days_left, r.daily_savings) for r in goals.goal_progress(goals_df, AS_OF).collect()}
    assert got["g1"] == pytest.approx((25.0, 10, 75.0))
    assert got["g2"][1:] == (0, None) and got["g3"] == (0.0, 0, None)
    assert got["g4"] == pytest.approx((150.0, 5, -10.0))


def test_tags(ledger):
    _, expenses, _, _ = ledger
    gate = _by(tags.users_with_tags(expenses), "user_id", "has_tags")
    assert gate == {"u1": True, "u2": False, "u3": True, "u4": True}
    words = {(r.user_id, r.word): r.n for r in tags.tag_frequencies(expenses).collect()}
    assert {w: n for (u, w), n in words.items() if u == "u1"} == {"gift": 2, "work": 2, "lunch": 1, "trip": 1}
    assert not [w for (u, w) in words if u == "u3"]


def test_calendar_features_and_future_days(spark):
    row = spark.createDataFrame([(dt.date(2024, 2, 29),)], "date date").select(*calendar(F.col("date"))).first()
    assert (row.weekday, row.month, row.day) == (3, 2, 29)
    f = spark.createDataFrame([("u1", dt.date(2024, 3, 1))], "user_id string, date date")
    days = sorted(r.date for r in future_days(f).collect())
    assert len(days) == 30 and days[0] == dt.date(2024, 3, 2) and days[-1] == dt.date(2024, 3, 31)


def test_spend_by_ignores_rows_without_rates_or_users(spark, ledger):
    users, _, _, book = ledger
    rows = spark.createDataFrame([
        ("a", "u1", "2024-03-01", 10.0, "Food", "", "XXX", None),
        ("b", "ghost", "2024-03-01", 10.0, "Food", "", "USD", None),
        ("c", "u1", "2024-03-01", None, "Food", "", "USD", None),
        ("d", "u1", "2024-03-01", -5.0, "Food", "", "USD", None),
    ], EXPENSES)
    got = spend_by(rows, users, book).collect()
    assert [(r.user_id, r.n_expenses, r.total) for r in got] == [("u1", 1, -5.0)]


def test_default_rates_are_used_with_a_warning(spark):
    from spendlens.sources.rates import load_fx_rates
    # Made-up rate snapshots for the test: one cut off, one error document.
    snaps = spark.createDataFrame([(dt.datetime(2024, 1, 1), '{"rates": {"USD": 1, "EUR": 0.8'),
                                   (dt.datetime(2024, 1, 2), '{"error": "quota"}')],
                                  "fetched_at timestamp, payload string")
    with pytest.warns(RuntimeWarning):
        book = RateBook(load_fx_rates(snaps))
    assert book.inline == {"USD": 1.0, "EUR": 0.85, "GBP": 0.75, "JPY": 110.0}
    # A later snapshot missing a currency still wins over an earlier complete one.
    snaps2 = spark.createDataFrame([(dt.datetime(2024, 1, 1), '{"rates": {"USD": 1, "EUR": 0.8, "GBP": 0.7}}'),
                                    (dt.datetime(2024, 1, 2), '{"rates": {"USD": 1, "EUR": 0.9, "X": "bad"}}')],
                                   "fetched_at timestamp, payload string")
    assert RateBook(load_fx_rates(snaps2)).inline == {"USD": 1.0, "EUR": 0.9}
