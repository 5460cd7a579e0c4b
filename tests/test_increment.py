"""Totals brought up to date after edits equal a full refresh; a zero rate touches its own currency only."""

import datetime as dt

import pytest

from spendlens import schemas
from spendlens.operators import increment
from spendlens.operators.currency import convert_expenses, spend_by
from spendlens.plans.increment import DASHBOARD_INCREMENT_SQL, dashboard_increment
from spendlens.sources.rates import RateBook
from spendlens.sources.tables import Ledger, write_table
from tests.compare import _close, assert_same, duck, rows_of


def same(a, b):
    got, want = (rows_of(x.toPandas(), a.columns) for x in (a, b))
    assert len(got) == len(want) and all(_close(x, y) for x, y in zip(got, want))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_equals_a_full_refresh(spark, request, tmp_path, scale):
    folder = request.getfixturevalue(scale)
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    changed = dashboard_increment(spark, folder, out=once)
    assert_same(changed, duck(folder), DASHBOARD_INCREMENT_SQL, ["user_id", "month", "category"])
    assert changed.count() > 0
    led = Ledger(spark, folder)
    full = increment.spend_cells(spark.read.parquet(f"{once}/expenses.parquet"), led.users, led.rates)
    same(spark.read.parquet(f"{once}/spend_cells.parquet"), full)
    for name, totals in increment.dashboard_totals(full).items():
        same(spark.read.parquet(f"{once}/{name}.parquet"), totals)
    assert dashboard_increment(spark, folder, out=twice, before=once).count() == 0
    same(spark.read.parquet(f"{twice}/spend_cells.parquet"), full)


def test_a_zero_rate_touches_its_own_currency_only(spark):
    book = RateBook(spark.createDataFrame([("USD", 1.0, dt.datetime(2024, 1, 1)), ("EUR", 0.5, None), ("BAD", 0.0, None)],
                                          "currency string, rate double, fetched_at timestamp"))
    users = spark.createDataFrame([("u", "n", None, 1.0, "EUR"), ("v", "m", None, 1.0, "BAD")], "id string, username string, password string, budget double, currency string")
    rows = [(c + u, u, "2024-01-01", 10.0, "Food", "", c, "") for c in ("USD", "EUR", "BAD") for u in "uv"]
    expenses = spark.createDataFrame(rows, schemas.STORED["expenses"])
    assert {(r.id, r.amount_converted) for r in convert_expenses(expenses, users, book).collect()} == {("USDu", 5.0), ("EURu", 10.0)}
    assert [(r.user_id, r.total) for r in spend_by(expenses, users, book).collect()] == [("u", 15.0)]


def test_split_by_keys_finds_every_match_and_little_else(spark):
    rows = spark.range(20000).selectExpr("id", "IF(id % 7 = 0, NULL, concat('c', id % 50)) AS category", "date_add(DATE'2024-01-01', CAST(id % 300 AS INT)) AS day")
    wanted = rows.where("id % 40 = 0")
    near, far = increment.split_by_keys(rows, wanted, ["id", "category", "day"])
    assert near.columns == rows.columns and near.where("id % 40 = 0").count() == 500
    assert near.count() < 600 and near.count() + far.count() == 20000
    none, all_rows = increment.split_by_keys(rows, wanted.limit(0), ["id"])
    assert none.count() == 0 and all_rows.count() == 20000


@pytest.mark.parametrize("slots", [16, 1 << 26])
def test_odd_rows_and_full_reads(spark, tmp_path, monkeypatch, slots):
    """With few slots, many expenses and months without edits are taken for edited ones at first."""
    monkeypatch.setattr(increment, "SLOTS", slots)
    monkeypatch.setattr(increment, "SLOTS_PER_ROW", min(slots, 1 << 15))
    usd = "USD"
    expenses = [("a", "u", "2024-01-01", 1.0, "Food", None, usd, None), ("b", "u", "2024-01-02", 2.0, "Food", None, usd, None),
                ("b", "u", "2024-01-02", 2.0, "Food", None, usd, None), ("c", "u", None, 4.0, "Food", None, usd, None),
                ("d", "u", "2024-02-30", 8.0, None, None, usd, None), ("e", "v", "2024-01-02", None, "Food", None, None, None),
                ("f", "v", "2024-01-02", 16.0, None, None, usd, None), ("g", "nobody", "2024-01-02", 32.0, "Food", None, usd, None),
                *[(f"x{i}", "v", f"2023-{1 + i % 12:02}-01", 1.0, "Bills", None, usd, None) for i in range(40)]]
    edits = [("1", None, "update", "b", "2024-01-03", 3.0, "Food", None, usd, None), ("2", None, "delete", "d", *[None] * 6),
             ("3", None, "update", "e", "2024-01-02", 5.0, None, None, usd, None), ("4", None, "update", "f", "2024-03-01", 16.0, "Fun", None, usd, None),
             ("5", None, "delete", "unknown", *[None] * 6), ("6", None, "update", None, *[None] * 6), ("7", None, "delete", "g", *[None] * 6)]
    now = dt.datetime(2024, 5, 1)
    tables = {"users": [("u", "n", None, usd), ("v", "m", None, usd)], "expenses": expenses, "rate_snapshots": [(now, '{"rates": {"USD": 1}}')],
              "expense_edits": [(e[0], now, *e[2:]) for e in edits]}
    folder, out = str(tmp_path / "ledger"), str(tmp_path / "out")
    for name, rows in tables.items():
        write_table(spark.createDataFrame(rows, schemas.STORED[name]), folder, name)
    changed = dashboard_increment(spark, folder, out=out)
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert {tuple(r) for r in changed.collect()} == {("u", jan, "Food", 3, 5.0, 3, 7.0), ("v", mar, "Fun", 0, 0.0, 1, 16.0)}
    stored = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in ("expenses_before", "expenses", "spend_cells")}
    assert sorted(r.id for r in stored["expenses_before"].collect()) == ["b", "b", "d", "e", "f", "g"]
    assert stored["expenses"].count() == len(expenses) - 2
    led = Ledger(spark, folder)
    same(stored["spend_cells"], increment.spend_cells(stored["expenses"], led.users, led.rates))
    # The figures come from the cells of changed months, not from the tables of all cells.
    assert not [f for f in changed.inputFiles() if "/spend_cells" in f]
