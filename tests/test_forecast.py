"""Forecast stages: exact features and split sizes, model laws, and anomaly flags."""

import datetime as dt
import math

import pandas as pd
import pytest

from spendlens.operators import forecast as fc
from spendlens.plans import forecast as plans
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name,key", [("forecast_eligible", ["user_id"]), ("calendar_features", ["id"])])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, key):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(plans, name)(spark, folder), duck(folder), getattr(plans, name.upper() + "_SQL"), key)


def _expenses(spark, rows):
    return spark.createDataFrame(rows, "id string, user_id string, date string, amount double, category string, "
                                       "description string, currency string, tags string")


def _rows(user, n, amount=lambda i: 25.0, start=dt.date(2024, 1, 1), step=1):
    return [(f"{user}-{i:04d}", user, (start + dt.timedelta(days=i * step)).isoformat(), amount(i), "Food",
             "", "USD", None) for i in range(n)]


def test_gate_counts_rows_not_days(spark):
    rows = _rows("a", 29) + [(f"b-{i}", "b", "2024-02-29", 5.0, "Food", "", "USD", None) for i in range(30)]
    rows += [("c-bad", "c", "2024-02-30", 1.0, "Food", "", "USD", None)]
    got = {r.user_id: (r.n_rows, r.eligible) for r in fc.forecast_eligible(_expenses(spark, rows)).collect()}
    assert got == {"a": (29, False), "b": (30, True), "c": (0, False)}


def test_split_sizes_are_exact_and_stable(spark):
    e = _expenses(spark, _rows("a", 30) + _rows("b", 31) + _rows("big", 997))
    split = fc.holdout_split(fc.calendar_features(e))
    sizes = {r.user_id: r.n for r in split.where("is_test").groupBy("user_id").count()
             .withColumnRenamed("count", "n").collect()}
    assert sizes == {"a": 6, "b": 7, "big": math.ceil(0.2 * 997)}
    again = fc.holdout_split(fc.calendar_features(e.repartition(7, "id"))).where("is_test")
    alone = fc.holdout_split(fc.calendar_features(_expenses(spark, _rows("a", 30)))).where("is_test")
    ids = {r.id for r in split.where("is_test").collect()}
    assert {r.id for r in again.collect()} == ids
    assert {r.id for r in alone.collect()} <= ids


@pytest.mark.parametrize("raw_rows_limit", [fc.RAW_ROWS_LIMIT, 0])
def test_constant_labels_give_exact_predictions_and_zero_error(spark, raw_rows_limit):
    f = fc.Forecast(_expenses(spark, _rows("k", 60)), raw_rows_limit=raw_rows_limit)
    p = f.predictions()
    assert f.mae(p).collect()[0].mae == 0.0
    days = f.next_days(p).toPandas()
    assert len(days) == 30 and (days.predicted == 25.0).all()
    assert str(days.date.min()) == "2024-03-01"
    assert fc.anomalies(f.next_days(p)).where("is_anomaly").count() == 0


@pytest.mark.parametrize("raw_rows_limit", [fc.RAW_ROWS_LIMIT, 0])
def test_weekend_pattern_beats_the_training_mean(spark, raw_rows_limit):
    rows = _rows("w", 364, amount=lambda i: 100.0 if (dt.date(2024, 1, 1) + dt.timedelta(days=i)).weekday() >= 5
                 else 10.0)
    f = fc.Forecast(_expenses(spark, rows), raw_rows_limit=raw_rows_limit)
    mae = f.mae(f.predictions()).collect()[0].mae
    split = f.split.toPandas().merge(pd.DataFrame(rows, columns=["id", "u", "d", "amount", "c", "x", "y", "z"]),
                                     on="id")
    mean = split[~split.is_test].amount.mean()
    baseline = (split[split.is_test].amount - mean).abs().mean()
    assert mae < baseline


@pytest.mark.parametrize("raw_rows_limit", [fc.RAW_ROWS_LIMIT, 40])
def test_predictions_stay_within_training_labels(spark, sf0001, raw_rows_limit):
    from spendlens.sources.tables import Ledger
    f = fc.Forecast(Ledger(spark, sf0001).expenses, raw_rows_limit=raw_rows_limit)
    days = f.next_days(f.predictions())
    bounds = f.train.groupBy("user_id").agg({"label": "min"}).withColumnRenamed("min(label)", "lo").join(
        f.train.groupBy("user_id").agg({"label": "max"}).withColumnRenamed("max(label)", "hi"), "user_id")
    bad = days.join(bounds, "user_id").where("predicted < lo OR predicted > hi").count()
    assert bad == 0
    assert days.groupBy("user_id").count().where("count != 30").count() == 0


def test_anomaly_flags(spark):
    rows = [("u", dt.date(2024, 1, 1) + dt.timedelta(days=i), 100.0 if i == 7 else 10.0) for i in range(30)]
    rows += [("v", dt.date(2024, 1, 1) + dt.timedelta(days=i), 0.1) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id string, date date, predicted double")
    flagged = {(r.user_id, r.date.day) for r in fc.anomalies(df).where("is_anomaly").collect()}
    assert flagged == {("u", 8)}


def test_ledger_model_laws(spark):
    rows = _rows("a", 40) + _rows("b", 50, amount=lambda i: 25.0)
    f = fc.Forecast(_expenses(spark, rows))
    got = {r.user_id: (r.n_test, r.mae) for r in f.ledger_mae().collect()}
    assert got == {"a": (8, 0.0), "b": (10, 0.0)}
    mixed = fc.Forecast(_expenses(spark, _rows("c", 60, amount=lambda i: float(i % 7)))).ledger_mae().collect()
    assert len(mixed) == 1 and 0.0 <= mixed[0].mae <= 6.0


@pytest.mark.parametrize("raw_rows_limit", [fc.RAW_ROWS_LIMIT, 0])
def test_node_arrays_reproduce_the_forest_predictions(spark, raw_rows_limit):
    rows = _rows("m", 90, amount=lambda i: float((i * 37) % 11) + (50.0 if i % 7 in (5, 6) else 0.0))
    f = fc.Forecast(_expenses(spark, rows), n_trees=12, raw_rows_limit=raw_rows_limit)
    forests = f.forests().collect()
    assert sorted(r.tree for r in forests) == list(range(12))
    preds = {(r.weekday, r.month, r.day): r.predicted for r in f.predictions().collect()}

    def walk(tree, point):
        i = 0
        while tree.feature[i] is not None:
            x = point[fc.FEATURES.index(tree.feature[i])]
            i = tree.left[i] if x <= tree.threshold[i] else tree.right[i]
        return tree.value[i]

    for point, want in preds.items():
        got = sum(walk(t, point) for t in forests) / len(forests)
        assert got == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_holdout_size_is_exact_for_multiples_of_five(spark):
    e = _expenses(spark, _rows("p", 35) + _rows("q", 100) + _rows("r", 36))
    sizes = {r.user_id: r["count"] for r in fc.holdout_split(fc.calendar_features(e)).where("is_test")
             .groupBy("user_id").count().collect()}
    assert sizes == {"p": 7, "q": 20, "r": 8}


def test_forest_does_not_depend_on_the_path_taken(spark, sf0001):
    from spendlens.sources.tables import Ledger

    expenses = Ledger(spark, sf0001).expenses
    key = ["user_id", *fc.FEATURES]
    tables = [fc.Forecast(expenses, n_trees=10, raw_rows_limit=limit).predictions().toPandas()
              .drop_duplicates(key).sort_values(key).reset_index(drop=True) for limit in (0, 40, 5_000)]
    for other in tables[1:]:
        assert (other[key] == tables[0][key]).all().all()
        assert abs(other.drop(columns=key) - tables[0].drop(columns=key)).max().max() < 1e-6


@pytest.mark.parametrize("raw_rows_limit", [fc.RAW_ROWS_LIMIT, 0])
def test_asking_for_some_days_only_changes_no_prediction(spark, raw_rows_limit):
    rows = [r for user in "abc" for r in _rows(user, 70, amount=lambda i: float((i * 37) % 11), start=dt.date(2023, 12, 5))]
    f = fc.Forecast(_expenses(spark, rows), n_trees=9, raw_rows_limit=raw_rows_limit)
    everything, days, tests = (f.predictions(**only) for only in ({}, {"held_out": False}, {"future": False}))
    assert sorted(f.next_days(days).collect()) == sorted(f.next_days(everything).collect())
    assert f.next_days(days).count() == 90 and f.mae(tests).count() == 3
    assert days.count() == 90 and tests.count() == 3 * 14


def test_calendar_of_following_days():
    last = [dt.date(2023, 12, 30), dt.date(2024, 2, 27), dt.date(1969, 12, 30)]
    got = fc.days_after(pd.Series([(d - dt.date(1970, 1, 1)).days for d in last]).to_numpy(), 3).tolist()
    days = [d + dt.timedelta(days=i) for d in last for i in (1, 2, 3)]
    assert got == [[d.weekday(), d.month, d.day] for d in days]


def test_rows_of_many_large_accounts_are_summed_before_the_shuffle(spark):
    rows = [r for user in "abcdef" for r in _rows(user, 400, amount=lambda i: float(i % 13), step=0)]
    rows += [r for user in "gh" for r in _rows(user, 300, amount=lambda i: float(i % 7))]
    train = fc.feature_rows(_expenses(spark, rows))
    parts = [[(r.user_id, *(r[f] for f in fc.FEATURES)) for r in part]
             for part in fc.spread_by_features(train, 5).rdd.glom().collect()]
    runs = [key for part in parts for key, before in zip(part, [None, *part]) if key != before]
    assert len(runs) == len(set(runs)) == 6 + 2 * 300
    spread, whole = (fc.bootstrap_stats(train, 4, partitions=n).toPandas().sort_values(["user_id", "tree", *fc.FEATURES])
                     .reset_index(drop=True) for n in (5, None))
    pd.testing.assert_frame_equal(spread, whole, rtol=1e-12)
