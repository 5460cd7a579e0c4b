"""The level-wise forest builder against a brute-force recursive tree on raw weighted rows."""

import numpy as np
import pandas as pd
import pytest

from spendlens.operators.forecast import FEATURES, grow_forest, predict_block


def brute_tree(X, y, w, q, tol=1e-9):
    """Plain recursive regression tree over rows.

    Each split maximises sum over sides of (sum w*y)^2 / sum w, which minimises
    the weighted squared error; a candidate must beat the best by a relative
    ``tol`` to replace it, so ties go to the earlier feature and lower threshold.
    Leaves sit at pure nodes or rows that cannot be separated.
    """
    if np.all(y == y[0]):
        return np.full(len(q), y[0])
    best = None
    for f in range(X.shape[1]):
        values = np.unique(X[:, f])
        for a, b in zip(values[:-1], values[1:]):
            t = (a + b) / 2
            m = X[:, f] <= t
            gain = sum(np.sum(w[s] * y[s]) ** 2 / np.sum(w[s]) for s in (m, ~m))
            if best is None or gain > best[0] + tol * max(1.0, abs(best[0])):
                best = (gain, f, t)
    if best is None:
        return np.full(len(q), np.sum(w * y) / np.sum(w))
    _, f, t = best
    m, qm = X[:, f] <= t, q[:, f] <= t
    out = np.empty(len(q))
    out[qm] = brute_tree(X[m], y[m], w[m], q[qm])
    out[~qm] = brute_tree(X[~m], y[~m], w[~m], q[~qm])
    return out


def _stats(X, y, w, tree):
    df = pd.DataFrame({"tree": tree, "weekday": X[:, 0], "month": X[:, 1], "day": X[:, 2], "w": w, "y": y})
    df = df[df.w > 0]
    df["wy"], df["wy2"] = df.w * df.y, df.w * df.y * df.y
    g = df.groupby(["tree", *FEATURES]).agg(sw=("w", "sum"), swy=("wy", "sum"), swy2=("wy2", "sum"),
                                             ymin=("y", "min"), ymax=("y", "max")).reset_index()
    g.insert(0, "user_id", "u")
    return g


@pytest.mark.parametrize("seed", range(6))
def test_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = 60
    X = np.column_stack([rng.integers(0, 7, n), rng.integers(1, 13, n), rng.integers(1, 32, n)])
    y = np.round(rng.gamma(2.0, 20.0, n), 2)
    y[rng.random(n) < 0.2] = 25.0
    trees = 3
    w = rng.poisson(1.0, (trees, n))
    stats = _stats(np.tile(X, (trees, 1)), np.tile(y, trees), w.ravel(), np.repeat(np.arange(trees), n))
    q = pd.DataFrame({"weekday": rng.integers(0, 7, 40), "month": rng.integers(1, 13, 40),
                      "day": rng.integers(1, 32, 40)})
    got = predict_block(stats, q).sort_values(FEATURES)
    qq = q.drop_duplicates().sort_values(FEATURES).to_numpy()
    want = np.array([brute_tree(X[w[t] > 0].astype(float), y[w[t] > 0], w[t][w[t] > 0].astype(float),
                                qq.astype(float)) for t in range(trees)])
    np.testing.assert_allclose(got.pred_sum.to_numpy(), want.sum(axis=0), rtol=1e-9)
    np.testing.assert_allclose(got.pred_min.to_numpy(), want.min(axis=0), rtol=1e-9)
    np.testing.assert_allclose(got.pred_max.to_numpy(), want.max(axis=0), rtol=1e-9)
    assert (got.n_trees == trees).all()


def test_constant_labels_predict_exactly():
    X = np.array([[0, 1, 1], [1, 2, 3], [2, 3, 5], [3, 4, 9]])
    stats = _stats(X, np.full(4, 0.1), np.ones(4), np.zeros(4, dtype=int))
    nodes, pred = grow_forest(np.zeros(4, dtype=int), X, stats.sw.to_numpy(), stats.swy.to_numpy(),
                              stats.ymin.to_numpy(), stats.ymax.to_numpy(), np.zeros(2, dtype=int),
                              np.array([[6, 12, 31], [0, 1, 1]]))
    assert list(pred) == [0.1, 0.1] and len(nodes) == 1


def test_poisson_weights_look_like_poisson_one():
    from spendlens.operators.forecast import poisson_weights
    rng = np.random.default_rng(3)
    w = poisson_weights(rng.integers(-2**63, 2**63 - 1, 20000, dtype=np.int64), 50)
    assert abs(w.mean() - 1.0) < 0.01 and abs(w.var() - 1.0) < 0.02
    assert abs((w == 0).mean() - np.exp(-1)) < 0.01
    again = poisson_weights(rng.integers(0, 10, 5, dtype=np.int64), 3)
    assert again.shape == (3, 5)


def test_raw_rows_path_equals_statistics_path():
    from spendlens.operators.forecast import poisson_weights, predict_raw
    rng = np.random.default_rng(11)
    n, trees = 80, 7
    rows = pd.DataFrame({"user_id": "u", "h": rng.integers(-2**63, 2**63 - 1, n, dtype=np.int64),
                         "weekday": rng.integers(0, 7, n), "month": rng.integers(1, 13, n),
                         "day": rng.integers(1, 32, n), "label": np.round(rng.gamma(2.0, 15.0, n), 2)})
    q = pd.DataFrame({"weekday": rng.integers(0, 7, 30), "month": rng.integers(1, 13, 30),
                      "day": rng.integers(1, 32, 30)})
    rows = rows.sort_values("h", kind="stable").reset_index(drop=True)
    w = poisson_weights(rows.h.to_numpy(), trees)
    X = rows[FEATURES].to_numpy()
    stats = _stats(np.tile(X, (trees, 1)), np.tile(rows.label.to_numpy(), trees), w.ravel(),
                   np.repeat(np.arange(trees), n))
    a = predict_raw(rows.sample(frac=1, random_state=1), q, trees).sort_values(FEATURES).reset_index(drop=True)
    b = predict_block(stats, q).sort_values(FEATURES).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=1e-9)


def test_users_fitted_together_get_the_forests_they_get_alone():
    from spendlens.operators.forecast import nodes_raw, predict_raw, whole_users
    rng = np.random.default_rng(5)
    users = np.repeat(["a", "b", "c", "d"], [30, 45, 24, 60])
    n = len(users)
    rows = pd.DataFrame({"user_id": users, "h": rng.integers(-2**63, 2**63 - 1, n, dtype=np.int64), "weekday": rng.integers(0, 7, n),
                         "month": rng.integers(1, 13, n), "day": rng.integers(1, 32, n), "label": np.round(rng.gamma(2.0, 15.0, n), 2)})
    rows.loc[rows.user_id == "a", "label"] *= 1e12  # must not blur the sums of the next user
    frames = list(whole_users([rows[:20], rows[20:80], rows[80:]], 70))
    assert [list(f.user_id.unique()) for f in frames] == [["a", "b"], ["c", "d"]]
    queries = rows[["user_id", *FEATURES]]
    alone = [group for _, group in rows.groupby("user_id")]
    key = ["user_id", *FEATURES]
    together, single = (pd.concat([predict_raw(f, queries, 9) for f in parts]).sort_values(key).reset_index(drop=True)
                        for parts in (frames, alone))
    pd.testing.assert_frame_equal(together, single, rtol=1e-12)
    trees = [{(r["user_id"], r["tree"]): (r["feature"], r["value"]) for f in parts for r in nodes_raw(f, 9).to_pylist()}
             for parts in (frames, alone)]
    assert trees[0] == trees[1] and len(trees[0]) == 36


@pytest.mark.parametrize("n_trees", [3, 40])
def test_matrix_products_grow_the_same_trees(monkeypatch, n_trees):
    from spendlens.operators import forecast as fc
    rng = np.random.default_rng(8)
    users = np.repeat([f"u{i:02d}" for i in range(20)], rng.integers(1, 90, 20))
    n = len(users)
    rows = pd.DataFrame({"user_id": users, "h": rng.integers(-2**63, 2**63 - 1, n, dtype=np.int64), "weekday": rng.integers(0, 7, n),
                         "month": rng.integers(1, 13, n), "day": rng.integers(1, 32, n), "label": np.round(rng.gamma(2.0, 15.0, n), 2)})
    rows.loc[rows.user_id == "u03", "label"] = 0.1
    rows.loc[rows.user_id == "u04", FEATURES] = [2, 5, 7]
    rows.loc[rows.user_id == "u05", "label"] *= -1e9
    rows.loc[rows.user_id == "u06", "label"] = rows["label"].round(-1)
    queries = pd.concat([rows[["user_id", *FEATURES]].assign(day=rng.integers(1, 32, n)), rows[["user_id", *FEATURES]][::3]])
    key, got = ["user_id", *FEATURES], []
    grown = fc.predict_together
    for limit in (fc.MATRIX_ROWS, 40, 0):
        calls = []
        monkeypatch.setattr(fc, "MATRIX_ROWS", limit)
        monkeypatch.setattr(fc, "predict_together", lambda *a: calls.append(len(a[0])) or grown(*a))
        got.append(fc.predict_raw(rows, queries, n_trees).sort_values(key).reset_index(drop=True))
        assert sum(calls) == (rows.user_id.value_counts() <= limit).sum()
    for other in got[:2]:
        pd.testing.assert_frame_equal(other, got[2], rtol=1e-11)
    constant = got[0][got[0].user_id == "u03"]
    assert len(constant) and (constant.pred_min == 0.1).all() and (constant.pred_max == 0.1).all()
