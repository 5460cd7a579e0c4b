"""Per-user spending forecast with random forests on calendar features.

Pipeline (all keyed by ``user_id``):

1. usable rows: a real date and a non-NULL amount; users with >= 30 rows are eligible;
2. features: weekday (Monday 0), month, day of month; the label is the stored amount;
3. holdout: exactly ceil(0.2 n) rows per user, chosen by a seeded hash of the id;
4. forest: 100 fully grown regression trees per user on bootstrap samples of the
   training rows, every feature considered at each split;
5. scoring: mean absolute error on held-out rows, predictions for the 30 days after
   the user's last expense, and anomaly flags on those predictions.

Scaling: a tree's splits depend on the training rows only through weighted label
sums per distinct feature vector, and there are at most 7 * 12 * 31 of those.
Bootstrap weights are drawn per (tree, row) from a Poisson(1) distribution by
hashing, rows are reduced to those sums with a map-side combined aggregation,
and only the reduced table is grouped.  Each fitting task therefore holds at most
a few thousand rows per tree, however many expenses one account has.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date
from spendlens.operators.ranking import hash_rank
from spendlens.session import checkpoint_dir

# The grouped pandas functions below run on executors; shipping this module's code with
# them by value means executors need numpy and pandas, but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_ROWS = 30
HOLDOUT_FRACTION = 0.2
N_TREES = 100
SEED = 42
HORIZON_DAYS = 30
TREES_PER_TASK = 100
FEATURES = ["weekday", "month", "day"]
# Grouping key of the single ledger-wide forest.
LEDGER_KEY = "*"


def usable_rows(expenses: DataFrame) -> DataFrame:
    """Expenses with a real ``yyyy-MM-dd`` date and a non-NULL amount (not converted)."""
    return (expenses.select("id", "user_id", iso_date("date").alias("date"), F.col("amount").alias("label"))
            .where(F.col("date").isNotNull() & F.col("label").isNotNull()))


def forecast_eligible(expenses: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per user in expenses: the number of usable rows (rows, not days) and whether it reaches ``min_rows``."""
    usable = iso_date("date").isNotNull() & F.col("amount").isNotNull()
    counts = expenses.groupBy("user_id").agg(F.count(F.when(usable, 1)).alias("n_rows"))
    return counts.withColumn("eligible", F.col("n_rows") >= min_rows)


def calendar(date: Column) -> list[Column]:
    return [F.weekday(date).alias("weekday"), F.month(date).alias("month"), F.dayofmonth(date).alias("day")]


def feature_rows(expenses: DataFrame) -> DataFrame:
    """One row per usable expense of any user: calendar features and the amount label."""
    return usable_rows(expenses).select("id", "user_id", "date", *calendar(F.col("date")), "label")


def calendar_features(expenses: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The feature rows of eligible users."""
    eligible = forecast_eligible(expenses, min_rows).where("eligible").select("user_id")
    return feature_rows(expenses).join(eligible, "user_id", "left_semi").select(
        "id", "user_id", "date", *FEATURES, "label")


def holdout_split(features: DataFrame, seed: int = SEED, fraction: float = HOLDOUT_FRACTION,
                  min_rows: int = MIN_ROWS) -> DataFrame:
    """Mark exactly ceil(fraction * n) rows per user as test rows, chosen by a seeded hash of the id.

    Users with fewer than ``min_rows`` rows are left out; the ranking counts each
    user's rows anyway.  The choice depends only on the seed and the ids, not on
    partitioning, order or other users' rows.  ``n_train`` is the user's number of training rows.
    """
    ranked = hash_rank(features, "user_id", F.xxhash64(F.lit(seed), F.col("id")), "id", min_rows)
    # Exact decimal arithmetic: ceil(0.2 * 35) must be 7, not 8 as binary floating point gives.
    n_test = F.ceil(F.col("group_size").cast("decimal(20,0)") * F.lit(str(fraction)).cast("decimal(12,9)"))
    return ranked.withColumn("is_test", F.col("rank") <= n_test).withColumn(
        "n_train", F.col("group_size") - n_test).drop("rank", "group_size")


ROWS_PER_TASK = 2_000_000


def partitions_for(spark, rows: int, factor: int, rows_per_task: int = ROWS_PER_TASK,
                   min_per_core: int = 1) -> int:
    """Partitions for a step that turns ``rows`` rows into ``factor`` rows (or work units) each.

    Adaptive execution sizes partitions by the bytes before the expansion, which
    would put the whole expanded workload into a few tasks.  This aims at
    ``rows_per_task`` expanded rows per task, with at least ``min_per_core``
    tasks per core.
    """
    parallelism = spark.sparkContext.defaultParallelism * min_per_core
    return max(parallelism, -(-rows * factor // rows_per_task))


def expansion_partitions(df: DataFrame, factor: int, rows_per_task: int = ROWS_PER_TASK,
                         min_per_core: int = 1) -> int:
    """``partitions_for`` after counting the rows of ``df`` once."""
    return partitions_for(df.sparkSession, df.count(), factor, rows_per_task, min_per_core)


def spread_by_features(rows: DataFrame, partitions: int) -> DataFrame:
    """All rows of one user and feature vector follow each other in one partition."""
    return rows.repartition(partitions, "user_id", *FEATURES).sortWithinPartitions("user_id", *FEATURES)


def bootstrap_stats(train: DataFrame, n_trees: int = N_TREES, seed: int = SEED,
                    partitions: int | None = None) -> DataFrame:
    """Per (user, tree, feature vector): bootstrap-weighted count, label sum, min and max.

    Each training row gets the same Poisson(1) weight per tree as in ``stats_from_rows``, so an
    account's forest does not depend on which of the two its size calls for.  Weights are drawn and
    summed batch by batch.  With ``partitions`` the rows are first spread and sorted by user and feature vector, so that a
    batch leaves one sum per tree of a vector's rows, however many accounts there are.
    """
    if partitions:
        train = spread_by_features(train, partitions)
    rows = train.select("user_id", *FEATURES, "label", F.xxhash64(F.lit(seed), F.col("id")).alias("h"))
    key = ["user_id", "tree", *FEATURES]

    def sums(batches):
        for batch in batches:
            user, users = pd.factorize(batch["user_id"])
            tree, X, sw, swy, ymin, ymax = stats_from_rows(batch, user, n_trees)
            yield pd.DataFrame({"user_id": users[tree // n_trees], "tree": tree % n_trees, **dict(zip(FEATURES, X.T)),
                                "sw": sw, "swy": swy, "ymin": ymin, "ymax": ymax})

    types = ", ".join(f"{name} long" for name in key[1:])
    partial = rows.mapInPandas(sums, f"user_id string, {types}, sw double, swy double, ymin double, ymax double")
    return partial.groupBy(*key).agg(
        F.sum("sw").alias("sw"), F.sum("swy").alias("swy"), F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"))


# --- Per-group tree fitting (runs inside pandas tasks) ------------------------------

# Relative difference below which two split gains are treated as equal.
TIE_TOLERANCE = 1e-9


# Bits of each feature in a packed feature vector.
SHIFTS, MASKS = np.array([9, 5, 0]), np.array([7, 15, 31])


def _packed(X: np.ndarray) -> np.ndarray:
    """Feature vectors as one number each."""
    return (X.astype(np.int64) << SHIFTS).sum(axis=1)


def _feature(packed: np.ndarray, f) -> np.ndarray:
    return (packed >> SHIFTS.take(f)) & MASKS.take(f)


def _best_splits(points, w, s, counts, W, S):
    """Feature (-1: none) and threshold of each node's best split.

    Points come node by node, ``counts`` to a node, and in a node by weekday. ``W`` and ``S`` are the nodes' sums of ``w`` and ``s``.
    """
    C, n, n_features = len(counts), len(points), len(FEATURES)
    node = np.repeat(np.arange(C), counts)
    # Labels count from their node's mean, so that the running sum stays near 0 and large amounts of one user leave
    # the splits of others alone.
    s = s - w * np.repeat(S / W, counts)
    # One row per feature: the points of each node by that feature's value.
    x, lw, ls = np.empty((n_features, n), dtype=np.int64), np.empty((n_features, n)), np.empty((n_features, n))
    x[0] = _feature(points, 0)
    np.cumsum(w, out=lw[0])
    np.cumsum(s, out=ls[0])
    place = (node << 37) | np.arange(n)
    for f in range(1, n_features):
        key = np.sort(place | (_feature(points, f) << 32))
        order = key & 0xFFFFFFFF
        x[f] = (key >> 32) & 31
        np.cumsum(w.take(order), out=lw[f])
        np.cumsum(s.take(order), out=ls[f])
    # A split after a point is valid when the next point of the node has a larger value.
    inner = np.ones(n, dtype=bool)
    inner[np.cumsum(counts) - 1] = False
    x, lw, ls = x.ravel(), lw.ravel(), ls.ravel()
    cuts = np.flatnonzero(np.tile(inner, n_features)[:-1] & (x[1:] != x[:-1]))
    best_f, best_thr = np.full(C, -1, dtype=np.int64), np.full(C, np.nan)
    if not len(cuts):
        return best_f, best_thr
    # Cuts of one node and feature follow each other; the sums before the node's first point are taken off.
    group = (node + C * np.arange(n_features)[:, None]).ravel().take(cuts)
    begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes, group = np.diff(np.r_[begins, len(cuts)]), group[begins]
    f, at = np.divmod(group, C)
    start = (np.cumsum(counts) - counts)[at]
    before = np.maximum(f * n + start - 1, 0)
    lw = lw.take(cuts) - np.repeat(np.where(start > 0, lw[before], 0.0), sizes)
    ls = ls.take(cuts) - np.repeat(np.where(start > 0, ls[before], 0.0), sizes)
    ls *= ls
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = ls / lw + ls / (np.repeat(W[at], sizes) - lw) + np.repeat((S * S / W)[at], sizes)
    # Gains within a relative 1e-9 of the node's best count as ties; the lowest threshold wins.
    most = np.maximum.reduceat(gain, begins)
    ties = np.flatnonzero(gain >= np.repeat(most - TIE_TOLERANCE * np.maximum(np.abs(most), 1.0), sizes))
    found = np.searchsorted(ties, begins)
    best_gain = np.full(C, -np.inf)
    for number in range(n_features):
        mine = np.flatnonzero((f == number) & np.isfinite(most))
        cut, here = ties[found[mine]], at[mine]
        prev = best_gain[here]
        better = gain[cut] > prev + TIE_TOLERANCE * np.maximum(np.abs(np.where(np.isfinite(prev), prev, 0.0)), 1.0)
        cut, here = cut[better], here[better]
        best_gain[here], best_f[here] = gain[cut], number
        best_thr[here] = (x[cuts[cut]] + x[cuts[cut] + 1]) / 2.0
    return best_f, best_thr


def grow_forest(tree, X, sw, swy, ymin, ymax, qtree=None, Q=None):
    """Grow fully grown regression trees level by level, all trees of a block at once.

    Points are distinct feature vectors per tree with their bootstrap-weighted
    sums (rows with equal features cannot be separated).  At every level each open
    node looks at every feature and takes the split that most reduces the weighted
    squared error; ties go to the earlier feature and the lower threshold, which
    is the midpoint between adjacent feature values.  A node becomes a leaf when
    its labels are all equal or its points cannot be separated; its value is the
    weighted mean label (the exact label when all are equal).

    Returns the node arrays and, when queries are given, the prediction of each query. Branches that no query
    reaches are then left out of the node arrays.
    """
    n_trees = int(tree.max()) + 1 if len(tree) else 0
    cap = max(2 * len(tree) + n_trees, 1)
    feat = np.full(cap, -1, dtype=np.int64)
    thr = np.full(cap, np.nan)
    left = np.full(cap, -1, dtype=np.int64)
    right = np.full(cap, -1, dtype=np.int64)
    value = np.full(cap, np.nan)
    weight = np.zeros(cap)
    node_tree = np.full(cap, -1, dtype=np.int64)
    node_tree[:n_trees] = np.arange(n_trees)
    n_nodes = n_trees
    # The points of open nodes, node by node and there by weekday; closed ones are dropped at every level.
    order = np.lexsort((X[:, 0], tree))
    frontier, counts = np.unique(tree, return_counts=True)
    points = (_packed(X)[order], sw[order], swy[order], ymin[order], ymax[order])
    if qtree is not None:
        qnode, asking = qtree.astype(np.int64), np.arange(len(qtree))
        node, asked = qnode, _packed(Q)
    while len(frontier):
        _, w, s, ymin, ymax = points
        starts = np.cumsum(counts) - counts
        W, S = np.add.reduceat(w, starts), np.add.reduceat(s, starts)
        lo, hi = np.minimum.reduceat(ymin, starts), np.maximum.reduceat(ymax, starts)
        weight[frontier] = W
        value[frontier] = np.where(lo == hi, lo, S / W)
        # Only nodes with differing labels and more than one point look for a split, and with queries only those that
        # a query has reached: nothing else of the tree is read.
        cand = (lo != hi) & (counts > 1)
        if qtree is not None:
            cand &= np.bincount(node, minlength=n_nodes)[frontier] > 0
        if not cand.any():
            break
        kept = np.flatnonzero(np.repeat(cand, counts))
        frontier, counts, W, S = frontier[cand], counts[cand], W[cand], S[cand]
        points = [a.take(kept) for a in points]
        best_f, best_thr = _best_splits(*points[:3], counts, W, S)
        splits = best_f >= 0
        split_nodes = frontier[splits]
        k = len(split_nodes)
        new_left = n_nodes + 2 * np.arange(k)
        left[split_nodes] = new_left
        right[split_nodes] = new_left + 1
        feat[split_nodes] = best_f[splits]
        thr[split_nodes] = best_thr[splits]
        value[split_nodes] = np.nan
        node_tree[new_left] = node_tree[split_nodes]
        node_tree[new_left + 1] = node_tree[split_nodes]
        n_nodes += 2 * k
        # All left children follow in the order of their parents, then all right ones.
        goes_left = _feature(points[0], np.repeat(best_f, counts)) <= np.repeat(best_thr, counts)
        n_left = np.add.reduceat(goes_left, np.cumsum(counts) - counts, dtype=np.int64)[splits]
        parted = np.repeat(splits, counts)
        moved = np.concatenate([np.flatnonzero(goes_left & parted), np.flatnonzero(~goes_left & parted)])
        frontier, counts = np.r_[new_left, new_left + 1], np.r_[n_left, counts[splits] - n_left]
        points = [a.take(moved) for a in points]
        if qtree is not None:
            f = feat.take(node)
            going = np.flatnonzero(f >= 0)
            if len(going) < len(f):
                qnode[asking] = node
                asking, node, asked, f = (a.take(going) for a in (asking, node, asked, f))
            node = left.take(node) + (_feature(asked, f) > thr.take(node))
    if qtree is not None:
        qnode[asking] = node
    nodes = pd.DataFrame({"tree": node_tree[:n_nodes], "node": np.arange(n_nodes), "feature": feat[:n_nodes],
                          "threshold": thr[:n_nodes], "left": left[:n_nodes], "right": right[:n_nodes],
                          "value": value[:n_nodes], "weight": weight[:n_nodes]})
    predicted = value[qnode] if qtree is not None else None
    return nodes, predicted


def _arrays(stats: pd.DataFrame):
    stats = stats.sort_values(["tree", *FEATURES], kind="stable")
    trees, tree_idx = np.unique(stats["tree"].to_numpy(), return_inverse=True)
    return (trees, tree_idx, stats[FEATURES].to_numpy(dtype=np.int64), stats["sw"].to_numpy(float),
            stats["swy"].to_numpy(float), stats["ymin"].to_numpy(float), stats["ymax"].to_numpy(float))


def predict_block(stats: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """For one user and block of trees: per query feature vector, the sum, count, min and max
    of the trees' predictions (blocks of one user are combined afterwards)."""
    columns = ["user_id", *FEATURES, "pred_sum", "n_trees", "pred_min", "pred_max"]
    if stats.empty or queries.empty:
        return pd.DataFrame(columns=columns)
    user = stats["user_id"].iloc[0]
    q = queries[FEATURES].drop_duplicates().sort_values(FEATURES).reset_index(drop=True)
    trees, tree_idx, X, sw, swy, ymin, ymax = _arrays(stats)
    m, t = len(q), len(trees)
    qtree = np.repeat(np.arange(t), m)
    Q = np.tile(q.to_numpy(dtype=np.int64), (t, 1))
    _, predicted = grow_forest(tree_idx, X, sw, swy, ymin, ymax, qtree, Q)
    per_tree = predicted.reshape(t, m)
    out = q.copy()
    out["pred_sum"] = per_tree.sum(axis=0)
    out["n_trees"] = t
    out["pred_min"] = per_tree.min(axis=0)
    out["pred_max"] = per_tree.max(axis=0)
    out.insert(0, "user_id", user)
    return out[columns]


def node_lists(users, numbers, nodes: pd.DataFrame) -> pa.RecordBatch:
    """One row per tree with its nodes as parallel lists (node i of a tree at index i, children as such indexes).

    Feature, threshold and children are NULL at leaves, the value at splits. ``users`` and ``numbers`` hold the user
    and the number of each value of ``nodes["tree"]``.
    """
    nodes = nodes[nodes["weight"].to_numpy() > 0]
    nodes = nodes.iloc[np.argsort(nodes["tree"].to_numpy(), kind="stable")]
    tree, node = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    starts = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
    ends = np.r_[starts, len(node)]
    position = np.zeros(int(node.max()) + 1, dtype=np.int32)
    position[node] = np.arange(len(node)) - np.repeat(starts, np.diff(ends))
    feature = nodes["feature"].to_numpy()
    leaf = feature < 0

    def lists(values) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def child(name: str) -> pa.Array:
        return lists(pa.array(position[np.where(leaf, 0, nodes[name].to_numpy())], mask=leaf))

    tree = tree[starts]
    return pa.RecordBatch.from_pydict({
        "user_id": pa.array(np.asarray(users, dtype=object)[tree], pa.string()),
        "tree": pa.array(np.asarray(numbers)[tree], pa.int32()), "n_nodes": pa.array(np.diff(ends), pa.int32()),
        "feature": lists(pa.array(FEATURES).take(pa.array(feature, mask=leaf))),
        "threshold": lists(pa.array(nodes["threshold"].to_numpy(), mask=leaf)), "left": child("left"), "right": child("right"),
        "value": lists(pa.array(nodes["value"].to_numpy(), mask=~leaf)), "weight": lists(pa.array(nodes["weight"].to_numpy()))})


def tree_nodes(stats: pd.DataFrame) -> pa.RecordBatch:
    """For one user and block of trees: each fitted tree as node lists."""
    trees, tree_idx, X, sw, swy, ymin, ymax = _arrays(stats)
    nodes, _ = grow_forest(tree_idx, X, sw, swy, ymin, ymax)
    return node_lists([stats["user_id"].iloc[0]] * len(trees), trees, nodes)


# --- Small users: bootstrap and fit many of them at once from raw rows ----------

RAW_ROWS_LIMIT = 5_000
# Rows of small users whose forests are grown together: a step of the builder costs about the same for one as for many.
BATCH_ROWS = 2_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def _poisson_cdf(max_k: int = 12) -> np.ndarray:
    cdf, term, out = 0.0, math.exp(-1.0), []
    for k in range(max_k):
        cdf += term
        term /= k + 1
        out.append(cdf)
    return np.array(out)


_CDF = _poisson_cdf()


def poisson_weights(row_hash: np.ndarray, n_trees: int) -> np.ndarray:
    """(n_trees, n) Poisson(1) weights from each row's 64-bit hash, mixed per tree (splitmix64)."""
    x = row_hash.astype(np.int64).view(np.uint64)
    t = np.arange(1, n_trees + 1, dtype=np.uint64)[:, None]
    with np.errstate(over="ignore"):
        z = x[None, :] + t * _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _MIX1
        z = (z ^ (z >> np.uint64(27))) * _MIX2
        z = z ^ (z >> np.uint64(31))
    u = (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_CDF, u, side="right")


def stats_from_rows(rows: pd.DataFrame, user: np.ndarray, n_trees: int):
    """Bootstrap statistics per (tree, feature vector) from the raw training rows of users numbered in ``user``.

    Tree t of user u has the number ``u * n_trees + t``.
    """
    X = rows[FEATURES].to_numpy(dtype=np.int64)
    key = user * 4096 + X[:, 0] * 416 + X[:, 1] * 32 + X[:, 2]
    order = np.lexsort((rows["h"].to_numpy(), key))
    key, y = key[order], rows["label"].to_numpy(dtype=float)[order]
    w = poisson_weights(rows["h"].to_numpy()[order], n_trees).astype(float)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sw = np.add.reduceat(w, starts, axis=1)
    at = np.nonzero(sw)
    swy = np.add.reduceat(w * y, starts, axis=1)[at]
    ymin = np.minimum.reduceat(np.where(w > 0, y, np.inf), starts, axis=1)[at]
    ymax = np.maximum.reduceat(np.where(w > 0, y, -np.inf), starts, axis=1)[at]
    point = order[starts][at[1]]
    return user[point] * n_trees + at[0], X[point], sw[at], swy, ymin, ymax


# Training rows up to which a user's trees grow by matrix products, and so many users at once.
MATRIX_ROWS = 200
USERS_TOGETHER = 16
# Rows of small users predicted together, enough to find others of about the same size.
MATRIX_BATCH_ROWS = 8_000
# Squares of larger labels may not fit a number.
LARGEST_LABEL = 1e100
# Every split that calendar features allow: the feature and the largest value on the left.
SPLIT_FEATURE = np.repeat([0, 1, 2], [6, 11, 30])
SPLIT_VALUE = np.r_[0:6, 1:12, 1:31]


def predict_together(X, y, w, Q):
    """Grow the trees of users with few training rows as ``grow_forest`` does, and return the prediction per user, tree and query.

    All arrays have one entry per user, filled up with rows of weight 0: features and labels of the training rows, their
    weights in each tree, and the queries' features. Labels must be finite. An open node is a row of weights too, with 0 for
    training rows outside of it, so a matrix product gives the sums on the left of all splits for all nodes of a user.
    """
    users, n_trees, n = w.shape
    n_splits, m = len(SPLIT_VALUE), Q.shape[1]
    # Labels count from the middle one, which single large amounts do not move.
    rows = w.any(axis=1)
    centre = np.sort(np.where(rows, y, np.inf), axis=1)[np.arange(users), rows.sum(axis=1) // 2]
    centre = np.where(np.isfinite(centre), centre, 0.0)
    label, labels = pd.factorize(y.ravel())
    label, point, centred = label.reshape(y.shape), _packed(X.reshape(-1, 3)).reshape(y.shape), y - centre[:, None]
    whole = np.stack([np.ones_like(y), centred, label, label ** 2, point, point ** 2], axis=1)
    on_left = (X[:, :, SPLIT_FEATURE] <= SPLIT_VALUE).transpose(0, 2, 1).astype(float)
    sums = np.concatenate([on_left, on_left * centred[:, None, :]], axis=1)
    sides = np.stack([on_left, 1 - on_left], axis=1).reshape(-1, n).astype(np.uint8)
    doubled = (2 * Q.transpose(0, 2, 1)).astype(np.uint8).reshape(-1, m)
    predicted = np.full((users * n_trees, m), np.nan)
    # Nodes stay sorted by user.
    tree = np.flatnonzero(w.any(axis=2))
    w, asked = w.reshape(-1, n)[tree], np.ones((len(tree), m), dtype=bool)

    def products(matrices):
        out, ends = np.empty((matrices.shape[1], len(w))), np.searchsorted(tree, np.arange(users + 1) * n_trees).tolist()
        for user, (start, end) in enumerate(zip(ends, ends[1:])):
            if start < end:
                out[:, start:end] = matrices[user] @ w[start:end].astype(float).T
        return out

    while len(tree):
        W, S, label, label2, point, point2 = products(whole)
        mean, user = S / W, tree // n_trees
        # Numbers are all equal just when the sum of their squares is as small as it can be; these sums are exact.
        pure = W * label2 == label * label
        leaf = pure | (W * point2 == point * point)
        value = labels[(label / W).astype(np.int64)]
        blend = np.flatnonzero(leaf & ~pure)
        value[blend] = (w[blend] * y[user[blend]]).cumsum(axis=1)[:, -1] / W[blend]
        closed, opened = np.flatnonzero(leaf), np.flatnonzero(~leaf)
        node, query = np.nonzero(asked.take(closed, axis=0))
        predicted[tree[closed][node], query] = value[closed][node]
        if not len(opened):
            break
        w, asked, tree, user, W, mean = w.take(opened, axis=0), asked.take(opened, axis=0), tree[opened], user[opened], W[opened], mean[opened]
        left = products(sums)
        lw, gain = left[:n_splits], left[n_splits:]
        # What a split takes off the squared error, below 0; NaN or infinite where a side is empty.
        gain -= lw * mean
        gain *= gain
        with np.errstate(divide="ignore", invalid="ignore"):
            gain /= (lw - W) * lw
        most = np.fmin.reduce(gain, axis=0)
        # Gains within a relative 1e-9 of the node's best count as ties; the earlier feature and the lower threshold win.
        ties = TIE_TOLERANCE * np.maximum(((centre[user] + mean) ** 2 - most) * W, 1.0) / W
        best = (gain <= most + ties).argmax(axis=0)
        # The threshold lies halfway to the next value in the node, where the weight on the left grows.
        same = (lw <= lw[best, np.arange(len(best))]).view(np.uint8)
        f = SPLIT_FEATURE[best]
        following = np.add.reduceat(same, [0, 6, 17], axis=0, dtype=np.uint8)[f, np.arange(len(f))] + (f > 0)
        goes_left = doubled.take(3 * user + f, axis=0) <= (SPLIT_VALUE[best] + following).astype(np.uint8)[:, None]
        asked = np.stack([asked & goes_left, asked & ~goes_left], axis=1).reshape(-1, m)
        # Nothing else of a tree is read than what a query reaches.
        reached = np.flatnonzero(asked.any(axis=1))
        parent, asked = reached >> 1, asked.take(reached, axis=0)
        side = (2 * user[parent] + (reached & 1)) * n_splits + best[parent]
        w, tree = w.take(parent, axis=0) * sides.take(side, axis=0), tree[parent]
    return predicted.reshape(users, n_trees, m)


def _padded(starts: np.ndarray, counts: np.ndarray):
    """Per run of entries their places, the last one repeated up to the longest run, and which of them are no repeats."""
    at = np.arange(counts.max())
    return starts[:, None] + np.minimum(at, counts[:, None] - 1), at < counts[:, None]


def predict_raw(rows: pd.DataFrame, queries: pd.DataFrame, n_trees: int = N_TREES) -> pd.DataFrame:
    """For a few small users: bootstrap, fit ``n_trees`` trees each and score their query feature vectors.

    Queries without a ``user_id`` are for the only user of ``rows``.
    """
    columns = ["user_id", *FEATURES, "pred_sum", "n_trees", "pred_min", "pred_max"]
    user, users = pd.factorize(rows["user_id"])
    if "user_id" not in queries:
        queries = queries.assign(user_id=users[0])
    q = queries[["user_id", *FEATURES]].drop_duplicates()
    asker = pd.Index(users).get_indexer(q["user_id"])
    order = np.argsort(asker, kind="stable")[np.count_nonzero(asker < 0):]
    q, asker = q.iloc[order].reset_index(drop=True), asker[order]
    if q.empty:
        return pd.DataFrame(columns=columns)
    Q, per_tree = q[FEATURES].to_numpy(dtype=np.int64), np.full((n_trees, len(q)), np.nan)
    counts, asks = np.bincount(user), np.bincount(asker, minlength=len(users))
    matrix = counts <= MATRIX_ROWS
    matrix[user[~(np.abs(rows["label"].to_numpy(dtype=float)) < LARGEST_LABEL)]] = False
    # Users of about the same size go together, as all are filled up to the largest.
    few = np.flatnonzero(matrix & (asks > 0))
    few = few[np.argsort(counts[few], kind="stable")]
    if len(few):
        ordered = rows.iloc[np.lexsort((rows["h"].to_numpy(), user))]
        X, y = ordered[FEATURES].to_numpy(dtype=np.int64), ordered["label"].to_numpy(dtype=float)
        weights = poisson_weights(ordered["h"].to_numpy(), n_trees).astype(np.uint8).T
        starts, first = np.cumsum(counts) - counts, np.cumsum(asks) - asks
        for begin in range(0, len(few), USERS_TOGETHER):
            group = few[begin:begin + USERS_TOGETHER]
            at, real = _padded(starts[group], counts[group])
            w = np.ascontiguousarray((weights[at] * real[:, :, None]).transpose(0, 2, 1))
            asked, real = _padded(first[group], asks[group])
            per_tree[:, asked[real]] = predict_together(X[at], y[at], w, Q[asked]).transpose(1, 0, 2)[:, real]
    many = np.flatnonzero(~matrix[asker])
    if len(many):
        kept = ~matrix[user]
        stats = stats_from_rows(rows[kept], user[kept], n_trees)
        qtree = asker[many] * n_trees + np.arange(n_trees)[:, None]
        _, predicted = grow_forest(*stats, qtree.ravel(), np.tile(Q[many], (n_trees, 1)))
        grown = np.zeros(len(users) * n_trees, dtype=bool)
        grown[stats[0]] = True
        per_tree[:, many] = np.where(grown[qtree], predicted.reshape(qtree.shape), np.nan)
    # A tree whose bootstrap sample is empty has no say.
    grown = ~np.isnan(per_tree)
    q["pred_sum"] = np.where(grown, per_tree, 0.0).sum(axis=0)
    q["n_trees"] = grown.sum(axis=0)
    q["pred_min"] = np.where(grown, per_tree, np.inf).min(axis=0)
    q["pred_max"] = np.where(grown, per_tree, -np.inf).max(axis=0)
    return q.loc[q["n_trees"] > 0, columns]


def nodes_raw(rows: pd.DataFrame, n_trees: int = N_TREES) -> pa.RecordBatch:
    """For a few small users: each fitted tree as node lists."""
    user, users = pd.factorize(rows["user_id"])
    nodes, _ = grow_forest(*stats_from_rows(rows, user, n_trees))
    return node_lists(np.repeat(users, n_trees), np.tile(np.arange(n_trees), len(users)), nodes)


def reuse_memory():
    """Let this process keep freed arrays of up to 31 MB for the next ones, as growing trees makes many short-lived ones.

    The C library returns larger blocks than it has yet seen freed to the system, and getting them back takes a fifth of the time.
    """
    np.empty(31 << 20, dtype=np.uint8)


def whole_users(frames, size: int | None = None):
    """Cut rows that arrive sorted by user into frames of whole users, each of about ``size`` rows."""
    size, rest = size or BATCH_ROWS, None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        user, begin = frame["user_id"].to_numpy(), 0
        for start in np.flatnonzero(user[1:] != user[:-1]) + 1:
            if start - begin >= size:
                yield frame.iloc[begin:start]
                begin = start
        rest = frame.iloc[begin:]
    if rest is not None and len(rest):
        yield rest


PREDICTION_SCHEMA = ("user_id string, weekday int, month int, day int, pred_sum double, n_trees int, "
                     "pred_min double, pred_max double")
NODE_SCHEMA = ("user_id string, tree int, n_nodes int, feature array<string>, threshold array<double>, left array<int>, "
               "right array<int>, value array<double>, weight array<double>")


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so two sides derived from the same rows can be co-grouped."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _blocked(stats: DataFrame, trees_per_task: int) -> DataFrame:
    return _fresh(stats.withColumn("block", (F.col("tree") / trees_per_task).cast("int")))


def block_predictions(stats: DataFrame, queries: DataFrame, trees_per_task: int = TREES_PER_TASK,
                      n_trees: int = N_TREES) -> DataFrame:
    """Per (user, query feature vector, block of trees): sum, count, min and max of tree predictions,
    fitted from Spark-side bootstrap statistics (the path for large accounts)."""
    blocks = _blocked(stats, trees_per_task)
    n_blocks = -(-n_trees // trees_per_task)
    q = _fresh(queries.select("user_id", *FEATURES).distinct().withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    return (blocks.groupBy("user_id", "block").cogroup(q.groupBy("user_id", "block"))
            .applyInPandas(lambda s, qq: predict_block(s.drop(columns=["block"]), qq), PREDICTION_SCHEMA))


def _by_user(rows: DataFrame, partitions: int | None) -> DataFrame:
    spread = rows.repartition(partitions, "user_id") if partitions else rows.repartition("user_id")
    return spread.sortWithinPartitions("user_id")


def days_after(last: np.ndarray, horizon: int) -> np.ndarray:
    """Calendar features of the ``horizon`` days after each day of ``last`` (days since 1970), day by day."""
    days = (last[:, None] + np.arange(1, horizon + 1)).ravel().astype("datetime64[D]")
    months = days.astype("datetime64[M]")
    return np.column_stack([(days.astype(np.int64) + 3) % 7, months.astype(np.int64) % 12 + 1, (days - months).astype(np.int64) + 1])


def raw_predictions(split: DataFrame, n_trees: int = N_TREES, partitions: int | None = None, seed: int = SEED,
                    held_out: bool = True, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per user and feature vector asked for: tree prediction aggregates, fitted from the training rows of many users at once.

    Asked for are the test rows (with ``held_out``) and the ``horizon`` days after each user's last date.
    """
    rows = split.select("user_id", F.xxhash64(F.lit(seed), F.col("id")).alias("h"), *FEATURES, "label", "is_test",
                        F.unix_date("date").alias("date"))

    def predict(frames):
        reuse_memory()
        for frame in whole_users(frames, MATRIX_BATCH_ROWS):
            asked = [frame.loc[frame["is_test"], ["user_id", *FEATURES]]] if held_out else []
            if horizon:
                last = frame.groupby("user_id", sort=False)["date"].max()
                future = pd.DataFrame(days_after(last.to_numpy(np.int64), horizon), columns=FEATURES)
                asked.append(future.assign(user_id=np.repeat(last.index.to_numpy(), horizon)))
            yield predict_raw(frame[~frame["is_test"]], pd.concat(asked), n_trees)

    return _by_user(rows, partitions).mapInPandas(predict, PREDICTION_SCHEMA)


def combine_trees(partials: DataFrame) -> DataFrame:
    """Forest prediction: the mean over trees; when every tree agrees the common value is kept exactly."""
    agg = partials.groupBy("user_id", *FEATURES).agg(
        (F.sum("pred_sum") / F.sum("n_trees")).alias("mean"), F.min("pred_min").alias("lo"),
        F.max("pred_max").alias("hi"))
    return agg.select("user_id", *FEATURES,
                      F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(
                          F.least(F.greatest(F.col("mean"), F.col("lo")), F.col("hi"))).alias("predicted"))


def forest_predictions(stats: DataFrame, queries: DataFrame, trees_per_task: int = TREES_PER_TASK,
                       n_trees: int = N_TREES) -> DataFrame:
    """Forest prediction per (user, feature vector) of ``queries`` from bootstrap statistics."""
    return combine_trees(block_predictions(stats, queries, trees_per_task, n_trees))


def fit_forests(stats: DataFrame, trees_per_task: int = TREES_PER_TASK) -> DataFrame:
    """The fitted trees as a node table: splits carry feature and threshold, leaves a value."""
    return _blocked(stats, trees_per_task).groupBy("user_id", "block").applyInArrow(
        lambda table: pa.Table.from_batches([tree_nodes(table.to_pandas())]), NODE_SCHEMA)


def fit_forests_raw(rows: DataFrame, n_trees: int = N_TREES, partitions: int | None = None) -> DataFrame:
    """Forests fitted from raw rows per (small) user, spread over ``partitions`` tasks."""
    def fit(batches):
        reuse_memory()
        for frame in whole_users(batch.to_pandas() for batch in batches):
            yield nodes_raw(frame, n_trees)

    return _by_user(rows.select("user_id", "h", *FEATURES, "label"), partitions).mapInArrow(fit, NODE_SCHEMA)


def future_days(features: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per user: each date from the last usable date + 1 to + ``horizon`` with its calendar features."""
    last = features.groupBy("user_id").agg(F.max("date").alias("last_date"))
    days = last.select("user_id", F.explode(F.sequence(F.date_add("last_date", 1),
                                                       F.date_add("last_date", horizon))).alias("date"))
    return days.select("user_id", "date", *calendar(F.col("date")))


def anomalies(forecast: DataFrame) -> DataFrame:
    """Flag forecast rows more than two population standard deviations from the user's mean prediction.

    Constant forecasts flag nothing: the deviation must also exceed
    ``1e-9 * greatest(|mean|, 1)``.  Each user has a fixed number of forecast rows.
    """
    w = Window.partitionBy("user_id")
    m, s = F.avg("predicted").over(w), F.stddev_pop("predicted").over(w)
    f = forecast.withColumn("m", m).withColumn("s", s)
    flag = (F.abs(F.col("predicted") - F.col("m")) > 2 * F.col("s")) & \
        (F.col("s") > F.lit(1e-9) * F.greatest(F.abs(F.col("m")), F.lit(1.0)))
    return f.select("user_id", "date", "predicted", F.coalesce(flag, F.lit(False)).alias("is_anomaly"))


class Forecast:
    """All forecast tables for one expenses table, sharing the split and the fitted forests."""

    def __init__(self, expenses: DataFrame, seed: int = SEED, n_trees: int = N_TREES,
                 min_rows: int = MIN_ROWS, horizon: int = HORIZON_DAYS, trees_per_task: int = TREES_PER_TASK,
                 raw_rows_limit: int = RAW_ROWS_LIMIT):
        # Written once to the shared checkpoint folder: every later step (size checks,
        # both forest paths, scoring) reads the split instead of recomputing it.
        checkpoint_dir(expenses.sparkSession)
        self.split = holdout_split(feature_rows(expenses), seed, min_rows=min_rows).checkpoint()
        self.train = self.split.where(~F.col("is_test"))
        self.test = self.split.where(F.col("is_test"))
        self.seed = seed
        self.horizon = horizon
        self.future = future_days(self.split, horizon)
        self.trees_per_task = trees_per_task
        self.n_trees = n_trees
        self.raw_rows_limit = raw_rows_limit

    def _paths(self) -> tuple[DataFrame, DataFrame, int]:
        """The split of small users and of large accounts, and the number of tasks to fit the small ones in."""
        is_small = F.col("n_train") <= self.raw_rows_limit
        totals = self.train.agg(F.count_if(is_small).alias("small"), F.count_if(~is_small).alias("large")).first()
        self.large_rows_total = totals.large
        parts = partitions_for(self.split.sparkSession, totals.small, self.n_trees, min_per_core=2)
        return self.split.where(is_small), self.split.where(~is_small), parts

    def large_stats(self, large: DataFrame) -> DataFrame:
        parts = partitions_for(large.sparkSession, self.large_rows_total, self.n_trees)
        return bootstrap_stats(large.where(~F.col("is_test")), self.n_trees, self.seed, parts)

    def predictions(self, held_out: bool = True, future: bool = True) -> DataFrame:
        """Forest prediction for the feature vector of every test row (``held_out``) and forecast day (``future``) of each user."""
        small, large, parts = self._paths()
        horizon = self.horizon if future else 0
        queries = large.where(F.col("is_test") & F.lit(held_out)).select("user_id", *FEATURES)
        if future:
            queries = queries.unionByName(future_days(large, horizon).select("user_id", *FEATURES))
        return combine_trees(raw_predictions(small, self.n_trees, parts, self.seed, held_out, horizon).unionByName(
            block_predictions(self.large_stats(large), queries, self.trees_per_task, self.n_trees)))

    def forests(self) -> DataFrame:
        """Every eligible user's fitted forest as a node table."""
        small, large, parts = self._paths()
        rows = small.where(~F.col("is_test")).withColumn("h", F.xxhash64(F.lit(self.seed), F.col("id")))
        return fit_forests_raw(rows, self.n_trees, parts).unionByName(
            fit_forests(self.large_stats(large), self.trees_per_task))

    def ledger_predictions(self) -> DataFrame:
        """Predictions of one forest fitted over every eligible user's training rows.

        All rows pool into one key, so the bootstrap statistics are at most
        ``n_trees`` x 2,604 rows however large the ledger; the fit is one bounded task.
        """
        pooled = self.train.withColumn("user_id", F.lit(LEDGER_KEY))
        stats = bootstrap_stats(pooled, self.n_trees, self.seed, expansion_partitions(pooled, self.n_trees))
        queries = self.test.select(*FEATURES).distinct().withColumn("user_id", F.lit(LEDGER_KEY))
        forest = forest_predictions(stats, queries, self.n_trees, self.n_trees)
        return forest.drop("user_id")

    def ledger_mae(self) -> DataFrame:
        """Each eligible user's held-out error under the single ledger-wide forest."""
        scored = self.test.join(F.broadcast(self.ledger_predictions()), FEATURES)
        return scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_test"),
                                             F.avg(F.abs(F.col("label") - F.col("predicted"))).alias("mae"))

    def mae(self, predictions: DataFrame) -> DataFrame:
        scored = self.test.join(predictions, ["user_id", *FEATURES])
        return scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_test"),
                                             F.avg(F.abs(F.col("label") - F.col("predicted"))).alias("mae"))

    def next_days(self, predictions: DataFrame) -> DataFrame:
        return self.future.join(predictions, ["user_id", *FEATURES]).select(
            "user_id", "date", *FEATURES, "predicted")
