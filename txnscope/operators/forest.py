"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fit: the sample is a hash-ordered top-k of at most trees * psi rows, taken
from a pre-filtered hash range, so it never depends on partitioning and
never grows with the table. Each tree gets
psi distinct rows of that pool, and the trees grow in parallel, one group
per tree, in ``applyInPandas``. The forest is a node table of at most
trees * (2 ** (depth + 1) - 1) rows.

Score: the node table is collected (its size is bounded by the parameters,
not the data), broadcast once, and every Arrow batch of rows walks all trees
at once in NumPy inside a vectorized pandas UDF.

All random choices come from generators seeded by (seed, tree), so the same
seed and data give the same forest on any cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.workspace import materialize

N_TREES = 100
SAMPLE_SIZE = 256
SEED = 42
EULER_GAMMA = 0.5772156649

FOREST_SCHEMA = "tree_id int, node_id long, depth int, feature string, cut double, size long"


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a tree of m rows."""
    if m > 2:
        return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    if m == 2:
        return 1.0
    return 0.0


def sample_pool(features: DataFrame, names: list[str], n: int, trees: int, psi: int, seed: int) -> DataFrame:
    """tree_id plus the feature columns: psi distinct rows for each tree.

    The pool is the m = min(n, trees * psi) rows with the smallest hash of
    (seed, id); pool position p serves tree t when (p - t * psi) mod m < psi,
    so a tree's rows are distinct, and trees share no row when n is large.
    """
    m = min(n, trees * psi)
    keyed = features.select("transaction_id", *names).withColumn("__h", F.xxhash64(F.lit(seed), F.col("transaction_id")))
    # Hashes are uniform over 64 bits: a range holding about three times the
    # pool is filtered first, so the top-k merge sees O(pool) rows however
    # many partitions the table has. A short range is widened and retried.
    share = 3.0 * m / n
    while share < 1.0:
        bound = int(-(2**63) + share * 2**64)
        cand = materialize(keyed.filter(F.col("__h") < F.lit(bound)))
        if cand.count() >= m:
            keyed = cand
            break
        share *= 2
    pool = keyed.orderBy("__h", "transaction_id").limit(m)
    # The pool holds at most trees * psi rows, so numbering it in one task is bounded.
    pos = F.row_number().over(Window.orderBy("__h", "transaction_id")) - 1
    pool = pool.withColumn("__p", pos)
    trees_of_row = F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: F.pmod(F.col("__p") - t * F.lit(psi), F.lit(m)) < F.lit(psi),
    )
    return pool.select(F.explode(trees_of_row).alias("tree_id"), *names).withColumn("tree_id", F.col("tree_id").cast("int"))


def _tree_grower(names: list[str], psi: int, seed: int):
    """A function growing one tree from a pandas frame of its sample rows."""
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    feature_names = list(names)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        x = pdf[feature_names].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([seed, tree_id])
        out_node, out_depth, out_feat, out_cut, out_size = [], [], [], [], []
        stack = [(1, 0, np.arange(len(x)))]
        while stack:
            node, depth, idx = stack.pop()
            rows = x[idx]
            size = len(idx)
            feat, cut = None, np.nan
            if depth < max_depth and size > 1:
                lo = rows.min(axis=0)
                hi = rows.max(axis=0)
                varying = np.flatnonzero(hi > lo)
                if len(varying):
                    j = int(varying[rng.integers(len(varying))])
                    c = float(rng.uniform(lo[j], hi[j]))
                    if not c < hi[j]:
                        c = float(lo[j])
                    left = idx[rows[:, j] <= c]
                    right = idx[rows[:, j] > c]
                    feat, cut = feature_names[j], c
                    stack.append((2 * node + 1, depth + 1, right))
                    stack.append((2 * node, depth + 1, left))
            out_node.append(node)
            out_depth.append(depth)
            out_feat.append(feat)
            out_cut.append(cut)
            out_size.append(size)
        return pd.DataFrame(
            {
                "tree_id": np.full(len(out_node), tree_id, dtype=np.int32),
                "node_id": np.asarray(out_node, dtype=np.int64),
                "depth": np.asarray(out_depth, dtype=np.int32),
                "feature": pd.Series(out_feat, dtype=object),
                "cut": np.asarray(out_cut, dtype=np.float64),
                "size": np.asarray(out_size, dtype=np.int64),
            }
        )

    return grow


def isolation_forest_fit(
    features: DataFrame,
    names: list[str],
    *,
    trees: int = N_TREES,
    psi: int = SAMPLE_SIZE,
    seed: int = SEED,
    n: int | None = None,
) -> DataFrame:
    """Grow the forest; one row per node (tree_id, node_id, depth, feature, cut, size).

    Node 1 is the root and node i has children 2i and 2i + 1; rows with
    value <= cut go to 2i. Leaves have null feature and cut.
    """
    if n is None:
        n = features.count()
    if n == 0:
        return features.sparkSession.createDataFrame([], FOREST_SCHEMA)
    psi = min(psi, n)
    pool = sample_pool(features, names, n, trees, psi, seed)
    grower = _tree_grower(names, psi, seed)
    nodes = pool.groupBy("tree_id").applyInPandas(grower, FOREST_SCHEMA)
    return nodes.withColumn("cut", F.nanvl("cut", F.lit(None).cast("double")))


def _forest_arrays(nodes: list, names: list[str]):
    """Dense per-tree arrays: feature index (-1 at leaves), cut, leaf path length."""
    trees = sorted({r["tree_id"] for r in nodes})
    tree_pos = {t: i for i, t in enumerate(trees)}
    width = max(r["node_id"] for r in nodes) + 1
    feat = np.full((len(trees), width), -1, dtype=np.int64)
    cut = np.zeros((len(trees), width), dtype=np.float64)
    path = np.zeros((len(trees), width), dtype=np.float64)
    index = {name: i for i, name in enumerate(names)}
    psi = 0
    for r in nodes:
        t, node = tree_pos[r["tree_id"]], r["node_id"]
        if node == 1:
            psi = max(psi, r["size"])
        if r["feature"] is None:
            path[t, node] = r["depth"] + average_path(r["size"])
        else:
            feat[t, node] = index[r["feature"]]
            cut[t, node] = r["cut"]
    return feat, cut, path, psi


def isolation_forest_score(features: DataFrame, names: list[str], forest: DataFrame) -> DataFrame:
    """Add mean_path_length and raw_score = 2 ** (-mean h / c(psi)) to every row.

    The forest holds at most trees * 511 nodes for the default sample, so
    collecting and broadcasting it is bounded whatever the table size.
    """
    nodes = forest.collect()
    if not nodes:
        return features.withColumns({"mean_path_length": F.lit(None).cast("double"), "raw_score": F.lit(None).cast("double")})
    feat, cut, path, psi = _forest_arrays(nodes, names)
    norm = average_path(psi)
    shared = features.sparkSession.sparkContext.broadcast((feat, cut, path))
    n_levels = int(math.ceil(math.log2(max(psi, 2)))) + 1

    @F.pandas_udf(T.DoubleType())
    def mean_path(*cols: pd.Series) -> pd.Series:
        f_arr, c_arr, p_arr = shared.value
        n_rows = len(cols[0])
        # Column-major values, so (feature, row) is one flat index.
        xt = np.concatenate([c.to_numpy(dtype=np.float64) for c in cols])
        rows = np.arange(n_rows, dtype=np.int64)
        total = np.zeros(n_rows)
        for t in range(f_arr.shape[0]):
            feat_t, cut_t = f_arr[t], c_arr[t]
            node = np.ones(n_rows, dtype=np.int64)
            active = rows
            for _ in range(n_levels):
                at = node[active]
                f = feat_t[at]
                inner = f >= 0
                if not inner.all():
                    active, at, f = active[inner], at[inner], f[inner]
                if active.size == 0:
                    break
                value = np.take(xt, f * n_rows + active)
                node[active] = 2 * at + (value > cut_t[at])
            total += p_arr[t][node]
        return pd.Series(total / f_arr.shape[0])

    mpl = mean_path(*[F.col(n) for n in names])
    out = features.withColumn("mean_path_length", mpl)
    if norm > 0:
        raw = F.pow(F.lit(2.0), -F.col("mean_path_length") / F.lit(norm))
    else:
        raw = F.lit(1.0)
    return out.withColumn("raw_score", raw)
