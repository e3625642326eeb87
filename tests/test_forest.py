"""The isolation forest: a hand-computed tree, growth laws, stability."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.operators.forest import average_path, isolation_forest_fit, isolation_forest_score
from txnscope.operators.scoring import flag_anomalies, rescale_scores


def test_average_path_values():
    assert average_path(3) == pytest.approx(1.207392, abs=1e-6)
    assert average_path(4) == pytest.approx(1.851656, abs=1e-6)
    assert average_path(256) == pytest.approx(10.244771, abs=1e-6)
    assert average_path(2) == 1.0 and average_path(1) == 0.0


def test_hand_computed_tree(spark):
    rows = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 2.0), (4, 100.0)], "transaction_id long, x double")
    forest = spark.createDataFrame(
        [(0, 1, 0, "x", 50.0, 4), (0, 2, 1, None, None, 3), (0, 3, 1, None, None, 1)],
        "tree_id int, node_id long, depth int, feature string, cut double, size long",
    )
    scored = isolation_forest_score(rows, ["x"], forest)
    scored = flag_anomalies(rescale_scores(scored, "raw_score"), "raw_score", 0.02)
    got = {r.transaction_id: r for r in scored.collect()}
    for i in (1, 2, 3):
        assert got[i].mean_path_length == pytest.approx(2.207392, abs=1e-6)
        assert got[i].raw_score == pytest.approx(0.437660, abs=1e-6)
        assert (got[i].anomaly_score, got[i].is_anomaly) == (0.0, 0)
    assert got[4].mean_path_length == pytest.approx(1.0)
    assert got[4].raw_score == pytest.approx(0.687744, abs=1e-6)
    assert (got[4].anomaly_score, got[4].is_anomaly) == (100.0, 1)


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up feature rows: Gaussian noise plus five planted outliers."""
    rng = np.random.default_rng(7)
    normal = rng.normal(0, 1, size=(2000, 3))
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(normal)]
    rows += [(10_000 + j, 25.0 + j, -25.0, 30.0) for j in range(5)]
    return spark.createDataFrame(rows, "transaction_id long, a double, b double, c double")


def test_fit_laws(spark, planted):
    nodes = isolation_forest_fit(planted, ["a", "b", "c"], trees=20, psi=64, seed=3).collect()
    by_tree = {}
    for r in nodes:
        by_tree.setdefault(r.tree_id, {})[r.node_id] = r
    assert sorted(by_tree) == list(range(20))
    for tree in by_tree.values():
        assert tree[1].size == 64 and tree[1].depth == 0
        for node_id, r in tree.items():
            assert r.depth <= math.ceil(math.log2(64))
            if r.feature is not None:
                left, right = tree[2 * node_id], tree[2 * node_id + 1]
                assert left.size + right.size == r.size and left.size > 0 and right.size > 0
            else:
                assert 2 * node_id not in tree


def test_same_seed_same_forest_whatever_the_partitioning(spark, planted):
    a = isolation_forest_fit(planted, ["a", "b", "c"], trees=10, psi=32, seed=5)
    b = isolation_forest_fit(planted.repartition(7), ["a", "b", "c"], trees=10, psi=32, seed=5)
    key = lambda r: (r.tree_id, r.node_id)
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def test_planted_outliers_rank_first_and_scores_do_not_depend_on_partitions(spark, planted):
    forest = isolation_forest_fit(planted, ["a", "b", "c"], trees=50, psi=128, seed=11)
    s1 = isolation_forest_score(planted, ["a", "b", "c"], forest)
    s2 = isolation_forest_score(planted.repartition(5), ["a", "b", "c"], forest)
    top = [r.transaction_id for r in s1.orderBy(F.desc("raw_score")).limit(5).collect()]
    assert sorted(top) == [10_000 + j for j in range(5)]
    d1 = {r.transaction_id: r.raw_score for r in s1.collect()}
    d2 = {r.transaction_id: r.raw_score for r in s2.collect()}
    assert d1 == d2
    assert all(0 < v <= 1 for v in d1.values())


def test_small_tables(spark):
    one = spark.createDataFrame([(1, 5.0)], "transaction_id long, x double")
    forest = isolation_forest_fit(one, ["x"], trees=3, psi=256, seed=1)
    assert [r.size for r in forest.collect()] == [1, 1, 1]
    scored = rescale_scores(isolation_forest_score(one, ["x"], forest), "raw_score").collect()
    assert scored[0].anomaly_score == 0.0
    same = spark.createDataFrame([(i, 2.0) for i in range(10)], "transaction_id long, x double")
    forest = isolation_forest_fit(same, ["x"], trees=4, psi=256, seed=1)
    assert all(r.feature is None for r in forest.collect())
    flagged = flag_anomalies(rescale_scores(isolation_forest_score(same, ["x"], forest), "raw_score"), "raw_score")
    assert {(r.anomaly_score, r.is_anomaly) for r in flagged.collect()} == {(0.0, 0)}
    empty = spark.createDataFrame([], "transaction_id long, x double")
    assert isolation_forest_fit(empty, ["x"]).count() == 0
