import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from orchard.functions.vectors import nearest_centre
from orchard.operators import bayes as NB
from orchard.operators import gradient as GD
from orchard.operators import isotonic as ISO
from orchard.plans.patterns import frequent_itemsets


def test_isotonic_pools_violators_and_interpolates(spark):
    rows = spark.createDataFrame([(1.0, 1.0, 1.0), (6.0, 2.0, 1.0), (4.0, 3.0, 1.0), (8.0, 4.0, 1.0)],
                                 "label double, feature double, weight double")
    model = ISO.fit(rows)
    knots = sorted((r["feature"], r["fitted"]) for r in ISO.knots(model, rows).collect())
    assert knots == [(1.0, 1.0), (2.0, 5.0), (3.0, 5.0), (4.0, 8.0)]
    grid = spark.createDataFrame([(1.5,), (9.0,), (-3.0,)], "x double")
    preds = [r["prediction"] for r in ISO.predict(model, grid, "x").collect()]
    assert preds == [3.0, 8.0, 1.0]


def test_naive_bayes_closed_form(spark):
    rows = [(float(c), [float(v if j == c else 0) for j in range(3)]) for c in range(3) for v in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    model = NB.fit(df, 3)
    assert all(math.isclose(p, 1 / 3) for p in model.priors)
    for c, th in enumerate(model.thetas):
        for j, t in enumerate(th):
            assert math.isclose(t, 11 / 13 if j == c else 1 / 13)
    preds = df.select("label", model.predict(F.col("features")).alias("p")).collect()
    assert all(r["label"] == r["p"] for r in preds)


def test_naive_bayes_ties_go_to_the_smaller_label(spark):
    df = spark.createDataFrame([(7.0, [1.0, 0.0]), (2.0, [1.0, 0.0])], "label double, features array<double>")
    model = NB.fit(df, 2)
    assert df.select(model.predict(F.col("features"))).first()[0] == 2.0


def test_kmeans_cost_of_given_centres(spark):
    pts = [[0, 0, 0], [0.1, 0.1, 0.1], [0.2, 0.2, 0.2], [9, 9, 9], [9.1, 9.1, 9.1], [9.2, 9.2, 9.2]]
    df = spark.createDataFrame([([float(v) for v in p],) for p in pts], "features array<double>")
    near = nearest_centre(F.col("features"), [[0.1] * 3, [9.1] * 3])
    cost = df.agg(F.sum(near["sq_distance"])).first()[0]
    assert math.isclose(cost, 0.12, rel_tol=1e-9)


def _numpy_least_squares(x, y, iters=100, tol=1e-3):
    w = np.zeros(x.shape[1])
    done = 0
    for t in range(1, iters + 1):
        new = w - (1 / math.sqrt(t)) * (x.T @ (x @ w - y)) / len(y)
        done = t
        stop = t >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    return w, done


def test_least_squares_matches_the_update_rule(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, (50, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + rng.normal(0, 0.1, 50)
    df = spark.createDataFrame([(float(a), [float(v) for v in b]) for a, b in zip(y, x)],
                               "label double, features array<double>").repartition(3)
    model = GD.least_squares(df, 3)
    w, done = _numpy_least_squares(x, y)
    assert model.iterations == done
    assert np.allclose(model.weights, w, rtol=1e-9, atol=1e-12)


def test_svm_matches_the_update_rule(spark):
    rng = np.random.default_rng(2)
    dense = (rng.uniform(0, 1, (40, 6)) > 0.6) * rng.uniform(1, 5, (40, 6))
    y = (dense[:, 0] + dense[:, 1] > dense[:, 2] + 1).astype(float)
    rows = []
    for lab, row in zip(y, dense):
        idx = [int(j) for j in np.nonzero(row)[0]]
        rows.append((float(lab), idx, [float(row[j]) for j in idx]))
    df = spark.createDataFrame(rows, "label double, indices array<int>, values array<double>").repartition(4)
    model = GD.svm(df, 6)
    w = np.zeros(6)
    z = 2 * y - 1
    for t in range(1, 101):
        active = z * (dense @ w) < 1
        g = (dense * (z * active)[:, None]).sum(0) / len(y)
        rate = 1 / math.sqrt(t)
        new = (1 - 0.01 * rate) * w + rate * g
        stop = t >= 2 and np.linalg.norm(new - w) < 1e-3 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    assert model.iterations == t
    assert np.allclose(model.weights, w, rtol=1e-9, atol=1e-12)


def _brute_force_itemsets(baskets, support):
    need = math.ceil(support * len(baskets))
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            n = sum(1 for b in baskets if set(combo) <= b)
            if n >= need:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def test_frequent_itemsets_match_brute_force(spark):
    # Made-up baskets; items include accented and upper-case names that must stay distinct.
    baskets = [{"tea", "milk", "Tea"}, {"tea", "milk", "pâté"}, {"bread", "pâté", "tea"}, {"bread", "jam"},
               {"milk", "bread", "jam", "tea"}, {"Tea"}, {"jam", "pate", "bread"}, {"milk", "tea"}]
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(df, 0.2).collect()}
    assert got == _brute_force_itemsets(baskets, 0.2)


def test_surface_targets_and_sampler(spark):
    from orchard.operators.prepare import sample_surface, surface_value

    df = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    got = df.select(*[surface_value(F.col("features"), t).alias(t) for t in ("sphere", "rosenbrock", "rastrigin")]).first()
    assert math.isclose(got["sphere"], 5.0) and math.isclose(got["rosenbrock"], 100.0)
    assert math.isclose(got["rastrigin"], 5.0, abs_tol=1e-9)
    a = sample_surface(spark, 200, 5, -10.0, 10.0, "sphere", seed=3, partitions=1).orderBy("id").collect()
    b = sample_surface(spark, 200, 5, -10.0, 10.0, "sphere", seed=3, partitions=7).orderBy("id").collect()
    assert a == b
    assert all(-10.0 <= v < 10.0 for r in a for v in r["features"])
    assert all(math.isclose(r["label"], sum(v * v for v in r["features"])) for r in a)
