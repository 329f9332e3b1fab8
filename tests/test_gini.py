import random

import numpy as np

from gridlight.operators.inequality import gini_approx, gini_exact


def brute(xs):
    x = np.array(xs, dtype=float)
    n, s = len(x), x.sum()
    if n == 0 or s == 0:
        return None
    return float(np.abs(x[:, None] - x[None, :]).sum() / (2 * n * n * (s / n)))


def sample():
    rnd = random.Random(7)
    rows = []
    # one hot group holding most rows, spread over many sort partitions
    rows += [("hot", rnd.lognormvariate(0, 2)) for _ in range(3000)]
    rows += [("ties", v) for v in [1.0] * 50 + [2.0] * 50]
    rows += [("mostly zeros", v) for v in [0.0] * 900 + [-0.0] * 100 + [rnd.random() for _ in range(300)]]
    rows += [("zeros", 0.0) for _ in range(5)]
    rows += [("one", 3.5)]
    rows += [(f"g{i}", rnd.random() * 10) for i in range(40) for _ in range(rnd.randint(1, 30))]
    return rows


def test_exact_and_approx_gini_against_pairwise(spark):
    rows = sample()
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    exact = {r.g: (r.n, r.gini) for r in gini_exact(df, ["g"], "v").collect()}
    approx = {r.g: (r.n, r.gini) for r in gini_approx(df, ["g"], "v").collect()}
    assert set(exact) == set(groups) == set(approx)
    for g, xs in groups.items():
        want = brute(xs)
        n, got = exact[g]
        assert n == len(xs)
        if want is None:
            assert got is None and approx[g][1] is None
        else:
            assert abs(got - want) < 1e-9, (g, got, want)
            assert abs(approx[g][1] - want) <= 0.01, (g, approx[g][1], want)
