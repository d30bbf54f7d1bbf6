"""Hard negatives against comparing every anchor with all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from comal.llm import negatives as N
from comal.llm.negatives import hard_negatives, pairs_reaching

NAN = float("nan")
SCHEMA = "vec_id long, embedding array<double>, label int, x int, windows string"


def table(spark, rows):
    # Other columns have names that the operator uses itself.
    return spark.createDataFrame([(i, v, label, 1, "w") for i, v, label in rows], SCHEMA)


def brute_force(rows, every, positives=5, negatives=3):
    whole = {i: [int(np.floor(256 * v)) for v in x] for i, x, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = []
    for a in sorted(i for i in whole if i % every == 0):
        score = {i: sum(p * q for p, q in zip(whole[a], whole[i])) for i in whole if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives])]
    return sorted(out)


def made_up(n=900, width=20, labels=4):
    """Vectors around a few centres, with ties."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, width))
    x = centres[rng.integers(0, 6, n)] + 0.6 * rng.normal(size=(n, width))
    x[5] = x[6] = x[7] = x[0]
    return [(i, v.tolist(), int(rng.integers(0, labels))) for i, v in enumerate(x)]


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up()
    odd = [(2000, None, 1), (2050, [], 1), (2100, [NAN] * 20, 1), (2150, [None] + [1.0] * 19, 1),
           (2200, [1.0] * 20, None), (None, [1.0] * 20, 1), (2250, [1.0], 1), rows[0], rows[7]]
    # Several blocks and groups, and few rows for the first thresholds.
    for name, value in {"BLOCK_ROWS": 300, "QUERY_ROWS": 20, "SOME_ANCHORS": 8, "FIRST_ROWS": 40}.items():
        monkeypatch.setattr(N, name, value)
    found = hard_negatives(table(spark, rows + odd), F.col("vec_id") % 25 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 25)


def test_scores_stay_whole_numbers(spark):
    """Scores beyond 2**53 and negative ones."""
    big = 3.0e6
    rows = [(0, [big, big], 1), (1, [big, big - 1], 1), (2, [big * 0.9, big * 0.9], 2), (3, [big * 0.9, big * 0.9 - 0.01], 2),
            (4, [-big, -big], 1), (5, [0.0, 0.0], 2)]
    found = hard_negatives(table(spark, rows), F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 1000)


def test_few_rows_and_none(spark):
    few = table(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2)])
    assert [tuple(r)[:4] for r in hard_negatives(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert hard_negatives(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(few.where("label = 1"), F.col("vec_id") == 0).count() == 0


def test_no_pair_that_reaches_the_limit_is_missed():
    rng = np.random.default_rng(2)
    for scale in (0.01, 1.0, 50.0):
        q, x = rng.normal(size=(30, 50)) * scale, rng.normal(size=(400, 50)) * rng.gamma(1, size=(400, 1))
        product = q @ x.T
        for share in (0.5, 0.99):
            limit = np.quantile(product, share, axis=1)
            a, b = pairs_reaching(q, x, limit)
            assert set(zip(*np.nonzero(product >= limit[:, None]))) <= set(zip(a, b))
