"""Vector search against comparing all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from comal.llm.vectors import TopK, exact_top_k, nearest, scan_lists, train_lists

NAN = float("nan")


def table(spark, rows):
    # Other columns have names that the operators use themselves.
    return spark.createDataFrame([(i, v, 1, "b") for i, v in rows],
                                 "vec_id long, embedding array<float>, x int, b string")


def made_up(n: int = 600):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 12)).astype(np.float32)
    x[1] = x[0] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return x.astype(float), rows + [(n, None), (n + 1, []), (n + 2, [NAN] * 12), (n + 3, [None] + [1.0] * 11), (n + 4, [1.0])]


def best(scores, ids, own, k):
    order = [j for j in np.lexsort((ids, -scores)) if ids[j] != own][:k]
    return [(own, rank + 1, int(ids[j])) for rank, j in enumerate(order)]


def test_exact_top_k_equals_all_products(spark):
    x, rows = made_up()
    rows.append((1000, [0.0] * 12))
    whole = np.floor(256 * np.vstack([x, np.zeros(12)]))
    ids = np.append(np.arange(len(x)), 1000)
    found = exact_top_k(table(spark, rows), F.col("vec_id") % 50 == 0, k=5).collect()
    want = [r for q in np.flatnonzero(ids % 50 == 0) for r in best(whole @ whole[q], ids, int(ids[q]), 5)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == sorted(want)
    place = {int(i): n for n, i in enumerate(ids)}
    assert all(r.score == int(whole[place[r.query_id]] @ whole[place[r.vec_id]]) for r in found)


def test_nearest_finds_nine_of_ten(spark):
    x, rows = made_up()
    rows.append((1000, [0.0] * 12))
    found = {(r.query_id, r.vec_id): r.score for r in nearest(table(spark, rows), F.col("vec_id") % 20 == 0, k=10).collect()}
    want = [r for q in range(0, len(x), 20) for r in best(x @ x[q], np.arange(len(x)), q, 10)]
    assert len(found) == len(want)
    assert sum((q, v) in found for q, _, v in want) >= 0.9 * len(want)
    assert all(abs(score - x[q] @ x[v]) < 1e-9 for (q, v), score in found.items())


def test_few_pairs_are_scored_in_full(monkeypatch):
    """Also where vectors form no clusters, so that partial distances tell little."""
    scored, add = [], TopK.add
    monkeypatch.setattr(TopK, "add", lambda top, query, vec, score: scored.append(len(vec)) or add(top, query, vec, score))
    x, ids = np.random.default_rng(7).normal(size=(4000, 16)), np.arange(4000)
    lists = train_lists(x, (x * x).sum(axis=1).max(), len(x), 10)
    top = scan_lists(lists, ids[::20], x[::20], ids, x, lists.order(lists.lifted(x))[:, 0], 10)
    assert len(top.vec) == 10 * 200
    assert sum(scored) <= 2 * 10 * 200


def test_fewer_rows_than_asked_for_and_none(spark):
    few = table(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.5, 0.0])])
    for search in (nearest, exact_top_k):
        assert [(r.rank, r.vec_id) for r in search(few, F.col("vec_id") == 0, k=5).orderBy("rank").collect()] == [(1, 1), (2, 2)]
        assert search(few.limit(0), F.col("vec_id") == 0, k=5).count() == 0


def test_large_scores_stay_exact(spark):
    """Whole-number scores beyond 2**53 that differ in their last digits."""
    rows = [(0, [3.0e6, 1.0]), (1, [3.0e6, 3.0]), (2, [3.0e6, 2.0]), (3, [3.0e6, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_top_k(vectors, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, (256 * 3_000_000) ** 2 + 256 * 256 * y) for i, y in ((1, 3), (2, 2), (3, 2))]
