"""Hard negatives by threshold joins.

For each anchor, its highest-scoring rows of the same label are positives; the
negatives of a positive are the highest-scoring rows of other labels within a
window below the positive's score. Both are threshold joins of anchors with
blocks of candidates. An inverted index over groups of columns leaves out the
leading columns of a row as long as these alone could not reach the threshold;
scores accumulate over the indexed columns, and a pair goes when the norms of
what remains can't make up for what is missing. The threshold starts high and is
lowered for the windows that are not full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comal.llm.vectors import BLOCK_ROWS, QUERY_ROWS, all_of, common_length, dealt, groups_of, matrix, usable
from comal.session import materialize

# Columns per inverted list, anchors handled at a time, rows whose scores set the
# first thresholds, and pairs scored at a time.
STEP_COLUMNS, SOME_ANCHORS, FIRST_ROWS, SOME_PAIRS = 16, 256, 512, 1 << 16
LOWEST, HIGHEST = -(1 << 62), 1 << 62
FOUND = "anchor_id long, window long, vec_id long, score long"


def leading_norms(x: np.ndarray) -> np.ndarray:
    """Norms of the first 0, 1, 2, ... groups of columns."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], STEP_COLUMNS), axis=1)
    return np.sqrt(np.column_stack([np.zeros(len(x)), np.cumsum(squares, axis=1)]))


def pairs_reaching(q: np.ndarray, x: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``q`` and ``x`` whose product may reach ``limit`` of the
    former; none that does is missing."""
    q_norm, x_norm = leading_norms(q), leading_norms(x)
    limit = limit - 1e-12 * q_norm[:, -1] * x_norm[:, -1].max()
    steps = q_norm.shape[1] - 1
    # The columns that each row leaves out of the index, and the rows each list holds.
    omitted = np.maximum((x_norm * q_norm.max(axis=0) < limit.min()).sum(axis=1) - 1, 0)
    order = np.argsort(omitted, kind="stable")
    x, x_norm, omitted = x[order], x_norm[order], omitted[order]
    held = np.searchsorted(omitted, np.arange(steps), "right")
    n = held[-1]
    part, every = np.zeros((len(q), n)), np.arange(n)
    a = b = None
    for step in reversed(range(steps)):
        columns = slice(step * STEP_COLUMNS, (step + 1) * STEP_COLUMNS)
        if a is None:
            part[:, :held[step]] += q[:, columns] @ x[:held[step], columns].T
            edge = np.maximum(omitted[:n], step)
            alive = part + q_norm[:, edge] * x_norm[every, edge] >= limit[:, None]
            if step == 0 or alive.sum() < alive.size / 16:
                a, b = np.nonzero(alive)
                part = part[a, b]
        else:
            of = omitted[b] <= step
            part[of] += np.einsum("ij,ij->i", q[a[of], columns], x[b[of], columns])
            edge = np.maximum(omitted[b], step)
            stay = part + q_norm[a, edge] * x_norm[b, edge] >= limit[a]
            a, b, part = a[stay], b[stay], part[stay]
    return a, order[b]


def fill_windows(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The k highest scores of one block within each window of each anchor,
    among rows of the same or of other labels."""
    qid, vid = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    q_label, x_label = anchors["label"].to_numpy(), rows["label"].to_numpy()
    whole_q, whole_x = matrix(anchors["x"], np.int64), matrix(rows["x"], np.int64)
    q, x = whole_q.astype(np.float64), whole_x.astype(np.float64)
    windows = anchors["windows"].to_pylist()
    found = []
    for at in range(0, len(q), SOME_ANCHORS):
        some = np.arange(at, min(at + SOME_ANCHORS, len(q)))
        fits = (q_label[some, None] == x_label[None, :FIRST_ROWS]) == same_label
        fits &= qid[some, None] != vid[None, :FIRST_ROWS]
        first = np.where(fits, q[some] @ x[:FIRST_ROWS].T, -np.inf)
        first = -np.sort(-first, axis=1)
        # Each open window: its anchor, its name and bounds, and its threshold's place among the first scores.
        todo = [(i, w["name"], w["low"], w["high"], int(np.searchsorted(-first[i], -w["high"])))
                for i, a in enumerate(some) for w in windows[a]]
        place = 0
        while todo:
            limit = np.full(len(some), np.inf)
            for i, _, low, _, start in todo:
                below = np.nextafter(float(low), -np.inf)
                at_place = start + place
                limit[i] = min(limit[i], max(below, first[i, at_place]) if at_place < first.shape[1] else below)
            asking = np.flatnonzero(limit < np.inf)
            a, b = pairs_reaching(q[some[asking]], x, limit[asking])
            a = asking[a]
            fit = ((q_label[some[a]] == x_label[b]) == same_label) & (qid[some[a]] != vid[b])
            a, b = a[fit], b[fit]
            score = np.concatenate([np.zeros(0, np.int64)] + [
                np.einsum("ij,ij->i", whole_q[some[a[s:s + SOME_PAIRS]]], whole_x[b[s:s + SOME_PAIRS]])
                for s in range(0, len(a), SOME_PAIRS)])
            reached = score >= limit[a]
            a, b, score = a[reached], b[reached], score[reached]
            order = np.lexsort((vid[b], -score, a))
            b, score, ends = b[order], score[order], np.searchsorted(a[order], np.arange(len(some) + 1))
            open_still = []
            for window in todo:
                i, name, low, high, _ = window
                own = score[ends[i]:ends[i + 1]]
                start = int(np.searchsorted(-own, -high))
                stop = min(start + k, int(np.searchsorted(-own, -low, "right")))
                if stop - start < k and limit[i] > low:
                    open_still.append(window)
                    continue
                chosen = slice(ends[i] + start, ends[i] + max(start, stop))
                found.append((np.full(len(b[chosen]), qid[some[i]]), np.full(len(b[chosen]), name), vid[b[chosen]], score[chosen]))
            todo, place = open_still, 4 * place + 4
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns)))


def highest(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k highest scores within each window of ``anchors`` (vec_id, label, x,
    windows), ranked; ties go to the smaller id."""
    blocks, groups = groups_of(rows, BLOCK_ROWS), groups_of(anchors, QUERY_ROWS)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "window", "vec_id", "score")})
        return fill_windows(left, right, same_label, k)

    asking = anchors.select("vec_id", "label", "x", "windows", dealt("vec_id", groups).alias("g"), all_of(blocks).alias("b"))
    # Both sides come from one table, so one of them names its columns anew.
    asked = rows.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "x")], dealt("vec_id", blocks).alias("b"),
                        all_of(groups).alias("g"))
    found = asking.groupBy("b", "g").cogroup(asked.groupBy("b", "g")).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: str = "0.50",
                   high: str = "0.95", scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Scores are inner products of whole numbers, floor(scale * x). An anchor's
    positives are its ``positives`` highest-scoring rows of the same label;
    negatives have another label and between ``low`` and ``high`` times the
    positive's score, so a positive without a score above 0 has none (but for
    scores of exactly 0). Ties go to the smaller id, and all are returned where
    there are fewer. Rows without an id or label, with a null vector, null or
    non-finite components or an unusual length take no part; rows repeated
    whole count once. ``is_anchor`` is a condition on the id column."""
    whole = F.transform(vectors[vector_col], lambda v: F.floor(v.cast("double") * scale).cast("long"))
    known = vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & usable(vectors[vector_col], True)
    rows = vectors.where(known).select(
        vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("long").alias("label"), whole.alias("x"),
        is_anchor.alias("asks"))
    rows = materialize(common_length(rows).distinct(), "labelled-vectors")
    anchors = rows.where("asks")
    window = lambda name, least, most: F.struct(name.alias("name"), least.cast("long").alias("low"), most.cast("long").alias("high"))
    everything = F.array(window(F.lit(0).cast("long"), F.lit(LOWEST), F.lit(HIGHEST)))
    best = highest(anchors.withColumn("windows", everything), rows, True, positives)
    best = materialize(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    part = lambda share: F.col("positive_score").cast("decimal(20,0)") * F.lit(share).cast("decimal(4,2)")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(F.col("positive_id"), F.ceil(part(low)), F.floor(part(high)))).alias("windows"))
    found = highest(anchors.join(windows, "vec_id"), rows, False, negatives)
    return found.withColumnRenamed("window", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
