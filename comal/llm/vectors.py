"""Vector search: approximate nearest neighbours with early abandoning, and
exact top-k with bounded list scans.

Queries are part of the table itself. Candidates are dealt into blocks of a
fixed size and queries into groups of a fixed size; each task meets one block
with one group, so no task's input grows with the table."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comal.session import materialize

# Rows per block of candidates and per group of queries.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
# Vectors that train the lists and set how many lists a query probes.
TRAINING_ROWS = 20_000
# Share of the nearest neighbours within the training sample that the probed
# lists must hold.
WANTED_RECALL = 0.98
# Columns added per step, and how many standard errors a partial distance must
# lie beyond the limit before a candidate is given up.
STEP_COLUMNS = 32
CONFIDENCE = 2.1
# Queries that meet a block at a time.
SOME_QUERIES = 256
RESULT = "query_id long, vec_id long, score double"


def usable(vector: Column, zero_too: bool) -> Column:
    """No null, no null or non-finite component, and (unless ``zero_too``)
    not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    ok = vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)
    return ok if zero_too else ok & F.exists(vector, lambda x: x != 0)


def common_length(rows: DataFrame) -> DataFrame:
    """Only vectors of the most frequent length: others can't be compared."""
    found = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("x") == (found[0].n if found else 0))


def matrix(column: pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def groups_of(rows: DataFrame, size: int) -> int:
    return max(1, math.ceil(rows.count() / size))


def dealt(key: str, n: int) -> Column:
    """One of ``n`` groups, by a hash that a repeated task repeats."""
    return F.pmod(F.xxhash64(key, F.lit(5)), F.lit(n)).cast("int")


def all_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def best(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller id. Each block
    sent at most k rows of a query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


class TopK:
    """The k best (score, id) of each query so far."""

    def __init__(self, k: int):
        self.k = k
        self.query, self.vec, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec = np.concatenate([self.query, query]), np.concatenate([self.vec, vec])
        score = np.concatenate([self.score, score])
        order = np.lexsort((vec, -score, query))
        query = query[order]
        first = np.searchsorted(query, query)
        place = np.arange(len(query)) - first
        keep = order[place < self.k]
        self.query, self.vec, self.score = query[place < self.k], vec[keep], score[keep]


@dataclass
class Lists:
    """Centres of the inverted lists in the rotated space, and the blocks that
    hold each list's vectors."""

    centres: np.ndarray
    rotation: np.ndarray
    norm: float
    probes: int

    def lifted(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """One more column makes the largest inner product the smallest
        distance; the rotation spreads it evenly over the columns."""
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.norm - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest]) @ self.rotation

    def order(self, lifted: np.ndarray) -> np.ndarray:
        """Lists by distance of their centres, nearest first."""
        return np.argsort((self.centres ** 2).sum(axis=1) - 2 * lifted @ self.centres.T, axis=1, kind="stable")


def train_lists(sample: np.ndarray, norm: float, rows: int, k: int) -> Lists:
    """Spherical random rotation, k-means centres, and the number of lists to
    probe, measured on the sample."""
    rng = np.random.default_rng(11)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    lists = Lists(np.zeros((1, size)), rotation, norm, 1)
    x = lists.lifted(sample)
    n = int(min(max(1, round(math.sqrt(rows))), max(1, len(x) // 20), 4096))
    lists.centres = x[rng.choice(len(x), n, replace=False)]
    for _ in range(8):
        own = lists.order(x)[:, 0]
        sums = np.zeros_like(lists.centres)
        np.add.at(sums, own, x)
        held = np.bincount(own, minlength=n)
        lists.centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], lists.centres)
    own = lists.order(x)[:, 0]
    asked = rng.choice(len(x), min(300, len(x)), replace=False)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :k]
    place = np.argsort(lists.order(lists.lifted(sample[asked], query=True)), axis=1)
    needed = np.sort(np.take_along_axis(place, own[near], axis=1).ravel()) + 1
    lists.probes = int(needed[min(len(needed) - 1, int(WANTED_RECALL * len(needed)))])
    return lists


def scan_lists(lists: Lists, qid: np.ndarray, q: np.ndarray, vid: np.ndarray, x: np.ndarray, own: np.ndarray,
               k: int) -> TopK:
    """Search one block. Distances to the probed lists' rows grow by a few
    columns at a time; after each step a candidate goes when its partial
    distance, scaled to all columns, lies significantly beyond the k-th best of
    the rows that look nearest so far. While many pairs are left, columns are
    added to all at once."""
    top = TopK(k)
    lq, lx = lists.lifted(q, query=True), lists.lifted(x)
    probed = np.argsort(lists.order(lq), axis=1) < lists.probes
    size = lx.shape[1]
    q_norm = (q * q).sum(axis=1)

    def allowed(limit: np.ndarray, columns: int) -> np.ndarray:
        """Largest distance over some columns that is not significantly beyond the limit."""
        slack = (1 + CONFIDENCE / math.sqrt(columns)) ** 2 if columns < size else 1 + 1e-9
        return (limit * slack + 1e-9) * (min(columns, size) / size)

    for at in range(0, len(q), SOME_QUERIES):
        some = slice(at, at + SOME_QUERIES)
        alive = probed[some][:, own] & (qid[some, None] != vid)
        part, limit, stop = np.zeros(alive.shape), np.full(len(alive), np.inf), 0
        while stop < size and np.count_nonzero(alive) > alive.size / 32:
            start, stop = stop, min(stop + STEP_COLUMNS, size)
            left, right = lq[some, start:stop], lx[:, start:stop]
            part += (right ** 2).sum(axis=1) - 2 * left @ right.T
            part += (left ** 2).sum(axis=1)[:, None]
            part[~alive] = np.inf
            if len(x) >= k:
                near = np.argpartition(part, k - 1, axis=1)[:, :k]
                score = np.where(np.take_along_axis(alive, near, axis=1), np.einsum("ij,ikj->ik", q[some], x[near]), -np.inf)
                limit = np.minimum(limit, np.maximum(lists.norm + q_norm[some] - 2 * score.min(axis=1), 0))
            alive = part <= np.where(limit < np.inf, allowed(limit, stop), np.finfo(float).max)[:, None]
        a, b = np.nonzero(alive)
        part = part[a, b]
        while stop < size:
            start, stop = stop, min(stop + STEP_COLUMNS, size)
            part = part + ((lq[at + a, start:stop] - lx[b, start:stop]) ** 2).sum(axis=1)
            stay = part <= allowed(limit, stop)[a]
            a, b, part = a[stay], b[stay], part[stay]
        top.add(at + a, vid[b], np.einsum("ij,ij->i", q[at + a], x[b]))
    return top


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Approximate k nearest rows by inner product of each query row, itself
    left out: ``query_id, rank, vec_id, score``.

    Unusable vectors (null, zero, with null or non-finite components, or of an
    unusual length) take no part. With fewer candidates than k, all are
    returned; ties go to the smaller id. ``is_query`` is a condition on the
    id column. The lists are trained on at most TRAINING_ROWS vectors; every
    vector is indexed, and scores are exact."""
    rows = vectors.where(vectors[id_col].isNotNull() & usable(vectors[vector_col], False)).select(
        vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<double>").alias("x"),
        is_query.alias("asks"))
    rows = common_length(rows)
    square = F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("norm")).collect()[0]
    if not stats.n:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).limit(0)
    sample = np.array([r.x for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select("x").collect()])
    lists = train_lists(sample, stats.norm, stats.n, k)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                own = lists.order(lists.lifted(matrix(table["x"])))[:, 0]
                yield batch.append_column("list", pa.array(own, pa.int32()))

    indexed = materialize(rows.mapInArrow(assign, "vec_id long, x array<double>, asks boolean, list int"), "vector-lists")
    # Lists that are small share a block; a large list is dealt over several.
    held = {r.list: r["count"] for r in indexed.groupBy("list").count().collect()}
    first, parts, blocks, room = {}, {}, 0, 0
    for one in sorted(held):
        if held[one] > room:
            blocks += 1
            room = BLOCK_ROWS
        first[one], parts[one] = blocks - 1, max(1, math.ceil(held[one] / BLOCK_ROWS))
        room -= held[one]
        if parts[one] > 1:
            blocks, room = blocks + parts[one] - 1, 0
    spread = F.create_map(*[F.lit(v) for one in held for v in (one, first[one])])
    count = F.create_map(*[F.lit(v) for one in held for v in (one, parts[one])])
    block = spread[F.col("list")] + F.pmod(F.xxhash64("vec_id", F.lit(5)), count[F.col("list")]).cast("int")
    asking = indexed.where("asks")
    groups = groups_of(asking, QUERY_ROWS)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        qid, vid = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if not len(qid) or not len(vid):
            top = TopK(k)
        else:
            top = scan_lists(lists, qid, matrix(left["x"]), vid, matrix(right["x"]), right["list"].to_numpy(), k)
        return pa.table({"query_id": qid[top.query] if len(qid) else top.query, "vec_id": top.vec, "score": top.score})

    queries = asking.select("vec_id", "x", dealt("vec_id", groups).alias("g"), all_of(blocks).alias("b"))
    candidates = indexed.select("vec_id", "x", "list", block.alias("b"), all_of(groups).alias("g"))
    return best(queries.groupBy("b", "g").cogroup(candidates.groupBy("b", "g")).applyInArrow(search, RESULT), k)


def threshold_search(qid: np.ndarray, q: np.ndarray, vid: np.ndarray, x: np.ndarray, k: int) -> TopK:
    """Threshold algorithm over one block.

    Each column is a list sorted by value. A query reads all its lists from
    the end that suits the sign of its weight, scores the rows it meets, and
    stops once a row at the current depth of every list could not reach its
    k-th best score."""
    top = TopK(k)
    top.score = np.zeros(0, np.int64)
    exact = np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] < 2 ** 53
    scored = x.astype(np.float64) if exact else x
    rising = np.argsort(x, axis=0, kind="stable")
    columns = np.arange(x.shape[1])
    n = len(x)
    for i in range(len(q)):
        weights = q[i].astype(scored.dtype)
        use = columns[q[i] != 0]
        up = q[i][use] < 0
        seen, depth, before = np.zeros(n, bool), min(n, max(k + 1, 32)), 0
        ids, scores = [], []
        while True:
            part = rising[before:depth][:, use[up]], rising[n - depth:n - before][:, use[~up]]
            fresh = np.zeros(n, bool)
            for rows in part:
                fresh[rows.ravel()] = True
            if not len(use):
                fresh[:] = True
            fresh &= ~seen
            seen |= fresh
            met = np.flatnonzero(fresh)
            met = met[vid[met] != qid[i]]
            ids.append(vid[met])
            scores.append(scored[met] @ weights)
            if depth == n:
                break
            edge = np.where(up, x[rising[depth - 1, use], use], x[rising[n - depth, use], use])
            found = np.concatenate(scores)
            # An unseen row that ties could still have a smaller id.
            if len(found) >= k and np.partition(found, len(found) - k)[len(found) - k] > edge @ q[i][use]:
                break
            before, depth = depth, min(n, 4 * depth)
        found, names = np.concatenate(scores), np.concatenate(ids)
        order = np.lexsort((names, -found))[:k]
        top.query = np.append(top.query, np.full(len(order), i))
        top.vec, top.score = np.append(top.vec, names[order]), np.append(top.score, found[order].astype(np.int64))
    return top


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """Exact k highest inner products of each query row with all other rows,
    on components turned into whole numbers, floor(scale * x):
    ``query_id, rank, vec_id, score``.

    Null vectors and those with null or non-finite components, or of an
    unusual length, take no part. Ties go to the smaller id; with fewer
    candidates than k, all are returned."""
    whole = F.transform(vectors[vector_col], lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = vectors.where(vectors[id_col].isNotNull() & usable(vectors[vector_col], True)).select(
        vectors[id_col].cast("long").alias("vec_id"), whole.alias("x"), is_query.alias("asks"))
    rows = common_length(rows)
    asking = rows.where("asks")
    blocks, groups = groups_of(rows, BLOCK_ROWS), groups_of(asking, QUERY_ROWS)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        qid, vid = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if not len(qid) or not len(vid):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        top = threshold_search(qid, matrix(left["x"], np.int64), vid, matrix(right["x"], np.int64), k)
        return pa.table({"query_id": qid[top.query], "vec_id": top.vec, "score": top.score})

    queries = asking.select("vec_id", "x", dealt("vec_id", groups).alias("g"), all_of(blocks).alias("b"))
    candidates = rows.select("vec_id", "x", dealt("vec_id", blocks).alias("b"), all_of(groups).alias("g"))
    pairs = queries.groupBy("b", "g").cogroup(candidates.groupBy("b", "g"))
    return best(pairs.applyInArrow(search, "query_id long, vec_id long, score long"), k)
