"""Near copies: an exact join of documents on the similarity of their sets of
word shingles, returned as connected groups.

Two documents link when their sets have a Jaccard similarity of at least 0.75.
Candidates come from prefix filters under several global token orders:

1. Equal sets are one node.
2. Nodes that share their first token under any of four orders are compared
   with one node of that token each. This joins most near copies at linear
   cost, also within large groups.
3. Under a fifth order, linked nodes of different groups must share many
   tokens in the first three eighths of both sets. Few nodes pass.
4. Those are ordered by rarity. Nodes that share a prefix token are compared
   with the one whose tokens are the most frequent: among many edited copies
   of a text that is the text itself, which all of them resemble more than
   they do each other.
5. What is still in different groups must share a prefix token under two
   orders by rarity, and have bitmaps that differ little enough, before the
   sets are compared.

No step drops a possible link: each filter follows from the similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.llm.batches import Written, free_shuffles, list_array, text_slices, texts
from comal.session import bounded_broadcast, materialize

WORDS = 5
# Shares in which the tokens of all documents are shuffled.
TOKEN_SHARES = 4
# Odd multipliers that give each order of step 2.
ORDERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


# 64-bit words in the bitmap of a set.
BITMAP_WORDS = 16


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """Each token flips one bit, so two sets differ in at least as many tokens
    as their bitmaps differ in bits."""
    flips = np.bincount(tokens & (64 * BITMAP_WORDS - 1), minlength=64 * BITMAP_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def shingles(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of five words, sorted. ASCII letters
    are lower-cased and words end at ASCII white space; fewer than five words
    are one run."""
    from xxhash import xxh3_64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def least_shared(n: Column | np.ndarray | int):
    """Tokens that the prefixes of step 3 must share, for sets of n tokens."""
    return (n + 7) // 8 if not isinstance(n, Column) else F.floor((n + 7) / 8)


def overlap(n):
    """Tokens of a set of n that a linked set holds at least: 3/4, rounded up."""
    return (3 * n + 3) // 4 if not isinstance(n, Column) else F.floor((3 * n + 3) / 4)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: size and hash of its set, its first token
    under each order, and its prefix for step 3."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for part in text_slices(batches):
            sets = [shingles(t) for t in texts(part.column(1))]
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = [xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            firsts = [s[[int(np.argmin(s.view(np.uint64) * np.uint64(m))) for m in ORDERS]] if len(s) else s for s in sets]
            prefix = [s[:len(s) - overlap(len(s)) + least_shared(len(s))] for s in sets]
            lists = [list_array(np.concatenate(a), np.array([len(s) for s in a]), pa.int64()) for a in (firsts, prefix)]
            yield pa.record_batch([part.column(0), pa.array(sizes), pa.array(keys, pa.int64()), *lists],
                                  ["doc_id", "n", "key", "firsts", "prefix"])

    return docs.mapInArrow(run, "doc_id long, n long, key long, firsts array<long>, prefix array<long>")


def full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole sets of the documents in ``ids`` (id): ``id, tokens, bits``. Only they
    are read on; up to two million ids are sent to the texts, not the texts
    to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [shingles(t) for t in texts(part.column(1))]
            tokens = list_array(np.concatenate(sets), np.array([len(s) for s in sets]), pa.int64())
            bits = list_array(np.concatenate([bitmap(s) for s in sets]), np.full(len(sets), BITMAP_WORDS), pa.int64())
            yield pa.record_batch([part.column(0), tokens, bits], ["id", "tokens", "bits"])

    wanted = docs.join(bounded_broadcast(ids.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
    return wanted.select("doc_id", "text").mapInArrow(run, "id long, tokens array<long>, bits array<long>")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("tokens").alias(f"set_{c}")) for c in "ab")
    right = right.join(bounded_broadcast(pairs.select("b").distinct()), "b", "left_semi")
    both = bounded_broadcast(pairs).join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(7 * shared >= 3 * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """Smallest id that each node of ``edges`` (a, b) can reach: ``id, root``.

    Alternates two steps that hang a node's neighbours on its smallest one,
    until every node hangs on its root; the number of rounds grows with the
    logarithm of the number of nodes. Each round is written, so that a lost
    executor does not bring back the rounds before."""
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(hung.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def regrouped(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (id, root) after joining the groups that ``links`` (a, b) connect."""
    if links.isEmpty():
        return roots
    held = roots.select(F.col("id").alias("a"), F.col("root").alias("b"))
    return materialize(components(links.unionAll(held)), "roots")


def rare_prefixes(sets: DataFrame) -> DataFrame:
    """Prefixes of ``sets`` (id, root, tokens) under two orders by rarity, as
    ``one`` and ``two``, and how frequent a set's tokens are on average, as
    ``typical``. Tokens of one group alone come first and are left out, as
    they link nothing; sets with no others in their prefix are left out too."""
    held = sets.select("id", "root", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = held.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.min("root").alias("low"), F.max("root").alias("high"))
    common = materialize(common.where("low != high").select("token", "df"), "common")
    free_shuffles(sets.sparkSession)
    lists = held.join(bounded_broadcast(common), "token").groupBy("id", "root", "n").agg(
        F.collect_list(F.struct("df", "token")).alias("t"), (F.sum("df") / F.col("n")).alias("typical"))
    size = F.col("n") - overlap(F.col("n")) + 1 - (F.col("n") - F.size("t"))
    second = F.array_sort(F.transform("t", lambda t: F.struct(t["df"], F.xxhash64(t["token"]).alias("h"), t["token"])))
    cut = lambda a: F.transform(F.slice(a, 1, size.cast("int")), lambda t: t["token"])
    return lists.where(size > 0).select("id", "root", "n", "typical", cut(F.array_sort("t")).alias("one"), cut(second).alias("two"))


def pairs_apart(prefixes: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that share a prefix token under both
    orders and whose sizes and bitmaps allow a link. For each token, only nodes outside
    its largest group look for partners, so that a large group is not compared
    with itself. Most tokens stand in one group by now; they are left out before
    bitmaps and prefixes are shuffled."""
    held = prefixes.select("id", "root", "n", "two", "bits", F.explode("one").alias("token"))
    groups = prefixes.select("root", F.explode("one").alias("token")).groupBy("token", "root").count().groupBy("token").agg(
        F.max(F.struct("count", "root")).alias("most"), F.count(F.lit(1)).alias("groups"))
    groups = materialize(groups.where("groups > 1").select("token", F.col("most.root").alias("main")), "token-groups")
    held = held.join(bounded_broadcast(groups), "token")
    a, b = held.alias("a"), held.where("root != main").alias("b")
    differing = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(BITMAP_WORDS))
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.root") != F.col("b.root"))
                   & ((F.col("a.root") == F.col("b.main")) | (F.col("a.id") < F.col("b.id")))
                   & (4 * F.col("a.n") >= 3 * F.col("b.n")) & (4 * F.col("b.n") >= 3 * F.col("a.n"))
                   # Linked sets share 3/7 of their sizes' sum, so at most 1/7 of it differs.
                   & (7 * differing <= F.col("a.n") + F.col("b.n")) & F.arrays_overlap("a.two", "b.two"))
    return pairs.select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct()


def tokens_across(tokens: DataFrame) -> DataFrame:
    """Tokens of ``tokens`` (root, token) that several groups hold. Nearly all
    are held by one, and all are shuffled to find out; that is done for a share
    of them at a time, so that their files don't lie on disk together."""
    shares = []
    for share in range(TOKEN_SHARES):
        some = tokens.where(F.pmod("token", F.lit(TOKEN_SHARES)) == share)
        held = some.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        shares.append(materialize(held.where("low != high").select("token"), "across"))
        free_shuffles(tokens.sparkSession)
    return reduce(DataFrame.unionAll, shares)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of every document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, itself included.

    Null and empty texts, and those of white space, have no shingles and link
    with nothing. Repeated rows are returned each; rows with the same id count
    as one document. No rows give no rows."""
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    shingled = Written(shingle_sets(docs), "shingles")
    rows = materialize(shingled.rows.select("doc_id", "n", "key"), "keys")
    # Step 1. A node is the smallest id of equal sets.
    filled = shingled.rows.where("n > 0 and doc_id is not null")
    nodes = materialize(filled.groupBy("n", "key").agg(F.min("doc_id").alias("id"), F.first("firsts").alias("firsts")), "nodes")
    # Step 2. Each token's smallest node is what its other nodes compare with.
    firsts = nodes.select("id", F.explode(F.array_distinct("firsts")).alias("token"))
    centres = firsts.groupBy("token").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b != last")
    near = materialize(firsts.join(centres, "token").where("id != b").select(F.col("id").alias("a"), "b").distinct(), "near")
    ids = near.select(F.col("a").alias("id")).unionAll(near.select(F.col("b").alias("id"))).distinct()
    sets = Written(full_sets(docs, ids), "sets")
    found = materialize(linked(near, sets.rows), "found")
    sets.remove()
    free_shuffles(docs.sparkSession)
    roots = materialize(components(found), "roots")
    # Step 3. Tokens that reach over groups, and nodes that hold enough of them.
    grouped = nodes.select("id", "n").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    prefixes = shingled.rows.select("doc_id", "prefix", "n").join(
        bounded_broadcast(grouped.select(F.col("id").alias("doc_id"), "root")), "doc_id")
    tokens = prefixes.select("doc_id", "n", "root", F.explode("prefix").alias("token"))
    left = tokens.join(bounded_broadcast(tokens_across(tokens)), "token").groupBy("doc_id", "n", "root").count().where(
        F.col("count") >= least_shared(overlap(F.col("n"))))
    left = materialize(left.select(F.col("doc_id").alias("id"), "root"), "left")
    shingled.remove()
    # Step 4. Prefixes by rarity, and each token's most typical node.
    sets = Written(full_sets(docs, left.select("id")), "sets")
    prefixes = materialize(rare_prefixes(sets.rows.join(bounded_broadcast(left), "id")), "prefixes")
    held = prefixes.select("id", "root", "typical", F.explode("one").alias("token"))
    centres = held.groupBy("token").agg(F.max(F.struct("typical", "id", "root")).alias("c"))
    near = held.join(centres, "token").where("root != c.root").select(F.col("id").alias("a"), F.col("c.id").alias("b"))
    roots = regrouped(roots, materialize(linked(materialize(near.distinct(), "near"), sets.rows), "found"))
    # Step 5. Pairs that are still apart.
    now = roots.select("id", F.col("root").alias("now"))
    prefixes = prefixes.join(now, "id", "left").withColumn("root", F.coalesce("now", "id")).drop("now")
    # Half as long tokens do for a filter: a clash only lets a pair through.
    prefixes = prefixes.join(sets.rows.select("id", "bits"), "id").withColumn("two", F.transform("two", lambda t: F.hash(t)))
    free_shuffles(docs.sparkSession)
    pairs = materialize(pairs_apart(materialize(prefixes, "prefixes")), "pairs")
    roots = regrouped(roots, materialize(linked(pairs, sets.rows), "found"))
    sets.remove()
    classes = nodes.join(roots, "id", "left").select("n", "key", F.coalesce("root", "id").alias("component_id"))
    return rows.join(classes, ["n", "key"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with
    the smallest id. Rows with the same id are one document, of which one row
    stays; rows without an id stay."""
    groups = materialize(near_copies(docs, id_col, text_col), "groups")
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct()
    repeated = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias(id_col)).count().where("count > 1")
    kept = docs.join(bounded_broadcast(gone), id_col, "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated.select(id_col))
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).unionAll(
        kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns))
