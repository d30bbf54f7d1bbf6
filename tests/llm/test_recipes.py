"""Exact copies against grouping by the whole text."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from comal.llm.recipes import CHUNK_MOST, chunks, drop_exact_copies, exact_copies, identifier


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


def made_up():
    """Short, long and odd texts with copies, and some that differ in one character."""
    rng = random.Random(3)
    words = ["uno", "dos.", "tres", "ñandú!", "cinco\n", "日本", "😀", " "]
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 5, 60, 400, 3000)]
    texts += ["x" * (3 * CHUNK_MOST + 1), "x" * (3 * CHUNK_MOST + 2), "", None, " ", "a", "a ", "A"]
    texts += [t[:-1] + "#" for t in texts[:5]]
    return list(enumerate(rng.choices(texts, k=80)))


def test_groups_equal_those_of_whole_texts(spark, documents):
    rows = made_up()
    found = exact_copies(documents([t for _, t in rows]))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_chunks_join_to_the_text(spark, documents):
    docs = documents([t for _, t in made_up() if t])
    assert docs.where(F.array_join(chunks("text"), "") != F.col("text")).count() == 0
    assert docs.select(F.max(F.array_max(F.transform(chunks("text"), F.length)))).collect()[0][0] <= CHUNK_MOST


def test_shared_identifiers_are_noticed_and_made_anew(spark, documents):
    """The first seed gives all chunks of a length one identifier."""
    seeds = []

    def weak(chunk, seed):
        seeds.append(seed)
        return F.array(F.length(chunk).cast("long")) if seed == 0 else identifier(chunk, seed)

    rows = made_up()
    found = exact_copies(documents([t for _, t in rows]), identify=weak)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)
    assert max(seeds) == 1


def test_one_row_stays_of_repeated_and_unnumbered_rows(spark, documents):
    docs = documents(["a", "a", "a", "b", "b", "c"], [1, 1, None, None, None, None])
    found = [tuple(r)[:4] for r in exact_copies(docs).collect()]
    assert sorted(found, key=repr) == sorted(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False),
         (None, None, 1, True)], key=repr)
    assert exact_copies(docs.limit(0)).count() == 0


def test_dropping_copies_keeps_columns(spark, documents):
    docs = documents(["a", "b", "a", None, ""])
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
