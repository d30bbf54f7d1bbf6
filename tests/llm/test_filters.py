"""Toxicity and quality on held-out documents, boilerplate, and the pipeline."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from comal.llm.lines import drop_site_boilerplate, least_pages
from comal.llm.quality import kth_largest, resample
from comal.llm.toxicity import score_toxicity, train_toxicity


def prose(rng: random.Random, n: int) -> list[str]:
    parts = ["the", "er", "ing", "ha", "st", "on", "re", "an", "ti", "ou"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def test_toxicity_on_held_out_documents(spark, documents):
    """Insults are made up for the test."""
    rng = random.Random(6)
    texts, toxic = [], []
    for i in range(600):
        words = prose(rng, 120)
        toxic.append(int(i % 4 == 0))
        for _ in range(5 * toxic[-1]):
            words[rng.randrange(120)] = rng.choice(["zubbard", "klomfit", "wexgrub", "plodnick"])
        texts.append(" ".join(words))
    docs = documents(texts + [None, ""])
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i < 400], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert sum(rows[i].predicted == toxic[i] for i in range(400, 600)) >= 190
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows.values())
    assert rows[600].score == rows[601].score < 0.5
    unlabelled = score_toxicity(docs, train_toxicity(docs, labels.limit(0)))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_quality_keeps_target_text(spark, documents):
    rng = random.Random(7)
    texts = [" ".join(w + ("" if i % 5 else "$$#") for w in prose(rng, 80)) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(250)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in resample(documents(texts + [None, ""]), labels).collect()}
    assert sum(kept[i] == (i % 5 > 0) for i in range(250, 500)) >= 245
    assert not kept[500] and not kept[501]
    assert resample(documents(texts).limit(0), labels).count() == 0


def test_kth_largest_counts_ties(spark):
    values = [5, 5, -3, 10**12, 7, 7, 7, 0]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [kth_largest(rows, "v", k) for k in range(1, 9)] == sorted(values, reverse=True)
    assert kth_largest(rows, "v", 0) is None


def test_boilerplate_is_judged_by_site(spark):
    rows = [(i, f"menu\n\nstory {i}\n menu ", "a") for i in range(20)] + [(i, f"menu\nstory {i}", f"b{i}") for i in range(20, 24)]
    rows += [(30, None, "a"), (31, "", None)] + [(40 + i, "copied page", "a") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r for r in drop_site_boilerplate(docs, max_ratio=0.5).collect()}
    assert len(out) == len(rows)
    assert (out[3].text, out[3]._lines, out[3]._dropped) == ("\nstory 3", 4, 2)
    assert out[21].text == "menu\nstory 21"
    assert out[30].text is None and out[31].text == ""
    # Equal pages count as one, so a copied page keeps its lines.
    assert out[45].text == "copied page"


def test_edited_copies_keep_their_lines(spark):
    """Copies with one word in a hundred replaced are made up for the test."""
    rng = random.Random(9)
    page = lambda: [prose(rng, 40) for _ in range(10)]
    text = lambda lines: "\n".join(["home about contact", *(" ".join(words) for words in lines)])
    original = page()
    edited = lambda: [[w if rng.random() > 0.01 else f"edit{rng.random()}" for w in words] for words in original]
    texts = [text(original)] + [text(edited()) for _ in range(60)] + [text(page()) for _ in range(140)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in drop_site_boilerplate(docs).collect()}
    assert all(out[i] == t.removeprefix("home about contact\n") for i, t in enumerate(texts))


def test_small_sites_lose_their_footers(spark):
    rng = random.Random(10)
    stories = [" ".join(prose(rng, 60)) for _ in range(12)]
    docs = spark.createDataFrame([(i, f"{t}\nall rights reserved" + "\nseen twice" * (i in (0, 1, 4, 5)), "four" if i < 4 else "eight")
                                  for i, t in enumerate(stories)], "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in drop_site_boilerplate(docs).collect()}
    assert all(out[i] == t + "\nseen twice" * (i in (4, 5)) for i, t in enumerate(stories))


def test_pipeline_hands_documents_on(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "test")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.pack(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


def test_closing_brackets_and_clashing_columns_stay(spark):
    """The programs are made up for the test."""
    code = [(i, f"int f{i}() {{\nreturn {i};\n}}", "a", "x", "y", 1, 2) for i in range(3)]
    code += [(9, "}\n" * 50_000 + "end", "a", "x", "y", 1, 2)] * 2
    docs = spark.createDataFrame(
        code, "doc_id long, text string, source string, site string, boilerplate string, kept int, _kept int")
    out = drop_site_boilerplate(docs)
    assert out.columns == [*docs.columns, "_lines", "_dropped"]
    assert sorted(r[:7] for r in out.collect()) == sorted(code)
    assert drop_site_boilerplate(docs.limit(0)).isEmpty()


def test_least_pages_never_falls_as_a_site_grows(spark):
    needed = [r.n for r in spark.range(1, 3000).orderBy("id").select(least_pages(F.col("id")).alias("n")).collect()]
    assert needed == sorted(needed) and needed[0] == 2 and round(needed[-1], 6) == 29.99
