"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from comal.llm import variants as V
from comal.llm.variants import Acceptor, pairs_one_edit_apart, spelling_variants


def apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, least_length=6, least_count=5, times=5):
    low = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(low(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: sorted((v for v in counts if apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= times * counts[w] else None for w in counts}

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts[form[w]] if form[w] else 0) for w, n in counts.items())


def made_up(words=150):
    """Words over few letters, so that many are one edit apart, in all lengths."""
    rng = random.Random(6)
    base = ["".join(rng.choices("abñÉ", k=rng.choice([5, 6, 7, 8, 9, 15]))) for _ in range(words)] + ["a" * n for n in range(5, 12)]
    texts = [", ".join(rng.choices(base, [2 ** rng.randrange(9) for _ in base], k=400)) for _ in range(30)]
    texts.append("cadena " * 5 + "cadenas " * 30 + "cadenass " * 200)
    return texts + [None, "", "1 2 3", "AAAAAA " * 400, "x" * 3000 + " " + "x" * 3001] + ["y" * 2000 + " " + "y" * 999 + "z" + "y" * 1000] * 5


def test_equals_comparing_all_pairs(spark, documents, monkeypatch):
    monkeypatch.setattr(V, "ACCEPTOR_WORDS", 50)
    monkeypatch.setattr(V, "COUNTED_WORDS", 40)
    texts = made_up()
    found = spelling_variants(documents(texts))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())
    want = brute_force(texts)
    assert rows == want
    assert any(r[1] and r[1] != r[2] for r in want)


def test_each_pair_is_found_once(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(6, 11))) for _ in range(400)})
    found = pairs_one_edit_apart(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), 6).collect()
    assert sorted((r.word, r.near) for r in found) == [(a, b) for a in words for b in words if apart(a, b)]


def test_acceptor_is_minimal():
    """Words with the same endings share their states."""
    acceptor = Acceptor()
    acceptor.add(sorted(a + b for a in "xyz" for b in ("ing", "ed")))
    assert len(acceptor.arcs) == 6


def test_no_words(spark, documents):
    docs = documents([None, "", "a b"])
    assert spelling_variants(docs).count() == spelling_variants(docs.limit(0)).count() == 0
