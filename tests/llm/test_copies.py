"""The near-copy join against comparing all pairs."""

from __future__ import annotations

import random
import re

from comal.llm.copies import near_copies, one_of_each_group


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    ids = sorted(texts)
    for _ in ids:
        for a in ids:
            for b in ids:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in ids):
            break
    return {i: (len(sets[i]), root[i]) for i in ids}


def made_up_copies() -> dict[int, str | None]:
    """Random words made up for the test: originals, copies with a few words
    changed, chains of such copies, and a passage that many share."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeÉé") for _ in range(4))
    passage = [word() for _ in range(25)]
    texts: list[str | None] = [None, "", " \t\n", "one two", "One TWO", "one two three", "É b c d e", "é b c d e"]
    for _ in range(14):
        words = [word() for _ in range(rng.choice([6, 30, 80]))] + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
    return dict(enumerate(texts))


def test_groups_equal_those_of_all_pairs(documents):
    texts = made_up_copies()
    rows = near_copies(documents(list(texts.values()))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)
    assert len(rows) == len(texts)


def test_one_document_of_each_group_stays(documents):
    docs = documents(["a b c d e f", "a b c d e f", "x", None, "y", "y"], [3, 1, 2, 4, 5, 5])
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]


def test_no_rows(documents):
    assert near_copies(documents(["a"]).limit(0)).count() == 0
