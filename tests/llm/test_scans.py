"""Secrets and personal data against plain pattern matching. All credentials,
addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from comal.llm.personal import find_personal_data, mask_personal_data, words_before
from comal.llm.secrets import find_secrets, mostly_random

PARTS = ["password=", 'token: "', "API_KEY = ", "secret", " ", "\n", "AKIA", "ABCDEFGH12345678", "deadbeef01234567", "abc",
         "é", "😀", "@", ".", "mail.example", "a-b", "10.0.0.1", "999.1.2.3", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010",
         "-9999", "7", "0", "+"]


def made_up_texts(n: int = 400) -> list[str | None]:
    rng = random.Random(8)
    odd = [None, "", "a" * 2000, "1" * 2000, "1." * 2000, "a@" + "b." * 2000, "+1" + " " * 2000 + "x"]
    return odd + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 25))) for _ in range(n)]


def secrets(t: str) -> set:
    key = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = {("assign", *m.span()) for m in re.finditer(key, t, re.I | re.A) if len(m[1]) >= 6}
    out |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20}
    return out | {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24}


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal(t: str) -> set:
    size = lambda m: len(re.sub("[^0-9]", "", m[0]))
    out = {("ip", *m.span()) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", t)
           if all(len(p) < 9 and int(p) <= 255 for p in m[0].split("."))}
    out |= {("card", *m.span()) for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", t)
            if 13 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))}
    out |= {("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", t) if 9 <= size(m) <= 15}
    # Trying every start of a run without an address takes Python too long.
    if "@" in t:
        out |= {("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", t)}
    return out


def spans(found) -> set:
    return {(s.kind, s.start, s.end) for s in found}


def test_known_secrets_equal_plain_matching(documents):
    texts = made_up_texts()
    rows = find_secrets(documents(texts)).collect()
    assert len(rows) == len(texts)
    assert all(spans(r.known) == secrets(texts[r.doc_id] or "") for r in rows)


def test_known_personal_data_equals_plain_matching(documents):
    texts = made_up_texts()
    rows = find_personal_data(documents(texts)).collect()
    assert len(rows) == len(texts)
    assert all(spans(r.known) == personal(texts[r.doc_id] or "") for r in rows)


def test_very_long_runs_are_searched(documents):
    runs = ["a" * 90_000, "1" * 90_000, "1." * 40_000, "a@" + "b." * 40_000, "+1" + " " * 90_000 + "x"]
    rows = {r.doc_id: r for r in find_personal_data(documents(runs)).collect()}
    assert spans(rows[3].known) == {("email", 0, 80_001)}
    assert len(find_secrets(documents(runs)).collect()[0].known) == 1


def test_random_tokens_are_told_from_words(documents):
    rng = random.Random(2)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(alphabet) for _ in range(40)) + "7" for _ in range(150)]
    words = ["understanding" * 3 + "in", "aaaaaaaaaabbbbbbbbbb1" * 2]
    rows = {r.doc_id: r for r in find_secrets(documents([f"see {k} now" for k in keys + words])).collect()}
    assert sum(spans(rows[i].random) == {("random", 4, 45)} for i in range(150)) >= 135
    assert not rows[150].random and not rows[151].random


def test_keys_without_digits_do_not_hide_the_others(documents):
    rng = random.Random(3)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(alphabet) for _ in range(20)) for _ in range(3000)]
    words = ["internationalizations", "counterrevolutionary", "electroencephalogram"] * 100
    rows = {r.doc_id: r for r in find_secrets(documents([f"see {k} now" for k in keys + words])).collect()}
    mixed = [i for i, k in enumerate(keys) if re.search("[0-9]", k)]
    assert sum(len(rows[i].random) for i in mixed) >= 0.9 * len(mixed)
    assert not any(rows[i].random for i in range(len(keys), len(keys + words)))


def test_random_tokens_are_judged_by_rates():
    for size in (1, 10, 1000):
        assert mostly_random(34 * size, 2 * size, 100 * size, 99 * size, 0.0)
        assert not mostly_random(100 * size, 20 * size, 100 * size, 20 * size, 0.0)


def test_unseen_identifiers_do_not_hide_each_other(documents):
    """A second context shares some identifiers with the first; order numbers
    also stand where no personal data does."""
    known = [f"Please contact member id 10.0.0.{i} today" for i in range(100)]
    unseen = [f"Please contact member id QX-{i}-66 today" for i in range(10000, 10300)]
    second = [f"The badge of holder QX-{i}-66 expired" for i in range(10290, 10320)]
    orders = [f"We shipped with order {i} {where}" for i in range(50000, 50040) for where in ("today", f"and paid bill {i}")]
    orders += [f"We shipped with order 10.0.1.{i}" for i in range(6)]
    texts = known + unseen + second + orders
    rows = {r.doc_id: r for r in find_personal_data(documents(texts)).collect()}
    assert all(len(rows[i].discovered) == (100 <= i < 430) for i in range(len(texts)))


def test_context_discovers_identifiers_and_masking_hides_all(documents):
    seeds = [f"Please contact member id 10.0.0.{i} today" for i in range(12)]
    docs = documents(seeds + ["Please contact member id QX-998877-66 today", "a part QX-998877-66 of", None, ""])
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    text = {r.doc_id: r.text for r in masked.collect()}
    assert text[0] == "Please contact member id <ip> today"
    assert text[12] == "Please contact member id <identifier> today"
    assert (text[14], text[15]) == (None, "")


def test_contexts_and_identifiers_of_any_length(spark):
    """The membership numbers and card numbers are made up for the tests."""
    long_word = "verzekeringsmaatschappij" * 3
    cards = [f"411111111111{i:03d}" for i in range(30)]
    known = [f"{c}{d}" for c in cards for d in range(10) if luhn(f"{c}{d}")]
    unseen = "12345-" * 12 + "X"
    texts = [f"by {long_word} {long_word}: {k} today" for k in known] + [f"by {long_word} {long_word}: {unseen} today"]
    docs = spark.createDataFrame([(None, t, "k", 1) for t in texts], "doc_id long, text string, _text_key string, row int")
    out = mask_personal_data(docs)
    assert out.columns == docs.columns
    assert {r.text for r in out.collect()} == {
        f"by {long_word} {long_word}: <{kind}> today" for kind in ("card", "identifier")}


def test_words_before_a_place(spark):
    def expected(text: str) -> str:
        found = re.search(r"([^\W_]+[\W_]+[^\W_]+[\W_]*)$", text)
        return re.sub(r"\s+", " ", found[1]).strip(" ") if found else ""

    rng = random.Random(5)
    texts = ["", "one", "one two", "a" * 50_000 + " b ", "x " + "y" * 2000 + " no.: ", "a b" + " -" * 30_000]
    texts += ["".join(rng.choice(["ab", "é", " ", "\n", ":", "9", "w" * 45]) for _ in range(12)) for _ in range(200)]
    rows = spark.createDataFrame([(t, len(t)) for t in texts], "text string, start int")
    out = rows.select("text", words_before(F.col("text"), F.col("start")).alias("words")).collect()
    assert all(r.words == expected(r.text) for r in out)
