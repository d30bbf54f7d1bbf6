"""Secrets in texts: known forms, and tokens that look random.

Built-in functions only. A token of one alphabet is put through a battery of
randomness tests: chi-squared uniformity over the alphabet, runs above and
below its middle, and serial correlation. How often ordinary words of the same
length pass the battery is counted over all texts, without the random keys that
happen to have no digit, and tokens of a length are reported only where few of
them can be such words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.llm import spans as S
from comal.session import materialize

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_MIN = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
# Tokens that are tested, from this length on.
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
# Alphabets from the narrowest to the widest: name, form, size.
ALPHABETS = (("hex", "^(?:[0-9a-f]+|[0-9A-F]+)$", 16), ("base32", "^[A-Z2-7]+=*$", 32),
             ("upper", "^[A-Z0-9]+$", 36), ("base64", "^[A-Za-z0-9+/_=-]+$", 64))
# The sum of three squared test statistics stays below this for 99 of 100
# random tokens (chi-squared, three degrees of freedom).
PASSES_BELOW = 11.34
# Largest expected share of ordinary words among the reported tokens of a length.
FALSE_DISCOVERIES = 0.05
LENGTH_STEP = 4


def known_secrets(text: Column) -> Column:
    """Assignments with a value of 6 or more characters, access keys, and
    long hexadecimal runs."""
    assign = F.filter(S.find(text, ASSIGN, "assign", 0),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= ASSIGN_MIN)
    return F.concat(assign, S.find(text, ACCESS, "access", 1), S.find(text, HEX, "hex", 2))


def alphabet_size(token: Column) -> Column:
    out = F.lit(ALPHABETS[-1][2])
    for _, form, size in reversed(ALPHABETS[:-1]):
        out = F.when(token.rlike(form), size).otherwise(out)
    return out


def digit_free(token: Column) -> Column:
    """Random tokens without a digit to expect for each one with digits, of
    the length and characters of ``token``."""
    letters = (F.when(token.rlike("^[A-Z2-7]+=*$"), 26 / 32).when(token.rlike("^(?:[A-Z0-9]+|[a-z0-9]+)$"), 26 / 36)
               .when(token.rlike("^[A-Za-z0-9]+$"), 52 / 62).otherwise(54 / 64))
    share = F.pow(letters, F.length(token))
    return share / (1 - share)


def mostly_random(words: int, passing_words: int, mixed: int, hits: int, keys: float) -> bool:
    """Whether few of the ``hits``, the tokens with digits that pass, can be
    ordinary. ``keys`` of the words are expected to be random.

    For each ordinary token that fails, as many pass as among the words. Only
    rates count, so larger tables of the same kind give the same answer."""
    passing = max(passing_words - keys, 0.0)
    failing = max(words - passing_words, 1)
    return passing / failing * (mixed - hits) <= FALSE_DISCOVERIES * hits


def battery(tokens: Column) -> Column:
    """For each span of ``tokens``, the sum of the squared statistics of the
    three tests: ``span, statistic``. Each step binds what the next one uses
    more than once, which keeps the cost linear in a token's length."""
    letters = lambda s: F.filter(F.split(s["value"], ""), lambda c: c != "")
    coded = F.transform(tokens, lambda s: F.struct(
        s.alias("span"), alphabet_size(s["value"]).cast("double").alias("size"),
        F.transform(letters(s), lambda c: F.ascii(c).cast("double")).alias("codes")))
    centred = F.transform(coded, lambda t: F.struct(
        t["span"].alias("span"), t["size"].alias("size"), t["codes"].alias("codes"),
        F.size(t["codes"]).cast("double").alias("n"),
        (F.aggregate(t["codes"], F.lit(0.0), lambda s, c: s + c) / F.size(t["codes"])).alias("mean")))
    counted = F.transform(centred, lambda t: F.struct(
        t["span"].alias("span"), t["size"].alias("size"), t["n"].alias("n"),
        F.aggregate(F.array_distinct(t["codes"]), F.lit(0.0), lambda s, c: s + F.pow(
            F.size(F.filter(t["codes"], lambda x: x == c)).cast("double"), F.lit(2.0))).alias("squares"),
        F.size(F.filter(t["codes"], lambda c: c > t["mean"])).cast("double").alias("above"),
        F.aggregate(t["codes"], F.lit(0.0), lambda s, c: s + (c - t["mean"]) * (c - t["mean"])).alias("spread"),
        F.zip_with(F.slice(t["codes"], F.lit(1), F.size(t["codes"]) - 1), F.slice(t["codes"], F.lit(2), F.size(t["codes"]) - 1),
                   lambda x, y: (x - t["mean"]) * (y - t["mean"])).alias("products")))

    def statistic(t: Column) -> Column:
        n, size = t["n"], t["size"]
        uniform = (size / n * t["squares"] - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        # Neighbours on different sides of the mean have a negative product.
        changes = F.size(F.filter(t["products"], lambda p: p < 0)).cast("double")
        mid = 2 * t["above"] * (n - t["above"]) / n
        runs = (changes - mid) / F.sqrt(F.greatest(mid * (mid - 1) / (n - 1), F.lit(0.25)))
        serial = F.aggregate(t["products"], F.lit(0.0), lambda s, p: s + p) / F.greatest(t["spread"], F.lit(1e-9)) * F.sqrt(n)
        return uniform * uniform + runs * runs + serial * serial

    return F.transform(counted, lambda t: F.struct(t["span"].alias("span"), statistic(t).alias("statistic")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``known`` and ``random`` spans of every whole text.

    A random token has a digit, passes the battery, does not overlap a known
    secret, and has a length at which ordinary words (letters only) hardly
    ever pass. Null and empty texts have no spans; repeated rows are searched
    each."""
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), known_secrets(text).alias("known"),
                       S.find(text, TOKEN, "random", 3).alias("tokens"))
    tested = F.transform(battery(F.col("tokens")), lambda t: F.struct(
        t["span"].alias("span"), (t["statistic"] < PASSES_BELOW).alias("passes"),
        t["span"]["value"].rlike("[0-9]").alias("mixed"), digit_free(t["span"]["value"]).alias("digit_free"),
        (F.length(t["span"]["value"]) / LENGTH_STEP).cast("int").alias("length")))
    found = materialize(rows.select("doc_id", "known", tested.alias("tested")), "secrets")
    # One row per length class: a small table however many texts there are.
    one = F.explode("tested").alias("t")
    classes = found.select(one).groupBy(F.least(F.col("t.length"), F.lit(64)).alias("length")).agg(
        F.count_if(~F.col("t.mixed")).alias("words"), F.count_if(~F.col("t.mixed") & F.col("t.passes")).alias("passing_words"),
        F.count_if(F.col("t.mixed")).alias("mixed"), F.count_if(F.col("t.mixed") & F.col("t.passes")).alias("hits"),
        F.coalesce(F.sum(F.when(F.col("t.mixed") & F.col("t.passes"), F.col("t.digit_free"))), F.lit(0.0)).alias("keys"))
    trusted = [r.length for r in classes.collect() if mostly_random(r.words, r.passing_words, r.mixed, r.hits, r.keys)]
    lengths = F.array(*[F.lit(n) for n in trusted]).cast("array<int>")
    extra = F.filter("tested", lambda t: t["mixed"] & t["passes"] & F.array_contains(
        lengths, F.least(t["length"], F.lit(64))) & ~F.exists(
        F.col("known"), lambda k: (k["start"] < t["span"]["end"]) & (t["span"]["start"] < k["end"])))
    return found.select("doc_id", "known", F.transform(extra, lambda t: t["span"]).alias("random"))
