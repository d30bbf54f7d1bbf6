"""Personal data in texts: known forms, and identifiers found by context.

Built-in functions only. Known entities are seeds. The two words before an
entity are its pattern. A pattern that introduces several seeds is trusted
unless its other values also stand where no personal data does. Trusted patterns
mark the identifiers behind them that have no known form, and these are seeds
for further patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.llm import spans as S
from comal.session import bounded_broadcast, materialize

# A match may only start where a run of its characters starts or the last
# match ended; the places between fail alike, and trying them takes quadratic
# time on long runs. Repetitions never give back, which needs no stack.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone", "identifier")
# What may be an identifier of unknown form: 6 or more letters, digits and
# joining characters, with 5 digits near its start.
IDENTIFIER = r"(?<![A-Za-z0-9])(?=(?:[A-Za-z/-]{0,8}[0-9]){5})[A-Za-z0-9][A-Za-z0-9/-]{5,}+"
# The last two words of a text read backwards, where a third part follows.
WORD, GAP = r"[\p{L}\p{N}]++", r"[^\p{L}\p{N}]"
LAST_WORDS = f"^({GAP}*+{WORD}{GAP}++{WORD})(?s:.)"
# Characters first searched for those words; longer words take more.
NEARBY = (40, 1000, 30_000)
ROUNDS = 3
# A pattern is trusted with this confidence and this many different seeds.
CONFIDENCE = 0.9
LEAST_SEEDS = 5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    back = F.reverse(number)
    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda s, i: s + (
        lambda d: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d))(F.ascii(F.substring(back, i, 1)) - 48))
    return total % 10 == 0


def known_entities(text: Column) -> Column:
    """Mail addresses, IP addresses, card numbers and phone numbers."""
    size = lambda s: F.length(digits(s["value"]))
    ip = F.filter(S.find(text, IP, "ip", 1), lambda s: s["value"].rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$"))
    card = F.filter(S.find(text, CARD, "card", 2), lambda s: F.when(
        size(s).between(13, 19), luhn(digits(s["value"]))).otherwise(False))
    phone = F.filter(S.find(text, PHONE, "phone", 3), lambda s: size(s).between(9, 15))
    return F.concat(S.find(text, EMAIL, "email", 0), ip, card, phone)


def words_before(text: Column, start: Column) -> Column:
    """The two words before a place, whatever their length, with the signs
    around them; empty where fewer than two stand there."""

    def within(size: Column) -> Column:
        part = F.reverse(F.substring(text, start - size + 1, size))
        # A blank stands for the beginning of the text.
        return F.regexp_extract(F.when(size == start, F.concat(part, F.lit(" "))).otherwise(part), LAST_WORDS, 1)

    found = within(start)
    for near in reversed(NEARBY):
        nearby = within(F.least(start, F.lit(near)))
        found = F.when((start <= near) | (nearby != ""), nearby).otherwise(found)
    return F.trim(F.regexp_replace(F.reverse(found), r"\s+", " "))


def with_pattern(text: Column, spans: Column) -> Column:
    """Each span with the two words before it, in lower case, digits as 0."""
    return F.transform(spans, lambda s: F.struct(s.alias("span"), F.regexp_replace(
        F.lower(words_before(text, s["start"])), "[0-9]", "0").alias("pattern")))


def trusted_patterns(links: DataFrame) -> DataFrame:
    """Patterns that introduce personal data.

    ``links`` holds each different (pattern, value) once, with whether the
    value is a seed. Seeds speak for a pattern. Against it speak other values
    that also stand behind a doubtful pattern: one with several values that is
    not trusted. So do, next to card numbers, numbers with a wrong check digit.
    Other values seen nowhere else say nothing, however many they are.
    At first all patterns with enough seeds are trusted. After each round,
    values that stand behind trusted patterns at least as often as behind
    others become seeds."""
    number = F.col("value").rlike("^[0-9 -]+$") & F.length(digits(F.col("value"))).between(13, 19)
    links = materialize(links.select("pattern", "value", "seed", (number & F.col("seed")).alias("card"), (
        number & ~F.col("seed")).alias("no_card")), "pattern-links")
    patterns = links.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"), F.count_if("seed").alias("seeds"))
    patterns = materialize(patterns.select("pattern", (F.col("seeds") >= LEAST_SEEDS).alias("trusted"), (
        F.col("values") >= LEAST_SEEDS).alias("several")), "patterns")
    for _ in range(ROUNDS):
        held = links.join(patterns, "pattern").withColumn("doubtful", F.col("several") & ~F.col("trusted"))
        doubts = held.groupBy("value").agg(F.count_if("doubtful").alias("doubts")).where("doubts > 0")
        against = ~F.col("seed") & (F.coalesce("doubts", F.lit(0)) > F.col("doubtful").cast("int"))
        # Where card numbers stand, numbers with a wrong check digit are none.
        wrong = F.when(F.count_if("card") > 0, F.count_if(F.col("no_card") & ~F.col("seed") & ~against)).otherwise(0)
        judged = held.join(doubts, "value", "left").groupBy("pattern").agg(
            F.first("several").alias("several"), F.count_if("seed").alias("seeds"), (F.count_if(against) + wrong).alias("against"))
        patterns = materialize(judged.select("pattern", "several", (
            (F.col("seeds") >= LEAST_SEEDS) & (F.col("seeds") >= CONFIDENCE * (F.col("seeds") + F.col("against")))
        ).alias("trusted")), "patterns")
        sure = links.join(patterns, "pattern").groupBy("value").agg(
            F.count_if("trusted").alias("yes"), F.count_if(~F.col("trusted")).alias("no")).where("yes > 0 and yes >= no")
        links = materialize(links.join(sure.select("value", F.lit(True).alias("sure")), "value", "left").select(
            "pattern", "value", (F.col("seed") | F.coalesce("sure", F.lit(False))).alias("seed"), "card", "no_card"), "pattern-links")
    return patterns.where("trusted").select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``known`` and ``discovered`` spans of every whole text,
    besides the columns named in ``keep``.

    Null and empty texts have no spans; repeated rows are searched each. An
    identifier is discovered once, where it overlaps no known entity."""
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), *[docs[c].alias(f"kept_{c}") for c in keep],
                       text.alias("text"), known_entities(text).alias("known"),
                       S.find(text, IDENTIFIER, "identifier", 4).alias("maybe"))
    maybe = F.filter("maybe", lambda m: ~F.exists(
        F.col("known"), lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    found = materialize(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *[f"kept_{c}" for c in keep], "known",
        with_pattern(F.col("text"), F.col("known")).alias("seeds"),
        with_pattern(F.col("text"), maybe).alias("maybe")), "personal")
    link = lambda column, seed: found.select(F.explode(column).alias("m")).select(
        "m.pattern", F.col("m.span.value").alias("value"), F.lit(seed).alias("seed"))
    links = link("seeds", True).unionAll(link("maybe", False)).where("pattern != ''").groupBy("pattern", "value").agg(
        F.max("seed").alias("seed"))
    marked = found.select("row", F.explode("maybe").alias("m")).select("row", "m.span", "m.pattern").join(
        trusted_patterns(links), "pattern", "left_semi").groupBy("row").agg(F.collect_list("span").alias("discovered"))
    return found.join(marked, "row", "left").select(
        "doc_id", *[F.col(f"kept_{c}").alias(c) for c in keep], "known",
        F.coalesce("discovered", S.no_spans()).alias("discovered"))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind in
    angle brackets. All rows and columns stay, whatever their names; null stays
    null, and rows without an id are masked like others."""
    keyed = docs.select(F.struct("*").alias("row"), docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"),
                        F.xxhash64(docs[text_col]).alias("text_key"))
    found = find_personal_data(keyed, "id", "text", keep=("text_key",)).where(F.size("discovered") > 0)
    # Known entities are found again in place; only discovered ones are joined.
    found = materialize(found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"),
                                     "discovered").dropDuplicates(["found_id", "found_key"]), "discovered")
    joined = keyed.join(bounded_broadcast(found), F.col("id").eqNullSafe(F.col("found_id")) & (
        F.col("text_key") == F.col("found_key")), "left")
    spans = F.concat(known_entities(F.col("text")), F.coalesce("discovered", S.no_spans()))
    masked = joined.withColumn("spans", spans).withColumn("masked", S.mask(F.col("text"), F.coalesce("spans", S.no_spans())))
    return masked.select(*[F.col("masked" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])
