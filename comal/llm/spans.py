"""Places in texts found by patterns, with built-in functions only.

A span is a struct (start, end, kind, rank, value); start and end count code
points and end is exclusive. ``rank`` is the kind's place in the listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start int, end int, kind string, rank int, value string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost matches that do not overlap. Splitting at the matches gives
    the text between them, and with it each match's place."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("out"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda acc: acc["out"])).otherwise(no_spans())


def listed(spans: Column, by_kind: bool) -> Column:
    """``kind:start:end`` joined by commas, by start and then kind, or by
    kind and then start."""
    first, second = ("rank", "start") if by_kind else ("start", "rank")
    keyed = F.transform(spans, lambda s: F.struct(s[first].alias("a"), s[second].alias("b"), s["end"].alias("end"),
                                                  F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("label")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["label"]), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets;
    spans that overlap are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        fresh = F.concat(acc["out"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    rest = lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, step, rest)).otherwise(text)
