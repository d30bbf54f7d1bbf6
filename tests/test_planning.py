"""Peak loads and plan revisions: hand-computed cases on made-up days."""

from __future__ import annotations

import datetime as dt

from comal.operators import changes as C
from comal.operators import planning as P
from comal.schemas import PLAN_BATCHES, PRODUCTION, PRODUCTS

DAY = dt.date(2026, 4, 8)


def _load(spark, times, rooms=("Frío",)):
    products = spark.createDataFrame([(i, str(i), f"P{i}", rooms[i % len(rooms)], None) for i in range(len(times))], PRODUCTS)
    rows = [(DAY, i, 1, 0, None, None, start, end, None) for i, (start, end) in enumerate(times)]
    found = P.kitchen_peak_load(spark.createDataFrame(rows, PRODUCTION), products)
    return sorted(tuple(r)[1:] for r in found.collect())


def test_an_end_frees_its_second(spark):
    """One ends as the next starts: never two at once."""
    assert _load(spark, [("08:00:00", "09:00:00"), ("09:00:00", "10:00:00")]) == [("Frío", 2, 1, "08:00:00")]


def test_peak_is_the_first_moment_of_the_largest_load(spark):
    times = [("08:00:00", "12:00:00"), ("09:00:00", "09:30:00"), ("09:30:00", "10:00:00"), ("11:00:00", "11:00:01")]
    assert _load(spark, times) == [("Frío", 4, 2, "09:00:00")]


def test_starts_and_ends_in_the_same_second(spark):
    """Two end and three start at nine, so the load goes from two to three."""
    times = [("08:00:00", "09:00:00")] * 2 + [("09:00:00", "10:00:00")] * 3
    assert _load(spark, times) == [("Frío", 5, 3, "09:00:00")]


def test_rows_without_a_valid_span_do_not_count(spark):
    times = [("10:00:00", "09:00:00"), ("10:00:00", "10:00:00"), (None, "09:00:00"), ("08:00:00", None), ("8:00:00", "9:00:00"),
             ("08:00:00", "24:00:00"), ("08:00:00\n", "09:00:00"), ("08:60:00", "09:00:00")]
    assert _load(spark, times) == []


def test_rooms_are_apart(spark):
    times = [("08:00:00", "09:00:00")] * 3
    assert _load(spark, times, ("Frío", "Caliente")) == [("Caliente", 1, 1, "08:00:00"), ("Frío", 2, 2, "08:00:00")]


def _revisions(spark, batches):
    """``batches``: seq, hours after midnight UTC of the day, and quantities of product 1 by destination."""
    midnight = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc)
    rows = [(seq, midnight + dt.timedelta(hours=hours), DAY, [(1, list(entries))]) for seq, hours, *entries in batches]
    products = spark.createDataFrame([(1, "1", "UNO", "Frío", None)], PRODUCTS)
    items = C.plan_items(spark.createDataFrame(rows, PLAN_BATCHES), products, [1, 2])
    return sorted(tuple(r)[2:] for r in P.plan_revisions(C.plan_entries(items)).collect())


def test_changes_and_late_changes(spark):
    """The kitchen's day begins at 04:00 UTC."""
    batches = [(1, -20, (1, "5"), (2, "1")), (2, -10, (1, "6")), (3, 3.5, (1, "7")), (4, 4, (1, "7")), (5, 4, (1, "5"), (1, "8"))]
    assert _revisions(spark, batches) == [(1, 5, 5, 8, 3, 1), (2, 1, 1, 1, 0, 0)]


def test_repeated_batches_change_nothing(spark):
    batches = [(1, 5, (1, "5")), (2, 6, (1, "6")), (3, 7, (1, "5"))]
    assert _revisions(spark, batches + batches) == _revisions(spark, batches) == [(1, 3, 5, 5, 2, 2)]


def test_rejected_batches_do_not_count(spark):
    assert _revisions(spark, [(1, 5, (1, "5")), (2, 6, (1, "6"), (9, "1")), (3, 7, (1, "0")), (4, 8, (1, "x"), (2, "1"))]) == [
        (1, 2, 5, 0, 1, 1), (2, 1, 1, 1, 0, 0)]


def test_ranges_of_submissions_are_joined(spark, monkeypatch):
    """A line revised often is compared in parts with the same result."""
    batches = [(seq, seq / 10, (1, str(seq * seq % 7 + 1))) for seq in range(1, 80)]
    whole = _revisions(spark, batches)
    for size in (1, 3, 10):
        monkeypatch.setattr(P, "SEQ_RANGE", size)
        assert _revisions(spark, batches) == whole
