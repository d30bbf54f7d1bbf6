"""Range validation and report writing over the sf0.01 tables."""

from __future__ import annotations

import pytest

from comal.operators.kitchen import RangeError, parse_range
from comal.plans import kitchen as PK


@pytest.mark.parametrize("start,end", [("2025-13-01", None), ("2025-9-1", "2025-09-02"),
                                       ("2025-09-03", "2025-09-01"), ("yesterday", None), (None, None)])
def test_bad_ranges_are_rejected(start, end):
    with pytest.raises(RangeError):
        parse_range(start, end)


def test_plan_lines_in_range_is_inclusive(spark, sf01):
    one = PK.plan_lines_in_range(spark, sf01, "2025-09-03")
    two = PK.plan_lines_in_range(spark, sf01, "2025-09-03", "2025-09-04")
    days = {r.day.isoformat() for r in two.select("day").distinct().collect()}
    assert days <= {"2025-09-03", "2025-09-04"} and one.count() < two.count()
    with pytest.raises(RangeError):
        PK.plan_lines_in_range(spark, sf01, "2025-09-04", "2025-09-03")


def test_report_is_written_by_day(spark, sf01, workdir):
    out = f"{workdir}/report"
    report = PK.production_range_report(spark, sf01, "2025-09-01", "2025-09-03", out)
    back = spark.read.parquet(out)
    assert sorted(r.day.isoformat() for r in back.select("day").distinct().collect()) == [
        "2025-09-01", "2025-09-02", "2025-09-03"]
    assert back.count() == report.count()
    assert set(back.columns) == set(report.columns)


def test_empty_range_writes_an_empty_report(spark, sf01, workdir):
    out = f"{workdir}/empty"
    report = PK.production_range_report(spark, sf01, "2031-01-01", "2031-01-02", out)
    back = spark.read.parquet(out)
    assert back.count() == 0 and back.columns == report.columns


def test_command_line_writes_a_job(spark, sf01, workdir):
    from comal.__main__ import jobs, main

    assert "kitchen_board" in jobs() and "cook_name_lookup" not in jobs()
    out = f"{workdir}/cli"
    assert main(["kitchen_board", sf01, "--day", "2025-09-03", "--room", "Frío", "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.count() > 0 and {r.room for r in back.select("room").collect()} == {"Frío"}


# Made-up comments and names that a text file could mangle.
ODD_TEXT = ['a;b', '"', 'say "hi"; bye', "two\nlines", "cr\rlf\r\n.", "  blanks  ", "\ttab\t", "", None, "ñandú €", "\\", '\\"', "#x", "'", ";"]


def _odd_report(spark):
    import datetime as dt

    rows = [(dt.date(2026, 4, 8), f"{i:02d}", text, "Frío", "", 1, -2, 3, 0, -4, None, 5, 6, 7, "", "", "", text)
            for i, text in enumerate(ODD_TEXT)]
    numbers = "plan_2 long, plan_10 long, plan_3 long, real_2 long, real_10 long, real_3 long, planned long, actual long, not_produced long"
    return spark.createDataFrame(rows, f"day date, plu string, name string, room string, package string, {numbers}, "
                                       "start_time string, end_time string, cook string, comment string")


def test_report_files_return_the_same_text(spark, workdir):
    from comal.operators import reports as R

    R.write_labelled(_odd_report(spark), {10: "Sala", 2: 'Local; "centro"', 3: "sala "}, f"{workdir}/text")
    rows = sorted(R.read_labelled(spark, f"{workdir}/text").collect(), key=lambda r: r.plu)
    assert [r.comment for r in rows] == [r.name for r in rows] == [t or "" for t in ODD_TEXT]
    assert {tuple(map(tuple, r.destinations)) for r in rows} == {(
        ('Plan Local; "centro"', "1"), ("Plan sala  (3)", "3"), ("Plan Sala (10)", "-2"),
        ('Real Local; "centro"', "0"), ("Real sala  (3)", ""), ("Real Sala (10)", "-4"))}
    assert rows[0].day == "2026-04-08" and (rows[0].planned, rows[0].actual, rows[0].not_produced) == ("5", "6", "7")


def test_report_files_without_rows_or_destinations(spark, workdir):
    from comal.operators import reports as R

    report = _odd_report(spark)
    R.write_labelled(report.limit(0), {2: "Uno"}, f"{workdir}/none")
    assert R.read_labelled(spark, f"{workdir}/none").count() == 0
    R.write_labelled(report, {}, f"{workdir}/plain")
    assert {len(r.destinations) for r in R.read_labelled(spark, f"{workdir}/plain").collect()} == {0}


def test_report_files_hold_the_range_report(spark, sf01, workdir):
    import glob

    found = PK.production_report_file(spark, sf01, "2025-09-01", "2025-09-05", f"{workdir}/range")
    report = PK.production_range_report(spark, sf01, "2025-09-01", "2025-09-05")
    text = lambda v: "" if v is None else str(v)
    split = [c for c in report.columns if c.startswith(("plan_", "real_"))]
    want = [(text(r.day), r.plu, r.name, r.room, r.package, tuple(text(r[c]) for c in split), text(r.planned), text(r.actual),
             text(r.not_produced), r.start_time, r.end_time, r.cook, text(r.comment)) for r in report.collect()]
    rows = [(*r[:5], tuple(d.value for d in r.destinations), *r[6:]) for r in found.collect()]
    assert sorted(rows) == sorted(want) and rows
    heads = {open(f, encoding="utf-8").readline().split(";")[0] for f in glob.glob(f"{workdir}/range/part-*")}
    assert heads == {"Fecha"}


def test_monthly_report_of_a_small_month(spark):
    """Costs are summed before the tax comes off and the cent is rounded:
    3 x 1.00 / 1.19 = 2.52, not 3 x 0.84."""
    import datetime as dt
    from decimal import Decimal

    from comal.operators import reports as R
    from comal.schemas import DESTINATIONS, PLAN_LINES, PRODUCTION, PRODUCTS, STORE_ITEMS

    one, two, later = dt.date(2026, 4, 8), dt.date(2026, 4, 30), dt.date(2026, 5, 1)
    make = spark.createDataFrame
    found = R.monthly_kitchen_report(
        make([(one, 1, 1, 5), (two, 1, 2, -1), (later, 2, 1, 0), (one, 9, 1, 99)], PLAN_LINES),
        make([(one, 1, 4, 1, None, None, None, None, None), (two, 1, 2, 2, None, None, None, None, None)], PRODUCTION),
        make([(one, 1, 2, 3), (two, 1, 2, 4), (two, 1, 7, 1)], PLAN_LINES),
        make([(1, "1", "UNO", "Frío", None), (2, "2", "DOS", "Caliente", None)], PRODUCTS),
        make([("1", "UNO", Decimal("1.00"), None, None, None)], STORE_ITEMS),
        make([(2, "Sala", True)], DESTINATIONS)).orderBy("month").collect()
    assert [(r.month, r.room, r.planned, r.actual, r.not_produced, r.not_produced_cost, [tuple(s) for s in r.shipments]) for r in found] == [
        (dt.date(2026, 4, 1), "Frío", 4, 6, 3, Decimal("2.52"), [(2, "Sala", 7), (7, None, 1)]),
        (later, "Caliente", 0, 0, 0, Decimal("0.00"), [])]
