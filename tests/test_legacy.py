"""Legacy (three-channel) operators and the migration, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from comal.operators import legacy as L
from comal.schemas import COOKS, PLAN_LINES, PRODUCTION, PRODUCTS

D = dt.date(2026, 4, 8)
TS = dt.datetime(2026, 4, 8)

PLANS = "day date, plu string, qty_1 bigint, qty_2 bigint, qty_3 bigint, planned bigint"
PROD = ("day timestamp_ntz, plu string, record_id bigint, actual bigint, not_produced bigint, "
        "comment string, cook_id bigint, start_time string, end_time string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_plan_upsert_skips_zero_totals_and_recomputes(spark):
    current = spark.createDataFrame([(D, "001", 1, 2, 3, 6), (D, "002", 5, 0, 0, 5)], PLANS)
    changes = spark.createDataFrame(
        [(1, D, "001", "4", "x", " 1 "), (2, D, "002", "0", "", None), (3, D, "003", "2", "2", "2"),
         (4, D, "003", "1", "0", "0")],
        "seq bigint, day date, plu string, qty_1 string, qty_2 string, qty_3 string",
    )
    got = _rows(L.upsert_plans_wide(current, changes))
    assert got == [(D, "001", 4, 0, 1, 5), (D, "002", 5, 0, 0, 5), (D, "003", 1, 0, 0, 1)]


def test_total_upsert_keeps_channels_or_zero(spark):
    current = spark.createDataFrame([(D, "001", 1, 2, 3, 6)], PLANS)
    changes = spark.createDataFrame([(1, D, "001", 9), (2, D, "004", 7)],
                                    "seq bigint, day date, plu string, planned bigint")
    assert _rows(L.upsert_plan_total(current, changes)) == [(D, "001", 1, 2, 3, 9), (D, "004", 0, 0, 0, 7)]


def test_production_upsert_sets_nulls_and_keeps_times(spark):
    current = spark.createDataFrame([(TS, "001", 7, 5, 1, "a", 3, "08:00:00", "09:00:00")], PROD)
    changes = spark.createDataFrame(
        [(1, TS, "001", 6, 0, None, None)],
        "seq bigint, day timestamp_ntz, plu string, actual bigint, not_produced bigint, comment string, cook_id bigint",
    )
    row = L.upsert_production_wide(current, changes).collect()[0]
    assert (row.actual, row.comment, row.cook_id, row.start_time, row.end_time) == (
        6, None, None, "08:00:00", "09:00:00")


def test_finish_for_absent_row_is_lost(spark):
    current = spark.createDataFrame([(TS, "001", 7, 5, 1, "a", 3, "08:00:00", None)], PROD)
    finishes = spark.createDataFrame(
        [(1, TS, "001", "10:00:00"), (2, TS, "001", "11:00:00"), (3, TS, "009", "12:00:00")],
        "seq bigint, day timestamp_ntz, plu string, end_time string",
    )
    out = L.finish_production_wide(current, finishes).collect()
    assert [(r.plu, r.end_time) for r in out] == [("001", "11:00:00")]


def test_unpivot_keeps_positive_channels(spark):
    wide = spark.createDataFrame([(D, 1, 3, 0, -2, 1)], "day date, product_id bigint, qty_1 bigint, "
                                 "qty_2 bigint, qty_3 bigint, planned bigint")
    assert _rows(L.unpivot_destinations(wide)) == [(D, 1, 1, 3)]


def test_migration_existing_rows_win_and_is_idempotent(spark):
    products_wide = spark.createDataFrame([("001", "SOPA", "Caliente", None), ("002", "FLAN", "Frío", "POTE")],
                                          "plu string, name string, room string, package string")
    cooks_wide = spark.createDataFrame([(7, "ÁNA "), (8, "Luis")], COOKS)
    plans = spark.createDataFrame([(D, "001", 2, 0, 1, 3), (D, "002", 0, 0, 0, 0)], PLANS)
    prod = spark.createDataFrame([(TS, "001", 1, 4, 0, None, 7, None, "10:00:00"),
                                  (TS, "002", 2, 2, 0, None, 8, None, None)], PROD)
    products = spark.createDataFrame([(1, "001", "SOPA VIEJA", "Caliente", None)], PRODUCTS)
    cooks = spark.createDataFrame([(1, "Ana")], COOKS)
    empty_lines = spark.createDataFrame([], PLAN_LINES)
    empty_prod = spark.createDataFrame([], PRODUCTION)
    first = L.migrate_wide_to_long(products_wide, cooks_wide, plans, prod, products, cooks,
                                   empty_lines, empty_prod, empty_lines)
    assert _rows(first["products"]) == [(1, "001", "SOPA VIEJA", "Caliente", None), (2, "002", "FLAN", "Frío", "POTE")]
    assert _rows(first["cooks"]) == [(1, "Ana"), (2, "Luis")]
    assert _rows(first["plan_lines"]) == [(D, 1, 1, 2), (D, 1, 3, 1)]
    by_product = {r.product_id: r for r in first["production"].collect()}
    assert by_product[1].cook_id == 1 and by_product[2].cook_id == 2
    assert _rows(first["production_lines"]) == [(D, 1, 1, 4), (D, 2, 1, 2)]
    again = L.migrate_wide_to_long(products_wide, cooks_wide, plans, prod, *[
        first[n] for n in ("products", "cooks", "plan_lines", "production", "production_lines")])
    for name in first:
        assert _rows(again[name]) == _rows(first[name]), name


def _tables(spark):
    """One day with a finished, a started, an unstarted and an empty plan, output
    without a plan, and a second record of one product."""
    products = spark.createDataFrame(
        [("001", "SOPA", "Caliente", None), ("002", "FLAN", "Frío", "POTE"), ("003", "PIE", "Frío", None),
         ("004", "PAN", "Caliente", None), ("005", "TÉ", "Frío", None)], "plu string, name string, room string, package string")
    cooks = spark.createDataFrame([(7, "Ana")], COOKS)
    plans = spark.createDataFrame(
        [(D, "001", 2, 0, 1, 3), (D, "002", 4, 0, 0, 9), (D, "003", 1, 1, 1, 3), (D, "004", 0, 0, 0, 0), (D, "999", 1, 0, 0, 1),
         (D + dt.timedelta(1), "001", 5, 0, 0, 5)], PLANS)
    later = TS + dt.timedelta(hours=3)
    production = spark.createDataFrame(
        [(later, "001", 1, 9, 9, "late", None, None, None), (TS, "001", 2, 4, 1, None, 7, "08:00:00", "14:30:00"),
         (TS, "002", 3, 0, 0, None, None, "09:00:00", None), (TS, "005", 4, 6, 0, "extra", 8, None, "00:05:00"),
         (TS - dt.timedelta(1), "003", 5, 1, 0, None, None, None, None)], PROD)
    return plans, products, production, cooks


def test_board_shows_positive_totals_with_the_first_record(spark):
    plans, products, production, _ = _tables(spark)
    sopa = (D, "001", "SOPA", "Caliente", None, 2, 0, 1, 3, 4, "08:00:00", "14:30:00", 2)
    flan = (D, "002", "FLAN", "Frío", "POTE", 4, 0, 0, 9, 0, "09:00:00", None, 3)
    pie = (D, "003", "PIE", "Frío", None, 1, 1, 1, 3, 0, None, None, None)
    assert _rows(L.wide_board(plans, products, production, D)) == sorted([sopa, flan, pie], key=repr)
    assert _rows(L.wide_board(plans, products, production, D, "Caliente")) == [sopa]


def test_sheet_defaults_to_zero_and_empty(spark):
    assert _rows(L.production_sheet(*_tables(spark), D)) == [
        (D, "001", "SOPA", "Caliente", 3, 2, 4, 1, "", 7, "Ana"),
        (D, "002", "FLAN", "Frío", 9, 3, 0, 0, "", None, ""),
        (D, "003", "PIE", "Frío", 3, None, 0, 0, "", None, "")]


def test_range_report_follows_production(spark):
    """Unplanned output shows plan 0; unstarted plans are absent; hot dishes come first."""
    plans, products, production, cooks = _tables(spark)
    report = L.production_report_wide(production, products, plans, cooks, D, D)
    assert report.columns == [label for _, label in L.REPORT_LABELS] and len(report.columns) == 14
    assert [tuple(r) for r in report.collect()] == [
        (D, "001", "SOPA", "Caliente", 2, 0, 1, 3, 4, 1, "08/04/2026, 8:00:00 AM", "08/04/2026, 2:30:00 PM", "Ana", ""),
        (D, "002", "FLAN", "Frío", 4, 0, 0, 9, 0, 0, "08/04/2026, 9:00:00 AM", "", "", ""),
        (D, "005", "TÉ", "Frío", 0, 0, 0, 0, 6, 0, "", "08/04/2026, 12:05:00 AM", "", "extra")]


def test_daily_summary_keeps_zero_totals(spark):
    plans, products, production, _ = _tables(spark)
    assert _rows(L.daily_summary_wide(plans, products, production, D)) == [
        (D, "001", "SOPA", "Caliente", 2, 0, 1, 3, 4, 1), (D, "002", "FLAN", "Frío", 4, 0, 0, 9, 0, 0),
        (D, "003", "PIE", "Frío", 1, 1, 1, 3, 0, 0), (D, "004", "PAN", "Caliente", 0, 0, 0, 0, 0, 0)]
    assert L.daily_summary_wide(plans, products, production).count() == 5


def test_migration_adds_new_days_next_to_existing_ones(spark):
    """On the existing day the current rows win line by line; the other day is new."""
    plans, products_wide, production, cooks_wide = _tables(spark)
    new_day = D + dt.timedelta(1)
    products = spark.createDataFrame([(10, "001", "SOPA NUEVA", "Caliente", None), (11, "005", "TÉ", "Frío", None)], PRODUCTS)
    plan = spark.createDataFrame([(D, 10, 1, 77)], PLAN_LINES)
    made = spark.createDataFrame([(D, 10, 50, 0, "kept", None, None, None, None)], PRODUCTION)
    lines = spark.createDataFrame([(D, 11, 2, 3)], PLAN_LINES)
    out = L.migrate_wide_to_long(products_wide, cooks_wide, plans, production, products, spark.createDataFrame([], COOKS), plan, made, lines)
    ids = {r.plu: r.product_id for r in out["products"].collect()}
    assert ids == {"001": 10, "005": 11, "002": 12, "003": 13, "004": 14}
    assert _rows(out["plan_lines"]) == sorted(
        [(D, 10, 1, 77), (D, 10, 3, 1), (D, 12, 1, 4), (D, 13, 1, 1), (D, 13, 2, 1), (D, 13, 3, 1), (new_day, 10, 1, 5)], key=repr)
    assert {(r.day, r.product_id): (r.actual, r.comment) for r in out["production"].collect()} == {
        (D, 10): (50, "kept"), (D, 12): (0, None), (D, 11): (6, "extra"), (D - dt.timedelta(1), 13): (1, None)}
    # The finished dish that has lines keeps them; the one without gets one.
    assert _rows(out["production_lines"]) == sorted([(D, 11, 2, 3), (D - dt.timedelta(1), 13, 1, 1)], key=repr)
