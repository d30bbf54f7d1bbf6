"""Fixed forms: ISO dates, local times in any session, room order, quotes."""

from __future__ import annotations

import datetime as dt

import pytest
from comal.operators.kitchen import RangeError, parse_range
from comal.operators.legacy import plan_for_day


@pytest.mark.parametrize("day", ["2025-W36-3", "20250903", "2025-9-3", "2025-02-30"])
def test_only_calendar_dates_are_accepted(day):
    with pytest.raises(RangeError):
        parse_range(day)


def test_legacy_plan_lists_hot_dishes_first(spark):
    day = dt.date(2025, 3, 1)
    plans = spark.createDataFrame([(day, p, 1, 0, 0, n) for p, n in (("1", 0), ("2", 1), ("3", 1))],
                                  "day date, plu string, qty_1 long, qty_2 long, qty_3 long, planned long")
    products = spark.createDataFrame([("1", "B", "Frío", None), ("2", "A", "Frío", None), ("3", "C", "Caliente", None)],
                                     "plu string, name string, room string, package string")
    rows = plan_for_day(plans, products, day).orderBy("position").collect()
    assert [r.name for r in rows] == ["C", "A", "B"]
