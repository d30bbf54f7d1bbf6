"""Properties on random small inputs (repeated keys included): the
plan-versus-actual views equal a brute-force computation, and results do
not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comal.operators import kitchen as K
from comal.schemas import PLAN_LINES

DAYS = [dt.date(2026, 4, 8), dt.date(2026, 4, 9)]
line = st.tuples(st.sampled_from(DAYS), st.integers(1, 4), st.integers(1, 4), st.integers(-3, 20))
lines = st.lists(line, max_size=25)


def _brute(plan, real, ids):
    p, r = defaultdict(int), defaultdict(int)
    keys = set()
    for d, prod, dest, q in plan:
        p[(d, prod, dest)] += q
        keys.add((d, prod))
    for d, prod, dest, q in real:
        r[(d, prod, dest)] += q
        keys.add((d, prod))
    return sorted(
        (d, prod, *[p[(d, prod, i)] for i in ids], *[r[(d, prod, i)] for i in ids]) for d, prod in keys
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plan=lines, real=lines, parts=st.integers(1, 5))
def test_destination_pivot_matches_brute_force(spark, plan, real, parts):
    ids = [1, 2, 4]
    pl = spark.createDataFrame(plan, PLAN_LINES).repartition(parts)
    rl = spark.createDataFrame(real, PLAN_LINES).repartition(parts)
    got = sorted(tuple(r) for r in K.destination_pivot(K.line_facts(pl, rl), ids).collect())
    assert got == _brute(plan, real, ids)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plan=lines)
def test_plan_grid_totals_match_brute_force(spark, plan):
    ids = [1, 2]
    got = sorted(K.plan_grid_totals(spark.createDataFrame(plan, PLAN_LINES), ids).collect(),
                 key=lambda r: (r.day, r.destination_id is None, r.destination_id or 0))
    per = defaultdict(int)
    per_product = defaultdict(int)
    days = set()
    for d, prod, dest, q in plan:
        if dest in ids:
            per[(d, dest)] += q
            per_product[(d, prod)] += q
            days.add(d)
    expected = []
    for d in sorted(days):
        expected += [(d, i, per[(d, i)], None) for i in ids]
        total = sum(q for (dd, _), q in per_product.items() if dd == d)
        planned = sum(1 for (dd, _), q in per_product.items() if dd == d and q > 0)
        expected.append((d, None, total, planned))
    assert [tuple(r) for r in got] == expected


def test_restrict_to_keys_keeps_only_selected_headers(spark):
    details = spark.createDataFrame(
        [(DAYS[0], 1, 1, 5), (DAYS[0], 1, 2, 0), (DAYS[0], 2, 1, 3), (DAYS[1], 1, 1, 4)], PLAN_LINES)
    headers = spark.createDataFrame([(DAYS[0], 1), (DAYS[0], 1), (DAYS[1], 9)], "day date, product_id long")
    got = sorted(tuple(r) for r in K.restrict_to_keys(details, headers, ["day", "product_id"]).collect())
    assert got == [(DAYS[0], 1, 1, 5), (DAYS[0], 1, 2, 0)]
