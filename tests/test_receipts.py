"""Receipt analysis on made-up receipts, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from comal.operators import receipts as RC
from comal.operators import sales as S
from comal.plans import sales as PS
from comal.schemas import MERCH_LINES, STORE_ITEMS, TICKET_LINES, TICKETS

DAY = dt.date(2026, 4, 8)


def _lines(spark, rows):
    return spark.createDataFrame([(r, n, p, Decimal(u), Decimal(g)) for r, n, p, u, g in rows], TICKET_LINES)


def _random_lines():
    """Returns, repeated lines, one receipt with every product, and rare products."""
    rng = random.Random(5)
    plus = ["9", "10", "100", "1000", "A", "a", "ñ"]
    rows = [(rng.randint(1, 3), rng.randint(1, 60), rng.choices(plus, [9, 7, 5, 3, 2, 1, 1])[0], rng.choice([-1, 0, 1, 2]), 5)
            for _ in range(500)]
    return rows + [(9, 9, p, 1, 5) for p in plus] + [(9, 8, "once", 1, 5), (9, 8, "9", 1, 5)]


def test_pairs_equal_brute_force(spark):
    rows = _random_lines()
    held = {}
    for register, number, plu, units, _ in rows:
        if units > 0:
            held.setdefault((register, number), set()).add(plu)
    each = Counter(p for plus in held.values() for p in plus)
    both = Counter(pair for plus in held.values() for pair in combinations(sorted(plus), 2))
    want = {pair: (n, each[pair[0]], each[pair[1]]) for pair, n in both.items() if n >= 2}
    found = RC.bought_together(RC.baskets(_lines(spark, rows))).collect()
    assert {(r.plu_a, r.plu_b): (r.receipts, r.receipts_a, r.receipts_b) for r in found} == want
    assert len(found) == len(want)
    assert all(abs(r.lift - r.receipts * len(held) / (r.receipts_a * r.receipts_b)) < 1e-12 for r in found)


def test_no_pairs(spark):
    returned = _lines(spark, [(1, 1, "1", -1, 5), (1, 1, "2", 1, 5), (1, 2, "1", 1, 5), (1, 2, "2", -1, 5)])
    assert RC.bought_together(RC.baskets(returned)).count() == 0
    assert RC.bought_together(RC.baskets(returned.limit(0))).count() == 0


def test_difference_is_explained(spark):
    """Register 1: 100 in all, 10 without a header, 20 of an unknown item, and 30
    on a receipt with three headers. Register 2 has no header at all."""
    lines = _lines(spark, [(1, 1, "1", 1, 30), (1, 2, "1", 1, 20), (1, 2, "1", 1, 20), (1, 2, "x", 1, 20), (1, 3, "x", 1, 10), (2, 1, "1", 1, 7)])
    headers = [(1, 1, DAY, None), (1, 1, DAY, None), (1, 1, DAY + dt.timedelta(1), None), (1, 2, DAY, None)]
    items = spark.createDataFrame([("1", "UNO", None, None, None, None)], STORE_ITEMS)
    found = RC.sales_reconciliation(lines, spark.createDataFrame(headers, TICKETS), items).orderBy("register").collect()
    assert [tuple(map(int, r)) for r in found] == [(1, 100, 10, 20, 60, 130), (2, 7, 7, 0, 0, 0)]


def test_reconciled_gross_is_that_of_the_sale_lines(spark, sf01):
    rows = PS.sales_reconciliation(spark, sf01).agg(F.sum("extract_gross")).collect()[0][0]
    assert rows == PS.sales_kpis(spark, sf01).collect()[0].total_gross


def test_suggested_week_adds_up(spark, sf01):
    found = PS.weekly_plan_suggestion(spark, sf01)
    last = spark.read.parquet(f"{sf01}/tickets.parquet").agg(F.max("day")).collect()[0][0]
    days = [r.day for r in found.select("day").distinct().orderBy("day").collect()]
    assert days == [last + dt.timedelta(i) for i in range(1, 8)]
    recent = PS.produced_vs_sold(spark, sf01).where(F.col("day") > F.lit(last - dt.timedelta(28)))
    sold = {r.product_id: r.sold for r in recent.groupBy("product_id").agg(F.sum("sold").alias("sold")).collect()}
    week = found.groupBy("product_id").agg(F.sum("sold").alias("sold")).collect()
    assert len(week) == spark.read.parquet(f"{sf01}/products.parquet").count()
    assert all(r.sold == sold.get(r.product_id, 0) for r in week)


def test_names_stay_out_of_the_shuffle(spark):
    """Lines are moved to their headers before they get an item's names."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = _lines(spark, [(1, 1, "1", 1, 30)])
        tickets = spark.createDataFrame([(1, 1, DAY, "10:00:00")], TICKETS)
        items = spark.createDataFrame([("1", "UNO", Decimal(1), 1, "COCINA", 1)], STORE_ITEMS)
        merch = spark.createDataFrame([(1, 1, "LINEA")], MERCH_LINES)
        plan = S.extract_columns(S.sale_lines(lines, tickets, items, merch))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(register", plan)
    assert len(moved) == 2 and not any("name" in columns or "product" in columns for columns in moved)
