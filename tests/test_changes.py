"""Change-feed folds on made-up events: hand-computed results, idempotence
and independence from arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from comal.operators import changes as C
from comal.schemas import COOKS, PLAN_BATCHES, PLAN_LINES, PRODUCTION, PRODUCTION_EVENTS, PRODUCTS

DAY = dt.date(2026, 4, 8)


def _ts(h, m):
    # 12:00 UTC is 08:00 in the kitchen (UTC-4 in April).
    return dt.datetime(2026, 4, 8, h + 4, m, tzinfo=dt.timezone.utc)


def _events(spark):
    rows = [
        (1, _ts(8, 0), "start", DAY, 1, None, None, None, None, None),
        (2, _ts(8, 5), "start", DAY, 1, None, None, None, None, None),
        (3, _ts(10, 0), "finish", DAY, 1, "7", "1", 3, "  bien ", [(1, "4"), (2, " 3 ")]),
        (4, _ts(11, 0), "finish", DAY, 1, "5x", "n/a", None, None, [(1, "5")]),
        (4, _ts(11, 0), "finish", DAY, 1, "5x", "n/a", None, None, [(1, "5")]),
        (5, _ts(9, 0), "finish", DAY, 2, "3", "0", 99, None, None),
        (6, _ts(9, 0), "start", None, 2, None, None, None, None, None),
        (7, _ts(9, 0), "finish", DAY, 3, "2", "0", None, None, [(None, "2")]),
        (8, _ts(12, 0), "finish", DAY, 4, "6", "0", None, "", []),
    ]
    return spark.createDataFrame(rows, PRODUCTION_EVENTS)


def _products(spark):
    return spark.createDataFrame([(i, f"{i:03d}", f"P{i}", "Frío", None) for i in (1, 2, 3, 4)], PRODUCTS)


def _apply(spark, events, production=None):
    production = production if production is not None else spark.createDataFrame([], PRODUCTION)
    judged = C.judge_events(events, _products(spark), spark.createDataFrame([(3, "Ana")], COOKS), [1, 2])
    acc = judged.where(F.col("reason").isNull())
    return C.merge_production(C.as_production_state(production), C.event_changes(acc)), judged


def test_first_start_and_last_finish(spark):
    state, judged = _apply(spark, _events(spark))
    reasons = {r.seq: r.reason for r in judged.collect()}
    assert reasons[5] == "unknown cook" and reasons[6] == "missing day" and reasons[7] == "bad destination"
    rows = {r.product_id: r for r in C.final_production(state).collect()}
    one = rows[1]
    assert (one.start_time, one.end_time, one.actual, one.not_produced, one.cook_id, one.comment) == (
        "08:00:00", "11:00:00", 0, 0, None, "")
    # A finish without a start creates the row with no start time.
    assert rows[4].start_time is None and rows[4].actual == 6
    assert set(rows) == {1, 4}


def test_lines_take_the_last_finish_mentioning_them(spark):
    judged = C.judge_events(_events(spark), _products(spark), spark.createDataFrame([(3, "Ana")], COOKS), [1, 2])
    acc = judged.where(F.col("reason").isNull())
    current = spark.createDataFrame([(DAY, 1, 2, 9), (DAY, 9, 1, 1)], PLAN_LINES)
    nxt = C.merge_plan_lines(current, C.line_event_changes(acc)).select(*C.KEY3, "quantity")
    got = sorted(tuple(r) for r in nxt.collect())
    assert got == [(DAY, 1, 1, 5), (DAY, 1, 2, 3), (DAY, 9, 1, 1)]


def test_fold_is_order_independent_and_idempotent(spark):
    events = _events(spark)
    whole, _ = _apply(spark, events)
    late, _ = _apply(spark, events.where(F.col("seq") >= 3))
    both, _ = _apply(spark, events.where(F.col("seq") < 3), late)
    again, _ = _apply(spark, events, whole)
    key = lambda df: sorted(tuple(r) for r in C.final_production(df).collect())
    assert key(whole) == key(both) == key(again)


def test_original_start_time_is_kept(spark):
    prod = spark.createDataFrame(
        [(DAY, 1, 0, 0, None, None, "07:00:00", None, None)], PRODUCTION)
    state, _ = _apply(spark, _events(spark), prod)
    row = [r for r in state.collect() if r.product_id == 1][0]
    assert row.start_time == "07:00:00" and row.end_time == "11:00:00"


def test_plan_batches(spark):
    batches = spark.createDataFrame(
        [
            (1, _ts(7, 0), DAY, [(1, [(1, "0")])]),                      # zero total: skipped
            (2, _ts(7, 1), DAY, [(2, [(1, "4"), (2, "x")]), (1, [(2, "3")])]),
            (3, _ts(7, 2), DAY, [(2, [(1, "6")]), (9, [(1, "1")])]),     # unknown product: rejected
            (4, _ts(7, 3), None, [(2, [(1, "8")])]),                     # missing day
            (5, _ts(7, 4), DAY, []),                                     # no items
            (6, _ts(7, 5), DAY, [(2, [(7, "2")])]),                      # unknown destination
        ],
        PLAN_BATCHES,
    )
    items = C.plan_items(batches, _products(spark), [1, 2])
    reasons = {(r.seq, r.position): (r.reason, r.saved) for r in items.collect()}
    assert reasons[(1, 0)] == ("zero total", False)
    assert reasons[(3, 0)] == (None, False) and reasons[(3, 1)] == ("unknown product", False)
    assert reasons[(4, 0)][0] == "missing day" and reasons[(5, None)][0] == "no items"
    assert reasons[(6, 0)] == ("unknown destination", False)
    current = spark.createDataFrame([(DAY, 1, 1, 10)], PLAN_LINES)
    nxt = C.merge_plan_lines(current, C.plan_changes(items)).select(*C.KEY3, "quantity")
    got = sorted(tuple(r) for r in nxt.collect())
    assert got == [(DAY, 1, 1, 10), (DAY, 1, 2, 3), (DAY, 2, 1, 4), (DAY, 2, 2, 0)]
    again = C.merge_plan_lines(nxt, C.plan_changes(items)).select(*C.KEY3, "quantity")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_large_days_are_written_by_several_tasks(spark, workdir):
    """One day holds nearly all rows; its folder gets several files."""
    from comal.sources.tables import write_days

    rows = spark.range(200_000).select(
        F.when(F.col("id") % 100 == 0, F.lit(DAY + dt.timedelta(days=1))).otherwise(F.lit(DAY)).alias("day"),
        F.xxhash64("id").alias("product_id"), F.col("id").alias("destination_id"), F.lit(1).cast("long").alias("quantity"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        back = write_days(rows, f"{workdir}/plan")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = back.select("day", F.input_file_name()).distinct().where(F.col("day") == DAY).count()
    assert files >= 3 and back.columns == rows.columns and back.count() == 200_000


def test_rejected_batches_keep_their_items(spark):
    items = [(1, [(1, "4")]), (9, [(1, "2")])]
    batches = spark.createDataFrame([(1, _ts(8, 0), DAY, items), (1, _ts(8, 0), DAY, items), (2, _ts(8, 0), DAY, items[:1])], PLAN_BATCHES)
    outcomes = C.batch_outcomes(C.plan_items(batches, _products(spark), [1]))
    rejected = C.rejected_batches(batches, outcomes).collect()
    assert [(r.seq, r.rejected_reason) for r in rejected] == [(1, C.UNKNOWN_PRODUCT)]
    assert [(i.product_id, i.destinations[0].quantity) for i in rejected[0]["items"]] == [(1, "4"), (9, "2")]
