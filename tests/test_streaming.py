"""Streaming jobs on small made-up event files: the state after a stop and a
checkpointed restart equals the batch fold over the same events, whatever
the file arrival order."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from comal.operators import changes as C
from comal.schemas import (
    COOKS, DESTINATIONS, PLAN_BATCHES, PLAN_LINES, PRODUCTION, PRODUCTION_EVENTS, PRODUCTS,
)
from comal.streaming import kitchen as SK
from comal.streaming.state import DayStore

D1, D2 = dt.date(2026, 4, 8), dt.date(2026, 4, 9)


def _ts(day, h, m):
    return dt.datetime(day.year, day.month, day.day, h + 4, m, tzinfo=dt.timezone.utc)


def _tables(spark):
    products = spark.createDataFrame(
        [(1, "001", "SOPA", "Caliente", None), (2, "002", "FLAN", "Frío", "POTE"),
         (3, "003", "PIE", "Frío", "")], PRODUCTS)
    cooks = spark.createDataFrame([(3, "Ana"), (4, "Luis ")], COOKS)
    dests = spark.createDataFrame([(1, "Comedor", True), (2, "Vitrina", True), (3, "Eventos", False)],
                                  DESTINATIONS)
    plan = spark.createDataFrame(
        [(D1, 1, 1, 10), (D1, 1, 2, 5), (D1, 2, 1, 4), (D1, 2, 2, 0), (D2, 3, 3, 6), (D2, 1, 1, 0)],
        PLAN_LINES)
    production = spark.createDataFrame(
        [(D1, 2, 0, 0, None, None, "09:00:00", None, None)], PRODUCTION)
    lines = spark.createDataFrame([(D1, 1, 1, 2)], PLAN_LINES)
    return SK.KitchenTables(products, cooks, dests, plan, production, lines)


# Made-up kitchen events: repeats, a late finish, bad rows and text quantities.
EVENTS = [
    (1, _ts(D1, 8, 0), "start", D1, 1, None, None, None, None, None),
    (2, _ts(D1, 8, 5), "start", D1, 1, None, None, None, None, None),
    (3, _ts(D1, 10, 0), "finish", D1, 1, "12", " 2 ", 3, " ok ", [(1, "8"), (2, "4")]),
    (4, _ts(D2, 11, 0), "finish", D1, 1, "13", "n/a", 4, None, [(1, "9")]),
    (4, _ts(D2, 11, 0), "finish", D1, 1, "13", "n/a", 4, None, [(1, "9")]),
    (5, _ts(D1, 9, 0), "finish", D1, 2, "3x", "1", 99, None, None),
    (6, _ts(D1, 9, 0), "start", None, 2, None, None, None, None, None),
    (7, _ts(D2, 9, 0), "finish", D2, 3, "6", "0", None, "", [(3, "6")]),
    (8, _ts(D2, 7, 0), "start", D2, 3, None, None, None, None, None),
    (9, _ts(D2, 7, 0), "pause", D2, 3, None, None, None, None, None),
    (10, _ts(D2, 7, 0), "finish", D2, 9, "1", "0", None, None, [(1, "1")]),
]


def _write_files(spark, rows, schema, folder, groups):
    paths = []
    for k, seqs in enumerate(groups):
        path = f"{folder}/staged/f{k}"
        spark.createDataFrame([r for r in rows if r[0] in seqs], schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(spark, paths, source):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_production_stream_restart_equals_batch(spark, workdir):
    t = _tables(spark)
    paths = _write_files(spark, EVENTS, PRODUCTION_EVENTS, workdir, [{7, 8, 9, 10}, {3, 4, 5, 6}, {1, 2}])
    source, out, ckpt = f"{workdir}/source", f"{workdir}/out", f"{workdir}/ckpt"
    run = lambda: SK.production_stream(spark, source, t, out, ckpt, files_per_batch=1).awaitTermination()
    _deliver(spark, paths[:2], source)
    run()
    _deliver(spark, paths[2:], source)
    run()
    run()  # nothing new: no change
    events = spark.createDataFrame(EVENTS, PRODUCTION_EVENTS)
    judged = C.judge_events(events, t.products, t.cooks, [1, 2, 3])
    acc = judged.where(F.col("reason").isNull())
    batch = C.final_production(C.merge_production(C.as_production_state(t.production), C.event_changes(acc)))
    assert _sorted(SK.current_production(spark, out)) == _sorted(batch)
    lines = C.merge_plan_lines(t.production_lines, C.line_event_changes(acc)).select(*C.KEY3, "quantity")
    assert _sorted(SK.current_production_lines(spark, out)) == _sorted(lines)
    got = {r.product_id: r for r in SK.current_production(spark, out).where(F.col("day") == D1).collect()}
    assert (got[1].start_time, got[1].actual, got[1].cook_id) == ("08:00:00", 13, 4)
    assert got[2].start_time == "09:00:00"  # stored start kept; seq 5 names an unknown cook
    quarantined = spark.read.parquet(f"{out}/quarantine").select("seq").distinct().count()
    assert quarantined == 4


def test_live_board_keeps_pending_plans(spark, workdir):
    t = _tables(spark)
    paths = _write_files(spark, EVENTS, PRODUCTION_EVENTS, workdir, [{1, 2, 3}, {4, 7, 8}])
    source, out, ckpt = f"{workdir}/source", f"{workdir}/out", f"{workdir}/ckpt"
    _deliver(spark, paths, source)
    SK.live_board_stream(spark, source, t, out, ckpt, trigger=None).awaitTermination()
    board = {(r.day, r.product_id): r for r in SK.current_board(spark, out).collect()}
    assert board[(D1, 1)].status == "listo" and board[(D1, 1)].produced == 13
    assert board[(D1, 2)].status == "en-preparacion" and [e.destination_id for e in board[(D1, 2)].lines] == [1]
    assert board[(D2, 3)].status == "listo"
    assert (D2, 1) not in board  # its plan sums to 0


def test_board_rows_move_without_names(spark):
    t = _tables(spark)
    plan = SK._board(t, t.production, None, None)._jdf.queryExecution().optimizedPlan()
    moved = [plan.p(i) for i in range(200) if plan.p(i) and plan.p(i).nodeName() == "RebalancePartitions"]
    assert len(moved) == 1
    columns = moved[0].schema().fieldNames()
    assert sorted(columns) == ["actual", "day", "end_time", "lines", "planned", "product_id", "start_time"]


def test_events_are_judged_where_they_are_and_rejected_once(spark, workdir):
    t = _tables(spark)
    events = spark.createDataFrame([*EVENTS, EVENTS[-1], EVENTS[-1]], PRODUCTION_EVENTS)
    judged = C.judge_events(events, t.products, t.cooks, [1, 2, 3], keep_repeats=True)
    assert "Repartition" not in judged._jdf.queryExecution().optimizedPlan().toString()
    assert judged.count() == len(EVENTS) + 2
    events.coalesce(1).write.parquet(f"{workdir}/source")
    SK.production_stream(spark, f"{workdir}/source", t, f"{workdir}/out", f"{workdir}/ckpt").awaitTermination()
    rejected = [r.seq for r in spark.read.parquet(f"{workdir}/out/quarantine").collect()]
    assert sorted(rejected) == [5, 6, 9, 10]


def test_status_stream_counts_each_finish_once(spark, workdir):
    t = _tables(spark)
    paths = _write_files(spark, EVENTS, PRODUCTION_EVENTS, workdir, [{4}, {1, 2, 3, 4}])
    source, out, ckpt = f"{workdir}/source", f"{workdir}/out", f"{workdir}/ckpt"
    _deliver(spark, paths[:1], source)
    SK.status_stream(spark, source, t, out, ckpt).awaitTermination()
    _deliver(spark, paths[1:], source)
    SK.status_stream(spark, source, t, out, ckpt).awaitTermination()
    row = SK.current_status(spark, out).where((F.col("day") == D1) & (F.col("product_id") == 1)).collect()[0]
    assert (row.first_start, row.last_finish, row.actual, row.finishes, row.status) == (
        "08:00:00", "11:00:00", 13, 2, "listo")


def test_plan_stream_highest_seq_wins_in_any_order(spark, workdir):
    t = _tables(spark)
    rows = [
        (1, _ts(D1, 6, 0), D1, [(1, [(1, "7")])]),
        (2, _ts(D1, 6, 5), D1, [(1, [(1, "11"), (2, " 3 ")])]),
        (3, _ts(D1, 6, 9), D1, [(1, [(1, "2")]), (8, [(1, "1")])]),  # unknown product: rejected
        (4, _ts(D1, 6, 9), None, [(1, [(1, "5")])]),
    ]
    paths = _write_files(spark, rows, PLAN_BATCHES, workdir, [{2}, {1, 3, 4}])
    source, out, ckpt = f"{workdir}/source", f"{workdir}/out", f"{workdir}/ckpt"
    _deliver(spark, paths, source)
    SK.plan_batch_stream(spark, source, t, out, ckpt, files_per_batch=1).awaitTermination()
    plan = {(r.day, r.product_id, r.destination_id): r.quantity for r in SK.current_plan(spark, out).collect()}
    assert plan[(D1, 1, 1)] == 11 and plan[(D1, 1, 2)] == 3 and plan[(D1, 2, 1)] == 4


def test_unpublished_writes_are_as_if_never_made(spark, workdir):
    """A stop during the first write, and one during a batch, lose nothing."""
    t = _tables(spark)
    paths = _write_files(spark, EVENTS, PRODUCTION_EVENTS, workdir, [{1, 2, 3}, {4, 5, 7, 8}])
    source, out, ckpt = f"{workdir}/source", f"{workdir}/out", f"{workdir}/ckpt"
    run = lambda: SK.live_board_stream(spark, source, t, out, ckpt, trigger=None).awaitTermination()
    part = C.as_production_state(t.production.where("false"))
    DayStore(spark, out).write("production", part)
    _deliver(spark, paths[:1], source)
    run()
    stopped = DayStore(spark, out)
    stopped.write("production", stopped.read("production", [D1]).where("product_id = 1"))
    stopped.write("board", stopped.read("board", [D1]).where("product_id = 1"))
    _deliver(spark, paths[1:], source)
    run()
    acc = C.judge_events(spark.createDataFrame([e for e in EVENTS if e[0] in {1, 2, 3, 4, 5, 7, 8}], PRODUCTION_EVENTS),
                         t.products, t.cooks, [1, 2, 3]).where("reason is null")
    batch = C.final_production(C.merge_production(C.as_production_state(t.production), C.event_changes(acc)))
    assert _sorted(SK.current_production(spark, out)) == _sorted(batch)
    assert {(r.day, r.product_id) for r in SK.current_board(spark, out).collect()} == {(D1, 1), (D1, 2), (D2, 3)}


def test_store_replaces_only_the_days_written(spark, workdir):
    store = DayStore(spark, f"{workdir}/state")
    store.seed("plan", spark.createDataFrame([(D1, 1, 1, 5), (D2, 1, 1, 6)], PLAN_LINES))
    store.publish()
    store.write("plan", spark.createDataFrame([(D2, 2, 1, 7)], PLAN_LINES))
    assert _sorted(DayStore(spark, f"{workdir}/state").read("plan")) == [(D1, 1, 1, 5), (D2, 1, 1, 6)]
    store.publish()
    after = DayStore(spark, f"{workdir}/state")
    assert _sorted(after.read("plan")) == [(D1, 1, 1, 5), (D2, 2, 1, 7)]
    assert _sorted(after.read("plan", [D2])) == [(D2, 2, 1, 7)]
    assert after.read("plan", [D2 + dt.timedelta(days=9)]).count() == 0


def test_an_event_shows_on_the_board_within_30_seconds(spark, workdir):
    """With the board's own trigger, from the file's arrival to the readers."""
    t = _tables(spark)
    paths = _write_files(spark, EVENTS, PRODUCTION_EVENTS, workdir, [{1, 2}, {3, 4}])
    source, out = f"{workdir}/source", f"{workdir}/out"
    status = lambda: {(r.day, r.product_id): r.status for r in SK.current_board(spark, out).collect()}.get((D1, 1))

    def wait(wanted, seconds):
        start = time.monotonic()
        while status() != wanted and time.monotonic() - start < seconds:
            time.sleep(0.5)
        return time.monotonic() - start

    _deliver(spark, paths[:1], source)
    query = SK.live_board_stream(spark, source, t, out, f"{workdir}/ckpt")
    try:
        wait("en-preparacion", 120)
        _deliver(spark, paths[1:], source)
        assert wait("listo", 60) < 30
    finally:
        query.stop()
