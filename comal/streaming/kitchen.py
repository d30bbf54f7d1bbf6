"""Structured Streaming jobs for the kitchen: plan submissions and production
events applied as they arrive, a live status fold and a live board.

Sources are folders of Parquet files read with a declared schema; files may
arrive in any order. Progress is checkpointed, so a stopped job restarts
where it left off. Static dimensions (products, cooks, destinations) are
joined from bounded broadcasts or small id lists.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comal.functions.timefmt import local_time
from comal.operators import changes as C
from comal.operators import kitchen as K
from comal.schemas import PLAN_BATCHES, PRODUCTION_EVENTS
from comal.streaming import state as S

# An event has to show on the board within 30 seconds: the wait for the next
# micro-batch and the refresh itself.
LIVE_TRIGGER = "10 seconds"


@dataclass
class KitchenTables:
    """Static inputs of the kitchen streams."""

    products: DataFrame
    cooks: DataFrame
    destinations: DataFrame
    plan_lines: DataFrame | None = None
    production: DataFrame | None = None
    production_lines: DataFrame | None = None

    def kept(self) -> KitchenTables:
        """The same tables, with the small ones kept in memory between
        micro-batches."""
        return replace(self, products=self.products.persist(), cooks=self.cooks.persist(),
                       destinations=self.destinations.persist())


def _start(stream: DataFrame, fn, checkpoint: str, trigger: str | None, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


# ----------------------------------------------------------------- plan batches


def plan_batch_stream(
    spark: SparkSession,
    source: str,
    tables: KitchenTables,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Apply plan submissions as they arrive. The plan is kept below
    ``out/plan_lines`` (day-partitioned, rewritten for touched days after each
    micro-batch); rejected batches go to ``out/quarantine``."""
    store = S.DayStore(spark, out)
    store.seed("plan_lines", C.as_line_state(tables.plan_lines, "seq bigint, item bigint, entry bigint"))
    store.publish()
    dest_ids = C.known_ids(tables.destinations, "destination_id")
    products = tables.products.select("product_id").distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        items = C.plan_items(batch, products, dest_ids).persist()
        C.rejected_batches(batch, C.batch_outcomes(items)).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}"
        )
        changes = C.plan_changes(items).persist()
        days = S.touched_days(changes)
        if days:
            store.write("plan_lines", C.merge_plan_lines(store.read("plan_lines", days), changes))
            store.publish()
        for df in (changes, items, batch):
            df.unpersist()

    stream = _source(spark, source, PLAN_BATCHES, files_per_batch)
    return _start(stream, apply, checkpoint, trigger, "plan_batch_stream")


def current_plan(spark: SparkSession, out: str) -> DataFrame:
    return S.DayStore(spark, out).read("plan_lines").select(*C.KEY3, "quantity")


# ------------------------------------------------------------ production events


def _event_merge(spark: SparkSession, tables: KitchenTables, out: str, store: S.DayStore):
    """Micro-batch function applying events to production and its lines in
    ``store``, which the caller publishes; returns the touched days."""
    store.seed("production", C.as_production_state(tables.production))
    store.seed("production_lines", C.as_line_state(tables.production_lines, "seq bigint, entry bigint"))
    dest_ids = C.known_ids(tables.destinations, "destination_id")

    def apply(batch: DataFrame, batch_id: int) -> list:
        judged = C.judge_events(batch, tables.products, tables.cooks, dest_ids, keep_repeats=True).persist()
        judged.where(F.col("reason").isNotNull()).dropDuplicates(["seq"]).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}"
        )
        accepted = judged.where(F.col("reason").isNull())
        changes = C.event_changes(accepted).persist()
        days = S.touched_days(changes)
        if days:
            store.write("production", C.merge_production(store.read("production", days), changes))
            lines = C.merge_plan_lines(store.read("production_lines", days), C.line_event_changes(accepted))
            store.write("production_lines", lines)
        changes.unpersist()
        judged.unpersist()
        return days

    return apply


def production_stream(
    spark: SparkSession,
    source: str,
    tables: KitchenTables,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Apply production events to ``out/production`` and
    ``out/production_lines`` after each micro-batch; rejected events go to
    ``out/quarantine``. Late finishes update their own (past) day."""
    tables = tables.kept()
    store = S.DayStore(spark, out)
    apply_events = _event_merge(spark, tables, out, store)
    store.publish()

    def apply(batch: DataFrame, batch_id: int) -> None:
        if apply_events(batch, batch_id):
            store.publish()

    stream = _source(spark, source, PRODUCTION_EVENTS, files_per_batch)
    return _start(stream, apply, checkpoint, trigger, "production_stream")


def current_production(spark: SparkSession, out: str) -> DataFrame:
    return C.final_production(S.DayStore(spark, out).read("production"))


def current_production_lines(spark: SparkSession, out: str) -> DataFrame:
    return S.DayStore(spark, out).read("production_lines").select(*C.KEY3, "quantity")


# --------------------------------------------------------------- live status


def status_events(judged: DataFrame) -> DataFrame:
    """What the live status needs of each accepted event, one row per seq."""
    return judged.where(F.col("reason").isNull()).select(
        *C.KEY2, "seq", "kind", local_time("ts").alias("time"), C.parse_quantity("actual").alias("actual"))


def status_fold(events: DataFrame) -> DataFrame:
    """Per (day, product) with ``status_events``: first start and last finish,
    and the number of finishes. Built from min/max by seq and a count, so any
    arrival order gives the same row."""
    start = F.when(F.col("kind") == "start", F.struct("seq", "time"))
    finish = F.when(F.col("kind") == "finish", F.struct("seq", "time", "actual"))
    return events.groupBy(*C.KEY2).agg(
        F.min(start).alias("_s"),
        F.max(finish).alias("_f"),
        F.count_if(F.col("kind") == "finish").alias("_finishes"),
    )


def status_rows(folded: DataFrame) -> DataFrame:
    return folded.select(
        *C.KEY2,
        F.col("_s.time").alias("first_start"),
        F.col("_f.time").alias("last_finish"),
        F.coalesce(F.col("_f.actual"), F.lit(0)).cast("bigint").alias("actual"),
        F.col("_finishes").cast("bigint").alias("finishes"),
        F.when(F.col("_f").isNotNull(), F.lit("listo")).otherwise(F.lit("en-preparacion")).alias("status"),
    )


def status_stream(
    spark: SparkSession,
    source: str,
    tables: KitchenTables,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Fold events into one status row per (day, product) in ``out/status``.

    Accepted events are stored by day, one narrow row per seq, so an event that
    a later file repeats counts once. A micro-batch reads and rewrites only the
    days it touches; the stream itself keeps no state that grows."""
    tables = tables.kept()
    dest_ids = C.known_ids(tables.destinations, "destination_id")
    store = S.DayStore(spark, out)
    nothing = status_events(spark.createDataFrame([], PRODUCTION_EVENTS).withColumn("reason", F.lit(None).cast("string")))
    store.seed("events", nothing)
    store.seed("status", status_rows(status_fold(nothing)))
    store.publish()

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = status_events(C.judge_events(batch, tables.products, tables.cooks, dest_ids)).persist()
        days = S.touched_days(new)
        if days:
            store.write("events", store.read("events", days).unionByName(new).dropDuplicates([*C.KEY2, "seq"]))
            store.write("status", status_rows(status_fold(store.read("events", days))))
            store.publish()
        new.unpersist()

    stream = _source(spark, source, PRODUCTION_EVENTS, files_per_batch)
    return _start(stream, apply, checkpoint, trigger, "production_status_stream")


def current_status(spark: SparkSession, out: str) -> DataFrame:
    return S.DayStore(spark, out).read("status").select(
        *C.KEY2, "first_start", "last_finish", "actual", "finishes", "status"
    )


# ----------------------------------------------------------------- live board


LIVE_BOARD_COLUMNS = [
    "day", "product_id", "room", "name", "planned", "produced", "start_time", "end_time",
    "status", "lines",
]


def _board(tables: KitchenTables, production: DataFrame, days: list | None, room: str | None) -> DataFrame:
    """The board of some days, or of all, with the rows of each day together."""
    plan = tables.plan_lines
    if days is not None:
        plan = plan.where(F.col("day").isin(days))
    headers = K.plan_headers(K.line_facts(plan), tables.destinations)
    return K.kitchen_board(headers, production, tables.products, room, by_day=True).select(*LIVE_BOARD_COLUMNS)


def live_board_stream(
    spark: SparkSession,
    source: str,
    tables: KitchenTables,
    out: str,
    checkpoint: str,
    room: str | None = None,
    trigger: str | None = LIVE_TRIGGER,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``out/board`` current: the board of every planned day is written
    once (unstarted plans show as pending); each micro-batch folds its events
    into the production state and rewrites only the days they touch."""
    tables = tables.kept()
    store = S.DayStore(spark, out)
    apply_events = _event_merge(spark, tables, out, store)
    if "board" not in store.tables:
        store.write("board", _board(tables, C.final_production(store.read("production")), None, room), by_day=True)
    store.publish()

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = apply_events(batch, batch_id)
        if days:
            store.write("board", _board(tables, C.final_production(store.read("production", days)), days, room), by_day=True)
            store.publish()

    stream = _source(spark, source, PRODUCTION_EVENTS, files_per_batch)
    return _start(stream, apply, checkpoint, trigger, "live_board")


def current_board(spark: SparkSession, out: str) -> DataFrame:
    return S.DayStore(spark, out).read("board").select(*LIVE_BOARD_COLUMNS)
