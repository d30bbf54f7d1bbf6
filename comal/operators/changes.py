"""Keyed merges of kitchen change feeds: plan submissions and production
start/finish events, as ``(current, changes) -> next`` over whole tables.

Changes carry ``seq``, their arrival order. Every merge is a fold that keeps,
per key, the change with the lowest (starts) or highest (finishes, plan
lines) sequence, and remembers that sequence in the state. That makes the
fold order-independent and idempotent: the same result whether changes come
in one batch or many, in any order, or are replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.functions.text import parse_quantity, trim_ws
from comal.functions.timefmt import KITCHEN_ZONE, local_time, local_wall_clock, utc_wall_clock
from comal.session import bounded_broadcast, one_per_key

KEY2 = ["day", "product_id"]
KEY3 = ["day", "product_id", "destination_id"]
UNKNOWN_PRODUCT = "unknown product"
UNKNOWN_DESTINATION = "unknown destination"


def known_ids(df: DataFrame, column: str) -> list[int]:
    """Ids of a small fixed dimension (destinations), for membership tests
    inside array expressions."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def _id_array(ids: list[int]) -> Column:
    return F.array(*[F.lit(i).cast("bigint") for i in ids]) if ids else F.array().cast("array<bigint>")


def _entry_total(entries: Column) -> Column:
    parsed = F.transform(entries, lambda e: parse_quantity(e["quantity"]))
    return F.aggregate(parsed, F.lit(0).cast("bigint"), lambda acc, q: acc + q)


def _bad_entry(entries: Column, dest_ids: list[int]) -> Column:
    known = _id_array(dest_ids)
    return F.coalesce(
        F.exists(
            entries,
            lambda e: e["destination_id"].isNull() | ~F.array_contains(known, e["destination_id"]),
        ),
        F.lit(False),
    )


# ---------------------------------------------------------------- plan batches


def plan_items(
    batches: DataFrame, products: DataFrame, dest_ids: list[int]
) -> DataFrame:
    """One row per submitted item (or one per batch without items) with the
    first reason it would not be saved, and ``saved``.

    Reasons, in order: missing day, no items, missing product, missing
    destinations, zero total, unknown product, unknown destination. An item
    is saved when it has no reason and no item of its batch names an unknown
    product or destination (such a batch is rejected whole)."""
    one = batches.dropDuplicates(["seq"])
    items = one.select(
        "seq", "submitted_at", "day", F.posexplode_outer("items").alias("position", "item")
    ).select(
        "seq",
        "submitted_at",
        "day",
        F.col("position").cast("int").alias("position"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.destinations").alias("destinations"),
    )
    known = bounded_broadcast(products.select("product_id").distinct().withColumn("_known", F.lit(True)))
    items = items.join(known, "product_id", "left")
    reason = (
        F.when(F.col("day").isNull(), F.lit("missing day"))
        .when(F.col("position").isNull(), F.lit("no items"))
        .when(F.col("product_id").isNull(), F.lit("missing product"))
        .when(F.col("destinations").isNull(), F.lit("missing destinations"))
        .when(_entry_total(F.col("destinations")) == 0, F.lit("zero total"))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_PRODUCT))
        .when(_bad_entry(F.col("destinations"), dest_ids), F.lit(UNKNOWN_DESTINATION))
    )
    judged = items.withColumn("reason", reason)
    # Batches with an item naming an unknown product or destination: one row
    # per such batch, joined back by seq (a shuffle join that adaptive
    # execution can split when one submission holds most items).
    rejected = (
        judged.where(F.col("reason").isin(UNKNOWN_PRODUCT, UNKNOWN_DESTINATION))
        .select("seq")
        .distinct()
        .withColumn("_rejected", F.lit(True))
    )
    return judged.join(rejected, "seq", "left").withColumn(
        "saved", F.col("reason").isNull() & F.col("_rejected").isNull()
    ).select("seq", "submitted_at", "day", "position", "product_id", "destinations", "reason", "saved")


def batch_outcomes(items: DataFrame) -> DataFrame:
    """Per batch: items saved, and the rejection reason of a rejected batch
    (quarantine)."""
    batch_reason = F.coalesce(
        F.max(F.when(F.col("reason").isin("missing day", "no items"), F.col("reason"))),
        F.max(F.when(F.col("reason") == UNKNOWN_PRODUCT, F.col("reason"))),
        F.max(F.when(F.col("reason") == UNKNOWN_DESTINATION, F.col("reason"))),
    )
    return items.groupBy("seq", "day").agg(
        F.count_if("saved").alias("items_saved"), batch_reason.alias("rejected_reason")
    )


def rejected_batches(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rejected batches as submitted, items included, each with its reason,
    so that they can be corrected and sent again."""
    reasons = outcomes.where(F.col("rejected_reason").isNotNull()).select("seq", "rejected_reason")
    return batches.dropDuplicates(["seq"]).join(reasons, "seq")


def plan_entries(items: DataFrame) -> DataFrame:
    """Destination entries of the saved items, each with its ordering key
    (seq, item position, entry position)."""
    saved = items.where(F.col("saved"))
    entries = saved.select(
        "seq", "submitted_at", "day", "product_id", "position", F.posexplode("destinations").alias("entry", "e")
    )
    return entries.select(
        "seq",
        "submitted_at",
        "day",
        "product_id",
        F.col("e.destination_id").alias("destination_id"),
        parse_quantity("e.quantity").alias("quantity"),
        F.struct("seq", F.col("position").cast("long").alias("item"), F.col("entry").cast("long").alias("entry")).alias("_order"),
    )


def plan_changes(items: DataFrame) -> DataFrame:
    """Line changes of the saved items: later entries, items and batches win."""
    return plan_entries(items).groupBy(*KEY3).agg(F.max_by("quantity", "_order").alias("quantity"), F.max("_order").alias("_order"))


def as_line_state(lines: DataFrame, order: str) -> DataFrame:
    """Original lines: their ordering key, with the fields ``order``, is empty."""
    return lines.select(*KEY3, "quantity", F.lit(None).cast(f"struct<{order}>").alias("_order"))


def merge_plan_lines(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Next plan lines: a change replaces the line when its ordering key is
    newer than the one the line carries (lines without one are original and
    always replaced); unmentioned lines keep their value. Keeps ``_order``
    so that later merges stay order-independent."""
    cur = current if "_order" in current.columns else current.withColumn(
        "_order", F.lit(None).cast(changes.schema["_order"].dataType)
    )
    c = changes.select(*KEY3, F.col("quantity").alias("_q"), F.col("_order").alias("_o"))
    merged = cur.join(c, KEY3, "full")
    take = F.col("_o").isNotNull() & (F.col("_order").isNull() | (F.col("_o") > F.col("_order")))
    return merged.select(
        *KEY3,
        F.when(take, F.col("_q")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(take, F.col("_o")).otherwise(F.col("_order")).alias("_order"),
    )


# ---------------------------------------------------------- production events


def judge_events(
    events: DataFrame,
    products: DataFrame,
    cooks: DataFrame,
    dest_ids: list[int],
    keep_repeats: bool = False,
) -> DataFrame:
    """Events (one per seq) with the first reason for rejection, if any: missing day, missing product, unknown product,
    unknown kind, unknown cook, bad destination. Quantity text never causes
    rejection.

    Events are dealt by seq before repeats are dropped: there are few, and
    looking for them in each input file first would sort all events twice.
    ``keep_repeats`` leaves them in, and no event moves: the folds below give
    the same result for an event that comes twice."""
    one = events if keep_repeats else events.repartition("seq").dropDuplicates(["seq"])
    hired = bounded_broadcast(cooks.select("cook_id").distinct().withColumn("_hired", F.lit(True)))
    known = bounded_broadcast(products.select("product_id").distinct().withColumn("_known", F.lit(True)))
    is_finish = F.col("kind") == "finish"
    reason = (
        F.when(F.col("day").isNull(), F.lit("missing day"))
        .when(F.col("product_id").isNull(), F.lit("missing product"))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_PRODUCT))
        .when(~F.coalesce(F.col("kind").isin("start", "finish"), F.lit(False)), F.lit("unknown kind"))
        .when(
            is_finish & F.col("cook_id").isNotNull() & F.col("_hired").isNull(),
            F.lit("unknown cook"),
        )
        .when(is_finish & _bad_entry(F.coalesce("destinations", F.array()), dest_ids), F.lit("bad destination"))
    )
    judged = one.join(known, "product_id", "left").join(hired, "cook_id", "left").withColumn("reason", reason)
    return judged.select(*events.columns, "reason")


def event_changes(accepted: DataFrame, zone: str = KITCHEN_ZONE) -> DataFrame:
    """Per (day, product): the lowest-seq start and the highest-seq finish of
    the accepted events, as structs ordered by seq."""
    t = local_time("ts", zone)
    start = F.when(F.col("kind") == "start", F.struct("seq", t.alias("time"), "ts"))
    finish = F.when(
        F.col("kind") == "finish",
        F.struct(
            "seq",
            t.alias("time"),
            "ts",
            parse_quantity("actual").alias("actual"),
            parse_quantity("not_produced").alias("not_produced"),
            "cook_id",
            F.coalesce(trim_ws("comment"), F.lit("")).alias("comment"),
        ),
    )
    return accepted.groupBy(*KEY2).agg(F.min(start).alias("_s"), F.max(finish).alias("_f"))


PRODUCTION_STATE = [
    "day", "product_id", "actual", "not_produced", "comment", "cook_id",
    "start_time", "end_time", "updated_at", "_start_seq", "_finish_seq", "_start_at", "_finish_at",
]


def as_production_state(production: DataFrame) -> DataFrame:
    """Production rows with empty sequence bookkeeping (original rows)."""
    if "_start_seq" in production.columns:
        return production.select(*PRODUCTION_STATE)
    base = one_per_key(production.select(*PRODUCTION_STATE[:9]), KEY2)
    nul = F.lit(None).cast("bigint")
    at = F.lit(None).cast("timestamp_ntz")
    return base.select(
        "*", nul.alias("_start_seq"), nul.alias("_finish_seq"), at.alias("_start_at"), at.alias("_finish_at")
    )


def merge_production(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Next production state.

    Start: fills start_time when the row is new or its start_time is null;
    among event starts the lowest seq wins (a stored original start_time is
    kept). Finish: the highest seq sets actual, not_produced, cook_id,
    comment and end_time, never start_time. A row created by events starts
    with actual 0, not_produced 0. updated_at is the (UTC wall) time of the
    applied event with the highest seq (the retained start or finish), so it
    does not depend on arrival order; rows without events keep theirs."""
    s = state.withColumn("_row", F.lit(True))
    m = s.join(changes, KEY2, "full")
    original_start = F.col("start_time").isNotNull() & F.col("_start_seq").isNull()
    use_start = (
        F.col("_s").isNotNull()
        & ~F.coalesce(original_start, F.lit(False))
        & (F.col("_start_seq").isNull() | (F.col("_s.seq") < F.col("_start_seq")))
    )
    use_finish = F.col("_f").isNotNull() & (
        F.col("_finish_seq").isNull() | (F.col("_f.seq") > F.col("_finish_seq"))
    )
    new_row = F.col("_row").isNull()
    zero = F.lit(0).cast("bigint")

    def pick(from_finish: Column, old: Column, fresh: Column) -> Column:
        return F.when(use_finish, from_finish).when(new_row, fresh).otherwise(old)

    start_seq = F.when(use_start, F.col("_s.seq")).otherwise(F.col("_start_seq"))
    finish_seq = F.when(use_finish, F.col("_f.seq")).otherwise(F.col("_finish_seq"))
    start_at = F.when(use_start, utc_wall_clock(F.col("_s.ts"))).otherwise(F.col("_start_at"))
    finish_at = F.when(use_finish, utc_wall_clock(F.col("_f.ts"))).otherwise(F.col("_finish_at"))
    newest = (
        F.when(start_seq.isNull() & finish_seq.isNull(), F.col("updated_at"))
        .when(finish_seq.isNull(), start_at)
        .when(start_seq.isNull(), finish_at)
        .when(finish_seq > start_seq, finish_at)
        .otherwise(start_at)
    )
    return m.select(
        *KEY2,
        pick(F.col("_f.actual"), F.col("actual"), zero).alias("actual"),
        pick(F.col("_f.not_produced"), F.col("not_produced"), zero).alias("not_produced"),
        pick(F.col("_f.comment"), F.col("comment"), F.lit(None).cast("string")).alias("comment"),
        pick(F.col("_f.cook_id"), F.col("cook_id"), F.lit(None).cast("bigint")).alias("cook_id"),
        F.when(use_start, F.col("_s.time")).otherwise(F.col("start_time")).alias("start_time"),
        pick(F.col("_f.time"), F.col("end_time"), F.lit(None).cast("string")).alias("end_time"),
        newest.alias("updated_at"),
        start_seq.alias("_start_seq"),
        finish_seq.alias("_finish_seq"),
        start_at.alias("_start_at"),
        finish_at.alias("_finish_at"),
    )


def line_event_changes(accepted: DataFrame) -> DataFrame:
    """Per (day, product, destination): the quantity from the newest accepted
    finish mentioning it (a later entry of one list wins)."""
    fin = accepted.where((F.col("kind") == "finish") & (F.size("destinations") > 0))
    entries = fin.select(*KEY2, "seq", F.posexplode("destinations").alias("entry", "e"))
    changes = entries.select(
        *KEY2,
        F.col("e.destination_id").alias("destination_id"),
        parse_quantity("e.quantity").alias("quantity"),
        F.struct("seq", F.col("entry").cast("long").alias("entry")).alias("_order"),
    )
    return changes.groupBy(*KEY3).agg(
        F.max_by("quantity", "_order").alias("quantity"), F.max("_order").alias("_order")
    )


def final_production(state: DataFrame) -> DataFrame:
    return state.select(*PRODUCTION_STATE[:9])


def local_event_times(events: DataFrame, zone: str = KITCHEN_ZONE) -> DataFrame:
    """Per seq: kitchen-local day and time, business day (the event's day,
    else the local day) and days late (local day minus business day)."""
    one = events.dropDuplicates(["seq"])
    wall = local_wall_clock("ts", zone)
    local_day = F.to_date(wall)
    business = F.coalesce(F.col("day"), local_day)
    return one.select(
        "seq",
        local_day.alias("local_day"),
        F.date_format(wall, "HH:mm:ss").alias("local_time"),
        business.alias("business_day"),
        F.datediff(local_day, business).cast("int").alias("days_late"),
    )
