"""Operators over the legacy wide model and its migration to the long model.

The wide model keeps one plan row per (day, plu) with three channel columns
(qty_1, qty_2, qty_3, becoming destinations 1, 2 and 3) and a stored total
``planned``; production rows are keyed by a timestamp day and the PLU.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comal.functions.text import parse_quantity, name_key, room_rank
from comal.functions.timefmt import report_stamp
from comal.session import bounded_broadcast, global_rank, one_per_key

CHANNELS = ("qty_1", "qty_2", "qty_3")
WKEY = ["day", "plu"]


def production_day(production_wide: DataFrame) -> DataFrame:
    """Legacy production keyed by its timestamp day cast to a date; the
    earliest row wins a collision."""
    dated = production_wide.withColumn("_ts", F.col("day")).withColumn("day", F.to_date("day"))
    first = dated.groupBy(*WKEY).agg(F.min_by(F.struct(*[c for c in dated.columns if c not in WKEY]), "_ts").alias("_r"))
    return first.select(*WKEY, "_r.*").drop("_ts")


def _attrs(products: DataFrame) -> DataFrame:
    return bounded_broadcast(products.select("plu", "name", "room", "package"))


def plan_for_day(plans_wide: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """Plan rows of one day with product attributes (zero totals kept),
    positioned by room (Caliente first), then name."""
    rows = plans_wide.where(F.col("day") == F.lit(day)).join(_attrs(products), "plu", "inner")
    return global_rank(
        rows.select("day", "plu", "name", "room", "package", *CHANNELS, "planned"),
        [room_rank("room").desc(), name_key("name"), F.col("plu")],
    )


def wide_board(
    plans_wide: DataFrame, products: DataFrame, production_wide: DataFrame, day: dt.date,
    room: str | None = None,
) -> DataFrame:
    """Legacy board of one day (optionally one room): plans with a positive
    total, package, channel split, produced (0 if none), times and record id."""
    prod = production_day(production_wide).select(
        *WKEY, F.col("record_id"), "actual", "start_time", "end_time"
    )
    rows = (
        plans_wide.where((F.col("day") == F.lit(day)) & (F.col("planned") > 0))
        .join(_attrs(products), "plu", "inner")
        .join(prod, WKEY, "left")
    )
    if room is not None:
        rows = rows.where(F.col("room") == F.lit(room))
    return rows.select(
        "day", "plu", "name", "room", "package", *CHANNELS, "planned",
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("produced"),
        "start_time", "end_time", "record_id",
    )


def production_sheet(
    plans_wide: DataFrame, products: DataFrame, production_wide: DataFrame, cooks: DataFrame,
    day: dt.date,
) -> DataFrame:
    """Legacy production sheet: plans with a positive total and what was
    recorded; 0 and '' defaults, ids stay null."""
    prod = production_day(production_wide).select(
        *WKEY, "record_id", "actual", "not_produced", "comment", "cook_id"
    )
    cook = bounded_broadcast(cooks.select("cook_id", F.col("name").alias("cook")))
    return (
        plans_wide.where((F.col("day") == F.lit(day)) & (F.col("planned") > 0))
        .join(_attrs(products), "plu", "inner")
        .join(prod, WKEY, "left")
        .join(cook, "cook_id", "left")
        .select(
            "day", "plu", "name", "room", "planned", "record_id",
            F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
            F.coalesce("not_produced", F.lit(0)).cast("bigint").alias("not_produced"),
            F.coalesce("comment", F.lit("")).alias("comment"),
            "cook_id",
            F.coalesce("cook", F.lit("")).alias("cook"),
        )
    )


REPORT_LABELS = [
    ("day", "Fecha"), ("plu", "PLU"), ("name", "Producto"), ("room", "Cuarto"),
    ("qty_1", "Canal 1"), ("qty_2", "Canal 2"), ("qty_3", "Canal 3"), ("planned", "Planificado"),
    ("actual", "Real"), ("not_produced", "No producido"), ("start_time", "Inicio"),
    ("end_time", "Fin"), ("cook", "Cocinero"), ("comment", "Comentario"),
]


def production_report_wide(
    production_wide: DataFrame, products: DataFrame, plans_wide: DataFrame, cooks: DataFrame,
    start: dt.date, end: dt.date,
) -> DataFrame:
    """Production-driven legacy report over [start, end]: unplanned output
    appears with plan 0, unstarted plans do not. Fourteen labelled columns,
    sorted by day, room (Caliente first) and name."""
    prod = production_day(production_wide).where(F.col("day").between(F.lit(start), F.lit(end)))
    plans = plans_wide.where(F.col("day").between(F.lit(start), F.lit(end)))
    cook = bounded_broadcast(cooks.select("cook_id", F.col("name").alias("cook")))
    zero = F.lit(0).cast("bigint")
    rows = (
        prod.join(_attrs(products), "plu", "inner")
        .join(plans.select(*WKEY, *CHANNELS, "planned"), WKEY, "left")
        .join(cook, "cook_id", "left")
        .select(
            "day", "plu", "name", "room",
            *[F.coalesce(c, zero).alias(c) for c in (*CHANNELS, "planned")],
            F.coalesce("actual", zero).alias("actual"),
            F.coalesce("not_produced", zero).alias("not_produced"),
            report_stamp("day", "start_time").alias("start_time"),
            report_stamp("day", "end_time").alias("end_time"),
            F.coalesce("cook", F.lit("")).alias("cook"),
            F.coalesce("comment", F.lit("")).alias("comment"),
        )
        .orderBy("day", room_rank("room").desc(), name_key("name"), "plu")
    )
    return rows.select(*[F.col(c).alias(label) for c, label in REPORT_LABELS])


def daily_summary_wide(
    plans_wide: DataFrame, products: DataFrame, production_wide: DataFrame, day: dt.date | None = None
) -> DataFrame:
    """Per day and product: channel sums, planned, actual and not produced,
    default 0, no positive-total filter."""
    plans = plans_wide if day is None else plans_wide.where(F.col("day") == F.lit(day))
    prod = production_day(production_wide).select(*WKEY, "actual", "not_produced")
    zero = F.lit(0).cast("bigint")
    return (
        plans.join(_attrs(products), "plu", "inner")
        .join(prod, WKEY, "left")
        .groupBy("day", "plu", "name", "room")
        .agg(
            *[F.coalesce(F.sum(c), zero).alias(c) for c in CHANNELS],
            F.coalesce(F.sum("planned"), zero).alias("planned"),
            F.coalesce(F.sum("actual"), zero).alias("actual"),
            F.coalesce(F.sum("not_produced"), zero).alias("not_produced"),
        )
    )


def unpivot_destinations(plans_wide: DataFrame) -> DataFrame:
    """One plan line per channel with a quantity above 0; channel k becomes
    destination k."""
    cells = F.array(*[
        F.struct(F.lit(k + 1).cast("bigint").alias("destination_id"), F.col(c).alias("quantity"))
        for k, c in enumerate(CHANNELS)
    ])
    key = [c for c in plans_wide.columns if c in ("day", "product_id", "plu")]
    return (
        plans_wide.select(*key, F.explode(cells).alias("c"))
        .where(F.col("c.quantity") > 0)
        .select(*key, "c.destination_id", F.col("c.quantity").cast("bigint").alias("quantity"))
    )


def _last_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in changes.columns if c not in keys and c != "seq"]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), "seq").alias("_c")).select(*keys, "_c.*")


def upsert_plans_wide(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes (seq, day, plu, qty_1..3 as text): skip changes whose parsed
    total is 0; the last change per (day, plu) replaces the channels and
    recomputes the stored total."""
    parsed = changes.select("seq", *WKEY, *[parse_quantity(c).alias(c) for c in CHANNELS])
    total = sum((F.col(c) for c in CHANNELS), F.lit(0).cast("bigint"))
    kept = _last_per_key(parsed.where(total > 0), WKEY).withColumn("planned", total)
    c = kept.select(*WKEY, *[F.col(x).alias(f"_n_{x}") for x in (*CHANNELS, "planned")], F.lit(True).alias("_hit"))
    merged = current.join(c, WKEY, "full")
    return merged.select(
        *WKEY,
        *[F.when(F.col("_hit"), F.col(f"_n_{x}")).otherwise(F.col(x)).alias(x) for x in (*CHANNELS, "planned")],
    )


def upsert_plan_total(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes (seq, day, plu, planned): set only the stored total; channels
    keep their values, or 0 on insert."""
    last = _last_per_key(changes.select("seq", *WKEY, "planned"), WKEY).select(
        *WKEY, F.col("planned").alias("_n"), F.lit(True).alias("_hit")
    )
    merged = current.withColumn("_row", F.lit(True)).join(last, WKEY, "full")
    zero = F.lit(0).cast("bigint")
    return merged.select(
        *WKEY,
        *[F.when(F.col("_row").isNull(), zero).otherwise(F.col(c)).alias(c) for c in CHANNELS],
        F.when(F.col("_hit"), F.col("_n")).otherwise(F.col("planned")).alias("planned"),
    )


PRODUCTION_VALUES = ["actual", "not_produced", "comment", "cook_id"]


def upsert_production_wide(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes (seq, day, plu, actual, not_produced, comment, cook_id): the
    last per key replaces those four values, nulls included; times are
    untouched; an absent row is inserted."""
    last = _last_per_key(changes.select("seq", *WKEY, *PRODUCTION_VALUES), WKEY)
    c = last.select(*WKEY, *[F.col(x).alias(f"_n_{x}") for x in PRODUCTION_VALUES], F.lit(True).alias("_hit"))
    merged = current.join(c, WKEY, "full")
    others = [x for x in current.columns if x not in WKEY and x not in PRODUCTION_VALUES]
    return merged.select(
        *WKEY,
        *[F.when(F.col("_hit"), F.col(f"_n_{x}")).otherwise(F.col(x)).alias(x) for x in PRODUCTION_VALUES],
        *others,
    )


def finish_production_wide(current: DataFrame, finishes: DataFrame) -> DataFrame:
    """Finishes (seq, day, plu, end_time): update existing rows only (last
    finish wins); a finish for an absent row is lost."""
    last = _last_per_key(finishes.select("seq", *WKEY, "end_time"), WKEY).select(
        *WKEY, F.col("end_time").alias("_end")
    )
    merged = current.join(last, WKEY, "left")
    return merged.select(
        *[F.coalesce("_end", "end_time").alias("end_time") if c == "end_time" else F.col(c) for c in current.columns]
    )


def migrate_wide_to_long(
    products_wide: DataFrame,
    cooks_wide: DataFrame,
    plans_wide: DataFrame,
    production_wide: DataFrame,
    products: DataFrame,
    cooks: DataFrame,
    plan_lines: DataFrame,
    production: DataFrame,
    production_lines: DataFrame,
) -> dict[str, DataFrame]:
    """Migrate the wide model into the long one; existing rows always win.

    1. products by PLU (new ones get ids after the current maximum);
    2. cooks by name, ignoring case, accents and trailing blanks;
    3. plan headers with a positive total, 4. their channels as lines;
    5. production with the day cast to a date and the cook remapped by name;
    6. the actual of production rows without any line goes to destination 1.
    """
    top_p = products.agg(F.coalesce(F.max("product_id"), F.lit(0))).collect()[0][0]
    new_p = products_wide.join(products.select("plu"), "plu", "left_anti").dropDuplicates(["plu"])
    new_p = global_rank(new_p, [F.col("plu")], "_r").select(
        (F.lit(top_p) + F.col("_r")).cast("bigint").alias("product_id"), "plu", "name", "room", "package"
    )
    products_next = products.unionByName(new_p)

    top_c = cooks.agg(F.coalesce(F.max("cook_id"), F.lit(0))).collect()[0][0]
    known_c = cooks.select(name_key("name").alias("_k"))
    new_c = cooks_wide.withColumn("_k", name_key("name")).join(known_c, "_k", "left_anti")
    new_c = new_c.groupBy("_k").agg(F.min("name").alias("name"))
    new_c = global_rank(new_c.select("name"), [F.col("name")], "_r").select(
        (F.lit(top_c) + F.col("_r")).cast("bigint").alias("cook_id"), "name"
    )
    cooks_next = cooks.unionByName(new_c)

    ids = bounded_broadcast(products_next.select("product_id", "plu"))
    positive = plans_wide.where(F.col("planned") > 0).join(ids, "plu", "inner")
    lines = unpivot_destinations(positive.select("day", "product_id", *CHANNELS))
    plan_next = plan_lines.unionByName(
        lines.join(plan_lines.select("day", "product_id", "destination_id"),
                   ["day", "product_id", "destination_id"], "left_anti")
    )

    wide_cooks = cooks_wide.select(F.col("cook_id").alias("_old"), name_key("name").alias("_k"))
    long_cooks = cooks_next.select(F.col("cook_id").alias("_new"), name_key("name").alias("_k"))
    cook_map = bounded_broadcast(wide_cooks.join(long_cooks, "_k", "inner").select("_old", "_new"))
    prod = production_day(production_wide).join(ids, "plu", "inner")
    prod = prod.join(cook_map, prod["cook_id"] == cook_map["_old"], "left")
    prod = prod.select(
        "day", "product_id", "actual", "not_produced", "comment", F.col("_new").alias("cook_id"),
        "start_time", "end_time", F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    prod_new = prod.join(production.select("day", "product_id"), ["day", "product_id"], "left_anti")
    production_next = production.unionByName(prod_new)

    has_lines = production_lines.select("day", "product_id").distinct()
    orphan = prod_new.where(F.col("actual") > 0).join(has_lines, ["day", "product_id"], "left_anti")
    lines_next = production_lines.unionByName(
        orphan.select("day", "product_id", F.lit(1).cast("bigint").alias("destination_id"),
                      F.col("actual").alias("quantity"))
    )
    return {
        "products": products_next,
        "cooks": cooks_next,
        "plan_lines": plan_next,
        "production": production_next,
        "production_lines": lines_next,
    }
