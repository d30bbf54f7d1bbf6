"""Kitchen plan-versus-actual operators over the long (per-destination) model.

Plan lines and production lines are unioned and shuffled once by
(day, product_id); every per-line, per-product and pivoted view below is
computed from that one partitioning, so joins with the production headers on
(day, product_id) need no second exchange of the line data.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.functions.labels import production_status, whole_percent
from comal.functions.text import name_key, room_rank
from comal.session import bounded_broadcast, global_rank, one_per_key

KEY2 = ["day", "product_id"]
KEY3 = ["day", "product_id", "destination_id"]
ROOMS = ("Frío", "Caliente")
ISO_DAY = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")


class RangeError(ValueError):
    """A date range that is not ISO formatted or runs backwards."""


def parse_range(start: str, end: str | None = None) -> tuple[dt.date, dt.date]:
    """Validate an inclusive ISO (YYYY-MM-DD) range; ``end`` defaults to start."""
    end = start if end is None else end
    try:
        if not (isinstance(start, str) and isinstance(end, str)):
            raise ValueError
        if not (ISO_DAY.fullmatch(start) and ISO_DAY.fullmatch(end)):
            raise ValueError
        lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    except ValueError as exc:
        raise RangeError(f"dates must be YYYY-MM-DD: {start!r}, {end!r}") from exc
    if lo > hi:
        raise RangeError(f"start {start} is after end {end}")
    return lo, hi


def filter_days(df: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep rows with start <= day <= end (inclusive); no bounds keeps all.
    The predicate is on the bare column, so it reaches the Parquet scan."""
    if start is None and end is None:
        return df
    lo, hi = parse_range(start if start is not None else end, end)
    return df.where(F.col("day").between(F.lit(lo), F.lit(hi)))


def active_destination_ids(destinations: DataFrame) -> list[int]:
    """Ids of active destinations, ascending. The destinations dimension is
    small and fixed; its ids name the pivoted report columns."""
    rows = destinations.where(F.col("active")).select("destination_id").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def line_facts(plan_lines: DataFrame, production_lines: DataFrame | None = None) -> DataFrame:
    """One row per (day, product_id, destination_id) found in either table:
    planned = sum of its plan rows (null without any), actual = sum of its
    production rows (null without any). Partitioned by (day, product_id).
    Jobs that show plans only leave the production lines out."""
    nul = F.lit(None).cast("bigint")
    lines = plan_lines.select(*KEY3, F.col("quantity").alias("_plan"), nul.alias("_real"))
    if production_lines is not None:
        lines = lines.unionByName(production_lines.select(*KEY3, nul.alias("_plan"), F.col("quantity").alias("_real")))
    return (
        lines.repartition(*KEY2)
        .groupBy(*KEY3)
        .agg(F.sum("_plan").alias("planned"), F.sum("_real").alias("actual"))
    )


def _destination_names(destinations: DataFrame) -> DataFrame:
    return bounded_broadcast(
        destinations.select("destination_id", F.col("name").alias("destination"), "active")
    )


def destination_plan_vs_actual(facts: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per plan line: destination name and flag, planned, actual (0 if none).
    Zero lines and inactive destinations stay; unplanned lines are absent."""
    return (
        facts.where(F.col("planned").isNotNull())
        .join(_destination_names(destinations), "destination_id", "left")
        .select(
            *KEY3,
            "destination",
            "active",
            "planned",
            F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
        )
    )


def plan_headers(facts: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per planned (day, product_id): planned total over all lines, the lines
    with plan and actual (``destinations``) and the positive plan lines
    (``lines``), both ordered by destination id. Each list holds at most one
    entry per destination."""
    lines = destination_plan_vs_actual(facts, destinations)
    entry = F.struct("destination_id", "destination", "planned", "actual")
    positive = F.when(
        F.col("planned") > 0,
        F.struct("destination_id", "destination", F.col("planned").alias("quantity")),
    )
    return lines.groupBy(*KEY2).agg(
        F.sum("planned").alias("planned"),
        F.sort_array(F.collect_list(entry)).alias("destinations"),
        F.sort_array(F.collect_list(positive)).alias("lines"),
    )


def production_by_key(production: DataFrame, *columns: str) -> DataFrame:
    """Production headers with the given columns, one per (day, product_id)."""
    cols = columns or tuple(c for c in production.columns if c not in KEY2)
    return one_per_key(production.select(*KEY2, *cols), KEY2)


def _products(products: DataFrame) -> DataFrame:
    return bounded_broadcast(products.select("product_id", "plu", "name", "room", "package"))


def daily_plan_vs_actual(
    headers: DataFrame, production: DataFrame, products: DataFrame, cooks: DataFrame
) -> DataFrame:
    """Per (day, product) planned above 0: totals, times, cook, comment and the
    per-destination breakdown. Unplanned production does not appear."""
    prod = production_by_key(
        production, "actual", "not_produced", "start_time", "end_time", "cook_id", "comment"
    )
    cook_names = bounded_broadcast(cooks.select("cook_id", F.col("name").alias("cook")))
    return (
        headers.where(F.col("planned") > 0)
        .join(prod, KEY2, "left")
        .join(cook_names, "cook_id", "left")
        .join(_products(products), "product_id", "left")
        .select(
            *KEY2,
            "plu",
            "name",
            "room",
            "package",
            F.col("planned").cast("bigint").alias("planned"),
            F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
            F.coalesce("not_produced", F.lit(0)).cast("bigint").alias("not_produced"),
            "start_time",
            "end_time",
            F.coalesce("cook", F.lit("")).alias("cook"),
            F.coalesce("comment", F.lit("")).alias("comment"),
            "destinations",
        )
    )


def kitchen_board(
    headers: DataFrame, production: DataFrame, products: DataFrame, room: str | None = None, by_day: bool = False
) -> DataFrame:
    """Board rows: planned products (total above 0, inactive destinations
    included) with produced quantity, times, status and positive lines.

    ``by_day`` brings the rows of each day together, to be written by day. That
    happens before they get their names, so that names don't move."""
    prod = production_by_key(production, "actual", "start_time", "end_time")
    board = headers.where(F.col("planned") > 0).select(*KEY2, "planned", "lines").join(prod, KEY2, "left")
    if by_day:
        board = board.hint("rebalance", F.col("day"))
    board = board.join(_products(products), "product_id", "left")
    if room is not None:
        board = board.where(F.col("room") == F.lit(room))
    return board.select(
        *KEY2,
        "plu",
        "name",
        "room",
        "package",
        F.col("planned").cast("bigint").alias("planned"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("produced"),
        "start_time",
        "end_time",
        production_status("start_time", "end_time").alias("status"),
        "lines",
    )


def board_progress(board: DataFrame) -> DataFrame:
    """Produced and planned totals with a whole percentage per (day, room),
    plus one row per day (room null) covering both rooms."""
    rolled = (
        board.rollup("day", "room")
        .agg(
            F.sum("produced").alias("produced"),
            F.sum("planned").alias("planned"),
            F.grouping("room").alias("_all"),
            F.grouping("day").alias("_g"),
        )
        .where((F.col("_g") == 0) & ((F.col("_all") == 1) | F.col("room").isNotNull()))
    )
    return rolled.select(
        "day",
        F.when(F.col("_all") == 0, F.col("room")).alias("room"),
        F.col("produced").cast("bigint").alias("produced"),
        F.col("planned").cast("bigint").alias("planned"),
        whole_percent("produced", "planned").alias("pct"),
    )


def summary_with_totals(summary: DataFrame) -> DataFrame:
    """Daily summary rows, plus per-(day, destination) totals of the nested
    entries and one grand total per day. All come from one pass: each summary
    row contributes its own row, its entries and its share of the total."""
    nul = F.lit(None).cast("bigint")

    def part(kind: int, product: Column, destination: Column, *amounts: Column) -> Column:
        named = [a.cast("bigint").alias(c) for a, c in zip(amounts, ("planned", "actual", "not_produced"))]
        return F.struct(F.lit(kind).alias("kind"), product.alias("product_id"), destination.alias("destination_id"), *named)

    own = [F.col(c) for c in ("planned", "actual", "not_produced")]
    entries = F.transform("destinations", lambda d: part(1, nul, d["destination_id"], d["planned"], d["actual"], nul))
    parts = F.concat(F.array(part(0, F.col("product_id"), nul, *own), part(2, nul, nul, *own)), entries)
    return summary.select("day", F.explode(parts).alias("p")).groupBy(
        "day", "p.kind", "p.product_id", "p.destination_id"
    ).agg(*[F.sum(f"p.{c}").alias(c) for c in ("planned", "actual", "not_produced")]).drop("kind")


def _pivot_columns(ids: list[int], value: str, prefix: str) -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(F.col("destination_id") == d, F.col(value))), F.lit(0))
        .cast("bigint")
        .alias(f"{prefix}{d}")
        for d in ids
    ]


def destination_pivot(facts: DataFrame, ids: list[int], *totals: Column) -> DataFrame:
    """One row per (day, product_id) in either line table; plan_d and real_d
    per active destination id d (0 when absent), and any ``totals``."""
    return facts.groupBy(*KEY2).agg(
        *_pivot_columns(ids, "planned", "plan_"), *_pivot_columns(ids, "actual", "real_"), *totals
    )


def plan_grid_totals(plan_lines: DataFrame, ids: list[int]) -> DataFrame:
    """Per day with a line to an active destination: quantity per active
    destination (0 if none), and a total row (destination null) with the
    number of products whose active total is above 0."""
    active = plan_lines.where(F.col("destination_id").isin(ids))
    per_product = active.groupBy(*KEY2).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("destination_id") == d, F.col("quantity"))), F.lit(0))
            .alias(f"q{d}")
            for d in ids
        ]
    )
    total = sum((F.col(f"q{d}") for d in ids), F.lit(0))
    per_day = per_product.groupBy("day").agg(
        *[F.sum(f"q{d}").alias(f"q{d}") for d in ids],
        F.sum(total).alias("q_all"),
        F.count_if(total > 0).alias("products_planned"),
    )
    rows = [
        F.struct(F.lit(d).cast("bigint").alias("destination_id"), F.col(f"q{d}").alias("quantity"),
                 F.lit(None).cast("bigint").alias("products_planned"))
        for d in ids
    ]
    rows.append(
        F.struct(F.lit(None).cast("bigint").alias("destination_id"), F.col("q_all").alias("quantity"),
                 F.col("products_planned").alias("products_planned"))
    )
    return per_day.select("day", F.explode(F.array(*rows)).alias("r")).select(
        "day",
        F.col("r.destination_id").alias("destination_id"),
        F.col("r.quantity").cast("bigint").alias("quantity"),
        F.col("r.products_planned").cast("bigint").alias("products_planned"),
    )


def plan_grid(products: DataFrame, plan_lines: DataFrame, ids: list[int], day: dt.date) -> DataFrame:
    """Every product against every active destination for one day: the
    planned quantity or 0, the product's active total and its position
    (room 'Caliente' first, then name ignoring case and accents)."""
    day_lines = plan_lines.where(F.col("day") == F.lit(day))
    per_product = day_lines.where(F.col("destination_id").isin(ids)).groupBy("product_id").agg(
        *[F.sum(F.when(F.col("destination_id") == d, F.col("quantity"))).alias(f"q{d}") for d in ids]
    )
    ranked = global_rank(
        products.select("product_id", "room", "name"),
        [room_rank("room", tuple(reversed(ROOMS))), name_key("name"), F.col("product_id")],
    )
    grid = ranked.join(per_product, "product_id", "left")
    qty = {d: F.coalesce(F.col(f"q{d}"), F.lit(0)).cast("bigint") for d in ids}
    total = sum(qty.values(), F.lit(0).cast("bigint"))
    cells = F.array(
        *[F.struct(F.lit(d).cast("bigint").alias("destination_id"), qty[d].alias("quantity")) for d in ids]
    )
    return grid.select(
        F.lit(day).alias("day"),
        "product_id",
        F.explode(cells).alias("c"),
        total.alias("product_total"),
        "position",
    ).select("day", "product_id", "c.destination_id", "c.quantity", "product_total", "position")


def production_completion(facts: DataFrame, production: DataFrame) -> DataFrame:
    """Per (day, product) with production lines: actual from the lines,
    planned, suggested shortfall max(0, planned - actual), and the
    not-produced figure (recorded one once finished, else the shortfall)."""
    per_product = facts.groupBy(*KEY2).agg(
        F.sum("actual").alias("actual"),
        F.coalesce(F.sum("planned"), F.lit(0)).alias("planned"),
        F.count("actual").alias("_lines"),
    ).where(F.col("_lines") > 0)
    prod = production_by_key(production, "not_produced", "end_time")
    shortfall = F.greatest(F.lit(0), F.col("planned") - F.col("actual"))
    return per_product.join(prod, KEY2, "left").select(
        *KEY2,
        F.col("actual").cast("bigint").alias("actual"),
        F.col("planned").cast("bigint").alias("planned"),
        shortfall.cast("bigint").alias("shortfall"),
        F.when(F.col("end_time").isNotNull(), F.col("not_produced"))
        .otherwise(shortfall)
        .cast("bigint")
        .alias("not_produced"),
        (F.col("actual") > F.col("planned")).alias("over_plan"),
    )


def restrict_to_keys(details: DataFrame, headers: DataFrame, keys: list[str]) -> DataFrame:
    """Detail rows whose header key is among ``headers`` (a semi join: the
    selected keys never travel to the driver as an IN list)."""
    return details.join(headers.select(*keys).distinct(), keys, "left_semi")
