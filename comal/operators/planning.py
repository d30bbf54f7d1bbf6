"""Looking back on kitchen days to plan the next: what sold on the same
weekdays, when the rooms were busiest, and how plans were revised."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comal.functions.timefmt import local_day, weekday_number
from comal.operators.changes import KEY3
from comal.session import bounded_broadcast

CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Submissions of one plan line that are compared in one task.
SEQ_RANGE = 10_000


def weekly_plan_suggestion(sold: DataFrame, products: DataFrame, last: dt.date, weeks: int = 4) -> DataFrame:
    """For every product and each of the seven days after ``last``: units
    ``sold`` (day, product_id, units) on that weekday in the weeks up to
    ``last``, and their weekly mean rounded up, never below 0."""
    recent = sold.where(F.col("day").between(F.lit(last - dt.timedelta(days=7 * weeks - 1)), F.lit(last)))
    per_weekday = recent.groupBy("product_id", weekday_number("day").alias("_weekday")).agg(F.sum("units").alias("units"))
    coming = F.explode(F.array(*[F.lit(last + dt.timedelta(days=i)) for i in range(1, 8)]))
    days = products.select("product_id", coming.alias("day")).withColumn("_weekday", weekday_number("day"))
    units = F.coalesce("units", F.lit(0).cast("decimal(28,3)")).cast("decimal(28,3)")
    return days.join(per_weekday, ["product_id", "_weekday"], "left").select(
        "day", "product_id", units.alias("sold"),
        F.greatest(F.ceil(units / F.lit(weeks).cast("decimal(4,0)")), F.lit(0)).cast("bigint").alias("suggested"))


def kitchen_peak_load(production: DataFrame, products: DataFrame) -> DataFrame:
    """Per day and room: preparations, the most at the same moment, and when
    that was first reached.

    A preparation runs from its start up to, but not including, its end. Starts
    and ends are netted per second before the running sum, so a day and room
    has at most one row per second of the day there."""
    timed = production.where(F.col("start_time").rlike(CLOCK) & F.col("end_time").rlike(CLOCK) & (F.col("end_time") > F.col("start_time")))
    rooms = bounded_broadcast(products.select("product_id", "room"))
    change = lambda time, by: F.struct(F.col(time).alias("time"), F.lit(by).alias("by"))
    moments = timed.join(rooms, "product_id").select(
        "day", "room", F.explode(F.array(change("start_time", 1), change("end_time", -1))).alias("m"))
    netted = moments.groupBy("day", "room", F.col("m.time").alias("time")).agg(
        F.sum("m.by").alias("by"), F.count_if(F.col("m.by") > 0).alias("started"))
    so_far = Window.partitionBy("day", "room").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    load = netted.withColumn("load", F.sum("by").over(so_far))
    return load.groupBy("day", "room").agg(
        F.sum("started").alias("preparations"), F.max("load").alias("peak"),
        F.min(F.struct(-F.col("load"), "time")).alias("_first")
    ).select("day", "room", "preparations", "peak", F.col("_first.time").alias("peak_start"))


def plan_revisions(entries: DataFrame) -> DataFrame:
    """How each plan line was revised, from its saved ``entries``
    (``changes.plan_entries``): submissions, first and last quantity, changes,
    and changes submitted on the day itself or later.

    Within a submission the last entry counts. Submissions are compared with
    the one before within ranges of ``seq``, then the ranges with each other, so
    that a line revised very often is spread over tasks."""
    late = (local_day("submitted_at") >= F.col("day")).cast("int")
    ranged = (F.col("seq") / SEQ_RANGE).cast("long").alias("_range")
    once = entries.groupBy("seq", *KEY3).agg(
        F.max_by("quantity", "_order").alias("quantity"), F.max(late).alias("late")).withColumn("_range", ranged)

    def compared(rows: DataFrame, keys: list[str], order: str, first: str, last: str) -> DataFrame:
        """``_changed`` where ``first`` differs from the ``last`` before it."""
        before = F.lag(last).over(Window.partitionBy(*keys).orderBy(order))
        return rows.withColumn("_changed", F.coalesce((before != F.col(first)).cast("int"), F.lit(0)))

    ranges = compared(once, [*KEY3, "_range"], "seq", "quantity", "quantity").groupBy(*KEY3, "_range").agg(
        F.count(F.lit(1)).alias("submissions"), F.min_by("quantity", "seq").alias("first"), F.max_by("quantity", "seq").alias("last"),
        F.min_by("late", "seq").alias("late"), F.sum("_changed").alias("changes"), F.sum(F.col("_changed") * F.col("late")).alias("late_changes"))
    return compared(ranges, KEY3, "_range", "first", "last").groupBy(*KEY3).agg(
        F.sum("submissions").alias("submissions"), F.min_by("first", "_range").alias("first_quantity"),
        F.max_by("last", "_range").alias("last_quantity"), F.sum(F.col("changes") + F.col("_changed")).alias("changes"),
        F.sum(F.col("late_changes") + F.col("_changed") * F.col("late")).alias("late_changes"))
