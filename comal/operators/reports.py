"""Production-driven range reports: one labelled row per production record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.functions.money import net_amount
from comal.functions.text import name_key, room_rank
from comal.functions.timefmt import report_stamp
from comal.operators.kitchen import KEY2, destination_pivot, production_by_key
from comal.session import bounded_broadcast
from comal.sources.files import delimited_labels, read_text_columns, write_delimited


def production_range_report(
    production: DataFrame,
    facts: DataFrame,
    products: DataFrame,
    cooks: DataFrame,
    ids: list[int],
) -> DataFrame:
    """Every production row (already restricted to the range): product
    attributes, plan and actual per active destination, planned over all
    destinations, accounted (actual + not produced), report-formatted times,
    cook name and comment. Plans never started are absent; unplanned output
    shows plan 0. Rows sorted by day, room (cold first) and name."""
    pivot = destination_pivot(facts, ids, F.sum("planned").alias("planned"))
    prod = production_by_key(
        production, "actual", "not_produced", "comment", "cook_id", "start_time", "end_time"
    )
    items = bounded_broadcast(products.select("product_id", "plu", "name", "room", "package"))
    cook_names = bounded_broadcast(cooks.select("cook_id", F.col("name").alias("cook")))
    zero = F.lit(0).cast("bigint")
    per_dest = [
        F.coalesce(F.col(f"{p}{d}"), zero).alias(f"{p}{d}") for p in ("plan_", "real_") for d in ids
    ]
    report = (
        prod.join(pivot, KEY2, "left")
        .join(items, "product_id", "left")
        .join(cook_names, "cook_id", "left")
    )
    return report.select(
        "day",
        "plu",
        "name",
        "room",
        F.coalesce("package", F.lit("")).alias("package"),
        *per_dest,
        F.coalesce("planned", zero).cast("bigint").alias("planned"),
        (F.col("actual") + F.col("not_produced")).cast("bigint").alias("accounted"),
        F.col("actual").cast("bigint").alias("actual"),
        F.col("not_produced").cast("bigint").alias("not_produced"),
        report_stamp("day", "start_time").alias("start_time"),
        report_stamp("day", "end_time").alias("end_time"),
        F.coalesce("cook", F.lit("")).alias("cook"),
        F.col("comment"),
    ).orderBy(*report_order())


def report_order() -> list:
    """By day, then room (cold first), then name."""
    return [F.col("day"), room_rank("room"), name_key("name"), F.col("plu")]


def write_by_day(report: DataFrame, path: str) -> DataFrame:
    """Write a report as one folder per day and return it as written. The
    report's own order leads with day, so each day's files keep its row order.

    An empty report still writes an (empty) dataset with its schema."""
    report.write.partitionBy("day").parquet(path)

    def written() -> DataFrame:
        return report.sparkSession.read.schema(report.schema).parquet(path)

    if written().isEmpty():
        # No day, no folder: one empty file carries the columns instead.
        report.limit(0).coalesce(1).write.mode("overwrite").parquet(path)
    return written().select(*report.columns).orderBy(*report_order())


def monthly_kitchen_report(
    plan_lines: DataFrame,
    production: DataFrame,
    production_lines: DataFrame,
    products: DataFrame,
    store_items: DataFrame,
    destinations: DataFrame,
) -> DataFrame:
    """Per month and room: planned, actual and not produced, the net cost of
    what was not produced, and the quantity shipped to each destination.

    The three tables are stacked and summed per destination before anything is
    shuffled; rows of unknown products are left out."""
    costs = store_items.select("plu", "gross_cost")
    items = bounded_broadcast(products.select("product_id", "plu", "room").join(costs, "plu", "left"))
    amounts = ("planned", "actual", "not_produced", "shipped")

    def part(df: DataFrame, destination: str | None = None, **given: str) -> DataFrame:
        to = F.col(destination) if destination else F.lit(None).cast("bigint")
        sums = [(F.col(given[a]) if a in given else F.lit(0)).cast("bigint").alias(a) for a in amounts]
        return df.select("day", "product_id", to.alias("destination_id"), *sums)

    rows = part(plan_lines, planned="quantity").unionByName(
        part(production, actual="actual", not_produced="not_produced")
    ).unionByName(part(production_lines, "destination_id", shipped="quantity"))
    cost = F.col("not_produced") * F.coalesce("gross_cost", F.lit(0).cast("decimal(18,2)"))
    sums = rows.join(items, "product_id").groupBy(F.trunc("day", "month").alias("month"), "room", "destination_id").agg(
        *[F.sum(a).alias(a) for a in amounts], F.sum(cost).alias("cost"))
    names = bounded_broadcast(destinations.select("destination_id", F.col("name").alias("destination")))
    shipment = F.when(F.col("destination_id").isNotNull(), F.struct("destination_id", "destination", F.col("shipped").alias("quantity")))
    return sums.join(names, "destination_id", "left").groupBy("month", "room").agg(
        *[F.sum(a).alias(a) for a in amounts[:3]], net_amount(F.sum("cost")).cast("decimal(28,2)").alias("not_produced_cost"),
        F.sort_array(F.collect_list(shipment)).alias("shipments"))


# Labels of the report's columns in files for people.
LABELS = {"day": "Fecha", "plu": "PLU", "name": "Producto", "room": "Cuarto", "package": "Envase"}
TOTAL_LABELS = {"planned": "Total Planificado", "actual": "Total Real", "not_produced": "No Producido",
                "start_time": "Hora Inicio", "end_time": "Hora Fin", "cook": "Cocinero", "comment": "Comentarios"}


def destination_labels(names: dict[int, str]) -> dict[str, str]:
    """Labels of the plan and actual columns of the destinations ``names``
    (id, name), by id. Destinations that share a name get their id added."""
    plain = [str(n).strip().lower() for n in names.values()]
    named = {d: str(n) if plain.count(str(n).strip().lower()) == 1 else f"{n} ({d})" for d, n in sorted(names.items())}
    return {f"{column}_{d}": f"{label} {n}" for column, label in (("plan", "Plan"), ("real", "Real")) for d, n in named.items()}


def write_labelled(report: DataFrame, names: dict[int, str], path: str) -> None:
    """Write a range report as ';'-separated text files for spreadsheets, each
    with a line of labels. Missing values are empty text."""
    labels = LABELS | destination_labels(names) | TOTAL_LABELS
    text = report.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(label) for c, label in labels.items()])
    write_delimited(text, path, decimal_comma=False, bom=False)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """A report written by ``write_labelled``, all values text: the columns of
    the destinations as ``destinations``, an array of (label, value) in file
    order, the others under their names."""
    labels = delimited_labels(spark, path)
    first, last = len(LABELS), len(labels) - len(TOTAL_LABELS)
    rows = read_text_columns(spark, path, len(labels))
    value = lambda i: F.coalesce(F.col(rows.columns[i]), F.lit(""))
    split = [F.struct(F.lit(labels[i]).alias("label"), value(i).alias("value")) for i in range(first, last)]
    none = F.array().cast("array<struct<label:string,value:string>>")
    return rows.select(
        *[value(i).alias(c) for i, c in enumerate(LABELS)],
        (F.array(*split) if split else none).alias("destinations"),
        *[value(last + i).alias(c) for i, c in enumerate(TOTAL_LABELS)])
