"""Point-of-sale operators: sale lines, extract, KPIs, categories and
kitchen-product sales.

Sale lines are ticket lines joined to every header with the same
(register, number) and to the item with their PLU; lines lacking either drop
and repeated rows stay. Only the header join shuffles, on the well-spread
(register, number) key, and it moves the narrow lines as stored. The item master
(with its names) is a bounded dimension and is broadcast to them afterwards, so
the one PLU that holds a tenth of all lines never concentrates in one shuffle
partition. Aggregates pre-aggregate map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comal.functions.labels import group_thousands, money_label
from comal.functions.money import (
    cost_loaded,
    margin_ratio,
    net_amount,
    net_margin,
    net_unit_cost,
)
from comal.functions.timefmt import english_weekday, hour_of, spanish_weekday, weekday_number
from comal.operators.rules import Rule, category_expr
from comal.session import bounded_broadcast, global_rank

TICKET_KEY = ["register", "number"]
OWN_REGISTERS = (10, 21)
OWN_SHOP = "own shop"
SUPERMARKET = "supermarket"

EXTRACT_COLUMNS = [
    "day", "hour", "weekday", "ticket_id", "product", "department", "line",
    "units", "gross", "net", "unit_cost", "margin", "plu",
]


def item_master(store_items: DataFrame, merch_lines: DataFrame) -> DataFrame:
    """Items with product name, department name, line name and cost.
    A line is identified by (line_id, department_id)."""
    lines = bounded_broadcast(
        merch_lines.dropDuplicates(["line_id", "department_id"]).select(
            "line_id", "department_id", F.col("name").alias("line")
        )
    )
    return store_items.join(lines, ["line_id", "department_id"], "left").select(
        "plu",
        F.col("name").alias("product"),
        F.col("department_name").alias("department"),
        "line",
        "gross_cost",
    )


def sale_lines(
    ticket_lines: DataFrame, tickets: DataFrame, store_items: DataFrame, merch_lines: DataFrame
) -> DataFrame:
    """Receipt lines with their header (day, time) and item attributes."""
    return with_items(with_headers(ticket_lines, tickets), item_master(store_items, merch_lines))


def with_headers(ticket_lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Receipt lines with the day and time of every header that has their
    (register, number)."""
    return ticket_lines.join(tickets.select(*TICKET_KEY, "day", "time"), TICKET_KEY, "inner")


def with_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines with the attributes of their item (bounded broadcast on PLU)."""
    return lines.join(bounded_broadcast(items), "plu", "inner")


def of_department(ticket_lines: DataFrame, store_items: DataFrame, department: str) -> DataFrame:
    """Receipt lines of one department's items."""
    plus = store_items.where(F.col("department_name") == F.lit(department)).select("plu")
    return ticket_lines.join(bounded_broadcast(plus), "plu", "left_semi")


def ticket_id(register: Column | str = "register", number: Column | str = "number") -> Column:
    """'register-number'; null when either part is null."""
    r = F.col(register) if isinstance(register, str) else register
    n = F.col(number) if isinstance(number, str) else number
    return F.concat(r.cast("string"), F.lit("-"), n.cast("string"))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add net, unit cost and margin (cents, halves away from zero)."""
    return lines.select(
        "*",
        net_amount("gross").alias("net"),
        net_unit_cost("gross_cost").alias("unit_cost"),
        net_margin("gross", "gross_cost", "units").alias("margin"),
    )


def extract_columns(lines: DataFrame) -> DataFrame:
    """The 13 extract columns from sale lines."""
    return with_amounts(lines).select(
        "day",
        hour_of("time").alias("hour"),
        english_weekday("day").alias("weekday"),
        ticket_id().alias("ticket_id"),
        "product",
        "department",
        "line",
        "units",
        "gross",
        "net",
        "unit_cost",
        "margin",
        "plu",
        "time",
    )


def pos_sales_extract(
    lines: DataFrame,
    start: dt.date,
    end: dt.date,
    department: str = "COCINA CENTRAL",
    excluded_registers: tuple[int, ...] = OWN_REGISTERS,
) -> DataFrame:
    """Sale lines of one department in [start, end], registers not excluded,
    ordered by day and full time of sale."""
    kept = lines.where(
        ~F.col("register").isin(list(excluded_registers))
        & (F.col("department") == F.lit(department))
        & F.col("day").between(F.lit(start), F.lit(end))
    )
    return extract_columns(kept).orderBy("day", "time").select(*EXTRACT_COLUMNS)


def venue(register: Column | str = "register", own: tuple[int, ...] = OWN_REGISTERS) -> Column:
    r = F.col(register) if isinstance(register, str) else register
    return F.when(r.isin(list(own)), F.lit(OWN_SHOP)).otherwise(F.lit(SUPERMARKET))


def venue_from_ticket(ticket: Column | str, own: tuple[int, ...] = OWN_REGISTERS) -> Column:
    """Venue from a ticket id's text before the first '-' (null is the
    supermarket)."""
    t = F.col(ticket) if isinstance(ticket, str) else ticket
    prefix = F.substring_index(t, "-", 1)
    return F.when(
        F.coalesce(prefix.isin([str(r) for r in own]), F.lit(False)), F.lit(OWN_SHOP)
    ).otherwise(F.lit(SUPERMARKET))


def venue_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(venue().alias("venue")).agg(F.count(F.lit(1)).alias("rows"))


def sales_kpis(lines: DataFrame) -> DataFrame:
    """Total net, gross and margin; distinct tickets; mean net per ticket.
    Tickets are pre-aggregated by (register, number) first."""
    per_ticket = with_amounts(lines).groupBy(*TICKET_KEY).agg(
        F.sum("net").alias("net"), F.sum("gross").alias("gross"), F.sum("margin").alias("margin")
    )
    return per_ticket.agg(
        F.sum("net").cast("decimal(28,2)").alias("total_net"),
        F.sum("gross").cast("decimal(28,2)").alias("total_gross"),
        F.sum("margin").cast("decimal(28,2)").alias("total_margin"),
        F.count(F.lit(1)).alias("tickets"),
        F.avg(F.col("net").cast("double")).alias("mean_ticket_net"),
    )


def sold_plus(ticket_lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct PLUs having at least one line with a header."""
    headed = ticket_lines.select(*TICKET_KEY, "plu").join(
        tickets.select(*TICKET_KEY), TICKET_KEY, "left_semi"
    )
    return headed.select("plu").distinct()


def product_master(
    ticket_lines: DataFrame, tickets: DataFrame, store_items: DataFrame, merch_lines: DataFrame
) -> DataFrame:
    """Distinct (product, department, line) among sale lines. Computed from
    the sold PLUs, so the wide sale rows are never materialised."""
    return sold_combinations(item_master(store_items, merch_lines), sold_plus(ticket_lines, tickets))


def sold_combinations(items: DataFrame, sold: DataFrame) -> DataFrame:
    """Distinct (product, department, line) of the items whose PLU was sold.
    Both sides are small once ``sold`` is aggregated; adaptive execution
    picks the join from their measured sizes."""
    return items.join(sold, "plu", "left_semi").select("product", "department", "line").distinct()


def _nulls_last_pair() -> Column:
    return F.struct(
        F.col("department").isNull(), F.col("department"), F.col("line").isNull(), F.col("line")
    )


def master_conflicts(master: DataFrame) -> DataFrame:
    """Product names under more than one (department, line) pair, with the
    lowest pair (text order, nulls last)."""
    pairs = master.where(F.col("product").isNotNull()).select("product", "department", "line").distinct()
    return (
        pairs.groupBy("product")
        .agg(F.count(F.lit(1)).alias("pairs"), F.min(_nulls_last_pair()).alias("_low"))
        .where(F.col("pairs") > 1)
        .select("product", "pairs", F.col("_low.department").alias("department"),
                F.col("_low.line").alias("line"))
    )


def category_lookup(master: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One category per product name: that of its lowest (department, line)
    pair, nulls last."""
    return (
        master.where(F.col("product").isNotNull())
        .withColumn("category", category_expr("product", "department", "line", rules))
        .groupBy("product")
        .agg(F.min_by("category", _nulls_last_pair()).alias("category"))
    )


def categorized_items(items: DataFrame, sold: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The item master with each item's category: the lookup value of its
    product name over the sold combinations, else its department.

    A sale line's product name is its item's name, so attaching this table
    by PLU gives every line the same category as a lookup by name, while the
    only per-line join stays the item broadcast."""
    lookup = category_lookup(sold_combinations(items, sold), rules).withColumnRenamed("category", "_cat")
    # Both sides are dimension-sized; adaptive execution sizes the join.
    return items.join(lookup, "product", "left").withColumn(
        "category", F.coalesce("_cat", "department")
    ).drop("_cat")


def attach_category(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace any category on the lines by the lookup on product name,
    falling back to the line's department. Never adds or drops lines."""
    base = lines.drop("category") if "category" in lines.columns else lines
    return base.join(bounded_broadcast(lookup.withColumnRenamed("category", "_cat")), "product", "left") \
        .withColumn("category", F.coalesce("_cat", "department")).drop("_cat")


def bi_export(lines: DataFrame) -> DataFrame:
    """All sale lines (carrying their category) enriched with venue, margin
    ratio, cost flag and Spanish weekday."""
    enriched = with_amounts(lines).select(
        "day", hour_of("time").alias("hour"), ticket_id().alias("ticket_id"), "product",
        "department", "line", "units", "gross", "net", "unit_cost", "margin", "plu", "category",
    )
    return enriched.select(
        "day",
        "hour",
        spanish_weekday("day").alias("weekday"),
        "ticket_id",
        "product",
        "department",
        "line",
        "units",
        "gross",
        "net",
        "unit_cost",
        "margin",
        "plu",
        venue_from_ticket("ticket_id").alias("venue"),
        margin_ratio("margin", "net").alias("margin_pct"),
        cost_loaded("unit_cost").alias("cost_loaded"),
        "category",
        weekday_number("day").alias("weekday_num"),
    )


def top_categories(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n categories with most sale lines (ties by name), ranked 1..n.
    ``lines`` carry their category; counts pre-aggregate map-side."""
    counted = (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = counted.orderBy(F.desc("rows"), F.asc("category")).limit(n)
    # At most n rows reach this window.
    order = Window.orderBy(F.desc("rows"), F.asc("category"))
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "category", F.col("rows").cast("bigint").alias("rows"))


def kitchen_sales(lines: DataFrame, products: DataFrame, by: list[str]) -> DataFrame:
    """Units of sale lines whose PLU equals a kitchen product's PLU exactly
    (as text), summed by ``by`` (columns of the product or of the line).
    Lines are pre-aggregated per PLU (and ``by`` line columns) first."""
    line_keys = [c for c in by if c in ("day",)]
    per_plu = lines.groupBy("plu", *line_keys).agg(F.sum("units").alias("units"))
    items = bounded_broadcast(products.select("product_id", "plu", "name", "room"))
    return per_plu.join(items, "plu", "inner").groupBy(*by).agg(
        F.sum("units").cast("decimal(28,3)").alias("units")
    )


def units_by_dish(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (room, kitchen dish name), ranked by room, units descending,
    then name."""
    per_dish = kitchen_sales(lines, products, ["room", "name"])
    return global_rank(
        per_dish, [F.asc("room"), F.desc("units"), F.asc("name")], "rank"
    ).select("room", "name", "units", "rank")


def produced_vs_sold(lines: DataFrame, production: DataFrame, products: DataFrame) -> DataFrame:
    """Per (day, product) with production or matching sales that day:
    produced, sold and the gap."""
    sold = kitchen_sales(lines, products, ["day", "product_id"]).withColumnRenamed("units", "sold")
    made = production.groupBy("day", "product_id").agg(F.max("actual").alias("produced"))
    plus = bounded_broadcast(products.select("product_id", "plu"))
    zero3 = F.lit(0).cast("decimal(28,3)")
    return (
        made.join(sold, ["day", "product_id"], "full")
        .join(plus, "product_id", "left")
        .select(
            "day",
            "product_id",
            "plu",
            F.coalesce("produced", F.lit(0)).cast("bigint").alias("produced"),
            F.coalesce("sold", zero3).cast("decimal(28,3)").alias("sold"),
            (F.coalesce("produced", F.lit(0)).cast("decimal(28,3)") - F.coalesce("sold", zero3))
            .cast("decimal(30,3)")
            .alias("gap"),
        )
    )


def reused_ticket_numbers(tickets: DataFrame, ticket_lines: DataFrame) -> DataFrame:
    """(register, number) pairs used on two or more distinct days, with the
    number of ticket lines carrying them."""
    reused = (
        tickets.groupBy(*TICKET_KEY)
        .agg(
            F.count_distinct("day").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("days") >= 2)
    )
    lines = (
        ticket_lines.select(*TICKET_KEY)
        .join(reused.select(*TICKET_KEY), TICKET_KEY, "left_semi")
        .groupBy(*TICKET_KEY)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return reused.join(lines, TICKET_KEY, "left").select(
        *TICKET_KEY, "days", "first_day", "last_day",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def approx_daily_tickets(tickets: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct receipts per day from a mergeable HLL sketch (exact for small
    counts, about 1% relative error for large ones)."""
    key = F.concat_ws("-", F.col("register").cast("string"), F.col("number").cast("string"))
    return tickets.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("bigint").alias("tickets")
    )


def formatted_kpis(kpis: DataFrame) -> DataFrame:
    """One (metric, text) row per headline figure, with thousands separators."""
    rows = [
        F.struct(F.lit(m).alias("metric"), money_label(m).alias("text"))
        for m in ("total_net", "total_gross", "total_margin", "mean_ticket_net")
    ]
    rows.append(F.struct(F.lit("tickets").alias("metric"), group_thousands("tickets").alias("text")))
    return kpis.select(F.explode(F.array(*rows)).alias("r")).select("r.metric", "r.text")


def category_sales_summary(lines: DataFrame) -> DataFrame:
    """Per venue and category (lines carrying their category): sale lines,
    units, net, margin and margin over net (0 when net is 0). Sums are
    pre-aggregated map-side, so a hot product never reaches one task whole."""
    per = with_amounts(lines).groupBy(venue().alias("venue"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").cast("decimal(28,3)").alias("units"),
        F.sum("net").cast("decimal(28,2)").alias("net"),
        F.sum("margin").cast("decimal(28,2)").alias("margin"),
    )
    return per.withColumn("margin_pct", margin_ratio("margin", "net"))


def weekday_sales_profile(lines: DataFrame) -> DataFrame:
    """Per venue and weekday (Monday = 1, Spanish name): distinct receipts,
    net sales and mean net per receipt. Receipts are summed per
    (register, number) within the weekday first."""
    per_ticket = with_amounts(lines).groupBy(
        venue().alias("venue"), weekday_number("day").alias("weekday_num"), *TICKET_KEY
    ).agg(F.sum("net").alias("net"))
    names = F.element_at(
        F.array(*[F.lit(n) for n in ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")]),
        F.col("weekday_num"),
    )
    return per_ticket.groupBy("venue", "weekday_num").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("net").cast("decimal(28,2)").alias("net"),
        F.avg(F.col("net").cast("double")).alias("mean_ticket_net"),
    ).select("venue", "weekday_num", names.alias("weekday"), "tickets", "net", "mean_ticket_net")
