"""Receipt analysis: products bought together, and why the till's turnover and
the sales extract's differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comal.operators.sales import TICKET_KEY
from comal.session import bounded_broadcast, materialize

AMOUNT = "decimal(28,2)"


def baskets(ticket_lines: DataFrame) -> DataFrame:
    """One row per receipt with its different PLUs in text order (``plus``).
    Only lines with units above 0 count. A receipt holds at most as many PLUs
    as there are products, however many lines it has."""
    bought = ticket_lines.where((F.col("units") > 0) & F.col("plu").isNotNull())
    return bought.groupBy(*TICKET_KEY).agg(F.sort_array(F.collect_set("plu")).alias("plus")).select("plus")


def bought_together(held: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of PLUs found together on at least ``least`` of the baskets
    ``held``: receipts with both, with each, and the lift over chance.

    Baskets are written once; counts per product and per pair then need no
    more than their own aggregation. Pairs are made one basket entry at a time,
    so that a long receipt does not have to fit in memory as pairs."""
    held = materialize(held, "baskets")
    receipts = held.count()
    each = held.select(F.explode("plus").alias("plu")).groupBy("plu").agg(F.count(F.lit(1)).alias("n"))
    each = materialize(each.where(F.col("n") >= least), "product-receipts")
    first = held.where(F.size("plus") > 1).select("plus", F.posexplode("plus").alias("at", "plu_a"))
    pairs = first.select("plu_a", F.explode(F.slice("plus", F.col("at") + 2, F.size("plus"))).alias("plu_b"))
    both = pairs.groupBy("plu_a", "plu_b").agg(F.count(F.lit(1)).alias("receipts")).where(F.col("receipts") >= least)
    for side in "ab":
        both = both.join(bounded_broadcast(each.select(F.col("plu").alias(f"plu_{side}"), F.col("n").alias(f"receipts_{side}"))), f"plu_{side}")
    chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    lift = F.col("receipts").cast("double") * F.lit(receipts) / chance
    return both.select("plu_a", "plu_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))


def sales_reconciliation(ticket_lines: DataFrame, tickets: DataFrame, store_items: DataFrame) -> DataFrame:
    """Per register, the steps from the till's gross to the extract's:
    lines without a header drop, then lines of unknown items; lines whose
    receipt has several headers count once for each.

    Lines are summed per receipt before they meet their headers, so one narrow
    row per receipt is shuffled."""
    known = bounded_broadcast(store_items.select("plu").distinct().withColumn("_known", F.lit(True)))
    per_receipt = ticket_lines.select(*TICKET_KEY, "plu", "gross").join(known, "plu", "left").groupBy(*TICKET_KEY).agg(
        F.sum("gross").alias("_all"), F.sum(F.when(F.col("_known"), F.col("gross"))).alias("_items"))
    headers = tickets.groupBy(*TICKET_KEY).agg(F.count(F.lit(1)).alias("_headers"))
    none = F.lit(0).cast(AMOUNT)
    every, items = F.col("_all").cast(AMOUNT), F.coalesce(F.col("_items").cast(AMOUNT), none)
    headed = F.col("_headers").isNotNull()
    again = (items * (F.col("_headers") - 1).cast("decimal(10,0)")).cast(AMOUNT)
    parts = {
        "till_gross": every,
        "no_header": F.when(headed, none).otherwise(every),
        "unknown_item": F.when(headed, every - items).otherwise(none),
        "counted_again": F.when(headed, again).otherwise(none),
    }
    totals = per_receipt.join(headers, TICKET_KEY, "left").groupBy("register").agg(
        *[F.sum(amount).cast(AMOUNT).alias(name) for name, amount in parts.items()])
    extract = F.col("till_gross") - F.col("no_header") - F.col("unknown_item") + F.col("counted_again")
    return totals.withColumn("extract_gross", extract.cast(AMOUNT))
