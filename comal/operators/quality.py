"""Data-quality checks: key violations, reconciliation counts and the
cascades of deletions and key changes declared by the schema's foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comal.session import bounded_broadcast, materialize

KEY2 = ["day", "product_id"]
KEY3 = ["day", "product_id", "destination_id"]
# The id column of each table whose ids others refer to by the same name.
ID_COLUMNS = {"products": "product_id", "cooks": "cook_id", "destinations": "destination_id"}


def _violations(df: DataFrame, table: str, keys: list[str], parents: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows of ``df`` beyond the first of their key, and rows that refer to
    none of the ``parents`` (violation: ids, columns), from one scan of ``df``."""
    flagged = df.select(*{c: None for c in [*keys, *[c for _, on in parents.values() for c in on]]})
    lost = {}
    for i, (violation, (ids, on)) in enumerate(parents.items()):
        flagged = flagged.join(bounded_broadcast(ids.select(*on).distinct().withColumn(f"_p{i}", F.lit(True))), on, "left")
        given = F.lit(True)
        for column in on:
            given = given & F.col(column).isNotNull()
        lost[violation] = given & F.col(f"_p{i}").isNull()
    counted = flagged.groupBy(*keys).agg(
        (F.count(F.lit(1)) - 1).alias("duplicate key"), *[F.count_if(is_lost).alias(v) for v, is_lost in lost.items()])
    names = ["duplicate key", *lost]
    totals = counted.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(v) for v in names])
    rows = F.array(*[F.struct(F.lit(v).alias("violation"), F.col(v).alias("rows")) for v in names])
    return totals.select(F.lit(table).alias("table_name"), F.inline(rows))


def key_violations(
    plan_lines: DataFrame,
    production: DataFrame,
    production_lines: DataFrame,
    products: DataFrame,
    cooks: DataFrame,
    destinations: DataFrame,
) -> DataFrame:
    """Duplicate keys and orphan references per kitchen state table; every
    (table, violation) pair appears, zeros included."""
    product, destination = (products, ["product_id"]), (destinations, ["destination_id"])
    of_lines = {"unknown product": product, "unknown destination": destination}
    return (
        _violations(plan_lines, "plan_lines", KEY3, of_lines)
        .unionByName(_violations(production_lines, "production_lines", KEY3, of_lines | {"no header": (production, KEY2)}))
        .unionByName(_violations(production, "production", KEY2, {"unknown product": product, "unknown cook": (cooks, ["cook_id"])}))
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row count per table (repeated rows counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_deletes(
    tables: dict[str, DataFrame], product_ids: list[int], cook_ids: list[int]
) -> dict[str, DataFrame]:
    """Next tables after deleting products and cooks: a product takes its
    plan lines, production and production lines with it; a deleted cook is
    set to null on production rows, which stay. Each table gets a
    ``_changed`` flag."""
    gone_p = F.col("product_id").isin(product_ids) if product_ids else F.lit(False)
    gone_c = F.col("cook_id").isin(cook_ids) if cook_ids else F.lit(False)
    out = {}
    out["products"] = tables["products"].where(~gone_p).withColumn("_changed", F.lit(False))
    out["cooks"] = tables["cooks"].where(~gone_c).withColumn("_changed", F.lit(False))
    for name in ("plan_lines", "production_lines"):
        out[name] = tables[name].where(~F.coalesce(gone_p, F.lit(False))).withColumn(
            "_changed", F.lit(False)
        )
    prod = tables["production"].where(~F.coalesce(gone_p, F.lit(False)))
    hit = F.coalesce(gone_c, F.lit(False))
    out["production"] = prod.withColumn("_changed", hit).withColumn(
        "cook_id", F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col("cook_id"))
    )
    return out


def cascade_summary(next_tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("_changed").alias("changed")
        ).select(F.lit(name).alias("table_name"), "rows", "changed")
        for name, df in next_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows").cast("bigint"), F.col("changed").cast("bigint"))


def judge_key_changes(tables: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """``changes`` (table_name, old_id, new_id) with the ``reason`` why one can't
    be made, if any. All are made at once, so an id that is in use now can't
    be taken, even if its row gets another. Repeated rows count once; of
    changes that give one row several ids, or several rows one, none is made."""
    held = None
    for name, column in ID_COLUMNS.items():
        ids = tables[name].select(F.lit(name).alias("table_name"), F.col(column).alias("id")).distinct()
        held = ids if held is None else held.unionByName(ids)
    held = bounded_broadcast(materialize(held, "ids"))
    same = lambda column: F.count(F.lit(1)).over(Window.partitionBy("table_name", column))
    asked = changes.distinct().select("table_name", "old_id", "new_id", same("old_id").alias("_olds"), same("new_id").alias("_news"))
    for column, found in (("old_id", "_old"), ("new_id", "_new")):
        asked = asked.join(held.select("table_name", F.col("id").alias(column), F.lit(True).alias(found)), ["table_name", column], "left")
    reason = (
        F.when(F.col("old_id").isNull() | F.col("new_id").isNull(), F.lit("missing id"))
        .when(F.col("_old").isNull(), F.lit("unknown id"))
        .when(F.col("_new").isNotNull(), F.lit("id in use"))
        .when((F.col("_olds") > 1) | (F.col("_news") > 1), F.lit("ambiguous"))
    )
    return asked.select("table_name", "old_id", "new_id", reason.alias("reason"))


def cascade_key_changes(tables: dict[str, DataFrame], accepted: DataFrame) -> dict[str, DataFrame]:
    """Next tables after giving rows of products, cooks and destinations new
    ids (``accepted``: table_name, old_id, new_id): every table that refers to
    them follows. References to other ids, and nulls, stay."""
    out = {}
    for name, df in tables.items():
        moved = df
        for parent, column in ID_COLUMNS.items():
            if column in df.columns:
                to = accepted.where(F.col("table_name") == parent).select(F.col("old_id").alias(column), F.col("new_id").alias("_to"))
                moved = moved.join(bounded_broadcast(to), column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")
        out[name] = moved.select(*df.columns)
    return out


def labelled_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the plan and production tables under one set of columns:
    ``table_name, day, product_id, destination_id, cook_id, quantity``, where
    quantity is what was made for production."""
    nul = F.lit(None).cast("bigint")
    part = lambda name, destination, cook, quantity: tables[name].select(
        F.lit(name).alias("table_name"), *KEY2, destination.alias("destination_id"), cook.alias("cook_id"), F.col(quantity).alias("quantity"))
    lines = [part(name, F.col("destination_id"), nul, "quantity") for name in ("plan_lines", "production_lines")]
    return lines[0].unionByName(lines[1]).unionByName(part("production", nul, F.col("cook_id"), "actual"))
