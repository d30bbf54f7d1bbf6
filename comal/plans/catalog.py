"""Catalog jobs over products, cooks and destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.operators import catalog as G
from comal.operators import quality as Q
from comal.session import materialize
from comal.sources.tables import Tables


def catalog_by_room(spark: SparkSession, root: str) -> DataFrame:
    return G.catalog_by_room(Tables(spark, root).products)


def cook_roster(spark: SparkSession, root: str) -> DataFrame:
    return G.cook_roster(Tables(spark, root).cooks)


def active_destination_list(spark: SparkSession, root: str) -> DataFrame:
    return G.active_destinations(Tables(spark, root).destinations)


def catalog_text_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return G.clean_catalog_text(Tables(spark, root).products)


def product_search(spark: SparkSession, root: str, q: str) -> DataFrame:
    return G.search_products(Tables(spark, root).products, q)


def cook_name_lookup(spark: SparkSession, root: str, names: DataFrame, collated: bool) -> DataFrame:
    """Cook ids for (position, name) rows."""
    return G.resolve_cook(names, Tables(spark, root).cooks, collated)


def destination_insert_new(spark: SparkSession, root: str, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next destinations with the inserted flag, conflicting names)."""
    return G.insert_destinations(Tables(spark, root).destinations, names)


def _written(next_table: DataFrame, out: str | None) -> DataFrame:
    """The next table; given ``out``, written there and read back."""
    if out is None:
        return next_table
    next_table.write.parquet(out)
    return next_table.sparkSession.read.parquet(out)


def product_insert_new(
    spark: SparkSession, root: str, entries: DataFrame, out: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register new products (position, plu, name, room, package): (next
    products with the inserted flag, conflicting entries, rejected entries).
    Given ``out``, the next table is written there."""
    nxt, conflicts, rejected = G.insert_products(Tables(spark, root).products, entries)
    return _written(nxt, out), conflicts, rejected


def cook_insert_new(
    spark: SparkSession, root: str, names: DataFrame, out: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add cooks by name (position, name): (next cooks with the inserted flag,
    conflicting names). Given ``out``, the next table is written there."""
    nxt, conflicts = G.insert_cooks(Tables(spark, root).cooks, names)
    return _written(nxt, out), conflicts


def key_update_cascade(
    spark: SparkSession, root: str, changes: DataFrame, out: str
) -> tuple[DataFrame, DataFrame]:
    """Give products, cooks and destinations new ids (table_name, old_id,
    new_id) and carry them into plans and production. Writes the six next tables
    below ``out``; returns (rows of the next plans and production, rejected
    changes with a reason)."""
    t = Tables(spark, root)
    names = [*Q.ID_COLUMNS, "plan_lines", "production", "production_lines"]
    tables = {n: getattr(t, n) for n in names}
    judged = materialize(Q.judge_key_changes(tables, changes), "key-changes")
    nxt = Q.cascade_key_changes(tables, judged.where(F.col("reason").isNull()))
    written = {name: _written(df, f"{out}/{name}") for name, df in nxt.items()}
    return Q.labelled_rows(written), judged.where(F.col("reason").isNotNull())


def product_updates(spark: SparkSession, root: str, edits: DataFrame):
    """(next products, edits for unknown ids, rejected edits)."""
    return G.update_products(Tables(spark, root).products, edits)


def destination_deactivation(spark: SparkSession, root: str, ids: list[int]) -> DataFrame:
    return G.deactivate_destinations(Tables(spark, root).destinations, ids)


def package_backfill(spark: SparkSession, root: str, mapping: DataFrame) -> DataFrame:
    return G.backfill_packages(Tables(spark, root).products, mapping)


def product_delete_cascade(
    spark: SparkSession, root: str, product_ids: list[int], cook_ids: list[int], out: str | None = None
) -> DataFrame:
    """Delete products and cooks with their dependants; per-table remaining
    and altered row counts. Writes the five next tables below ``out``."""
    t = Tables(spark, root)
    names = ["products", "cooks", "plan_lines", "production", "production_lines"]
    nxt = Q.cascade_deletes({n: getattr(t, n) for n in names}, product_ids, cook_ids)
    if out is not None:
        for name, df in nxt.items():
            df.drop("_changed").write.parquet(f"{out}/{name}")
    return Q.cascade_summary(nxt)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_NAME_ORDER_SQL = "lower(strip_accents(rtrim(name)))"

CATALOG_BY_ROOM_SQL = f"""
SELECT product_id, plu, name, room, package,
       row_number() OVER (ORDER BY CASE room WHEN 'Frío' THEN 1 WHEN 'Caliente' THEN 2 ELSE 3 END,
                          {_NAME_ORDER_SQL}, product_id)::INTEGER AS position
FROM products
"""

COOK_ROSTER_SQL = f"""
SELECT cook_id, name, row_number() OVER (ORDER BY {_NAME_ORDER_SQL}, cook_id)::INTEGER AS position
FROM cooks
"""

ACTIVE_DESTINATION_LIST_SQL = "SELECT destination_id, name FROM destinations WHERE active"

CATALOG_TEXT_CLEANUP_SQL = r"""
SELECT product_id, plu, upper(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, room,
       nullif(regexp_replace(package, '^\s+|\s+$', '', 'g'), '') AS package
FROM products
"""
