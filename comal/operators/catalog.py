"""Catalog operators: listings, search, text cleanup and keyed edits of the
product, cook and destination dimensions.

Edits are set-based: ``(current, changes) -> next`` over whole tables, with a
``position`` column giving the order in which changes were made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comal.functions.text import blank_to_null, clean_name, name_key, room_rank, trim_ws
from comal.session import bounded_broadcast, global_rank

ROOMS = ("Frío", "Caliente")
PRODUCT_COLUMNS = ["product_id", "plu", "name", "room", "package"]


def catalog_by_room(products: DataFrame) -> DataFrame:
    """Products with their position: cold room first (declared order), then
    name ignoring case, accents and trailing blanks, then id."""
    return global_rank(
        products.select(*PRODUCT_COLUMNS),
        [room_rank("room", ROOMS), name_key("name"), F.col("product_id")],
    )


def cook_roster(cooks: DataFrame) -> DataFrame:
    """Cooks with their position by name (ignoring case, accents and trailing
    blanks), then id."""
    return global_rank(cooks.select("cook_id", "name"), [name_key("name"), F.col("cook_id")])


def active_destinations(destinations: DataFrame) -> DataFrame:
    return destinations.where(F.col("active")).select("destination_id", "name")


def clean_catalog_text(products: DataFrame) -> DataFrame:
    """Trimmed upper-case names; trimmed packages, null when empty.
    Idempotent."""
    return products.select(
        "product_id", "plu", clean_name("name").alias("name"), "room",
        blank_to_null("package").alias("package"),
    )


def search_products(products: DataFrame, q: str | None) -> DataFrame:
    """Products whose lower-cased name or PLU contains lower-cased ``q``.
    Accent-sensitive; blanks in ``q`` count, but an empty or all-blank ``q``
    matches every product."""
    base = products.select("product_id", "plu", "name", "room")
    if q is None or q.strip() == "":
        return base
    needle = F.lower(F.lit(q))
    hit = F.lower("name").contains(needle) | F.lower("plu").contains(needle)
    return base.where(F.coalesce(hit, F.lit(False)))


def resolve_cook(names: DataFrame, cooks: DataFrame, collated: bool) -> DataFrame:
    """Cook id for each (position, name): exact match, or ignoring case,
    accents and trailing blanks when ``collated``; null when none matches."""
    if collated:
        left = names.withColumn("_k", name_key("name"))
        right = cooks.select("cook_id", name_key("name").alias("_k"))
    else:
        left = names.withColumn("_k", F.col("name"))
        right = cooks.select("cook_id", F.col("name").alias("_k"))
    right = bounded_broadcast(right.where(F.col("_k").isNotNull()))
    return left.join(right, "_k", "left").select(
        F.col("position").cast("int").alias("position"), "name", "cook_id"
    )


def insert_new(
    current: DataFrame,
    rows: DataFrame,
    key: str,
    id_column: str,
    collated: bool = True,
    defaults: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Insert the rows of ``rows`` (a ``position`` column gives list order)
    whose ``key`` is new; existing rows always win.

    Keys are trimmed. A row conflicts when its key is empty, equals an
    existing key or an earlier row's key (ignoring case, accents and
    trailing blanks when ``collated``, exactly otherwise). Accepted rows get
    ids after the current maximum, in list order, and the ``defaults``
    columns. Returns (next table with an ``inserted`` flag, conflicts with a
    reason). Applying the same rows again inserts nothing."""
    match = name_key if collated else (lambda c: F.col(c) if isinstance(c, str) else c)
    cand = rows.withColumn("position", F.col("position").cast("int")).withColumn(key, trim_ws(key))
    existing = current.select(match(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    keyed = cand.withColumn("_k", match(key))
    first = keyed.groupBy("_k").agg(F.min("position").alias("_first"))
    judged = (
        keyed.join(first, "_k", "left")
        .join(existing.withColumn("_exists", F.lit(True)), "_k", "left")
        .withColumn(
            "reason",
            F.when(F.col(key).isNull() | (F.col(key) == ""), F.lit("empty key"))
            .when(F.col("_exists"), F.lit("exists"))
            .when(F.col("position") != F.col("_first"), F.lit("repeated in list")),
        )
    )
    top = current.agg(F.coalesce(F.max(id_column), F.lit(0))).collect()[0][0]
    accepted = global_rank(
        judged.where(F.col("reason").isNull()).drop("_k", "_first", "_exists", "reason"),
        [F.col("position")],
        "_rank",
    )
    extra = {c: F.lit(v) for c, v in (defaults or {}).items()}
    new_rows = accepted.select(
        *[
            (F.lit(top) + F.col("_rank")).cast("bigint").alias(c) if c == id_column
            else extra.get(c, F.col(c) if c in accepted.columns else F.lit(None)).cast(t).alias(c)
            for c, t in ((f.name, f.dataType) for f in current.schema.fields)
        ],
        F.lit(True).alias("inserted"),
    )
    nxt = current.withColumn("inserted", F.lit(False)).unionByName(new_rows)
    conflicts = judged.where(F.col("reason").isNotNull()).select("position", key, "reason")
    return nxt, conflicts


def insert_destinations(current: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert destinations by name (position, name): collated name clashes
    are conflicts; new ones are active."""
    return insert_new(
        current.select("destination_id", "name", "active"), names.select("position", "name"),
        "name", "destination_id", collated=True, defaults={"active": True},
    )


def insert_cooks(current: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert cooks by name (position, name), ignoring case, accents and
    trailing blanks for clashes."""
    return insert_new(current.select("cook_id", "name"), names.select("position", "name"),
                      "name", "cook_id", collated=True)


def insert_products(current: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert products (position, plu, name, room, package) by PLU, ignoring
    case, accents and trailing blanks for clashes. Texts are trimmed, names
    upper-cased, and blank packages become null. Returns (next products with an
    ``inserted`` flag, conflicts, rejected rows), the last two with a reason: a
    row without a PLU or name, or with an unknown room, is rejected."""
    empty = lambda c: F.coalesce(trim_ws(c), F.lit("")) == ""
    bad = F.when(empty("plu"), F.lit("empty plu")).when(empty("name"), F.lit("empty name")).when(
        ~F.coalesce(F.col("room").isin(list(ROOMS)), F.lit(False)), F.lit("invalid room")
    )
    checked = rows.withColumn("_bad", bad)
    ok = checked.where(F.col("_bad").isNull()).select(
        "position", "plu", clean_name("name").alias("name"), "room", blank_to_null("package").alias("package")
    )
    nxt, conflicts = insert_new(current.select(*PRODUCT_COLUMNS), ok, "plu", "product_id", collated=True)
    rejected = checked.where(F.col("_bad").isNotNull()).select(
        F.col("position").cast("int").alias("position"), "plu", F.col("_bad").alias("reason")
    )
    return nxt, conflicts, rejected


def update_products(current: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply edits (position, product_id, name, room, package) by id.

    An edit with an empty name or an unknown room is rejected; the last
    accepted edit of an id wins. Names are trimmed and upper-cased, packages
    trimmed (empty clears them). PLU and id never change. Returns (next
    products, edits for unknown ids, rejected edits with a reason)."""
    checked = edits.withColumn(
        "reason",
        F.when(F.coalesce(trim_ws("name"), F.lit("")) == "", F.lit("empty name")).when(
            ~F.coalesce(F.col("room").isin(list(ROOMS)), F.lit(False)), F.lit("invalid room")
        ),
    )
    rejected = checked.where(F.col("reason").isNotNull())
    known = current.select("product_id")
    unknown = checked.where(F.col("reason").isNull()).join(known, "product_id", "left_anti")
    last = (
        checked.where(F.col("reason").isNull())
        .groupBy("product_id")
        .agg(F.max_by(F.struct("name", "room", "package"), "position").alias("_e"))
    )
    nxt = current.join(last, "product_id", "left").select(
        "product_id",
        "plu",
        F.when(F.col("_e").isNotNull(), clean_name("_e.name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_e").isNotNull(), F.col("_e.room")).otherwise(F.col("room")).alias("room"),
        F.when(F.col("_e").isNotNull(), blank_to_null("_e.package"))
        .otherwise(F.col("package"))
        .alias("package"),
    )
    return nxt, unknown, rejected


def deactivate_destinations(current: DataFrame, ids: list[int]) -> DataFrame:
    """Soft delete: listed ids become inactive; history is untouched."""
    hit = F.col("destination_id").isin(ids) if ids else F.lit(False)
    return current.select(
        "destination_id", "name", F.when(hit, F.lit(False)).otherwise(F.col("active")).alias("active")
    )


def backfill_packages(products: DataFrame, mapping: DataFrame) -> DataFrame:
    """Set packages from (position, plu, package): the last entry of a PLU
    wins, a mapped null clears the package, unlisted products keep theirs."""
    last = mapping.groupBy("plu").agg(F.max_by("package", "position").alias("_pkg"))
    last = bounded_broadcast(last.withColumn("_hit", F.lit(True)))
    return products.join(last, "plu", "left").select(
        "product_id", "plu", "name", "room",
        F.when(F.col("_hit"), F.col("_pkg")).otherwise(F.col("package")).alias("package"),
    )
