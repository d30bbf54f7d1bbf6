"""Declared schemas of every input table and change feed.

Reading with a declared schema (never an inferred one) keeps the column types
stable across files and lets Parquet, CSV and JSON sources share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()
UNITS = T.DecimalType(18, 3)
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COOKS = _struct(("cook_id", LONG), ("name", STR))
DESTINATIONS = _struct(("destination_id", LONG), ("name", STR), ("active", BOOL))
MERCH_LINES = _struct(("line_id", LONG), ("department_id", LONG), ("name", STR))
PRODUCTS = _struct(
    ("product_id", LONG), ("plu", STR), ("name", STR), ("room", STR), ("package", STR)
)
PLAN_LINES = _struct(
    ("day", DATE), ("product_id", LONG), ("destination_id", LONG), ("quantity", LONG)
)
PRODUCTION = _struct(
    ("day", DATE),
    ("product_id", LONG),
    ("actual", LONG),
    ("not_produced", LONG),
    ("comment", STR),
    ("cook_id", LONG),
    ("start_time", STR),
    ("end_time", STR),
    ("updated_at", TS_NTZ),
)
PRODUCTION_LINES = PLAN_LINES

# One destination entry of a finish event or of a plan item: quantities are the
# text the kitchen typed, parsed later by functions.text.parse_quantity.
DESTINATION_ENTRY = _struct(("destination_id", LONG), ("quantity", STR))
PRODUCTION_EVENTS = _struct(
    ("seq", LONG),
    ("ts", TS),
    ("kind", STR),
    ("day", DATE),
    ("product_id", LONG),
    ("actual", STR),
    ("not_produced", STR),
    ("cook_id", LONG),
    ("comment", STR),
    ("destinations", T.ArrayType(DESTINATION_ENTRY)),
)
PLAN_ITEM = _struct(("product_id", LONG), ("destinations", T.ArrayType(DESTINATION_ENTRY)))
PLAN_BATCHES = _struct(
    ("seq", LONG), ("submitted_at", TS), ("day", DATE), ("items", T.ArrayType(PLAN_ITEM))
)

TICKETS = _struct(("register", LONG), ("number", LONG), ("day", DATE), ("time", STR))
TICKET_LINES = _struct(
    ("register", LONG), ("number", LONG), ("plu", STR), ("units", UNITS), ("gross", MONEY)
)
STORE_ITEMS = _struct(
    ("plu", STR),
    ("name", STR),
    ("gross_cost", MONEY),
    ("department_id", LONG),
    ("department_name", STR),
    ("line_id", LONG),
)

# The 13-column point-of-sale extract, as exported to ';'-separated files.
SALES_EXTRACT = _struct(
    ("day", DATE),
    ("hour", T.IntegerType()),
    ("weekday", STR),
    ("ticket_id", STR),
    ("product", STR),
    ("department", STR),
    ("line", STR),
    ("units", UNITS),
    ("gross", MONEY),
    ("net", MONEY),
    ("unit_cost", MONEY),
    ("margin", MONEY),
    ("plu", STR),
)

# Product to department and line master, a ','-separated file.
CATEGORY_MASTER = _struct(("product", STR), ("department", STR), ("line", STR))

TABLES: dict[str, T.StructType] = {
    "cooks": COOKS,
    "destinations": DESTINATIONS,
    "merch_lines": MERCH_LINES,
    "products": PRODUCTS,
    "plan_lines": PLAN_LINES,
    "production": PRODUCTION,
    "production_lines": PRODUCTION_LINES,
    "production_events": PRODUCTION_EVENTS,
    "plan_batches": PLAN_BATCHES,
    "tickets": TICKETS,
    "ticket_lines": TICKET_LINES,
    "store_items": STORE_ITEMS,
}
