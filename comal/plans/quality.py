"""Checks and event views: key violations, table counts, submission and
event validation, arrival order, latest rows and local event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comal.operators import changes as C
from comal.operators import quality as Q
from comal.plans import changes as C_SQL
from comal.schemas import TABLES
from comal.sources.tables import Tables


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.key_violations(
        t.plan_lines, t.production, t.production_lines, t.products, t.cooks, t.destinations
    )


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.table_counts({name: getattr(t, name) for name in TABLES})


def plan_item_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every plan submission item, the reason it would not be saved, and
    whether it is saved."""
    t = Tables(spark, root)
    items = C.plan_items(t.plan_batches, t.products, C.known_ids(t.destinations, "destination_id"))
    return items.select("seq", "day", "position", "product_id", "reason", "saved")


def production_event_validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    judged = C.judge_events(
        t.production_events,
        t.products,
        t.cooks,
        C.known_ids(t.destinations, "destination_id"),
    )
    return judged.select("seq", "kind", "reason", F.col("reason").isNull().alias("accepted"))


def latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """First and last seq, and distinct events, per (day, product, kind)."""
    ev = Tables(spark, root).production_events
    return (
        ev.where(F.col("day").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("day", "product_id", "kind")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_distinct("seq").alias("events"),
        )
    )


def latest_production_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n most recently updated production rows, ranked (a distributed
    top-n; at most n rows reach the ranking window)."""
    prod = Tables(spark, root).production.where(F.col("updated_at").isNotNull())
    order = [F.desc("updated_at"), F.desc("day"), F.desc("product_id")]
    top = prod.select("day", "product_id", "updated_at").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "day",
        "product_id",
        "updated_at",
    )


def event_local_times(spark: SparkSession, root: str) -> DataFrame:
    return C.local_event_times(Tables(spark, root).production_events)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

LATEST_CHANGE_PER_KEY_SQL = """
SELECT day, product_id, kind, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT seq)::BIGINT AS events
FROM production_events WHERE day IS NOT NULL AND product_id IS NOT NULL
GROUP BY day, product_id, kind
"""

LATEST_PRODUCTION_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY updated_at DESC, day DESC, product_id DESC)::INTEGER AS rank,
       day, product_id, updated_at
FROM production WHERE updated_at IS NOT NULL
ORDER BY updated_at DESC, day DESC, product_id DESC LIMIT 5
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in TABLES
)

KEY_VIOLATIONS_SQL = """
SELECT 'plan_lines' AS table_name, 'duplicate key' AS violation,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM plan_lines GROUP BY day, product_id, destination_id))::BIGINT AS rows
UNION ALL SELECT 'plan_lines', 'unknown product', (SELECT count(*) FROM plan_lines WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'plan_lines', 'unknown destination', (SELECT count(*) FROM plan_lines WHERE destination_id NOT IN (SELECT destination_id FROM destinations WHERE destination_id IS NOT NULL))
UNION ALL SELECT 'production_lines', 'duplicate key', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM production_lines GROUP BY day, product_id, destination_id))::BIGINT
UNION ALL SELECT 'production_lines', 'unknown product', (SELECT count(*) FROM production_lines WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'production_lines', 'unknown destination', (SELECT count(*) FROM production_lines WHERE destination_id NOT IN (SELECT destination_id FROM destinations WHERE destination_id IS NOT NULL))
UNION ALL SELECT 'production_lines', 'no header', (SELECT count(*) FROM production_lines l WHERE NOT EXISTS (SELECT 1 FROM production p WHERE p.day = l.day AND p.product_id = l.product_id))
UNION ALL SELECT 'production', 'duplicate key', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM production GROUP BY day, product_id))::BIGINT
UNION ALL SELECT 'production', 'unknown product', (SELECT count(*) FROM production WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'production', 'unknown cook', (SELECT count(*) FROM production WHERE cook_id IS NOT NULL AND cook_id NOT IN (SELECT cook_id FROM cooks WHERE cook_id IS NOT NULL))
"""

PRODUCTION_EVENT_VALIDATION_SQL = f"""
WITH {C_SQL.JUDGED_EVENTS_CTE}
SELECT seq, kind, reason, reason IS NULL AS accepted FROM judged
"""

PLAN_ITEM_VALIDATION_SQL = f"""
WITH {C_SQL.PLAN_ITEMS_CTE}
SELECT seq, day, position, product_id, reason, saved FROM judged_items
"""

_LOCAL = "timezone('America/Santiago', ts)"
EVENT_LOCAL_TIMES_SQL = f"""
WITH ev AS (SELECT * FROM production_events QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CAST({_LOCAL} AS DATE) AS local_day, strftime({_LOCAL}, '%H:%M:%S') AS local_time,
       coalesce(day, CAST({_LOCAL} AS DATE)) AS business_day,
       (CAST({_LOCAL} AS DATE) - coalesce(day, CAST({_LOCAL} AS DATE)))::INTEGER AS days_late
FROM ev
"""
