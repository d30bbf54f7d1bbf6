"""Batch jobs applying change feeds: plan submissions and production events.

Each job returns the complete next table; given ``out`` it writes the next table
(and the quarantine of rejected changes) to new folders there and returns what
was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.operators import changes as C
from comal.operators import planning as P
from comal.session import materialize
from comal.sources.tables import Tables, write_days


def _plan_items(t: Tables) -> DataFrame:
    return C.plan_items(t.plan_batches, t.products, C.known_ids(t.destinations, "destination_id"))


def plan_batch_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every plan submission (ascending seq) to the current plan lines:
    the complete next plan, one row per (day, product, destination). Given
    ``out``, the plan, the items saved per batch and the rejected batches with
    their items are written below it."""
    t = Tables(spark, root)
    items = _plan_items(t)
    if out is not None:
        items = materialize(items, "plan-items")
        outcomes = C.batch_outcomes(items)
        outcomes.write.parquet(f"{out}/batch_outcomes")
        C.rejected_batches(t.plan_batches, outcomes).write.parquet(f"{out}/quarantine")
    plan = C.merge_plan_lines(t.plan_lines, C.plan_changes(items)).select(*C.KEY3, "quantity")
    return plan if out is None else write_days(plan, f"{out}/plan_lines")


def plan_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each plan line was revised across submissions, and how often on the
    day itself or later."""
    return P.plan_revisions(C.plan_entries(_plan_items(Tables(spark, root))))


def _judged(t: Tables) -> DataFrame:
    return C.judge_events(
        t.production_events,
        t.products,
        t.cooks,
        C.known_ids(t.destinations, "destination_id"),
    )


def production_event_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold start and finish events into production: the complete next table."""
    t = Tables(spark, root)
    judged = _judged(t)
    accepted = judged.where(F.col("reason").isNull())
    state = C.merge_production(C.as_production_state(t.production), C.event_changes(accepted))
    nxt = C.final_production(state)
    if out is not None:
        judged.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
        nxt = write_days(nxt, f"{out}/production")
    return nxt.drop("updated_at")


def production_line_event_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold finish events into the per-destination production lines."""
    t = Tables(spark, root)
    accepted = _judged(t).where(F.col("reason").isNull())
    nxt = C.merge_plan_lines(t.production_lines, C.line_event_changes(accepted)).select(
        *C.KEY3, "quantity"
    )
    return nxt if out is None else write_days(nxt, f"{out}/production_lines")


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the jobs above return; tests compare the two.


def _quantity_sql(text: str) -> str:
    """Quantity text: blanks trimmed, a digit string is its value, else 0."""
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({text}), '[0-9]+') "
        f"THEN TRY_CAST(trim({text}) AS BIGINT) END, 0)"
    )


def _local_sql(ts: str, fmt: str = "%H:%M:%S") -> str:
    return f"strftime(timezone('America/Santiago', {ts}), '{fmt}')"


JUDGED_EVENTS_CTE = f"""
ev AS (SELECT * FROM production_events QUALIFY row_number() OVER (PARTITION BY seq) = 1),
bad_dest AS (
  SELECT DISTINCT seq FROM (SELECT seq, unnest(destinations) AS e FROM ev WHERE kind = 'finish')
  WHERE e.destination_id IS NULL
     OR e.destination_id NOT IN (SELECT destination_id FROM destinations WHERE destination_id IS NOT NULL)),
judged AS (
  SELECT ev.*, CASE
    WHEN day IS NULL THEN 'missing day'
    WHEN product_id IS NULL THEN 'missing product'
    WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown product'
    WHEN kind IS NULL OR kind NOT IN ('start', 'finish') THEN 'unknown kind'
    WHEN kind = 'finish' AND cook_id IS NOT NULL
         AND cook_id NOT IN (SELECT cook_id FROM cooks WHERE cook_id IS NOT NULL) THEN 'unknown cook'
    WHEN seq IN (SELECT seq FROM bad_dest) THEN 'bad destination'
  END AS reason
  FROM ev),
acc AS (SELECT * FROM judged WHERE reason IS NULL)
"""

PRODUCTION_EVENT_APPLY_SQL = f"""
WITH {JUDGED_EVENTS_CTE},
s AS (SELECT day, product_id, arg_min({_local_sql('ts')}, seq) AS st
      FROM acc WHERE kind = 'start' GROUP BY day, product_id),
f AS (SELECT day, product_id,
             arg_max({{'actual': {_quantity_sql('actual')}, 'not_produced': {_quantity_sql('not_produced')},
                       'cook_id': cook_id, 'comment': coalesce(trim(comment), ''),
                       'end_time': {_local_sql('ts')}}}, seq) AS f
      FROM acc WHERE kind = 'finish' GROUP BY day, product_id),
k AS (SELECT day, product_id FROM production UNION SELECT day, product_id FROM s
      UNION SELECT day, product_id FROM f)
SELECT k.day, k.product_id,
  (CASE WHEN f.f IS NOT NULL THEN f.f.actual WHEN p.product_id IS NULL THEN 0 ELSE p.actual END)::BIGINT AS actual,
  (CASE WHEN f.f IS NOT NULL THEN f.f.not_produced WHEN p.product_id IS NULL THEN 0
        ELSE p.not_produced END)::BIGINT AS not_produced,
  CASE WHEN f.f IS NOT NULL THEN f.f.comment ELSE p.comment END AS comment,
  CASE WHEN f.f IS NOT NULL THEN f.f.cook_id ELSE p.cook_id END AS cook_id,
  coalesce(p.start_time, s.st) AS start_time,
  CASE WHEN f.f IS NOT NULL THEN f.f.end_time ELSE p.end_time END AS end_time
FROM k LEFT JOIN production p USING (day, product_id)
LEFT JOIN s USING (day, product_id) LEFT JOIN f USING (day, product_id)
"""

PRODUCTION_LINE_EVENT_APPLY_SQL = f"""
WITH {JUDGED_EVENTS_CTE},
ent AS (SELECT seq, day, product_id, generate_subscripts(destinations, 1) AS pos,
               unnest(destinations) AS e
        FROM acc WHERE kind = 'finish' AND len(destinations) > 0),
chg AS (SELECT day, product_id, e.destination_id AS destination_id,
               arg_max({_quantity_sql('e.quantity')}, seq * 1000000 + pos) AS quantity
        FROM ent GROUP BY day, product_id, e.destination_id)
SELECT day, product_id, destination_id, quantity FROM production_lines p
WHERE NOT EXISTS (SELECT 1 FROM chg c WHERE c.day = p.day AND c.product_id = p.product_id
                  AND c.destination_id = p.destination_id)
UNION ALL SELECT day, product_id, destination_id, quantity FROM chg
"""

PLAN_ITEMS_CTE = f"""
b AS (SELECT * FROM plan_batches QUALIFY row_number() OVER (PARTITION BY seq) = 1),
it AS (SELECT seq, day, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS it
       FROM b WHERE len(items) > 0),
rws AS (SELECT seq, day, position::INTEGER AS position, it.product_id AS product_id,
               it.destinations AS d FROM it
        UNION ALL
        SELECT seq, day, NULL, NULL, NULL FROM b WHERE items IS NULL OR len(items) = 0),
ents AS (SELECT seq, position, unnest(d) AS e FROM rws WHERE d IS NOT NULL),
tot AS (SELECT seq, position, sum({_quantity_sql('e.quantity')}) AS total FROM ents GROUP BY ALL),
bad AS (SELECT DISTINCT seq, position FROM ents
        WHERE e.destination_id IS NULL
           OR e.destination_id NOT IN (SELECT destination_id FROM destinations WHERE destination_id IS NOT NULL)),
r AS (SELECT rws.*, CASE
        WHEN day IS NULL THEN 'missing day'
        WHEN position IS NULL THEN 'no items'
        WHEN product_id IS NULL THEN 'missing product'
        WHEN d IS NULL THEN 'missing destinations'
        WHEN coalesce(tot.total, 0) = 0 THEN 'zero total'
        WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown product'
        WHEN bad.seq IS NOT NULL THEN 'unknown destination' END AS reason
      FROM rws LEFT JOIN tot USING (seq, position) LEFT JOIN bad USING (seq, position)),
judged_items AS (
  SELECT r.*, reason IS NULL AND NOT EXISTS (
      SELECT 1 FROM r r2 WHERE r2.seq = r.seq AND r2.reason IN ('unknown product', 'unknown destination')
    ) AS saved
  FROM r)
"""

PLAN_BATCH_UPSERT_SQL = f"""
WITH {PLAN_ITEMS_CTE},
ent AS (SELECT seq, day, product_id, position, generate_subscripts(d, 1) AS epos, unnest(d) AS e
        FROM judged_items WHERE saved),
chg AS (SELECT day, product_id, e.destination_id AS destination_id,
               arg_max({_quantity_sql('e.quantity')}, seq * 1000000000 + position * 10000 + epos) AS quantity
        FROM ent GROUP BY day, product_id, e.destination_id)
SELECT day, product_id, destination_id, quantity FROM plan_lines p
WHERE NOT EXISTS (SELECT 1 FROM chg c WHERE c.day = p.day AND c.product_id = p.product_id
                  AND c.destination_id = p.destination_id)
UNION ALL SELECT day, product_id, destination_id, quantity FROM chg
"""

PLAN_REVISIONS_SQL = f"""
WITH {PLAN_ITEMS_CTE},
ent AS (SELECT seq, day, product_id, position, generate_subscripts(d, 1) AS epos, unnest(d) AS e
        FROM judged_items WHERE saved),
one AS (SELECT seq, day, product_id, e.destination_id AS destination_id,
               arg_max({_quantity_sql('e.quantity')}, position * 10000 + epos) AS quantity
        FROM ent GROUP BY seq, day, product_id, e.destination_id),
cmp AS (SELECT one.*, lag(quantity) OVER (PARTITION BY one.day, product_id, destination_id ORDER BY seq) AS before,
               CAST(timezone('America/Santiago', submitted_at) AS DATE) >= one.day AS late
        FROM one JOIN b USING (seq))
SELECT day, product_id, destination_id, count(*)::BIGINT AS submissions,
       arg_min(quantity, seq) AS first_quantity, arg_max(quantity, seq) AS last_quantity,
       count(*) FILTER (before <> quantity)::BIGINT AS changes,
       count(*) FILTER (before <> quantity AND late)::BIGINT AS late_changes
FROM cmp GROUP BY day, product_id, destination_id
"""
