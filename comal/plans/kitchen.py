"""Kitchen jobs: plan versus actual, boards, grids and range reports.

Each job takes the session and the folder holding the tables, scans only the
columns it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.functions.labels import lines_label, package_label, progress_label
from comal.operators import kitchen as K
from comal.operators import planning as P
from comal.operators import reports as R
from comal.sources.tables import Tables


def _facts(t: Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return K.line_facts(
        K.filter_days(t.plan_lines, start, end), K.filter_days(t.production_lines, start, end)
    )


def daily_plan_vs_actual(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per day and planned product: planned, actual and not-produced totals,
    times, cook, comment and the per-destination plan and actual."""
    t = Tables(spark, root)
    headers = K.plan_headers(_facts(t, day), t.destinations)
    return K.daily_plan_vs_actual(
        headers, K.filter_days(t.production, day), t.products, t.cooks
    )


def destination_plan_vs_actual(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per plan line: planned and actual quantity for its destination."""
    t = Tables(spark, root)
    return K.destination_plan_vs_actual(_facts(t, day), t.destinations)


def kitchen_board(
    spark: SparkSession, root: str, day: str | None = None, room: str | None = None
) -> DataFrame:
    """Kitchen board rows: planned products with produced quantity, times,
    status and the positive destination lines."""
    t = Tables(spark, root)
    headers = K.plan_headers(K.line_facts(K.filter_days(t.plan_lines, day)), t.destinations)
    return K.kitchen_board(headers, K.filter_days(t.production, day), t.products, room)


def board_progress(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Produced against planned, with a whole percentage, per day and room."""
    return K.board_progress(kitchen_board(spark, root, day))


def daily_summary_totals(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily summary rows plus per-destination and per-day totals."""
    return K.summary_with_totals(daily_plan_vs_actual(spark, root, day))


def destination_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Plan and actual side by side, one column pair per active destination."""
    t = Tables(spark, root)
    return K.destination_pivot(_facts(t), K.active_destination_ids(t.destinations))


def plan_grid_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per day: planned quantity per active destination, total and products."""
    t = Tables(spark, root)
    return K.plan_grid_totals(t.plan_lines, K.active_destination_ids(t.destinations))


def plan_grid(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Planning grid of one day: every product by every active destination."""
    t = Tables(spark, root)
    lo, _ = K.parse_range(day)
    return K.plan_grid(t.products, t.plan_lines, K.active_destination_ids(t.destinations), lo)


def latest_plan_day(spark: SparkSession, root: str) -> str:
    """The most recent planned day (the planning screen's default)."""
    t = Tables(spark, root)
    day = t.plan_lines.agg(F.max("day")).collect()[0][0]
    return (day or dt.date.today()).isoformat()


def production_completion(spark: SparkSession, root: str) -> DataFrame:
    """Completion per day and product from the destination lines."""
    t = Tables(spark, root)
    return K.production_completion(_facts(t), t.production)


def plan_lines_in_range(spark: SparkSession, root: str, start: str, end: str | None = None) -> DataFrame:
    """Plan lines of one day or an inclusive ISO range; a malformed or
    reversed range raises RangeError."""
    t = Tables(spark, root)
    return K.filter_days(t.plan_lines, start, end)


def full_day_range(spark: SparkSession, root: str, table: str = "production") -> tuple[str, str]:
    """First and last day present in ``table``."""
    lo, hi = getattr(Tables(spark, root), table).agg(F.min("day"), F.max("day")).collect()[0]
    today = dt.date.today()
    return (lo or today).isoformat(), (hi or today).isoformat()


def production_range_report(
    spark: SparkSession, root: str, start: str, end: str, out: str | None = None
) -> DataFrame:
    """Production-driven report over [start, end]; written by day to ``out``
    when given. A malformed or reversed range raises RangeError."""
    K.parse_range(start, end)
    t = Tables(spark, root)
    report = R.production_range_report(
        K.filter_days(t.production, start, end),
        _facts(t, start, end),
        t.products,
        t.cooks,
        K.active_destination_ids(t.destinations),
    )
    return report if out is None else R.write_by_day(report, out)


def production_report_file(spark: SparkSession, root: str, start: str, end: str, out: str) -> DataFrame:
    """The range report as labelled text files below ``out`` that a spreadsheet
    opens; returns what these files hold, every value text."""
    active = Tables(spark, root).destinations.where(F.col("active")).select("destination_id", "name").collect()
    R.write_labelled(production_range_report(spark, root, start, end), dict(map(tuple, active)), out)
    return R.read_labelled(spark, out)


def monthly_kitchen_report(spark: SparkSession, root: str) -> DataFrame:
    """The kitchen's month per room, with the cost of missing food and what
    each destination got."""
    t = Tables(spark, root)
    return R.monthly_kitchen_report(
        t.plan_lines, t.production, t.production_lines, t.products, t.store_items, t.destinations)


def kitchen_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Per day and room: how many products were in preparation at once at the
    busiest moment, and from when."""
    t = Tables(spark, root)
    return P.kitchen_peak_load(t.production, t.products)


def board_labels(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Display labels of each board row: destination split, progress and
    package."""
    board = kitchen_board(spark, root, day)
    return board.select(
        "day",
        "product_id",
        lines_label("lines").alias("lines_label"),
        progress_label("produced", "planned").alias("progress"),
        package_label("package").alias("package_label"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the jobs above return; tests compare the two.

DAILY_PLAN_VS_ACTUAL_SQL = """
WITH pl AS (SELECT day, product_id, destination_id, sum(quantity) AS planned
            FROM plan_lines GROUP BY ALL),
rl AS (SELECT day, product_id, destination_id, sum(quantity) AS actual
       FROM production_lines GROUP BY ALL),
lines AS (SELECT pl.day, pl.product_id, pl.destination_id, d.name AS destination,
                 pl.planned, coalesce(rl.actual, 0) AS actual
          FROM pl LEFT JOIN rl USING (day, product_id, destination_id)
          LEFT JOIN destinations d USING (destination_id)),
h AS (SELECT day, product_id, sum(planned) AS planned,
             list({'destination_id': destination_id, 'destination': destination,
                   'planned': planned::BIGINT, 'actual': actual::BIGINT}
                  ORDER BY destination_id) AS destinations
      FROM lines GROUP BY day, product_id HAVING sum(planned) > 0)
SELECT h.day, h.product_id, p.plu, p.name, p.room, p.package, h.planned::BIGINT AS planned,
       coalesce(pr.actual, 0)::BIGINT AS actual, coalesce(pr.not_produced, 0)::BIGINT AS not_produced,
       pr.start_time, pr.end_time, coalesce(c.name, '') AS cook, coalesce(pr.comment, '') AS comment,
       h.destinations
FROM h LEFT JOIN production pr USING (day, product_id)
LEFT JOIN cooks c ON c.cook_id = pr.cook_id
LEFT JOIN products p USING (product_id)
"""

DESTINATION_PLAN_VS_ACTUAL_SQL = """
SELECT pl.day, pl.product_id, pl.destination_id, d.name AS destination, d.active,
       pl.quantity AS planned, coalesce(rl.quantity, 0) AS actual
FROM plan_lines pl
LEFT JOIN production_lines rl USING (day, product_id, destination_id)
LEFT JOIN destinations d USING (destination_id)
"""

KITCHEN_BOARD_SQL = """
WITH h AS (SELECT pl.day, pl.product_id, sum(pl.quantity) AS planned,
                  coalesce(list({'destination_id': pl.destination_id, 'destination': d.name,
                                 'quantity': pl.quantity} ORDER BY pl.destination_id)
                           FILTER (WHERE pl.quantity > 0), []) AS lines
           FROM plan_lines pl LEFT JOIN destinations d USING (destination_id)
           GROUP BY pl.day, pl.product_id HAVING sum(pl.quantity) > 0)
SELECT h.day, h.product_id, p.plu, p.name, p.room, p.package, h.planned::BIGINT AS planned,
       coalesce(pr.actual, 0)::BIGINT AS produced, pr.start_time, pr.end_time,
       CASE WHEN pr.end_time IS NOT NULL THEN 'listo'
            WHEN pr.start_time IS NOT NULL THEN 'en-preparacion' ELSE 'pendiente' END AS status,
       h.lines
FROM h LEFT JOIN production pr USING (day, product_id)
LEFT JOIN products p USING (product_id)
"""

BOARD_PROGRESS_SQL = """
WITH b AS (SELECT pl.day, pl.product_id, sum(pl.quantity) AS planned
           FROM plan_lines pl GROUP BY ALL HAVING sum(pl.quantity) > 0),
r AS (SELECT b.day, p.room, b.planned, coalesce(pr.actual, 0) AS produced
      FROM b LEFT JOIN production pr USING (day, product_id) LEFT JOIN products p USING (product_id)),
g AS (SELECT day, room, sum(produced) AS produced, sum(planned) AS planned FROM r GROUP BY day, room
      UNION ALL
      SELECT day, NULL, sum(produced), sum(planned) FROM r GROUP BY day)
SELECT day, room, produced::BIGINT AS produced, planned::BIGINT AS planned,
       CASE WHEN planned = 0 THEN 0 ELSE floor((200 * produced + planned) / (2 * planned)) END::INTEGER AS pct
FROM g
"""

DESTINATION_PIVOT_SQL = """
WITH k AS (SELECT day, product_id FROM plan_lines UNION SELECT day, product_id FROM production_lines)
SELECT k.day, k.product_id,
  coalesce(sum(pl.quantity) FILTER (WHERE pl.destination_id = 1), 0)::BIGINT AS plan_1,
  coalesce(sum(pl.quantity) FILTER (WHERE pl.destination_id = 2), 0)::BIGINT AS plan_2,
  coalesce(sum(pl.quantity) FILTER (WHERE pl.destination_id = 3), 0)::BIGINT AS plan_3,
  coalesce(sum(pl.quantity) FILTER (WHERE pl.destination_id = 4), 0)::BIGINT AS plan_4,
  coalesce(sum(pl.quantity) FILTER (WHERE pl.destination_id = 6), 0)::BIGINT AS plan_6,
  (SELECT coalesce(sum(quantity), 0) FROM production_lines r WHERE r.day = k.day AND r.product_id = k.product_id AND r.destination_id = 1)::BIGINT AS real_1,
  (SELECT coalesce(sum(quantity), 0) FROM production_lines r WHERE r.day = k.day AND r.product_id = k.product_id AND r.destination_id = 2)::BIGINT AS real_2,
  (SELECT coalesce(sum(quantity), 0) FROM production_lines r WHERE r.day = k.day AND r.product_id = k.product_id AND r.destination_id = 3)::BIGINT AS real_3,
  (SELECT coalesce(sum(quantity), 0) FROM production_lines r WHERE r.day = k.day AND r.product_id = k.product_id AND r.destination_id = 4)::BIGINT AS real_4,
  (SELECT coalesce(sum(quantity), 0) FROM production_lines r WHERE r.day = k.day AND r.product_id = k.product_id AND r.destination_id = 6)::BIGINT AS real_6
FROM k LEFT JOIN plan_lines pl USING (day, product_id)
GROUP BY k.day, k.product_id
"""

PRODUCTION_COMPLETION_SQL = """
WITH a AS (SELECT day, product_id, sum(quantity) AS actual FROM production_lines GROUP BY ALL),
p AS (SELECT day, product_id, sum(quantity) AS planned FROM plan_lines GROUP BY ALL)
SELECT a.day, a.product_id, a.actual::BIGINT AS actual, coalesce(p.planned, 0)::BIGINT AS planned,
       greatest(0, coalesce(p.planned, 0) - a.actual)::BIGINT AS shortfall,
       (CASE WHEN pr.end_time IS NOT NULL THEN pr.not_produced
             ELSE greatest(0, coalesce(p.planned, 0) - a.actual) END)::BIGINT AS not_produced,
       a.actual > coalesce(p.planned, 0) AS over_plan
FROM a LEFT JOIN p USING (day, product_id) LEFT JOIN production pr USING (day, product_id)
"""

_BOARD_LINES_SQL = """
SELECT pl.day, pl.product_id, sum(pl.quantity) AS planned,
       coalesce(list({'destination': d.name, 'quantity': pl.quantity} ORDER BY pl.destination_id)
                FILTER (WHERE pl.quantity > 0), []) AS lines
FROM plan_lines pl LEFT JOIN destinations d USING (destination_id)
GROUP BY pl.day, pl.product_id HAVING sum(pl.quantity) > 0
"""

BOARD_LABELS_SQL = f"""
SELECT h.day, h.product_id,
       CASE WHEN len(h.lines) = 0 THEN '—'
            ELSE array_to_string(list_transform(h.lines, lambda e: e.destination || ': ' || e.quantity::VARCHAR), ' | ')
       END AS lines_label,
       coalesce(pr.actual, 0)::VARCHAR || ' / ' || h.planned::VARCHAR AS progress,
       CASE WHEN p.package IS NULL OR p.package = '' THEN 'Sin envase' ELSE p.package END AS package_label
FROM ({_BOARD_LINES_SQL}) h LEFT JOIN production pr USING (day, product_id)
LEFT JOIN products p USING (product_id)
"""

DAILY_SUMMARY_TOTALS_SQL = f"""
WITH s AS ({DAILY_PLAN_VS_ACTUAL_SQL}),
e AS (SELECT day, unnest(destinations) AS d FROM s)
SELECT day, product_id, NULL::BIGINT AS destination_id, planned, actual, not_produced FROM s
UNION ALL
SELECT day, NULL, d.destination_id, sum(d.planned)::BIGINT, sum(d.actual)::BIGINT, NULL FROM e
GROUP BY day, d.destination_id
UNION ALL
SELECT day, NULL, NULL, sum(planned)::BIGINT, sum(actual)::BIGINT, sum(not_produced)::BIGINT FROM s
GROUP BY day
"""

_ACTIVE_SQL = "SELECT destination_id FROM destinations WHERE active"

PLAN_GRID_TOTALS_SQL = f"""
WITH a AS (SELECT * FROM plan_lines WHERE destination_id IN ({_ACTIVE_SQL})),
days AS (SELECT DISTINCT day FROM a),
cells AS (SELECT days.day, d.destination_id FROM days, ({_ACTIVE_SQL}) d),
per_product AS (SELECT day, product_id, sum(quantity) AS total FROM a GROUP BY day, product_id)
SELECT c.day, c.destination_id,
       coalesce((SELECT sum(quantity) FROM a WHERE a.day = c.day AND a.destination_id = c.destination_id), 0)::BIGINT
         AS quantity,
       NULL::BIGINT AS products_planned
FROM cells c
UNION ALL
SELECT day, NULL, sum(total)::BIGINT, count(*) FILTER (WHERE total > 0)::BIGINT FROM per_product GROUP BY day
"""

_NAME_ORDER_SQL = "lower(strip_accents(rtrim(name)))"

PLAN_GRID_SQL = f"""
WITH d AS (SELECT max(day) AS day FROM plan_lines),
ranked AS (SELECT product_id, row_number() OVER (
             ORDER BY CASE room WHEN 'Caliente' THEN 1 WHEN 'Frío' THEN 2 ELSE 3 END,
                      {_NAME_ORDER_SQL}, product_id)::INTEGER AS position FROM products),
q AS (SELECT product_id, destination_id, sum(quantity) AS quantity FROM plan_lines
      WHERE day = (SELECT day FROM d) AND destination_id IN ({_ACTIVE_SQL}) GROUP BY ALL),
cells AS (SELECT r.product_id, a.destination_id, r.position FROM ranked r, ({_ACTIVE_SQL}) a)
SELECT (SELECT day FROM d) AS day, c.product_id, c.destination_id, coalesce(q.quantity, 0)::BIGINT AS quantity,
       (SELECT coalesce(sum(quantity), 0) FROM q q2 WHERE q2.product_id = c.product_id)::BIGINT AS product_total,
       c.position
FROM cells c LEFT JOIN q USING (product_id, destination_id)
"""

PLAN_LINES_IN_RANGE_SQL = """
SELECT day, product_id, destination_id, quantity FROM plan_lines
WHERE day BETWEEN (SELECT min(day) FROM plan_lines) AND (SELECT max(day) FROM plan_lines)
"""


def _stamp_sql(column: str) -> str:
    ts = f"try_strptime(strftime(pr.day, '%Y-%m-%d') || ' ' || pr.{column}, '%Y-%m-%d %H:%M:%S')"
    return f"coalesce(strftime({ts}, '%d/%m/%Y, %-I:%M:%S %p'), '')"


PRODUCTION_RANGE_REPORT_SQL = f"""
WITH a AS (SELECT day, product_id, destination_id, sum(quantity) AS q FROM production_lines GROUP BY ALL),
p AS (SELECT day, product_id, destination_id, sum(quantity) AS q FROM plan_lines GROUP BY ALL),
pv AS (SELECT pr.day, pr.product_id,
         {", ".join(f"coalesce((SELECT q FROM p WHERE p.day = pr.day AND p.product_id = pr.product_id AND p.destination_id = {d}), 0)::BIGINT AS plan_{d}" for d in (1, 2, 3, 4, 6))},
         {", ".join(f"coalesce((SELECT q FROM a WHERE a.day = pr.day AND a.product_id = pr.product_id AND a.destination_id = {d}), 0)::BIGINT AS real_{d}" for d in (1, 2, 3, 4, 6))},
         coalesce((SELECT sum(q) FROM p WHERE p.day = pr.day AND p.product_id = pr.product_id), 0)::BIGINT AS planned
       FROM production pr)
SELECT pr.day, x.plu, x.name, x.room, coalesce(x.package, '') AS package,
       {", ".join(f"pv.plan_{d}" for d in (1, 2, 3, 4, 6))},
       {", ".join(f"pv.real_{d}" for d in (1, 2, 3, 4, 6))},
       pv.planned, (pr.actual + pr.not_produced)::BIGINT AS accounted, pr.actual, pr.not_produced,
       {_stamp_sql('start_time')} AS start_time, {_stamp_sql('end_time')} AS end_time,
       coalesce(c.name, '') AS cook, pr.comment
FROM production pr JOIN pv USING (day, product_id)
LEFT JOIN products x USING (product_id) LEFT JOIN cooks c ON c.cook_id = pr.cook_id
"""

KITCHEN_PEAK_LOAD_SQL = """
WITH r AS (SELECT p.day, q.room, p.start_time AS s, p.end_time AS e
           FROM production p JOIN products q USING (product_id)
           WHERE regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND end_time > start_time),
load AS (SELECT a.day, a.room, a.s, count(*) AS load
         FROM (SELECT DISTINCT day, room, s FROM r) a
         JOIN r b ON a.day = b.day AND a.room = b.room AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
SELECT day, room, (SELECT count(*) FROM r WHERE r.day = load.day AND r.room = load.room)::BIGINT AS preparations,
       max(load)::BIGINT AS peak, arg_min(s, (-load, s)) AS peak_start
FROM load GROUP BY day, room
"""

MONTHLY_KITCHEN_REPORT_SQL = """
WITH i AS (SELECT p.product_id, p.room, coalesce(s.gross_cost, 0) AS gross_cost
           FROM products p LEFT JOIN store_items s ON s.plu = p.plu),
f AS (SELECT day, product_id, NULL AS d, quantity AS planned, 0 AS actual, 0 AS missing, 0 AS shipped FROM plan_lines
      UNION ALL SELECT day, product_id, NULL, 0, actual, not_produced, 0 FROM production
      UNION ALL SELECT day, product_id, destination_id, 0, 0, 0, quantity FROM production_lines),
m AS (SELECT date_trunc('month', day)::DATE AS month, room, d, planned, actual, missing, shipped,
             CAST(missing * gross_cost * 100 AS HUGEINT) AS cents
      FROM f JOIN i USING (product_id)),
t AS (SELECT month, room, sum(planned)::BIGINT AS planned, sum(actual)::BIGINT AS actual,
             sum(missing)::BIGINT AS not_produced, sum(cents)::HUGEINT * 100 AS cents
      FROM m GROUP BY month, room),
s AS (SELECT month, room, list({'destination_id': d, 'destination': name, 'quantity': quantity} ORDER BY d) AS shipments
      FROM (SELECT month, room, d, sum(shipped)::BIGINT AS quantity FROM m WHERE d IS NOT NULL GROUP BY ALL)
      LEFT JOIN destinations ON destination_id = d GROUP BY month, room)
SELECT month, room, planned, actual, not_produced,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + 119) // 238) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(28,2)) AS not_produced_cost,
       coalesce(shipments, []) AS shipments
FROM t LEFT JOIN s USING (month, room)
"""
