"""Point-of-sale jobs over tickets, ticket lines, the item master and the
merchandise lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.operators import planning as P
from comal.operators import receipts as RC
from comal.operators import sales as S
from comal.operators.kitchen import parse_range
from comal.operators.rules import Rule, categorize, category_sql
from comal.session import bounded_broadcast, materialize
from comal.sources import files
from comal.sources.tables import Tables


def _lines(t: Tables) -> DataFrame:
    return S.sale_lines(t.ticket_lines, t.tickets, t.store_items, t.merch_lines)


def _categorized_lines(t: Tables, rules: list[Rule] | None = None) -> DataFrame:
    """Sale lines carrying their category. Lines meet their headers once and
    are written as they are, without names; the sold PLUs that decide the
    categories are then one column of that table."""
    lines = materialize(S.with_headers(t.ticket_lines, t.tickets), "headed-lines")
    items = S.item_master(t.store_items, t.merch_lines)
    categorized = S.categorized_items(items, lines.select("plu").distinct(), rules)
    return S.with_items(lines, materialize(categorized, "categorized-items"))


def sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """All sale lines with header and item attributes."""
    return _lines(Tables(spark, root))


def sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """The 13 extract columns over all sale lines (no filters)."""
    return S.extract_columns(_lines(Tables(spark, root))).select(*S.EXTRACT_COLUMNS)


def pos_sales_extract(
    spark: SparkSession,
    root: str,
    start: str,
    end: str,
    department: str = "COCINA CENTRAL",
    excluded_registers: tuple[int, ...] = S.OWN_REGISTERS,
    out: str | None = None,
) -> DataFrame:
    """Extract of one department over an inclusive date range; written as a
    ';'-separated file set to ``out`` when given."""
    lo, hi = parse_range(start, end)
    t = Tables(spark, root)
    kept = S.of_department(t.ticket_lines, t.store_items, department).where(~F.col("register").isin(list(excluded_registers)))
    lines = S.with_headers(kept, t.tickets.where(F.col("day").between(F.lit(lo), F.lit(hi))))
    if out is not None:
        # Written and returned: the join is done once for both.
        lines = materialize(lines, "extract-lines")
    lines = S.with_items(lines, S.item_master(t.store_items, t.merch_lines))
    extract = S.pos_sales_extract(lines, lo, hi, department, excluded_registers)
    if out is not None:
        files.write_delimited(extract, out)
    return extract


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_kpis(_lines(Tables(spark, root)))


def formatted_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return S.formatted_kpis(sales_kpis(spark, root))


def venue_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.venue_counts(_lines(Tables(spark, root)))


def sales_product_master(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.product_master(t.ticket_lines, t.tickets, t.store_items, t.merch_lines)


def product_categories(spark: SparkSession, root: str, rules: list[Rule] | None = None) -> DataFrame:
    """Category of every (product, department, line) sold."""
    return categorize(sales_product_master(spark, root), rules)


def category_master_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return S.master_conflicts(sales_product_master(spark, root))


def sales_category_attach(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line with a category by product name (department fallback)."""
    lines = _categorized_lines(Tables(spark, root))
    return lines.select(
        S.ticket_id().alias("ticket_id"), "plu", "product", "department", "gross", "category"
    )


def sales_bi_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enriched sale lines; exported as BI-ready CSV to ``out`` when given."""
    export = S.bi_export(_categorized_lines(Tables(spark, root)))
    if out is not None:
        files.write_bi_csv(export, out)
    return export


def top_categories(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return S.top_categories(_categorized_lines(Tables(spark, root)), n)


def own_production_units_by_room(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.kitchen_sales(_lines(t), t.products, ["room"])


def own_production_units_by_dish(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.units_by_dish(_lines(t), t.products)


def produced_vs_sold(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.produced_vs_sold(_lines(t), t.production, t.products)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products found together on two receipts or more, with how much more
    often than chance."""
    return RC.bought_together(RC.baskets(Tables(spark, root).ticket_lines))


def sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per register, why the sales extract's gross differs from the till's."""
    t = Tables(spark, root)
    return RC.sales_reconciliation(t.ticket_lines, t.tickets, t.store_items)


def weekly_plan_suggestion(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """What to make of each product in the coming week, from its sales on the
    same weekdays of the last ``weeks`` weeks. Without receipts there is no
    coming week, and no rows."""
    t = Tables(spark, root)
    found = t.tickets.agg(F.max("day")).collect()[0][0]
    last = found or dt.date(1970, 1, 1)
    recent = t.tickets.where(F.col("day") > F.lit(last - dt.timedelta(days=7 * weeks)))
    # Only lines of kitchen products are moved to their headers.
    ours = t.ticket_lines.join(bounded_broadcast(t.products.select("plu").distinct()), "plu", "left_semi")
    lines = S.with_items(S.with_headers(ours, recent), t.store_items.select("plu"))
    sold = S.kitchen_sales(lines, t.products, ["day", "product_id"])
    return P.weekly_plan_suggestion(sold, t.products, last, weeks).where(F.lit(found is not None))


def reused_ticket_numbers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.reused_ticket_numbers(t.tickets, t.ticket_lines)


def approx_daily_tickets(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_daily_tickets(Tables(spark, root).tickets)


def sale_day_range(spark: SparkSession, root: str) -> tuple[str, str]:
    """First and last day with receipts."""
    lo, hi = Tables(spark, root).tickets.agg(F.min("day"), F.max("day")).collect()[0]
    return lo.isoformat(), hi.isoformat()


def category_master(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The product master from the ','-separated file at ``path``, or derived
    from the sale lines when the file is absent."""
    master = files.read_category_master(spark, path)
    return master if master is not None else sales_product_master(spark, root)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

SALE_LINES_SQL = """
SELECT tl.register, tl.number, tl.plu, tl.units, tl.gross, t.day, t.time,
       si.name AS product, si.department_name AS department, ml.name AS line, si.gross_cost
FROM ticket_lines tl
JOIN tickets t ON t.register = tl.register AND t.number = tl.number
JOIN store_items si ON si.plu = tl.plu
LEFT JOIN (SELECT DISTINCT line_id, department_id, name FROM merch_lines) ml
  ON ml.line_id = si.line_id AND ml.department_id = si.department_id
"""

VENUE_COUNTS_SQL = f"""
SELECT CASE WHEN register IN (10, 21) THEN 'own shop' ELSE 'supermarket' END AS venue,
       count(*)::BIGINT AS rows
FROM ({SALE_LINES_SQL}) GROUP BY 1
"""

SALES_PRODUCT_MASTER_SQL = f"""
SELECT DISTINCT product, department, line FROM ({SALE_LINES_SQL})
"""

REUSED_TICKET_NUMBERS_SQL = """
WITH r AS (SELECT register, number, count(DISTINCT day) AS days, min(day) AS first_day,
                  max(day) AS last_day
           FROM tickets GROUP BY ALL HAVING count(DISTINCT day) >= 2)
SELECT r.register, r.number, r.days::BIGINT AS days, r.first_day, r.last_day,
       (SELECT count(*) FROM ticket_lines tl WHERE tl.register = r.register AND tl.number = r.number)::BIGINT AS lines
FROM r
"""

OWN_PRODUCTION_UNITS_BY_ROOM_SQL = f"""
SELECT p.room, sum(s.units)::DECIMAL(28,3) AS units
FROM ({SALE_LINES_SQL}) s JOIN products p ON p.plu = s.plu
GROUP BY p.room
"""

APPROX_DAILY_TICKETS_SQL = """
SELECT day, count(DISTINCT (register, number))::BIGINT AS tickets FROM tickets GROUP BY day
"""


def _round_cents_sql(numerator: str, denominator: int) -> str:
    """numerator / denominator rounded half away from zero, in integers."""
    return (f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})))")


def _money_sql(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))"


# Exact net amounts with 19% tax: x / 1.19 = x * 100 / 119.
_NET_SQL = _money_sql(_round_cents_sql("CAST(gross * 100 AS HUGEINT) * 100", 119))
_COST_SQL = _money_sql(_round_cents_sql("CAST(coalesce(gross_cost, 0) * 100 AS HUGEINT) * 100", 119))
_MARGIN_SQL = _money_sql(
    _round_cents_sql("CAST((gross - coalesce(gross_cost, 0) * units) * 100000 AS HUGEINT)", 1190)
)

SALES_EXTRACT_SQL = f"""
SELECT day, TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour, dayname(day) AS weekday,
       register::VARCHAR || '-' || number::VARCHAR AS ticket_id, product, department, line,
       units, gross, {_NET_SQL} AS net, {_COST_SQL} AS unit_cost, {_MARGIN_SQL} AS margin, plu,
       register, number, time
FROM ({SALE_LINES_SQL})
"""

POS_SALES_EXTRACT_SQL = f"""
SELECT day, hour, weekday, ticket_id, product, department, line, units, gross, net, unit_cost,
       margin, plu
FROM ({SALES_EXTRACT_SQL})
WHERE register NOT IN (10, 21) AND department = 'COCINA CENTRAL'
  AND day BETWEEN (SELECT min(day) FROM tickets) AND (SELECT max(day) FROM tickets)
"""

SALES_KPIS_SQL = f"""
WITH t AS (SELECT register, number, sum(net) AS net, sum(gross) AS gross, sum(margin) AS margin
           FROM ({SALES_EXTRACT_SQL}) GROUP BY register, number)
SELECT sum(net)::DECIMAL(28,2) AS total_net, sum(gross)::DECIMAL(28,2) AS total_gross,
       sum(margin)::DECIMAL(28,2) AS total_margin, count(*)::BIGINT AS tickets,
       avg(net::DOUBLE) AS mean_ticket_net
FROM t
"""

FORMATTED_SALES_KPIS_SQL = f"""
WITH k AS ({SALES_KPIS_SQL})
SELECT 'total_net' AS metric, '$' || format('{{:,}}', round_even(total_net, 0)::HUGEINT) AS text FROM k
UNION ALL SELECT 'total_gross', '$' || format('{{:,}}', round_even(total_gross, 0)::HUGEINT) FROM k
UNION ALL SELECT 'total_margin', '$' || format('{{:,}}', round_even(total_margin, 0)::HUGEINT) FROM k
UNION ALL SELECT 'mean_ticket_net', '$' || format('{{:,}}', round_even(mean_ticket_net, 0)::HUGEINT) FROM k
UNION ALL SELECT 'tickets', format('{{:,}}', tickets) FROM k
"""

_CATEGORY_SQL = f"""
WITH m AS ({SALES_PRODUCT_MASTER_SQL}),
c AS (SELECT product, department, line, {category_sql()} AS category FROM m)
SELECT product, arg_min(category, (department IS NULL, department, line IS NULL, line)) AS category
FROM c WHERE product IS NOT NULL GROUP BY product
"""

PRODUCT_CATEGORIES_SQL = f"""
SELECT product, department, line, {category_sql()} AS category FROM ({SALES_PRODUCT_MASTER_SQL})
"""

SALES_CATEGORY_ATTACH_SQL = f"""
SELECT register::VARCHAR || '-' || number::VARCHAR AS ticket_id, s.plu, s.product, s.department,
       s.gross, coalesce(c.category, s.department) AS category
FROM ({SALE_LINES_SQL}) s LEFT JOIN ({_CATEGORY_SQL}) c USING (product)
"""

SALES_BI_EXPORT_SQL = f"""
SELECT e.day, e.hour,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(e.day)] AS weekday,
       e.ticket_id, e.product, e.department, e.line, e.units, e.gross, e.net, e.unit_cost, e.margin,
       e.plu,
       CASE WHEN split_part(e.ticket_id, '-', 1) IN ('10', '21') THEN 'own shop' ELSE 'supermarket' END AS venue,
       CASE WHEN e.net = 0 THEN 0.0 ELSE e.margin::DOUBLE / e.net::DOUBLE END AS margin_pct,
       e.unit_cost > 0 AS cost_loaded,
       coalesce(c.category, e.department) AS category,
       isodow(e.day)::INTEGER AS weekday_num
FROM ({SALES_EXTRACT_SQL}) e LEFT JOIN ({_CATEGORY_SQL}) c USING (product)
"""

TOP_CATEGORIES_SQL = f"""
WITH n AS (SELECT category, count(*) AS rows FROM ({SALES_CATEGORY_ATTACH_SQL})
           WHERE category IS NOT NULL GROUP BY category)
SELECT row_number() OVER (ORDER BY rows DESC, category)::INTEGER AS rank, category, rows::BIGINT AS rows
FROM n ORDER BY rows DESC, category LIMIT 5
"""

CATEGORY_MASTER_CONFLICTS_SQL = f"""
WITH m AS (SELECT DISTINCT product, department, line FROM ({SALES_PRODUCT_MASTER_SQL})
           WHERE product IS NOT NULL)
SELECT product, count(*)::BIGINT AS pairs,
       arg_min(department, (department IS NULL, department, line IS NULL, line)) AS department,
       arg_min(line, (department IS NULL, department, line IS NULL, line)) AS line
FROM m GROUP BY product HAVING count(*) > 1
"""

OWN_PRODUCTION_UNITS_BY_DISH_SQL = f"""
WITH d AS (SELECT p.room, p.name, sum(s.units)::DECIMAL(28,3) AS units
           FROM ({SALE_LINES_SQL}) s JOIN products p ON p.plu = s.plu GROUP BY p.room, p.name)
SELECT room, name, units, row_number() OVER (ORDER BY room, units DESC, name)::INTEGER AS rank FROM d
"""

PRODUCED_VS_SOLD_SQL = f"""
WITH sold AS (SELECT s.day, p.product_id, sum(s.units) AS sold
              FROM ({SALE_LINES_SQL}) s JOIN products p ON p.plu = s.plu GROUP BY s.day, p.product_id),
made AS (SELECT day, product_id, max(actual) AS produced FROM production GROUP BY day, product_id),
k AS (SELECT coalesce(made.day, sold.day) AS day, coalesce(made.product_id, sold.product_id) AS product_id,
             made.produced, sold.sold
      FROM made FULL OUTER JOIN sold ON made.day = sold.day AND made.product_id = sold.product_id)
SELECT k.day, k.product_id, p.plu, coalesce(produced, 0)::BIGINT AS produced,
       coalesce(sold, 0)::DECIMAL(28,3) AS sold,
       (coalesce(produced, 0) - coalesce(sold, 0))::DECIMAL(30,3) AS gap
FROM k LEFT JOIN products p USING (product_id)
"""


def category_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines, units, net and margin per venue and category."""
    return S.category_sales_summary(_categorized_lines(Tables(spark, root)))


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, net and mean receipt per venue and weekday."""
    return S.weekday_sales_profile(_lines(Tables(spark, root)))


CATEGORY_SALES_SUMMARY_SQL = f"""
WITH x AS (SELECT CASE WHEN e.register IN (10, 21) THEN 'own shop' ELSE 'supermarket' END AS venue,
                  coalesce(c.category, e.department) AS category, e.units, e.net, e.margin
           FROM ({SALES_EXTRACT_SQL}) e LEFT JOIN ({_CATEGORY_SQL}) c USING (product))
SELECT venue, category, count(*)::BIGINT AS lines, sum(units)::DECIMAL(28,3) AS units,
       sum(net)::DECIMAL(28,2) AS net, sum(margin)::DECIMAL(28,2) AS margin,
       CASE WHEN sum(net) = 0 THEN 0.0 ELSE sum(margin)::DOUBLE / sum(net)::DOUBLE END AS margin_pct
FROM x GROUP BY venue, category
"""

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH t AS (SELECT CASE WHEN register IN (10, 21) THEN 'own shop' ELSE 'supermarket' END AS venue,
                  isodow(day) AS weekday_num, register, number, sum(net) AS net
           FROM ({SALES_EXTRACT_SQL}) GROUP BY ALL)
SELECT venue, weekday_num::INTEGER AS weekday_num,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][weekday_num] AS weekday,
       count(*)::BIGINT AS tickets, sum(net)::DECIMAL(28,2) AS net, avg(net::DOUBLE) AS mean_ticket_net
FROM t GROUP BY venue, weekday_num
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT register, number, plu FROM ticket_lines WHERE units > 0),
i AS (SELECT plu, count(*) AS n FROM b GROUP BY plu),
p AS (SELECT x.plu AS plu_a, y.plu AS plu_b, count(*) AS receipts
      FROM b x JOIN b y ON x.register = y.register AND x.number = y.number AND x.plu < y.plu
      GROUP BY ALL HAVING count(*) >= 2)
SELECT plu_a, plu_b, receipts::BIGINT AS receipts, ia.n::BIGINT AS receipts_a, ib.n::BIGINT AS receipts_b,
       receipts::DOUBLE * (SELECT count(DISTINCT (register, number)) FROM b) / (ia.n::DOUBLE * ib.n) AS lift
FROM p JOIN i ia ON ia.plu = plu_a JOIN i ib ON ib.plu = plu_b
"""

SALES_RECONCILIATION_SQL = """
WITH h AS (SELECT register, number, count(*) AS headers FROM tickets GROUP BY ALL),
l AS (SELECT tl.register, tl.gross, coalesce(headers, 0) AS headers,
             tl.plu IN (SELECT plu FROM store_items WHERE plu IS NOT NULL) AS known
      FROM ticket_lines tl LEFT JOIN h USING (register, number)),
r AS (SELECT register, sum(gross) AS till_gross,
             coalesce(sum(gross) FILTER (headers = 0), 0) AS no_header,
             coalesce(sum(gross) FILTER (headers > 0 AND NOT known), 0) AS unknown_item,
             coalesce(sum(gross * (headers - 1)) FILTER (headers > 0 AND known), 0) AS counted_again
      FROM l GROUP BY register)
SELECT register, till_gross::DECIMAL(28,2) AS till_gross, no_header::DECIMAL(28,2) AS no_header,
       unknown_item::DECIMAL(28,2) AS unknown_item, counted_again::DECIMAL(28,2) AS counted_again,
       (till_gross - no_header - unknown_item + counted_again)::DECIMAL(28,2) AS extract_gross
FROM r
"""

WEEKLY_PLAN_SUGGESTION_SQL = f"""
WITH l AS (SELECT max(day) AS last FROM tickets),
s AS (SELECT p.product_id, isodow(s.day) AS weekday, sum(s.units) AS sold
      FROM ({SALE_LINES_SQL}) s JOIN products p ON p.plu = s.plu, l
      WHERE s.day > l.last - 28 GROUP BY ALL),
d AS (SELECT (last + i::INTEGER)::DATE AS day FROM l, range(1, 8) r(i))
SELECT d.day, p.product_id, coalesce(s.sold, 0)::DECIMAL(28,3) AS sold,
       greatest(ceil(coalesce(s.sold, 0) / 4), 0)::BIGINT AS suggested
FROM products p CROSS JOIN d LEFT JOIN s ON s.product_id = p.product_id AND s.weekday = isodow(d.day)
"""
