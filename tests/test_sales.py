"""Point-of-sale jobs over the sf0.01 tables: category attachment laws and
the BI export's reconciliation with the plain sale lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from comal.operators import sales as S
from comal.plans import sales as PS
from comal.sources.tables import Tables


def test_attach_by_item_equals_lookup_by_name(spark, sf01):
    t = Tables(spark, sf01)
    lines = S.sale_lines(t.ticket_lines, t.tickets, t.store_items, t.merch_lines)
    lookup = S.category_lookup(PS.sales_product_master(spark, sf01))
    by_name = S.attach_category(
        lines.select(S.ticket_id().alias("ticket_id"), "plu", "product", "department", "gross"), lookup
    ).select("ticket_id", "plu", "product", "department", "gross", "category")
    by_item = PS.sales_category_attach(spark, sf01)
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert key(by_item) == key(by_name)


def test_attachment_keeps_every_line(spark, sf01):
    plain = PS.sale_lines(spark, sf01).agg(F.count(F.lit(1)), F.sum("gross")).collect()[0]
    attached = PS.sales_category_attach(spark, sf01).agg(F.count(F.lit(1)), F.sum("gross")).collect()[0]
    export = PS.sales_bi_export(spark, sf01).agg(F.count(F.lit(1)), F.sum("gross")).collect()[0]
    assert tuple(plain) == tuple(attached) == tuple(export)


def test_top_categories_are_the_largest_counts(spark, sf01):
    top = PS.top_categories(spark, sf01).collect()
    counts = (
        PS.sales_category_attach(spark, sf01).where(F.col("category").isNotNull())
        .groupBy("category").count().collect()
    )
    expected = sorted(((-r["count"], r.category) for r in counts))[:5]
    assert [(r.rank, r.category, r.rows) for r in top] == [
        (i + 1, c, -n) for i, (n, c) in enumerate(expected)
    ]


def test_kpis_reconcile_with_lines(spark, sf01):
    kpis = PS.sales_kpis(spark, sf01).collect()[0]
    lines = S.with_amounts(PS.sale_lines(spark, sf01))
    totals = lines.agg(F.sum("net"), F.sum("gross"), F.sum("margin"),
                       F.count_distinct(S.ticket_id())).collect()[0]
    assert (kpis.total_net, kpis.total_gross, kpis.total_margin, kpis.tickets) == tuple(totals)
    assert abs(kpis.mean_ticket_net - float(totals[0]) / totals[3]) < 1e-6
