"""Column expressions on small hand-built rows (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from comal.functions import labels, text
from comal.operators import sales
from comal.session import global_rank


def test_venue_from_ticket_prefix(spark):
    df = spark.createDataFrame([("10-7",), ("21-7",), ("101-7",), (None,)], "t string")
    got = [r[0] for r in df.select(sales.venue_from_ticket("t")).collect()]
    assert got == ["own shop", "own shop", "supermarket", "supermarket"]


def test_parse_quantity_text(spark):
    vals = [" 12 ", "12abc", "n/a", "", None, "007", "99999999999999999999999", "1 2"]
    df = spark.createDataFrame([(v,) for v in vals], "q string")
    got = [r[0] for r in df.select(text.parse_quantity("q")).collect()]
    assert got == [12, 0, 0, 0, 0, 7, 0, 0]
    lenient = [r[0] for r in df.select(text.leading_digits("q")).collect()]
    assert lenient[:3] == [12, 12, 0]


def test_clean_name_is_idempotent(spark):
    df = spark.createDataFrame([("\t lasaña de verduras \n",), ("PAN",)], "n string")
    once = df.select(text.clean_name("n").alias("n"))
    twice = once.select(text.clean_name("n").alias("n"))
    assert [r[0] for r in once.collect()] == ["LASAÑA DE VERDURAS", "PAN"]
    assert once.collect() == twice.collect()


def test_whole_percent_and_labels(spark):
    df = spark.createDataFrame([(13, 25), (0, 0), (1, 2), (30, 20)], "p long, q long")
    assert [r[0] for r in df.select(labels.whole_percent("p", "q")).collect()] == [52, 0, 50, 150]
    amounts = spark.createDataFrame([(Decimal("1234567.50"),), (Decimal("-4.5"),), (Decimal("2.5"),)],
                                    "v decimal(28,2)")
    assert [r[0] for r in amounts.select(labels.money_label("v")).collect()] == [
        "$1,234,568", "$-4", "$2"]


def test_global_rank_matches_a_single_sort(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), "id")
    ranked = global_rank(df, [F.col("k"), F.col("id")], "pos").orderBy("pos").collect()
    expected = sorted((r.k, r.id) for r in df.collect())
    assert [(r.k, r.id) for r in ranked] == expected
    assert [r.pos for r in ranked] == list(range(1, 5001))


def test_insert_new_products_and_cooks(spark):
    from comal.operators import catalog
    from comal.schemas import COOKS, PRODUCTS

    products = spark.createDataFrame([(1, "001", "SOPA", "Caliente", None)], PRODUCTS)
    rows = spark.createDataFrame(
        [(0, "002", " flan ", "Frío", " "), (1, "001", "OTRA", "Frío", None), (2, "003", "", "Frío", None),
         (3, "002 ", "REPETIDO", "Frío", None), (4, "004", "PIE", "Tibio", None), (5, "\t ", "PIE", "Frío", None),
         (6, "\tñ5", "PAN", "Frío", "\t"), (7, "N5", "PAN", "Frío", None)],
        "position int, plu string, name string, room string, package string",
    )
    nxt, conflicts, rejected = catalog.insert_products(products, rows)
    assert sorted(tuple(r) for r in nxt.collect()) == [
        (1, "001", "SOPA", "Caliente", None, False), (2, "002", "FLAN", "Frío", None, True),
        (3, "ñ5", "PAN", "Frío", None, True)]
    reasons = lambda df: sorted((r.position, r.reason) for r in df.collect())
    assert reasons(conflicts) == [(1, "exists"), (3, "repeated in list"), (7, "repeated in list")]
    assert reasons(rejected) == [(2, "empty name"), (4, "invalid room"), (5, "empty plu")]
    assert catalog.insert_products(nxt.drop("inserted"), rows)[0].where("inserted").count() == 0
    cooks = spark.createDataFrame([(5, "Ñusta Ríos ")], COOKS)
    names = spark.createDataFrame([(0, "ÑUSTA RIOS"), (1, "Pedro")], "position int, name string")
    nxt, conflicts = catalog.insert_cooks(cooks, names)
    assert sorted(tuple(r) for r in nxt.collect()) == [(5, "Ñusta Ríos ", False), (6, "Pedro", True)]
    again, _ = catalog.insert_cooks(nxt.drop("inserted"), names)
    assert again.where("inserted").count() == 0


def test_change_feed_from_json(spark, workdir):
    import json

    from comal.sources.changes import read_change_feed

    # Made-up plan submission payloads, one JSON object per line.
    lines = [
        {"seq": 1, "submitted_at": "2026-04-08T10:00:00Z", "day": "2026-04-08",
         "items": [{"product_id": 1, "destinations": [{"destination_id": 1, "quantity": " 4 "}]}]},
        {"seq": 2, "submitted_at": "2026-04-08T10:05:00Z", "day": None, "items": []},
    ]
    path = f"{workdir}/batches.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(x) for x in lines) + "\n{not json\n")
    df = read_change_feed(spark, path, "plan_batches", fmt="json")
    rows = df.where("seq IS NOT NULL").orderBy("seq").collect()
    assert rows[0].items[0].destinations[0].quantity == " 4 " and rows[0].day == dt.date(2026, 4, 8)
    assert rows[1].items == [] and rows[1].day is None
    assert df.count() == 3
