"""New ids for products, cooks and destinations, on made-up tables."""

from __future__ import annotations

import datetime as dt

from comal.operators import quality as Q
from comal.plans import catalog as PC
from comal.schemas import COOKS, DESTINATIONS, PLAN_LINES, PRODUCTION, PRODUCTS

DAY = dt.date(2026, 4, 8)


def _tables(spark):
    make = spark.createDataFrame
    return {
        "products": make([(i, str(i), f"P{i}", "Frío", None) for i in (1, 2, 3)], PRODUCTS),
        "cooks": make([(1, "Ana"), (2, "Luis")], COOKS),
        "destinations": make([(1, "Comedor", True), (2, "Sala", False)], DESTINATIONS),
        "plan_lines": make([(DAY, 1, 1, 5), (DAY, 2, 2, 6), (DAY, 9, 9, 7), (DAY, None, 1, 8)], PLAN_LINES),
        "production": make([(DAY, 1, 4, 0, None, 1, None, None, None), (DAY, 2, 3, 0, None, None, None, None, None)], PRODUCTION),
        "production_lines": make([(DAY, 1, 2, 4)], PLAN_LINES),
    }


CHANGES = [
    ("products", 1, 100), ("products", 1, 100), ("cooks", 1, 200), ("destinations", 2, 300),
    ("products", 8, 101), ("products", 2, 3), ("products", 2, 102), ("products", 3, 103), ("products", 3, 104),
    ("cooks", 2, None), ("stores", 1, 2),
]


def test_children_follow_and_bad_changes_are_rejected(spark, workdir):
    tables = _tables(spark)
    for name, df in tables.items():
        df.write.parquet(f"{workdir}/{name}.parquet")
    changes = spark.createDataFrame(CHANGES, "table_name string, old_id long, new_id long")
    rows, rejected = PC.key_update_cascade(spark, workdir, changes, f"{workdir}/next")
    assert {(r.table_name, r.old_id, r.new_id): r.reason for r in rejected.collect()} == {
        ("products", 8, 101): "unknown id", ("products", 2, 3): "id in use", ("products", 2, 102): "ambiguous",
        ("products", 3, 103): "ambiguous", ("products", 3, 104): "ambiguous", ("cooks", 2, None): "missing id",
        ("stores", 1, 2): "unknown id"}
    assert sorted((tuple(r) for r in rows.collect()), key=repr) == sorted([
        ("plan_lines", DAY, 100, 1, None, 5), ("plan_lines", DAY, 2, 300, None, 6), ("plan_lines", DAY, 9, 9, None, 7),
        ("plan_lines", DAY, None, 1, None, 8), ("production", DAY, 100, None, 200, 4), ("production", DAY, 2, None, None, 3),
        ("production_lines", DAY, 100, 300, None, 4)], key=repr)
    ids = lambda name: sorted(r[0] for r in spark.read.parquet(f"{workdir}/next/{name}").select(Q.ID_COLUMNS[name]).collect())
    assert (ids("products"), ids("cooks"), ids("destinations")) == ([2, 3, 100], [2, 200], [1, 300])


def test_ids_in_use_cannot_be_swapped(spark):
    changes = spark.createDataFrame([("cooks", 1, 2), ("cooks", 2, 1)], "table_name string, old_id long, new_id long")
    assert {r.reason for r in Q.judge_key_changes(_tables(spark), changes).collect()} == {"id in use"}
