"""Jobs against their reference SQL over the sf0.01 tables and the odd
tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from comal.plans import catalog as PC
from comal.plans import changes as PX
from comal.plans import kitchen as PK
from comal.plans import quality as PQ
from comal.plans import sales as PS
from tests.oracle import assert_same

def _extract_all_days(spark, root):
    start, end = PS.sale_day_range(spark, root)
    return PS.pos_sales_extract(spark, root, start, end)


def _grid_latest_day(spark, root):
    return PK.plan_grid(spark, root, PK.latest_plan_day(spark, root))


def _plan_lines_all_days(spark, root):
    return PK.plan_lines_in_range(spark, root, *PK.full_day_range(spark, root, "plan_lines"))


def _range_report_all_days(spark, root):
    return PK.production_range_report(spark, root, *PK.full_day_range(spark, root, "production"))


CASES = [
    (PK.daily_plan_vs_actual, PK.DAILY_PLAN_VS_ACTUAL_SQL),
    (PK.destination_plan_vs_actual, PK.DESTINATION_PLAN_VS_ACTUAL_SQL),
    (PK.kitchen_board, PK.KITCHEN_BOARD_SQL),
    (PK.board_progress, PK.BOARD_PROGRESS_SQL),
    (PK.destination_pivot, PK.DESTINATION_PIVOT_SQL),
    (PK.production_completion, PK.PRODUCTION_COMPLETION_SQL),
    (PK.board_labels, PK.BOARD_LABELS_SQL),
    (PK.daily_summary_totals, PK.DAILY_SUMMARY_TOTALS_SQL),
    (PK.plan_grid_totals, PK.PLAN_GRID_TOTALS_SQL),
    (_grid_latest_day, PK.PLAN_GRID_SQL),
    (_plan_lines_all_days, PK.PLAN_LINES_IN_RANGE_SQL),
    (_range_report_all_days, PK.PRODUCTION_RANGE_REPORT_SQL),
    (PC.catalog_by_room, PC.CATALOG_BY_ROOM_SQL),
    (PC.cook_roster, PC.COOK_ROSTER_SQL),
    (PC.active_destination_list, PC.ACTIVE_DESTINATION_LIST_SQL),
    (PC.catalog_text_cleanup, PC.CATALOG_TEXT_CLEANUP_SQL),
    (PS.venue_counts, PS.VENUE_COUNTS_SQL),
    (PS.sales_kpis, PS.SALES_KPIS_SQL),
    (PS.formatted_sales_kpis, PS.FORMATTED_SALES_KPIS_SQL),
    (PS.product_categories, PS.PRODUCT_CATEGORIES_SQL),
    (PS.sales_category_attach, PS.SALES_CATEGORY_ATTACH_SQL),
    (PS.sales_bi_export, PS.SALES_BI_EXPORT_SQL),
    (PS.top_categories, PS.TOP_CATEGORIES_SQL),
    (PS.category_master_conflicts, PS.CATEGORY_MASTER_CONFLICTS_SQL),
    (PS.own_production_units_by_dish, PS.OWN_PRODUCTION_UNITS_BY_DISH_SQL),
    (PS.produced_vs_sold, PS.PRODUCED_VS_SOLD_SQL),
    (PS.category_sales_summary, PS.CATEGORY_SALES_SUMMARY_SQL),
    (PS.weekday_sales_profile, PS.WEEKDAY_SALES_PROFILE_SQL),
    (_extract_all_days, PS.POS_SALES_EXTRACT_SQL),
    (PS.sales_product_master, PS.SALES_PRODUCT_MASTER_SQL),
    (PS.reused_ticket_numbers, PS.REUSED_TICKET_NUMBERS_SQL),
    (PS.own_production_units_by_room, PS.OWN_PRODUCTION_UNITS_BY_ROOM_SQL),
    (PS.approx_daily_tickets, PS.APPROX_DAILY_TICKETS_SQL),
    (PQ.latest_change_per_key, PQ.LATEST_CHANGE_PER_KEY_SQL),
    (PQ.latest_production_rows, PQ.LATEST_PRODUCTION_ROWS_SQL),
    (PQ.table_counts, PQ.TABLE_COUNTS_SQL),
    (PQ.key_violations, PQ.KEY_VIOLATIONS_SQL),
    (PQ.production_event_validation, PQ.PRODUCTION_EVENT_VALIDATION_SQL),
    (PQ.plan_item_validation, PQ.PLAN_ITEM_VALIDATION_SQL),
    (PQ.event_local_times, PQ.EVENT_LOCAL_TIMES_SQL),
    (PX.production_event_apply, PX.PRODUCTION_EVENT_APPLY_SQL),
    (PX.production_line_event_apply, PX.PRODUCTION_LINE_EVENT_APPLY_SQL),
    (PX.plan_batch_upsert, PX.PLAN_BATCH_UPSERT_SQL),
    (PX.plan_revisions, PX.PLAN_REVISIONS_SQL),
    (PK.kitchen_peak_load, PK.KITCHEN_PEAK_LOAD_SQL),
    (PK.monthly_kitchen_report, PK.MONTHLY_KITCHEN_REPORT_SQL),
    (PS.bought_together, PS.BOUGHT_TOGETHER_SQL),
    (PS.sales_reconciliation, PS.SALES_RECONCILIATION_SQL),
    (PS.weekly_plan_suggestion, PS.WEEKLY_PLAN_SUGGESTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
