"""Rows of the report views, from a small sales mart made up for the test."""

import datetime as dt

import pytest

from vitrina.operators.sinks import VersionedTable
from vitrina.plans import report_jobs

DAY = dt.date(2026, 11, 2)
MART = ("date date, channel string, line string, sku string, revenue long, margin long, ad_spend long, net_qty long, available long, total long, in_transit long, "
        "all_sources long, week_key int, plan_revenue long, plan_margin long, commission long, logistics_fwd long, cogs long")
ROWS = [(DAY, "WB", "Shoes", "a", 10, 4, 1, 2, None, None, None, None, 202645, 100, 40, 3, 2, 5),
        (DAY, "WB", "Shoes", "b", 5, None, 1, 1, None, None, None, None, 202645, 100, 40, 1, None, 2),
        (DAY, "Ozon", "Hats", "c", None, 1, None, 1, None, None, None, None, 202645, None, None, None, None, None),
        (DAY, None, "Shoes", "a", None, None, None, None, 7, 9, 1, 12, 202645, None, None, None, None, None)]
CATALOGUE = [("a", "A", "Shoes", "wa", None, "ya", 1, None), ("b", None, None, None, "ob", None, None, 2)]
WANTED = {
    "sales_by_day": {(DAY, "WB", "Shoes", 15, 4, 2, 3), (DAY, "Ozon", "Hats", None, 1, None, 1)},
    "stock_by_sku": {(DAY, "a", 7, 9, 1, 12)},
    "plans": {(202645, "WB", "Shoes", 100, 40)},
    "catalogue": set(CATALOGUE),
    "kpi_by_day": {(DAY, 15, 2)},
    "expenses_by_day": {(DAY, "WB", 4, 2, 7), (DAY, "Ozon", None, None, None)},
}


@pytest.mark.parametrize("view", report_jobs.EXPORT_VIEWS)
def test_view(spark, view):
    mart = spark.createDataFrame(ROWS, MART)
    catalogue = spark.createDataFrame(CATALOGUE, "sku string, name string, line string, wb_article string, ozon_article string, yandex_sku string, wb_id long, ozon_id long")
    found = report_jobs.export_view(mart, catalogue, view).select(*report_jobs.EXPORT_VIEWS[view][1]).collect()
    assert {tuple(r) for r in found} == WANTED[view] and len(found) == len(WANTED[view])


def test_a_failed_refresh_leaves_nothing_behind(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    staged = lambda: {p.name for p in (tmp_path / "facts").glob("version=*")}
    passing = report_jobs.guarded_fact_refresh(spark, folder, min_rows={}, slack=90, out_dir=str(tmp_path))
    assert all(r.passed for r in passing.collect()) and len(staged()) == 1
    before = VersionedTable(spark, str(tmp_path / "facts")).current_version()
    failing = report_jobs.guarded_fact_refresh(spark, folder, min_rows={"WB": 10**9}, slack=90, out_dir=str(tmp_path))
    assert not all(r.passed for r in failing.collect()) and staged() == {f"version={before}"}
