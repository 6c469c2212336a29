"""Plan shapes that matter at scale: equi-joins only, no Python in the hot path,
date filters pushed to the scan, one evaluation of the newest-date subquery."""

import re

import pytest

from vitrina.plans import facts_jobs, ingest_jobs, ledger_jobs, report_jobs, stock_jobs

PYTHON_NODES = r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF)"
LOOP_JOINS = r"(BroadcastNestedLoopJoin|CartesianProduct)"

LAZY_JOBS = [
    facts_jobs.revenue_anomalies, facts_jobs.top_movers, facts_jobs.ad_ratio_spikes, facts_jobs.low_cover,
    facts_jobs.plan_pace, facts_jobs.unit_economics, facts_jobs.trailing_metrics, facts_jobs.current_metrics,
    facts_jobs.select_active_skus, facts_jobs.total_repeated_measure,
    stock_jobs.stock_history_frame, stock_jobs.unit_cost_frame, stock_jobs.valued_stock_frame,
    stock_jobs.sellable_stock_total, stock_jobs.stock_by_channel, stock_jobs.own_stock_rows, stock_jobs.sales_mart,
    ledger_jobs.load_audit, ledger_jobs.select_ingest_window, ledger_jobs.other_deductions, ledger_jobs.sku_day_fact,
    ledger_jobs.ledger_fee_breakdown, report_jobs.ads_report, report_jobs.finance_report, report_jobs.expenses_by_item,
    report_jobs.metric_correlations, report_jobs.top_correlation_per_line, report_jobs.weekday_seasonality,
    report_jobs.weekly_trend, ingest_jobs.ad_statistics_frame, ingest_jobs.posting_revenue_by_sku_day,
    ingest_jobs.ad_spend_reconciliation,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_loop_joins(spark, data_root, job):
    plan = physical(job(spark, f"{data_root}/sf0.01"))
    assert not re.search(PYTHON_NODES, plan)
    assert not re.search(LOOP_JOINS, plan)


def test_window_filters_reach_the_scan(spark, data_root):
    df = facts_jobs.revenue_anomalies(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,2026-10-27\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(date,2026-12-01\)", plan)


def test_newest_date_is_one_subquery(spark, data_root):
    plan = facts_jobs.revenue_anomalies(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"Subquery subquery#(\d+)", plan))) == 1


def test_stock_scan_reads_only_needed_columns(spark, data_root):
    plan = physical(stock_jobs.own_stock_by_sku(spark, f"{data_root}/sf0.01"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    stock = [s for s in schemas if "history_id" in s]
    assert stock and all("created_at" not in s for s in stock)


def test_newest_day_is_found_in_the_date_column_alone_and_limits_the_scan(spark, data_root):
    from vitrina.plans.facts_jobs import latest_facts
    plan = latest_facts(spark, f"{data_root}/sf0.001", days=2)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date:date>" in plan
    below_first_shuffle = plan[plan.rindex("hashpartitioning", 0, plan.index("FileScan")):plan.index("FileScan")]
    assert "date_sub" in below_first_shuffle
