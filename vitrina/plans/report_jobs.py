"""Report jobs: period-over-period reports, statistics, quality checks, the
guarded fact refresh, the daily findings run and the mart exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.catalog import Tables
from vitrina.functions.calendar import as_date
from vitrina.functions.schema import conform
from vitrina.operators import detectors, facts as fx, plans, quality, reports
from vitrina.operators.sinks import VersionedTable
from vitrina.plans import stock_jobs
from vitrina.plans.facts_jobs import AS_OF, latest_facts, latest_weeks, window_facts
from vitrina.session import new_run_folder


def _tagged(spark, folder, as_of, period, date_range=None):
    facts = latest_facts(spark, folder, as_of, 2 * period) if date_range is None else window_facts(spark, folder, as_of)
    return reports.split_periods(facts, period, date_range)


def split_periods(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 14, date_range=None) -> DataFrame:
    """Fact rows tagged as current or previous period."""
    return conform(_tagged(spark, folder, as_of, period, date_range),
                   "channel string, sku string, line string, date date, revenue decimal(18,4), period string")


def ads_report(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 14, date_range=None) -> DataFrame:
    """Ad spend per series against the previous period, with ad ratio and ROAS."""
    return conform(reports.ads_report(_tagged(spark, folder, as_of, period, date_range)),
                   "channel string, line string, spend double, prev_spend double, spend_change_pct double, "
                   "ad_ratio double, ad_ratio_change double, revenue double, roas double")


def finance_report(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 14, date_range=None) -> DataFrame:
    """Margin per series against the previous period, with cost share and receivables."""
    return conform(reports.finance_report(_tagged(spark, folder, as_of, period, date_range)),
                   "channel string, line string, margin double, prev_margin double, margin_change_pct double, "
                   "margin_pct double, margin_pct_change double, channel_cost_pct double, receivable double")


def expenses_by_item(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 14, date_range=None) -> DataFrame:
    """Expense items of the current period with shares, changes and a total."""
    return conform(reports.expenses_by_item(_tagged(spark, folder, as_of, period, date_range)),
                   "item string, amount double, prev_amount double, share_pct double, change_pct double, rank int")


def expenses_by_series(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 14, date_range=None) -> DataFrame:
    """Total expenses per channel and line against revenue and the previous period."""
    return conform(reports.expenses_by_series(_tagged(spark, folder, as_of, period, date_range)),
                   "channel string, line string, cost double, revenue double, share_pct double, "
                   "prev_cost double, change_pct double")


def metric_correlations(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 60,
                        min_abs: float = 0.4, min_n: int = 15) -> DataFrame:
    """Strongest correlations among nine daily business metrics."""
    return conform(reports.metric_correlations(latest_facts(spark, folder, as_of, period + 1), period, min_abs, min_n),
                   "metric_a string, metric_b string, r double, n bigint, strong boolean")


def top_correlation_per_line(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 60,
                             min_abs: float = 0.4, min_n: int = 15) -> DataFrame:
    """Each product line's strongest metric correlation."""
    return conform(reports.top_correlation_per_line(latest_facts(spark, folder, as_of, period + 1), period, min_abs, min_n),
                   "line string, metric_a string, metric_b string, r double, n bigint")


def weekday_seasonality(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 70, pct: float = 15,
                        min_n: int = 4) -> DataFrame:
    """Weekdays on which a line's revenue is consistently off its daily mean."""
    return conform(reports.weekday_seasonality(latest_facts(spark, folder, as_of, period + 1), period, pct, min_n),
                   "line string, weekday int, weekday_mean double, overall_mean double, dev_pct double, n bigint")


def weekly_trend(spark: SparkSession, folder: str, as_of=AS_OF, period: int = 70, rho: float = 0.6,
                 min_weeks: int = 5) -> DataFrame:
    """Lines whose weekly revenue rises or falls steadily."""
    return conform(reports.weekly_trend(latest_facts(spark, folder, as_of, period + 1), period, rho, min_weeks),
                   "line string, weeks int, rho double, change_pct double")


def week_reconciliation(spark: SparkSession, folder: str, channel: str = "WB", week: int = 47, as_of=AS_OF,
                        line: str | None = None, year: int | None = None) -> DataFrame:
    """Raw revenue, margin and ad spend of one channel in one ISO week."""
    out = reports.week_reconciliation(window_facts(spark, folder, as_of), channel, week, as_of, line, year)
    return conform(out, "channel string, line string, year int, week int, start date, end date, "
                        "revenue decimal(28,4), margin decimal(28,4), ad_spend decimal(28,4), days bigint, "
                        "complete boolean")


def lines_in_week(spark: SparkSession, folder: str, channel: str = "WB", week: int = 47, as_of=AS_OF,
                  year: int | None = None) -> DataFrame:
    """Product lines one channel sold in one ISO week."""
    out = reports.lines_in_week(window_facts(spark, folder, as_of), channel, week, as_of, year)
    return conform(out, "line string, position int")


def freshness_check(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Whether the facts are stale, overall and per channel."""
    return conform(quality.freshness_check(Tables(spark, folder).channel_facts, as_of),
                   "channel string, newest_date date, stale boolean")


def profile_extracts(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90,
                     expected: dict | None = None) -> DataFrame:
    """Per channel extract profile beside optional expected rows and revenue."""
    exp = None
    if expected:
        rows = [(ch, v.get("rows"), v.get("revenue")) for ch, v in expected.items()]
        exp = spark.createDataFrame(rows, "channel string, expected_rows bigint, expected_revenue decimal(28,4)")
    out = quality.profile_extracts(fx.in_window(Tables(spark, folder).channel_facts, as_of, days), exp)
    return conform(out, "channel string, rows bigint, distinct_keys bigint, first_date date, last_date date, "
                        "missing_dates bigint, revenue decimal(28,4), null_revenue_rows bigint, expected_rows bigint, "
                        "expected_revenue decimal(28,4), revenue_gap decimal(29,4)")


def guarded_fact_refresh(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90, slack: int = 5,
                         min_rows: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Rebuild the fact table from the extract window; publish only if every channel passes.

    The window's deduplicated facts are staged once (a written version, which
    also cuts the lineage), the guard reads the staged copy, and the version
    is published only when all verdicts pass. On failure it is removed, and the
    previous published version stays current.
    """
    min_rows = quality.MIN_ROWS if min_rows is None else min_rows
    raw = Tables(spark, folder).channel_facts
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    table = VersionedTable(spark, f"{out_dir.rstrip('/') if out_dir else new_run_folder(spark, 'facts')}/facts")
    version = table.stage(fx.abs_ozon_signs(window_facts(spark, folder, as_of, days)))
    staged = spark.read.parquet(table.version_path(version))
    channels = raw.select("channel").distinct()
    verdict = quality.extract_guard(staged, channels, start, min_rows, slack)
    verdict = conform(verdict, "channel string, rows bigint, first_date date, last_date date, passed boolean")
    rows = verdict.collect()
    if rows and all(r["passed"] for r in rows):
        table.publish(version)
    else:
        table.discard(version)
    return spark.createDataFrame(rows, verdict.schema)


def daily_report_run(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 8, out_dir: str | None = None,
                     stock_qty: float = 5, cover_days: float = 5) -> DataFrame:
    """The daily report: six detectors' findings, report date and staleness, written for the day."""
    t = Tables(spark, folder)
    report_date = detectors.newest_date(fx.before(t.channel_facts, as_of))
    findings = detectors.daily_findings(
        detectors.revenue_anomalies(window_facts(spark, folder, as_of, 35)),
        detectors.top_movers(latest_facts(spark, folder, as_of, 2, having=("sku",)), t.sku_catalog),
        detectors.ad_ratio_spikes(window_facts(spark, folder, as_of, 35)),
        detectors.low_stock(stock_jobs.stock_history_frame(spark, folder), stock_qty, top=k),
        detectors.low_cover(latest_facts(spark, folder, as_of), t.sku_catalog, cover_days, top=k),
        detectors.plan_pace(latest_weeks(spark, folder, as_of), plans.plan_by_channel(t.plan_targets)),
        stock_qty=stock_qty, cover_days=cover_days, k=k, report_date=report_date,
        stale=detectors.stale_flag(report_date, as_of))
    findings = conform(findings, "section string, rank int, channel string, line string, sku string, value double, "
                                 "baseline double, change_pct double, report_date date, stale boolean")
    root = out_dir.rstrip("/") if out_dir else new_run_folder(spark, "findings")
    findings.write.mode("overwrite").parquet(f"{root}/findings/report_day={as_date(as_of).isoformat()}")
    return spark.read.parquet(f"{root}/findings/report_day={as_date(as_of).isoformat()}")


# Report exports: (view name, sort columns, output labels by mart column).
EXPORT_VIEWS = {
    "sales_by_day": (("date", "channel", "line"), {
        "date": "Дата", "channel": "Маркетплейс", "line": "Направление", "revenue": "Выручка без НДС",
        "margin": "Маржа", "ad_spend": "Продвижение", "net_qty": "Выкупы, шт"}),
    "stock_by_sku": (("date", "sku"), {
        "date": "Дата", "sku": "SKU", "available": "Доступно", "total": "Всего", "in_transit": "В пути",
        "all_sources": "Все источники"}),
    "plans": (("week_key", "channel", "line"), {
        "week_key": "Неделя", "channel": "Маркетплейс", "line": "Направление", "plan_revenue": "План выручки",
        "plan_margin": "План маржи"}),
    "catalogue": (("sku",), {
        "sku": "SKU", "name": "Наименование", "line": "Направление", "wb_article": "Артикул WB", "ozon_article": "Артикул Ozon",
        "yandex_sku": "SKU Яндекс", "wb_id": "ID WB", "ozon_id": "ID Ozon"}),
    "kpi_by_day": (("date",), {"date": "Дата", "revenue": "Выручка без НДС", "ad_spend": "Продвижение"}),
    "expenses_by_day": (("date", "channel"), {
        "date": "Дата", "channel": "Маркетплейс", "commission": "Комиссия", "logistics_fwd": "Логистика",
        "cogs": "Себестоимость"}),
}


def export_view(mart: DataFrame, catalogue: DataFrame, view: str) -> DataFrame:
    """The rows of one report view, from the sales mart or, for the catalogue view, the catalogue itself."""
    d = F.col("date")
    if view == "sales_by_day":
        return (mart.filter(F.col("channel").isNotNull()).groupBy("date", "channel", "line")
                .agg(*[F.sum(c).alias(c) for c in ("revenue", "margin", "ad_spend", "net_qty")]))
    if view == "stock_by_sku":
        return mart.filter(F.col("channel").isNull()).select("date", "sku", "available", "total", "in_transit", "all_sources")
    if view == "plans":
        return mart.filter(F.col("plan_revenue").isNotNull()).select(
            "week_key", "channel", "line", "plan_revenue", "plan_margin").distinct()
    if view == "catalogue":
        return catalogue.select(*EXPORT_VIEWS[view][1])
    if view == "kpi_by_day":
        return mart.groupBy(d).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
                                   F.coalesce(F.sum("ad_spend"), F.lit(0)).alias("ad_spend"))
    return (mart.filter(F.col("channel").isNotNull()).groupBy("date", "channel")
            .agg(*[F.sum(c).alias(c) for c in ("commission", "logistics_fwd", "cogs")]))


def _as_text(c: str, dtype: str):
    col = F.col(c)
    if dtype in ("timestamp", "timestamp_ntz", "date"):
        return F.date_format(col, "yyyy-MM-dd")
    return col


def export_mart_files(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write six views of the sales mart as CSV report files.

    Each view is sorted, its columns relabelled for the report reader, null
    written as an empty cell and dates as yyyy-MM-dd; numbers stay numeric.
    Each view is written with a full replace of its own folder. Returns one
    row per view with its path and row count, read back from the files.
    """
    root = out_dir.rstrip("/") if out_dir else new_run_folder(spark, "exports")
    # Materialise the mart once; the six views then read the written table.
    mart = VersionedTable(spark, f"{root}/_mart").replace(stock_jobs.sales_mart_frame(spark, folder, as_of))
    out = None
    for view, (order, labels) in EXPORT_VIEWS.items():
        df = export_view(mart, Tables(spark, folder).sku_catalog, view)
        types = dict(df.dtypes)
        df = df.orderBy(*order).select(*[_as_text(c, types[c]).alias(label) for c, label in labels.items()])
        path = f"{root}/{view}"
        df.write.mode("overwrite").option("header", True).option("emptyValue", "").option("nullValue", "").csv(path)
        written = spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(view).alias("view"), F.lit(path).alias("path"), "rows")
        out = written if out is None else out.unionByName(written)
    return out
