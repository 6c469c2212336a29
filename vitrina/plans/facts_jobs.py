"""Jobs over the daily channel facts: windows, detectors and fact aggregates.

Each job takes a Spark session and the folder that holds the input tables,
plus its parameters, and returns a lazy DataFrame with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.catalog import Tables
from vitrina.functions.calendar import iso_week_key
from vitrina.functions.schema import conform
from vitrina.operators import detectors, facts as fx, plans

AS_OF = "2026-12-01"


def deduped_facts(spark: SparkSession, folder: str) -> DataFrame:
    """F: the channel facts with extract overlaps removed."""
    return fx.dedup_facts(Tables(spark, folder).channel_facts)


def window_facts(spark: SparkSession, folder: str, as_of=AS_OF, days: int | None = None) -> DataFrame:
    """F restricted to the days before as_of (all of them when days is None).

    The date filter is applied before deduplication: the dedup key contains
    the date, so this is equivalent, and it lets the filter reach the scan.
    """
    raw = Tables(spark, folder).channel_facts
    raw = fx.before(raw, as_of) if days is None else fx.in_window(raw, as_of, days)
    return fx.dedup_facts(raw)


def latest_facts(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 1, having=()) -> DataFrame:
    """F restricted to the ``days`` days that end on the newest day before as_of.

    The newest day comes from the raw rows, of which the subquery reads the date alone (and the
    columns ``having``, if rows without them don't count): removing overlaps never empties a day. The
    range reaches the scan, and only rows inside it are deduplicated.
    """
    raw = fx.before(Tables(spark, folder).channel_facts, as_of)
    counted = raw.dropna(subset=list(having)) if having else raw
    newest = counted.select(F.max("date")).scalar()
    return fx.dedup_facts(raw.filter(F.col("date") >= F.date_sub(newest, days - 1)))


def latest_weeks(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The newest week with a channel and line, for comparing it with its plan.

    Two weeks of rows: if a later extract leaves the newest days without lines, the newest week that
    remains is still whole.
    """
    return latest_facts(spark, folder, as_of, 14, having=("channel", "line"))


def scan_mart_window(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 35) -> DataFrame:
    """Raw fact rows of the N whole days before as_of (as_of's day is incomplete)."""
    return fx.in_window(Tables(spark, folder).channel_facts, as_of, days)


def revenue_anomalies(spark: SparkSession, folder: str, as_of=AS_OF, lookback: int = 35,
                      pct: float = 20, z: float = 2, floor: float = 500) -> DataFrame:
    """Which channel and product line had unusual revenue on the latest day."""
    out = detectors.revenue_anomalies(window_facts(spark, folder, as_of, lookback), pct=pct, z=z, floor=floor)
    return conform(out, "channel string, line string, revenue double, mean double, pct_dev double, "
                        "z double, baseline_days int, rank int")


def top_movers(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """SKUs whose revenue moved most from the day before the latest day."""
    out = detectors.top_movers(latest_facts(spark, folder, as_of, 2, having=("sku",)), Tables(spark, folder).sku_catalog, k=k)
    return conform(out, "sku string, name string, prev_revenue double, last_revenue double, delta double, "
                        "pct double, rank int")


def ad_ratio_spikes(spark: SparkSession, folder: str, as_of=AS_OF, lookback: int = 35, pp: float = 10) -> DataFrame:
    """Series whose ad-spend ratio on the latest day jumped against its recent mean."""
    out = detectors.ad_ratio_spikes(window_facts(spark, folder, as_of, lookback), pp=pp)
    return conform(out, "channel string, line string, ratio double, mean double, diff double, rank int")


def low_cover(spark: SparkSession, folder: str, as_of=AS_OF, days: float = 5) -> DataFrame:
    """SKUs with few days of stock cover left on the latest day."""
    out = detectors.low_cover(latest_facts(spark, folder, as_of), Tables(spark, folder).sku_catalog, days=days)
    return conform(out, "sku string, name string, cover_days double, rank int")


def plan_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly channel plans by product line from the long plan sheet."""
    out = plans.plan_by_channel(Tables(spark, folder).plan_targets)
    return conform(out, "channel string, line string, week_key int, plan_revenue decimal(18,4), "
                        "plan_margin decimal(18,4), plan_margin_pct decimal(18,4)")


def plan_total(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly all-channel plans by product line."""
    out = plans.plan_total(Tables(spark, folder).plan_targets)
    return conform(out, "line string, week_key int, total_plan_revenue decimal(18,4), "
                        "total_plan_margin decimal(18,4), total_plan_margin_pct decimal(18,4)")


def plan_pace(spark: SparkSession, folder: str, as_of=AS_OF, pct: float = 15) -> DataFrame:
    """Series running ahead of or behind the pro-rated weekly plan."""
    out = detectors.plan_pace(latest_weeks(spark, folder, as_of),
                              plans.plan_by_channel(Tables(spark, folder).plan_targets), pct=pct)
    return conform(out, "channel string, line string, revenue double, expected double, pct_dev double, rank int")


def normalise_cost_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Returns and logistics per (channel, sku, date) with Ozon's signs made positive."""
    out = fx.normalise_cost_signs(deduped_facts(spark, folder))
    return conform(out, "channel string, sku string, date date, returns_amount decimal(28,4), "
                        "logistics_fwd decimal(28,4), logistics_rev decimal(28,4)")


def derive_finance_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Receivable and list-price revenue on every fact row."""
    out = fx.derive_finance_columns(Tables(spark, folder).channel_facts)
    return conform(out, "channel string, sku string, date date, extracted_at timestamp, gross_revenue decimal(18,4), "
                        "channel_cost decimal(18,4), net_qty bigint, list_price decimal(18,4), "
                        "receivable decimal(19,4), list_revenue decimal(38,4)")


def daily_kpi_series(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 35) -> DataFrame:
    """Revenue and ad spend per day over the report window."""
    out = fx.daily_kpi_series(window_facts(spark, folder, as_of, days))
    return conform(out, "date date, revenue decimal(28,4), ad_spend decimal(28,4)")


def channel_stock_total(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace-held stock per SKU and day over all channels."""
    out = fx.channel_stock_total(deduped_facts(spark, folder))
    return conform(out, "date date, sku string, channel_stock bigint")


def unit_economics(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Net units, average buyer price and cost share per channel and SKU."""
    out = fx.unit_economics(window_facts(spark, folder, as_of, days))
    return conform(out, "channel string, sku string, ordered_qty bigint, returned_qty bigint, net_qty bigint, "
                        "gross_revenue decimal(28,4), revenue decimal(28,4), cogs decimal(28,4), "
                        "buyer_price double, cost_share double")


def funnel_rates(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """WB cart, order and buyout rates and paid/organic click shares per SKU."""
    out = fx.funnel_rates(window_facts(spark, folder, as_of, days))
    return conform(out, "sku string, clicks bigint, ad_clicks bigint, carts bigint, orders bigint, sales bigint, "
                        "cart_rate double, order_rate double, click_to_order double, buyout_rate double, "
                        "paid_share double, organic_share double")


def trailing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """WB trailing 6- and 30-day funnel metrics per SKU and day."""
    out = fx.trailing_metrics(deduped_facts(spark, folder))
    return conform(out, "sku string, date date, clicks_6 double, clicks_30 double, orders_6 double, "
                        "orders_30 double, sales_6 double, sales_30 double, negatives_6 double, "
                        "negatives_30 double, cart_rate_6 double, cart_rate_30 double, "
                        "buyout_rate_6 double, buyout_rate_30 double")


def current_metrics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """As-of stock, trailing daily sales and days of cover per channel and SKU."""
    out = fx.current_metrics(deduped_facts(spark, folder), as_of)
    return conform(out, "channel string, sku string, stock_date date, stock bigint, sales_30 double, "
                        "cover_days double")


def select_active_skus(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Per channel, the SKUs worth extracting."""
    t = Tables(spark, folder)
    out = fx.select_active_skus(t.sku_catalog, fx.in_window(t.channel_facts, as_of, days))
    return conform(out, "channel string, sku string, by_flag boolean, by_activity boolean")


def total_repeated_measure(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 35) -> DataFrame:
    """Plan revenue per channel counted once per native grain, beside the naive sum."""
    rows = (window_facts(spark, folder, as_of, days).filter(F.col("line").isNotNull())
            .withColumn("week_key", iso_week_key("date")))
    plan = plans.plan_by_channel(Tables(spark, folder).plan_targets).select(
        "channel", "line", "week_key", "plan_revenue")
    joined = rows.join(plan, ["channel", "line", "week_key"], "inner")
    grain = (joined.filter(F.col("plan_revenue").isNotNull())
             .groupBy("channel", "line", "week_key").agg(F.max("plan_revenue").alias("plan_revenue"))
             .groupBy("channel").agg(F.sum("plan_revenue").alias("plan_revenue")))
    naive = joined.groupBy("channel").agg(F.sum("plan_revenue").alias("naive_sum"))
    out = naive.join(grain, "channel", "left")
    return conform(out, "channel string, plan_revenue decimal(38,4), naive_sum decimal(38,4)")
