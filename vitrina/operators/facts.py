"""Daily channel facts: deduplication, windows and per-SKU aggregates.

Channel facts arrive as overlapping extract chunks, so the same (channel, SKU,
day) can appear several times: identical copies, and re-extractions a week
later with corrected values. ``dedup_facts`` turns them into F, the one
version of each fact row that every report reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.calendar import as_date, date_window

FACT_KEY = ("channel", "sku", "date")

# Money columns that Ozon reports with a negative sign.
OZON_SIGNED = ("returns_amount", "logistics_fwd", "logistics_rev")

# Flags of the SKU catalogue that say a SKU is listed on a channel.
CHANNEL_FLAGS = {"WB": "on_wb", "Ozon": "on_ozon", "Yandex": "on_yandex"}


def in_window(df: DataFrame, as_of, days: int, column: str = "date") -> DataFrame:
    """Rows with as_of - days <= date < as_of; the filter reaches the scan."""
    return df.filter(date_window(column, as_of, days))


def before(df: DataFrame, as_of, column: str = "date") -> DataFrame:
    return df.filter(F.col(column) < F.lit(as_date(as_of)))


def dedup_facts(facts: DataFrame) -> DataFrame:
    """F: identical rows collapse; per (channel, sku, date) only the latest
    extract remains (all of its distinct rows if several tie); rows without a
    SKU stay as they are.

    One scan and one shuffle: the window hash-partitions on (channel, sku,
    date, spread), and the following duplicate removal groups on all columns
    plus spread, a superset of those keys, so Spark reuses the partitioning
    instead of shuffling again. ``spread`` is 0 for rows with a SKU and a hash
    of the whole row for rows without one, so SKU-less rows (which the window
    does not filter) never gather in one (channel, null, date) group; equal
    rows still meet, so the duplicate removal stays exact.
    """
    spread = F.when(F.col("sku").isNull(), F.xxhash64(*facts.columns)).otherwise(F.lit(0))
    latest = F.max("extracted_at").over(Window.partitionBy(*FACT_KEY, "_spread"))
    return (facts.withColumn("_spread", spread)
            .withColumn("_latest", latest)
            .filter(F.col("sku").isNull() | (F.col("extracted_at") == F.col("_latest")))
            .drop("_latest")
            .dropDuplicates()
            .drop("_spread"))


def abs_ozon_signs(df: DataFrame, cols=OZON_SIGNED) -> DataFrame:
    """Ozon's negative returns and logistics become positive like other channels."""
    return df.withColumns({
        c: F.when(F.col("channel") == "Ozon", F.abs(F.col(c))).otherwise(F.col(c)) for c in cols
    })


def normalise_cost_signs(facts: DataFrame, cols=OZON_SIGNED) -> DataFrame:
    """Sum the signed columns per (channel, sku, date), then take Ozon's absolute value."""
    summed = (facts.filter(F.col("sku").isNotNull())
              .groupBy(*FACT_KEY)
              .agg(*[F.sum(c).alias(c) for c in cols]))
    return abs_ozon_signs(summed, cols)


def derive_finance_columns(facts: DataFrame) -> DataFrame:
    """receivable = gross revenue - channel cost; list revenue = net qty x list price."""
    return facts.withColumns({
        "receivable": F.col("gross_revenue") - F.col("channel_cost"),
        "list_revenue": F.col("net_qty") * F.col("list_price"),
    })


def daily_kpi_series(facts: DataFrame) -> DataFrame:
    """Revenue and ad spend per day over every channel, SKU and line."""
    return (facts.groupBy("date")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
                 F.coalesce(F.sum("ad_spend"), F.lit(0)).alias("ad_spend")))


def channel_stock_total(facts: DataFrame) -> DataFrame:
    """Marketplace-held stock per (date, upper-cased SKU), summed over channels."""
    return (facts.filter(F.col("sku").isNotNull() & F.col("channel_stock").isNotNull())
            .groupBy("date", F.upper("sku").alias("sku"))
            .agg(F.sum("channel_stock").alias("channel_stock")))


def unit_economics(facts: DataFrame) -> DataFrame:
    """Per (channel, sku): units, revenue, average buyer price and cost share."""
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    agg = (facts.filter(F.col("sku").isNotNull())
           .groupBy("channel", "sku")
           .agg(total("ordered_qty").alias("ordered_qty"),
                total("returned_qty").alias("returned_qty"),
                total("gross_revenue").alias("gross_revenue"),
                total("revenue").alias("revenue"),
                total("cogs").alias("cogs")))
    net = F.col("ordered_qty") - F.col("returned_qty")
    return agg.withColumns({
        "net_qty": net,
        "buyer_price": F.try_divide(F.col("gross_revenue").cast("double"), net.cast("double")),
        "cost_share": F.try_divide(F.col("cogs").cast("double"), F.col("revenue").cast("double")),
    })


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def funnel_rates(facts: DataFrame) -> DataFrame:
    """WB conversion funnel per SKU from summed clicks, carts, orders and sales."""
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    agg = (facts.filter((F.col("channel") == "WB") & F.col("sku").isNotNull())
           .groupBy("sku")
           .agg(total("clicks").alias("clicks"), total("ad_clicks").alias("ad_clicks"),
                total("carts").alias("carts"), total("funnel_orders").alias("orders"),
                total("funnel_sales").alias("sales")))
    paid = _ratio("ad_clicks", "clicks")
    return agg.withColumns({
        "cart_rate": _ratio("carts", "clicks"),
        "order_rate": _ratio("orders", "carts"),
        "click_to_order": _ratio("orders", "clicks"),
        "buyout_rate": _ratio("sales", "orders"),
        "paid_share": paid,
        "organic_share": F.lit(1.0) - paid,
    })


def trailing_metrics(facts: DataFrame, windows=(6, 30)) -> DataFrame:
    """WB trailing funnel metrics per (sku, date) over calendar-day windows.

    Counts are window sums divided by the window length (missing days count
    as 0); rates are ratios of window sums.
    """
    cols = ("clicks", "carts", "funnel_orders", "funnel_sales", "negatives")
    daily = (facts.filter((F.col("channel") == "WB") & F.col("sku").isNotNull())
             .groupBy("sku", "date")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols])
             .withColumn("_day", F.unix_date("date")))
    out = {}
    for n in windows:
        w = Window.partitionBy("sku").orderBy("_day").rangeBetween(1 - n, 0)
        sums = {c: F.sum(c).over(w) for c in cols}
        out[f"clicks_{n}"] = sums["clicks"] / F.lit(float(n))
        out[f"orders_{n}"] = sums["funnel_orders"] / F.lit(float(n))
        out[f"sales_{n}"] = sums["funnel_sales"] / F.lit(float(n))
        out[f"negatives_{n}"] = sums["negatives"] / F.lit(float(n))
        out[f"cart_rate_{n}"] = F.when(sums["clicks"] != 0, sums["carts"] / sums["clicks"])
        out[f"buyout_rate_{n}"] = F.when(sums["funnel_orders"] != 0, sums["funnel_sales"] / sums["funnel_orders"])
    return daily.withColumns(out).drop("_day", *cols)


def current_metrics(facts: DataFrame, as_of, sales_days: int = 30) -> DataFrame:
    """As-of stock, trailing daily sales and days of cover per (channel, sku)."""
    end = as_date(as_of)
    rows = facts.filter(F.col("sku").isNotNull() & (F.col("date") <= F.lit(end)))
    daily = (rows.groupBy("channel", "sku", "date")
             .agg(F.sum("channel_stock").alias("stock_day"),
                  F.sum(F.when(date_window("date", end, sales_days), F.col("net_qty"))).alias("net")))
    stock_date = F.when(F.col("stock_day").isNotNull(), F.col("date"))
    agg = (daily.groupBy("channel", "sku")
           .agg(F.max(stock_date).alias("stock_date"),
                F.max_by("stock_day", stock_date).alias("stock"),
                (F.coalesce(F.sum("net"), F.lit(0)) / F.lit(float(sales_days))).alias("sales_30")))
    return agg.withColumn(
        "cover_days",
        F.when((F.col("sales_30") != 0) & F.col("stock").isNotNull(), F.col("stock") / F.col("sales_30")))


def select_active_skus(catalog: DataFrame, facts: DataFrame, flags=None,
                       discount_channels=("Yandex",)) -> DataFrame:
    """Per channel the SKUs to extract: listed there, or with any money moving.

    ``facts`` are the window's fact rows. A SKU counts as active on a channel
    when its revenue, returns, deductions (discounts for channels that have no
    deductions) or ad spend sum to something other than zero.
    """
    flags = flags or CHANNEL_FLAGS
    third = F.when(F.col("channel").isin(*discount_channels), F.col("channel_discount")).otherwise(F.col("deductions"))
    sums = (facts.dropDuplicates()
            .filter(F.col("channel").isin(*flags.keys()))
            .groupBy("channel", F.upper("sku").alias("sku_upper"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in (
                ("s_rev", F.col("revenue")), ("s_ret", F.col("returns_amount")),
                ("s_third", third), ("s_ads", F.col("ad_spend")))]))
    moving = sums.select("channel", "sku_upper", (
        (F.col("s_rev") != 0) | (F.col("s_ret") != 0) | (F.col("s_third") != 0) | (F.col("s_ads") != 0)
    ).alias("moving"))
    listed = catalog.select("sku", "sku_upper", F.explode(F.array(*[
        F.struct(F.lit(ch).alias("channel"), F.coalesce(F.col(flag), F.lit(False)).alias("by_flag"))
        for ch, flag in flags.items()])).alias("f")).select("sku", "sku_upper", "f.*")
    joined = listed.join(moving, ["channel", "sku_upper"], "left")
    return (joined.groupBy("channel", "sku")
            .agg(F.bool_or("by_flag").alias("by_flag"),
                 F.coalesce(F.bool_or("moving"), F.lit(False)).alias("by_activity"))
            .filter(F.col("by_flag") | F.col("by_activity")))
