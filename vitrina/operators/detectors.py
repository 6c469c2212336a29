"""The daily detectors: unusual revenue, movers, ad-ratio spikes, low stock,
low cover and plan pace, plus the combined findings table.

A series is a (channel, line) pair. "last" is the newest date of the whole
input, found with a scalar subquery so that it is computed by Spark at run
time and never round-trips through the driver while the plan is built.
Every ranked output has a full tie-break, so results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.calendar import as_date, iso_week_key, iso_weekday
from vitrina.functions.cleaning import percent_to_double
from vitrina.session import scratch_root


def newest_date(df: DataFrame, column: str = "date"):
    """The newest date of ``df`` as a scalar-subquery Column."""
    return df.select(F.max(column)).scalar()


def with_newest(df: DataFrame, source: DataFrame | None = None, name: str = "_last",
                column: str = "date") -> DataFrame:
    """Add the newest date of ``source`` (default ``df``) as a column.

    The scalar subquery appears once in the plan, so Spark computes it once;
    every later reference reads the column.
    """
    return df.withColumn(name, newest_date(df if source is None else source, column))


def ranked(df: DataFrame, *order) -> DataFrame:
    """Number the rows 1.. in the given order.

    For finding sets bounded by the number of series, and for top-k cuts
    (Spark keeps only the first k rows of every partition before the rows
    meet in one task).
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def ranked_at_scale(df: DataFrame, *order) -> DataFrame:
    """Number the rows 1.. in the given order without gathering them in one task.

    For finding sets that grow with the catalogue (stock rows, SKUs). The rows
    are range-partitioned and sorted, and the sorted table is checkpointed to
    the session's checkpoint folder so that its partitions stay fixed (also
    when an executor is lost). A row's number is the count of rows in earlier
    partitions, from a table of one row per partition that is broadcast, plus
    its position inside its own partition.
    """
    scratch_root(df.sparkSession)
    rows = (df.orderBy(*order).checkpoint(eager=True)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return (rows.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn("rank", (F.col("_offset") + F.col("_pos") + 1).cast("int"))
            .drop("_part", "_pos", "_offset"))


def ranked_rows(df: DataFrame, top: int | None, *order) -> DataFrame:
    """The first ``top`` rows in the given order, numbered; all of them, however many, for None."""
    return ranked_at_scale(df, *order) if top is None else ranked(df, *order).filter(F.col("rank") <= top)


def series_daily_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per (channel, line, date); a day of only nulls is 0."""
    return (facts.filter(F.col("channel").isNotNull() & F.col("line").isNotNull())
            .groupBy("channel", "line", "date")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("value")))


def revenue_anomalies(facts: DataFrame, pct: float = 20.0, z: float = 2.0,
                      floor: float = 500.0, min_history: int = 5) -> DataFrame:
    """Series whose revenue on the last day deviates from its baseline.

    The baseline is the same weekday in the history when it has at least two
    points, else the whole history. Flag when |% deviation| >= pct or
    |z| >= z, z using the population deviation (0 when that is 0).
    """
    daily = with_newest(series_daily_revenue(facts))
    last = F.col("_last")
    value = F.col("value")
    on_last = F.col("date") == last
    hist = F.col("date") < last
    same_day = hist & (F.dayofweek("date") == F.dayofweek(last))
    s = (daily.groupBy("channel", "line")
         .agg(F.max(F.when(on_last, value)).alias("x"),
              F.count(F.when(hist, value)).alias("n_hist"),
              F.avg(F.when(hist, value)).alias("hist_mean"),
              F.stddev_pop(F.when(hist, value)).alias("hist_sd"),
              F.count(F.when(same_day, value)).alias("n_day"),
              F.avg(F.when(same_day, value)).alias("day_mean"),
              F.stddev_pop(F.when(same_day, value)).alias("day_sd")))
    use_day = F.col("n_day") >= 2
    s = (s.filter(F.col("x").isNotNull() & (F.col("n_hist") >= min_history))
         .filter(~((F.col("x") < floor) & (F.col("hist_mean") < floor)))
         .withColumns({
             "mean": F.when(use_day, F.col("day_mean")).otherwise(F.col("hist_mean")),
             "sd": F.when(use_day, F.col("day_sd")).otherwise(F.col("hist_sd")),
             "baseline_days": F.when(use_day, F.col("n_day")).otherwise(F.col("n_hist")).cast("int"),
         })
         .filter(F.col("mean") > 0)
         .withColumns({
             "pct_dev": (F.col("x") - F.col("mean")) / F.col("mean") * 100.0,
             "z": F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.col("x") - F.col("mean")) / F.col("sd")),
         })
         .filter((F.abs("pct_dev") >= pct) | (F.abs("z") >= z)))
    out = s.select("channel", "line", F.col("x").alias("revenue"), "mean", "pct_dev", "z", "baseline_days")
    return ranked(out, F.abs("pct_dev").desc(), "channel", "line")


def _names(catalog: DataFrame) -> DataFrame:
    """One name per SKU, also where the catalogue lists it twice in different case."""
    return catalog.groupBy("sku_upper").agg(F.min("name").alias("name"))


def top_movers(facts: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """SKUs whose revenue changed most between the day before last and last."""
    rows = with_newest(facts.filter(F.col("sku").isNotNull()))
    last = F.col("_last")
    prev = F.date_sub(last, 1)
    has_prev = F.coalesce(rows.select(F.bool_or(F.col("date") == prev)).scalar(), F.lit(False))
    named = (rows.filter((F.col("date") == last) | (F.col("date") == prev))
             .join(_names(catalog), F.upper(rows["sku"]) == F.col("sku_upper"), "left"))
    agg = (named.groupBy("sku", "name")
           .agg(F.coalesce(F.sum(F.when(F.col("date") == prev, F.col("revenue"))), F.lit(0)).cast("double").alias("prev_revenue"),
                F.coalesce(F.sum(F.when(F.col("date") == last, F.col("revenue"))), F.lit(0)).cast("double").alias("last_revenue"))
           .filter(has_prev & ((F.col("prev_revenue") > 0) | (F.col("last_revenue") > 0)))
           .withColumn("delta", F.col("last_revenue") - F.col("prev_revenue"))
           .withColumn("pct", F.when(F.col("prev_revenue") > 0, F.col("delta") / F.col("prev_revenue") * 100.0)))
    return ranked(agg, F.abs("delta").desc(), "sku").filter(F.col("rank") <= k)


def ad_ratio_spikes(facts: DataFrame, pp: float = 10.0, min_history: int = 5) -> DataFrame:
    """Series whose mean ad ratio on the last day is pp points off its history."""
    daily = with_newest(facts.filter(F.col("channel").isNotNull() & F.col("line").isNotNull())
                        .groupBy("date", "channel", "line")
                        .agg(F.avg(percent_to_double("ad_ratio")).alias("value")))
    last = F.col("_last")
    s = (daily.groupBy("channel", "line")
         .agg(F.max(F.when(F.col("date") == last, F.col("value"))).alias("ratio"),
              F.count(F.when(F.col("date") < last, F.col("value"))).alias("n"),
              F.avg(F.when(F.col("date") < last, F.col("value"))).alias("mean"))
         .filter(F.col("ratio").isNotNull() & (F.col("n") >= min_history))
         .withColumn("diff", F.col("ratio") - F.col("mean"))
         .filter(F.abs("diff") >= pp))
    return ranked(s.select("channel", "line", "ratio", "mean", "diff"), F.abs("diff").desc(), "channel", "line")


def low_stock(stock: DataFrame, qty: float = 5, top: int | None = None) -> DataFrame:
    """End-of-day own stock rows on the newest date with available <= qty."""
    rows = with_newest(stock).filter((F.col("date") == F.col("_last")) & (F.col("available") <= F.lit(qty)))
    rows = rows.select("item_id", "warehouse_id", "article", "warehouse", "available", "on_order")
    return ranked_rows(rows, top, F.col("available").asc_nulls_last(), F.col("article").asc_nulls_last(),
                       F.col("warehouse").asc_nulls_last(), F.col("item_id").asc_nulls_last())


def low_cover(facts: DataFrame, catalog: DataFrame, days: float = 5, top: int | None = None) -> DataFrame:
    """SKUs whose lowest days of cover on the last day is at most ``days``."""
    agg = (with_newest(facts)
           .filter((F.col("date") == F.col("_last")) & F.col("sku").isNotNull() & F.col("cover_days").isNotNull())
           .groupBy("sku").agg(F.min("cover_days").alias("cover_days"))
           .filter(F.col("cover_days") <= days))
    names = catalog.groupBy("sku_upper").agg(F.min("name").alias("name"))
    named = agg.join(names, F.upper(agg["sku"]) == names["sku_upper"], "left")
    return ranked_rows(named.select("sku", "name", "cover_days"), top, "cover_days", "sku")


def plan_pace(facts: DataFrame, channel_plan: DataFrame, pct: float = 15.0) -> DataFrame:
    """Series whose revenue this ISO week is off the pro-rated weekly plan."""
    rows = with_newest(facts.filter(F.col("channel").isNotNull() & F.col("line").isNotNull()))
    week = iso_week_key(F.col("_last"))
    agg = (rows.filter(iso_week_key("date") == week)
           .groupBy("channel", "line", week.alias("week_key"))
           .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
                F.max(iso_weekday("date")).alias("days")))
    plan = channel_plan.select("channel", "line", "week_key", F.col("plan_revenue").cast("double").alias("plan"))
    s = (agg.join(plan, ["channel", "line", "week_key"], "inner")
         .filter(F.col("plan") > 0)
         .withColumn("expected", F.col("plan") * F.greatest(F.col("days"), F.lit(1)) / 7.0)
         .withColumn("pct_dev", (F.col("revenue") - F.col("expected")) / F.col("expected") * 100.0)
         .filter(F.abs("pct_dev") >= pct))
    return ranked(s.select("channel", "line", "revenue", "expected", "pct_dev"),
                  F.abs("pct_dev").desc(), "channel", "line")


FINDING_COLUMNS = ("section", "rank", "channel", "line", "sku", "value", "baseline", "change_pct")


def _finding(df: DataFrame, section: str, channel, line, sku, value, baseline, change) -> DataFrame:
    def c(x):
        if x is None:
            return F.lit(None)
        return F.col(x) if isinstance(x, str) else x
    return df.select(F.lit(section).alias("section"), F.col("rank").cast("int").alias("rank"),
                     c(channel).cast("string").alias("channel"), c(line).cast("string").alias("line"),
                     c(sku).cast("string").alias("sku"), c(value).cast("double").alias("value"),
                     c(baseline).cast("double").alias("baseline"), c(change).cast("double").alias("change_pct"))


def daily_findings(anomalies, movers, spikes, stock, cover, pace, *, stock_qty: float,
                   cover_days: float, k: int, report_date, stale) -> DataFrame:
    """The six detectors as one table, at most ``k`` rows per section."""
    parts = [
        _finding(anomalies, "revenue_anomalies", "channel", "line", None, "revenue", "mean", "pct_dev"),
        _finding(movers, "top_movers", None, None, "sku", "last_revenue", "prev_revenue", "pct"),
        _finding(spikes, "ad_ratio_spikes", "channel", "line", None, "ratio", "mean", "diff"),
        _finding(stock, "low_stock", None, None, "article", "available", F.lit(float(stock_qty)), None),
        _finding(cover, "low_cover", None, None, "sku", "cover_days", F.lit(float(cover_days)), None),
        _finding(pace, "plan_pace", "channel", "line", None, "revenue", "expected", "pct_dev"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.filter(F.col("rank") <= k)
            .withColumn("report_date", report_date)
            .withColumn("stale", stale))


def stale_flag(report_date, as_of) -> "F.Column":
    end = as_date(as_of)
    return report_date.isNull() | (report_date < F.lit(end - dt.timedelta(days=1)))
