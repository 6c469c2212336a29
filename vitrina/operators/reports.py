"""Period-over-period reports and the statistics behind the weekly review.

Both periods of a report are tagged in one scan (``split_periods``) and
aggregated together with conditional sums, so each report is one shuffle
on its series key. Percent change is (cur - prev) / prev x 100 with a signed
denominator, null when prev is null or 0.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.calendar import as_date, iso_week_key
from vitrina.operators.detectors import ranked, with_newest

# Expense items reported against revenue.
EXPENSE_ITEMS = ("cogs", "commission", "acquiring", "logistics_fwd", "logistics_rev", "deductions", "ad_spend")

# Daily business metrics compared pairwise, in this order.
CORRELATION_METRICS = ("revenue", "ad_spend", "ad_ratio", "margin_pct", "channel_cost_pct", "conversion",
                       "negatives", "rating", "cover_days")

SERIES = ("channel", "line")


def pct_change(cur, prev):
    return F.when(prev.isNotNull() & (prev != 0), (cur - prev) / prev * 100.0)


def split_periods(facts: DataFrame, period: int = 14, date_range=None) -> DataFrame:
    """Tag rows 'current' or 'previous'; rows outside both periods drop.

    Current is the ``period`` days ending on the newest date (or an explicit
    inclusive range); previous is the same number of days just before it.
    """
    d = F.col("date")
    if date_range is not None:
        start, end = (as_date(x) for x in date_range)
        n = (end - start).days + 1
        cur_lo, cur_hi = F.lit(start), F.lit(end)
        prev_lo, prev_hi = F.lit(start - dt.timedelta(days=n)), F.lit(start - dt.timedelta(days=1))
    else:
        facts = with_newest(facts)
        last = F.col("_last")
        cur_lo, cur_hi = F.date_sub(last, period - 1), last
        prev_lo, prev_hi = F.date_sub(last, 2 * period - 1), F.date_sub(last, period)
    tag = (F.when(d.between(cur_lo, cur_hi), F.lit("current"))
            .when(d.between(prev_lo, prev_hi), F.lit("previous")))
    out = facts.withColumn("period", tag).filter(F.col("period").isNotNull())
    return out.drop("_last") if "_last" in out.columns else out


def _in(period: str, c):
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.col("period") == period, col)


def _row_pct(num: str, den: str = "revenue"):
    return F.when(F.col(den).isNotNull() & (F.col(den) != 0) & F.col(num).isNotNull(),
                  100.0 * F.col(num).cast("double") / F.col(den).cast("double"))


def _series(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("channel").isNotNull() & F.col("line").isNotNull())


def _has(period: str):
    return F.count(_in(period, F.lit(1))) > 0


def ads_report(tagged: DataFrame, top: int = 12) -> DataFrame:
    s = (_series(tagged).withColumn("_ratio", _row_pct("ad_spend"))
         .groupBy(*SERIES)
         .agg(_has("current").alias("has_cur"), _has("previous").alias("has_prev"),
              F.coalesce(F.sum(_in("current", "ad_spend")), F.lit(0)).cast("double").alias("spend"),
              F.coalesce(F.sum(_in("previous", "ad_spend")), F.lit(0)).cast("double").alias("_prev"),
              F.avg(_in("current", "_ratio")).alias("ad_ratio"),
              F.avg(_in("previous", "_ratio")).alias("_prev_ratio"),
              F.coalesce(F.sum(_in("current", "revenue")), F.lit(0)).cast("double").alias("revenue"))
         .filter("has_cur")
         .withColumn("prev_spend", F.when(F.col("has_prev"), F.col("_prev"))))
    s = (s.withColumns({
        "spend_change_pct": pct_change(F.col("spend"), F.col("prev_spend")),
        "ad_ratio_change": F.col("ad_ratio") - F.col("_prev_ratio"),
        "roas": F.when(F.col("spend") > 0, F.col("revenue") / F.col("spend")),
    }).filter(~((F.col("spend") <= 0) & (F.col("prev_spend").isNull() | (F.col("prev_spend") == 0)))))
    out = s.select(*SERIES, "spend", "prev_spend", "spend_change_pct", "ad_ratio", "ad_ratio_change",
                   "revenue", "roas")
    return ranked(out, F.col("spend").desc(), *SERIES).filter(F.col("rank") <= top)


def finance_report(tagged: DataFrame, top: int = 12) -> DataFrame:
    both = F.col("gross_revenue").isNotNull() & F.col("channel_cost").isNotNull()
    s = (_series(tagged)
         .withColumns({"_mp": _row_pct("margin"), "_cc": _row_pct("channel_cost"),
                       "_recv": F.when(both, F.col("gross_revenue") - F.col("channel_cost"))})
         .groupBy(*SERIES)
         .agg(_has("current").alias("has_cur"), _has("previous").alias("has_prev"),
              F.coalesce(F.sum(_in("current", "margin")), F.lit(0)).cast("double").alias("margin"),
              F.coalesce(F.sum(_in("previous", "margin")), F.lit(0)).cast("double").alias("_prev"),
              F.avg(_in("current", "_mp")).alias("margin_pct"),
              F.avg(_in("previous", "_mp")).alias("_prev_mp"),
              F.avg(_in("current", "_cc")).alias("channel_cost_pct"),
              F.sum(_in("current", "_recv")).cast("double").alias("receivable"))
         .filter("has_cur")
         .withColumn("prev_margin", F.when(F.col("has_prev"), F.col("_prev")))
         .withColumns({"margin_change_pct": pct_change(F.col("margin"), F.col("prev_margin")),
                       "margin_pct_change": F.col("margin_pct") - F.col("_prev_mp")}))
    out = s.select(*SERIES, "margin", "prev_margin", "margin_change_pct", "margin_pct", "margin_pct_change",
                   "channel_cost_pct", "receivable")
    return ranked(out, F.col("margin").desc(), *SERIES).filter(F.col("rank") <= top)


def expenses_by_item(tagged: DataFrame, items=EXPENSE_ITEMS) -> DataFrame:
    """Per expense item: current sum, share of revenue, change; plus a total row."""
    def total(period, c):
        return F.coalesce(F.sum(_in(period, c)), F.lit(0)).cast("double")

    one = tagged.agg(total("current", "revenue").alias("_rev"),
                     *[total("current", c).alias(f"c_{c}") for c in items],
                     *[total("previous", c).alias(f"p_{c}") for c in items])
    stacked = one.select("_rev", F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(f"c_{c}").alias("amount"), F.col(f"p_{c}").alias("prev_amount"))
        for c in items])).alias("e")).select("_rev", "e.*")
    kept = stacked.filter((F.col("amount") != 0) | (F.col("prev_amount") != 0))
    tot = kept.groupBy().agg(F.lit("total").alias("item"), F.sum("amount").alias("amount"),
                             F.sum("prev_amount").alias("prev_amount"), F.max("_rev").alias("_rev"))
    tot = tot.filter(F.col("amount").isNotNull()).withColumn("rank", F.lit(0))
    items_ranked = ranked(kept.select("item", "amount", "prev_amount", "_rev"), F.col("amount").desc(), "item")
    both = items_ranked.unionByName(tot.select("item", "amount", "prev_amount", "_rev", "rank"))
    return both.select("item", "amount", "prev_amount",
                       F.when(F.col("_rev") != 0, F.col("amount") / F.col("_rev") * 100.0).alias("share_pct"),
                       F.when(F.col("prev_amount") != 0,
                              (F.col("amount") - F.col("prev_amount")) / F.col("prev_amount") * 100.0).alias("change_pct"),
                       "rank")


def expenses_by_series(tagged: DataFrame, items=EXPENSE_ITEMS, top: int = 12) -> DataFrame:
    def total(period, c):
        return F.coalesce(F.sum(_in(period, c)), F.lit(0))

    cost_cur = sum((total("current", c) for c in items[1:]), total("current", items[0])).cast("double")
    cost_prev = sum((total("previous", c) for c in items[1:]), total("previous", items[0])).cast("double")
    s = (_series(tagged).groupBy(*SERIES)
         .agg(_has("current").alias("has_cur"), _has("previous").alias("has_prev"),
              cost_cur.alias("cost"), cost_prev.alias("_prev"),
              total("current", "revenue").cast("double").alias("revenue"))
         .filter(F.col("has_cur") & ~((F.col("cost") == 0) & (F.col("revenue") == 0)))
         .withColumn("prev_cost", F.when(F.col("has_prev"), F.col("_prev")))
         .withColumns({"share_pct": F.when(F.col("revenue") != 0, F.col("cost") / F.col("revenue") * 100.0),
                       "change_pct": pct_change(F.col("cost"), F.col("prev_cost"))}))
    out = s.select(*SERIES, "cost", "revenue", "share_pct", "prev_cost", "change_pct")
    return ranked(out, F.col("cost").desc(), *SERIES).filter(F.col("rank") <= top)


def period_days(facts: DataFrame, days: int) -> DataFrame:
    """Rows of the ``days`` dates ending on the newest date."""
    rows = with_newest(facts)
    return rows.filter(F.col("date").between(F.date_sub("_last", days - 1), F.col("_last"))).drop("_last")


def metric_grain(facts: DataFrame) -> DataFrame:
    """The nine daily metrics at (date, channel, line) grain."""
    rev_ok = F.col("revenue").isNotNull() & (F.col("revenue") != 0)

    def row_pct(c):
        return F.when(rev_ok & F.col(c).isNotNull(), 100.0 * F.col(c).cast("double") / F.col("revenue").cast("double"))

    conv = F.when(F.col("clicks").isNotNull() & (F.col("clicks") > 0) & F.col("funnel_orders").isNotNull(),
                  100.0 * F.col("funnel_orders") / F.col("clicks"))
    return (facts.filter(F.col("channel").isNotNull() & F.col("line").isNotNull())
            .groupBy("date", "channel", "line")
            .agg(F.sum("revenue").cast("double").alias("revenue"),
                 F.sum("ad_spend").cast("double").alias("ad_spend"),
                 F.avg(row_pct("ad_spend")).alias("ad_ratio"),
                 F.avg(row_pct("margin")).alias("margin_pct"),
                 F.avg(row_pct("channel_cost")).alias("channel_cost_pct"),
                 F.avg(conv).alias("conversion"),
                 F.avg("negatives").alias("negatives"),
                 F.avg("rating").alias("rating"),
                 F.avg("cover_days").alias("cover_days")))


def pair_correlations(grain: DataFrame, group=(), metrics=CORRELATION_METRICS) -> DataFrame:
    """Pearson r for every metric pair over rows where both are non-null.

    Each grain row is unpivoted into its 36 (a, b) pairs with both values
    present; one aggregation per (group, pair) then takes the count, the
    co-moments (``regr_*``) and each side's min/max, which detect a constant
    metric exactly. r is null for a constant metric.
    """
    pairs = list(itertools.combinations(metrics, 2))
    entries = F.array(*[F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                        for a, b in pairs])
    long = (grain.select(*group, F.inline(entries))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = long.groupBy(*group, "metric_a", "metric_b").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.min("x").alias("xmin"), F.max("x").alias("xmax"),
        F.min("y").alias("ymin"), F.max("y").alias("ymax"))
    constant = (F.col("xmin") == F.col("xmax")) | (F.col("ymin") == F.col("ymax"))
    r = F.when(~constant, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    return stats.select(*group, "metric_a", "metric_b", r.alias("r"), F.col("n").cast("bigint").alias("n"))


def metric_correlations(facts: DataFrame, period: int = 60, min_abs: float = 0.4, min_n: int = 15,
                        top: int = 8, strong: float = 0.7) -> DataFrame:
    pairs = pair_correlations(metric_grain(period_days(facts, period)))
    kept = pairs.filter((F.col("n") >= min_n) & F.col("r").isNotNull() & (F.abs("r") >= min_abs))
    out = ranked(kept, F.abs("r").desc(), "metric_a", "metric_b").filter(F.col("rank") <= top)
    return out.withColumn("strong", F.abs("r") >= strong).select("metric_a", "metric_b", "r", "n", "strong")


def top_correlation_per_line(facts: DataFrame, period: int = 60, min_abs: float = 0.4,
                             min_n: int = 15) -> DataFrame:
    rows = period_days(facts, period)
    grain = metric_grain(rows)
    overall = metric_correlations(facts, period, min_abs, min_n)
    any_overall = overall.select(F.count("*") > 0).scalar()
    pairs = pair_correlations(grain, group=("line",))
    kept = pairs.filter((F.col("n") >= min_n) & F.col("r").isNotNull() & (F.abs("r") >= min_abs) & any_overall)
    w = Window.partitionBy("line").orderBy(F.abs("r").desc(), "metric_a", "metric_b")
    return (kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("line", "metric_a", "metric_b", "r", "n"))


def weekday_seasonality(facts: DataFrame, period: int = 70, pct: float = 15, min_n: int = 4,
                        top: int = 8) -> DataFrame:
    daily = (period_days(facts, period).filter(F.col("line").isNotNull())
             .groupBy("date", "line").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("rev")))
    overall = F.avg("rev").over(Window.partitionBy("line"))
    per = (daily.withColumn("overall_mean", overall).filter(F.col("overall_mean") > 0)
           .groupBy("line", F.weekday("date").alias("weekday"))
           .agg(F.avg("rev").alias("weekday_mean"), F.first("overall_mean").alias("overall_mean"),
                F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") >= min_n)
           .withColumn("dev_pct", (F.col("weekday_mean") - F.col("overall_mean")) / F.col("overall_mean") * 100.0)
           .filter(F.abs("dev_pct") >= pct))
    out = ranked(per, "line", "weekday").filter(F.col("rank") <= top)
    return out.select("line", "weekday", "weekday_mean", "overall_mean", "dev_pct", "n")


def weekly_trend(facts: DataFrame, period: int = 70, rho: float = 0.6, min_weeks: int = 5,
                 top: int = 8) -> DataFrame:
    """Lines whose weekly revenue rises or falls steadily (Spearman rho)."""
    weekly = (period_days(facts, period).filter(F.col("line").isNotNull())
              .groupBy("line", iso_week_key("date").alias("week_key"))
              .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("rev")))
    by_week = Window.partitionBy("line").orderBy("week_key")
    by_rev = Window.partitionBy("line").orderBy("rev")
    ties = Window.partitionBy("line", "rev")
    line = Window.partitionBy("line")
    w = (weekly.withColumn("pos", (F.row_number().over(by_week) - 1).cast("double"))
         .withColumn("rnk", F.rank().over(by_rev) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
         .withColumn("weeks", F.count(F.lit(1)).over(line))
         .filter(F.col("weeks") >= min_weeks)
         .withColumn("span", F.greatest(F.floor(F.col("weeks") / 3), F.lit(1))))
    agg = (w.groupBy("line")
           .agg(F.first("weeks").alias("weeks"),
                F.try_divide(F.regr_sxy("rnk", "pos"), F.sqrt(F.regr_sxx("rnk", "pos") * F.regr_syy("rnk", "pos"))).alias("rho"),
                F.min("rnk").alias("_rmin"), F.max("rnk").alias("_rmax"),
                F.avg(F.when(F.col("pos") < F.col("span"), F.col("rev"))).alias("_first"),
                F.avg(F.when(F.col("pos") >= F.col("weeks") - F.col("span"), F.col("rev"))).alias("_last"))
           .withColumn("rho", F.when(F.col("_rmin") != F.col("_rmax"), F.col("rho")))
           .filter(F.abs("rho") >= rho)
           .withColumn("change_pct", F.when(F.col("_first") != 0,
                                            (F.col("_last") - F.col("_first")) / F.col("_first") * 100.0)))
    out = ranked(agg, "line").filter(F.col("rank") <= top)
    return out.select("line", F.col("weeks").cast("int").alias("weeks"), "rho", "change_pct")


def resolve_iso_week(week: int, as_of, year: int | None = None) -> tuple[int, dt.date, dt.date]:
    """The ISO week's year and Monday..Sunday; without a year the latest one not after as_of."""
    end = as_date(as_of)
    if year is None:
        weeks = (y for y in range(end.year, end.year - 8, -1) if week <= dt.date(y, 12, 28).isocalendar().week)
        year = next(y for y in weeks if dt.date.fromisocalendar(y, week, 1) <= end)
    monday = dt.date.fromisocalendar(year, week, 1)
    return year, monday, monday + dt.timedelta(days=6)


def week_rows(facts: DataFrame, channel: str, week: int, as_of, line: str | None = None,
              year: int | None = None):
    year, start, end = resolve_iso_week(week, as_of, year)
    rows = facts.filter((F.col("date") < F.lit(as_date(as_of))) & (F.col("channel") == channel)
                        & F.col("date").between(F.lit(start), F.lit(end)))
    if line is not None:
        rows = rows.filter(F.col("line") == line)
    return rows, year, start, end


def week_reconciliation(facts: DataFrame, channel: str = "WB", week: int = 47, as_of=None,
                        line: str | None = None, year: int | None = None) -> DataFrame:
    rows, year, start, end = week_rows(facts, channel, week, as_of, line, year)
    return rows.agg(
        F.lit(channel).alias("channel"), F.lit(line).cast("string").alias("line"),
        F.lit(year).alias("year"), F.lit(week).alias("week"), F.lit(start).alias("start"), F.lit(end).alias("end"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("margin"), F.lit(0)).alias("margin"),
        F.coalesce(F.sum("ad_spend"), F.lit(0)).alias("ad_spend"),
        F.count_distinct("date").alias("days"),
    ).withColumn("complete", F.col("days") == 7)


def lines_in_week(facts: DataFrame, channel: str = "WB", week: int = 47, as_of=None,
                  year: int | None = None) -> DataFrame:
    rows, _, _, _ = week_rows(facts, channel, week, as_of, None, year)
    lines = rows.filter(F.col("line").isNotNull()).select("line").distinct()
    return lines.withColumn("position", F.row_number().over(Window.orderBy(F.col("line").cast("binary"))))
