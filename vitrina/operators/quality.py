"""Data-quality verdicts: extract guards, freshness and extract profiles.

Each check is an aggregation that yields a small verdict table; only those
verdict rows are ever looked at by the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.calendar import as_date

# Minimum rows per channel that a 90-day extract must have before it replaces the fact table.
MIN_ROWS = {"WB": 4000, "Ozon": 15000, "Yandex": 1200}


def extract_guard(facts: DataFrame, channels: DataFrame, start, min_rows: dict, slack: int = 5) -> DataFrame:
    """Per channel: rows, first and last date, and whether the extract passes.

    A channel fails with fewer than its minimum rows, or when its first date
    is more than ``slack`` days after the window start. ``channels`` lists
    every channel that must be judged, including those with no rows.
    """
    start = as_date(start)
    stats = facts.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"),
                                        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    minimum = F.lit(0)
    for ch, n in min_rows.items():
        minimum = F.when(F.col("channel") == ch, F.lit(n)).otherwise(minimum)
    return (channels.join(stats, "channel", "left")
            .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)))
            .withColumn("passed", (F.col("rows") >= minimum)
                        & F.coalesce(F.col("first_date") <= F.lit(start + dt.timedelta(days=slack)), F.lit(False))))


def freshness_check(facts: DataFrame, as_of) -> DataFrame:
    """Newest date before as_of and staleness, overall (channel null) and per channel."""
    end = as_date(as_of)
    newest = F.max(F.when(F.col("date") < F.lit(end), F.col("date")))
    stale = F.col("newest_date").isNull() | (F.col("newest_date") < F.lit(end - dt.timedelta(days=1)))
    overall = facts.agg(newest.alias("newest_date")).select(F.lit(None).cast("string").alias("channel"), "newest_date")
    per = facts.groupBy("channel").agg(newest.alias("newest_date"))
    return overall.unionByName(per).withColumn("stale", stale)


def profile_extracts(facts: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Per channel: rows, distinct keys, date range, missing dates, revenue and gaps."""
    prof = (facts.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.when(F.col("sku").isNotNull(), F.struct("sku", "date"))).alias("distinct_keys"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct("date").alias("_dates"),
                 F.sum("revenue").alias("revenue"),
                 F.count_if(F.col("revenue").isNull()).alias("null_revenue_rows"))
            .withColumn("missing_dates",
                        (F.datediff("last_date", "first_date") + 1 - F.col("_dates")).cast("bigint")))
    if expected is None:
        prof = prof.withColumns({"expected_rows": F.lit(None).cast("bigint"),
                                 "expected_revenue": F.lit(None).cast("decimal(28,4)")})
    else:
        prof = prof.join(expected, "channel", "left")
    return prof.withColumn("revenue_gap", F.col("expected_revenue") - F.col("revenue"))
