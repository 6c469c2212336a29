"""What ad campaigns cost and brought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.calendar import as_date
from vitrina.operators.nested import latest_per_key

CAMPAIGN = ("client_id", "advert_id")


def campaign_performance(statistics: DataFrame, campaigns: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Totals and ratios per campaign over the ``days`` days before ``as_of``.

    Name, type, status and daily budget come from the campaign's newest record, whenever it was made.
    Campaigns without a record stay. A ratio is null where its divisor is 0.
    """
    end = as_date(as_of)
    recent = statistics.filter((F.col("date") >= F.lit(end - dt.timedelta(days=days))) & (F.col("date") < F.lit(end)))
    added = {"views": "views", "clicks": "clicks", "atbs": "atbs", "orders": "orders", "spend": "sum"}
    totals = recent.groupBy(*CAMPAIGN).agg(
        F.count_distinct("date").alias("active_days"),
        *[F.coalesce(F.sum(source), F.lit(0)).alias(name) for name, source in added.items()])
    records = latest_per_key(campaigns, CAMPAIGN, F.col("changed_at"))
    ratio = lambda part, whole: F.when(F.col(whole) != 0, F.col(part) / F.col(whole))
    return totals.join(records, list(CAMPAIGN), "left").select(
        *CAMPAIGN, "name", "type", "status", "daily_budget", "active_days", *added,
        (100 * ratio("clicks", "views")).alias("click_rate"), ratio("spend", "clicks").alias("click_cost"),
        ratio("spend", "orders").alias("order_cost"))
