"""Weekly plan sheet: parse '<channel> <line>' labels and pivot the metrics.

The plan sheet is kept in long form (label, metric, week, value). Channels are
spelled in several ways; the spellings are an argument so another seller can
pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label prefixes of the plan sheet and the channel each spelling stands for.
CHANNEL_SPELLINGS = {
    "WB": "WB", "ВБ": "WB", "wb": "WB",
    "Ozon": "Ozon", "Озон": "Ozon",
    "Yandex": "Yandex", "ЯМ": "Yandex", "Яндекс Маркет": "Yandex",
}

# The word that starts an all-channel total label.
TOTAL_WORD = "Итого"

PLAN_METRICS = ("revenue", "margin", "margin_pct")


def _pivot(df: DataFrame, keys, prefix: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[
        F.max(F.when(F.col("metric") == m, F.col("value"))).alias(f"{prefix}{m}") for m in PLAN_METRICS
    ])


def plan_by_channel(plan: DataFrame, spellings: dict[str, str] | None = None) -> DataFrame:
    """Per (channel, line, week_key) the plan revenue, margin and margin %.

    A label must start with a known spelling followed by a space; the longest
    matching spelling wins and the rest, trimmed, is the product line.
    """
    spellings = spellings or CHANNEL_SPELLINGS
    label = F.col("label")
    parsed = F.lit(None).cast("struct<channel:string,line:string>")
    for spelling in sorted(spellings, key=len):
        rest = F.trim(F.substring(label, len(spelling) + 2, 1 << 30))
        parsed = F.when(label.startswith(spelling + " "),
                        F.struct(F.lit(spellings[spelling]).alias("channel"), rest.alias("line"))
                        ).otherwise(parsed)
    rows = (plan.select(parsed.alias("p"), "metric", "week_key", "value")
            .select("p.channel", "p.line", "metric", "week_key", "value")
            .filter(F.col("channel").isNotNull() & (F.col("line") != "")))
    return _pivot(rows, ("channel", "line", "week_key"), "plan_")


def plan_total(plan: DataFrame, word: str = TOTAL_WORD) -> DataFrame:
    """Per (line, week_key) the all-channel plan; a bare total word gives a null line."""
    label = F.col("label")
    rest = F.trim(F.substring(label, len(word) + 1, 1 << 30))
    rows = (plan.filter((label == word) | label.startswith(word + " "))
            .select(F.when(rest != "", rest).alias("line"), "metric", "week_key", "value"))
    return _pivot(rows, ("line", "week_key"), "total_plan_")
