"""Fact deduplication: one version of each fact row."""

import datetime as dt
from collections import Counter

from vitrina.operators.facts import dedup_facts

SCHEMA = "channel string, sku string, date date, revenue int, extracted_at timestamp"
D1, D2 = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
T1, T2 = dt.datetime(2026, 11, 3, 8), dt.datetime(2026, 11, 9, 8)


def test_latest_extract_wins_and_copies_collapse(spark):
    rows = [
        ("WB", "A", D1, 10, T1), ("WB", "A", D1, 12, T2), ("WB", "A", D1, 12, T2),  # re-extracted, then copied
        ("WB", "A", D1, 13, T2),                                                    # a tie on the latest extract
        ("WB", "A", D2, 5, T1), ("Ozon", "A", D1, 7, T1),                           # other day, other channel
        ("WB", None, D1, 1, T1), ("WB", None, D1, 1, T1), ("WB", None, D1, 2, T2),  # no SKU: only copies collapse
        ("WB", None, D1, 3, T1),
    ]
    got = Counter(tuple(r) for r in dedup_facts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())
    want = Counter([("WB", "A", D1, 12, T2), ("WB", "A", D1, 13, T2), ("WB", "A", D2, 5, T1), ("Ozon", "A", D1, 7, T1),
                    ("WB", None, D1, 1, T1), ("WB", None, D1, 2, T2), ("WB", None, D1, 3, T1)])
    assert got == want


def test_many_rows_without_a_sku_are_spread_not_lost(spark):
    rows = [("WB", None, D1, i % 500, T1) for i in range(3000)]
    out = dedup_facts(spark.createDataFrame(rows, SCHEMA))
    assert out.count() == 500
    assert sorted(r["revenue"] for r in out.collect()) == list(range(500))
