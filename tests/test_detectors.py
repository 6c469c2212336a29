"""Hand-built edge cases for the detectors (thresholds, history lengths, ties)."""

import datetime as dt
from decimal import Decimal

from vitrina.operators import detectors

FACTS = "channel string, line string, sku string, date date, revenue decimal(18,4), ad_ratio string, cover_days double"
LAST = dt.date(2026, 11, 30)  # a Monday


def day(n):
    return LAST - dt.timedelta(days=n)


def rows(series, values, sku="S1"):
    """values[0] is the last day, values[i] is i days earlier (None: no row)."""
    out = []
    for i, v in enumerate(values):
        if v is not None:
            out.append((series[0], series[1], sku, day(i), Decimal(str(v)), None, None))
    return out


def anomalies(spark, data, **kw):
    df = spark.createDataFrame(data, FACTS)
    return {(r["channel"], r["line"]): r for r in detectors.revenue_anomalies(df, **kw).collect()}


def test_needs_five_history_days(spark):
    four = rows(("WB", "A"), [2000, 1000, 1000, 1000, 1000])
    five = rows(("WB", "B"), [2000, 1000, 1000, 1000, 1000, 1000])
    got = anomalies(spark, four + five)
    assert ("WB", "A") not in got and ("WB", "B") in got
    assert got[("WB", "B")]["baseline_days"] == 5


def test_same_weekday_baseline_needs_two_points(spark):
    # 7 and 14 days earlier are the same weekday as the last day.
    values = [3000] + [1000] * 6 + [2000] + [1000] * 6 + [2000]
    got = anomalies(spark, rows(("Ozon", "A"), values))
    assert got[("Ozon", "A")]["baseline_days"] == 2
    assert got[("Ozon", "A")]["mean"] == 2000.0
    one_same_day = [3000] + [1000] * 6 + [2000]
    got = anomalies(spark, rows(("Ozon", "B"), one_same_day))
    assert got[("Ozon", "B")]["baseline_days"] == 7


def test_zero_deviation_and_threshold_edges(spark):
    flat = rows(("WB", "flat"), [1200, 1000, 1000, 1000, 1000, 1000])  # +20% exactly, sd 0 -> z 0
    below = rows(("WB", "below"), [1199, 1000, 1000, 1000, 1000, 1000])
    got = anomalies(spark, flat + below)
    assert got[("WB", "flat")]["z"] == 0.0
    assert abs(got[("WB", "flat")]["pct_dev"] - 20.0) < 1e-9
    assert ("WB", "below") not in got


def test_floor_nonpositive_mean_and_missing_last_day(spark):
    small = rows(("WB", "small"), [400, 100, 100, 100, 100, 100])
    negative = rows(("WB", "neg"), [900, -1000, -1000, -1000, -1000, -1000])
    missing = rows(("Yandex", "gone"), [None, 900, 900, 900, 900, 900, 900])
    anchor = rows(("Yandex", "anchor"), [5000, 900, 900, 900, 900, 900])
    got = anomalies(spark, small + negative + missing + anchor)
    assert set(got) == {("Yandex", "anchor")}


def test_ranking_breaks_ties_by_channel_and_line(spark):
    a = rows(("WB", "B"), [2000, 1000, 1000, 1000, 1000, 1000])
    b = rows(("WB", "A"), [2000, 1000, 1000, 1000, 1000, 1000])
    c = rows(("Ozon", "Z"), [2000, 1000, 1000, 1000, 1000, 1000])
    out = detectors.revenue_anomalies(spark.createDataFrame(a + b + c, FACTS)).collect()
    assert [(r["channel"], r["line"], r["rank"]) for r in out] == [("Ozon", "Z", 1), ("WB", "A", 2), ("WB", "B", 3)]


def test_top_movers_new_vanished_and_empty_previous_day(spark):
    data = [("WB", "A", "NEW", LAST, Decimal("50"), None, None),
            ("WB", "A", "OLD", day(1), Decimal("80"), None, None),
            ("WB", "A", "UP", day(1), Decimal("10"), None, None),
            ("Ozon", "A", "UP", LAST, Decimal("30"), None, None),
            ("WB", "A", "ZERO", LAST, Decimal("0"), None, None)]
    catalog = spark.createDataFrame([("NEW", "Новый товар"), ("UP", None)], "sku_upper string, name string")
    out = detectors.top_movers(spark.createDataFrame(data, FACTS), catalog, k=5).collect()
    got = {r["sku"]: r for r in out}
    assert set(got) == {"NEW", "OLD", "UP"}
    assert got["NEW"]["pct"] is None and got["OLD"]["delta"] == -80.0
    assert got["UP"]["pct"] == 200.0 and got["NEW"]["name"] == "Новый товар"
    no_prev = [r for r in data if r[3] == LAST]
    assert detectors.top_movers(spark.createDataFrame(no_prev, FACTS), catalog).count() == 0


def test_ad_ratio_spikes_need_five_non_null_days(spark):
    def series(line, ratios):
        return [("WB", line, "S", day(i), Decimal("1"), r, None) for i, r in enumerate(ratios)]
    data = (series("A", ["25%", "10,0", " 10.0 % ", "10", "10", "10"])
            + series("B", ["25%", "10", "inf", "10", "-", "10", "10"])
            + series("C", ["19,9", "10", "10", "10", "10", "10"]))
    out = {r["line"]: r for r in detectors.ad_ratio_spikes(spark.createDataFrame(data, FACTS)).collect()}
    assert set(out) == {"A"}
    assert out["A"]["diff"] == 15.0


def test_low_stock_orders_nulls_last(spark):
    schema = ("date date, item_id string, warehouse_id string, article string, warehouse string, "
              "available decimal(18,4), on_order decimal(18,4)")
    data = [(LAST, "i1", "w1", None, "Склад", Decimal("1"), None),
            (LAST, "i2", "w1", "A-1", "Склад", Decimal("1"), None),
            (LAST, "i3", "w1", "A-2", "Склад", Decimal("5"), None),
            (LAST, "i4", "w1", "A-3", "Склад", Decimal("6"), None),
            (LAST, "i5", "w1", "A-4", "Склад", None, None),
            (day(1), "i6", "w1", "A-5", "Склад", Decimal("0"), None)]
    out = detectors.low_stock(spark.createDataFrame(data, schema), qty=5).collect()
    assert [(r["item_id"], r["rank"]) for r in out] == [("i2", 1), ("i1", 2), ("i3", 3)]


def test_daily_run_keeps_each_section_in_its_own_order(spark, data_root, tmp_path):
    from vitrina.plans import facts_jobs, report_jobs
    folder = f"{data_root}/sf0.01"
    run = report_jobs.daily_report_run(spark, folder, k=3, out_dir=str(tmp_path))
    got = {}
    for r in run.orderBy("section", "rank").collect():
        got.setdefault(r["section"], []).append(r)
    anomalies = facts_jobs.revenue_anomalies(spark, folder).orderBy("rank").limit(3).collect()
    assert [(r["channel"], r["line"], r["value"]) for r in got.get("revenue_anomalies", [])] == \
        [(r["channel"], r["line"], r["revenue"]) for r in anomalies]
    movers = facts_jobs.top_movers(spark, folder).orderBy("rank").limit(3).collect()
    assert [(r["sku"], r["value"], r["baseline"]) for r in got.get("top_movers", [])] == \
        [(r["sku"], r["last_revenue"], r["prev_revenue"]) for r in movers]
    pace = facts_jobs.plan_pace(spark, folder).orderBy("rank").limit(3).collect()
    assert [(r["channel"], r["line"], r["change_pct"]) for r in got.get("plan_pace", [])] == \
        [(r["channel"], r["line"], r["pct_dev"]) for r in pace]
    assert len({(r["report_date"], r["stale"]) for r in run.collect()}) == 1
    assert all(r["rank"] <= 3 for r in run.collect())


def test_ranking_at_scale_matches_one_window_over_many_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    # Repeated values, nulls and empty partitions: the numbers must still be 1..n in order.
    rows = [(i % 7 if i % 11 else None, f"k{i % 5}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string, id int").repartition(13)
    order = (F.col("v").asc_nulls_last(), F.col("k").desc(), F.col("id"))
    got = {r["id"]: r["rank"] for r in detectors.ranked_at_scale(df, *order).collect()}
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 501))
    assert detectors.ranked_at_scale(df.filter(F.lit(False)), *order).count() == 0
