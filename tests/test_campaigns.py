"""Campaign totals on a few rows made up for the test."""

import datetime as dt

from vitrina.operators.campaigns import campaign_performance


def test_totals_take_the_newest_record_and_keep_unknown_campaigns(spark):
    day = lambda n: dt.date(2026, 11, n)
    statistics = spark.createDataFrame(
        [("a", 1, day(30), 100, 10, None, 2, 50.0), ("a", 1, day(30), None, None, 3, 0, 10.0), ("a", 1, day(2), 100, 10, 0, 1, 60.0),
         ("a", 1, day(1), 9, 9, 9, 9, 9.0), ("b", 2, day(5), 0, 0, 0, 0, None), ("b", 3, day(1), 1, 1, 1, 1, 1.0)],
        "client_id string, advert_id long, date date, views long, clicks long, atbs long, orders long, sum double")
    campaigns = spark.createDataFrame(
        [("a", 1, dt.datetime(2026, 12, 5), "new", 8, 9, 100), ("a", 1, dt.datetime(2026, 11, 5), "old", 9, 11, 200)],
        "client_id string, advert_id long, changed_at timestamp, name string, type int, status int, daily_budget long")
    found = campaign_performance(statistics, campaigns, "2026-12-02", days=30).orderBy("advert_id").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, "new", 8, 9, 100, 2, 200, 20, 3, 3, 120.0, 10.0, 6.0, 40.0),
        ("b", 2, None, None, None, None, 1, 0, 0, 0, 0, 0.0, None, None, None)]
