"""The sales mart and what feeds it, on a few stock, sales and shipment rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from vitrina.operators import ledger
from vitrina.operators.nested import ad_pages_schema
from vitrina.plans import facts_jobs, ingest_jobs, stock_jobs

D = Decimal


def day(month, number):
    return dt.date(2026, month, number)


def moment(month, number, hour=9):
    return dt.datetime(2026, month, number, hour, tzinfo=dt.timezone.utc)


def fact(date, price, **more):
    return dict(sku="a-1", channel="WB", line="Shoes", date=date, list_price=D(price), net_qty=2, channel_stock=3, revenue=D(50),
                gross_revenue=D(60), channel_cost=D(15), extracted_at=moment(12, 2)) | more


ROWS = {
    "warehouses": [dict(id="w1", name="Основной склад"), dict(id="w2", name="Склад Север")],
    "stock_items": [dict(id="i1", article="a-1")],
    "stock_changes": [dict(history_id=1, op="I", changed_at=moment(11, 30), item_id="i1", warehouse_id="w1",
                           available=D(7), on_order=D(0), reserved=D(1), shipping=D(0), total=D(8))],
    "cost_sheet": [dict(article="a-1", month=day(11, 1), cost="12,5")],
    "sku_catalog": [dict(sku="a-1", sku_upper="A-1", name="Boot", line="Shoes"), dict(sku="b-2", sku_upper="B-2", name="Cap", line="Hats")],
    "plan_targets": [dict(label="WB Shoes", metric="revenue", week_key=202649, value=D(700)),
                     dict(label="Итого Shoes", metric="revenue", week_key=202649, value=D(900))],
    "transfers": [dict(warehouse="Основной склад", article="a-1", ship_date="20.11.2026", qty=D(10)),
                  dict(warehouse="Основной склад", article="A-1", ship_date="10.11.2026", qty=D(99)),
                  dict(warehouse="Порт", article="A-1", ship_date="30.11.2026", qty=D(4)),
                  dict(warehouse="Порт", article="b-2", ship_date="17.11.2026", qty=D(5)),
                  dict(warehouse="Порт", article=None, ship_date="30.11.2026", qty=D(6))],
    # The extract of the 2nd replaces that of the 1st for the same day.
    "channel_facts": [fact(day(11, 29), 100), fact(day(11, 30), 120), fact(day(11, 30), 999, extracted_at=moment(12, 1)),
                      fact(day(12, 1), 500, channel_stock=None)],
}


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    made = tmp_path_factory.mktemp("mart")
    for table, rows in ROWS.items():
        schema = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").schema
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{made}/{table}.parquet")
    return str(made)


def test_goods_on_the_way_take_the_latest_price_before_the_day(spark, folder):
    found = {tuple(r) for r in stock_jobs.transit_receivables(spark, folder, "2026-12-01").collect()}
    assert found == {("A-1", 10, D(1200), D(480), D(144)), ("B-2", None, None, None, None)}


def test_mart_keeps_every_sales_and_stock_row_once(spark, folder):
    mart = stock_jobs.sales_mart(spark, folder, "2026-12-01")
    columns = ("date", "channel", "sku_upper", "name", "line", "week_key", "all_sources", "plan_revenue", "total_plan_revenue",
               "to_channel_qty", "receivable", "list_revenue")
    found = mart.select(*columns).collect()
    sold = lambda date, week, plan, total, listed: (date, "WB", "A-1", "Boot", "Shoes", week, None, plan, total, 10, D(45), D(listed))
    assert len(found) == 4 and {tuple(r) for r in found} == {
        sold(day(11, 29), 202648, None, None, 200), sold(day(11, 30), 202649, D(700), D(900), 240),
        sold(day(12, 1), 202649, D(700), D(900), 1000),
        # 8 in the warehouse, 3 at the marketplace and 10 on the way.
        (day(11, 30), None, "A-1", "Boot", "Shoes", 202649, D(21), None, D(900), 10, None, None)}


def test_pace_compares_the_newest_week_with_its_plan(spark, folder):
    found = facts_jobs.plan_pace(spark, folder, "2026-12-02").collect()
    assert [tuple(r)[:4] for r in found] == [("WB", "Shoes", 100.0, 200.0)] and found[0].pct_dev == -50


def test_charges_carry_the_newest_record_of_their_campaign(spark, tmp_path):
    spent = lambda date, amount: dict(date=f"2026-11-0{date}T00:00:00Z", sum=float(amount))
    pages = [dict(advertId=1, client_id="c", fetched_at=moment(11, 3), days=[spent(1, 10), spent(2, 5)]),
             dict(advertId=1, client_id="c", fetched_at=moment(11, 4), days=[spent(2, 7)]),
             dict(advertId=2, client_id="c", fetched_at=moment(11, 4), days=[spent(1, 3)])]
    spark.createDataFrame(pages, ad_pages_schema()).write.parquet(f"{tmp_path}/ad_stat_pages.parquet")
    found = ingest_jobs.enrich_ad_spend(spark, str(tmp_path)).select("advert_id", "date", "spend", "days_reported", "pulls").collect()
    assert sorted(map(tuple, found)) == [(1, day(11, 1), 10.0, 1, 2), (1, day(11, 2), 7.0, 1, 2), (2, day(11, 1), 3.0, 1, 1)]


def test_audit_counts_new_known_and_rejected_entries(spark):
    schema = "accrual_id string, client_id string, note string, fetched_at timestamp"
    earlier = spark.createDataFrame([("1", "a", None, moment(11, 1)), ("1", "a", None, moment(11, 2)), ("2", "a", "x", moment(11, 2))], schema)
    batch = spark.createDataFrame([("1", "a", None, moment(11, 3)), ("1", "a", "", moment(11, 3)), ("1", "a", "", moment(11, 3)),
                                   (None, "a", "x", moment(11, 3)), ("2", "b", "x", moment(11, 3))], schema)
    found = {r.client_id: tuple(r)[1:] for r in ledger.load_audit(batch, earlier).collect()}
    # received, rejected, distinct, seen, written, skipped
    assert found == {"a": (4, 1, 2, 1, 1, 2), "b": (1, 0, 1, 0, 1, 0), None: (5, 1, 3, 1, 2, 2)}
