"""Order settlements and two-version finance reports on small rows made up for the tests."""

import datetime as dt
import decimal

import pytest

from vitrina.operators import settlements as st
from vitrina.plans import settlement_jobs

ORDERS = ("order_id long, client_id string, status string, fetched_at timestamp, "
          "commissions array<struct<type string, actual double>>, "
          "subsidies array<struct<type string, operationType string, amount double>>, "
          "payments array<struct<type string, total double>>, "
          "items array<struct<count long, prices array<struct<type string, total double>>>>, "
          "returns array<struct<items array<struct<count long>>>>")


def day(n):
    return dt.datetime(2026, 9, n, 12)


def test_last_entry_of_a_type_counts_but_every_payment_does(spark):
    orders = spark.createDataFrame([
        (1, "a", "old", day(1), [("FEE", 99.0)], [], [], [], []),
        (1, "a", "new", day(2), [("FEE", 5.0), (None, 1.0), ("FEE", 10.0), (None, 2.005)],
         [("X", "ACCRUAL", 7.0), ("X", "DEDUCTION", 3.0), ("X", "ACCRUAL", 8.0)],
         [("PAYMENT", 50.0), ("PAYMENT", 50.0), ("REFUND", 20.0), (None, 1.0)],
         [(2, [("BUYER", 1.0), ("BUYER", 100.0), ("MARKETPLACE", 5.0)]), (None, [("BUYER", 30.0)]), (1, None)],
         [([(1,), (None,)],), (None,)]),
        (2, "b", "empty", day(1), None, None, None, None, None),
    ], ORDERS)
    first, second = st.order_settlement(orders).orderBy("order_id").collect()
    money = {k: float(v) for k, v in first.asDict().items() if isinstance(v, decimal.Decimal)}
    assert money == {"buyer_total": 130, "commission": 12.01, "subsidy": 5, "paid": 100, "refunded": 20,
                     "due": 122.99, "outstanding": 42.99}
    assert (first.status, first.units, first.returned_units) == ("new", 3, 1)
    assert (second.units, second.due, second.outstanding, second.returned_units) == (0, 0, 0, 0)


@pytest.fixture
def report(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/finance_rows.parquet").schema


def line(schema, version, fetched, **fields):
    names = schema[version].dataType.names
    return {"rrd_id": fields.pop("rrd_id", 1), "client_id": "a", "fetched_at": fetched,
            version: {n: fields.get(n) for n in names}}


def rows_of(spark, schema, *lines):
    return spark.createDataFrame([{"old": None, "new": None} | l for l in lines], schema)


def deliveries(schema):
    return [
        line(schema, "old", day(1), realizationreport_id=7, supplier_oper_name="sale", ppvz_for_pay=1.0,
             suppliercontract_code="c1", penalty=4.0),
        line(schema, "new", day(3), reportId=7, sellerOperName="sale", forPay=3.0, title="t"),
        line(schema, "old", day(2), realizationreport_id=7, supplier_oper_name="sale", ppvz_for_pay=2.0,
             suppliercontract_code="c2"),
        line(schema, "old", day(2), realizationreport_id=7, supplier_oper_name=None),
    ]


def test_each_field_comes_from_the_newest_version_that_has_it(spark, report, tmp_path):
    rows_of(spark, report, *deliveries(report)).write.parquet(f"{tmp_path}/in/finance_rows.parquet")
    found = settlement_jobs.ingest_finance_reports(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert [(r.ppvz_for_pay, r.penalty, r.title, r.suppliercontract_code) for r in found] == [(3.0, None, "t", "c2")]
    audit = spark.read.parquet(f"{tmp_path}/out/load_audit").first()
    assert (audit.received, audit.written, audit.rejected) == (4, 1, 1)


def test_loads_in_any_order_and_replays_equal_one_load(spark, report, tmp_path):
    lines = deliveries(report)
    for n, part in enumerate(([1], [2], [0, 3], [0])):
        folder = f"{tmp_path}/in{n}"
        rows_of(spark, report, *[lines[i] for i in part]).write.parquet(f"{folder}/finance_rows.parquet")
        found = settlement_jobs.ingest_finance_reports(spark, folder, f"{tmp_path}/out").collect()
    assert [(r.ppvz_for_pay, r.penalty, r.title, r.suppliercontract_code) for r in found] == [(3.0, None, "t", "c2")]
