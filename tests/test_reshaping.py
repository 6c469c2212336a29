"""Hand-built cases for cleaning, nested payloads, cost matching, plans and trees."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.functions import cleaning as cl
from vitrina.operators import inventory as inv
from vitrina.operators import nested as nx
from vitrina.operators import payloads as pl
from vitrina.operators import plans


def values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_percent_text(spark):
    got = values(spark, ["12,5%", " 12.5 % ", "12.50", "inf", "-inf", "nan", "None", "-", "", None, "abc", "-3"],
                 cl.percent_to_double)
    assert got == [12.5, 12.5, 12.5, None, None, None, None, None, None, None, None, -3.0]


def test_decimal_comma_and_dates(spark):
    assert values(spark, ["1234,50", "12.5", "", "n/a", None, " 7 "], cl.decimal_comma) == \
        [Decimal("1234.5000"), Decimal("12.5000"), None, None, None, Decimal("7.0000")]
    assert values(spark, ["31.02.2026", "1.2.2026", "01.02.2026", "2026-02-03T10:00:00+03:00", "2026-02-30", "", None],
                  cl.parse_day) == [None, dt.date(2026, 2, 1), dt.date(2026, 2, 1), dt.date(2026, 2, 3), None, None, None]


def test_text_rules_are_idempotent(spark):
    df = spark.createDataFrame([("Услуга, документ 12, документ 3", "''A-1", "x" * 300)], "a string, b string, c string")
    once = df.select(cl.cut_document_suffix("a").alias("a"), cl.strip_leading_apostrophes("b").alias("b"),
                     cl.cap_note("c").alias("c"))
    twice = once.select(cl.cut_document_suffix("a").alias("a"), cl.strip_leading_apostrophes("b").alias("b"),
                        cl.cap_note("c").alias("c"))
    assert once.collect() == twice.collect()
    row = once.collect()[0]
    assert (row["a"], row["b"], len(row["c"])) == ("Услуга", "A-1", 255)


PAGES = ("advertId bigint, client_id string, fetched_at timestamp, days array<struct<date: string, views: bigint, "
         "clicks: bigint, sum: double, apps: array<struct<appType: int, views: bigint, clicks: bigint, sum: double, "
         "nms: array<struct<nmId: bigint, name: string, views: bigint, clicks: bigint, atbs: bigint, orders: bigint, "
         "sum: double, sum_price: double>>>>>>")


def test_ad_hierarchy_deepest_wins_and_latest_pull_wins(spark):
    t1, t2 = dt.datetime(2026, 11, 1, 9), dt.datetime(2026, 11, 2, 9)
    nm = lambda views, s: (7, "card", views, 1, 0, 0, s, 0.0)
    pages = [(1, "c", t1, [("2026-11-01T00:00:00+03:00", 99, 99, 99.0, [(None, 50, 50, 50.0, [nm(5, 1.0)])])]),
             (1, "c", t2, [("2026-11-01T00:00:00Z", 99, 99, 99.0, [(None, 50, 50, 50.0, [nm(6, 2.0)]),
                                                                    (2, 1, 1, 1.0, [])])]),
             (1, "c", t2, []), (2, "c", t1, None)]
    rows = nx.ad_statistics_rows(spark.createDataFrame(pages, PAGES)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["date"], r["app_type"], r["views"], r["sum"]) == (dt.date(2026, 11, 1), 0, 6, 2.0)


POSTINGS = ("posting_number string, client_id string, status string, in_process_at timestamp, shipment_date timestamp, "
            "fetched_at timestamp, products array<struct<offer_id: string, sku: bigint, name: string, quantity: bigint, "
            "price: string>>, financial_data struct<products: array<struct<product_id: bigint, payout: double, "
            "commission_amount: double, old_price: double, price: double, item_services: struct<"
            "marketplace_service_item_fulfillment: double, marketplace_service_item_direct_flow_trans: double, "
            "marketplace_service_item_deliv_to_customer: double, marketplace_service_item_return_flow_trans: double>>>>")


def test_posting_lines_pair_by_position(spark):
    t = dt.datetime(2026, 11, 1)
    products = [("A", 1, "a", 1, "10.0000"), ("B", 2, "b", 2, ""), ("A", 3, "a2", 3, "30.0000")]
    fin = ([(11, 1.0, 0.1, 12.0, 9.0, None), (12, 2.0, 0.2, 20.0, 19.0, (1.0, 2.0, 3.0, 4.0)),
            (13, 3.0, 0.3, 30.0, 29.0, None), (14, 4.0, 0.4, 40.0, 39.0, None)],)
    data = [("P1", "c", "delivering", t, None, t, products[:2], None),
            ("P1", "c", "delivered", t, None, t + dt.timedelta(days=1), products, fin),
            ("P2", "c", "new", t, None, t, [], None)]
    out = {(r["offer_id"]): r for r in nx.explode_posting_lines(spark.createDataFrame(data, POSTINGS)).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["line_no"] == 2 and out["A"]["price"] == 29.0 and out["A"]["status"] == "delivered"
    assert out["B"]["fulfillment"] == 1.0 and out["B"]["price"] == 19.0


def test_flatten_nested_widths_and_first_only(spark):
    df = spark.createDataFrame([("P1", [("A", 1), ("B", 2)], (1.5,)), ("P2", [], None), ("P3", None, None)],
                               "postingNumber string, products array<struct<offerId: string, qty: int>>, "
                               "financial_data struct<x: double>")
    flat = nx.flatten_nested(df, skip=["financial_data"])
    assert flat.columns == ["posting_number", "products_0_offer_id", "products_0_qty", "products_1_offer_id", "products_1_qty"]
    assert flat.filter(F.col("posting_number") == "P2").first()["products_0_offer_id"] is None
    first = nx.flatten_nested(df, skip=["financial_data"], first_only=True)
    counts = {r["posting_number"]: r["products_count"] for r in first.collect()}
    assert counts == {"P1": 2, "P2": 0, "P3": None}


CATALOG = ("sku string, sku_upper string, name string, line string, wb_article string, ozon_article string, "
           "yandex_sku string, wb_id bigint, ozon_id bigint, on_wb boolean, on_ozon boolean, on_yandex boolean")


def test_cost_matching_rules_and_choice(spark):
    cat = spark.createDataFrame([("ab-1", "AB-1", None, None, "wb-1", "OZ-1", None, None, None, True, True, True),
                                 ("CD-2", "CD-2", None, None, None, None, "ya 2", None, None, True, True, True)], CATALOG)
    costs = spark.createDataFrame([
        ("Ab-1", dt.date(2026, 9, 1), "100,5"),   # case-blind on the SKU
        ("wb-1", dt.date(2026, 10, 1), "n/a"),    # exact alias, junk cost -> null value, still the latest month
        ("WB-1", dt.date(2026, 11, 1), "999"),    # alias with the wrong case does not match
        ("ya 2", None, "5"), ("YA 2", dt.date(2026, 1, 1), "7"),
        ("ya 2", dt.date(2026, 2, 1), "6"), ("ya 2", dt.date(2026, 2, 1), "8"),
        ("", dt.date(2026, 3, 1), "1"), ("CD-2", dt.date(2026, 4, 1), "")], "article string, month date, cost string")
    got = {r["sku"]: r for r in inv.latest_unit_cost(inv.cost_matches(costs, cat)).collect()}
    assert got["ab-1"]["month"] == dt.date(2026, 10, 1) and got["ab-1"]["unit_cost"] is None
    assert got["CD-2"]["month"] == dt.date(2026, 2, 1) and got["CD-2"]["unit_cost"] == Decimal("8")


def test_plan_labels(spark):
    rows = [("Яндекс Маркет Одежда", "revenue", 202645, Decimal("1")), ("ЯМ Одежда ", "revenue", 202645, Decimal("3")),
            ("wb Обувь", "margin", 202645, Decimal("2")), ("Lamoda Обувь", "revenue", 202645, Decimal("9")),
            ("Итого", "revenue", 202645, Decimal("5")), ("Итого Обувь", "revenue", 202645, Decimal("6")),
            ("WB ", "revenue", 202645, Decimal("4")), ("Итоговый", "revenue", 202645, Decimal("7"))]
    plan = spark.createDataFrame(rows, "label string, metric string, week_key int, value decimal(18,4)")
    by_channel = {(r["channel"], r["line"]): r for r in plans.plan_by_channel(plan).collect()}
    assert set(by_channel) == {("Yandex", "Одежда"), ("WB", "Обувь")}
    assert by_channel[("Yandex", "Одежда")]["plan_revenue"] == Decimal("3")
    totals = {r["line"]: r["total_plan_revenue"] for r in plans.plan_total(plan).collect()}
    assert totals == {None: Decimal("5"), "Обувь": Decimal("6")}


def test_category_tree_hides_disabled_subtrees(spark):
    nodes = spark.createDataFrame([
        (1, None, "root", False, "category", 0), (2, 1, "A", False, "category", 0), (3, 2, "A1", False, "category", 0),
        (4, 1, "B", True, "category", 0), (5, 4, "B1", False, "category", 0),
        (10, 3, "type-a", True, "type", 0), (11, 5, "type-b", False, "type", 0),
        (12, 2, "old", False, "type", 0), (12, 3, "new", False, "type", 1)],
        "id bigint, parent_id bigint, name string, disabled boolean, kind string, seq int")
    got = {r["type_id"]: (r["type_name"], r["category_name"]) for r in pl.flatten_category_tree(nodes).collect()}
    assert got == {10: ("type-a", "A1"), 12: ("new", "A1")}
