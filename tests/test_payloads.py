"""Marketplace payloads made up for the tests, with the rows they should give."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vitrina.operators import payloads as pl


def payload(spark, kind, *items):
    text = spark.createDataFrame([(json.dumps(i),) for i in items], "value string")
    return text.select(F.from_json("value", kind).alias("p")).select("p.*")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_product_variants(spark):
    kind = "nmID long, vendorCode string, trashed boolean, sizes array<struct<chrtID:long,techSize:string,skus:array<string>>>"
    cards = payload(spark, kind, {"nmID": 1, "vendorCode": "a", "trashed": False, "sizes": [{"chrtID": 5, "techSize": "S", "skus": ["x", "y"]}, {"chrtID": 6, "skus": []}]},
                    {"nmID": 2, "sizes": None})
    assert rows(pl.explode_product_variants(cards)) == [(1, "a", False, 5, "S", "x"), (1, "a", False, 5, "S", "y")]


def test_size_prices(spark):
    kind = ("nmID long, vendorCode string, discount int, clubDiscount int, currencyIsoCode4217 int, "
            "sizes array<struct<sizeID:long,techSizeName:string,price:double,discountedPrice:double,clubDiscountedPrice:double>>")
    goods = payload(spark, kind, {"nmID": 1, "vendorCode": "a", "discount": 20, "currencyIsoCode4217": 643, "sizes": [
        {"sizeID": 5, "techSizeName": "S", "price": 10, "discountedPrice": 8, "clubDiscountedPrice": 7.5}, {"sizeID": 6}]})
    assert rows(pl.explode_size_prices(goods)) == [(1, "a", 5, "S", 10.0, 8.0, 7.5, 20, None, 643), (1, "a", 6, None, None, None, None, 20, None, 643)]


def test_offer_prices(spark):
    fields = ",".join(f"{f}:string" for f in pl.OFFER_PRICE_FIELDS)
    items = payload(spark, f"offer_id string, product_id long, price struct<{fields}>", {"offer_id": "a", "product_id": 1, "price": {"price": "5", "vat": "0.2"}}, {"offer_id": "b", "product_id": 2})
    assert rows(pl.project_offer_prices(items)) == [("a", 1, "5", None, None, None, None, None, "0.2", None), ("b", 2, *[None] * 8)]


def test_media_stats(spark):
    inner = "array<struct<views:long,date:string,sum:double>>"
    kind = f"stats array<struct<item_id:long,status:int,views:long,clicks:long,daily_stats:array<struct<date:string,app_type_stats:array<struct<app_type:int,stats:{inner}>>>>>>"
    stats = payload(spark, kind, {"stats": [{"item_id": 1, "status": 9, "views": 7, "clicks": 2, "daily_stats": [
        {"date": "2026-07-01T00:00:00Z", "app_type_stats": [{"app_type": 32, "stats": [{"views": 3, "date": "inner", "sum": 1.5}, {"views": 4}]}, {"app_type": 1, "stats": []}]},
        {"date": "2026-07-02", "app_type_stats": None}]}]})
    assert rows(pl.explode_media_stats(stats)) == [(1, 9, 7, 2, "2026-07-01", 32, 3, 1.5), (1, 9, 7, 2, "2026-07-01", 32, 4, None)]


def test_metric_arrays(spark):
    found = payload(spark, "dimensions array<struct<id:string,name:string>>, metrics array<double>",
                    {"dimensions": [{"id": "7", "name": "Shoe"}, {"id": "2026-07-01"}], "metrics": [1, 2.5]}, {"dimensions": [{"id": "8"}], "metrics": []})
    decoded = pl.decode_metric_arrays(found, metrics=("orders", "revenue"))
    assert decoded.columns == ["sku", "day", "sku_name", "orders", "revenue"]
    assert rows(decoded) == [("7", "2026-07-01", "Shoe", 1.0, 2.5), ("8", None, None, None, None)]


ORDER = ("id long, notes string, shipments array<struct<id:long>>, commissions array<struct<type:string,actual:double>>, subsidies array<struct<type:string,operationType:string,amount:double>>, "
         "payments array<struct<type:string,source:string,total:double>>, items array<struct<shopSku:string,count:long,prices:array<struct<type:string,total:double>>,"
         "subsidies:array<struct<type:string,amount:double>>,promos:array<struct<type:string,subsidy:double>>>>")
ORDERS = [{"id": 1, "notes": "n", "shipments": [{"id": 4}], "commissions": [{"type": "FEE", "actual": 1}, {"type": "FEE", "actual": 2}],
           "subsidies": [{"type": "SUBSIDY", "operationType": "ACCRUAL", "amount": 3}, {"type": "SUBSIDY", "operationType": "DEDUCTION", "amount": 9}],
           "payments": [{"type": "PAYMENT", "source": "BUYER", "total": 5}, {"type": "PAYMENT", "source": "BUYER", "total": None}, {"type": "PAYMENT", "source": "BUYER", "total": 6}],
           "items": [{"shopSku": "a", "count": 2, "prices": [{"type": "BUYER", "total": 7}], "subsidies": [{"type": "SUBSIDY", "amount": 1}], "promos": [{"type": "SALE", "subsidy": 4}]},
                     {"shopSku": "b", "count": 1, "prices": []}]}, {"id": 2, "items": []}]


def test_order_charges(spark):
    wide = pl.pivot_order_charges(payload(spark, ORDER, *ORDERS), ["FEE", "TAX"], [("SUBSIDY", "ACCRUAL")], [("PAYMENT", "BUYER")], ["BUYER"])
    assert wide.columns == ["order_id", "commission_fee", "commission_tax", "subsidy_subsidy_accrual", "payment_payment_buyer", "shop_sku", "count", "price_buyer"]
    assert rows(wide) == [(1, 2.0, None, 3.0, 11.0, "a", 2, 7.0), (1, 2.0, None, 3.0, 11.0, "b", 1, None)]


def test_order_items(spark):
    wide = pl.pivot_order_items(payload(spark, ORDER, *ORDERS), ["BUYER"], ["SUBSIDY"], ["SALE"])
    assert wide.columns == ["order_id", "notes", "shipments", "order_subsidy_subsidy", "item_shop_sku", "item_count", "price_buyer", "subsidy_subsidy", "promo_sale"]
    assert rows(wide) == [(1, "n", '[{"id":4}]', 9.0, "a", 2, 7.0, 1.0, 4.0), (1, "n", '[{"id":4}]', 9.0, "b", 1, None, None, None)]


def test_return_items(spark):
    kind = ("id long, logisticPickupPoint struct<address:string>, items array<struct<shopSku:string,count:long,instances:array<struct<status:string>>,"
            "tracks:array<struct<trackCode:string>>,decisions:array<struct<comment:string>>>>")
    returns = payload(spark, kind, {"id": 1, "logisticPickupPoint": {"address": "x"}, "items": [
        {"shopSku": "a", "count": 1, "instances": [{"status": "LOST"}, {"status": "OK"}], "tracks": [{"trackCode": "t"}], "decisions": []}]}, {"id": 2, "items": [{"shopSku": "b", "count": 2}]})
    assert rows(pl.explode_return_items(returns)) == [(1, "x", "a", 1, "LOST", "t", None), (2, None, "b", 2, None, None, None)]


def test_offer_messages(spark):
    offers = payload(spark, "offerId string, errors array<struct<comment:string>>, warnings array<struct<message:string>>",
                     {"offerId": "a", "errors": [{"comment": "no photo"}, {"comment": None}, {"comment": "no price"}], "warnings": None})
    assert rows(pl.collapse_offer_messages(offers)) == [("a", "no photo, no price", "")]


def test_offer_mappings(spark):
    kind = ("offer struct<offerId:string,name:string,barcodes:array<string>,manufacturerCountries:array<string>,sellingPrograms:array<struct<sellingProgram:string,status:string>>>, "
            "mapping struct<marketSku:long,marketCategoryId:long>")
    mappings = payload(spark, kind, {"offer": {"offerId": "a", "name": "n", "barcodes": ["1", "2"], "sellingPrograms": [{"sellingProgram": "FBY", "status": "FINE"}]}, "mapping": {"marketSku": 5}},
                       {"offer": {"offerId": "b"}, "mapping": None})
    assert rows(pl.project_offer_mappings(mappings, ["FBY", "DBS"])) == [("a", "n", "1, 2", "", 5, 0, "FINE", None), ("b", None, "", "", 0, 0, None, None)]


def test_product_categories(spark):
    products = spark.createDataFrame([("a", 1), ("b", 9), ("", 1), (None, 1), ("c", None)], "offer_id string, type_id long")
    types = spark.createDataFrame([(1, "Boots", "Shoes"), (2, "Hats", None)], "type_id long, type_name string, category_name string")
    assert rows(pl.categorise_products(products, types).select("offer_id", "type_name", "category_name")) == [("a", "Boots", "Shoes"), ("b", "", ""), ("c", "", "")]
    assert rows(pl.category_product_counts(products, types).select("type_id", "products", "type_name")) == [(1, 3, "Boots"), (9, 1, None), (None, 1, None)]


def test_promoted_products(spark):
    promos = spark.createDataFrame([(1, "Sale"), (2, "None")], "action_id long, title string")
    products = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "action_id long, offer_id string")
    found = pl.promo_products(promos, products)
    assert found.columns == ["action_id", "offer_id", "action_title"] and rows(found) == [(1, "a", "Sale"), (1, "b", "Sale")]


def test_stock_types(spark):
    kind = "warehouseId long, offers array<struct<offerId:string,updatedAt:string,stocks:array<struct<type:string,count:long>>>>"
    stocks = payload(spark, kind, {"warehouseId": 1, "offers": [{"offerId": "a", "updatedAt": "1", "stocks": [{"type": "FIT", "count": 2}, {"type": "FIT", "count": 3}, {"type": None, "count": 9}]},
                                                                {"offerId": "b", "updatedAt": "2", "stocks": []}, {"offerId": None, "stocks": [{"type": "FIT", "count": 1}]}]},
                     {"warehouseId": 1, "offers": [{"offerId": "a", "updatedAt": "3", "stocks": [{"type": "DEFECT", "count": 1}]}]})
    assert rows(pl.pivot_stock_types(stocks, ["FIT", "DEFECT"])) == [("a", 1, "3", 5, 1), ("b", 1, "2", 0, 0)]


def test_live_campaigns(spark):
    campaigns = spark.createDataFrame([(1, 5, 8, "2026-07-05T00:00:00"), (2, 6, 8, "2026-07-05T10:00:00"), (3, 11, 9, "2026-07-01"), (4, 12, 9, None), (5, 9, 9, None)],
                                      "id int, status int, type int, changeTime string")
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(pl.filter_campaigns(campaigns)) == [2, 3, 5]
    assert ids(pl.filter_campaigns(campaigns, kinds=[9])) == [3, 5]
    assert ids(pl.filter_campaigns(campaigns, since=dt.date(2026, 7, 5))) == [2]
