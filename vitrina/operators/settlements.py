"""What marketplaces owe the seller: order settlements, and finance reports in two field versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.calendar import utc_day
from vitrina.operators.nested import latest_per_key, snake_case
from vitrina.operators.payloads import unify_api_versions

MONEY = "decimal(28,2)"

#: Finance-report fields whose newer name is not just the older one in camel case: newer name, older name.
OLDER_NAMES = {
    "reportId": "realizationreport_id",
    "createDate": "create_dt",
    "currency": "currency_name",
    "vendorCode": "sa_name",
    "techSize": "ts_name",
    "sku": "barcode",
    "sellerOperName": "supplier_oper_name",
    "rrDate": "rr_dt",
    "retailPriceWithDisc": "retail_price_withdisc_rub",
    "deliveryService": "delivery_rub",
    "sellerPromo": "supplier_promo",
    "spp": "ppvz_spp_prc",
    "kvwBase": "ppvz_kvw_prc_base",
    "kvw": "ppvz_kvw_prc",
    "supRatingUp": "sup_rating_prc_up",
    "forPay": "ppvz_for_pay",
    "vw": "ppvz_vw",
    "vwNds": "ppvz_vw_nds",
    "ppvzSupplierInn": "ppvz_inn",
    "country": "site_country",
    "paidStorage": "storage_fee",
    "paidAcceptance": "acceptance",
    "orderId": "assembly_id",
    "isB2b": "is_legal_entity",
    "wibesDiscountPercent": "wibes_wb_discount_percent",
}

REPORT_KEY = ("rrd_id", "realizationreport_id", "supplier_oper_name")
#: Fields that one version alone delivers.
OLDER_ONLY = ("suppliercontract_code", "ppvz_supplier_id")
NEWER_ONLY = ("title", "b2b_customer_tin", "paid_with_social_certificate")
#: When a line's newest delivery in each version was fetched.
VERSION_TIMES = ("older_at", "newer_at")


def money(amount: Column) -> Column:
    """An amount rounded to cents; null counts as 0."""
    return F.coalesce(F.round(amount, 2).cast(MONEY), F.lit(0).cast(MONEY))


def total(entries: Column, amount) -> Column:
    """Sum of a money expression over an array; a null or empty array gives 0."""
    zero = F.lit(0).cast(MONEY)
    return F.coalesce(F.aggregate(entries, zero, lambda so_far, e: (so_far + amount(e)).cast(MONEY)), zero)


def last_of_each(entries: Column, *fields: str) -> Column:
    """Entries of an array without those that a later entry repeats in the given fields."""
    def repeated(entry, place):
        later = F.slice(entries, place + 2, F.size(entries))
        same = lambda other: [other[f].eqNullSafe(entry[f]) for f in fields]
        return F.exists(later, lambda other: F.forall(F.array(*same(other)), lambda equal: equal))

    return F.filter(entries, lambda entry, place: ~repeated(entry, place))


def order_settlement(orders: DataFrame) -> DataFrame:
    """Per order what is due, what was paid and refunded, and what is still open.

    The newest pull of an order counts. Commissions, subsidies and prices may repeat a type, then the
    last entry holds; payments all count. Everything stays inside the order's row, so the one shuffle
    is that on the order's id.
    """
    latest = latest_per_key(orders, ("order_id",), F.col("fetched_at"))
    when = lambda test, amount: F.when(test, amount).otherwise(F.lit(0).cast(MONEY))
    buyer_price = lambda item: total(last_of_each(item["prices"], "type"),
                                     lambda p: when(p["type"] == "BUYER", money(p["total"])))
    signed = lambda s: (when(s["operationType"] == "ACCRUAL", money(s["amount"]))
                        - when(s["operationType"] == "DEDUCTION", money(s["amount"])))
    paid_as = lambda kind: total(F.col("payments"), lambda p: when(p["type"] == kind, money(p["total"])))
    units = lambda items: F.coalesce(
        F.aggregate(items, F.lit(0).cast("long"), lambda n, i: n + F.coalesce(i["count"], F.lit(0))), F.lit(0))
    returned = F.aggregate("returns", F.lit(0).cast("long"), lambda n, r: n + units(r["items"]))
    settled = latest.select(
        "order_id", "client_id", "status", *(c for c in ("created_at",) if c in orders.columns), units(F.col("items")).alias("units"),
        total(F.col("items"), buyer_price).alias("buyer_total"),
        total(last_of_each(F.col("commissions"), "type"), lambda c: money(c["actual"])).alias("commission"),
        total(last_of_each(F.col("subsidies"), "type", "operationType"), signed).alias("subsidy"),
        paid_as("PAYMENT").alias("paid"), paid_as("REFUND").alias("refunded"),
        F.coalesce(returned, F.lit(0)).alias("returned_units"))
    return (settled.withColumn("due", F.col("buyer_total") + F.col("subsidy") - F.col("commission"))
            .withColumn("outstanding", F.col("due") - F.col("paid") + F.col("refunded")))


def finance_versions(rows: DataFrame) -> DataFrame:
    """Every delivered report line under the older field names, a line in both versions twice.

    ``older_at`` or ``newer_at`` holds the fetch time, by the version that the line came in.
    """
    older = rows.filter(F.col("old").isNotNull()).select("client_id", "rrd_id", F.col("fetched_at").alias("older_at"), "old.*")
    newer = rows.filter(F.col("new").isNotNull()).select("client_id", "rrd_id", F.col("fetched_at").alias("newer_at"), "new.*")
    names = {n: OLDER_NAMES.get(n, snake_case(n)) for n in rows.schema["new"].dataType.names}
    return unify_api_versions(older, newer, names)


def merge_finance_lines(lines: DataFrame) -> DataFrame:
    """One row per report line: each field from the newest delivery whose version has it.

    On equal fetch times the newer version holds. The result has the columns of its input and can be
    merged again with further deliveries, in any order.
    """
    latest = F.greatest(*VERSION_TIMES)
    order = F.struct(latest, F.coalesce(F.col("newer_at") == latest, F.lit(False)))
    apart = (*REPORT_KEY, *OLDER_ONLY, *NEWER_ONLY, *VERSION_TIMES)
    shared = [c for c in lines.columns if c not in apart]
    merged = lines.groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct(*shared), order).alias("shared"),
        F.max_by(F.struct(*OLDER_ONLY), "older_at").alias("older"),
        F.max_by(F.struct(*NEWER_ONLY), "newer_at").alias("newer"),
        *[F.max(t).alias(t) for t in VERSION_TIMES])
    return merged.select(*REPORT_KEY, "shared.*", "older.*", "newer.*", *VERSION_TIMES)


def payout_by_report(lines: DataFrame) -> DataFrame:
    """Per tenant and weekly report: sales less returns and the marketplace's charges."""
    back = F.col("doc_type_name").eqNullSafe("Возврат")
    quantity = F.coalesce("quantity", F.lit(0))
    added = lambda amount: F.sum(amount).cast(MONEY)
    nothing = F.lit(0).cast(MONEY)
    sums = lines.groupBy("client_id", "realizationreport_id").agg(
        F.min("rr_dt").alias("first_day"), F.max("rr_dt").alias("last_day"),
        F.sum(F.when(back, -quantity).otherwise(quantity)).alias("units"),
        added(F.when(back, nothing).otherwise(money(F.col("ppvz_for_pay")))).alias("sales"),
        added(F.when(back, money(F.col("ppvz_for_pay"))).otherwise(nothing)).alias("returns"),
        *[added(money(F.col(c))).alias(n) for n, c in (
            ("delivery", "delivery_rub"), ("penalty", "penalty"), ("storage", "storage_fee"), ("acceptance", "acceptance"))])
    charges = ("returns", "delivery", "penalty", "storage", "acceptance")
    return sums.withColumn("payout", F.col("sales") - sum((F.col(c) for c in charges[1:]), F.col(charges[0])))


def product_profit(lines: DataFrame, catalog: DataFrame, costs: DataFrame) -> DataFrame:
    """Per weekly report and product: sales, charges, its part of the shop-wide amount, cost and profit.

    Lines without a product concern the whole shop. What they add up to is spread over the report's products
    with sales, in proportion to these; without such products it stays a row of its own. ``costs`` has one
    unit cost per SKU; without one, cost and profit are unknown.
    """
    key = ["client_id", "realizationreport_id"]
    sign = F.when(F.col("doc_type_name").eqNullSafe("Возврат"), F.lit(-1)).otherwise(F.lit(1))
    charges = sum((money(F.col(c)) for c in ("penalty", "storage_fee", "acceptance")), money(F.col("delivery_rub")))
    products = lines.groupBy(*key, "nm_id").agg(
        F.sum(sign * F.coalesce("quantity", F.lit(0))).alias("units"), F.sum(sign * money(F.col("ppvz_for_pay"))).cast(MONEY).alias("sales"),
        F.sum(charges).cast(MONEY).alias("charges"))
    of_shop, sold = F.col("nm_id").isNull(), F.col("nm_id").isNotNull() & (F.col("sales") > 0)
    reports = products.groupBy(*key).agg(F.sum(F.when(of_shop, F.col("sales") - F.col("charges"))).cast("double").alias("to_spread"),
                                         F.sum(F.when(sold, F.col("sales"))).cast("double").alias("sold"))
    part = F.when(sold, F.col("to_spread") * F.col("sales").cast("double") / F.col("sold"))
    skus = catalog.where(F.col("wb_id").isNotNull()).groupBy(F.col("wb_id").alias("nm_id")).agg(F.min("sku").alias("sku"))
    return (products.join(reports, key).where(~of_shop | F.col("sold").isNull()).withColumn("shared", F.coalesce(part, F.lit(0.0)))
            .join(skus, "nm_id", "left").join(costs.select("sku", "unit_cost"), "sku", "left")
            .withColumn("cost", (F.col("units") * F.col("unit_cost")).cast("double"))
            .withColumn("profit", (F.col("sales") - F.col("charges")).cast("double") + F.col("shared") - F.col("cost")))


def shop_income(lines: DataFrame, ledger: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Income per shop and month from WB report lines, Ozon ledger entries and Yandex orders.

    Accounts of one name are one shop. Ledger entries that were delivered again count once. Each source is
    added up per account and month before they meet.
    """
    nothing = F.lit(0).cast(MONEY)
    pay = money(F.col("ppvz_for_pay"))
    line = (F.when(F.col("doc_type_name").eqNullSafe("Возврат"), -pay).otherwise(pay)
            - sum((money(F.col(c)) for c in ("penalty", "storage_fee", "acceptance")), money(F.col("delivery_rub"))))
    entries = ledger.select(*[c for c in ledger.columns if c != "fetched_at"]).distinct()
    sources = {"wb": lines.select("client_id", F.col("rr_dt").alias("day"), line.alias("amount")),
               "ozon": entries.select("client_id", F.col("date").alias("day"), F.coalesce("amount", nothing).alias("amount")),
               "yandex": order_settlement(orders).select("client_id", utc_day("created_at").alias("day"), (F.col("paid") - F.col("refunded")).alias("amount"))}
    sums = None
    for name, rows in sources.items():
        month = F.trunc("day", "month").alias("month")
        part = rows.groupBy("client_id", month).agg(F.sum("amount").cast("decimal(30,4)").alias("amount")).withColumn("source", F.lit(name))
        sums = part if sums is None else sums.unionByName(part)
    shops = accounts.select("client_id", F.trim("name").alias("shop"))
    amount = lambda name: F.coalesce(F.round(F.sum(F.when(F.col("source") == name, F.col("amount"))), 2), F.lit(0)).cast(MONEY)
    income = sums.join(shops, "client_id", "left").groupBy("shop", "month").agg(*[amount(n).alias(n) for n in sources])
    return income.withColumn("total", F.col("wb") + F.col("ozon") + F.col("yandex"))


def returns_by_product(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per SKU: units ordered, returned and lost, what was refunded, and the most frequent reason.

    The newest pull of an order counts. Items go by the shop's article, whatever its case, or else by the
    marketplace's alias; unknown ones share a row without SKU. Everything is added up per article first.
    """
    latest = latest_per_key(orders, ("order_id",), F.col("fetched_at"))
    count = F.coalesce(F.col("i.count"), F.lit(0))
    none = F.lit(0).cast("long")
    ordered = latest.select("status", F.explode("items").alias("i")).select(
        F.col("i.shopSku").alias("article"), F.when(F.coalesce(F.col("status").startswith("CANCELLED"), F.lit(False)), none).otherwise(count).alias("ordered"),
        none.alias("returned"), none.alias("lost"), F.lit(0).cast(MONEY).alias("refunded"))
    returned = latest.select(F.explode("returns").alias("r")).select(F.explode("r.items").alias("i"))
    is_lost = F.coalesce(F.get("i.instances", F.lit(0))["status"].isin("LOST", "UTILIZED"), F.lit(False))
    refund = total(F.col("i.decisions"), lambda d: F.when(d["decisionType"].eqNullSafe("DECLINE_REFUND"), F.lit(0).cast(MONEY)).otherwise(money(d["refundAmount"])))
    back = returned.select(F.col("i.shopSku").alias("article"), none, count, F.when(is_lost, count).otherwise(none), refund)
    sums = ordered.union(back).groupBy("article").agg(*[F.sum(c).alias(c) for c in ("ordered", "returned", "lost", "refunded")])
    reasons = (returned.select(F.col("i.shopSku").alias("article"), F.get("i.decisions", F.lit(0))["comment"].alias("reason"))
               .where(F.col("reason") != "").groupBy("article", "reason").agg(F.count("*").alias("times")))

    by_article = catalog.groupBy("sku_upper").agg(F.min("sku").alias("by_article"))
    by_alias = catalog.where(F.col("yandex_sku").isNotNull()).groupBy("yandex_sku").agg(F.min("sku").alias("by_alias"))

    def of_sku(rows: DataFrame) -> DataFrame:
        return (rows.join(by_article, F.upper("article") == F.col("sku_upper"), "left").join(by_alias, F.col("article") == F.col("yandex_sku"), "left")
                .withColumn("sku", F.coalesce("by_article", "by_alias")))

    top = (of_sku(reasons).groupBy("sku", "reason").agg(F.sum("times").alias("times"))
           .groupBy(F.col("sku").alias("reason_sku")).agg(F.min(F.struct(-F.col("times"), "reason"))["reason"].alias("top_reason")))
    units = of_sku(sums).groupBy("sku").agg(
        F.sum("ordered").alias("ordered_units"), F.sum("returned").alias("returned_units"), F.sum("lost").alias("lost_units"), F.sum("refunded").alias("refunded"))
    return (units.join(top, F.col("sku").eqNullSafe(F.col("reason_sku")), "left")
            .withColumn("return_pct", F.when(F.col("ordered_units") != 0, 100.0 * F.col("returned_units") / F.col("ordered_units"))))
