"""Reshaping nested marketplace payloads into flat keyed rows.

All of it is built-in ``explode`` / ``posexplode`` / struct access, so the
work stays in the JVM and is split across tasks with the input files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


AD_KEY = ("client_id", "advert_id", "date", "app_type", "nm_id")
AD_METRICS = ("name", "views", "clicks", "atbs", "orders", "sum", "sum_price")

POSTING_KEY = ("client_id", "posting_number", "offer_id")

# Field names of a posting product's service fees and the short names we give them.
ITEM_SERVICES = {
    "marketplace_service_item_fulfillment": "fulfillment",
    "marketplace_service_item_direct_flow_trans": "direct_flow_trans",
    "marketplace_service_item_deliv_to_customer": "deliv_to_customer",
    "marketplace_service_item_return_flow_trans": "return_flow_trans",
}

AD_PAGES_DDL = (
    "advertId bigint, client_id string, fetched_at timestamp, days array<struct<date: string, views: bigint, "
    "clicks: bigint, sum: double, apps: array<struct<appType: int, views: bigint, clicks: bigint, sum: double, "
    "nms: array<struct<nmId: bigint, name: string, views: bigint, clicks: bigint, atbs: bigint, orders: bigint, "
    "sum: double, sum_price: double>>>>>>")

POSTINGS_DDL = (
    "posting_number string, client_id string, status string, in_process_at timestamp, shipment_date timestamp, "
    "fetched_at timestamp, products array<struct<offer_id: string, sku: bigint, name: string, quantity: bigint, "
    "price: string>>, financial_data struct<products: array<struct<product_id: bigint, payout: double, "
    "commission_amount: double, old_price: double, price: double, item_services: struct<"
    "marketplace_service_item_fulfillment: double, marketplace_service_item_direct_flow_trans: double, "
    "marketplace_service_item_deliv_to_customer: double, marketplace_service_item_return_flow_trans: double>>>>")


def ad_pages_schema() -> T.StructType:
    """The declared nested schema of landed ad-statistics pages."""
    return T.StructType.fromDDL(AD_PAGES_DDL)


def postings_schema() -> T.StructType:
    """The declared nested schema of landed postings."""
    return T.StructType.fromDDL(POSTINGS_DDL)


def date_from_text(c) -> "F.Column":
    """An API date text cut at 'T' (offsets are cut, not converted)."""
    return F.try_to_date(F.substring_index(F.col(c) if isinstance(c, str) else c, "T", 1), "yyyy-MM-dd")


def explode_ad_hierarchy(pages: DataFrame) -> DataFrame:
    """Campaign > day > app > product rows; on a name clash the deepest level wins."""
    days = pages.select("advertId", "client_id", "fetched_at", F.explode("days").alias("d"))
    apps = days.select("advertId", "client_id", "fetched_at", F.col("d.date").alias("day_text"),
                       F.explode("d.apps").alias("a"))
    nms = apps.select("advertId", "client_id", "fetched_at", "day_text",
                      F.col("a.appType").alias("appType"), F.explode("a.nms").alias("n"))
    return nms.select(
        "client_id", F.col("advertId").alias("advert_id"), date_from_text("day_text").alias("date"),
        F.coalesce(F.col("appType"), F.lit(0)).cast("int").alias("app_type"),
        F.col("n.nmId").alias("nm_id"), *[F.col(f"n.{m}").alias(m) for m in AD_METRICS], "fetched_at")


def split_missing_keys(df: DataFrame, keys, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows; rejected ones carry the array of failed key fields."""
    marked = with_failed_keys(df, keys, strict)
    return (marked.filter(F.col("accepted")).drop("accepted", "failed"),
            marked.filter(~F.col("accepted")))


def with_failed_keys(df: DataFrame, keys, strict: bool = False) -> DataFrame:
    """Add ``failed`` (failed key field names, in key order) and ``accepted``.

    A key field fails when null; in strict mode also when '' or 0.
    """
    types = dict(df.dtypes)
    checks = []
    for k in keys:
        bad = F.col(k).isNull()
        if strict:
            if types[k] == "string":
                bad = bad | (F.col(k) == "")
            elif types[k] in ("int", "bigint", "smallint", "tinyint", "double", "float") or types[k].startswith("decimal"):
                bad = bad | (F.col(k) == 0)
        checks.append(F.when(bad, F.lit(k)))
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.withColumn("failed", failed).withColumn("accepted", F.size("failed") == 0)


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (a column or struct)."""
    cols = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_w"))
            .select(*keys, "_w.*"))


def ad_statistics_rows(pages: DataFrame) -> DataFrame:
    """Keyed ad statistics: the product row of the latest pull per key.

    Ties on the pull time go to the larger spend, then the larger views.
    """
    rows = explode_ad_hierarchy(pages)
    return latest_per_key(rows, AD_KEY, F.struct("fetched_at", "sum", "views"))


def explode_posting_lines(postings: DataFrame) -> DataFrame:
    """Posting products paired by position with their financial entries.

    Only the latest pull of each posting is used. The financial entry at the
    same position wins name clashes; surplus financial entries are ignored
    (``posexplode`` of the products, not ``arrays_zip``, which pads).
    """
    latest = latest_per_key(postings, ("client_id", "posting_number"), F.col("fetched_at"))
    lines = latest.select("*", F.posexplode("products").alias("line_no", "p"))
    fin = F.get(F.col("financial_data.products"), F.col("line_no"))
    services = fin.getField("item_services")
    rows = lines.select(
        "client_id", "posting_number", F.col("p.offer_id").alias("offer_id"), F.col("line_no").cast("int"),
        "status", "in_process_at", "shipment_date", "fetched_at",
        F.col("p.sku").alias("sku"), F.col("p.name").alias("name"), F.col("p.quantity").alias("quantity"),
        F.when(fin.isNotNull(), fin.getField("price"))
         .otherwise(F.trim(F.col("p.price")).try_cast("double")).alias("price"),
        fin.getField("product_id").alias("product_id"), fin.getField("payout").alias("payout"),
        fin.getField("commission_amount").alias("commission_amount"),
        fin.getField("old_price").alias("old_price"),
        *[services.getField(src).alias(dst) for src, dst in ITEM_SERVICES.items()])
    return latest_per_key(rows, POSTING_KEY, F.col("line_no"))


def explode_with_parent(pages: DataFrame) -> DataFrame:
    """One row per campaign day carrying its page's fields and its app count."""
    days = pages.select("advertId", "client_id", "fetched_at", F.explode("days").alias("d"))
    return days.select("advertId", "client_id", "fetched_at", F.col("d.date").alias("date"),
                       F.col("d.views").alias("views"), F.col("d.clicks").alias("clicks"),
                       F.col("d.sum").alias("sum"),
                       F.when(F.col("d.apps").isNull(), F.lit(0)).otherwise(F.size("d.apps")).cast("int").alias("apps_count"))


def distinct_key_sets(pages: DataFrame) -> DataFrame:
    """Distinct (tenant, campaign, product) ids inside the ad statistics.

    ``pages`` counts the pulls (campaign pages by fetch time) that include
    the pair.
    """
    rows = explode_ad_hierarchy(pages).filter(F.col("nm_id").isNotNull() & (F.col("nm_id") != 0))
    return (rows.groupBy("client_id", "advert_id", "nm_id")
            .agg(F.count_distinct("fetched_at").alias("pages")))


def strike_price_floor(postings: DataFrame, floor: float = 0.1) -> DataFrame:
    """Raise a strike-through price less than ``floor`` above the price to price x (1 + floor)."""
    items = postings.select("posting_number", "fetched_at", F.explode("financial_data.products").alias("f"))
    old, p = F.col("f.old_price"), F.col("f.price")
    rule = old.isNotNull() & p.isNotNull() & (old != 0) & ((old - p) / old < floor)
    return items.select(
        "posting_number", "fetched_at", F.col("f.product_id").alias("product_id"), p.alias("price"),
        old.alias("old_price"),
        F.when(rule, F.bround(p * (1.0 + floor), 0)).otherwise(old).alias("new_old_price"),
        F.coalesce(rule, F.lit(False)).alias("changed"))


def snake_case(name: str) -> str:
    """shopSku and nmID give shop_sku and nm_id; names in capitals are only lower-cased."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def flatten_nested(df: DataFrame, skip=(), first_only: bool = False) -> DataFrame:
    """Flatten structs to parent_child and arrays to name_0 .. name_{w-1}.

    ``w`` is the largest array size in the input, found with one aggregate
    (a schema-sized result) per level of array nesting. ``skip`` names
    fields dropped at any depth. With ``first_only`` only element 0 of a
    top-level array is kept, plus ``<name>_count`` = its size.
    """
    skip = set(skip)
    widths: dict[str, int] = {}

    def leaves(expr, dtype, name, top, pending):
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                if f.name in skip:
                    continue
                child = snake_case(f.name)
                out += leaves(expr.getField(f.name), f.dataType, f"{name}_{child}" if name else child, False, pending)
            return out
        if isinstance(dtype, T.ArrayType):
            if first_only and top:
                out = leaves(F.get(expr, 0), dtype.elementType, f"{name}_0", False, pending)
                return out + [(F.when(expr.isNotNull(), F.size(expr)), f"{name}_count")]
            if name not in widths:
                pending[name] = F.max(F.size(expr))
                return []
            out = []
            for i in range(widths[name]):
                out += leaves(F.get(expr, i), dtype.elementType, f"{name}_{i}", False, pending)
            return out
        return [(expr, name)]

    while True:
        pending: dict = {}
        cols = []
        for f in df.schema.fields:
            if f.name in skip:
                continue
            cols += leaves(F.col(f"`{f.name}`"), f.dataType, snake_case(f.name), True, pending)
        if not pending:
            return df.select(*[c.alias(n) for c, n in cols])
        row = df.agg(*[e.alias(f"w{i}") for i, e in enumerate(pending.values())]).first()
        for i, name in enumerate(pending):
            widths[name] = int(row[f"w{i}"] or 0)
