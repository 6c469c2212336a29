"""Reshaping of the marketplaces' catalogue, order and statistics payloads.

Each function takes the landed payload as a DataFrame with nested columns
and returns flat rows, using ``explode`` / ``inline`` / higher-order array
functions only. Type lists for pivots are arguments, so Spark never has to
discover pivot values with an extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.nested import snake_case
from vitrina.session import scratch_root


def explode_product_variants(cards: DataFrame) -> DataFrame:
    """Card > size > barcode, one row each; a card without barcodes yields nothing."""
    sizes = cards.select("nmID", "vendorCode", "trashed", F.explode("sizes").alias("s"))
    return sizes.select("nmID", "vendorCode", "trashed", F.col("s.chrtID").alias("chrtID"),
                        F.col("s.techSize").alias("techSize"), F.explode("s.skus").alias("barcode"))


def explode_size_prices(goods: DataFrame) -> DataFrame:
    """One row per product size with its three prices and the product's discounts."""
    sizes = goods.select("nmID", "vendorCode", "discount", "clubDiscount", "currencyIsoCode4217",
                         F.explode("sizes").alias("s"))
    return sizes.select("nmID", "vendorCode", F.col("s.sizeID").alias("sizeID"),
                        F.col("s.techSizeName").alias("techSizeName"), F.col("s.price").alias("price"),
                        F.col("s.discountedPrice").alias("discountedPrice"),
                        F.col("s.clubDiscountedPrice").alias("clubDiscountedPrice"),
                        "discount", "clubDiscount", "currencyIsoCode4217")


OFFER_PRICE_FIELDS = ("price", "old_price", "min_price", "marketing_price", "marketing_seller_price",
                      "retail_price", "vat", "currency_code")


def project_offer_prices(items: DataFrame, fields=OFFER_PRICE_FIELDS) -> DataFrame:
    """Lift the fields of a nullable ``price`` struct into columns; null struct gives nulls."""
    return items.select("offer_id", "product_id", *[F.col("price").getField(f).alias(f) for f in fields])


def explode_media_stats(stats: DataFrame) -> DataFrame:
    """Item > day > app type rows; on a name clash the outermost level wins.

    Item status, views and clicks become item_status, total_views and
    total_clicks; the day's date is cut at 'T'.
    """
    items = stats.select(F.explode("stats").alias("i"))
    days = items.select(F.col("i.item_id").alias("item_id"), F.col("i.status").alias("item_status"),
                        F.col("i.views").alias("total_views"), F.col("i.clicks").alias("total_clicks"),
                        F.explode("i.daily_stats").alias("d"))
    apps = days.select("item_id", "item_status", "total_views", "total_clicks",
                       F.substring_index(F.col("d.date"), "T", 1).alias("date"),
                       F.explode("d.app_type_stats").alias("a"))
    rows = apps.select("*", F.explode("a.stats").alias("m"))
    taken = {"item_id", "item_status", "total_views", "total_clicks", "date", "app_type"}
    inner = [f.name for f in rows.schema["m"].dataType.fields if f.name not in taken]
    return rows.select("item_id", "item_status", "total_views", "total_clicks", "date",
                       F.col("a.app_type").alias("app_type"), *[F.col(f"m.{n}").alias(n) for n in inner])


def decode_metric_arrays(rows: DataFrame, dims=("sku", "day"), metrics=()) -> DataFrame:
    """Name positional dimensions and metrics; the first dimension also gives a name."""
    out = [F.get(F.col("dimensions"), i).getField("id").alias(d) for i, d in enumerate(dims)]
    out.append(F.get(F.col("dimensions"), 0).getField("name").alias(f"{dims[0]}_name"))
    out += [F.get(F.col("metrics"), i).alias(m) for i, m in enumerate(metrics)]
    return rows.select(*out)


def _type_is(t):
    return lambda x: x["type"] == t


def _type_and(t, field, v):
    return lambda x: (x["type"] == t) & (x[field] == v)


def _last_by_type(arr: str, type_cond, value: str):
    matches = F.filter(arr, type_cond)
    return F.try_element_at(F.transform(matches, lambda x: x[value]), F.lit(-1))


def pivot_order_charges(orders: DataFrame, commission_types, subsidy_keys, payment_keys, price_types) -> DataFrame:
    """One row per order item with per-type charge columns.

    Commissions (per type) and subsidies (per type and operation) keep the
    last entry; payments (per type and source) are summed. Order amounts
    repeat on each of its items, which carry one column per price type.
    """
    cols = [F.col("id").alias("order_id")]
    for t in commission_types:
        cols.append(_last_by_type("commissions", _type_is(t), "actual").alias(f"commission_{snake_case(t)}"))
    for t, op in subsidy_keys:
        cols.append(_last_by_type("subsidies", _type_and(t, "operationType", op), "amount").alias(f"subsidy_{snake_case(t)}_{snake_case(op)}"))
    for t, src in payment_keys:
        matches = F.filter("payments", _type_and(t, "source", src))
        cols.append(F.aggregate(matches, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["total"], F.lit(0.0)))
                    .alias(f"payment_{snake_case(t)}_{snake_case(src)}"))
    per_order = orders.select(*cols, F.explode("items").alias("item"))
    prices = [_last_by_type(F.col("item.prices"), _type_is(t), "total").alias(f"price_{snake_case(t)}")
              for t in price_types]
    return per_order.select("*", F.col("item.shopSku").alias("shop_sku"), F.col("item.count").alias("count"),
                            *prices).drop("item")


def pivot_order_items(orders: DataFrame, price_types, subsidy_types, promo_types) -> DataFrame:
    """One row per order item: item fields, per-type prices, subsidies and promos, order subsidies.

    Shipments are kept as JSON text.
    """
    order_subsidies = [_last_by_type("subsidies", _type_is(t), "amount").alias(f"order_subsidy_{snake_case(t)}")
                       for t in subsidy_types]
    rows = orders.select(F.col("id").alias("order_id"), "notes", F.to_json("shipments").alias("shipments"),
                         *order_subsidies, F.explode("items").alias("item"))
    item = F.col("item")
    fields = [f.name for f in rows.schema["item"].dataType.fields if f.name not in ("prices", "subsidies", "promos")]
    cols = [item[f].alias(f"item_{snake_case(f)}") for f in fields]
    cols += [_last_by_type(item["prices"], _type_is(t), "total").alias(f"price_{snake_case(t)}")
             for t in price_types]
    cols += [_last_by_type(item["subsidies"], _type_is(t), "amount").alias(f"subsidy_{snake_case(t)}")
             for t in subsidy_types]
    cols += [_last_by_type(item["promos"], _type_is(t), "subsidy").alias(f"promo_{snake_case(t)}")
             for t in promo_types]
    return rows.select("order_id", "notes", "shipments", *[c for c in rows.columns if c.startswith("order_subsidy_")], *cols)


def explode_return_items(returns: DataFrame) -> DataFrame:
    """One row per returned item with its first status, track code and decision comment."""
    items = returns.select(F.col("id").alias("return_id"),
                           F.col("logisticPickupPoint.address").alias("pickup_address"), F.explode("items").alias("i"))
    return items.select("return_id", "pickup_address", F.col("i.shopSku").alias("shop_sku"),
                        F.col("i.count").alias("count"),
                        F.get(F.col("i.instances"), 0).getField("status").alias("status"),
                        F.get(F.col("i.tracks"), 0).getField("trackCode").alias("track_code"),
                        F.get(F.col("i.decisions"), 0).getField("comment").alias("decision_comment"))


def collapse_offer_messages(offers: DataFrame) -> DataFrame:
    """Error comments and warning messages of each offer joined with ', '."""
    def joined(arr, field):
        return F.array_join(F.transform(F.coalesce(F.col(arr), F.array()), lambda x: x[field]), ", ")
    return offers.select("offerId", joined("errors", "comment").alias("error_comments"),
                         joined("warnings", "message").alias("warning_messages"))


def project_offer_mappings(mappings: DataFrame, programs) -> DataFrame:
    """Offer and marketplace card in one row: joined barcodes and countries, programme statuses."""
    offer, mapping = F.col("offer"), F.col("mapping")
    status = F.map_from_entries(F.transform(F.coalesce(offer["sellingPrograms"], F.array()),
                                            lambda x: F.struct(x["sellingProgram"], x["status"])))
    return mappings.select(
        offer["offerId"].alias("offer_id"), offer["name"].alias("name"),
        F.array_join(F.coalesce(offer["barcodes"], F.array()), ", ").alias("barcodes"),
        F.array_join(F.coalesce(offer["manufacturerCountries"], F.array()), ", ").alias("countries"),
        F.coalesce(mapping["marketSku"], F.lit(0)).alias("market_sku"),
        F.coalesce(mapping["marketCategoryId"], F.lit(0)).alias("market_category_id"),
        *[status[p].alias(f"status_{snake_case(p)}") for p in programs])


def flatten_category_tree(nodes: DataFrame) -> DataFrame:
    """Each product type with its direct parent category, for a tree of any depth.

    ``nodes`` is the tree as a node table (id, parent_id, name, disabled,
    kind 'category' or 'type'). A disabled category hides its whole subtree;
    a type's own flag is not checked; the last duplicate type id wins (by
    ``seq``). Every round looks twice as far up as the one before, so the
    rounds grow with the logarithm of the depth; each is checkpointed.
    """
    scratch_root(nodes.sparkSession)
    cats = nodes.filter(F.col("kind") == "category")
    state = cats.select("id", F.col("parent_id").alias("up"),
                        F.coalesce(F.col("disabled"), F.lit(False)).alias("hidden")).checkpoint()
    # Categories in a circle never reach a root; no real path is longer than there are categories.
    for _ in range(state.count().bit_length() + 1):
        if state.filter(F.col("up").isNotNull() & ~F.col("hidden")).isEmpty():
            break
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next_up"), F.col("hidden").alias("up_hidden"))
        state = (state.join(above, "up", "left")
                 .select("id", F.when(~F.col("hidden"), F.col("next_up")).alias("up"),
                         (F.col("hidden") | F.coalesce(F.col("up_hidden"), F.lit(False))).alias("hidden"))
                 .checkpoint())
    visible = state.filter(~F.col("hidden")).select(F.col("id").alias("parent_id"))
    types = nodes.filter(F.col("kind") == "type")
    latest = types.groupBy("id").agg(F.max_by(F.struct("parent_id", "name"), "seq").alias("t")) \
        .select(F.col("id").alias("type_id"), F.col("t.parent_id").alias("parent_id"), F.col("t.name").alias("type_name"))
    named = cats.select(F.col("id").alias("parent_id"), F.col("name").alias("category_name"))
    return (latest.join(visible, "parent_id", "left_semi").join(named, "parent_id", "left")
            .select("type_id", "type_name", F.col("parent_id").alias("category_id"), "category_name"))


def categorise_products(products: DataFrame, types: DataFrame) -> DataFrame:
    """Products with type and category names ('' when unknown); products without an offer id drop."""
    return (products.filter(F.col("offer_id").isNotNull() & (F.col("offer_id") != ""))
            .join(types, "type_id", "left")
            .withColumn("type_name", F.coalesce("type_name", F.lit("")))
            .withColumn("category_name", F.coalesce("category_name", F.lit(""))))


def category_product_counts(products: DataFrame, types: DataFrame) -> DataFrame:
    counts = products.groupBy("type_id").agg(F.count(F.lit(1)).alias("products"))
    return counts.join(types.select("type_id", "type_name"), "type_id", "left")


def promo_products(promos: DataFrame, products: DataFrame, key: str = "action_id", prefix: str = "action_") -> DataFrame:
    """Products in each promotion, promotion fields prefixed."""
    renamed = promos.select(*[F.col(c).alias(c if c == key else f"{prefix}{c}") for c in promos.columns])
    return products.join(renamed, key, "inner")


def pivot_stock_types(warehouses: DataFrame, stock_types) -> DataFrame:
    """Stock counts per (offer, warehouse) with one column per stock type.

    Offers without stock keep their row (zeros); entries with a missing id
    or type are skipped.
    """
    offers = warehouses.select("warehouseId", F.explode_outer("offers").alias("o"))
    stocks = offers.select("warehouseId", F.col("o.offerId").alias("offer_id"), F.col("o.updatedAt").alias("updated_at"),
                           F.explode_outer("o.stocks").alias("s"))
    stocks = stocks.filter(F.col("warehouseId").isNotNull() & F.col("offer_id").isNotNull())
    typed = F.col("s.type")
    aggs = [F.coalesce(F.sum(F.when(typed == t, F.col("s.count"))), F.lit(0)).alias(f"stock_{snake_case(t)}")
            for t in stock_types]
    return stocks.groupBy("offer_id", "warehouseId").agg(F.max("updated_at").alias("updated_at"), *aggs)


def filter_campaigns(campaigns: DataFrame, statuses=range(6, 12), kinds=None, since=None) -> DataFrame:
    """Media campaigns with a live status; optionally SKU-type ones or those changed since a date."""
    out = campaigns.filter(F.col("status").isin(*list(statuses)))
    if kinds is not None:
        out = out.filter(F.col("type").isin(*list(kinds)))
    if since is not None:
        out = out.filter(F.try_to_date(F.substring_index(F.col("changeTime"), "T", 1), "yyyy-MM-dd") >= F.lit(since))
    return out


def unify_api_versions(old: DataFrame, new: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the newer version's fields to the older names and stack both versions."""
    return old.unionByName(new.withColumnsRenamed(mapping), allowMissingColumns=True)
