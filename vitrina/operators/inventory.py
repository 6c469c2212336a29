"""Own-warehouse stock: end-of-day history, unit cost, transit and valuation.

The change log records insert/update/delete images of each (item, warehouse)
stock row. End-of-day stock keeps the last non-delete image of each UTC day;
nothing is carried forward to days without changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.calendar import as_date, utc_day
from vitrina.functions.cleaning import decimal_comma

STOCK_QTY = ("available", "reserved", "shipping", "total", "on_order")
STOCK_KEY = ("item_id", "warehouse_id")

# Own warehouses whose stock the sales mart counts, by exact name.
MART_WAREHOUSES = ("Основной склад", "Склад Север", "Main DC", "Склад Юг")

# Catalogue columns that hold a SKU's article on each channel.
CHANNEL_ALIASES = ("wb_article", "ozon_article", "yandex_sku")


def end_of_day_stock(changes: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Last non-delete image per (UTC day, item, warehouse), with names.

    Deletes are removed first, so a day whose last change was a delete shows
    its last earlier state of that day. The winner is chosen with ``max_by``
    over (changed_at, history_id): a hash aggregate with a map-side partial
    step, so no group is ever sorted or gathered whole.
    """
    image = F.struct(*[F.col(c) for c in STOCK_QTY])
    order = F.struct("changed_at", "history_id")
    eod = (changes.filter(F.col("op") != "D")
           .withColumn("date", utc_day("changed_at"))
           .groupBy("date", *STOCK_KEY)
           .agg(F.max_by(image, order).alias("img"))
           .select("date", *STOCK_KEY, "img.*"))
    art = items.select(F.col("id").alias("item_id"), "article")
    wh = warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse"))
    return (eod.join(art, "item_id", "left").join(wh, "warehouse_id", "left")
            .select("date", *STOCK_KEY, "article", "warehouse", *STOCK_QTY))


def newest_stock(changes: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """The state of each item and warehouse at the end of its newest day before ``as_of``, with its article.

    That is the last non-delete image, so the days in between need not be worked out.
    """
    image = F.struct(*[F.col(c) for c in STOCK_QTY])
    newest = (changes.filter((F.col("op") != "D") & (utc_day("changed_at") < F.lit(as_date(as_of))))
              .groupBy(*STOCK_KEY).agg(F.max_by(image, F.struct("changed_at", "history_id")).alias("image"))
              .select(*STOCK_KEY, "image.*"))
    return newest.join(items.select(F.col("id").alias("item_id"), "article"), "item_id", "left")


def cost_matches(costs: DataFrame, catalog: DataFrame, aliases=CHANNEL_ALIASES) -> DataFrame:
    """Pairs of cost-sheet rows and the catalogue SKUs their article names.

    An article matches case-blind on the SKU or exactly on a channel alias.
    The OR of those rules is rewritten as one equi-join on an exploded
    (rule, key) column, so Spark can hash or sort-merge it instead of looping
    over all pairs.
    """
    usable = (costs.filter(F.col("article").isNotNull() & (F.col("article") != "")
                           & F.col("cost").isNotNull() & (F.col("cost") != ""))
              .select("article", "month", decimal_comma("cost").alias("value")))
    probe = usable.select("month", "value", F.explode(F.array(
        F.struct(F.lit("upper").alias("rule"), F.upper("article").alias("key")),
        F.struct(F.lit("exact").alias("rule"), F.col("article").alias("key")))).alias("k")
    ).select("month", "value", "k.*")
    keys = [F.struct(F.lit("upper").alias("rule"), F.col("sku_upper").alias("key"))]
    keys += [F.struct(F.lit("exact").alias("rule"), F.col(a).alias("key")) for a in aliases]
    build = (catalog.select("sku", "sku_upper", F.explode(F.array(*keys)).alias("k"))
             .select("sku", "sku_upper", "k.*").filter(F.col("key").isNotNull()).dropDuplicates())
    return probe.join(build, ["rule", "key"], "inner").select("sku", "sku_upper", "month", "value")


def latest_unit_cost(matches: DataFrame) -> DataFrame:
    """One cost per SKU: latest month first (nulls last), then the highest value.

    A (sheet row, SKU) pair that matched by several rules is harmless here,
    since a repeated candidate cannot change a maximum.
    """
    best = F.max(F.struct(F.col("month").isNotNull().alias("m_ok"), F.col("month").alias("m"),
                          F.col("value").isNotNull().alias("v_ok"), F.col("value").alias("v")))
    return (matches.groupBy("sku", "sku_upper").agg(best.alias("b"))
            .select("sku", "sku_upper", F.col("b.m").alias("month"), F.col("b.v").alias("unit_cost")))


def cost_by_sku_upper(unit_cost: DataFrame) -> DataFrame:
    """Unit cost keyed by upper-cased SKU, one row per key."""
    best = F.max(F.struct(F.col("month").isNotNull().alias("m_ok"), F.col("month").alias("m"),
                          F.col("unit_cost").isNotNull().alias("v_ok"), F.col("unit_cost").alias("v")))
    return (unit_cost.groupBy("sku_upper").agg(best.alias("b"))
            .select(F.col("sku_upper").alias("sku"), F.col("b.v").alias("unit_cost")))


def in_transit_recent(transfers: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Quantity shipped per (warehouse, upper-cased SKU) in [as_of - days, as_of]."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    ship = F.try_to_date(F.col("ship_date"), "dd.MM.yyyy")
    return (transfers.filter(F.col("article").isNotNull())
            .withColumn("ship_day", ship)
            .filter(F.col("ship_day").between(F.lit(start), F.lit(end)))
            .groupBy("warehouse", F.upper("article").alias("sku"))
            .agg(F.sum("qty").alias("in_transit")))


def value_stock(stock: DataFrame, unit_cost: DataFrame, qty_cols) -> DataFrame:
    """Each quantity times the SKU's unit cost; unknown cost gives null."""
    joined = stock.join(unit_cost, "sku", "left")
    return joined.withColumns({f"{c}_value": F.col(c) * F.col("unit_cost") for c in qty_cols})


def valued_own_stock(eod: DataFrame, transit: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """End-of-day stock with SKU, transit on each pair's newest day, and values.

    The newest date is looked up only for (warehouse, SKU) pairs that have
    transit, with a partial aggregation, and attached by a left join on
    (warehouse, SKU, date). No window spans all stock rows, so rows without
    a SKU (unknown articles) never gather in one partition.
    """
    stock = eod.withColumn("sku", F.upper("article"))
    newest = (stock.join(transit.select("warehouse", "sku"), ["warehouse", "sku"], "left_semi")
              .groupBy("warehouse", "sku").agg(F.max("date").alias("date")))
    on_newest = newest.join(transit, ["warehouse", "sku"], "inner")
    stock = stock.join(on_newest, ["warehouse", "sku", "date"], "left")
    valued = value_stock(stock, unit_cost, ("available", "reserved", "shipping", "total", "in_transit"))
    return valued.select("date", *STOCK_KEY, "sku", "warehouse", *STOCK_QTY, "in_transit", "unit_cost",
                         "available_value", "reserved_value", "shipping_value", "total_value",
                         "in_transit_value")


def own_stock_by_sku(valued: DataFrame, warehouses=MART_WAREHOUSES) -> DataFrame:
    """Own stock per (sku, date) over an allow-list of warehouse names."""
    qty = STOCK_QTY + ("in_transit",)
    return (valued.filter(F.col("warehouse").isin(*warehouses) & F.col("sku").isNotNull())
            .groupBy("sku", "date").agg(*[F.sum(c).alias(c) for c in qty]))


def sellable_stock_total(eod: DataFrame, channel_total: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """Own available stock in all warehouses plus marketplace stock, valued."""
    own = (eod.filter(F.col("article").isNotNull())
           .groupBy("date", F.upper("article").alias("sku"))
           .agg(F.sum("available").alias("own_available")))
    both = own.join(channel_total, ["date", "sku"], "full_outer")
    sellable = F.coalesce(F.col("own_available"), F.lit(0)) + F.coalesce(F.col("channel_stock"), F.lit(0))
    return (both.withColumn("sellable", sellable)
            .join(unit_cost, "sku", "left")
            .withColumn("value", F.col("sellable") * F.col("unit_cost")))


def stock_by_channel(valued: DataFrame, facts: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """Long (date, sku, holder, quantity, value) rows of own and marketplace stock."""
    own = valued.select("date", "sku", F.lit("own").alias("channel"),
                        F.col("available").cast("decimal(38,4)").alias("quantity"))
    market = facts.select("date", F.upper("sku").alias("sku"), "channel",
                          F.col("channel_stock").cast("decimal(38,4)").alias("quantity"))
    rows = own.unionByName(market).filter(F.col("quantity").isNotNull() & F.col("sku").isNotNull())
    return (rows.join(unit_cost, "sku", "left")
            .withColumn("value", F.col("quantity") * F.col("unit_cost")))


def own_stock_rows(own_by_sku: DataFrame, channel_total: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mart rows for own stock: channel null, all-sources total, no channel stock."""
    known = catalog.select(F.col("sku_upper").alias("sku")).distinct()
    rows = (own_by_sku.join(known, "sku", "left_semi")
            .join(channel_total.withColumnRenamed("channel_stock", "_market"), ["date", "sku"], "left"))
    all_sources = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("total", "_market", "in_transit")), F.lit(0))
    return rows.select(F.lit(None).cast("string").alias("channel"), "date", "sku",
                       *STOCK_QTY, "in_transit", all_sources.alias("all_sources"),
                       F.lit(None).cast("bigint").alias("channel_stock"))


def stock_change_log(before: DataFrame | None, after: DataFrame, changed_at,
                     keys=STOCK_KEY, qty_cols=("available", "on_order", "reserved", "shipping", "total")) -> DataFrame:
    """I/U/D rows between two snapshots, as a row-level trigger would log them.

    Keys are compared null-safely, as are quantities (null equals null).
    """
    stamp = F.lit(changed_at).cast("timestamp")
    if before is None:
        return after.select(F.lit("I").alias("op"), *keys, *qty_cols, stamp.alias("changed_at"))
    b = before.select(*[F.col(k).alias(f"b_{k}") for k in keys], *[F.col(c).alias(f"b_{c}") for c in qty_cols],
                      F.lit(True).alias("b_present"))
    a = after.select(*[F.col(k).alias(f"a_{k}") for k in keys], *[F.col(c).alias(f"a_{c}") for c in qty_cols],
                     F.lit(True).alias("a_present"))
    cond = None
    for k in keys:
        part = F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}"))
        cond = part if cond is None else cond & part
    j = b.join(a, cond, "full_outer")
    changed = None
    for c in qty_cols:
        part = ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        changed = part if changed is None else changed | part
    op = (F.when(F.col("b_present").isNull(), F.lit("I"))
           .when(F.col("a_present").isNull(), F.lit("D"))
           .when(changed, F.lit("U")))
    is_delete = F.col("a_present").isNull()
    return (j.withColumn("op", op).filter(F.col("op").isNotNull())
            .select("op",
                    *[F.when(is_delete, F.col(f"b_{k}")).otherwise(F.col(f"a_{k}")).alias(k) for k in keys],
                    *[F.when(is_delete, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(c) for c in qty_cols],
                    stamp.alias("changed_at")))


def snapshot_zero_missing(target: DataFrame, snapshot: DataFrame, owners=None, keys=STOCK_KEY,
                          zero_cols=("available", "reserved", "shipping"), owner_col: str = "warehouse_id") -> DataFrame:
    """Zero the named owners' stored quantities, then upsert their snapshot.

    Items that vanished from an owner's snapshot stay, at 0; other owners'
    rows are untouched. Without an explicit list the owners are those present
    in the snapshot (found with a semi-join, not collected to the driver).
    """
    renamed = snapshot.select(*[F.col(c).alias(f"_s_{c}") for c in snapshot.columns])
    if owners is None:
        owner_ids = (renamed.select(F.col(f"_s_{owner_col}").alias("_owner")).distinct()
                     .withColumn("_is_owner", F.lit(True)))
        flagged = target.join(owner_ids, F.col(owner_col).eqNullSafe(F.col("_owner")), "left").drop("_owner")
        snap = renamed
    else:
        flagged = target.withColumn("_is_owner", F.col(owner_col).isin(*owners))
        snap = renamed.filter(F.col(f"_s_{owner_col}").isin(*owners))
    is_owner = F.coalesce(F.col("_is_owner"), F.lit(False))
    zeroed = flagged.withColumns({c: F.when(is_owner, F.lit(0).cast(target.schema[c].dataType)).otherwise(F.col(c))
                                  for c in zero_cols}).drop("_is_owner")
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = part if cond is None else cond & part
    kept = zeroed.join(snap, cond, "left_anti")
    return kept.unionByName(snap.select(*[F.col(f"_s_{c}").alias(c) for c in zeroed.columns]))
