"""Jobs for own stock, unit cost and the daily sales mart.

The refresh jobs write their tables as new published versions under an
output folder (by default a fresh folder under the session's checkpoint
directory) and return the published table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.catalog import Tables
from vitrina.functions.calendar import as_date, iso_week_key, iso_weekday
from vitrina.functions.schema import conform
from vitrina.operators import detectors, facts as fx, inventory as inv, plans
from vitrina.operators.sinks import VersionedTable
from vitrina.plans.facts_jobs import AS_OF, deduped_facts, window_facts
from vitrina.session import new_run_folder

STOCK_HISTORY = ("date date, item_id string, warehouse_id string, article string, warehouse string, "
                 "available decimal(18,4), reserved decimal(18,4), shipping decimal(18,4), "
                 "total decimal(18,4), on_order decimal(18,4)")

VALUED_STOCK = ("date date, item_id string, warehouse_id string, sku string, warehouse string, "
                "available decimal(18,4), reserved decimal(18,4), shipping decimal(18,4), total decimal(18,4), "
                "on_order decimal(18,4), in_transit decimal(38,4), unit_cost decimal(18,4), "
                "available_value decimal(38,8), reserved_value decimal(38,8), shipping_value decimal(38,8), "
                "total_value decimal(38,8), in_transit_value decimal(38,8)")

UNIT_COST = "sku string, sku_upper string, month date, unit_cost decimal(18,4)"

STOCK_BY_CHANNEL = "date date, sku string, channel string, quantity decimal(38,4), value decimal(38,8)"

SELLABLE = ("date date, sku string, own_available decimal(38,4), channel_stock bigint, sellable decimal(38,4), "
            "unit_cost decimal(18,4), value decimal(38,8)")

OWN_BY_SKU = ("sku string, date date, available decimal(38,4), reserved decimal(38,4), shipping decimal(38,4), "
              "total decimal(38,4), on_order decimal(38,4), in_transit decimal(38,4)")

OWN_ROWS = ("channel string, date date, sku string, available decimal(38,4), reserved decimal(38,4), "
            "shipping decimal(38,4), total decimal(38,4), on_order decimal(38,4), in_transit decimal(38,4), "
            "all_sources decimal(38,4), channel_stock bigint")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_folder(spark, name)


# --- lazy building blocks -------------------------------------------------

def stock_history_frame(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return conform(inv.end_of_day_stock(t.stock_changes, t.stock_items, t.warehouses), STOCK_HISTORY)


def unit_cost_frame(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return conform(inv.latest_unit_cost(inv.cost_matches(t.cost_sheet, t.sku_catalog)), UNIT_COST)


def valued_stock_frame(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    transit = inv.in_transit_recent(t.transfers, as_of)
    cost = inv.cost_by_sku_upper(unit_cost_frame(spark, folder))
    return conform(inv.valued_own_stock(stock_history_frame(spark, folder), transit, cost), VALUED_STOCK)


def channel_total_frame(spark: SparkSession, folder: str) -> DataFrame:
    return fx.channel_stock_total(deduped_facts(spark, folder))


def own_by_sku_frame(spark: SparkSession, folder: str, as_of=AS_OF, warehouses=inv.MART_WAREHOUSES) -> DataFrame:
    return conform(inv.own_stock_by_sku(valued_stock_frame(spark, folder, as_of), warehouses), OWN_BY_SKU)


def own_rows_frame(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    out = inv.own_stock_rows(own_by_sku_frame(spark, folder, as_of), channel_total_frame(spark, folder),
                             Tables(spark, folder).sku_catalog)
    return conform(out, OWN_ROWS)


def union_frame(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Channel fact rows stacked with own-stock rows, typed nulls where a branch lacks a column."""
    return deduped_facts(spark, folder).unionByName(own_rows_frame(spark, folder, as_of), allowMissingColumns=True)


def calendar_columns(date_col: str = "date") -> dict:
    """Calendar attributes of a date: year, month key, ISO week key, ISO day number, labels.

    They are pure functions of the date, so the mart computes them in place
    instead of joining a calendar table.
    """
    d = F.col(date_col)
    week = iso_week_key(d)
    return {
        "year": F.year(d), "month_key": F.year(d) * 100 + F.month(d), "week_key": week,
        "day_no": iso_weekday(d), "month": F.date_format(d, "yyyy-MM"), "day": F.date_format(d, "dd.MM"),
        "week_short": F.concat(F.lit("W"), F.lpad((week % 100).cast("string"), 2, "0")),
    }


def transit_receivables_frame(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 14,
                              rate: float = 0.3) -> DataFrame:
    """Per SKU: goods on the way to marketplaces and inbound from suppliers.

    Shipments of the last ``days`` days from own warehouses count as on the
    way to marketplaces; shipments from any other origin (transit hubs and
    suppliers) count as inbound. Both are valued at the SKU's latest list
    price from the channel facts; advances are ``rate`` x the inbound value.
    """
    t = Tables(spark, folder)
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    own = t.warehouses.select(F.col("name").alias("warehouse"), F.lit(True).alias("own"))
    ship = F.try_to_date(F.col("ship_date"), "dd.MM.yyyy")
    moves = (t.transfers.filter(F.col("article").isNotNull())
             .withColumn("ship_day", ship).filter(F.col("ship_day").between(F.lit(start), F.lit(end)))
             .join(own, "warehouse", "left")
             .groupBy(F.upper("article").alias("sku"))
             .agg(F.sum(F.when(F.col("own"), F.col("qty"))).alias("to_channel_qty"),
                  F.sum(F.when(F.col("own").isNull(), F.col("qty"))).alias("from_supplier_qty")))
    price = (deduped_facts(spark, folder).filter(F.col("sku").isNotNull() & F.col("list_price").isNotNull()
                                                 & (F.col("date") < F.lit(end)))
             .groupBy(F.upper("sku").alias("sku"))
             .agg(F.max_by("list_price", F.struct("date", "list_price")).alias("price")))
    out = (moves.join(price, "sku", "left")
           .withColumn("to_channel_value", F.col("to_channel_qty") * F.col("price"))
           .withColumn("from_supplier_value", F.col("from_supplier_qty") * F.col("price"))
           .withColumn("advances", F.col("from_supplier_value") * F.lit(rate).cast("decimal(4,2)")))
    return conform(out, "sku string, to_channel_qty bigint, to_channel_value decimal(38,4), "
                        "from_supplier_value decimal(38,4), advances decimal(38,4)")


def sales_mart_frame(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The wide daily sales mart: union of channel and own-stock rows plus
    catalogue, calendar, channel plan, all-channel plan and transit.

    The dimension joins are left joins on keys that are unique on the
    dimension side, so the mart never adds or loses union rows; repeated
    plan and transit values are totalled with ``total_repeated_measure``.
    """
    t = Tables(spark, folder)
    rows = union_frame(spark, folder, as_of).withColumn("sku_upper", F.upper("sku"))
    cat = (t.sku_catalog.groupBy("sku_upper")
           .agg(F.min("sku").alias("catalog_sku"), F.min("name").alias("name"), F.min("line").alias("catalog_line")))
    rows = (rows.join(cat, "sku_upper", "left")
            .withColumn("line", F.coalesce(F.col("line"), F.col("catalog_line"))).drop("catalog_line"))
    plan = plans.plan_by_channel(t.plan_targets)
    total = plans.plan_total(t.plan_targets)
    transit = transit_receivables_frame(spark, folder, as_of).withColumnRenamed("sku", "sku_upper")
    return (rows.withColumns(calendar_columns())
            .join(plan, ["channel", "line", "week_key"], "left")
            .join(total, ["line", "week_key"], "left")
            .join(transit, "sku_upper", "left")
            .withColumns({
                "receivable": F.col("gross_revenue") - F.col("channel_cost"),
                "list_revenue": F.col("net_qty") * F.col("list_price"),
            }))


# --- registered jobs ------------------------------------------------------

def build_stock_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End-of-day own stock per item and warehouse, written as a table."""
    table = VersionedTable(spark, f"{_out(spark, out_dir, 'stock_history')}/stock_history")
    return conform(table.replace(stock_history_frame(spark, folder), partition_by=None), STOCK_HISTORY)


def refresh_unit_cost(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One unit cost per SKU from the manual cost sheet, written as a table."""
    table = VersionedTable(spark, f"{_out(spark, out_dir, 'unit_cost')}/unit_cost")
    return conform(table.replace(unit_cost_frame(spark, folder)), UNIT_COST)


def refresh_stock_marts(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Valued own stock, long stock-by-holder and sellable stock, as tables.

    Returns the valued own-stock table.
    """
    root = _out(spark, out_dir, "stock_marts")
    valued = VersionedTable(spark, f"{root}/own_stock_valued").replace(valued_stock_frame(spark, folder, as_of))
    cost = inv.cost_by_sku_upper(unit_cost_frame(spark, folder))
    channel_total = channel_total_frame(spark, folder)
    VersionedTable(spark, f"{root}/stock_by_channel").replace(
        conform(inv.stock_by_channel(valued, deduped_facts(spark, folder), cost), STOCK_BY_CHANNEL))
    VersionedTable(spark, f"{root}/sellable_stock").replace(
        conform(inv.sellable_stock_total(stock_history_frame(spark, folder), channel_total, cost), SELLABLE))
    return conform(valued, VALUED_STOCK)


def own_stock_by_sku(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Own stock per SKU and day over the mart's warehouse allow-list."""
    return own_by_sku_frame(spark, folder, as_of)


def sellable_stock_total(spark: SparkSession, folder: str) -> DataFrame:
    """Own available stock plus marketplace stock per SKU and day, valued."""
    cost = inv.cost_by_sku_upper(unit_cost_frame(spark, folder))
    out = inv.sellable_stock_total(stock_history_frame(spark, folder), channel_total_frame(spark, folder), cost)
    return conform(out, SELLABLE)


def stock_by_channel(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Long stock table of own warehouses and each marketplace."""
    cost = inv.cost_by_sku_upper(unit_cost_frame(spark, folder))
    out = inv.stock_by_channel(valued_stock_frame(spark, folder, as_of), deduped_facts(spark, folder), cost)
    return conform(out, STOCK_BY_CHANNEL)


def own_stock_rows(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Own-stock mart rows with a null channel and the all-sources total."""
    return own_rows_frame(spark, folder, as_of)


def union_channels(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Channel fact rows and own-stock rows in one table."""
    return conform(union_frame(spark, folder, as_of),
                   "channel string, sku string, date date, revenue decimal(18,4), all_sources decimal(38,4), "
                   "total decimal(38,4)")


def sales_mart(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The wide daily sales mart (lazy)."""
    return sales_mart_frame(spark, folder, as_of)


def refresh_sales_mart(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None,
                       buckets: int = 1) -> DataFrame:
    """Rebuild the sales mart and publish it as the new mart table, partitioned by date."""
    table = VersionedTable(spark, f"{_out(spark, out_dir, 'sales_mart')}/sales_mart")
    return table.replace(sales_mart_frame(spark, folder, as_of), partition_by=("date",), buckets=buckets)


def transit_receivables(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Goods on the way to marketplaces and from suppliers per SKU, with advances."""
    return transit_receivables_frame(spark, folder, as_of)


def low_stock(spark: SparkSession, folder: str, qty: float = 5) -> DataFrame:
    """Own stock rows on the newest stock date at or below a threshold."""
    out = detectors.low_stock(stock_history_frame(spark, folder), qty=qty)
    return conform(out, "item_id string, warehouse_id string, article string, warehouse string, "
                        "available decimal(18,4), on_order decimal(18,4), rank int")


def _day_rows(eod: DataFrame, day: str) -> DataFrame:
    return eod.filter(F.col("date") == F.lit(as_date(day)))


def stock_change_log(spark: SparkSession, folder: str, before_day: str | None = "2026-11-29",
                     after_day: str = "2026-11-30", changed_at: str = "2026-11-30 23:59:59") -> DataFrame:
    """I/U/D change rows between two end-of-day snapshots of own stock."""
    eod = stock_history_frame(spark, folder)
    before = None if before_day is None else _day_rows(eod, before_day)
    stamp = dt.datetime.fromisoformat(changed_at).replace(tzinfo=dt.timezone.utc)
    out = inv.stock_change_log(before, _day_rows(eod, after_day), stamp)
    return conform(out, "op string, item_id string, warehouse_id string, available decimal(18,4), "
                        "on_order decimal(18,4), reserved decimal(18,4), shipping decimal(18,4), "
                        "total decimal(18,4), changed_at timestamp")


def snapshot_zero_missing(spark: SparkSession, folder: str, target_day: str = "2026-11-29",
                          snapshot_day: str = "2026-11-30", warehouse_ids=None) -> DataFrame:
    """Apply one day's stock snapshot for its owners on top of the day before."""
    cols = ["item_id", "warehouse_id", "date", "available", "reserved", "shipping", "total", "on_order"]
    eod = stock_history_frame(spark, folder).select(*cols)
    out = inv.snapshot_zero_missing(_day_rows(eod, target_day), _day_rows(eod, snapshot_day), owners=warehouse_ids)
    return conform(out, "item_id string, warehouse_id string, date date, available decimal(18,4), "
                        "reserved decimal(18,4), shipping decimal(18,4), total decimal(18,4), on_order decimal(18,4)")


def replenishment_plan(spark: SparkSession, folder: str, as_of=AS_OF, cover_days: int = 60,
                       transit_days: int = 14) -> DataFrame:
    """How many units of each catalogue SKU to order so that stock covers ``cover_days`` of recent sales.

    Sales of the last 30 days set the need. Marketplace stock, own stock, goods sent to marketplaces in
    the last ``transit_days`` days and goods on the way from suppliers count against it. All sources are
    stacked and summed per SKU in one shuffle.
    """
    t = Tables(spark, folder)
    end = F.lit(as_date(as_of))
    sku = lambda column: F.upper(column).alias("sku")
    metrics = fx.current_metrics(deduped_facts(spark, folder), as_of)
    sent_on = F.try_to_date(F.col("ship_date"), "dd.MM.yyyy")
    on_the_way = (F.col("shipped_on") <= end) & (F.col("received_on").isNull() | (F.col("received_on") > end))
    sources = {
        "sold_30": window_facts(spark, folder, as_of, 30).select(sku("sku"), F.col("net_qty").alias("sold_30")),
        "channel_stock": metrics.select(sku("sku"), F.col("stock").alias("channel_stock")),
        "own_stock": inv.newest_stock(t.stock_changes, t.stock_items, as_of)
                     .select(sku("article"), F.col("available").alias("own_stock")),
        "to_market": t.transfers.filter(sent_on.between(F.date_sub(end, transit_days), end))
                     .select(sku("article"), F.col("qty").alias("to_market")),
        "inbound": t.supplier_shipments.filter(on_the_way).select(sku("article"), F.col("qty").alias("inbound")),
    }
    rows = t.sku_catalog.select(F.col("sku_upper").alias("sku"), F.lit(True).alias("listed"))
    for source in sources.values():
        rows = rows.unionByName(source.filter(F.col("sku").isNotNull()), allowMissingColumns=True)
    sums = (rows.groupBy("sku")
            .agg(F.max("listed").alias("listed"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sources])
            .filter("listed"))
    there = sum((F.col(c) for c in ("own_stock", "to_market", "inbound")), F.col("channel_stock"))
    # Thirty times the need: its division is the last step, so whole units stay whole.
    need = (F.col("sold_30") * cover_days - there * 30).cast("decimal(28,4)") / F.lit(30).cast("decimal(2,0)")
    return conform(sums.withColumn("order_qty", F.greatest(F.ceil(need), F.lit(0))),
                   "sku string, sold_30 bigint, channel_stock bigint, own_stock decimal(38,4), to_market decimal(38,4), "
                   "inbound decimal(38,4), order_qty bigint")
