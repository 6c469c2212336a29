"""The Ozon accrual ledger: identities, ingest windows, keys and monthly views.

Pulls of the ledger overlap, so the same entry is fetched again and again.
An entry's identity is its content without the fetch stamp; every aggregate
here counts each identity once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.calendar import as_timestamp, date_window, utc_day
from vitrina.functions.cleaning import identity_digest
from vitrina.operators.sinks import stored_digests_in

STAMP = "fetched_at"

# Ledger service groups that the SKU-by-day fact reports as separate measures.
SERVICE_MEASURES = {
    "sales": "Продажи",
    "returns": "Возвраты",
    "logistics": "Услуги доставки",
    "commission": "Вознаграждение",
    "ads": "Продвижение",
}
SALES_GROUP = "Продажи"

# Accrual types counted as other deductions by default (exact labels).
DEDUCTION_TYPES = ("Нарушение сроков", "Размещение товаров", "Компенсация за повреждение")

# Account statuses: 'new' accounts load a longer history, 'stop' pauses a channel.
NEW_STATUS = "new"
STOP_STATUS = "stop"


def identity_columns(df: DataFrame, stamp: str = STAMP) -> list[str]:
    return [c for c in df.columns if c != stamp]


def distinct_identities(ledger: DataFrame, stamp: str = STAMP) -> DataFrame:
    """Each distinct entry once, without its fetch stamp."""
    return ledger.select(*identity_columns(ledger, stamp)).dropDuplicates()


def with_row_hash(df: DataFrame, cols) -> DataFrame:
    return df.withColumn("row_hash", identity_digest(cols))


def select_ingest_window(ledger: DataFrame, accounts: DataFrame, as_of, *, lookback_hours: int = 96,
                         new_lookback_hours: int = 720, date_range=None, stop_channels=("WB",)) -> DataFrame:
    """Keep ledger rows inside their tenant's lookback, as the loader requests them.

    A row's date is taken as midnight UTC and must lie in [as_of - lookback,
    as_of). Accounts with status 'new' use the longer first-load lookback;
    'stop' skips an account on the listed channels. An explicit inclusive
    date range replaces the lookback for every tenant.
    """
    end = as_timestamp(as_of)
    status = F.col("_status")
    active = accounts.select("client_id", F.col("status").alias("_status"), F.col("channel").alias("_channel"))
    if date_range is None:  # The longest lookback holds for every tenant, and this filter reaches the scan.
        longest = end - dt.timedelta(hours=max(lookback_hours, new_lookback_hours))
        ledger = ledger.filter(F.col("date").between(F.lit(longest.date()), F.lit(end.date())))
    rows = ledger.join(active, "client_id", "inner")
    rows = rows.filter(~((status == STOP_STATUS) & F.col("_channel").isin(*stop_channels)) | status.isNull())
    if date_range is not None:
        start, stop = (dt.date.fromisoformat(str(d)[:10]) for d in date_range)
        keep = F.col("date").between(F.lit(start), F.lit(stop))
    else:
        hours = F.when(status == NEW_STATUS, F.lit(new_lookback_hours)).otherwise(F.lit(lookback_hours))
        midnight = F.unix_date("date").cast("bigint") * 86400
        end_s = int(end.timestamp())
        keep = (midnight >= F.lit(end_s) - hours.cast("bigint") * 3600) & (midnight < F.lit(end_s))
    return rows.filter(keep).drop("_status", "_channel")


def add_record_key(df: DataFrame, keys=("accrual_id", "client_id"), name: str = "record_key") -> DataFrame:
    """A text key joining the key fields with '_' (null as ''); an output only."""
    return df.withColumn(name, F.concat_ws("_", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]))


def fill_fallbacks(df: DataFrame) -> DataFrame:
    """Empty acceptance date takes the entry date; empty sku takes the article, else '0'."""
    empty = F.col("sku").isNull() | (F.col("sku") == "")
    article_ok = F.col("article").isNotNull() & (F.col("article") != "")
    return df.withColumns({
        "accepted_on": F.coalesce(F.col("accepted_on"), F.col("date")),
        "sku": F.when(empty, F.when(article_ok, F.col("article")).otherwise(F.lit("0"))).otherwise(F.col("sku")),
    })


def other_deductions(entries: DataFrame, accounts: DataFrame, types=DEDUCTION_TYPES) -> DataFrame:
    """Sign-flipped daily sums per (date, shop, accrual type), to 2 places."""
    shops = accounts.select("client_id", F.col("name").alias("shop"))
    return (entries.filter(F.col("accrual_type").isin(*types))
            .join(shops, "client_id", "left")
            .groupBy("date", "shop", "accrual_type")
            .agg(F.sum("amount").alias("s"))
            .filter(F.col("s").isNotNull())
            .select("date", "shop", "accrual_type", F.round(-F.col("s"), 2).alias("amount")))


def ledger_fee_breakdown(entries: DataFrame, accounts: DataFrame, sales_group: str = SALES_GROUP) -> DataFrame:
    """Monthly charges per tenant and service group, relative to that month's sales."""
    shops = accounts.select("client_id", F.col("name").alias("shop"))
    monthly = (entries.withColumn("month", F.trunc("date", "month"))
               .groupBy("client_id", "month", "service_group")
               .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries")))
    sales = F.max(F.when(F.col("service_group") == sales_group, F.col("amount"))).over(
        Window.partitionBy("client_id", "month"))
    is_sales = F.coalesce(F.col("service_group") == sales_group, F.lit(False))
    share = F.when(~is_sales & (F.col("_sales") != 0),
                   -F.col("amount").cast("double") / F.col("_sales").cast("double") * 100.0)
    return (monthly.withColumn("_sales", sales)
            .withColumn("share_pct", share)
            .join(shops, "client_id", "left")
            .select("client_id", "shop", "month", "service_group", "amount", "entries", "share_pct"))


def sku_day_fact(entries: DataFrame, catalog: DataFrame, measures=None) -> DataFrame:
    """Ledger measures per (sku, date, line) by service group.

    An entry matches a SKU case-blind on the SKU or exactly on its Ozon
    article; when two SKUs match, the smaller SKU wins. The OR match is an
    equi-join on exploded (rule, key) pairs.
    """
    measures = measures or SERVICE_MEASURES
    cols = identity_columns(entries)
    keyed = with_row_hash(entries, cols)
    probe = keyed.select("row_hash", "date", "service_group", "amount", F.explode(F.array(
        F.struct(F.lit("upper").alias("rule"), F.upper("article").alias("key")),
        F.struct(F.lit("exact").alias("rule"), F.col("article").alias("key")))).alias("k")
    ).select("row_hash", "date", "service_group", "amount", "k.*").filter(F.col("key").isNotNull())
    build = (catalog.select("sku", "line", F.explode(F.array(
        F.struct(F.lit("upper").alias("rule"), F.col("sku_upper").alias("key")),
        F.struct(F.lit("exact").alias("rule"), F.col("ozon_article").alias("key")))).alias("k"))
        .select("sku", "line", "k.*").filter(F.col("key").isNotNull()).dropDuplicates())
    matched = (probe.join(build, ["rule", "key"], "inner")
               .groupBy("row_hash", "date", "service_group", "amount")
               .agg(F.min_by(F.struct("sku", "line"), F.col("sku")).alias("m"))
               .select("date", "service_group", "amount", "m.sku", "m.line"))
    named = list(measures.values())
    aggs = [F.sum(F.when(F.col("service_group") == g, F.col("amount"))).alias(n) for n, g in measures.items()]
    other = ~F.col("service_group").isin(*named) | F.col("service_group").isNull()
    aggs.append(F.sum(F.when(other, F.col("amount"))).alias("other"))
    out = matched.groupBy("sku", "date", "line").agg(*aggs)
    keep = None
    for n in list(measures) + ["other"]:
        keep = F.col(n).isNotNull() if keep is None else keep | F.col(n).isNotNull()
    return out.filter(keep)


def load_audit(batch: DataFrame, earlier: DataFrame, key_cols=("accrual_id", "client_id"),
               tenant: str = "client_id") -> DataFrame:
    """The loader's counters for one batch, per tenant plus an overall row.

    received = batch rows; rejected = rows with a null key field; distinct =
    distinct identities among accepted rows; seen = those already stored;
    written = distinct - seen; skipped = received - rejected - written.
    """
    cols = identity_columns(batch)
    rejected = None
    for k in key_cols:
        part = F.col(k).isNull()
        rejected = part if rejected is None else rejected | part
    rows = batch.withColumn("_rejected", rejected)
    counts = rows.groupBy(tenant).agg(F.count(F.lit(1)).alias("received"),
                                      F.count_if("_rejected").alias("rejected"))
    stored = (stored_digests_in(with_row_hash(earlier, cols), batch, cols).distinct()
              .withColumn("_seen", F.lit(True)))
    accepted = with_row_hash(rows.filter(~F.col("_rejected")).select(*cols).dropDuplicates(), cols)
    ident = (accepted.join(stored, "row_hash", "left")
             .groupBy(tenant).agg(F.count(F.lit(1)).alias("distinct"),
                                  F.count_if(F.coalesce(F.col("_seen"), F.lit(False))).alias("seen")))
    per = (counts.join(ident, tenant, "left")
           .select(tenant, "received", "rejected",
                   F.coalesce(F.col("distinct"), F.lit(0)).alias("distinct"),
                   F.coalesce(F.col("seen"), F.lit(0)).alias("seen")))
    per = per.withColumn("written", F.col("distinct") - F.col("seen")) \
             .withColumn("skipped", F.col("received") - F.col("rejected") - F.col("written"))
    metrics = ["received", "rejected", "distinct", "seen", "written", "skipped"]
    overall = per.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in metrics]) \
                 .select(F.lit(None).cast("string").alias(tenant), *metrics)
    return per.select(tenant, *metrics).unionByName(overall)


def batch_of_day(ledger: DataFrame, day, stamp: str = STAMP) -> tuple[DataFrame, DataFrame]:
    """Rows fetched on a UTC day, and rows fetched on earlier days."""
    d = F.lit(dt.date.fromisoformat(str(day)[:10]))
    return ledger.filter(utc_day(stamp) == d), ledger.filter(utc_day(stamp) < d)


def in_date_window(df: DataFrame, as_of, days: int) -> DataFrame:
    return df.filter(date_window("date", as_of, days))
