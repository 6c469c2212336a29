"""Jobs over the accrual ledger: sync, audit, ingest window and monthly views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.catalog import Tables, read_if_written
from vitrina.functions.schema import conform
from vitrina.functions import cleaning as cl
from vitrina.operators import ledger as lg
from vitrina.operators.sinks import append_new_by_hash, clustered
from vitrina.plans.facts_jobs import AS_OF
from vitrina.session import new_run_folder

LEDGER_COLUMNS = ("accrual_id string, client_id string, date date, service_group string, accrual_type string, "
                  "article string, sku string, name string, qty bigint, seller_price decimal(18,4), "
                  "accepted_on date, platform string, scheme string, fee double, localisation_index double, "
                  "delivery_hours double, amount decimal(18,4)")


def sync_ledger(spark: SparkSession, folder: str, out_dir: str | None = None, buckets: int = 1) -> DataFrame:
    """Load the ledger into an append-only table, each distinct entry once.

    Loading the pulls day by day in fetch order appends an entry on the day
    it is first seen; computing each identity's first fetch day in one
    aggregation gives exactly that table in a single pass, which is how an
    empty ledger is seeded. Run again on the same ``out_dir``, only entries
    whose digest is not stored yet are appended.
    The table is partitioned by load day and only ever appended to. Beside it
    every load appends its audit: received, appended and skipped entries per tenant.
    """
    root = out_dir.rstrip("/") if out_dir else new_run_folder(spark, "ledger")
    entries = Tables(spark, folder).ledger_entries
    stored = read_if_written(spark, f"{root}/ledger")
    # The new entries are stored before they are appended: the audit counts them when the ledger has changed.
    staged = new_run_folder(spark, "ledger_batch")
    append_new_by_hash(stored, entries, lg.identity_columns(entries)).write.parquet(staged)
    new = spark.read.parquet(staged)
    clustered(new, ["loaded_on"], buckets).write.mode("append").partitionBy("loaded_on").parquet(f"{root}/ledger")
    appended = new.groupBy("client_id").agg(F.count("*").alias("appended"))
    (entries.groupBy("client_id").agg(F.count("*").alias("received")).join(appended, "client_id", "left")
     .select("client_id", "received", F.coalesce("appended", F.lit(0)).alias("appended"),
             (F.col("received") - F.coalesce("appended", F.lit(0))).alias("skipped"))
     .write.mode("append").parquet(f"{root}/load_audit"))
    stored = spark.read.parquet(f"{root}/ledger")
    return conform(stored, LEDGER_COLUMNS + ", loaded_on date, row_hash string")


def load_audit(spark: SparkSession, folder: str, day: str = "2026-11-30") -> DataFrame:
    """Loader counters for the ledger batch fetched on one UTC day."""
    batch, earlier = lg.batch_of_day(Tables(spark, folder).ledger_entries, day)
    return conform(lg.load_audit(batch, earlier),
                   "client_id string, received bigint, rejected bigint, distinct bigint, seen bigint, "
                   "written bigint, skipped bigint")


def select_ingest_window(spark: SparkSession, folder: str, as_of: str = "2026-12-01T00:00:00+00:00",
                         lookback_hours: int = 96, new_lookback_hours: int = 720, date_range=None) -> DataFrame:
    """Ledger rows inside each tenant's lookback, set by the account status."""
    t = Tables(spark, folder)
    out = lg.select_ingest_window(t.ledger_entries, t.accounts, as_of, lookback_hours=lookback_hours,
                                  new_lookback_hours=new_lookback_hours, date_range=date_range)
    return conform(out, LEDGER_COLUMNS + ", fetched_at timestamp")


def add_record_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows stamped with the text key of (accrual_id, client_id)."""
    out = lg.add_record_key(Tables(spark, folder).ledger_entries)
    return conform(out, LEDGER_COLUMNS + ", fetched_at timestamp, record_key string")


def fill_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with empty acceptance dates and SKUs filled from fallbacks."""
    out = lg.fill_fallbacks(Tables(spark, folder).ledger_entries)
    return conform(out, LEDGER_COLUMNS + ", fetched_at timestamp")


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The loaders' text rules applied to fee labels, articles and names."""
    le = Tables(spark, folder).ledger_entries
    return le.select("accrual_id", "fetched_at",
                     cl.cut_document_suffix("accrual_type").alias("accrual_type_clean"),
                     cl.strip_leading_apostrophes("article").alias("article_clean"),
                     cl.cap_note("name").alias("name_clean"))


def other_deductions(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90,
                     types=lg.DEDUCTION_TYPES) -> DataFrame:
    """Daily other deductions per shop and accrual type over the 90 days before as_of."""
    t = Tables(spark, folder)
    entries = lg.distinct_identities(lg.in_date_window(t.ledger_entries, as_of, days))
    return conform(lg.other_deductions(entries, t.accounts, types),
                   "date date, shop string, accrual_type string, amount decimal(28,2)")


def ledger_fee_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly charges per tenant and service group relative to sales."""
    t = Tables(spark, folder)
    out = lg.ledger_fee_breakdown(lg.distinct_identities(t.ledger_entries), t.accounts)
    return conform(out, "client_id string, shop string, month date, service_group string, "
                        "amount decimal(28,4), entries bigint, share_pct double")


def sku_day_fact(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Ozon SKU-by-day measures from the ledger by service group."""
    t = Tables(spark, folder)
    entries = lg.distinct_identities(lg.in_date_window(t.ledger_entries, as_of, days))
    return conform(lg.sku_day_fact(entries, t.sku_catalog),
                   "sku string, date date, line string, sales decimal(28,4), returns decimal(28,4), "
                   "logistics decimal(28,4), commission decimal(28,4), ads decimal(28,4), other decimal(28,4)")
