"""Structured Streaming versions of the incremental loaders.

The ledger is append-only: ``foreachBatch`` writes a folder per batch id, and when a query restarts and
re-runs its last uncommitted micro-batch (same id, same input offsets), the rewrite replaces the partial
output. Stock history and ad reports are keyed tables: each micro-batch is merged into the months that it
touches, and merging it again changes nothing. Together with the checkpointed source offsets both give
exactly-once tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.calendar import utc_day
from vitrina.catalog import read_if_written
from vitrina.functions.cleaning import identity_digest
from vitrina.operators.inventory import STOCK_KEY, STOCK_QTY
from vitrina.operators.nested import AD_KEY
from vitrina.operators.sinks import PartitionedTable, clustered, merge_partitions
from vitrina.sources.inbox import depth, move_to_archive, plain_paths

BATCHES = "_batches"


def _batch_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCHES}/batch_id={batch_id:010d}"


def read_batches(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All batch folders of a sink, with their ``batch_id``; None before the first batch."""
    return read_if_written(spark, f"{sink.rstrip('/')}/{BATCHES}", schema)


def _run(query_builder, checkpoint: str):
    """Process everything available now, then stop; the checkpoint keeps the offsets.

    Running the same query again later (after a stop or a crash) resumes from
    the checkpoint and picks up only files that arrived since.
    """
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _files(spark: SparkSession, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def merge_latest(spark: SparkSession, sink: str, rows: DataFrame, keys, order) -> None:
    """Merge rows into a keyed table of months; of equal keys the row that is last in ``order`` stays."""
    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        both = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
        others = [c for c in batch.columns if c not in keys]
        return both.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("r")).select(*keys, "r.*").select(*batch.columns)

    merge_partitions(PartitionedTable(spark, sink), rows, F.date_format("date", "yyyy-MM"), merge)


# --- ledger -----------------------------------------------------------------

LEDGER_IDENTITY = ("accrual_id", "client_id", "date", "service_group", "accrual_type", "article", "sku", "name",
                   "qty", "seller_price", "accepted_on", "platform", "scheme", "fee", "localisation_index",
                   "delivery_hours", "amount")


def ledger_sync_batch(sink: str, lookback: dt.timedelta, identity=LEDGER_IDENTITY, stamp: str = "fetched_at"):
    """The per-micro-batch step: keep only identities not stored within the lookback."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.groupBy(*identity).agg(F.min(stamp).alias("first_fetched_at"))
               .withColumn("row_hash", identity_digest(identity))
               .withColumn("first_day", utc_day("first_fetched_at")))
        stored = read_batches(spark, sink)
        if stored is not None:
            low = batch.agg(F.min(stamp)).first()[0]
            if low is not None:
                horizon = (low - lookback).date() - dt.timedelta(days=1)
                recent = (stored.filter((F.col("batch_id") < batch_id) & (F.col("first_day") >= F.lit(horizon)))
                          .filter(F.col("first_fetched_at") >= F.lit(low - lookback))
                          .select("row_hash"))
                new = new.join(recent, "row_hash", "left_anti")
        clustered(new, ["first_day"]).write.mode("overwrite").partitionBy("first_day").parquet(_batch_path(sink, batch_id))
    return step


def stream_ledger_sync(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                       lookback_days: int = 7, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Append unseen ledger entries from a stream of re-sent pulls.

    Files are taken oldest first, ``max_files_per_trigger`` at a time (None: all
    that wait), so entries arrive in fetch order; files of one pull belong in one trigger. Within a micro-batch identical entries
    collapse to their earliest fetch; an entry already stored with a first
    fetch inside the lookback is skipped. The state is the sink itself,
    read only for the last ``lookback_days`` (partition-pruned by first day).
    """
    stream = _files(spark, schema, max_files_per_trigger).parquet(source)
    builder = stream.writeStream.foreachBatch(ledger_sync_batch(sink, dt.timedelta(days=lookback_days)))
    _run(builder, checkpoint)
    return ledger_view(spark, sink)


def ledger_view(spark: SparkSession, sink: str) -> DataFrame:
    stored = read_batches(spark, sink)
    return stored.drop("batch_id", "first_day") if stored is not None else None


# --- end-of-day stock -------------------------------------------------------

def stock_history_batch(sink: str, items: DataFrame, warehouses: DataFrame):
    def step(batch: DataFrame, batch_id: int) -> None:
        art = items.select(F.col("id").alias("item_id"), "article")
        wh = warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse"))
        rows = (batch.select(utc_day(F.col("window.start")).alias("date"), *STOCK_KEY, "img.*", "last_change")
                .join(art, "item_id", "left").join(wh, "warehouse_id", "left"))
        merge_latest(batch.sparkSession, sink, rows, ("date", *STOCK_KEY), F.col("last_change"))
    return step


def stream_stock_history(spark: SparkSession, source: str, schema: T.StructType, items: DataFrame,
                         warehouses: DataFrame, sink: str, checkpoint: str, watermark: str = "2 days",
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """End-of-day own stock kept current over the change log.

    Deletes are dropped, then a streaming aggregation keeps, per (UTC day
    window, item, warehouse), the latest image by (changed_at, history_id).
    Update mode emits a day's row whenever it changes; the watermark closes
    days and bounds the state. Each emission replaces the day's stored row.
    """
    stream = (_files(spark, schema, max_files_per_trigger).parquet(source)
              .filter(F.col("op") != "D")
              .withColumn("changed_at", F.col("changed_at").cast("timestamp"))
              .withWatermark("changed_at", watermark))
    image = F.struct(*[F.col(c) for c in STOCK_QTY])
    order = F.struct("changed_at", "history_id")
    agg = (stream.groupBy(F.window("changed_at", "1 day"), *STOCK_KEY)
           .agg(F.max_by(image, order).alias("img"), F.max(order).alias("last_change")))
    builder = agg.writeStream.outputMode("update").foreachBatch(stock_history_batch(sink, items, warehouses))
    _run(builder, checkpoint)
    return stock_history_view(spark, sink)


def stock_history_view(spark: SparkSession, sink: str) -> DataFrame | None:
    stored = PartitionedTable(spark, sink).read()
    return None if stored is None else stored.drop("last_change")


# --- ad report inbox --------------------------------------------------------

INBOX_COLUMNS = ("advert_id bigint, date date, app_type int, nm_id bigint, name string, views bigint, "
                 "clicks bigint, atbs bigint, orders bigint, sum double, sum_price double, fetched_at timestamp")


def inbox_batch(sink: str, tenant_pattern: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("client_id", F.regexp_extract("file_path", tenant_pattern, 1)).filter(F.col("client_id") != "")
        # Kept for the steps below, so that every file is opened once.
        rows.persist()
        try:
            merge_latest(spark, f"{sink}/table", rows.drop("file_path").dropna(subset=list(AD_KEY)), AD_KEY, F.struct("fetched_at", "sum", "views"))
            rows.select("file_path").distinct().write.mode("overwrite").parquet(f"{sink}/_files/batch_id={batch_id}")
        finally:
            rows.unpersist()
    return step


def archive_loaded(spark: SparkSession, inbox: str, sink: str, archive: str) -> int:
    """Move the files of finished batches from the inbox to the archive; harmless to repeat.

    Batches whose files have moved are noted, so that only later ones are looked at the next time.
    """
    loaded = read_if_written(spark, f"{sink}/_files")
    if loaded is None:
        return 0
    archived = read_if_written(spark, f"{sink}/_archived", "batch_id long")
    before = -1 if archived is None else archived.agg(F.max("batch_id")).first()[0]
    batches = loaded.where(F.col("batch_id") > before)
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        return 0
    moved = move_to_archive(spark, plain_paths(r["file_path"] for r in batches.select("file_path").toLocalIterator()), inbox, archive)
    spark.createDataFrame([(last,)], "batch_id long").coalesce(1).write.mode("append").parquet(f"{sink}/_archived")
    return moved


def stream_inbox_upsert(spark: SparkSession, inbox: str, sink: str, checkpoint: str, archive: str, pattern: str = "*/*.csv",
                        tenant_pattern: str = r"_(\d+)/[^/]*$", max_files_per_trigger: int | None = None,
                        csv_options: dict | None = None) -> DataFrame | None:
    """Pick up new ad report CSV files from per-tenant inbox folders and upsert them.

    The tenant is the numeric suffix of the file's folder; files elsewhere stay where they are and yield
    nothing, and rows without a full key are skipped. Once all waiting files are merged into the keyed table and
    their batches are committed, they move to ``archive``. If a run fails before that, the next one moves them
    without reading them again. Of equal keys the latest pull wins.
    """
    # Folders are listed as a whole: a pattern down to the files would look up each of them by itself.
    folders, _, names = pattern.rpartition("/")
    reader = _files(spark, INBOX_COLUMNS, max_files_per_trigger).option("header", True).option("pathGlobFilter", names)
    for key, value in (csv_options or {}).items():
        reader = reader.option(key, value)
    stream = reader.csv(f"{inbox}/{folders}")
    stream = stream.select(*[c.split(" ")[0] for c in INBOX_COLUMNS.split(", ")],
                           F.col("_metadata.file_path").alias("file_path"))
    # The folders' pattern also fits files beside them, which belong to nobody.
    stream = stream.where(F.size(F.split(F.regexp_replace("file_path", "^[^/]+:(//[^/]*)?", ""), "/")) == depth(spark, inbox) + pattern.count("/") + 2)
    _run(stream.writeStream.foreachBatch(inbox_batch(sink, tenant_pattern)), checkpoint)
    archive_loaded(spark, inbox, sink, archive)
    return inbox_view(spark, sink)


def inbox_view(spark: SparkSession, sink: str) -> DataFrame | None:
    return PartitionedTable(spark, f"{sink}/table").read()
