"""Table maintenance on plain Parquet: versioned publish, upserts, an
append-only ledger, dated snapshots and additive schema evolution.

Parquet folders cannot be updated in place, so a merge is computed as a
DataFrame and written as a *new version*; a tiny manifest table records which
versions are published. Readers take the newest published version, so a
table is never overwritten while someone reads it, and a failed job leaves
the previous version untouched.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.catalog import read_if_written
from vitrina.functions.calendar import utc_day
from vitrina.functions.cleaning import identity_digest, is_empty

MANIFEST_SCHEMA = "version string, published_at timestamp, seq bigint"


def clustered(df: DataFrame, partition_by, buckets: int = 1) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    Without this every task writes a file for every partition value it
    holds (tasks x values small files). The rebalance hint hash-partitions
    by the partition columns and lets adaptive execution split a value too
    large for one task (a hot day) into several tasks and files, and merge
    small ones. ``buckets`` > 1 forces each value over that many tasks.
    """
    if not partition_by:
        return df
    if buckets <= 1:
        return df.hint("rebalance", *partition_by)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    return df.repartition(*[F.col(c) for c in partition_by], salt)


class VersionedTable:
    """A Parquet table whose content changes only by publishing a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def version_path(self, version: str) -> str:
        return f"{self.root}/version={version}"

    def current_version(self) -> str | None:
        """The newest published version (a one-row, schema-sized result)."""
        manifest = read_if_written(self.spark, self.manifest_path, MANIFEST_SCHEMA)
        if manifest is None:
            return None
        row = manifest.agg(F.max_by("version", "seq").alias("v")).first()
        return row["v"] if row else None

    def read(self, schema: str | T.StructType | None = None) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(version))

    def stage(self, df: DataFrame, partition_by=None, buckets: int = 1) -> str:
        """Write ``df`` as an unpublished version; returns its name."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = clustered(df, partition_by, buckets).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version

    def publish(self, version: str) -> None:
        row = [(version, dt.datetime.now(dt.timezone.utc), time.time_ns())]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def discard(self, version: str) -> None:
        """Remove a version that was staged here and won't be published."""
        if version == self.current_version():
            raise ValueError(f"{version} is published")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.version_path(version))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def replace(self, df: DataFrame, partition_by=None, buckets: int = 1) -> DataFrame:
        """Stage and publish ``df``; returns the published table read back."""
        version = self.stage(df, partition_by, buckets)
        self.publish(version)
        return self.spark.read.parquet(self.version_path(version))


PART_MANIFEST_SCHEMA = "part string, version string, published_at timestamp, seq bigint"


class PartitionedTable:
    """A Parquet table whose partitions are replaced independently.

    A write stages a version folder holding only the partitions it replaces,
    then appends one manifest row per partition. Readers take, per
    partition, the newest published version. A merge therefore reads and
    rewrites only the partitions its batch touches: with a partition derived
    from the key (a month of the key's date, or a hash bucket of the key),
    a daily batch of recent facts rewrites a month or two, not the table.
    """

    PART = "_part"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def current(self) -> dict[str, str]:
        """Partition -> newest published version, '' for one without rows (one entry per partition)."""
        manifest = read_if_written(self.spark, self.manifest_path, PART_MANIFEST_SCHEMA)
        if manifest is None:
            return {}
        rows = manifest.groupBy("part").agg(F.max_by("version", "seq").alias("v")).collect()
        return {r["part"]: r["v"] for r in rows}

    def _path(self, version: str, part: str) -> str:
        return f"{self.root}/version={version}/{self.PART}={part}"

    def read(self, parts=None) -> DataFrame | None:
        """The published rows, optionally of some partitions only (their files alone are listed)."""
        current = self.current()
        wanted = [p for p in current if current[p] and (parts is None or p in set(parts))]
        if not wanted:
            return None
        paths = [self._path(current[p], p) for p in wanted]
        return self.spark.read.parquet(*paths)

    def replace_parts(self, df: DataFrame, part: "F.Column", parts) -> str:
        """Write ``df`` as the new content of ``parts`` and publish it; parts without rows become empty."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        staged = df.withColumn(self.PART, part.cast("string"))
        (clustered(staged, [self.PART]).write.mode("errorifexists").partitionBy(self.PART)
         .parquet(f"{self.root}/version={version}"))
        now, seq = dt.datetime.now(dt.timezone.utc), time.time_ns()
        written = read_if_written(self.spark, f"{self.root}/version={version}")
        part_of_file = F.regexp_extract("_metadata.file_path", f"/{self.PART}=([^/]*)/", 1)
        filled = set() if written is None else {r[0] for r in written.select(part_of_file).distinct().collect()}
        rows = [(str(p), version if str(p) in filled else "", now, seq) for p in parts]
        self.spark.createDataFrame(rows, PART_MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version


def merge_partitions(table: PartitionedTable, batch: DataFrame, part, merge,
                     touched: DataFrame | None = None, moving=None) -> DataFrame:
    """Apply ``merge(stored_rows_or_None, batch)`` to the partitions present in the batch.

    ``touched`` names the keys that the batch concerns where that is more than the batch has rows for.

    ``part`` is a Column that gives a row's partition. If it is computed from key columns, every version of
    a key lives in one partition. Otherwise ``moving`` names the key columns: partitions that hold stored
    rows of the batch's keys are then merged too, which costs one scan of the stored keys. The list of
    touched partitions is a small driver-side result (one value per partition). Returns the whole table.
    """
    concerned = batch if touched is None else touched
    places = concerned.select(part.cast("string"))
    stored = table.read() if moving else None
    if stored is not None:
        keys = concerned.select(*moving).distinct()
        places = places.union(stored.join(keys, list(moving), "left_semi").select(part.cast("string")))
    parts = [r[0] for r in places.distinct().collect()]
    if parts:
        table.replace_parts(merge(table.read(parts), batch), part, parts)
    merged = table.read()
    return batch.limit(0) if merged is None else merged


def upsert_partitions(table: PartitionedTable, batch: DataFrame, keys, seq: str, part, moving: bool = False, **kw) -> DataFrame:
    """``upsert`` applied partition by partition (see ``merge_partitions``)."""
    keep = bool(kw.get("skip_empty"))
    return merge_partitions(table, batch, part, lambda stored, b: upsert(stored, b, keys, seq, keep_times=keep, **kw),
                            moving=keys if moving else None)


#: Before a column's name: when its stored value was recorded, for values older than their row.
VALUE_TIME = "_at_"


def _presence(df: DataFrame, columns, present_col: str | None) -> dict:
    """Per column, whether a record carries that field."""
    out = {}
    for c in columns:
        if c not in df.columns:
            out[c] = F.lit(False)
        elif present_col and present_col in df.columns:
            out[c] = F.coalesce(F.array_contains(F.col(present_col), F.lit(c)), F.lit(False))
        else:
            out[c] = F.lit(True)
    return out


def upsert(target: DataFrame | None, batch: DataFrame, keys, seq: str, *, skip_empty: bool = False,
           present_col: str | None = None, keep_times: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` by key; one row per key comes out.

    Per column the value of the latest record (by ``seq``) that carries the
    field wins; a field absent from a record keeps the stored value. With
    ``skip_empty`` null, '', 0 and false never overwrite (and insert as null);
    among equally recent non-empty values the largest wins.

    ``present_col`` optionally names an array<string> column listing the
    fields each record carries (for payloads where absent and null differ).
    With ``keep_times`` the result also holds, per column, the ``seq`` of the
    record its value came from, and a later merge goes by it. Without that, a
    value kept from an older record would pass for as recent as its row, and
    loading in steps could differ from loading at once.
    The merge is one hash aggregation on the key, with partial aggregation
    before the shuffle.
    """
    keys = list(keys)
    frames = [batch] if target is None else [target, batch]
    columns = []
    for f in frames:
        for c in f.columns:
            if c not in columns and c != present_col and not c.startswith(VALUE_TIME):
                columns.append(c)
    values = [c for c in columns if c not in keys and c != seq]
    dtypes = {}
    for f in frames:
        dtypes.update({c: t for c, t in f.dtypes if c not in dtypes})
    parts = []
    for f in frames:
        pres = _presence(f, values, present_col)
        parts.append(f.select(
            *[F.col(k) for k in keys], F.col(seq),
            *[(F.col(c) if c in f.columns else F.lit(None).cast(dtypes[c])).alias(c) for c in values],
            *[F.col(VALUE_TIME + c if VALUE_TIME + c in f.columns else seq).alias(f"_s_{c}") for c in values],
            *[pres[c].alias(f"_p_{c}") for c in values]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    aggs = [F.max(seq).alias(seq)]
    for c in values:
        ok = F.col(f"_p_{c}")
        if skip_empty:
            ok = ok & ~is_empty(c, dtypes[c])
            order = F.when(ok, F.struct(F.col(f"_s_{c}"), F.col(c)))
        else:
            order = F.when(ok, F.col(f"_s_{c}"))
        aggs.append(F.max_by(F.col(c), order).alias(c))
        if keep_times:
            aggs.append(F.max(F.when(ok, F.col(f"_s_{c}"))).alias(VALUE_TIME + c))
    times = [VALUE_TIME + c for c in values] if keep_times else []
    return rows.groupBy(*keys).agg(*aggs).select(*keys, *[c for c in columns if c not in keys], *times)


def ledger_identity(columns, exclude=("fetched_at",)):
    return [c for c in columns if c not in exclude]


def first_loads(batch: DataFrame, identity, stamp_col: str = "fetched_at") -> DataFrame:
    """Distinct identities of a batch with the UTC day each was first fetched."""
    return (batch.groupBy(*identity)
            .agg(F.min(utc_day(stamp_col)).alias("loaded_on"))
            .withColumn("row_hash", identity_digest(identity)))


def append_new_by_hash(ledger: DataFrame | None, batch: DataFrame, identity,
                       stamp_col: str = "fetched_at") -> DataFrame:
    """Rows of ``batch`` whose content is not yet in ``ledger``, ready to append.

    Identical rows within the batch collapse to one. Of the stored ledger only the
    digests are read, and only those that the batch has too take part in the anti-join.
    """
    new = first_loads(batch, identity, stamp_col)
    if ledger is None:
        return new
    return new.join(stored_digests_in(ledger, batch, identity), "row_hash", "left_anti")


def stored_digests_in(stored: DataFrame, batch: DataFrame, identity) -> DataFrame:
    """The ``row_hash`` values of a table that also occur in a batch.

    The batch is the side that Spark sends to the table, so the digests of a long history stay where
    they are as long as a batch's own are small enough to broadcast; beyond that both are shuffled.
    """
    arrived = batch.select(identity_digest(identity).alias("row_hash"))
    return stored.select("row_hash").join(arrived, "row_hash", "left_semi")


def snapshot_history(pulls: DataFrame, keys, stamp_col: str = "fetched_at") -> DataFrame:
    """Per key and UTC day of ``stamp_col`` the last pulled state of that day."""
    stamped = pulls.withColumn("snapshot_date", utc_day(stamp_col))
    cols = [c for c in stamped.columns if c not in (*keys, "snapshot_date")]
    last = F.max_by(F.struct(*cols), F.col(stamp_col))
    return (stamped.groupBy("snapshot_date", *keys).agg(last.alias("s"))
            .select("snapshot_date", *keys, "s.*"))


COLUMNS_SCHEMA = "name string, type string, seq bigint"


class GrowingTable:
    """A Parquet table that gains columns as batches bring them, without rewriting stored files.

    The columns and their types are kept beside the data, as one small row each, and every read goes by them:
    files from before a column came show null in it. A column keeps its first type; later values that don't
    fit it become null. Every load has a name and a folder, so loading it again replaces it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def columns(self) -> dict[str, str]:
        stored = read_if_written(self.spark, f"{self.root}/_columns", COLUMNS_SCHEMA)
        if stored is None:
            return {}
        found: dict[str, str] = {}
        for row in sorted(stored.collect(), key=lambda r: (r["seq"], r["name"])):
            found.setdefault(row["name"], row["type"])
        return found

    def append(self, batch: DataFrame, load: str, types: dict[str, str] | None = None, frozen: bool = False) -> None:
        """Store a batch; ``types`` decide the type of new columns, ``frozen`` leaves new columns out."""
        known = self.columns()
        if not (frozen and known):
            new = {f.name: (types or {}).get(f.name, f.dataType.simpleString()) for f in batch.schema.fields if f.name not in known}
            if new:
                # Columns come first: without its data, a column only shows nulls.
                rows = [(name, kind, time.time_ns()) for name, kind in new.items()]
                self.spark.createDataFrame(rows, COLUMNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_columns")
                known |= new
        kept = [F.col(f"`{name}`").try_cast(kind).alias(name) for name, kind in known.items() if name in batch.columns]
        batch.select(*kept).write.mode("overwrite").parquet(f"{self.root}/rows/load={load}")

    def read(self) -> DataFrame | None:
        """All rows under all columns; None before the first load."""
        known = self.columns()
        if not known:
            return None
        schema = ", ".join(f"`{name}` {kind}" for name, kind in known.items())
        stored = read_if_written(self.spark, f"{self.root}/rows", schema)
        return None if stored is None else stored.select(*[F.col(f"`{c}`") for c in known])


def evolve_schema(table: GrowingTable, batch_paths, overrides: dict[str, str] | None = None, frozen: bool = False) -> DataFrame | None:
    """Append JSON-lines batches whose records gain fields over time; returns the stored table.

    A new field becomes a nullable column of the type inferred from its first batch, unless ``overrides``
    names one. With ``frozen`` only the first batch brings columns.
    """
    for path in batch_paths:
        batch = table.spark.read.option("mode", "PERMISSIVE").json(path)
        table.append(batch, path.rstrip("/").rsplit("/", 1)[-1].replace("=", "-"), overrides, frozen)
    return table.read()
