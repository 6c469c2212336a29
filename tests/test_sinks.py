"""Laws of the table-maintenance operators, on small hand-built batches."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.operators import inventory as inv
from vitrina.operators.sinks import VersionedTable, append_new_by_hash, upsert

T0 = dt.datetime(2026, 11, 1, 10, 0, tzinfo=dt.timezone.utc)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


SCHEMA = "k string, seq timestamp, name string, qty bigint, flag boolean"


def test_upsert_last_record_wins_and_replay_changes_nothing(spark):
    b1 = spark.createDataFrame([("a", ts(0), "x", 1, True), ("b", ts(0), "y", 2, False)], SCHEMA)
    b2 = spark.createDataFrame([("a", ts(1), None, 0, False)], SCHEMA)
    step = upsert(upsert(None, b1, ["k"], "seq"), b2, ["k"], "seq")
    got = {r["k"]: r for r in step.collect()}
    assert got["a"]["name"] is None and got["a"]["qty"] == 0 and got["a"]["flag"] is False
    same(upsert(step, b2, ["k"], "seq"), step)
    same(upsert(None, b1.unionByName(b2), ["k"], "seq"), step)


def test_upsert_absent_field_keeps_stored_value(spark):
    stored = upsert(None, spark.createDataFrame([("a", ts(0), "x", 1, True)], SCHEMA), ["k"], "seq")
    partial = spark.createDataFrame([("a", ts(1), 5)], "k string, seq timestamp, qty bigint")
    got = upsert(stored, partial, ["k"], "seq").collect()[0]
    assert (got["name"], got["qty"], got["seq"]) == ("x", 5, ts(1).replace(tzinfo=None))


def test_upsert_per_row_presence_list(spark):
    stored = upsert(None, spark.createDataFrame([("a", ts(0), "x", 1, True)], SCHEMA), ["k"], "seq")
    batch = spark.createDataFrame([("a", ts(1), None, 7, None, ["qty"])],
                                  SCHEMA + ", present array<string>")
    got = upsert(stored, batch, ["k"], "seq", present_col="present").collect()[0]
    assert (got["name"], got["qty"], got["flag"]) == ("x", 7, True)


def test_skip_empty_never_overwrites_with_empty_values(spark):
    b1 = spark.createDataFrame([("a", ts(0), "x", 3, True)], SCHEMA)
    b2 = spark.createDataFrame([("a", ts(1), "", 0, False), ("n", ts(1), "", 0, False)], SCHEMA)
    b3 = spark.createDataFrame([("a", ts(2), "p", None, None), ("a", ts(2), "q", None, None)], SCHEMA)
    got = {r["k"]: r for r in upsert(upsert(upsert(None, b1, ["k"], "seq", skip_empty=True), b2, ["k"], "seq",
                                            skip_empty=True), b3, ["k"], "seq", skip_empty=True).collect()}
    assert (got["a"]["name"], got["a"]["qty"], got["a"]["flag"]) == ("q", 3, True)
    assert (got["n"]["name"], got["n"]["qty"], got["n"]["flag"]) == (None, None, None)


LEDGER = "accrual_id string, client_id string, amount decimal(18,4), fetched_at timestamp"


def test_append_new_by_hash_replay_and_one_batch_law(spark):
    day1 = spark.createDataFrame([("1", "c", Decimal("5"), ts(0)), ("1", "c", Decimal("5"), ts(1)),
                                  ("2", "c", None, ts(0))], LEDGER)
    day2 = spark.createDataFrame([("1", "c", Decimal("5"), ts(30)), ("3", "c", Decimal("-1"), ts(30)),
                                  ("2", "c", Decimal("0"), ts(30))], LEDGER)
    ident = ["accrual_id", "client_id", "amount"]
    first = append_new_by_hash(None, day1, ident)
    ledger = first.unionByName(append_new_by_hash(first, day2, ident))
    assert ledger.count() == 4
    assert append_new_by_hash(ledger, day1, ident).count() == 0
    assert append_new_by_hash(ledger, day2, ident).count() == 0
    one = append_new_by_hash(None, day1.unionByName(day2), ident)
    same(one.drop("loaded_on"), ledger.drop("loaded_on"))
    loaded = {r["accrual_id"] + str(r["amount"]): r["loaded_on"] for r in ledger.collect()}
    assert loaded["15.0000"] == dt.date(2026, 11, 1) and loaded["3-1.0000"] == dt.date(2026, 11, 2)


STOCK = ("item_id string, warehouse_id string, date date, available decimal(18,4), reserved decimal(18,4), "
         "shipping decimal(18,4), total decimal(18,4), on_order decimal(18,4)")


def test_snapshot_zeroes_named_owners_only(spark):
    d0, d1 = dt.date(2026, 11, 29), dt.date(2026, 11, 30)
    one = Decimal("1")
    target = spark.createDataFrame([("i1", "w1", d0, one, one, one, one, one), ("i2", "w1", d0, one, one, one, one, one),
                                    ("i3", "w2", d0, one, one, one, one, one), (None, "w1", d0, one, one, one, one, one)], STOCK)
    snap = spark.createDataFrame([("i1", "w1", d1, Decimal("9"), None, None, Decimal("9"), None)], STOCK)
    got = {(r["item_id"], r["warehouse_id"]): r for r in inv.snapshot_zero_missing(target, snap).collect()}
    assert got[("i1", "w1")]["available"] == Decimal("9") and got[("i1", "w1")]["date"] == d1
    assert got[("i2", "w1")]["available"] == 0 and got[("i2", "w1")]["total"] == one
    assert got[("i3", "w2")]["available"] == one
    assert got[(None, "w1")]["reserved"] == 0
    empty = spark.createDataFrame([], STOCK)
    zeroed = {(r["item_id"], r["warehouse_id"]): r for r in inv.snapshot_zero_missing(target, empty, owners=["w2"]).collect()}
    assert zeroed[("i3", "w2")]["available"] == 0 and zeroed[("i1", "w1")]["available"] == one


def test_change_log_ops_with_null_keys_and_values(spark):
    d = dt.date(2026, 11, 30)
    before = spark.createDataFrame([("i1", "w1", d, Decimal("1"), None, None, None, None),
                                    ("i2", "w1", d, Decimal("1"), None, None, None, None),
                                    (None, "w1", d, None, None, None, None, None)], STOCK)
    after = spark.createDataFrame([("i1", "w1", d, Decimal("2"), None, None, None, None),
                                   ("i3", "w1", d, Decimal("1"), None, None, None, None),
                                   (None, "w1", d, None, None, None, None, None)], STOCK)
    stamp = dt.datetime(2026, 11, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    got = {(r["op"], r["item_id"]) for r in inv.stock_change_log(before, after, stamp).collect()}
    assert got == {("U", "i1"), ("D", "i2"), ("I", "i3")}
    assert {r["op"] for r in inv.stock_change_log(None, after, stamp).collect()} == {"I"}


def test_versioned_table_keeps_old_version_until_publish(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "facts"))
    assert table.read() is None
    table.replace(spark.range(3))
    staged = table.stage(spark.range(10))
    assert table.read().count() == 3
    table.publish(staged)
    assert table.read().count() == 10


def test_end_of_day_stock_drops_deletes_first(spark):
    schema = ("history_id bigint, op string, changed_at timestamp, item_id string, warehouse_id string, "
              "available decimal(18,4), on_order decimal(18,4), reserved decimal(18,4), shipping decimal(18,4), "
              "total decimal(18,4)")
    late = dt.datetime(2026, 11, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    data = [(1, "I", dt.datetime(2026, 11, 30, 8, tzinfo=dt.timezone.utc), "i1", "w1", Decimal("5"), None, None, None, None),
            (2, "U", late, "i1", "w1", Decimal("6"), None, None, None, None),
            (3, "U", late, "i1", "w1", Decimal("7"), None, None, None, None),
            (4, "D", late + dt.timedelta(seconds=0.5), "i1", "w1", Decimal("7"), None, None, None, None),
            (5, "U", late + dt.timedelta(seconds=1), "i1", "w1", Decimal("8"), None, None, None, None)]
    items = spark.createDataFrame([("i1", " art-1")], "id string, article string")
    whs = spark.createDataFrame([("w1", "Склад ")], "id string, name string")
    out = {r["date"]: r for r in inv.end_of_day_stock(spark.createDataFrame(data, schema), items, whs).collect()}
    assert out[dt.date(2026, 11, 30)]["available"] == Decimal("7")
    assert out[dt.date(2026, 12, 1)]["available"] == Decimal("8")
    assert out[dt.date(2026, 11, 30)]["article"] == " art-1" and out[dt.date(2026, 11, 30)]["warehouse"] == "Склад "


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    from vitrina.operators.sinks import PartitionedTable, upsert_partitions
    schema = "k string, day date, seq timestamp, v bigint"
    part = F.date_format("day", "yyyy-MM")
    table = PartitionedTable(spark, str(tmp_path / "t"))
    b1 = spark.createDataFrame([("a", dt.date(2026, 10, 5), ts(0), 1), ("b", dt.date(2026, 11, 5), ts(0), 2)], schema)
    b2 = spark.createDataFrame([("b", dt.date(2026, 11, 5), ts(1), 3), ("c", dt.date(2026, 11, 6), ts(1), 4)], schema)
    upsert_partitions(table, b1, ["k", "day"], "seq", part)
    before = table.current()
    got = upsert_partitions(table, b2, ["k", "day"], "seq", part)
    after = table.current()
    assert after["2026-10"] == before["2026-10"] and after["2026-11"] != before["2026-11"]
    assert {(r["k"], r["v"]) for r in got.collect()} == {("a", 1), ("b", 3), ("c", 4)}
    one = upsert(None, b1.unionByName(b2), ["k", "day"], "seq")
    same(got.select(*one.columns), one)
    upsert_partitions(table, b2, ["k", "day"], "seq", part)
    same(table.read().select(*one.columns), one)


def test_ingest_replay_changes_nothing(spark, data_root, tmp_path):
    from vitrina.plans import ingest_jobs
    folder = f"{data_root}/odd"
    first = ingest_jobs.ingest_ad_statistics(spark, folder, out_dir=str(tmp_path / "ads"))
    snapshot = spark.createDataFrame(first.collect(), first.schema)
    again = ingest_jobs.ingest_ad_statistics(spark, folder, out_dir=str(tmp_path / "ads"))
    same(again, snapshot)
    lines = ingest_jobs.ingest_postings(spark, folder, out_dir=str(tmp_path / "lines"))
    kept = spark.createDataFrame(lines.collect(), lines.schema)
    same(ingest_jobs.ingest_postings(spark, folder, out_dir=str(tmp_path / "lines")), kept)


def test_ledger_sync_rerun_appends_nothing(spark, data_root, tmp_path):
    from vitrina.plans import ledger_jobs
    folder = f"{data_root}/odd"
    first = ledger_jobs.sync_ledger(spark, folder, out_dir=str(tmp_path)).count()
    assert ledger_jobs.sync_ledger(spark, folder, out_dir=str(tmp_path)).count() == first


def test_partitioned_write_splits_a_hot_value_over_several_files(spark, tmp_path):
    import os
    from pyspark.sql import functions as F
    from vitrina.operators.sinks import clustered
    # A third of the rows share one day; the write must not leave them to one task.
    df = spark.range(60000).withColumn(
        "day", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 40).cast("string")))
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    try:
        clustered(df, ["day"]).write.partitionBy("day").parquet(str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    hot = [f for f in os.listdir(tmp_path / "out" / "day=hot") if f.endswith(".parquet")]
    assert len(hot) > 1
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 60000 and back.filter(F.col("day") == "hot").count() == 20000
