"""Loading in steps equals loading at once, and a failed read changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrina.operators import payloads, reports
from vitrina.operators.sinks import PartitionedTable, VersionedTable, upsert, upsert_partitions
from vitrina.plans import ingest_jobs, ledger_jobs
from vitrina.sources.files import scan_csv_with_preamble, scan_report_csv

LINE = ("struct<offer_id:string,sku:bigint,name:string,quantity:bigint,price:string>")
SERVICES = "struct<" + ",".join(f"marketplace_service_item_{n}:double" for n in "abcd") + ">"
FINANCE = ("struct<products:array<struct<product_id:bigint,payout:double,commission_amount:double,old_price:double,"
           f"price:double,item_services:{SERVICES}>>>")
POSTING = ("posting_number string, client_id string, status string, in_process_at timestamp, shipment_date timestamp, "
           f"fetched_at timestamp, products array<{LINE}>, financial_data {FINANCE}")


def posting(number, day, offers):
    at = dt.datetime(2026, 7, day)
    return number, "t1", "delivered", at, None, at, [(o, 1, "n", 1, "10.0") for o in offers], None


def load(spark, tmp_path, name, rows, out):
    folder = str(tmp_path / name)
    like = spark.read.parquet(f"{load.tables}/postings.parquet").schema
    frame = spark.createDataFrame(rows, POSTING)
    frame.select(*[F.col(f.name).cast(f.dataType) if f.name != "financial_data" else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in like]).write.parquet(f"{folder}/postings.parquet")
    return {(r.posting_number, r.offer_id) for r in ingest_jobs.ingest_postings(spark, folder, out_dir=out).collect()}


def test_a_newer_pull_without_products_takes_the_lines_away(spark, tmp_path, data_root):
    load.tables = f"{data_root}/sf0.001"
    out = str(tmp_path / "out")
    assert load(spark, tmp_path, "none", [posting("p0", 1, [])], out) == set()
    assert load(spark, tmp_path, "first", [posting("p1", 1, ["a", "b"]), posting("p2", 1, ["c"])], out) == {
        ("p1", "a"), ("p1", "b"), ("p2", "c")}
    assert load(spark, tmp_path, "second", [posting("p1", 2, []), posting("p2", 2, ["d"])], out) == {("p2", "d")}


def test_values_keep_the_time_they_were_recorded(spark, tmp_path):
    day = [dt.datetime(2026, 7, d) for d in range(1, 4)]
    rows = [("k", day[0], 9, "x"), ("k", day[1], 0, "y"), ("k", day[1], 3, "")]
    frame = spark.createDataFrame(rows, "k string, seq timestamp, n long, s string")
    once = upsert(None, frame, ["k"], "seq", skip_empty=True).collect()
    table = PartitionedTable(spark, str(tmp_path / "steps"))
    for i in (0, 1, 2):
        stepped = upsert_partitions(table, frame.where(F.col("s") == rows[i][3]), ["k"], "seq", F.lit("all"), skip_empty=True)
    assert [tuple(r) for r in once] == [tuple(r) for r in stepped.select("k", "seq", "n", "s").collect()] == [("k", day[1], 3, "y")]


def test_a_failed_read_is_no_empty_table(spark, tmp_path):
    broken = tmp_path / "table" / "_manifest"
    broken.mkdir(parents=True)
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.read() is None
    (broken / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        table.read()
    with pytest.raises(Exception):
        upsert_partitions(PartitionedTable(spark, str(tmp_path / "table")), spark.range(1).withColumn("seq", F.lit(1)),
                          ["id"], "seq", F.lit("all"))


def test_ledger_loads_leave_an_audit(spark, tmp_path, data_root):
    folder, out = f"{data_root}/sf0.001", str(tmp_path / "ledger")
    first = ledger_jobs.sync_ledger(spark, folder, out_dir=out).count()
    assert ledger_jobs.sync_ledger(spark, folder, out_dir=out).count() == first
    audit = spark.read.parquet(f"{out}/load_audit")
    totals = audit.groupBy("client_id").agg(F.max("appended").alias("new"), F.min("appended").alias("again"), F.count("*").alias("n"))
    assert {(r.again, r.n) for r in totals.collect()} == {(0, 2)}
    assert audit.agg(F.sum("appended")).first()[0] == first
    assert audit.where("received != appended + skipped").isEmpty()


def test_a_disabled_category_hides_its_subtree_at_any_depth(spark):
    rows = [(i, i - 1 if i % 100 else None, f"c{i}", i == 102, "category", 0) for i in range(1, 300) if i % 100 < 90]
    rows += [(1000 + i, i, "t", False, "type", 1) for i in (89, 101, 189, 289)] + [(7, 8, "ring", False, "category", 0)]
    nodes = spark.createDataFrame(rows, "id long, parent_id long, name string, disabled boolean, kind string, seq int")
    found = {r.type_id for r in payloads.flatten_category_tree(nodes.where("id != 7 or name = 'c7'")).collect()}
    assert found == {1089, 1101, 1289}


def test_reports_of_any_width_are_read(spark, tmp_path):
    names = [f"col{i}" for i in range(30)]
    (tmp_path / "r.csv").write_text("Period\n" + ";".join(names) + "\n" + ";".join(map(str, range(30))) + "\n")
    row = scan_csv_with_preamble(spark, [str(tmp_path / "r.csv")], ["col0", "col29"]).first()
    assert (row.col0, row.col29) == ("0", "29")


def test_preamble_reports_are_read_once(spark, tmp_path):
    (tmp_path / "r.csv").write_text('Period\n1|2|3\na|b|c\n\n"x|y"|C:\\|2\nВсего|1|2\n')
    rows = scan_csv_with_preamble(spark, [str(tmp_path / "r.csv")], ["a", "b", "c"], sep="|")
    assert [tuple(r)[1:] for r in rows.collect()] == [("r.csv", "x|y", "C:\\", "2")]
    assert rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_week_53_falls_back_to_the_last_year_that_has_it():
    assert reports.resolve_iso_week(53, "2027-01-10")[:2] == (2026, dt.date(2026, 12, 28))
    assert reports.resolve_iso_week(53, "2026-06-01")[0] == 2020
    assert reports.resolve_iso_week(1, "2027-01-10")[0] == 2027


def test_reports_with_other_column_orders_go_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("\ufeffb,a\r\n2,1\r\n", encoding="utf-8", newline="")
    (tmp_path / "c.csv").write_text("b;c;a\n2;3;1\n")
    rows = scan_report_csv(spark, [str(tmp_path / f"{n}.csv") for n in "abc"], ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("1", "2")] * 3


def test_a_daily_load_rewrites_only_the_days_of_its_postings(spark, tmp_path):
    """A posting whose order day was corrected moves, and an older pull that comes late changes nothing."""
    day = [dt.datetime(2026, 7, d) for d in range(1, 9)]
    kind = "client_id string, posting_number string, status string, in_process_at timestamp, fetched_at timestamp"
    loads = [[("t", "a", "new", day[0], day[0]), ("t", "b", "new", day[1], day[1]), ("t", "c", "new", day[2], day[2])],
             [("t", "b", "sent", day[4], day[5])], [("t", "b", "late", day[6], day[3])]]
    table, versions = PartitionedTable(spark, str(tmp_path / "postings")), []
    for rows in loads:
        merged = upsert_partitions(table, spark.createDataFrame(rows, kind), ("client_id", "posting_number"), "fetched_at", ingest_jobs.posting_day(), moving=True)
        versions.append(table.current())
        assert len({r.posting_number for r in merged.collect()}) == merged.count() == 3
    assert {r.posting_number: (r.status, r.in_process_at) for r in merged.collect()}["b"] == ("sent", day[4])
    assert {p for p in versions[1] if versions[1][p] != versions[0].get(p)} == {"2026-07-02", "2026-07-05"}
    assert versions[2]["2026-07-01"] == versions[0]["2026-07-01"] and versions[2]["2026-07-03"] == versions[0]["2026-07-03"]
