"""Ingest jobs: landed payloads to keyed tables, plus the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.catalog import Tables, table_path
from vitrina.functions import cleaning as cl
from vitrina.functions.calendar import utc_day
from vitrina.functions.schema import conform
from vitrina.operators import nested as nx
from vitrina.operators.sinks import (PartitionedTable, clustered, merge_partitions, snapshot_history,
                                     upsert_partitions)
from vitrina.plans.facts_jobs import deduped_facts
from vitrina.session import new_run_folder

AD_STATS = ("client_id string, advert_id bigint, date date, app_type int, nm_id bigint, name string, "
            "views bigint, clicks bigint, atbs bigint, orders bigint, sum double, sum_price double, "
            "fetched_at timestamp")

POSTING_LINES = ("client_id string, posting_number string, offer_id string, line_no int, status string, "
                 "in_process_at timestamp, shipment_date timestamp, fetched_at timestamp, sku bigint, name string, "
                 "quantity bigint, price double, product_id bigint, payout double, commission_amount double, "
                 "old_price double, fulfillment double, direct_flow_trans double, deliv_to_customer double, "
                 "return_flow_trans double")

POSTING_HEADER = ("client_id string, posting_number string, status string, in_process_at timestamp, "
                  "shipment_date timestamp, fetched_at timestamp")


def _root(spark, out_dir, name):
    return out_dir.rstrip("/") if out_dir else new_run_folder(spark, name)


def read_ad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ad-statistics pages read with the declared nested schema."""
    return spark.read.schema(nx.ad_pages_schema()).parquet(table_path(folder, "ad_stat_pages"))


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(nx.postings_schema()).parquet(table_path(folder, "postings"))


def ad_statistics_frame(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = nx.split_missing_keys(nx.explode_ad_hierarchy(read_ad_pages(spark, folder)), nx.AD_KEY)
    return conform(nx.latest_per_key(accepted, nx.AD_KEY, F.struct("fetched_at", "sum", "views")), AD_STATS)


def ingest_ad_statistics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land WB ad-statistics pages as a keyed table; the latest pull wins.

    Rows with a null key field go to a quarantine table; the keyed table is
    upserted (merged with the stored version, if any) and republished; a
    load audit records received, written, rejected and distinct keys.
    """
    root = _root(spark, out_dir, "ad_statistics")
    rows = nx.explode_ad_hierarchy(read_ad_pages(spark, folder))
    marked = nx.with_failed_keys(rows, nx.AD_KEY)
    marked.filter(~F.col("accepted")).drop("accepted").write.mode("append").parquet(f"{root}/quarantine")
    accepted = conform(marked.filter(F.col("accepted")), AD_STATS)
    table = PartitionedTable(spark, f"{root}/ad_statistics")
    order = F.struct("fetched_at", "sum", "views")

    def merge(stored, batch):
        rows = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
        return conform(nx.latest_per_key(rows, nx.AD_KEY, order), AD_STATS)

    published = merge_partitions(table, accepted, F.date_format("date", "yyyy-MM"), merge)
    audit = marked.agg(F.count(F.lit(1)).alias("received"), F.count_if(~F.col("accepted")).alias("rejected"),
                       F.count_distinct(F.when(F.col("accepted"), F.struct(*nx.AD_KEY))).alias("distinct_keys"))
    audit.withColumn("written", F.col("distinct_keys")).write.mode("append").parquet(f"{root}/load_audit")
    return conform(published, AD_STATS)


def ingest_postings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flatten Ozon postings into posting lines keyed by (tenant, posting, offer) and publish them."""
    root = _root(spark, out_dir, "posting_lines")
    postings = read_postings(spark, folder)
    lines = conform(nx.explode_posting_lines(postings), POSTING_LINES)
    table = PartitionedTable(spark, f"{root}/posting_lines")
    pulls = postings.select("client_id", "posting_number", "in_process_at", "fetched_at")

    def merge(stored, batch):
        if stored is None:
            return batch
        # A newer pull replaces all lines of its posting. The newest pull per
        # posting is a partial aggregation, and the semi-join back lets
        # adaptive execution split a posting with very many copies.
        rows = stored.select(*batch.columns).unionByName(batch)
        # A pull without products counts too: it takes away the posting's lines.
        newest = (rows.select(*pulls.columns).unionByName(pulls).groupBy(F.col("client_id").alias("_client"), F.col("posting_number").alias("_posting"))
                  .agg(F.max("fetched_at").alias("_newest")))
        on = (F.col("_client").eqNullSafe(F.col("client_id"))
              & F.col("_posting").eqNullSafe(F.col("posting_number"))
              & (F.col("_newest") == F.col("fetched_at")))
        rows = rows.join(newest, on, "left_semi")
        return conform(nx.latest_per_key(rows, nx.POSTING_KEY, F.struct("fetched_at", "line_no")), POSTING_LINES)

    published = merge_partitions(table, lines, posting_day(), merge, touched=pulls, moving=("client_id", "posting_number"))
    postings.agg(F.count(F.lit(1)).alias("received")).crossJoin(
        published.agg(F.count(F.lit(1)).alias("written"),
                      F.count_distinct(F.struct(*nx.POSTING_KEY)).alias("distinct_keys"))
    ).write.mode("append").parquet(f"{root}/load_audit")
    return conform(published, POSTING_LINES)


def explode_with_parent(spark: SparkSession, folder: str) -> DataFrame:
    """One row per campaign day of each ad page, carrying the page's fields."""
    return conform(nx.explode_with_parent(read_ad_pages(spark, folder)),
                   "advertId bigint, client_id string, fetched_at timestamp, date string, views bigint, "
                   "clicks bigint, sum double, apps_count int")


def distinct_key_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (tenant, campaign, product) ids in the ad statistics, with page counts."""
    return conform(nx.distinct_key_sets(read_ad_pages(spark, folder)),
                   "client_id string, advert_id bigint, nm_id bigint, pages bigint")


def strike_price_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Posting products whose strike-through price is raised to at least 10% above the price."""
    return conform(nx.strike_price_floor(read_postings(spark, folder)),
                   "posting_number string, fetched_at timestamp, product_id bigint, price double, "
                   "old_price double, new_old_price double, changed boolean")


def flatten_nested(spark: SparkSession, folder: str, skip=("financial_data",), first_only: bool = False) -> DataFrame:
    """Postings flattened to snake-case columns, products spread over positional columns."""
    return nx.flatten_nested(read_postings(spark, folder), skip=skip, first_only=first_only)


def posting_revenue_by_sku_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ozon units, sales value and payout per SKU and order day, without cancelled postings."""
    lines = conform(nx.explode_posting_lines(read_postings(spark, folder)), POSTING_LINES)
    cat = Tables(spark, folder).sku_catalog.filter(F.col("ozon_id").isNotNull()) \
        .select(F.col("sku").alias("cat_sku"), F.col("ozon_id"))
    rows = (lines.filter(~F.coalesce(F.col("status") == "cancelled", F.lit(False)))
            .join(cat, lines["sku"] == cat["ozon_id"], "inner"))
    out = (rows.groupBy(F.col("cat_sku").alias("sku"), utc_day("in_process_at").alias("day"))
           .agg(F.count_distinct(F.struct("client_id", "posting_number")).alias("postings"),
                F.sum("quantity").alias("units"),
                F.sum(F.col("price") * F.col("quantity")).alias("sales"),
                F.sum("payout").alias("payout")))
    return conform(out, "sku string, day date, postings bigint, units bigint, sales double, payout double")


def ad_spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """WB ad spend per SKU and day: campaign statistics against the daily facts."""
    cat = Tables(spark, folder).sku_catalog
    stats = ad_statistics_frame(spark, folder)
    by_id = cat.filter(F.col("wb_id").isNotNull()).select(F.col("sku").alias("cat_sku"), "wb_id")
    stats_spend = (stats.join(by_id, stats["nm_id"] == by_id["wb_id"], "inner")
                   .groupBy(F.col("cat_sku").alias("sku"), "date").agg(F.sum("sum").alias("stats_spend")))
    facts = deduped_facts(spark, folder).filter(F.col("channel") == "WB")
    by_upper = cat.select(F.col("sku").alias("cat_sku"), "sku_upper")
    facts_spend = (facts.join(by_upper, F.upper(facts["sku"]) == by_upper["sku_upper"], "inner")
                   .groupBy(F.col("cat_sku").alias("sku"), "date").agg(F.sum("ad_spend").alias("facts_spend")))
    out = (stats_spend.join(facts_spend, ["sku", "date"], "full_outer")
           .withColumn("diff", F.col("facts_spend").cast("double") - F.col("stats_spend")))
    return conform(out, "sku string, date date, stats_spend double, facts_spend decimal(28,4), diff double")


def enrich_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily campaign charges with the campaign's details attached.

    Charges are the campaign-day spend rows of the ad pages (latest pull per
    day). Campaign records are the pages themselves, one per campaign pull;
    the last pull of a campaign wins. Charges without a campaign record stay.
    """
    pages = read_ad_pages(spark, folder)
    days = nx.explode_with_parent(pages).withColumn("date", nx.date_from_text("date"))
    charges = nx.latest_per_key(days, ("client_id", "advertId", "date"), F.col("fetched_at")) \
        .select("client_id", F.col("advertId").alias("advert_id"), "date", F.col("sum").alias("spend"))
    campaigns = (pages.select("client_id", F.col("advertId").alias("advert_id"), "fetched_at",
                              F.size("days").alias("days_reported"))
                 .groupBy("client_id", "advert_id")
                 .agg(F.max_by(F.struct("fetched_at", "days_reported"), "fetched_at").alias("c"),
                      F.count(F.lit(1)).alias("pulls"))
                 .select("client_id", "advert_id", F.col("c.fetched_at").alias("last_pull"),
                         F.col("c.days_reported").alias("days_reported"), "pulls"))
    return charges.join(campaigns, ["client_id", "advert_id"], "left")


def posting_day():
    """Partition of a posting: the UTC day of its order, so a daily load rewrites only the days of its orders."""
    return F.coalesce(utc_day("in_process_at").cast("string"), F.lit("none"))


def upsert_overwrite(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Posting headers merged by (tenant, posting): the latest pull wins, present fields overwrite.

    The table is partitioned by order day; a batch rewrites only the days that
    its postings have or had.
    """
    table = PartitionedTable(spark, f"{_root(spark, out_dir, 'postings_current')}/postings_current")
    batch = read_postings(spark, folder).drop("products", "financial_data")
    merged = upsert_partitions(table, batch, ("client_id", "posting_number"), "fetched_at", posting_day(), moving=True)
    return conform(merged, POSTING_HEADER)


FACT_COLUMNS = ("channel string, sku string, date date, line string, ordered_qty bigint, returned_qty bigint, "
                "net_qty bigint, revenue decimal(18,4), ad_spend decimal(18,4), ad_ratio string, "
                "margin decimal(18,4), extracted_at timestamp")


def upsert_skip_empty(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Channel facts merged by (channel, sku, date) where empty values never overwrite.

    The table is partitioned by the month of the fact date, part of the key,
    so a batch of recent extracts rewrites only recent months.
    """
    table = PartitionedTable(spark, f"{_root(spark, out_dir, 'facts_current')}/facts_current")
    batch = Tables(spark, folder).channel_facts.filter(F.col("sku").isNotNull())
    month = F.date_format("date", "yyyy-MM")
    merged = upsert_partitions(table, batch, ("channel", "sku", "date"), "extracted_at", month, skip_empty=True)
    return conform(merged, FACT_COLUMNS)


def snapshot_daily(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dated history of posting pulls (a day replaced as a whole) plus the current-state table."""
    root = _root(spark, out_dir, "postings_history")
    pulls = read_postings(spark, folder).drop("products", "financial_data")
    history = snapshot_history(pulls, ("client_id", "posting_number"))
    (clustered(history, ["snapshot_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(f"{root}/history"))
    current = PartitionedTable(spark, f"{root}/current")
    upsert_partitions(current, pulls, ("client_id", "posting_number"), "fetched_at", posting_day(), moving=True)
    return conform(spark.read.parquet(f"{root}/history"),
                   "snapshot_date date, client_id string, posting_number string, status string, "
                   "in_process_at timestamp, shipment_date timestamp, fetched_at timestamp")


def quarantine_missing_keys(spark: SparkSession, folder: str, mode: str = "strict",
                            out_dir: str | None = None) -> DataFrame:
    """Fact rows marked accepted or rejected by their key fields; rejected rows are quarantined."""
    facts = Tables(spark, folder).channel_facts.select("channel", "sku", "date", "extracted_at")
    marked = nx.with_failed_keys(facts, ("channel", "sku", "date"), strict=(mode == "strict"))
    root = _root(spark, out_dir, "quarantine")
    marked.filter(~F.col("accepted")).write.mode("append").parquet(f"{root}/quarantine")
    return conform(marked, "channel string, sku string, date date, extracted_at timestamp, accepted boolean, "
                           "failed array<string>")


def clean_percent_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ad ratio text such as '12,5%' as numbers; junk and infinities become null."""
    f = Tables(spark, folder).channel_facts
    return f.select("channel", "sku", "date", "extracted_at", "ad_ratio",
                    cl.percent_to_double("ad_ratio").alias("ratio"))


def clean_number_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cost text as numbers under the cost policy (null) and the ad-file policy (zero)."""
    c = Tables(spark, folder).cost_sheet
    value = cl.decimal_comma("cost")
    ad = F.coalesce(value, F.lit(0).cast("decimal(18,4)"))
    return conform(c.select("article", "month", "cost", value.alias("cost_value"), ad.alias("ad_value"),
                            ad.cast("bigint").alias("ad_int")),
                   "article string, month date, cost string, cost_value decimal(18,4), ad_value decimal(18,4), "
                   "ad_int bigint")


def clean_dash_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Ad ratio with '-' placeholders nulled, turned numeric when the column allows.

    Whether the column converts is one whole-column profile (any dash, any
    parsable value), evaluated as a scalar subquery.
    """
    f = Tables(spark, folder).channel_facts
    profile = f.select((F.bool_or(F.trim("ad_ratio") == "-") & F.bool_or(cl.plain_number("ad_ratio").isNotNull()))
                       .alias("converts"))
    converts = F.coalesce(profile.scalar(), F.lit(False))
    value = F.when(converts, cl.plain_number(cl.dash_to_null("ad_ratio")))
    return f.select("channel", "sku", "date", "extracted_at", value.alias("ad_ratio_num"))


def clean_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment date text parsed to dates; impossible or empty dates become null."""
    t = Tables(spark, folder).transfers
    return conform(t.select("warehouse", "article", "ship_date", cl.parse_day("ship_date").alias("ship_day"), "qty"),
                   "warehouse string, article string, ship_date string, ship_day date, qty decimal(18,4)")
