"""Settlement jobs: Yandex orders, and WB finance reports with their payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.catalog import read_table
from vitrina.functions.schema import conform
from vitrina.operators import settlements as st
from vitrina.operators.nested import with_failed_keys
from vitrina.operators.sinks import PartitionedTable, merge_partitions
from vitrina.plans.stock_jobs import unit_cost_frame
from vitrina.session import new_run_folder

REPORT_LINES = (
    "client_id string, fetched_at timestamp, rrd_id bigint, realizationreport_id bigint, supplier_oper_name string, "
    "doc_type_name string, create_dt date, rr_dt date, currency_name string, nm_id bigint, sa_name string, "
    "ts_name string, barcode string, quantity bigint, retail_price_withdisc_rub double, delivery_rub double, "
    "supplier_promo double, ppvz_spp_prc double, ppvz_kvw_prc_base double, ppvz_kvw_prc double, "
    "sup_rating_prc_up double, ppvz_for_pay double, ppvz_vw double, ppvz_vw_nds double, ppvz_inn string, "
    "site_country string, penalty double, storage_fee double, acceptance double, assembly_id bigint, "
    "is_legal_entity boolean, wibes_wb_discount_percent double, suppliercontract_code string, "
    "ppvz_supplier_id bigint, title string, b2b_customer_tin string, paid_with_social_certificate boolean")


def _with_fetch_time(lines: DataFrame) -> DataFrame:
    return conform(lines.withColumn("fetched_at", F.greatest(*st.VERSION_TIMES)), REPORT_LINES)


def market_order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Per Yandex order: due after commissions and subsidies, paid, refunded and still open."""
    return conform(st.order_settlement(read_table(spark, folder, "market_orders")),
                   "order_id bigint, client_id string, status string, units bigint, buyer_total decimal(28,2), "
                   "commission decimal(28,2), subsidy decimal(28,2), paid decimal(28,2), refunded decimal(28,2), "
                   "due decimal(28,2), outstanding decimal(28,2), returned_units bigint")


def unify_api_versions(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered finance-report lines of both field versions under the older names."""
    return _with_fetch_time(st.finance_versions(read_table(spark, folder, "finance_rows")))


def ingest_finance_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the WB finance report, delivered in two field versions, in one keyed table.

    Lines without a full key go to a quarantine table. A load rewrites only the buckets of the weekly
    reports that it brings; loading lines again, or late, changes nothing. The audit of each load
    holds the lines received, written and rejected.
    """
    root = out_dir.rstrip("/") if out_dir else new_run_folder(spark, "finance_reports")
    marked = with_failed_keys(st.finance_versions(read_table(spark, folder, "finance_rows")), st.REPORT_KEY)
    marked.filter(~F.col("accepted")).drop("accepted").write.mode("append").parquet(f"{root}/quarantine")
    accepted = marked.filter(F.col("accepted")).drop("accepted", "failed")

    def merge(stored, batch):
        # A table that was stored before a version brought new columns gains them here.
        return st.merge_finance_lines(
            batch if stored is None else batch.unionByName(stored, allowMissingColumns=True).select(*batch.columns))

    bucket = F.pmod(F.xxhash64("realizationreport_id"), F.lit(64))
    published = merge_partitions(PartitionedTable(spark, f"{root}/finance_reports"), accepted, bucket, merge)
    (marked.agg(F.count(F.lit(1)).alias("received"), F.count_if(~F.col("accepted")).alias("rejected"),
                F.count_distinct(F.when(F.col("accepted"), F.struct(*st.REPORT_KEY))).alias("written"))
     .write.mode("append").parquet(f"{root}/load_audit"))
    return _with_fetch_time(published)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the WB finance report, in the state of its newest delivery."""
    return st.merge_finance_lines(st.finance_versions(read_table(spark, folder, "finance_rows")).dropna(subset=list(st.REPORT_KEY)))


def payout_by_report(spark: SparkSession, folder: str) -> DataFrame:
    """What WB pays out per weekly finance report; a line delivered in both versions counts once."""
    return conform(st.payout_by_report(report_lines(spark, folder)),
                   "client_id string, realizationreport_id bigint, first_day date, last_day date, units bigint, "
                   "sales decimal(28,2), returns decimal(28,2), delivery decimal(28,2), penalty decimal(28,2), "
                   "storage decimal(28,2), acceptance decimal(28,2), payout decimal(28,2)")


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What each WB product earned per weekly finance report after charges and its own cost."""
    profit = st.product_profit(report_lines(spark, folder), read_table(spark, folder, "sku_catalog"), unit_cost_frame(spark, folder))
    return conform(profit, "client_id string, realizationreport_id bigint, nm_id bigint, sku string, units bigint, sales decimal(28,2), "
                           "charges decimal(28,2), shared double, cost double, profit double")


def shop_income(spark: SparkSession, folder: str) -> DataFrame:
    """What each shop received per month from all marketplaces."""
    income = st.shop_income(report_lines(spark, folder), *[read_table(spark, folder, t) for t in ("ledger_entries", "market_orders", "accounts")])
    return conform(income, "shop string, month date, wb decimal(28,2), ozon decimal(28,2), yandex decimal(28,2), total decimal(28,2)")


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Which products Yandex buyers send back, how often and why, what was refunded and lost."""
    found = st.returns_by_product(read_table(spark, folder, "market_orders"), read_table(spark, folder, "sku_catalog"))
    return conform(found, "sku string, ordered_units bigint, returned_units bigint, return_pct double, lost_units bigint, "
                          "refunded decimal(28,2), top_reason string")
