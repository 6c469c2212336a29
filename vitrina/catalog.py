"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Callers always pass the folder; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "accounts", "warehouses", "sku_catalog", "stock_items", "stock_changes",
    "cost_sheet", "transfers", "plan_targets", "channel_facts",
    "ledger_entries", "ad_stat_pages", "postings",
    "category_nodes", "supplier_shipments", "market_orders", "finance_rows",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one input table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored table, or None if nothing was written there yet.

    Only a missing or empty folder counts as "not yet". Any other failure is raised: taking it for an
    empty table would lose stored rows or store them twice.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, f).ledger_entries``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
