"""Readers for landed API pages and report files.

Every reader takes paths (local or any Hadoop-compatible store) and returns
a DataFrame; files are split across tasks by Spark. Whole-file reads are
used only for page- or report-sized files, whose size the marketplace APIs
bound.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.sources.archives import archive_members, member_texts
from vitrina.sources.reports import column_names, report_records, report_texts

# Fields of a wrapping object that may hold the rows, in the order tried.
ENVELOPE_KEYS = ("data", "rows", "items", "result", "statistics")

# First-cell prefixes of total and adjustment lines in ad reports.
TOTAL_PREFIXES = ("Всего", "Корректировка")

BOM = "\ufeff"


def _whole_files(spark: SparkSession, paths) -> DataFrame:
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"), "value"))


def _nested_type(path: str, leaf: T.DataType) -> T.DataType:
    for key in reversed(path.split(".")):
        leaf = T.StructType([T.StructField(key, leaf, True)])
    return leaf


def scan_json_envelope(spark: SparkSession, paths, schema: T.StructType, rows_path: str | None = None,
                       json_options: dict | None = None) -> DataFrame:
    """Rows of JSON pages whose list sits at the top level or inside an envelope.

    The list is taken from ``rows_path`` when given; else a top-level array;
    else the first list-valued field among data, rows, items, result,
    statistics. Other top-level fields (paging, totals) are ignored.
    """
    files = _whole_files(spark, paths)
    arr = T.ArrayType(schema)
    text = F.ltrim(F.regexp_replace("value", f"^{BOM}", ""))
    if rows_path:
        parsed = F.from_json(text, _nested_type(rows_path, arr), json_options)
        rows = parsed
        for key in rows_path.split("."):
            rows = rows.getField(key)
    else:
        top = F.when(text.startswith("["), F.from_json(text, arr, json_options))
        envelope = T.StructType([T.StructField(k, arr) for k in ENVELOPE_KEYS])
        env = F.when(text.startswith("{"), F.from_json(text, envelope, json_options))
        rows = F.coalesce(top, *[env.getField(k) for k in ENVELOPE_KEYS])
    return files.select(F.explode(rows).alias("r")).select("r.*")


def scan_report_csv(spark: SparkSession, paths, columns=None) -> DataFrame:
    """Header CSV reports, comma or semicolon per file, every value as text.

    Columns go by name, so files may order them differently; all files are one scan. A byte-order mark never
    reaches a column name; an empty field reads as null. Without ``columns`` all names among the files are taken.
    """
    texts = report_texts(spark, paths)
    record = F.col("record")
    return report_records(texts, multiline=True).select(*[record[c].alias(c) for c in columns or column_names(texts)])


def scan_csv_with_preamble(spark: SparkSession, paths, columns, sep: str = ";",
                           min_text_cells: int = 3, total_prefixes=TOTAL_PREFIXES) -> DataFrame:
    """Ad-report CSV files with preamble, header somewhere below, totals and blanks.

    Per file the header is the first line with at least ``min_text_cells``
    non-empty, non-numeric cells. Lines below it become records keyed by the
    header's names; blank lines and total/adjustment lines are dropped.
    Every file is read once; quoted cells may hold the separator.
    """
    texts = _whole_files(spark, paths)
    records = report_records(texts, min_text_cells=min_text_cells, total_prefixes=total_prefixes, separator=sep)
    return records.select("path", "file", *[F.col("record")[c].alias(c) for c in columns])


def scan_zip_reports(spark: SparkSession, archives: DataFrame, member_glob: str, schema: T.StructType,
                     fmt: str = "json", options: dict | None = None) -> DataFrame:
    """JSON-lines or CSV members of many ZIP archives, with archive and member names.

    ``archives`` has the columns path and content. Members not matching ``member_glob`` are never unpacked. The
    others are spread over tasks one by one. CSV members have a header: their columns go by name, and what
    doesn't fit the schema's type is null.
    """
    texts = member_texts(archive_members(archives, fnmatch.translate(member_glob)))
    if fmt == "csv":
        record = F.col("record")
        columns = [F.when(record[f.name] != "", record[f.name]).try_cast(f.dataType).alias(f.name) for f in schema.fields]
        return report_records(texts).select("archive", "member", *columns)
    lines = texts.select("archive", "member", F.explode(F.split("value", "\r?\n")).alias("line")).where(F.trim("line") != "")
    return lines.select("archive", "member", F.from_json("line", schema, options).alias("r")).select("archive", "member", "r.*")


def attach_file_metadata(rows: DataFrame, file_col: str = "file_path", folder_pattern: str = r"_(\d+)/[^/]*$",
                         period_pattern: str = r"(\d{2}\.\d{2}\.\d{4})\s*[-–]\s*(\d{2}\.\d{2}\.\d{4})",
                         campaign_pattern: str = r"(\d+)_\d{2}\.\d{2}\.\d{4}-\d{2}\.\d{2}\.\d{4}",
                         first_cell_col: str | None = None) -> DataFrame:
    """Tenant, period and campaign id for every row, from its file's location.

    The tenant is the folder's numeric suffix (rows from other folders are
    dropped, as the loader skips them); the period comes from the first cell
    when given, else from the file name, and ``date`` is its start; the
    campaign id is the number before ``_<from>-<to>`` in the file name.
    Rows that carry no ``date`` of their own get the period start as date.
    """
    path = F.col(file_col)
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    tenant = F.regexp_extract(path, folder_pattern, 1)
    source = F.coalesce(F.col(first_cell_col), name) if first_cell_col else name
    start = F.regexp_extract(source, period_pattern, 1)
    end = F.regexp_extract(source, period_pattern, 2)
    out = rows.withColumns({
        "client_id": F.when(tenant != "", tenant),
        "period_start": F.try_to_date(F.when(start != "", start), "dd.MM.yyyy"),
        "period_end": F.try_to_date(F.when(end != "", end), "dd.MM.yyyy"),
        "campaign_id": F.when(F.regexp_extract(name, campaign_pattern, 1) != "",
                              F.regexp_extract(name, campaign_pattern, 1)).cast("bigint"),
    })
    if "date" not in rows.columns:
        out = out.withColumn("date", F.col("period_start"))
    out = out.withColumn("multi_day", F.coalesce(F.col("period_end") > F.col("period_start"), F.lit(False)))
    return out.filter(F.col("client_id").isNotNull())
