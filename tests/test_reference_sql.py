"""Every job that has reference SQL must return the same rows as that SQL."""

import importlib

import pytest

from tests.compare import diff, duck, duck_rows, normalised, same_rows, spark_rows
from vitrina.plans.reference_sql import reference_queries

# Detectors whose default thresholds flag nothing in the sample tables; their
# logic is covered by hand-built cases in test_detectors.py.
THRESHOLD_BOUND = {"ad_ratio_spikes", "low_stock"}

JOB_MODULES = ("facts_jobs", "stock_jobs", "ledger_jobs", "report_jobs", "ingest_jobs", "settlement_jobs")


def job(name):
    for mod in JOB_MODULES:
        m = importlib.import_module(f"vitrina.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = job(name)(spark, path)
    con = duck(path)
    sql = reference_queries()[name]
    columns = [c for c in df.columns if c in con.sql(sql).columns]
    got = normalised(spark_rows(df, columns))
    want = normalised(duck_rows(con, sql, columns))
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}\n{diff(got, want)}"
    assert same_rows(got, want), f"{name}\n{diff(got, want)}"


def test_reference_sql_is_not_empty(data_root):
    """Two empty results prove nothing: each query must return rows on some data set."""
    small, large = duck(f"{data_root}/sf0.01"), duck(f"{data_root}/sf0.1")
    empty = [n for n, q in reference_queries().items()
             if n not in THRESHOLD_BOUND and not small.sql(q).fetchall() and not large.sql(q).fetchall()]
    assert not empty, f"reference queries returning no rows: {empty}"
