"""vitrina: marketplace-seller analytics as Spark DataFrame jobs.

The package turns a seller's raw marketplace inputs (channel facts, an accrual
ledger, own-warehouse stock changes, landed API pages and report files) into
clean keyed tables, stock and sales marts, detectors and period reports.

Layout:

* ``functions``  - column-level helpers (cleaning text numbers, dates, ISO weeks).
* ``sources``    - readers for landed JSON pages, CSV reports, archives, workbooks.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - whole jobs that read a table folder and return a result.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session", "catalog"]
