"""shelfwise: a Spark-native lost-sales engine for marketplace buy-box analytics.

Given weekly sales exports (every export restates the whole history) and weekly
buy-box observations (which seller won a product's default offer, and for what share
of the time), shelfwise estimates for one week how much of each product's sales each
winning seller took, and keeps a stored report table up to date so that re-runs
replace earlier results.

Layout:

- ``functions``: column-level helpers (strict dates, Sunday arithmetic, rounding).
- ``sources``: declared schemas, readers, the report table (create, append,
  keyed replace) and progress records for resumable jobs.
- ``operators``: DataFrame -> DataFrame building blocks (snapshots, weekly series,
  forecasts, buy-box selection, report assembly, stored-report analytics).
- ``plans``: end-to-end jobs composed from the operators.
- ``streaming``: Structured Streaming ingestion of the exports.
"""

from shelfwise.params import ReportParams

__all__ = ["ReportParams"]
