"""Independent DuckDB formulations of the jobs in :mod:`shelfwise.plans.jobs`.

Each constant is a complete DuckDB query over views named like the tables
(``sales_snapshots``, ``buy_box_observations``, ``report_store``,
``report_requests``), with the same parameters as ``jobs.CURRENT``. They are written
differently from the Spark plans on purpose (a materialised grid with as-of joins for
gap filling, a recursive CTE for the forecast, ``round_even`` for cents), so that a
test comparing the two checks the semantics and not the same code twice.
"""

from __future__ import annotations

WEEK = "DATE '2026-12-27'"
RUN_DATE = "DATE '2027-01-06'"
RUN_DATE_TEXT = "'2027-01-06'"

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _valid(c: str) -> str:
    return f"(regexp_full_match({c}, {_ISO}) AND try_cast({c} AS DATE) IS NOT NULL)"


# Typed sales rows, the newest version, and each product's weekly grid with filled
# values; shared by most sales queries below.
_TYPED = f"""
typed AS (
  SELECT product_id,
         try_cast(snapshot_week AS DATE) AS snapshot_week,
         try_cast(period AS DATE) AS period,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales
  FROM sales_snapshots
  WHERE {_valid('snapshot_week')} AND (period IS NULL OR {_valid('period')})
),
latest AS (
  SELECT * FROM typed WHERE snapshot_week = (SELECT max(snapshot_week) FROM typed)
)"""

_GRID = """
obs_rows AS (
  SELECT product_id, period, sales FROM latest
  WHERE product_id IS NOT NULL AND period IS NOT NULL
),
bounds AS (
  SELECT product_id, min(period) AS first_period, max(period) AS last_period
  FROM obs_rows GROUP BY product_id
),
grid_bounds AS (
  SELECT product_id,
         first_period + CAST((7 - isodow(first_period)) % 7 AS INTEGER) AS grid_start,
         last_period - CAST(isodow(last_period) % 7 AS INTEGER) AS grid_end
  FROM bounds
),
grid AS (
  SELECT product_id, CAST(unnest(generate_series(grid_start, grid_end, INTERVAL 7 DAY)) AS DATE) AS period
  FROM grid_bounds WHERE grid_start <= grid_end
),
sunday_obs AS (
  SELECT product_id, period, sales FROM obs_rows WHERE isodow(period) = 7
),
g AS (
  SELECT grid.product_id, grid.period, s.sales AS observed, s.product_id IS NOT NULL AS had_row
  FROM grid LEFT JOIN sunday_obs s ON grid.product_id = s.product_id AND grid.period = s.period
),
known AS (
  SELECT product_id, period AS kp, observed AS kv FROM g WHERE observed IS NOT NULL
),
filled AS (
  SELECT g.product_id, g.period, g.observed, g.had_row,
         CASE WHEN g.observed IS NOT NULL THEN g.observed
              WHEN k0.kp IS NULL THEN NULL
              WHEN k1.kp IS NULL THEN k0.kv
              ELSE k0.kv + (k1.kv - k0.kv) * CAST((g.period - k0.kp) // 7 AS DOUBLE)
                   / CAST((k1.kp - k0.kp) // 7 AS DOUBLE)
         END AS sales
  FROM g
  ASOF LEFT JOIN known k0 ON g.product_id = k0.product_id AND g.period >= k0.kp
  ASOF LEFT JOIN known k1 ON g.product_id = k1.product_id AND g.period <= k1.kp
)"""

def _forecast_for(run_date: str) -> str:
    return f"""
ends AS (
  SELECT product_id, max(period) AS grid_end FROM filled GROUP BY product_id
),
tails AS (
  SELECT f.product_id, e.grid_end,
         greatest(12, CASE WHEN {run_date} >= e.grid_end
                           THEN CAST(({run_date} - e.grid_end) // 7 AS INTEGER) + 1 ELSE 0 END) AS h,
         list(f.sales ORDER BY f.period) AS tail
  FROM filled f JOIN ends e ON f.product_id = e.product_id
  WHERE f.period > e.grid_end - 182
  GROUP BY f.product_id, e.grid_end
),
fc AS (
  SELECT product_id, grid_end, h, 0 AS step, tail AS vals, len(tail) AS n0 FROM tails
  UNION ALL
  SELECT product_id, grid_end, h, step + 1,
         list_append(vals,
           CASE WHEN list_count(list_slice(vals, greatest(len(vals) - 25, 1), len(vals)))
                     < len(list_slice(vals, greatest(len(vals) - 25, 1), len(vals)))
                THEN NULL
                ELSE list_sum(list_slice(vals, greatest(len(vals) - 25, 1), len(vals)))
                     / len(list_slice(vals, greatest(len(vals) - 25, 1), len(vals)))
           END),
         n0
  FROM fc WHERE step < h
),
forecast AS (
  SELECT product_id, CAST(grid_end + 7 * step AS DATE) AS period, vals[n0 + step] AS sales
  FROM fc WHERE step >= 1
)"""


_FORECAST = _forecast_for(RUN_DATE)

_ANCHORS = f"""
anchors AS (
  SELECT product_id, sales AS anchor,
         CASE WHEN observed IS NOT NULL THEN 'observed' ELSE 'interpolated' END AS anchor_source
  FROM filled WHERE period = {WEEK} AND sales IS NOT NULL
  UNION ALL
  SELECT product_id, sales, 'forecast' FROM forecast WHERE period = {WEEK} AND sales IS NOT NULL
),
coverage AS (
  SELECT product_id, count(period) AS weeks_available,
         CASE WHEN count(period) < 26 THEN 1 ELSE 0 END AS flag
  FROM latest WHERE product_id IS NOT NULL GROUP BY product_id
),
bb_week AS (
  SELECT product_id, seller_name, buy_box_percent, period FROM buy_box_observations
  WHERE marketplace = 'Northmart' AND reporting_range = 'Weekly' AND period = {WEEK}
),
joined AS (
  SELECT b.product_id, b.seller_name, b.buy_box_percent, b.period, a.anchor, a.anchor_source
  FROM bb_week b LEFT JOIN anchors a ON b.product_id = a.product_id
),
mean_anchor AS (
  SELECT avg(anchor) AS mean_anchor FROM joined
),
report AS (
  SELECT j.product_id, j.seller_name, j.buy_box_percent, strftime(j.period, '%Y-%m-%d') AS period,
         coalesce(j.anchor, m.mean_anchor) AS anchor,
         round_even(coalesce(j.anchor, m.mean_anchor) * (j.buy_box_percent / 100) * 100, 0) / 100
           AS lost_sales,
         CAST(c.flag AS DOUBLE) AS flag,
         {RUN_DATE_TEXT} AS report_run_date,
         coalesce(j.anchor_source, 'imputed') AS anchor_source
  FROM joined j CROSS JOIN mean_anchor m LEFT JOIN coverage c ON j.product_id = c.product_id
)"""

_REPORT_COLS = (
    "product_id, seller_name, buy_box_percent, period, anchor, lost_sales, flag, report_run_date"
)

NORMALIZE_SALES_SNAPSHOTS = f"WITH {_TYPED} SELECT * FROM typed"

SALES_QUARANTINE = f"""
SELECT product_id, snapshot_week, period, sales,
       CASE WHEN NOT coalesce({_valid('snapshot_week')}, false) THEN 'bad_snapshot_week'
            ELSE 'bad_period' END AS reason
FROM sales_snapshots
WHERE NOT coalesce({_valid('snapshot_week')}, false)
   OR (period IS NOT NULL AND NOT coalesce({_valid('period')}, false))
"""

NEWEST_SNAPSHOT_WEEK = f"WITH {_TYPED} SELECT max(snapshot_week) AS snapshot_week FROM typed"

LATEST_SNAPSHOT = f"WITH {_TYPED} SELECT * FROM latest"

PRODUCT_DATE_RANGE = f"""
WITH {_TYPED}, {_GRID.strip()}
SELECT b.product_id, b.first_period, b.last_period,
       CAST(CASE WHEN gb.grid_start <= gb.grid_end THEN (gb.grid_end - gb.grid_start) // 7 + 1 ELSE 0 END
            AS INTEGER) AS grid_weeks
FROM bounds b JOIN grid_bounds gb ON b.product_id = gb.product_id
"""

WEEKLY_GRID = f"WITH {_TYPED}, {_GRID.strip()} SELECT product_id, period, observed AS sales FROM g"

INTERPOLATE_GAPS = f"WITH {_TYPED}, {_GRID.strip()} SELECT product_id, period, sales FROM filled"

MISSING_WEEKS = f"""
WITH {_TYPED}, {_GRID.strip()}
SELECT product_id, period, had_row, sales AS filled_sales FROM filled WHERE observed IS NULL
"""

FORECAST_HORIZON = f"""
WITH {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}
SELECT product_id, grid_end AS last_period, CAST(h AS INTEGER) AS horizon FROM tails
"""

MOVING_AVERAGE_FORECAST = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}
SELECT product_id, period, sales, sales AS moving_average FROM forecast
"""

EXTENDED_SERIES = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}
SELECT product_id, period, sales, CAST(NULL AS DOUBLE) AS moving_average FROM filled
UNION ALL
SELECT product_id, period, sales, sales FROM forecast
ORDER BY product_id, period
"""

HISTORY_COVERAGE = f"""
WITH {_TYPED}
SELECT product_id, count(period) AS weeks_available,
       CAST(CASE WHEN count(period) < 26 THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM latest WHERE product_id IS NOT NULL GROUP BY product_id
"""

SALES_ANCHORS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT product_id, {WEEK} AS period, anchor FROM anchors
"""

LOST_SALES_REPORT = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT {_REPORT_COLS} FROM report
"""

REPORT_WITH_ANCHOR_SOURCE = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT {_REPORT_COLS}, anchor_source FROM report
"""

ANCHOR_SOURCE_BREAKDOWN = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT anchor_source, count(*) AS report_rows, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE flag = 0) AS flag_0, count(*) FILTER (WHERE flag = 1) AS flag_1,
       count(*) FILTER (WHERE flag IS NULL) AS flag_null,
       coalesce(sum(lost_sales), 0) AS lost_sales_total
FROM report GROUP BY anchor_source
"""

ANCHOR_JOIN = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT product_id, seller_name, buy_box_percent, period, anchor FROM joined
"""

PERIOD_MEAN_ANCHOR = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT period, avg(anchor) AS mean_anchor, count(anchor) AS rows_with_anchor
FROM joined GROUP BY period
"""

IMPUTE_ANCHORS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT j.product_id, j.seller_name, j.buy_box_percent, j.period,
       coalesce(j.anchor, m.mean_anchor) AS anchor, j.anchor IS NULL AS imputed
FROM joined j CROSS JOIN mean_anchor m
"""

LOST_SALES_AMOUNTS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT j.product_id, j.seller_name, j.buy_box_percent, j.period,
       coalesce(j.anchor, m.mean_anchor) AS anchor,
       round_even(coalesce(j.anchor, m.mean_anchor) * (j.buy_box_percent / 100) * 100, 0) / 100
         AS lost_sales
FROM joined j CROSS JOIN mean_anchor m
"""

COVERAGE_FLAG_JOIN = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}
SELECT j.product_id, j.seller_name, j.buy_box_percent, j.period,
       coalesce(j.anchor, m.mean_anchor) AS anchor,
       round_even(coalesce(j.anchor, m.mean_anchor) * (j.buy_box_percent / 100) * 100, 0) / 100
         AS lost_sales,
       CAST(c.flag AS DOUBLE) AS flag
FROM joined j CROSS JOIN mean_anchor m LEFT JOIN coverage c ON j.product_id = c.product_id
"""

REPORT_FORMAT = LOST_SALES_REPORT

WEEKLY_SALES_TOTALS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()},
parts AS (
  SELECT period, sales AS value, observed AS o, CASE WHEN observed IS NULL THEN sales END AS fi,
         CAST(NULL AS DOUBLE) AS fo
  FROM filled
  UNION ALL
  SELECT period, sales, NULL, NULL, sales FROM forecast
)
SELECT period, count(value) AS products, coalesce(sum(o), 0) AS observed_total,
       coalesce(sum(fi), 0) AS filled_total, coalesce(sum(fo), 0) AS forecast_total
FROM parts GROUP BY period
"""

NON_SUNDAY_ROWS = f"""
WITH {_TYPED}, {_GRID.strip()}
SELECT r.product_id, r.period, r.sales, CAST(isodow(r.period) AS INTEGER) AS weekday,
       (r.period = b.first_period OR r.period = b.last_period) AS sets_bound
FROM obs_rows r JOIN bounds b ON r.product_id = b.product_id
WHERE isodow(r.period) <> 7
"""

DUPLICATE_PERIOD_CHECK = f"""
WITH {_TYPED}
SELECT snapshot_week, product_id, period, count(*) AS copies,
       count(DISTINCT sales) + max(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       snapshot_week = (SELECT max(snapshot_week) FROM typed) AS is_newest
FROM typed WHERE product_id IS NOT NULL AND period IS NOT NULL
GROUP BY snapshot_week, product_id, period HAVING count(*) >= 2
"""

SNAPSHOT_REVISIONS = f"""
WITH {_TYPED},
versions AS (SELECT DISTINCT snapshot_week FROM typed),
newest AS (SELECT max(snapshot_week) AS v FROM versions),
previous AS (SELECT max(snapshot_week) AS v FROM versions WHERE snapshot_week < (SELECT v FROM newest)),
n AS (SELECT DISTINCT product_id, period, sales FROM typed
      WHERE snapshot_week = (SELECT v FROM newest) AND product_id IS NOT NULL AND period IS NOT NULL),
p AS (SELECT DISTINCT product_id, period, sales FROM typed
      WHERE snapshot_week = (SELECT v FROM previous) AND product_id IS NOT NULL AND period IS NOT NULL)
SELECT p.product_id, p.period, p.sales AS previous_sales, n.sales AS newest_sales, 'changed' AS status
FROM p JOIN n ON p.product_id = n.product_id AND p.period = n.period
WHERE p.sales IS DISTINCT FROM n.sales
UNION ALL
SELECT n.product_id, n.period, NULL, n.sales, 'added' FROM n
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = n.product_id AND p.period = n.period)
UNION ALL
SELECT p.product_id, p.period, p.sales, NULL, 'removed' FROM p
WHERE NOT EXISTS (SELECT 1 FROM n WHERE p.product_id = n.product_id AND p.period = n.period)
"""

SNAPSHOT_SUMMARY = f"""
WITH {_TYPED},
q AS (
  SELECT snapshot_week AS version_text, count(*) AS quarantined FROM sales_snapshots
  WHERE NOT coalesce({_valid('snapshot_week')}, false)
     OR (period IS NOT NULL AND NOT coalesce({_valid('period')}, false))
  GROUP BY snapshot_week
)
SELECT t.snapshot_week, count(*) AS report_rows, count(DISTINCT t.product_id) AS products,
       min(t.period) AS first_period, max(t.period) AS last_period,
       count(*) FILTER (WHERE t.sales IS NULL) AS null_sales,
       coalesce(max(q.quarantined), 0) AS quarantined
FROM typed t LEFT JOIN q ON strftime(t.snapshot_week, '%Y-%m-%d') = q.version_text
GROUP BY t.snapshot_week
"""

PRODUCTS_DROPPED_FROM_LATEST = f"""
WITH {_TYPED},
newest AS (SELECT max(snapshot_week) AS v FROM typed),
older AS (
  SELECT product_id, max(snapshot_week) AS last_version FROM typed
  WHERE product_id IS NOT NULL GROUP BY product_id
  HAVING max(CASE WHEN snapshot_week = (SELECT v FROM newest) THEN 1 ELSE 0 END) = 0
)
SELECT o.product_id, o.last_version, max(t.period) AS last_period
FROM older o JOIN typed t ON t.product_id = o.product_id AND t.snapshot_week = o.last_version
GROUP BY o.product_id, o.last_version
"""

BUY_BOX_MARKET_SCAN = """
SELECT product_id, seller_name, buy_box_percent, period FROM buy_box_observations
WHERE marketplace = 'Northmart' AND reporting_range = 'Weekly'
"""

BUY_BOX_WEEK = f"""
SELECT product_id, seller_name, buy_box_percent, period FROM buy_box_observations
WHERE marketplace = 'Northmart' AND reporting_range = 'Weekly' AND period = {WEEK}
"""

BUY_BOX_SHARE_TOTALS = """
SELECT product_id, period, marketplace, reporting_range, count(*) AS observations,
       count(DISTINCT seller_name) AS sellers, sum(buy_box_percent) AS share_total,
       count(*) FILTER (WHERE buy_box_percent IS NULL) AS null_shares
FROM buy_box_observations GROUP BY product_id, period, marketplace, reporting_range
"""

BUY_BOX_REPEATED_ROWS = """
SELECT product_id, seller_name, period, marketplace, reporting_range, buy_box_percent, loaded_at,
       count(*) AS copies
FROM buy_box_observations
GROUP BY product_id, seller_name, period, marketplace, reporting_range, buy_box_percent, loaded_at
HAVING count(*) >= 2
"""

SELLER_WEEKLY_LOST_SALES = """
SELECT seller_name, period, count(*) AS report_rows, count(DISTINCT product_id) AS products,
       sum(lost_sales) AS lost_sales_total
FROM report_store GROUP BY seller_name, period
"""

TOP_SELLERS_BY_LOST_SALES = """
WITH t AS (
  SELECT seller_name, period, sum(lost_sales) AS lost_sales_total
  FROM report_store GROUP BY seller_name, period
),
r AS (
  SELECT period, seller_name, lost_sales_total,
         row_number() OVER (PARTITION BY period
                            ORDER BY round_even(lost_sales_total * 100, 0) DESC, seller_name ASC) AS rk
  FROM t WHERE seller_name IS NOT NULL AND lost_sales_total IS NOT NULL
)
SELECT period, CAST(rk AS INTEGER) AS seller_rank, seller_name, lost_sales_total FROM r WHERE rk <= 10
"""

PRODUCT_LOST_SALES_TOTALS = """
SELECT product_id, period, count(*) AS report_rows, sum(buy_box_percent) AS share_total,
       sum(lost_sales) AS lost_sales_total
FROM report_store GROUP BY product_id, period
"""

LOST_SALES_WEEK_OVER_WEEK = """
WITH t AS (
  SELECT seller_name, period, sum(lost_sales) AS lost_sales_total
  FROM report_store WHERE seller_name IS NOT NULL GROUP BY seller_name, period
)
SELECT cur.seller_name, cur.period, cur.lost_sales_total, prev.lost_sales_total AS previous_total,
       cur.lost_sales_total - prev.lost_sales_total AS change
FROM t cur LEFT JOIN t prev
  ON cur.seller_name = prev.seller_name
 AND try_cast(prev.period AS DATE) = try_cast(cur.period AS DATE) - 7
"""

MART_RUN_SUMMARY = """
SELECT period, count(*) AS report_rows, count(DISTINCT product_id) AS products,
       count(DISTINCT report_run_date) AS runs, max(report_run_date) AS last_run_date,
       sum(lost_sales) AS lost_sales_total
FROM report_store GROUP BY period
"""

MART_REPEATED_ROWS = """
SELECT product_id, seller_name, buy_box_percent, period, anchor, lost_sales, flag, report_run_date,
       count(*) AS copies
FROM report_store
GROUP BY product_id, seller_name, buy_box_percent, period, anchor, lost_sales, flag, report_run_date
HAVING count(*) >= 2
"""

MART_NULL_KEY_MIGRATION = f"""
SELECT CASE WHEN product_id IN ('nan', 'None') THEN NULL ELSE product_id END AS product_id,
       seller_name, buy_box_percent, period, anchor, lost_sales, flag, report_run_date
FROM report_store
"""

_BATCH = f"""
batch AS (SELECT {_REPORT_COLS} FROM report),
batch_periods AS (SELECT DISTINCT period FROM batch),
batch_products AS (SELECT DISTINCT product_id FROM batch)"""

BATCH_KEYS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}, {_BATCH.strip()}
SELECT p.period, q.product_id FROM batch_periods p CROSS JOIN batch_products q
"""

_SURVIVORS = """
survivors AS (
  SELECT s.* FROM report_store s
  WHERE NOT (s.period IN (SELECT period FROM batch_periods)
             AND EXISTS (SELECT 1 FROM batch_products q WHERE q.product_id IS NOT DISTINCT FROM s.product_id))
)"""

MART_SURVIVORS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}, {_BATCH.strip()},
{_SURVIVORS.strip()}
SELECT * FROM survivors
"""

MART_KEYED_REPLACE = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}, {_BATCH.strip()},
{_SURVIVORS.strip()}
SELECT * FROM survivors UNION ALL SELECT * FROM batch
"""

WEEKLY_LOST_SALES_RUN = MART_KEYED_REPLACE

MART_CREATE_APPEND = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}, {_BATCH.strip()}
SELECT * FROM report_store UNION ALL SELECT * FROM batch
"""

MART_RUN_DIFF = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()}, {_BATCH.strip()},
s AS (SELECT product_id, count(*) AS n, sum(lost_sales) AS total FROM report_store
      WHERE period = '2026-12-27' GROUP BY product_id),
b AS (SELECT product_id, count(*) AS n, sum(lost_sales) AS total FROM batch GROUP BY product_id)
SELECT coalesce(s.product_id, b.product_id) AS product_id,
       coalesce(s.n, 0) AS stored_rows, coalesce(b.n, 0) AS batch_rows,
       s.total AS stored_lost_sales, b.total AS batch_lost_sales,
       CASE WHEN s.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'kept' ELSE 'replaced' END AS status
FROM s FULL OUTER JOIN b ON s.product_id IS NOT DISTINCT FROM b.product_id
"""


def _weekly_reports(targets: str) -> str:
    """CTEs ``targets`` (column ``week``) through ``report_m``: the report of every
    target week, each with its own imputation mean, all with the same run date."""
    return f"""
targets AS ({targets}),
anchors_m AS (
  SELECT f.product_id, f.period, f.sales AS anchor FROM filled f JOIN targets t ON f.period = t.week
  WHERE f.sales IS NOT NULL
  UNION ALL
  SELECT fc.product_id, fc.period, fc.sales FROM forecast fc JOIN targets t ON fc.period = t.week
  WHERE fc.sales IS NOT NULL
),
coverage_m AS (
  SELECT product_id, CASE WHEN count(period) < 26 THEN 1 ELSE 0 END AS flag
  FROM latest WHERE product_id IS NOT NULL GROUP BY product_id
),
bb_m AS (
  SELECT b.product_id, b.seller_name, b.buy_box_percent, b.period
  FROM buy_box_observations b JOIN targets t ON b.period = t.week
  WHERE b.marketplace = 'Northmart' AND b.reporting_range = 'Weekly'
),
joined_m AS (
  SELECT b.*, a.anchor FROM bb_m b
  LEFT JOIN anchors_m a ON b.product_id = a.product_id AND b.period = a.period
),
means_m AS (SELECT period, avg(anchor) AS mean_anchor FROM joined_m GROUP BY period),
report_m AS (
  SELECT j.product_id, j.seller_name, j.buy_box_percent, strftime(j.period, '%Y-%m-%d') AS period,
         coalesce(j.anchor, m.mean_anchor) AS anchor,
         round_even(coalesce(j.anchor, m.mean_anchor) * (j.buy_box_percent / 100) * 100, 0) / 100
           AS lost_sales,
         CAST(c.flag AS DOUBLE) AS flag, {RUN_DATE_TEXT} AS report_run_date
  FROM joined_m j LEFT JOIN means_m m ON j.period = m.period
  LEFT JOIN coverage_m c ON j.product_id = c.product_id
),
merged_m AS (
  SELECT s.* FROM report_store s
  WHERE NOT EXISTS (
    SELECT 1 FROM report_m r
    WHERE r.period = s.period AND r.product_id IS NOT DISTINCT FROM s.product_id)
  UNION ALL
  SELECT * FROM report_m
)"""


MULTI_WEEK_REPORT = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()},
{_weekly_reports("SELECT CAST(unnest(generate_series(DATE '2026-10-04', DATE '2027-01-03', INTERVAL 7 DAY)) AS DATE) AS week").strip()}
SELECT * FROM report_m
"""

MART_BACKFILL_WEEKS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()},
{_weekly_reports("SELECT DISTINCT try_cast(period AS DATE) AS week FROM report_store").strip()}
SELECT * FROM merged_m
"""

_REQUEST_CHECKS = f"""
req AS (
  SELECT request_id, received_at, trim(body) AS b FROM report_requests
),
req_parsed AS (
  SELECT request_id, received_at, b,
         CASE WHEN b IS NOT NULL AND json_valid(b) AND json_type(b) = 'OBJECT' THEN json_keys(b) END AS keys
  FROM req
),
req_checked AS (
  SELECT request_id, received_at, b, keys,
         CASE WHEN keys IS NULL OR NOT list_contains(keys, 'projectId') THEN 'input_incorrect'
              WHEN NOT list_contains(keys, 'startDate') THEN 'missing_start_date'
              WHEN json_type(b, '$.startDate') <> 'VARCHAR'
                   OR NOT {_valid("json_extract_string(b, '$.startDate')")} THEN 'bad_start_date'
              ELSE 'ok' END AS status
  FROM req_parsed
),
requests_checked AS (
  SELECT request_id, received_at,
         CASE WHEN status <> 'input_incorrect' AND json_type(b, '$.projectId') = 'VARCHAR'
              THEN json_extract_string(b, '$.projectId') END AS project_id,
         CASE WHEN status = 'ok' THEN try_cast(json_extract_string(b, '$.startDate') AS DATE) END
           AS start_date,
         status
  FROM req_checked
)"""

REQUEST_VALIDATION = f"WITH {_REQUEST_CHECKS.strip()} SELECT * FROM requests_checked"

REQUEST_DRIVEN_RUNS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_REQUEST_CHECKS.strip()},
{_weekly_reports("SELECT DISTINCT start_date AS week FROM requests_checked WHERE status = 'ok'").strip()}
SELECT * FROM merged_m
"""

ALL_MARKETS_REPORT = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()},
bb_all AS (
  SELECT marketplace, reporting_range, product_id, seller_name, buy_box_percent, period
  FROM buy_box_observations WHERE period = {WEEK}
),
joined_all AS (
  SELECT b.*, a.anchor FROM bb_all b LEFT JOIN anchors a ON b.product_id = a.product_id
),
means_all AS (
  SELECT marketplace, reporting_range, avg(anchor) AS mean_anchor FROM joined_all
  GROUP BY marketplace, reporting_range
)
SELECT j.marketplace, j.reporting_range, j.product_id, j.seller_name, j.buy_box_percent,
       strftime(j.period, '%Y-%m-%d') AS period, coalesce(j.anchor, m.mean_anchor) AS anchor,
       round_even(coalesce(j.anchor, m.mean_anchor) * (j.buy_box_percent / 100) * 100, 0) / 100
         AS lost_sales,
       CAST(c.flag AS DOUBLE) AS flag, {RUN_DATE_TEXT} AS report_run_date
FROM joined_all j
JOIN means_all m ON j.marketplace = m.marketplace AND j.reporting_range = m.reporting_range
LEFT JOIN coverage c ON j.product_id = c.product_id
"""

SELLER_NAME_VARIANTS = r"""
WITH names AS (
  SELECT seller_name, count(*) AS observations,
         lower(regexp_replace(seller_name, '^\s+|\s+$', '', 'g')) AS folded_name
  FROM buy_box_observations WHERE seller_name IS NOT NULL GROUP BY seller_name
),
v AS (SELECT folded_name, count(*) AS variants FROM names GROUP BY folded_name)
SELECT n.seller_name, n.folded_name, n.observations, v.variants
FROM names n JOIN v ON n.folded_name = v.folded_name WHERE v.variants >= 2
"""

UNMATCHED_BUY_BOX_PRODUCTS = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()}, {_ANCHORS.strip()},
wanted AS (SELECT product_id, count(*) AS observations FROM bb_week GROUP BY product_id),
missing AS (
  SELECT w.* FROM wanted w
  WHERE w.product_id IS NULL OR w.product_id NOT IN (SELECT product_id FROM anchors)
),
products AS (SELECT DISTINCT product_id FROM latest WHERE product_id IS NOT NULL),
horizons AS (SELECT product_id, grid_end, h FROM tails)
SELECT m.product_id, m.observations,
       CASE WHEN m.product_id IS NULL THEN 'null_key'
            WHEN m.product_id NOT IN (SELECT product_id FROM products) THEN 'no_sales_rows'
            WHEN gb.product_id IS NULL OR gb.grid_start > gb.grid_end THEN 'no_sunday'
            WHEN gb.grid_start > {WEEK} THEN 'starts_after_week'
            WHEN {WEEK} > gb.grid_end + 7 * hz.h THEN 'beyond_horizon'
            ELSE 'null_value' END AS reason,
       coalesce(regexp_replace(m.product_id, '^\\s+|\\s+$', '', 'g') IN (SELECT product_id FROM products), false)
         AS matches_after_trim
FROM missing m
LEFT JOIN grid_bounds gb ON m.product_id = gb.product_id
LEFT JOIN horizons hz ON m.product_id = hz.product_id
"""


STREAM_SALES_SNAPSHOT_INGEST = NORMALIZE_SALES_SNAPSHOTS

STREAM_BUY_BOX_INGEST = "SELECT * FROM buy_box_observations"

STREAM_BUY_BOX_WEEK_COUNTS = """
SELECT period, marketplace, reporting_range, count(*) AS observations,
       count(DISTINCT product_id) AS products, max(loaded_at) AS last_loaded_at
FROM buy_box_observations GROUP BY period, marketplace, reporting_range
"""

INTERPOLATE_GAPS_STACKED = f"""
WITH {_TYPED}, {_GRID.strip()},
stacked AS (
  SELECT product_id, period, observed, row_number() OVER (ORDER BY product_id, period) AS rn FROM g
),
stacked_known AS (SELECT rn AS kr, observed AS kv FROM stacked WHERE observed IS NOT NULL)
SELECT s.product_id, s.period,
       CASE WHEN s.observed IS NOT NULL THEN s.observed
            WHEN k0.kr IS NULL THEN NULL
            WHEN k1.kr IS NULL THEN k0.kv
            ELSE k0.kv + (k1.kv - k0.kv) * CAST(s.rn - k0.kr AS DOUBLE) / CAST(k1.kr - k0.kr AS DOUBLE)
       END AS sales
FROM stacked s
ASOF LEFT JOIN stacked_known k0 ON s.rn >= k0.kr
ASOF LEFT JOIN stacked_known k1 ON s.rn <= k1.kr
"""

_BACKTEST_CTES = f"""
WITH RECURSIVE typed AS (
  SELECT product_id,
         try_cast(snapshot_week AS DATE) AS snapshot_week,
         try_cast(period AS DATE) AS period,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales
  FROM sales_snapshots
  WHERE {_valid('snapshot_week')} AND (period IS NULL OR {_valid('period')})
),
older AS (
  SELECT DISTINCT product_id, period, sales FROM typed WHERE snapshot_week = DATE '2026-12-20'
),
conflicting AS (
  SELECT DISTINCT product_id FROM older
  WHERE product_id IS NOT NULL AND period IS NOT NULL
  GROUP BY product_id, period HAVING count(*) > 1
),
latest AS (
  SELECT * FROM older WHERE product_id NOT IN (SELECT product_id FROM conflicting)
),
{_GRID.strip()},
{_forecast_for("DATE '2026-12-23'").strip()},
actual AS (
  SELECT product_id, period, sales FROM typed
  WHERE snapshot_week = (SELECT max(snapshot_week) FROM typed)
    AND product_id IS NOT NULL AND isodow(period) = 7 AND sales IS NOT NULL
)
"""

FORECAST_BACKTEST = f"""{_BACKTEST_CTES}SELECT f.product_id, count(*) AS weeks_compared, avg(abs(f.sales - a.sales)) AS mae,
       avg(f.sales - a.sales) AS bias
FROM forecast f JOIN actual a ON f.product_id = a.product_id AND f.period = a.period
WHERE f.sales IS NOT NULL
GROUP BY f.product_id
"""

FORECAST_ERROR_BY_HORIZON = f"""{_BACKTEST_CTES}SELECT CAST((f.period - e.grid_end) // 7 AS INTEGER) AS weeks_ahead, count(*) AS pairs,
       count(DISTINCT f.product_id) AS products, avg(abs(f.sales - a.sales)) AS mae,
       avg(f.sales - a.sales) AS bias
FROM forecast f JOIN ends e ON f.product_id = e.product_id
JOIN actual a ON f.product_id = a.product_id AND f.period = a.period
WHERE f.sales IS NOT NULL
GROUP BY 1
"""

SHARE_OUTLIERS = """
WITH t AS (
  SELECT product_id, period, marketplace, reporting_range, count(*) AS observations,
         count(DISTINCT seller_name) AS sellers, sum(buy_box_percent) AS share_total,
         count(*) FILTER (WHERE buy_box_percent IS NULL) AS null_shares
  FROM buy_box_observations WHERE product_id IS NOT NULL
  GROUP BY product_id, period, marketplace, reporting_range
)
SELECT *, share_total - 100 AS deviation FROM t
WHERE abs(share_total - 100) > 5 OR null_shares > 0 OR share_total IS NULL
"""

STORED_VS_RECOMPUTED = f"""
WITH RECURSIVE {_TYPED}, {_GRID.strip()}, {_FORECAST.strip()},
{_weekly_reports("SELECT DISTINCT try_cast(period AS DATE) AS week FROM report_store").strip()},
s AS (SELECT period, count(*) AS n, sum(lost_sales) AS total FROM report_store GROUP BY period),
r AS (SELECT period, count(*) AS n, sum(lost_sales) AS total FROM merged_m GROUP BY period)
SELECT coalesce(s.period, r.period) AS period, coalesce(s.n, 0) AS stored_rows,
       coalesce(r.n, 0) AS recomputed_rows, s.total AS stored_lost_sales,
       r.total AS recomputed_lost_sales, r.total - s.total AS change
FROM s FULL OUTER JOIN r ON s.period = r.period
"""
