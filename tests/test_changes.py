"""What changed and when: export versions, buy-box leaders and late arrivals, worked by hand."""

from __future__ import annotations

import datetime as dt

from builders import buy_box, sales_export

from shelfwise.operators import buybox, snapshots
from shelfwise.params import ReportParams
from shelfwise.plans import runs
from shelfwise.sources import readers, report_table, schemas, storage

V1, V2, V3 = (dt.date(2025, 4, d) for d in (6, 13, 20))
P = dt.date(2025, 3, 30)


def test_history_has_a_row_for_each_unbroken_run(spark):
    rows = [("A", V1, P, 1), ("A", V1, P, 1), ("A", V2, P, 2), ("A", V3, P, 1), ("B", V1, P, 5), ("B", V2, P, 5), ("B", V3, P, 5)]
    rows += [(None, V2, None, None), (None, V3, None, None), ("C", V3, P, 0.0), ("C", V3, P, -0.0), ("C", V3, P, 4)]
    got = snapshots.version_history(snapshots.typed_sales(sales_export(spark, rows)))
    assert sorted(((r.product_id, r.sales, r.first_version, r.last_version) for r in got.collect()), key=str) == sorted(
        [("A", 1.0, V1, V1), ("A", 2.0, V2, V2), ("A", 1.0, V3, V3), ("B", 5.0, V1, V3), (None, None, V2, V3), ("C", 0.0, V3, V3), ("C", 4.0, V3, V3)],
        key=str,
    )


def test_every_version_is_restored_exactly(spark, sf0001):
    typed = snapshots.typed_sales(readers.read_sales_export(spark, sf0001))
    history = storage.staged(snapshots.version_history(typed), "test-history")
    versions = [r[0] for r in typed.select("snapshot_week").distinct().collect()]
    assert len(versions) >= 3
    for version in versions:
        want = typed.where(typed.snapshot_week == version).distinct().select("product_id", "snapshot_week", "period", "sales")
        got = snapshots.restored_version(history, version)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_takeovers_with_ties_gaps_and_odd_shares(spark):
    weeks = [dt.date(2025, 1, 5) + dt.timedelta(days=7 * k) for k in range(6)]
    rows = [
        ("A", " Zed ", weeks[0], 60), ("A", "amy", weeks[0], 40),
        ("A", "zed", weeks[1], 50), ("A", "Amy", weeks[1], 50),  # a tie: amy comes first
        ("A", "amy", weeks[2], None), ("A", "zed", weeks[2], float("nan")),  # no leader
        ("A", "AMY", weeks[3], 10), ("A", "amy", weeks[3], 10),
        ("A", None, weeks[4], 99), ("A", "zed", weeks[4], -1),
        ("B", "bob", weeks[0], 1), (None, "bob", weeks[1], 1),
    ]
    one, other = buy_box(spark, rows), buy_box(spark, [("A", "eve", weeks[2], 5)], marketplace="B")
    got = sorted(tuple(r) for r in buybox.takeovers(one.union(other).union(one)).collect())
    assert got == [
        ("A", "A", "Weekly", weeks[1], "amy", 50.0, weeks[0], "zed"),
        ("A", "A", "Weekly", weeks[4], "zed", -1.0, weeks[3], "amy"),
    ]


def test_refresh_touches_only_products_with_late_rows(spark):
    w0, w1, w2 = (dt.date(2025, 3, d) for d in (9, 16, 23))
    sales = sales_export(spark, [(p, V1, w, 100) for p in "ABC" for w in (w0, w1, w2)])
    on = lambda day: dt.datetime(2025, 3, day, 23, 59)
    seen = [
        ("A", "s1", w0, 50.0, on(10)), ("A", "s2", w0, 50.0, on(21)),  # s2 arrived after the run on the 20th
        ("B", "s1", w0, 50.0, on(20)),  # on the day of the run: not late
        ("C", "s1", w0, 10.0, on(10)), ("D", "s1", w0, 50.0, on(10)),  # C and D have no stored row; D no sales
        (None, "s1", w0, 50.0, on(30)),
        ("A", "s1", w1, 50.0, on(17)), ("A", "s1", w2, 50.0, on(30)),  # w2 isn't stored
    ]
    bb = spark.createDataFrame([(p, s, w, "N", "Weekly", x, t) for p, s, w, x, t in seen], schemas.BUY_BOX)
    bb = bb.union(spark.createDataFrame([("B", "s1", w0, "Other", "Weekly", 1.0, on(30))], schemas.BUY_BOX))
    old = lambda p, w, day: (p, "old", 1.0, w.isoformat(), 1.0, 1.0, 0.0, f"2025-03-{day}")
    stored = [old("A", w0, 13), old("A", w0, 20), old("B", w0, 20), old("B", w0, 20), old(None, w0, 20), old("Z", w0, 13), old("A", w1, 20)]
    path = storage.new_folder(spark, "test-refresh") + "/report"
    report_table.import_report_export(spark, spark.createDataFrame(stored, schemas.REPORT), path)
    params = ReportParams(w0, dt.date(2025, 4, 9), "N")
    rows = lambda: sorted(((r.period[-2:], r.product_id, r.seller_name, r.lost_sales) for r in report_table.read_report_table(spark, path).collect()), key=str)

    assert runs.refresh_late_arrivals(spark, sales, bb, path, params) == [w0]
    after = rows()
    assert after == sorted(
        [("09", "A", "s1", 50.0), ("09", "A", "s2", 50.0), ("09", "B", "old", 1.0), ("09", "B", "old", 1.0), ("09", "C", "s1", 10.0)]
        + [("09", "D", "s1", 50.0), ("09", None, "s1", 50.0), ("09", "Z", "old", 1.0), ("16", "A", "old", 1.0)],
        key=str,
    )
    assert runs.refresh_late_arrivals(spark, sales, bb, path, params) == [] and rows() == after
