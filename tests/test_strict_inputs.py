"""Dates, requests and requested weeks that are almost right. All inputs are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.operators import requests, series, snapshots


def test_date_text_with_a_line_end_is_no_date(spark):
    rows = spark.createDataFrame([("2026-12-27",), ("2026-12-27\n",), (" 2026-12-27",), ("2026-02-30",)], "t string")
    assert [r[0] for r in rows.select(strict_date("t")).collect()] == [dt.date(2026, 12, 27), None, None, None]


def test_a_malformed_version_is_never_the_newest(spark):
    schema = "product_id string, snapshot_week string, period string, sales double"
    rows = [("a", "2026-12-27", "2026-12-20", 1.0), ("b", "2026-12-27\n", "2026-12-20", 2.0)]
    latest = snapshots.latest_snapshot(spark.createDataFrame(rows, schema)).collect()
    assert [r.product_id for r in latest] == ["a"]


def test_request_bodies(spark):
    day = '"startDate": "2026-12-27"'
    cases = [
        ('{"projectId": "p", %s}' % day, "ok"),
        (' \n\t{"projectId": "", %s}\n ' % day, "ok"),
        ("{'projectId': 'p', 'startDate': '2026-12-27'}", "input_incorrect"),
        ('{"projectId": "p", %s} and more' % day, "input_incorrect"),
        ('{"projectId": "p", "x": 1, "x": 2, %s}' % day, "ok"),
        ('{"projectId": null, "startDate": 20261227}', "bad_start_date"),
        ('{"projectId": 7, "startDate": "2026-12-27\\n"}', "bad_start_date"),
        ('{"projectId": "p"}', "missing_start_date"),
        ('["projectId"]', "input_incorrect"),
        ('{"projectId": "p", "startDate": NaN}', "input_incorrect"),
        (None, "input_incorrect"),
    ]
    rows = spark.createDataFrame([(k, dt.datetime(2026, 1, 1), body) for k, (body, _) in enumerate(cases)], "request_id long, received_at timestamp, body string")
    got = {r.request_id: r.status for r in requests.validate_requests(rows).collect()}
    assert got == {k: status for k, (_, status) in enumerate(cases)}


def test_a_weekday_request_changes_no_other_week(spark):
    days = [(dt.date(2026, 5, 31), 10.0), (dt.date(2026, 6, 28), 50.0), (dt.date(2026, 7, 5), 60.0)]
    latest = spark.createDataFrame([("a", d, v) for d, v in days], "product_id string, period date, sales double")
    sunday, wednesday = dt.date(2026, 6, 21), dt.date(2026, 6, 17)
    rows = series.product_weeks(latest, [wednesday, sunday], dt.date(2026, 7, 8)).collect()
    assert {r.period: r.anchor for r in rows} == {sunday: 40.0, wednesday: None}


def test_grid_weeks_are_sundays_whatever_is_requested(spark):
    latest = spark.createDataFrame([("a", dt.date(2026, 5, 31), 1.0), ("a", dt.date(2026, 7, 5), 2.0)], "product_id string, period date, sales double")
    built = series.weekly_series(latest, weeks=[dt.date(2026, 6, 10), dt.date(2026, 6, 23)])
    assert sorted(r.period for r in built.where(F.col("in_weeks")).collect()) == [dt.date(2026, 6, 14), dt.date(2026, 6, 21)]
