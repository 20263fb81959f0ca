"""The stored report table: create, append, keyed replace and in-place rewrites."""

from __future__ import annotations

import pytest

from shelfwise.operators import store
from shelfwise.sources import report_table, schemas, storage

W0, W1 = "2025-01-05", "2025-01-12"


def _rows(spark, keys):
    data = [(p, s, 50.0, w, 10.0, 5.0, 1.0, "2025-01-20") for p, s, w in keys]
    return spark.createDataFrame(data, schemas.REPORT)


def _table(spark, keys):
    path = storage.new_folder(spark, "test-table") + "/report"
    report_table.import_report_export(spark, _rows(spark, keys), path)
    return path


def _keys(spark, path):
    rows = report_table.read_report_table(spark, path).collect()
    return sorted(((r.product_id, r.seller_name, r.period) for r in rows), key=str)


def test_replace_is_by_week_and_product_not_by_seller(spark):
    path = _table(spark, [("A", "s1", W0), ("A", "s2", W0), ("B", "s1", W0), ("A", "s1", W1)])
    report_table.replace_report_keys(spark, _rows(spark, [("A", "s9", W0)]), path)
    assert _keys(spark, path) == sorted([("A", "s1", W1), ("A", "s9", W0), ("B", "s1", W0)], key=str)


def test_replace_crosses_weeks_and_products_of_the_batch(spark):
    path = _table(spark, [("A", "s1", W1)])
    report_table.replace_report_keys(spark, _rows(spark, [("A", "s1", W0), ("B", "s1", W1)]), path)
    assert _keys(spark, path) == sorted([("A", "s1", W0), ("B", "s1", W1)], key=str)


def test_replacing_twice_equals_once_and_null_keys_match(spark):
    path = _table(spark, [(None, "s1", W0), ("O'Brien", "s1", W0), ("C", "s1", W0)])
    batch = _rows(spark, [(None, "s2", W0), ("O'Brien", "s3", W0)])
    report_table.replace_report_keys(spark, batch, path)
    once = _keys(spark, path)
    report_table.replace_report_keys(spark, batch, path)
    assert _keys(spark, path) == once
    assert sorted(once, key=str) == sorted([(None, "s2", W0), ("C", "s1", W0), ("O'Brien", "s3", W0)], key=str)


def test_empty_batch_changes_nothing(spark):
    path = _table(spark, [("A", "s1", W0)])
    assert report_table.replace_report_keys(spark, _rows(spark, []), path) == 0
    assert _keys(spark, path) == [("A", "s1", W0)]


def test_create_if_absent_then_append_keeps_repeats(spark):
    path = storage.new_folder(spark, "test-create") + "/report"
    assert report_table.ensure_report_table(spark, path)
    assert report_table.read_report_table(spark, path).count() == 0
    batch = _rows(spark, [("A", "s1", W0)])
    report_table.append_report(spark, batch, path)
    report_table.append_report(spark, batch, path)
    df = report_table.read_report_table(spark, path)
    assert df.count() == 2 and df.schema == schemas.REPORT


def test_failed_batch_leaves_the_table_as_before(spark):
    from pyspark.sql import functions as F

    path = _table(spark, [("A", "s1", W0)])
    bad = _rows(spark, [("A", "s2", W0)]).withColumn(
        "anchor", F.raise_error(F.lit("made-up failure for the test")).cast("double")
    )
    with pytest.raises(Exception):
        report_table.replace_report_keys(spark, bad, path)
    assert _keys(spark, path) == [("A", "s1", W0)]


def test_null_key_migration_rewrites_only_text_nulls(spark):
    path = _table(spark, [("nan", "s1", W0), ("None", "s2", W0), ("NaN", "s3", W0), ("B", "s4", W1)])
    stored = report_table.read_report_table(spark, path)
    affected = stored.where(stored.product_id.isin(*store.TEXT_NULL_KEYS))
    assert report_table.rewrite_weeks(spark, path, affected, store.null_key_fix) == 1
    got = _keys(spark, path)
    assert got == sorted([(None, "s1", W0), (None, "s2", W0), ("NaN", "s3", W0), ("B", "s4", W1)], key=str)
    stored = report_table.read_report_table(spark, path)
    affected = stored.where(stored.product_id.isin(*store.TEXT_NULL_KEYS))
    assert report_table.rewrite_weeks(spark, path, affected, store.null_key_fix) == 0


def test_a_job_stopped_before_the_switch_leaves_the_table_readable(spark, monkeypatch):
    path = _table(spark, [("A", "s1", W0), ("B", "s1", W0), ("A", "s1", W1)])
    before = _keys(spark, path)

    def stop(*_):
        raise KeyboardInterrupt  # all new files are written by then

    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_text_once", stop)
        with pytest.raises(KeyboardInterrupt):
            report_table.replace_report_keys(spark, _rows(spark, [("A", "s2", W0), ("A", "s2", W1)]), path)
    assert _keys(spark, path) == before
    report_table.replace_report_keys(spark, _rows(spark, [("A", "s3", W0)]), path)
    assert _keys(spark, path) == [("A", "s1", W1), ("A", "s3", W0), ("B", "s1", W0)]


def test_earlier_versions_stay_and_a_late_writer_fails(spark):
    path = _table(spark, [("A", "s1", W0)])
    open_frame = report_table.read_report_table(spark, path)
    report_table.replace_report_keys(spark, _rows(spark, [("A", "s2", W0)]), path)
    assert report_table.read_report_table(spark, path, version=1).collect()[0].seller_name == "s1"
    assert open_frame.collect()[0].seller_name == "s1"  # its files are still there
    with pytest.raises(FileExistsError):
        report_table._publish(spark, path, 2, [])
    with pytest.raises(FileNotFoundError):
        report_table.read_report_table(spark, path, version=3)


def test_a_week_is_read_from_its_own_folder(spark):
    path = _table(spark, [("A", "s1", W0), ("A", "s1", W1)])
    plan = report_table.read_report_table(spark, path).where(f"period = '{W0}'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(period" in plan


def test_markets_never_remove_each_others_rows(spark):
    from itertools import permutations

    from pyspark.sql import functions as F

    from shelfwise.plans import weekly

    stored = _rows(spark, [("A", "old", W0), (None, "old", W0), ("B", "old", W0), ("A", "old", W1)])
    parts = {
        m: _rows(spark, [("A", m, W0), (None, m, W0)]).withColumns({"marketplace": F.lit(m[0]), "reporting_range": F.lit(m[1:])})
        for m in ("NW", "NM", "CW")
    }

    def after(*batches):
        path = storage.new_folder(spark, "test-markets") + "/report"
        weekly.import_single_market(spark, stored, path, "N", "W")
        for batch in batches:
            report_table.replace_market_keys(spark, batch, path)
        return sorted(map(tuple, report_table.read_report_table(spark, path, schemas.MARKET_REPORT).collect()), key=str)

    together = parts["NW"].unionByName(parts["NM"]).unionByName(parts["CW"])
    want = after(together)
    assert [(r[0] + r[1], r[2], r[3]) for r in want if r[3] == "old"] == [("NW", "A", "old"), ("NW", "B", "old")]
    assert len(want) == 8 and after(together, together) == want
    for order in list(permutations(parts))[::2]:
        assert after(*(parts[m] for m in order)) == want
