"""Sources: catalog names, SQL text and the registered report table."""

from __future__ import annotations

from shelfwise.sources import readers, report_table, schemas, storage


def test_report_table_registers_in_the_catalog(spark, sf0001):
    path = storage.new_folder(spark, "test-catalog") + "/report"
    report_table.import_report_export(spark, readers.read_report_export(spark, sf0001), path)
    report_table.register_report_table(spark, "lost_sales_report_test", path)
    report_table.register_report_table(spark, "lost_sales_report_test", path)
    via_catalog = readers.read_source(spark, "lost_sales_report_test", schemas.REPORT)
    assert via_catalog.count() == report_table.read_report_table(spark, path).count()
    weeks = readers.query_source(
        spark,
        "SELECT count(DISTINCT period) AS n FROM lost_sales_report_test WHERE period >= :first",
        {"first": "2026-12-01"},
    ).collect()[0].n
    assert weeks >= 1
    spark.catalog.dropTempView("lost_sales_report_test")
