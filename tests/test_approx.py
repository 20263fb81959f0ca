"""Approximate dashboard queries against their exact counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.sources import readers


def test_product_reach_is_within_five_percent(spark, data_root):
    sf01 = f"{data_root}/sf0.1"
    approx = jobs.approx_seller_product_reach(spark, sf01)
    bb = readers.read_buy_box(spark, sf01)
    exact = (
        bb.where(F.col("seller_name").isNotNull())
        .groupBy("seller_name", "period")
        .agg(F.countDistinct("product_id").alias("exact"))
    )
    joined = exact.join(approx, ["seller_name", "period"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("products_estimate").isNull()).count() == 0
    worst = joined.select(
        F.max(F.abs(F.col("products_estimate") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1)))
    ).collect()[0][0]
    assert worst <= 0.05


def test_quantiles_rank_within_one_percent(spark, sf001):
    store = readers.read_report_export(spark, sf001).where(F.col("lost_sales").isNotNull())
    got = {r.period: r for r in jobs.approx_lost_sales_quantiles(spark, sf001).collect()}
    values = {}
    for r in store.select("period", "lost_sales").collect():
        values.setdefault(r.period, []).append(r.lost_sales)
    assert set(got) == set(values)
    for period, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[period], field)
            # Some rank of this value, over n, must lie within 0.01 of q.
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert lo <= hi, (period, field)  # the value occurs in the week
            assert any(abs(k / n - q) <= 0.01 for k in range(lo, hi + 1)), (period, field)
