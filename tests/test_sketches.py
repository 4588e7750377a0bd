"""Approximate profiles against exact answers computed by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.plans.checks import approx_distinct_order_lines, approx_top_products
from tierline.plans.orders import approx_subtotal_quantiles
from tierline.operators.relational import current_orders
from tierline.operators.sketches import frequent_items


def test_approx_distinct_within_tolerance(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    exact = lines.agg(*[F.count_distinct(c).alias(c) for c in lines.columns]).first().asDict()
    got = {r.column: r.approx_distinct for r in approx_distinct_order_lines(spark, sf001).collect()}
    assert set(got) == set(lines.columns)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.15 * n, c


def test_approx_top_products_cover_heavy_hitters(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").where(F.col("ProductId").isNotNull())
    n = lines.count()
    exact = {r.ProductId: r["count"] for r in lines.groupBy("ProductId").count().collect()}
    got = approx_top_products(spark, sf001).collect()
    assert len(got) <= 10
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    ids = {r.ProductId for r in got}
    assert {p for p, c in exact.items() if c > 0.05 * n} <= ids
    for r in got:
        assert abs(r.approx_lines - exact[r.ProductId]) <= 0.01 * n
    ordered = [(-r.approx_lines, r.ProductId) for r in got]
    assert ordered == sorted(ordered)


def test_frequent_items_ties_by_smaller_value(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, 3, 3, 9]], "v BIGINT")
    got = [(r["rank"], r.item, r.estimate) for r in frequent_items(df, "v", 2).collect()]
    assert got == [(1, 3, 2), (2, 5, 2)]


def test_quantiles_rank_error(spark, sf001):
    cur = current_orders(spark.read.parquet(f"{sf001}/order_headers.parquet"), ["OrderDate", "SubTotal"])
    by_year = {}
    for r in cur.select(F.year("OrderDate").alias("y"), F.col("SubTotal").cast("double").alias("v")).collect():
        by_year.setdefault(r.y, []).append(r.v)
    for r in approx_subtotal_quantiles(spark, sf001).collect():
        values = sorted(by_year[r.order_year])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.order_year, q)
            assert any(abs(k - q * n) <= 0.01 * n + 1e-9 for k in ranks), (r.order_year, q)
