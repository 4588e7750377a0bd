"""Joins on a key that owns a large share of the rows are split over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierline.operators.graph import connected_components, star_edges
from tierline.plans import identity, orders

# Low limits, so that the small tables of a test count as skewed.
LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500b",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture()
def low_limits(spark):
    before = {k: spark.conf.get(k, None) for k in LIMITS}
    for k, v in LIMITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def split_joins(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("skew=true")


@pytest.mark.parametrize("job", [orders.customer_order_enrichment, orders.order_sales_fact_frame],
                         ids=lambda job: job.__name__)
def test_hot_customer_is_split(spark, sf001, low_limits, job):
    assert split_joins(job(spark, sf001)) >= 1


def test_hot_group_is_split_among_star_edges(spark, low_limits):
    rows = spark.range(0, 60_000, 1, 12).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("g"))
    edges = star_edges(rows, "id", "g")
    assert split_joins(edges) == 1
    assert edges.count() == 19_999


def test_large_cluster_is_split(spark, low_limits):
    # Made-up profiles: a third of the customers share one e-mail address.
    ids = spark.range(0, 30_000, 1, 12).select(F.col("id").alias("CustomerId"))
    shared = F.when(F.col("CustomerId") % 3 == 0, "all@example.com")
    profiles = ids.select("CustomerId", shared.alias("email"), F.lit("").alias("phone_digits"))
    clusters = identity.identity_clusters(profiles)
    assert split_joins(clusters) >= 1
    assert clusters.where("cluster_size = 10000").count() == 10_000


def test_components_of_a_hot_star(spark, low_limits):
    edges = spark.range(1, 5_000).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    groups = connected_components(spark.range(0, 5_001), edges)
    assert groups.groupBy("component").count().orderBy("component").collect() == [(0, 5_000), (5_000, 1)]
