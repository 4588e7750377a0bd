"""Products bought together, with one product on most orders and a bulk order."""

from __future__ import annotations

import collections
import itertools
import random

from pyspark.sql import functions as F

from tierline.plans import orders
from tierline.plans.orders import bought_together


def test_equals_counting_all_pairs(spark):
    rng = random.Random(4)
    baskets = {o: {703 if rng.random() < 0.6 else 1, *rng.sample(range(40), rng.randrange(5))} for o in range(400)}
    baskets[1000] = set(range(300))  # a bulk order
    lines = [(o, p) for o, ps in baskets.items() for p in ps for _ in range(rng.randrange(1, 3))] + [(5, None), (5, None)]
    found = {(r["ProductId"], r["rank"]): (r["other_product_id"], r["orders"], round(r["share"], 9))
             for r in bought_together(spark.createDataFrame(lines, "SalesOrderId long, ProductId long"), 4).collect()}
    counts, alone = collections.defaultdict(collections.Counter), collections.Counter()
    for ps in baskets.values():
        alone.update(ps)
        for a, b in itertools.permutations(ps, 2):
            counts[a][b] += 1
    want = {(a, i): (b, n, round(n / alone[a], 9)) for a, others in counts.items()
            for i, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
    assert found == want


def test_tasks_are_dealt_out_by_pairs(spark, monkeypatch):
    monkeypatch.setattr(orders, "PAIRS_PER_TASK", 1000)
    baskets = spark.range(400).select(F.col("id").alias("SalesOrderId"), F.explode(F.sequence(F.lit(1), F.lit(10))).alias("ProductId"))
    tasks = [r["count"] for r in orders.product_pairs(baskets).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 400 * 45
    assert max(tasks) < 3000
