"""Connected components, duplicate pairs and contact flags against brute force."""

from __future__ import annotations

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tierline.operators.graph import connected_components, star_edges
from tierline.plans.identity import EMAIL_VALID, contacts, duplicate_candidates


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_long_chain_and_hub(spark):
    nodes = list(range(1, 201))
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1, i) for i in range(2, 40)]
    edges = chain + hub + [(170, 199)]
    want = union_find(nodes, edges)
    n_df = spark.createDataFrame([(n,) for n in nodes], "id BIGINT")
    e_df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r.id: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_components_random_graphs(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(1, 61))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randint(0, 70))]
    want = union_find(nodes, edges)
    n_df = spark.createDataFrame([(n,) for n in nodes], "id BIGINT")
    e_df = spark.createDataFrame(edges or [(1, 1)], "a BIGINT, b BIGINT")
    got = {r.id: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == want


def test_star_edges_are_linear(spark):
    members = spark.createDataFrame([(i, "hot") for i in range(1, 101)] + [(200, "cold")], "id BIGINT, g STRING")
    edges = star_edges(members, "id", "g").collect()
    assert len(edges) == 99
    assert {r.b for r in edges} == {1}


def test_duplicate_candidates_brute_force(spark):
    # Invented profiles: names, e-mails and phones with repeats and gaps.
    profiles = [
        (1, "ann lee", "a@x.com", "5550001"), (2, "ann lee", "a@x.com", "5550001"),
        (3, "ann lee", None, "5550001"), (4, "ann lee", "b@x.com", "123"), (5, "ann lee", "b@x.com", None),
        (6, "", "a@x.com", "5550001"), (7, "bo li", "a@x.com", "5550001"), (8, "bo li", None, "5550001"),
    ]
    df = spark.createDataFrame(profiles, "CustomerId BIGINT, name STRING, email STRING, phone_digits STRING")
    got = {(r.left_id, r.right_id): r.match_on for r in duplicate_candidates(df).collect()}
    want = {}
    for a in profiles:
        for b in profiles:
            if a[0] < b[0] and a[1] and a[1] == b[1]:
                p = a[3] is not None and a[3] == b[3] and len(a[3]) >= 7
                e = a[2] is not None and a[2] == b[2]
                if p or e:
                    want[(a[0], b[0])] = "both" if p and e else "phone" if p else "email"
    assert got == want


def test_contact_flags(spark):
    # Made-up contact values.
    rows = [(1, " A@B.CO ", "(555) 123-4567"), (2, "a@@b.co", "12"), (3, "a b@c.de", None), (4, None, ""),
            (5, "@b.co", "1234567890123456"), (6, "a@b.", "+1 555 0100"), (7, "a@.b.c", "x")]
    df = spark.createDataFrame(rows, "CustomerId BIGINT, EmailAddress STRING, Phone STRING")
    got = {r.CustomerId: (r.email, r.email_valid, r.phone_digits, r.phone_valid) for r in contacts(df).collect()}
    assert got[1] == ("a@b.co", True, "5551234567", True)
    assert got[2][1] is False and got[2][3] is False
    assert got[3][1] is False and got[3][2] is None and got[3][3] is None
    assert got[4] == (None, None, "", False)
    assert got[5][1] is False and got[5][3] is False
    assert got[6][1] is False
    assert got[7][1] is True
    assert EMAIL_VALID.startswith("^")


def _labelled_pairs(spark, source):
    from pyspark.sql import functions as F

    return spark.read.parquet(f"{source}/customer_pair_labels.parquet").select(
        F.least("LeftCustomerId", "RightCustomerId").alias("left_id"),
        F.greatest("LeftCustomerId", "RightCustomerId").alias("right_id"), "IsMatch").distinct()


def test_fuzzy_matching_on_reviewed_pairs(spark, sf001):
    from pyspark.sql import functions as F

    from tierline.plans.identity import fuzzy_customer_matching

    found = fuzzy_customer_matching(spark, sf001).select("left_id", "right_id", F.lit(1).alias("hit"))
    j = _labelled_pairs(spark, sf001).join(found, ["left_id", "right_id"], "left")
    stats = {r.IsMatch: (r.n, r.hits) for r in
             j.groupBy("IsMatch").agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits")).collect()}
    assert stats[1][1] / stats[1][0] >= 0.85
    assert stats[0][1] / stats[0][0] <= 0.05


def test_match_model_held_out_quality(spark, scratch):
    from pyspark.sql import functions as F

    from tierline.operators.matching import train_pair_model
    from tierline.plans.catalog import latest_customers

    # sf0.1 has about 250 held-out pairs; the smaller samples have too few for stable metrics.
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{source}/customer_pair_labels.parquet")
    _, metrics = train_pair_model(labels, latest_customers(spark, source), f"{scratch}/m", f"{scratch}/metrics")
    m = spark.read.parquet(f"{scratch}/metrics").first()
    assert m.pairs > 0
    assert m.auc >= 0.9 and m.precision >= 0.8 and m.recall >= 0.8
    assert metrics.where(F.col("auc") >= 0.9).count() == 1
