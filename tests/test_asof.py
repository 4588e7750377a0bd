"""Point-in-time joins against a plain search, and on a key with very many versions and events."""

from __future__ import annotations

import datetime as dt
import random

from tierline.operators.asof import latest_version_at

EVENTS, VERSIONS = "k long, t timestamp_ntz, e long", "k long, since timestamp_ntz, n int, value string"


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    day = lambda: rng.choice([None, *[dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(400), hours=rng.randrange(3)) for _ in range(9)]])
    versions = [(rng.choice([1, 1, 2, 3, None]), day(), i, f"v{i}") for i in range(120)]
    events = [(rng.choice([1, 1, 2, 4, None]), day(), i) for i in range(300)]
    found = latest_version_at(spark.createDataFrame(events, EVENTS), spark.createDataFrame(versions, VERSIONS), "k", "t", "since", ["n"])
    want = set()
    for k, t, e in events:
        valid = [(since or dt.datetime.min, n, v) for key, since, n, v in versions
                 if t is not None and k is not None and key == k and (since is None or since <= t)]
        want.add((k, t, e, max(valid)[2] if valid else None))
    assert {(r["k"], r["t"], r["e"], r["version"] and r["version"]["value"]) for r in found.collect()} == want
    assert found.count() == len(events)


def test_many_versions_and_events_of_one_key_are_never_paired(spark):
    rows = spark.range(10_000)
    at = "timestampadd(HOUR, id, TIMESTAMP_NTZ'2020-01-01 00:00:00')"
    versions = rows.selectExpr("1L AS k", f"{at} AS since", "CAST(id AS INT) AS n", "'x' AS value")
    events = rows.selectExpr("1L AS k", f"timestampadd(MINUTE, 30, {at}) AS t", "id AS e")
    found = latest_version_at(events, versions, "k", "t", "since", ["n"])
    assert found.where("version.n = e").count() == 10_000
    # Rows are joined with summaries only, one for each range of days.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "CartesianProduct" not in plan
