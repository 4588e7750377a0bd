"""Change-feed merge, history and as-of state on small made-up feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.operators.cdc import apply_changes, snapshot_changes, state_as_of, version_history

VALUES = ["Name"]


def feed(spark, rows):
    return spark.createDataFrame(rows, "ChangeSeq BIGINT, Operation STRING, CommitTime STRING, CustomerId BIGINT, Name STRING") \
        .withColumn("CommitTime", F.col("CommitTime").cast("timestamp_ntz"))


def start(spark):
    return spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", None)],
                                 "CustomerId BIGINT, Name STRING, last_change_seq BIGINT")


def brute_force(start_rows, changes):
    state = {k: (v, None) for k, v, _ in start_rows}
    for seq, op, _, key, name in sorted(set(changes)):
        if op == "D":
            state.pop(key, None)
        else:
            state[key] = (name, seq)
    return sorted((k, v, s) for k, (v, s) in state.items())


# A made-up change feed: an update, deletes, a re-insert, a redelivered and an out-of-order change.
CHANGES = [
    (10, "U", "2024-01-02 00:00:00", 1, "a2"),
    (12, "D", "2024-01-03 00:00:00", 2, None),
    (11, "I", "2024-01-02 12:00:00", 4, "d"),
    (13, "D", "2024-01-04 00:00:00", 4, None),
    (14, "I", "2024-01-05 00:00:00", 4, "d2"),
    (10, "U", "2024-01-02 00:00:00", 1, "a2"),
    (9, "U", "2024-01-01 00:00:00", 1, "a-old"),
]


def test_apply_changes_matches_brute_force(spark):
    got = sorted(tuple(r) for r in apply_changes(start(spark), feed(spark, CHANGES), "CustomerId", VALUES).collect())
    want = brute_force([(1, "a", None), (2, "b", None), (3, "c", None)], CHANGES)
    assert got == want


def test_apply_changes_is_idempotent_in_any_split(spark):
    once = apply_changes(start(spark), feed(spark, CHANGES[:3]), "CustomerId", VALUES)
    twice = apply_changes(once, feed(spark, CHANGES), "CustomerId", VALUES)
    again = apply_changes(twice, feed(spark, CHANGES), "CustomerId", VALUES)
    assert sorted(twice.collect()) == sorted(again.collect())
    direct = apply_changes(start(spark), feed(spark, CHANGES), "CustomerId", VALUES)
    assert sorted(twice.collect()) == sorted(direct.collect())


def test_history_and_as_of(spark):
    changes = feed(spark, sorted(set(CHANGES)))
    hist = version_history(changes, "CustomerId", VALUES)
    rows = {(r.CustomerId, r.version): (r.ChangeSeq, str(r.valid_to), r.is_current) for r in hist.collect()}
    assert rows[(4, 1)] == (11, "2024-01-04 00:00:00", False)
    assert rows[(4, 2)] == (14, "None", True)
    assert rows[(1, 2)] == (10, "None", True)
    at = {r.CustomerId: r.Name for r in state_as_of(hist, "2024-01-04 12:00:00").collect()}
    assert at == {1: "a2"}


def test_history_bucket_stitching(spark, sf001):
    cdc = spark.read.parquet(f"{sf001}/customer_cdc.parquet").dropDuplicates(["ChangeSeq"])
    values = ["Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone", "EmailAddress"]
    wide = version_history(cdc, "CustomerId", values)
    narrow = version_history(cdc, "CustomerId", values, seq_bucket_width=3)
    assert wide.count() > 0
    assert sorted(wide.collect()) == sorted(narrow.collect())


def test_history_extends_incrementally(spark, sf001):
    from tierline.operators.cdc import extend_history

    cdc = spark.read.parquet(f"{sf001}/customer_cdc.parquet").dropDuplicates(["ChangeSeq"])
    values = ["Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone", "EmailAddress"]
    # Test arrivals: the feed split in two by commit time, the second part also repeating some changes.
    cut = cdc.selectExpr("percentile_approx(CommitTime, 0.5)").first()[0]
    early, late = cdc.where(F.col("CommitTime") <= F.lit(cut)), cdc.where(F.col("CommitTime") > F.lit(cut))
    first = version_history(early, "CustomerId", values)
    extended = extend_history(first, early, late.unionByName(early.orderBy("ChangeSeq").limit(5)), "CustomerId", values)
    whole = version_history(cdc, "CustomerId", values)
    assert sorted(extended.collect()) == sorted(whole.collect())


def test_stored_history_takes_further_deliveries(spark, sf001, scratch):
    from tierline.plans.changes import HISTORY_VALUES, record_history

    cdc = spark.read.parquet(f"{sf001}/customer_cdc.parquet")
    # Test deliveries: the later half first, then the earlier half, then some changes again.
    middle = cdc.selectExpr("percentile_approx(ChangeSeq, 0.5)").first()[0]
    nobody = cdc.where(F.col("ChangeSeq") % 50 == 0).withColumn("CustomerId", F.lit(None).cast("long"))
    cdc = cdc.where(F.col("ChangeSeq") % 50 != 0).unionByName(nobody)
    for number, part in enumerate([cdc.where(F.col("ChangeSeq") > middle), cdc.where(F.col("ChangeSeq") <= middle),
                                   cdc.where(F.col("ChangeSeq") % 7 == 0)]):
        history = record_history(spark, scratch, "silver.test_versions", part, f"delivery{number}")
    whole = version_history(cdc.dropDuplicates(["ChangeSeq"]), "CustomerId", HISTORY_VALUES)
    assert sorted(history.collect(), key=str) == sorted(whole.collect(), key=str)
    assert spark.table("silver.test_versions").count() == whole.count()


def test_merge_into_target_skips_applied_changes(spark, sf0001, scratch):
    from tierline.plans.changes import customer_start_state, init_target, merge_into_target

    cdc = spark.read.parquet(f"{sf0001}/customer_cdc.parquet")
    target = f"{scratch}/target"
    init_target(spark, customer_start_state(spark, sf0001), target, "cdc_t.current")
    first = sorted(merge_into_target(spark, target, "cdc_t.current", cdc).collect())
    again = sorted(merge_into_target(spark, target, "cdc_t.current", cdc).collect())
    assert first == again
    assert sorted(spark.table("cdc_t.current").collect()) == first


def test_sequence_within_key_matches_plain_window(spark):
    from pyspark.sql import Window

    from tierline.operators.cdc import sequence_within_key

    # Made-up ordered rows: one key spread over many buckets, nulls in the ordering value.
    rows = [(1, i, i * 10) for i in range(40)] + [(2, None, 5), (2, 3, 7), (2, 3, 8), (3, 100, 1)] + \
        [(4, None, 1), (4, None, 2), (4, 9, 3)]
    df = spark.createDataFrame(rows, "k BIGINT, o BIGINT, v BIGINT")
    w = Window.partitionBy("k").orderBy(F.col("o").asc_nulls_first(), F.col("v").asc_nulls_first())
    for value in ("v", "o"):
        got = sequence_within_key(df, "k", F.floor(F.col("o") / 7), ["o", "v"], F.col(value),
                                  has_next_col="__more")
        want = (df.withColumn("__next", F.lead(value).over(w)).withColumn("__number", F.row_number().over(w))
                .withColumn("__more", F.lead(F.lit(True), 1, False).over(w)))
        cols = ["k", "o", "v", "__next", "__number", "__more"]
        assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
            sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_refresh_touches_only_changed_keys(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from tierline.plans.changes import (
        build_curated_customers,
        customer_start_state,
        feed_once,
        refresh_curated_customers,
    )
    from tierline.sources.buckets import read_buckets

    start = customer_start_state(spark, sf0001)
    first = build_curated_customers(spark, start, scratch, "2024-01-01 00:00:00")
    cdc = spark.read.parquet(f"{sf0001}/customer_cdc.parquet")
    refreshed = refresh_curated_customers(spark, first, cdc, "2024-07-03 12:00:00")
    gold = read_buckets(spark, refreshed.gold)
    touched = {r.CustomerId for r in feed_once(cdc).select("CustomerId").distinct().collect()}
    stamps = {r.CustomerId: str(r.processed_timestamp) for r in gold.collect()}
    assert stamps and all(("2024-07-03" in v) == (k in touched) for k, v in stamps.items())
    deleted = {r.CustomerId for r in feed_once(cdc).groupBy("CustomerId")
               .agg(F.max(F.struct("ChangeSeq", "Operation")).alias("last"))
               .where(F.col("last.Operation") == "D").collect()}
    assert not deleted & set(stamps)


def test_late_changes_count_and_deleted_keys_stay_deleted(spark, scratch):
    from tierline.plans.changes import CUSTOMER_VALUES, init_target, merge_into_target

    # Made-up customers and changes.
    values = ", ".join(f"{c} {'timestamp_ntz' if c == 'ModifiedDate' else 'string'}" for c in CUSTOMER_VALUES)
    start = spark.createDataFrame([(k, *["old"] * 7, None, None) for k in (1, 2, 3)],
                                  f"CustomerId long, {values}, last_change_seq long")

    def delivered(*changes):
        return spark.createDataFrame([(seq, op, k, *[v] * 7, None) for seq, op, k, v in changes],
                                     f"ChangeSeq long, Operation string, CustomerId long, {values}")

    target = f"{scratch}/merge-target"
    init_target(spark, start, target, None)
    merge_into_target(spark, target, None, delivered((20, "U", 1, "new"), (30, "D", 3, None)))
    late = merge_into_target(spark, target, None, delivered((19, "U", 2, "late"), (18, "U", 1, "older"), (25, "U", 3, "gone")))
    assert {r.CustomerId: r.LastName for r in late.collect()} == {1: "new", 2: "late"}
    back = merge_into_target(spark, target, None, delivered((31, "I", 3, "back")))
    assert {r.CustomerId: r.LastName for r in back.collect()} == {1: "new", 2: "late", 3: "back"}


def test_snapshot_changes_lead_from_one_extract_to_the_other(spark):
    # Made-up extracts: a changed case, a value that became null, an unchanged null, a new and a gone key.
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, None, None), (4, "d", "y")], "id long, a string, b string")
    new = spark.createDataFrame([(1, "A", None), (2, "b", None), (3, None, None), (5, "e", None)], "id long, a string, b string")
    changes = snapshot_changes(old, new, "id", ["a", "b"])
    found = {r["id"]: (r["Operation"], r["changed_columns"], r["a"], r["b"]) for r in changes.collect()}
    assert found == {1: ("U", ["a"], "A", None), 2: ("U", ["b"], "b", None), 4: ("D", None, None, None), 5: ("I", None, "e", None)}
    applied = apply_changes(old.selectExpr("*", "CAST(NULL AS BIGINT) AS last_change_seq"), changes.selectExpr("*", "1L AS ChangeSeq"), "id", ["a", "b"])
    assert sorted(map(tuple, applied.drop("last_change_seq").collect())) == sorted(map(tuple, new.collect()))
    back = {r["id"]: r["Operation"] for r in snapshot_changes(new, old, "id", ["a", "b"]).collect()}
    assert back == {1: "U", 2: "U", 4: "I", 5: "D"}
    assert snapshot_changes(new, new, "id", ["a", "b"]).count() == 0


def test_merges_keep_the_files_of_untouched_buckets(spark, sf0001, scratch):
    from tierline.plans.changes import build_curated_customers, customer_start_state, refresh_curated_customers
    from tierline.sources.buckets import buckets_of, read_buckets

    start = customer_start_state(spark, sf0001)
    tables = build_curated_customers(spark, start, scratch, "2024-01-01 00:00:00", names=("bt.state", "bt.silver", "bt.gold"))
    cdc = spark.read.parquet(f"{sf0001}/customer_cdc.parquet")
    one = cdc.where(cdc.CustomerId == cdc.where("Operation = 'D'").agg(F.min("CustomerId")).first()[0])
    touched = buckets_of(spark, tables.state, one)
    assert len(touched) == 1
    before = {t: set(read_buckets(spark, t).inputFiles()) for t in (tables.state, tables.silver, tables.gold)}
    replaced = {t: set(read_buckets(spark, t, touched).inputFiles()) for t in before}
    refresh_curated_customers(spark, tables, one, "2024-07-03 12:00:00")
    for table, files in before.items():
        assert files - set(read_buckets(spark, table).inputFiles()) == replaced[table]
    for table, name in ((tables.silver, "bt.silver"), (tables.gold, "bt.gold")):
        assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, read_buckets(spark, table).collect()))
    assert spark.table("bt.state").count() == read_buckets(spark, tables.state).where("NOT is_deleted").count()
