"""Customer layers on hand-written edge rows and on customers derived from the shared tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.operators.quality import quality_report
from tierline.plans.customers import (
    GOLD_COLUMNS,
    SILVER_COLUMNS,
    LayerTargets,
    build_gold,
    build_silver,
    run_customer_load,
    stamp_bronze,
)

RUN = "2024-07-03 12:00:00"
SCHEMA = ("CustomerId INT, Title STRING, FirstName STRING, MiddleName STRING, LastName STRING, "
          "CompanyName STRING, Phone STRING, ModifiedDate TIMESTAMP_NTZ")

# Invented customer rows covering spaces, case, nulls, repeats and Unicode.
EDGE = [
    (1, " ms. ", "  aNN ", "b.", "STONE ", " acme BIKES ", "(020) 555-0101", "2024-01-01 00:00:00"),
    (2, "MR.", "sean", None, "o'BRIEN", "Cogs", "+1 555.0102 x7", "2024-01-01 00:00:00"),
    (3, None, "mary-JANE", "j.r.", "McDONALD", None, None, "2024-01-01 00:00:00"),
    (4, "  ", "ÉLODIE", "", "van  der BERG", "  ", "n/a", "2024-01-01 00:00:00"),
    (5, None, None, None, None, None, "", None),
    (6, "dr.", "kim", "a", "lee", "Twin", "555-0106", "2024-01-01 00:00:00"),
    (6, "dr.", "kim", "a", "lee", "Twin", "555-0106", "2024-01-01 00:00:00"),
    (7, "mx.", "jo", "c", "park", "Old Co", "555-0107", "2024-01-01 00:00:00"),
    (7, "mx.", "jo", "c", "park", "New Co", "555-0177", "2024-06-01 00:00:00"),
    (8, None, "\tBOB", "d", "ray", "\u00a0Nbsp\u00a0", "\u0663 42", "2024-01-01 00:00:00"),
    (None, None, "no", "key", "one", "A", "1", "2024-01-01 00:00:00"),
    (None, None, "no", "key", "two", "B", "2", "2024-06-01 00:00:00"),
]

EXPECTED = {
    None: (None, "No Key Two", "No Key Two", "B", "2"),
    1: ("Ms.", "Ann B. Stone", "Ms. Ann B. Stone", "acme BIKES", "0205550101"),
    2: ("Mr.", "Sean  O'brien", "Mr. Sean  O'brien", "Cogs", "155501027"),
    3: (None, "Mary-jane J.r. Mcdonald", "Mary-jane J.r. Mcdonald", None, None),
    4: ("", "Élodie  Van  Der Berg", " Élodie  Van  Der Berg", "", ""),
    5: (None, "  ", "  ", None, ""),
    6: ("Dr.", "Kim A Lee", "Dr. Kim A Lee", "Twin", "5550106"),
    7: ("Mx.", "Jo C Park", "Mx. Jo C Park", "New Co", "5550177"),
    8: (None, "\tbob D Ray", "\tbob D Ray", "\u00a0Nbsp\u00a0", "42"),
}


def edge_frame(spark):
    df = spark.createDataFrame([r[:7] + (r[7],) for r in EDGE],
                               SCHEMA.replace("ModifiedDate TIMESTAMP_NTZ", "ModifiedDate STRING"))
    return df.withColumn("ModifiedDate", F.col("ModifiedDate").cast("timestamp_ntz"))


def test_edge_rows_silver_and_gold(spark):
    bronze = stamp_bronze(edge_frame(spark), RUN, "crm")
    silver = build_silver(bronze, RUN)
    gold = build_gold(silver)
    assert silver.columns == SILVER_COLUMNS and gold.columns == GOLD_COLUMNS
    got = {r.CustomerId: (r.Title, r.FullName, r.Master_full_name, r.CompanyName, r.phone)
           for r in silver.join(gold.select("CustomerId", "Master_full_name"), "CustomerId", "left").collect()
           if r.CustomerId is not None}
    null_key = gold.where(F.col("CustomerId").isNull()).collect()
    assert len(null_key) == 1
    assert null_key[0].Master_full_name == "No Key Two"
    for key, want in EXPECTED.items():
        if key is not None:
            assert got[key] == want, key
    assert gold.count() == 9
    assert {r.record_status for r in gold.collect()} == {"Active"}
    assert {r.ingestion_date for r in gold.collect()} == {"03-07-2024"}


def test_skip_blank_full_name(spark):
    silver = build_silver(stamp_bronze(edge_frame(spark), RUN), RUN, skip_blank=True)
    row = silver.where("CustomerId = 2").first()
    assert row.FullName == "Sean O'brien"


def test_edge_quality_report(spark):
    rep = {(r.check, r.column): r.value for r in quality_report(edge_frame(spark), ["CustomerId"]).collect()}
    assert rep[("rows", None)] == 12
    assert rep[("distinct_rows", None)] == 11
    assert rep[("duplicate_rows", None)] == 1
    assert rep[("duplicate_keys", "CustomerId")] == 3
    nulls = [rep[("nulls", c)] for c in ["CustomerId", "Title", "FirstName", "MiddleName", "LastName",
                                        "CompanyName", "Phone", "ModifiedDate"]]
    assert nulls == [2, 5, 1, 2, 1, 2, 1, 1]


def test_empty_extract_reports_zeros(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rep = quality_report(empty, ["CustomerId"]).collect()
    assert len(rep) == 12
    assert all(r.value == 0 for r in rep)


DIRTY = """
SELECT
  CAST(c_custkey AS INT) AS CustomerId,
  CASE c_custkey % 5 WHEN 0 THEN 'mr.' WHEN 1 THEN ' MS. ' WHEN 2 THEN 'Dr.' WHEN 3 THEN '  ' END AS Title,
  CASE c_custkey % 7 WHEN 0 THEN '  aNN ' WHEN 1 THEN 'mary-JANE' WHEN 2 THEN 'LI wei'
                     WHEN 3 THEN 'omar' WHEN 4 THEN 'Priya ' WHEN 5 THEN 'SAM' END AS FirstName,
  CASE c_custkey % 3 WHEN 0 THEN 'j.' WHEN 1 THEN ' LEE ' END AS MiddleName,
  upper(c_name) || ' ' AS LastName,
  ' ' || c_mktsegment || CASE WHEN v = 2 THEN ' Holdings ' ELSE ' ltd ' END AS CompanyName,
  CASE c_custkey % 4
    WHEN 0 THEN '(0' || CAST(c_nationkey AS STRING) || ') 555-' || right(c_name, 4)
    WHEN 1 THEN ' +1 555.' || right(c_name, 4) || ' x9 '
    WHEN 2 THEN 'n/a' END AS Phone,
  CASE WHEN v = 2 THEN TIMESTAMP_NTZ '2024-06-01 00:00:00' ELSE TIMESTAMP_NTZ '2024-01-01 00:00:00' END AS ModifiedDate
FROM customer CROSS JOIN (VALUES (0), (1), (2)) AS copies(v)
WHERE v = 0 OR (v = 1 AND c_custkey % 10 = 0) OR (v = 2 AND c_custkey % 25 = 0)
"""


def test_dirty_customer_counts_and_load_laws(spark, sf0001, scratch):
    # Test input: the shared customer table made dirty with repeated and conflicting copies.
    spark.read.parquet(f"{sf0001}/customer.parquet").createOrReplaceTempView("customer")
    dirty = spark.sql(DIRTY)
    rep = {(r.check, r.column): r.value for r in quality_report(dirty, ["CustomerId"]).collect()}
    assert rep[("rows", None)] == 171
    assert rep[("distinct_rows", None)] == 156
    assert rep[("duplicate_keys", "CustomerId")] == 18
    assert rep[("duplicate_rows", None)] == 15
    assert (rep[("nulls", "Title")], rep[("nulls", "FirstName")], rep[("nulls", "MiddleName")],
            rep[("nulls", "Phone")]) == (30, 24, 57, 38)
    targets = LayerTargets.under(scratch, "customer", namespace_prefix="t_")
    load = run_customer_load(spark, dirty, targets, RUN)
    assert load.gold.count() == 150
    assert {r.layer: (r.expected, r.actual, r.ok) for r in load.reconciliation.collect()} == {
        "bronze": (171, 171, True), "silver": (150, 150, True), "gold": (150, 150, True)}
    again = run_customer_load(spark, dirty, targets, RUN)
    assert sorted(again.gold.collect()) == sorted(load.gold.collect())


def test_checking_stored_bronze_gives_same_layers(spark, sf0001, scratch):
    extract = spark.read.parquet(f"{sf0001}/crm_customers.parquet").select(
        "CustomerId", "Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone", "ModifiedDate")
    a = run_customer_load(spark, extract, LayerTargets.under(f"{scratch}/a", "c", "sa_"), RUN)
    b = run_customer_load(spark, extract, LayerTargets.under(f"{scratch}/b", "c", "sb_"), RUN,
                          check_stored_bronze=True)
    assert sorted(a.gold.collect()) == sorted(b.gold.collect())
    assert sorted(a.report.collect()) == sorted(b.report.collect())
    assert sorted(a.reconciliation.collect()) == sorted(b.reconciliation.collect())
