"""Checks, conformance, enforcement, defaults and reconciliation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierline.operators import quality as Q


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, "x", "a b"), (1, "x", "a b"), (2, None, None)], "count INT, `a.b` STRING, `first name` STRING")
    with pytest.raises(ValueError):
        Q.duplicate_rows(df)
    rows = Q.duplicate_rows(df, count_col="n").collect()
    assert [tuple(r) for r in rows] == [(1, "x", "a b", 2)]
    keys = Q.duplicate_keys(df, ["a.b"], count_col="n").collect()
    assert [tuple(r) for r in keys] == [("x", 2)]
    nulls = Q.null_counts(df).first().asDict()
    assert nulls == {"count": 0, "a.b": 1, "first name": 1}


def test_schema_profile_and_empty(spark):
    df = spark.createDataFrame([(1, ""), (None, None)], "id BIGINT, t STRING")
    prof = [tuple(r) for r in Q.schema_profile(df).collect()]
    assert prof == [(1, "id", "bigint", True, 1), (2, "t", "string", True, 1)]
    empty = [tuple(r) for r in Q.schema_profile(df.limit(0)).collect()]
    assert [r[4] for r in empty] == [0, 0]


def test_type_conformance_rules(spark):
    # Made-up values around each conversion rule.
    rows = [(1, " 42 ", "2024-01-01 00:00:00"), (3_000_000_000, "+7", None), (None, "(555) 1", None),
            (5, "9223372036854775808", None), (6, "٣", None), (7, "\t-12 ", None), (8, None, None)]
    df = spark.createDataFrame(rows, "id BIGINT, phone STRING, ts STRING").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    out = {r.column: (r.actual, r.bad_values) for r in
           Q.type_conformance(df, [("ID", "int"), ("phone", "bigint"), ("ts", "date"), ("gone", "string")]).collect()}
    assert out["ID"] == ("bigint", 1)
    assert out["phone"] == ("string", 3)
    assert out["ts"] == ("timestamp_ntz", 0)
    assert out["gone"] == (None, None)


def test_enforce_schema_breach_and_success(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "b")], "customerid STRING, Title STRING")
    with pytest.raises(Q.SchemaBreach) as err:
        Q.enforce_schema(df, [("CustomerId", "bigint"), ("Title", "string"), ("Phone", "string")])
    assert err.value.missing == ["Phone"]
    assert err.value.bad == {"CustomerId": 1}
    ok = Q.enforce_schema(df.where("customerid = '1'"), [("Title", "string"), ("CustomerId", "bigint")])
    assert ok.columns == ["Title", "CustomerId"]
    assert ok.schema["CustomerId"].dataType.simpleString() == "bigint"


def test_fill_defaults_only_nulls_and_idempotent(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("n/a",)], "CompanyName STRING")
    once = Q.fill_defaults(df, {"CompanyName": "Unknown"})
    assert [r[0] for r in once.collect()] == ["Unknown", "", "  ", "n/a"]
    assert once.collect() == Q.fill_defaults(once, {"CompanyName": "Unknown"}).collect()


def test_reconcile_lost_row(spark):
    src = spark.createDataFrame([(1,), (2,), (2,)], "k INT")
    tgt = src.limit(2)
    counts = Q.count_rows_by("layer", [("bronze", "expected", src), ("bronze", "actual", tgt)])
    r = Q.reconcile_counts(counts).first()
    assert (r.expected, r.actual, r.difference, r.ok) == (3, 2, -1, False)


def test_row_count_diff_one_copy_removed(spark):
    src = spark.createDataFrame([(1, None), (1, None), (2, "b")], "k INT, v STRING")
    tgt = spark.createDataFrame([(1, None), (2, "b")], "k INT, v STRING")
    diff = [tuple(r) for r in Q.row_count_diff(src, tgt).collect()]
    assert diff == [(1, None, 2, 1)]
    assert Q.row_count_diff(src, src).count() == 0


def test_quarantine_rules_and_split_law(spark):
    from tierline.plans.checks import tag_line_rules

    # Made-up order lines: repeats, unknown parents, null and bad values.
    schema = ("SalesOrderDetailId BIGINT, SalesOrderId BIGINT, ProductId BIGINT, OrderQty INT, "
              "UnitPrice DECIMAL(19,4), UnitPriceDiscount DECIMAL(19,4), ModifiedDate TIMESTAMP_NTZ")
    from decimal import Decimal
    from datetime import datetime
    t = datetime(2024, 1, 1)
    d = Decimal("0.0000")
    rows = [(1, 10, 7, 1, Decimal("1.0000"), d, t)] * 3 + [
        (2, 10, None, 0, None, d, t), (3, 99, 8, 2, Decimal("2.0000"), d, t), (4, 10, 7, -1, Decimal("1.0000"), d, t)]
    lines = spark.createDataFrame(rows, schema)
    products = spark.createDataFrame([(7,)], "ProductId BIGINT")
    headers = spark.createDataFrame([(10,), (10,)], "SalesOrderId BIGINT")
    got = sorted((r.SalesOrderDetailId, tuple(r.failed_rules)) for r in tag_line_rules(lines, products, headers).collect())
    assert got == [(1, ()), (1, ("repeat",)), (1, ("repeat",)),
                   (2, ("null_product", "null_price", "bad_quantity")),
                   (3, ("unknown_product", "unknown_order")), (4, ("bad_quantity",))]


def test_a_lost_bronze_row_is_reported(spark, scratch):
    import pytest

    from tierline.plans.checks import landed_counts

    counts = spark.createDataFrame([("a", 5, 5, 2), ("b", 5, 4, 2)], "table_name string, expected long, actual long, columns int")
    assert landed_counts(counts.where("table_name = 'a'"), f"{scratch}/good").first()["rows"] == 5
    with pytest.raises(ValueError, match="differ in b"):
        landed_counts(counts, f"{scratch}/bad")
