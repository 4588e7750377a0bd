"""Streaming jobs: exactly-once bronze with rejected rows, dedupe across batches and restarts."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tierline.streaming import jobs as S

RUN = "2024-07-03 12:00:00"


def write_lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for r in rows:
            fh.write(r if isinstance(r, str) else json.dumps(r))
            fh.write("\n")


def line(i, day="2024-03-01T10:00:00.000001", qty=1, price="10.0000"):
    """A made-up order line for the tests."""
    return {"SalesOrderDetailId": i, "SalesOrderId": 1, "ProductId": 7, "OrderQty": qty, "UnitPrice": price,
            "UnitPriceDiscount": "0.1000", "ModifiedDate": day}


def test_bronze_exactly_once_with_rejects(spark, scratch):
    inp = f"{scratch}/in"
    write_lines(inp, "a.json", [line(1), line(2), line(2)])
    # A made-up broken row: quantity is not a number.
    write_lines(inp, "b.json", [json.dumps(line(3)).replace('"OrderQty": 1', '"OrderQty": "many"')])
    args = (spark, inp, f"{scratch}/bronze", f"{scratch}/rejected", f"{scratch}/ckpt", RUN, "crm")
    S.start_order_lines_bronze(*args, max_files_per_trigger=1)
    S.start_order_lines_bronze(*args)
    write_lines(inp, "c.json", [line(4)])
    S.start_order_lines_bronze(*args)
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert sorted(r.SalesOrderDetailId for r in bronze.collect()) == [1, 2, 2, 4]
    assert {r.ingestion_date for r in bronze.collect()} == {"03-07-2024"}
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert len(rejected) == 1 and "many" in rejected[0].raw_record


def test_payments_dedupe_across_restarts(spark, scratch):
    inp = f"{scratch}/in"
    # A made-up payment notification, delivered twice.
    pay = {"PaymentId": 1, "SalesOrderId": 1, "CustomerId": 1, "Method": " Bank Transfer ", "Amount": "5.0000",
           "Currency": "usd ", "Status": "CAPTURED ", "PaidAt": "2024-01-01T00:00:00",
           "Reference": None, "ModifiedDate": "2024-01-01T00:00:00"}
    write_lines(inp, "a.json", [pay, pay])
    S.start_payments_silver(spark, inp, f"{scratch}/silver", f"{scratch}/ckpt")
    write_lines(inp, "b.json", [pay, dict(pay, PaymentId=2)])
    S.start_payments_silver(spark, inp, f"{scratch}/silver", f"{scratch}/ckpt")
    rows = spark.read.parquet(f"{scratch}/silver").collect()
    assert sorted(r.PaymentId for r in rows) == [1, 2]
    assert {(r.Method, r.Status, r.Currency) for r in rows} == {("bank_transfer", "captured", "USD")}


def test_daily_totals_late_rows_and_copies(spark, scratch):
    inp = f"{scratch}/in"
    write_lines(inp, "a.json", [line(1, "2024-03-02T00:00:00"), line(2, "2024-03-02T00:00:00")])
    S.start_daily_line_totals(spark, inp, f"{scratch}/upd", f"{scratch}/ckpt")
    write_lines(inp, "b.json", [line(3, "2024-03-01T00:00:00", qty=2), line(1, "2024-03-02T00:00:00"),
                                line(4, "2024-03-02T00:00:00", price=None)])
    S.start_daily_line_totals(spark, inp, f"{scratch}/upd", f"{scratch}/ckpt")
    got = {str(r.day): (r.lines, r.units, str(r.amount)) for r in S.read_daily_totals(spark, f"{scratch}/upd").collect()}
    assert got == {"2024-03-02": (3, 3, "18.0000"), "2024-03-01": (1, 2, "18.0000")}


def test_cdc_stream_out_of_order(spark, scratch):
    inp = f"{scratch}/in"
    # Made-up changes for two customers, one arriving out of order.
    base = {"CommitTime": "2024-01-01T00:00:00", "Title": None, "FirstName": None, "MiddleName": None,
            "LastName": None, "CompanyName": None, "Phone": None, "EmailAddress": None,
            "ModifiedDate": "2024-01-01T00:00:00"}
    write_lines(inp, "a.json", [dict(base, ChangeSeq=5, Operation="U", CustomerId=1, FirstName="new")])
    S.start_customer_cdc_upsert(spark, inp, f"{scratch}/chg", f"{scratch}/ckpt", compact_every=1)
    write_lines(inp, "b.json", [dict(base, ChangeSeq=3, Operation="U", CustomerId=1, FirstName="old"),
                                dict(base, ChangeSeq=6, Operation="D", CustomerId=2),
                                dict(base, ChangeSeq=5, Operation="U", CustomerId=1, FirstName="new")])
    S.start_customer_cdc_upsert(spark, inp, f"{scratch}/chg", f"{scratch}/ckpt", compact_every=1)
    write_lines(inp, "c.json", [dict(base, ChangeSeq=7, Operation="I", CustomerId=3, FirstName="late")])
    S.start_customer_cdc_upsert(spark, inp, f"{scratch}/chg", f"{scratch}/ckpt", compact_every=5)
    start = spark.createDataFrame([(1, "x", None), (2, "y", None)], "CustomerId BIGINT, FirstName STRING, last_change_seq BIGINT")
    for c in S.CDC_VALUES:
        if c not in start.columns:
            start = start.withColumn(c, F.lit(None).cast("timestamp_ntz" if c == "ModifiedDate" else "string"))
    cur = S.read_current_customers(spark, start, f"{scratch}/chg").collect()
    assert sorted((r.CustomerId, r.FirstName, r.last_change_seq) for r in cur) == [(1, "new", 5), (3, "late", 7)]


def test_a_late_first_payment_is_kept(spark, scratch):
    inp = f"{scratch}/in"
    # Made-up payment notifications: a copy, and a first delivery that is months late.
    pay = {"PaymentId": 1, "SalesOrderId": 1, "CustomerId": 1, "Method": "card", "Amount": "5.0000",
           "Currency": "USD", "Status": "captured", "PaidAt": "2024-01-01T00:00:00",
           "Reference": "r", "ModifiedDate": "2024-01-01T00:00:00"}
    write_lines(inp, "a.json", [pay, dict(pay, PaymentId=2)])
    S.start_payments_silver(spark, inp, f"{scratch}/silver", f"{scratch}/ckpt")
    write_lines(inp, "b.json", [dict(pay, ModifiedDate="2024-01-02T00:00:00"), dict(pay, PaymentId=3, ModifiedDate="2023-06-01T00:00:00")])
    S.start_payments_silver(spark, inp, f"{scratch}/silver", f"{scratch}/ckpt")
    assert sorted(r.PaymentId for r in spark.read.parquet(f"{scratch}/silver").collect()) == [1, 2, 3]
