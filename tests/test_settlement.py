"""Order settlement: any arrival order, split or restart gives the result of all rows at once."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tierline.streaming import settlement as S

HEADERS = "SalesOrderId long, RevisionNumber int, SubTotal decimal(19,4), TaxAmt decimal(19,4), Freight decimal(19,4)"


def _pay(i, order, amount, hour, status="captured", currency="USD"):
    """A made-up payment."""
    return {"PaymentId": i, "SalesOrderId": order, "CustomerId": 1, "Method": "card", "Amount": amount, "Currency": currency,
            "Status": status, "PaidAt": dt.datetime(2024, 1, 1, hour), "Reference": None, "ModifiedDate": dt.datetime(2024, 1, 2)}


def _rows():
    from decimal import Decimal as D

    headers = [(1, 1, D("10.0050"), D(0), D(0)), (1, 2, D("20.0090"), D(0), D(0)), (2, 1, D(5), D(1), D(1)), (3, 1, D(5), D(0), D(0)),
               (4, 3, D(9), D(0), D(0)), (4, 1, D(2), D(0), D(0))]
    payments = [_pay(11, 1, D(10), 3), _pay(12, 1, D(10), 1, " CAPTURED "), _pay(13, 1, D(-5), 9, "refunded"), _pay(14, 2, D(7), 5, currency="EUR"),
                _pay(15, 3, D(3), 4), _pay(16, 3, D(2), 4), _pay(17, 3, D(2), 4), _pay(18, 4, D(3), 1), _pay(19, 99, D(1), 1), _pay(11, 1, D(10), 3)]
    return headers, payments


WANT = {(1, "20.0000", "20.0000", 2, 3), (3, "5.0000", "5.0000", 2, 4)}


def _found(df):
    return {(r[0], str(r["owed"]), str(r["paid"]), r["payments"], r["settled_at"].hour) for r in df.where("settled_at IS NOT NULL").collect()}


def test_settlement_of_known_rows(spark):
    headers, payments = _rows()
    result = S.order_settlements(spark.createDataFrame(headers, HEADERS), spark.createDataFrame(payments, S.PAYMENT_SCHEMA))
    assert _found(result) == WANT


@pytest.mark.parametrize("seed", [1, 2])
def test_streams_in_any_order_with_restarts(spark, scratch, seed):
    rng = random.Random(seed)
    headers, payments = _rows()
    waves = [[rng.randrange(3) for _ in part] for part in (headers, payments)]
    for wave in range(3):
        for name, rows, schema, when in (("headers", headers, HEADERS, waves[0]), ("payments", payments, S.PAYMENT_SCHEMA, waves[1])):
            part = [r for r, w in zip(rows, when) if w == wave]
            spark.createDataFrame(part, schema).repartition(2).write.mode("append").option(
                "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{scratch}/{name}")
        S.start_order_settlements(spark, f"{scratch}/headers", f"{scratch}/payments", f"{scratch}/updates", f"{scratch}/checkpoint",
                                  max_files_per_trigger=1)
    assert _found(S.read_settlements(spark, f"{scratch}/updates")) == WANT
