"""Monthly customer statements."""

from __future__ import annotations

from decimal import Decimal

from tierline.plans.accounts import monthly_statements


def test_balances_are_carried_over_months_without_bookings(spark):
    rows = [(1, "2024-01", "10.00", None), (1, "2024-01", None, "4.00"), (1, "2024-05", None, "8.50"),
            (1, "2024-05", None, "-1.00"), (2, "2023-12", "7.00", None)]
    bookings = spark.createDataFrame(rows, "CustomerId long, month string, charge string, payment string").selectExpr(
        "CustomerId", "month", "CAST(charge AS decimal(38,4)) AS charge", "CAST(payment AS decimal(38,4)) AS payment")
    got = sorted(map(tuple, monthly_statements(bookings).collect()))
    want = [(1, "2024-01", "0", 1, "10", 1, "4", "6"), (1, "2024-05", "6", 0, "0", 2, "7.5", "-1.5"),
            (2, "2023-12", "0", 1, "7", 0, "0", "7")]
    assert got == [tuple(Decimal(v) if i in (2, 4, 6, 7) else v for i, v in enumerate(r)) for r in want]
    assert monthly_statements(bookings.limit(0)).count() == 0
