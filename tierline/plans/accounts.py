"""Customer accounts: what customers were charged and what they paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.relational import current_orders, month_text
from tierline.plans.catalog import counted_payments
from tierline.sources.extract import read_source


def monthly_statements(bookings: DataFrame) -> DataFrame:
    """Statement rows from (CustomerId, month, charge, payment), one of the two amounts being null.

    Bookings are summed per customer and month before balances are carried forward, so a
    customer with very many orders brings one row a month to the running sum.
    """
    monthly = bookings.groupBy("CustomerId", "month").agg(
        F.count("charge").alias("orders"), F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(38,4)").alias("charged"),
        F.count("payment").alias("payments"), F.coalesce(F.sum("payment"), F.lit(0)).cast("decimal(38,4)").alias("paid"))
    so_far = Window.partitionBy("CustomerId").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("charged") - F.col("paid")).over(so_far).cast("decimal(38,4)")
    return monthly.withColumn("closing", closing).select(
        "CustomerId", "month", (F.col("closing") - F.col("charged") + F.col("paid")).cast("decimal(38,4)").alias("opening"),
        "orders", "charged", "payments", "paid", "closing")


def customer_account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's monthly statement: opening balance, orders charged, payments and refunds, closing balance.

    Rejected and cancelled orders are not charged, but payments for them count. Charges are
    rounded down to whole cents, as payments are made in cents. A payment belongs to the
    customer of its order; orders without a customer and payments without an order are left out.
    """
    current = current_orders(read_source(spark, source_dir, "order_headers"),
                             ["CustomerId", "OrderDate", "Status", "SubTotal", "TaxAmt", "Freight"])
    orders = current.where(F.col("CustomerId").isNotNull())
    none = F.lit(None).cast("decimal(38,4)")
    total = (F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")).cast("decimal(30,4)")
    charges = orders.where(~F.col("Status").isin(4, 6)).select(
        "CustomerId", month_text(F.col("OrderDate")).alias("month"),
        F.floor(total, F.lit(2)).cast("decimal(38,4)").alias("charge"), none.alias("payment"))
    payments = counted_payments(spark, source_dir, ["PaidAt"]).join(orders.select("SalesOrderId", "CustomerId"), "SalesOrderId").select(
        "CustomerId", month_text(F.col("PaidAt")).alias("month"), none.alias("charge"),
        F.col("Amount").cast("decimal(38,4)").alias("payment"))
    return monthly_statements(charges.unionByName(payments))
