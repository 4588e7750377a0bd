"""Cleansing jobs for the product catalog, customer addresses and payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.audit import resolve_run_time, run_timestamp
from tierline.functions.text import blank_to_null, normalize_code, strip_ws, title_case
from tierline.operators.dedupe import dedupe_by_key, keep_latest
from tierline.operators.relational import current_orders, month_text
from tierline.plans.customers import run_id_of
from tierline.sources.extract import read_source
from tierline.sources.layers import publish_layer, read_layer
from tierline.sources.workspace import new_run_folder

# Country spellings mapped to one name; keys are trimmed, lower-cased spellings.
COUNTRY_NAMES = {
    "us": "United States", "usa": "United States", "united states": "United States",
    "uk": "United Kingdom", "u.k.": "United Kingdom", "united kingdom": "United Kingdom",
    "ca": "Canada", "canada": "Canada",
    "de": "Germany", "germany": "Germany", "deutschland": "Germany",
    "fr": "France", "france": "France",
    "au": "Australia", "australia": "Australia",
}


def product_catalog_cleanse(spark: SparkSession, source_dir: str, run_time: str | None = None) -> DataFrame:
    """Trimmed product text, one colour spelling, margin and an active flag as of the run time."""
    t = run_timestamp(resolve_run_time(spark, run_time)).cast("timestamp_ntz")
    p = read_source(spark, source_dir, "catalog_products")
    return p.select(
        "ProductId", "ProductNumber",
        strip_ws("Name").alias("Name"),
        title_case(strip_ws("Color")).alias("Color"),
        strip_ws("CategoryName").alias("CategoryName"),
        "ListPrice", "StandardCost",
        (F.col("ListPrice") - F.col("StandardCost")).alias("margin"),
        (F.col("DiscontinuedDate").isNull()
         & (F.col("SellEndDate").isNull() | (F.col("SellEndDate") > t))).alias("is_active"),
    )


def standardize_addresses(addresses: DataFrame) -> DataFrame:
    """One row per AddressId with trimmed, re-cased text and one spelling per country."""
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_NAMES.items() for x in kv])
    country = strip_ws("CountryRegion")
    deduped = dedupe_by_key(addresses, ["AddressId"])
    return deduped.select(
        "AddressId", "CustomerId",
        title_case(strip_ws("AddressType")).alias("AddressType"),
        strip_ws("AddressLine1").alias("AddressLine1"),
        blank_to_null(strip_ws("AddressLine2")).alias("AddressLine2"),
        title_case(strip_ws("City")).alias("City"),
        strip_ws("StateProvince").alias("StateProvince"),
        F.coalesce(F.try_element_at(mapping, F.lower(country)), country).alias("CountryRegion"),
        strip_ws("PostalCode").alias("PostalCode"),
        "ModifiedDate",
    )


def address_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses once per AddressId, trimmed and re-cased, with one spelling per country."""
    return standardize_addresses(read_source(spark, source_dir, "crm_addresses"))


def current_address_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's most recently modified address (ties: greatest AddressId), raw values."""
    a = (read_source(spark, source_dir, "crm_addresses",
                     ["CustomerId", "AddressId", "AddressType", "City", "CountryRegion", "PostalCode",
                      "ModifiedDate"])
         .where(F.col("CustomerId").isNotNull()))
    packed = F.struct("ModifiedDate", "AddressId", "AddressType", "City", "CountryRegion", "PostalCode")
    return (a.groupBy("CustomerId").agg(F.max(packed).alias("p"))
            .select("CustomerId", "p.AddressId", "p.AddressType", "p.City", "p.CountryRegion",
                    "p.PostalCode", "p.ModifiedDate"))


def normalize_payments(payments: DataFrame) -> DataFrame:
    """Method as lower snake code, Status lower-cased, Currency upper-cased; all trimmed."""
    return payments.withColumns({
        "Method": normalize_code("Method", "lower", spaces_to="_"),
        "Status": normalize_code("Status", "lower"),
        "Currency": normalize_code("Currency", "upper"),
    })


def build_payments_silver(payments: DataFrame) -> DataFrame:
    """One row per PaymentId (re-delivered copies are identical), normalized codes."""
    return normalize_payments(dedupe_by_key(payments, ["PaymentId"]))


def payments_silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the payments silver layer and return it read back from storage."""
    silver = build_payments_silver(read_source(spark, source_dir, "payments"))
    folder = new_run_folder(spark, "payments-silver")
    w = publish_layer(spark, silver, f"{folder}/silver/payments", "silver.payments",
                      run_id_of(resolve_run_time(spark)))
    return read_layer(spark, w.snapshot)


def payment_method_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and exact amounts per (PaidAt month, method, status)."""
    p = build_payments_silver(read_source(spark, source_dir, "payments",
                                          ["PaymentId", "Method", "Status", "Currency", "Amount", "PaidAt"]))
    return (p.groupBy(month_text(F.col("PaidAt")).alias("month"), F.col("Method").alias("method"),
                      F.col("Status").alias("status"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("Amount").alias("amount")))


def counted_payments(spark: SparkSession, source_dir: str, more: Sequence[str] = ()) -> DataFrame:
    """Captured or refunded USD payments, once each, with their normalized codes and ``more`` columns."""
    columns = ["PaymentId", "SalesOrderId", "Method", "Status", "Currency", "Amount", *more]
    p = build_payments_silver(read_source(spark, source_dir, "payments", columns))
    return p.where(F.col("Status").isin("captured", "refunded") & (F.col("Currency") == "USD"))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each current order owes against captured or refunded USD payments."""
    cur = current_orders(read_source(spark, source_dir, "order_headers"), ["SubTotal", "TaxAmt", "Freight"]).select(
        "SalesOrderId", (F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")).cast("decimal(38,4)").alias("owed"))
    counted = (counted_payments(spark, source_dir)
               .groupBy("SalesOrderId")
               .agg(F.sum("Amount").alias("paid"), F.count(F.lit(1)).alias("payments")))
    j = cur.join(counted, "SalesOrderId", "left")
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(38,4)")
    n = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    state = (F.when(n == 0, "unpaid").when(paid == F.col("owed"), "paid")
             .when(paid < F.col("owed"), "short").otherwise("over"))
    return j.select("SalesOrderId", "owed", paid.alias("paid"), n.alias("payments"), state.alias("state"))


def latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per non-null CustomerId its latest crm_customers row (all columns)."""
    c = read_source(spark, source_dir, "crm_customers").where(F.col("CustomerId").isNotNull())
    return keep_latest(c, ["CustomerId"], ["ModifiedDate"])


def payment_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments notified again with a changed amount or status, with their first and last notification."""
    n = dedupe_by_key(read_source(spark, source_dir, "payment_notifications"), ["NotificationId"]).withColumn("Status", normalize_code("Status", "lower"))
    end = F.struct("ReceivedAt", "NotificationId", "Status", "Amount")
    p = n.groupBy("PaymentId").agg(F.count(F.lit(1)).alias("notifications"), F.count_distinct("Status").alias("statuses"),
                                   F.count_distinct("Amount").alias("amounts"), F.min(end).alias("first"), F.max(end).alias("last"))
    return p.where("statuses > 1 OR amounts > 1").select(
        "PaymentId", "notifications", "statuses", "amounts", F.col("first.Status").alias("first_status"), F.col("last.Status").alias("last_status"),
        F.col("first.Amount").alias("first_amount"), F.col("last.Amount").alias("last_amount"),
        F.col("first.ReceivedAt").alias("first_received"), F.col("last.ReceivedAt").alias("last_received"))
