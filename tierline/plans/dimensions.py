"""Type-2 customer dimension from the extract's versions, and point-in-time order enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.asof import latest_version_at
from tierline.operators.cdc import sequence_within_key
from tierline.operators.relational import current_orders
from tierline.sources.extract import read_source

DIMENSION_COLUMNS = ["Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "SalesPerson",
                     "EmailAddress", "Phone"]


def customer_versions(customers: DataFrame) -> DataFrame:
    """One row per distinct version of each non-null CustomerId, with its validity interval.

    Exact copies collapse into one version. Versions are ordered by
    ModifiedDate (null first), then by the remaining columns; a version is
    valid from its ModifiedDate until the next version's ModifiedDate, and
    the last one is current. A null valid_from means "since the beginning";
    a version followed by one without a date has no known end.
    Versions are ordered within day buckets of ModifiedDate, so a customer
    with very many versions is never sorted in one task.
    """
    versions = customers.where(F.col("CustomerId").isNotNull()).distinct()
    order = ["ModifiedDate"] + [c for c in versions.columns if c not in ("CustomerId", "ModifiedDate")]
    day = F.timestamp_diff("DAY", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ModifiedDate"))
    ordered = sequence_within_key(versions, "CustomerId", day, order, F.col("ModifiedDate"),
                                  has_next_col="__has_later")
    return ordered.select(
        "CustomerId", F.col("__number").cast("int").alias("version"), *DIMENSION_COLUMNS,
        F.col("ModifiedDate").alias("valid_from"), F.col("__next").alias("valid_to"),
        (~F.col("__has_later")).alias("is_current"),
    )


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with every extracted version, for point-in-time joins."""
    return customer_versions(read_source(spark, source_dir, "crm_customers"))


def orders_with_customer_as_of(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with the customer version valid at its OrderDate (null before the first version)."""
    found = latest_version_at(orders, versions.select("CustomerId", "version", "Title", "FirstName", "LastName", "CompanyName",
                                                      "SalesPerson", "valid_from"),
                              "CustomerId", "OrderDate", "valid_from", ["version"], out="customer")
    return found.select("SalesOrderId", "OrderDate", "CustomerId", F.col("customer.version").alias("customer_version"),
                        *[F.col(f"customer.{c}").alias(c) for c in ("Title", "FirstName", "LastName", "CompanyName", "SalesPerson")])


def order_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with the customer's details as they stood when the order was placed."""
    orders = current_orders(read_source(spark, source_dir, "order_headers"), ["OrderDate", "CustomerId"]).select(
        "SalesOrderId", "OrderDate", "CustomerId")
    return orders_with_customer_as_of(orders, customer_dimension_history(spark, source_dir))
