"""Gold tables for business teams: the sales mart and the customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.audit import resolve_run_time
from tierline.functions.money import line_amount
from tierline.functions.text import strip_ws
from tierline.operators.relational import current_orders, distinct_lines, month_text
from tierline.plans.accounts import customer_account_statement
from tierline.plans.catalog import address_standardize, current_address_per_customer, product_catalog_cleanse
from tierline.plans.customers import customer_gold_frame, run_id_of
from tierline.plans.identity import customer_contact_standardize
from tierline.plans.orders import customer_lifetime_value, lines_with_current_header
from tierline.plans.reports import run_sql_report
from tierline.sources.extract import read_source
from tierline.sources.layers import publish_layer, read_table_by_name, register_external_table
from tierline.sources.workspace import new_run_folder


def load_sales_mart(spark: SparkSession, dimensions: dict[str, DataFrame], headers: DataFrame, lines: DataFrame,
                    folder: str, run_id: str, mart: str = "sales_mart") -> None:
    """Write the dimensions and the order line fact under ``folder`` and register them in the database ``mart``.

    The fact has one row per order line whose order has a header, with the order's current
    values, and is partitioned by order month. Its stored rows are counted against the source
    before any name moves, so after a loss all names still show the last complete load.
    """
    current = current_orders(headers, ["OrderDate", "CustomerId", "ShipToAddressId"])
    fact = distinct_lines(lines).join(
        current.select("SalesOrderId", "OrderDate", "CustomerId", "ShipToAddressId"), "SalesOrderId").select(
        "SalesOrderDetailId", "SalesOrderId", "OrderDate", "CustomerId", "ShipToAddressId", "ProductId",
        "OrderQty", "UnitPrice", "UnitPriceDiscount", line_amount().alias("line_amount"),
        month_text(F.col("OrderDate")).alias("order_month"))
    expected = (lines.join(headers.select("SalesOrderId"), "SalesOrderId", "left_semi")
                .select("SalesOrderDetailId").distinct().count())
    written = {name: publish_layer(spark, rows, f"{folder}/{name}", None, run_id).snapshot for name, rows in dimensions.items()}
    # Without rows there is no partition folder that could tell the columns.
    written["order_lines"] = publish_layer(spark, fact, f"{folder}/order_lines", None, run_id,
                                           partition_by=["order_month"] if expected else None).snapshot
    stored = spark.read.schema(fact.schema).parquet(written["order_lines"]).count()
    if stored != expected:
        raise ValueError(f"the sales fact holds {stored} rows, but the source has {expected} order lines with a header")
    for name, snapshot in written.items():
        register_external_table(spark, f"{mart}.{name}", snapshot)


def sales_mart_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales mart from the order database and report its sales by month, country and category."""
    dimensions = {
        "customers": customer_gold_frame(spark, source_dir).where("CustomerId IS NOT NULL"),
        "addresses": address_standardize(spark, source_dir),
        "products": product_catalog_cleanse(spark, source_dir),
    }
    load_sales_mart(spark, dimensions, read_source(spark, source_dir, "order_headers"), read_source(spark, source_dir, "order_lines"),
                    new_run_folder(spark, "sales-mart"), run_id_of(resolve_run_time(spark)))
    return run_sql_report(spark, "sales_by_month_country_category", mart="sales_mart")


def top_categories(lines: DataFrame) -> DataFrame:
    """The category that each customer spent most on, from (CustomerId, category, amount); ties go to the smaller text."""
    spent = lines.where("category IS NOT NULL").groupBy("CustomerId", "category").agg(
        F.sum(F.coalesce("amount", F.lit(0))).alias("spent"))
    return spent.groupBy("CustomerId").agg(F.min(F.struct(-F.col("spent"), "category")).alias("best")).select(
        "CustomerId", F.col("best.category").alias("top_category"))


def customer_360_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer: name, usable e-mail, country, orders, revenue, favourite category and balance.

    Every part is reduced to one row per customer before it is joined, so no join multiplies rows.
    """
    customers = customer_gold_frame(spark, source_dir).where("CustomerId IS NOT NULL").select("CustomerId", "Master_full_name")
    emails = customer_contact_standardize(spark, source_dir).where("email_valid").select("CustomerId", "email")
    countries = current_address_per_customer(spark, source_dir).select("CustomerId", "AddressId").join(
        address_standardize(spark, source_dir).select("AddressId", F.col("CountryRegion").alias("country")), "AddressId").drop("AddressId")
    value = customer_lifetime_value(spark, source_dir).select("CustomerId", "orders", "last_order", "revenue")
    sold = lines_with_current_header(spark, source_dir, ["CustomerId", "Status"]).where(
        F.col("CustomerId").isNotNull() & ~F.col("Status").isin(4, 6))
    categories = read_source(spark, source_dir, "catalog_products", ["ProductId", "CategoryName"]).select(
        "ProductId", F.lower(strip_ws("CategoryName")).alias("category"))
    favourites = top_categories(sold.join(categories, "ProductId").select("CustomerId", "category", line_amount().alias("amount")))
    balances = customer_account_statement(spark, source_dir).groupBy("CustomerId").agg(F.sum(F.col("charged") - F.col("paid")).alias("balance"))
    profile = customers
    for part in (emails, countries, value, favourites, balances):
        profile = profile.join(part, "CustomerId", "left")
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c)
    return profile.select("CustomerId", "Master_full_name", "email", "country", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                          "last_order", money("revenue"), "top_category", money("balance"))


def customer_360_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer profile as a gold layer, register it, and read it back by name."""
    publish_layer(spark, customer_360_frame(spark, source_dir), f"{new_run_folder(spark, 'customer-360')}/gold/customer_360",
                  "gold.customer_360", run_id_of(resolve_run_time(spark)))
    return read_table_by_name(spark, "gold.customer_360")
