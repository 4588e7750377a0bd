"""Merging customers entered under several ids into one master record, and re-keying their data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.graph import connected_components, star_edges
from tierline.operators.relational import current_orders
from tierline.plans.catalog import latest_customers
from tierline.plans.identity import contacts, match_name
from tierline.sources.extract import quote, read_source
from tierline.sources.layers import publish_layer, read_layer
from tierline.sources.workspace import new_run_folder

REKEYED_TABLES = ("order_headers", "crm_addresses", "payments")


def master_ids(latest: DataFrame) -> DataFrame:
    """CustomerId and master_id, the smallest id of the same person, for one-row-per-id customers.

    Two ids are one person when their normalized names are equal and so is a phone of at least 7
    digits or an e-mail, directly or through others. Ids that share a value are linked with the
    smallest of them, never with each other, so a value on very many customers stays cheap.
    """
    known = latest.select("CustomerId", match_name().alias("name")).join(contacts(latest), "CustomerId").where("name != ''")
    shared = [known.where(F.length("phone_digits") >= 7).select(F.col("CustomerId").alias("id"), F.struct("name", F.lit("p"), "phone_digits").alias("g")),
              known.where("email IS NOT NULL").select(F.col("CustomerId").alias("id"), F.struct("name", F.lit("e"), "email").alias("g"))]
    groups = shared[0].select("id", F.to_json("g").alias("g")).unionByName(shared[1].select("id", F.to_json("g").alias("g")))
    people = connected_components(latest.select(F.col("CustomerId").alias("id")), star_edges(groups, "id", "g"))
    return people.select(F.col("id").alias("CustomerId"), F.col("component").alias("master_id"))


def rekeyed(table: DataFrame, masters: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Every row of a table with ``key`` replaced by its master id; null and unknown ids stay as they are."""
    ids = masters.select(F.col("CustomerId").alias("__id"), F.col("master_id").alias("__master"))
    return table.join(ids, F.col(quote(key)) == F.col("__id"), "left").select(
        *[F.coalesce("__master", quote(key)).alias(c) if c == key else F.col(quote(c)) for c in table.columns])


def master_records(latest: DataFrame, masters: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person: master_id, members, email, phone_digits and orders.

    The contact values are the valid ones of the member changed last, ties by smaller id. ``orders``
    are current orders already keyed by master id; they are counted before they meet the people.
    """
    def newest(value: str, valid: str) -> Column:
        ranked = F.struct("ModifiedDate", (-F.col("CustomerId")).alias("id"), F.col(value).alias("value"))
        return F.max(F.when(F.col(valid), ranked)).getField("value").alias(value)

    members = contacts(latest).join(latest.select("CustomerId", "ModifiedDate"), "CustomerId").join(masters, "CustomerId")
    people = members.groupBy("master_id").agg(F.count(F.lit(1)).alias("members"), newest("email", "email_valid"),
                                              newest("phone_digits", "phone_valid"))
    counts = orders.groupBy(F.col("CustomerId").alias("master_id")).agg(F.count(F.lit(1)).alias("orders"))
    return people.join(counts, "master_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))


def customer_master_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every customer id to its master, re-key orders, addresses and payments, and return the master records."""
    folder = new_run_folder(spark, "master-merge")
    latest = latest_customers(spark, source_dir)
    # Read back from storage, so that the joins below shuffle both sides and can split a customer with very many rows.
    mapping = publish_layer(spark, master_ids(latest), f"{folder}/silver/customer_masters", "silver.customer_masters", "merge")
    masters = read_layer(spark, mapping.snapshot)
    tables = {}
    for table in REKEYED_TABLES:
        written = publish_layer(spark, rekeyed(read_source(spark, source_dir, table), masters), f"{folder}/silver/{table}_by_master",
                                f"silver.{table}_by_master", "merge")
        tables[table] = read_layer(spark, written.snapshot)
    return master_records(latest, masters, current_orders(tables["order_headers"], ["CustomerId"]))
