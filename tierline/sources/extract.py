"""Reading source extracts stored as one Parquet dataset per table.

A source folder holds ``<table>.parquet`` for each table of the order database.
Readers select the needed columns immediately so that Catalyst prunes the scan
(``ReadSchema`` lists only those columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The eight columns a customer load fetches from the customer master.
CUSTOMER_EXTRACT_COLUMNS = [
    "CustomerId", "Title", "FirstName", "MiddleName", "LastName",
    "CompanyName", "Phone", "ModifiedDate",
]

# The six tables of the order database, in landing order.
ORDER_DATABASE_TABLES = [
    "crm_customers", "crm_addresses", "catalog_products",
    "order_headers", "order_lines", "payments",
]


def source_path(source_dir: str, table: str) -> str:
    """Location of one source table in a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Read one source table, optionally keeping only ``columns`` (in that order)."""
    df = spark.read.parquet(source_path(source_dir, table))
    if columns is not None:
        df = df.select(*[quote(c) for c in columns])
    return df


def quote(name: str) -> str:
    """Quote a column name for ``select``/``col`` so dots and spaces are literal."""
    return "`" + name.replace("`", "``") + "`"
