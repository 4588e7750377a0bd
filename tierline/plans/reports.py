"""Analytical SQL over the registered gold tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.audit import resolve_run_time
from tierline.plans.customers import LayerTargets, read_customer_extract, run_customer_load
from tierline.plans.layers_jobs import run_order_headers_load
from tierline.sources.extract import read_source
from tierline.sources.workspace import new_run_folder

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The text of a packaged SQL report."""
    return (SQL_DIR / f"{name}.sql").read_text()


def run_sql_report(spark: SparkSession, name: str, **parameters) -> DataFrame:
    """Run a packaged SQL report with named parameters (``:name`` markers)."""
    return spark.sql(sql_text(name), args=parameters)


def top_customers_sql_report(spark: SparkSession, source_dir: str, year: int = 2024, k: int = 10) -> DataFrame:
    """Load customer and order header layers, register them, and run the top-customer SQL."""
    run_time = resolve_run_time(spark)
    folder = new_run_folder(spark, "sql-report")
    run_customer_load(spark, read_customer_extract(spark, source_dir), LayerTargets.under(folder, "customer"),
                      run_time, with_report=False)
    run_order_headers_load(spark, read_source(spark, source_dir, "order_headers"),
                           LayerTargets.under(folder, "order_headers"), run_time)
    return run_sql_report(spark, "top_customers_by_shipped_revenue", year=year, k=k)
