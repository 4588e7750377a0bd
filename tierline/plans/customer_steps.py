"""The customer load one step at a time, for inspecting each transformation on its own.

Each job returns the customer data as it stands after one step of the
silver build (dedupe, sort, trim, title case, null-to-empty parts, full name,
digits-only phone, processing time, final column order), or one of the
source checks on its own (row count, null counts, distinct rows, per-row
null flags), or a bounded preview. Steps are cumulative: every job applies
the steps before it, exactly as the silver build does, so a step's output is
what the next step sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.audit import resolve_run_time, run_timestamp
from tierline.functions.text import digits_only, space_trim, title_case
from tierline.operators import quality as Q
from tierline.operators.dedupe import keep_latest
from tierline.operators.relational import sort_by_key, top_k
from tierline.plans.customers import (
    CUSTOMER_KEY,
    SILVER_COLUMNS,
    build_gold,
    build_silver,
    full_name,
    read_customer_extract,
    stamp_bronze,
)

TRIMMED = ["Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone"]
TITLE_CASED = ["Title", "FirstName", "MiddleName", "LastName"]
NAME_PARTS = ["FirstName", "MiddleName", "LastName"]
# Rows shown by the preview job.
PREVIEW_ROWS = 20


def _bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return stamp_bronze(read_customer_extract(spark, source_dir), resolve_run_time(spark))


def deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per CustomerId: the latest version (null keys as one row)."""
    return keep_latest(_bronze(spark, source_dir), [CUSTOMER_KEY], ["ModifiedDate"])


def sorted_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated customers in ascending key order, null key first."""
    return sort_by_key(deduplicated(spark, source_dir), [CUSTOMER_KEY])


def trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title, name parts, company and phone without outer spaces."""
    return deduplicated(spark, source_dir).withColumns({c: space_trim(c) for c in TRIMMED})


def title_cased(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title and name parts title-cased; the company keeps its case."""
    return trimmed(spark, source_dir).withColumns({c: title_case(c) for c in TITLE_CASED})


def name_parts_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name parts with null replaced by empty text, ready to be joined."""
    return title_cased(spark, source_dir).withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in NAME_PARTS})


def with_full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adds FullName: first, middle and last name joined by single spaces (never null)."""
    return title_cased(spark, source_dir).withColumn("FullName", full_name(NAME_PARTS))


def with_derived_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adds FullName and replaces Phone by its digits under the new name ``phone``."""
    df = with_full_name(spark, source_dir)
    return df.select(*[c for c in df.columns if c != "Phone"], digits_only("Phone").alias("phone"))


def with_digits_only_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """CustomerId with the ASCII digits of its phone."""
    return trimmed(spark, source_dir).select(CUSTOMER_KEY, digits_only("Phone").alias("phone"))


def with_processing_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adds processed_timestamp, the run time of the load."""
    return with_derived_columns(spark, source_dir).withColumn(
        "processed_timestamp", run_timestamp(resolve_run_time(spark)))


def reordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver columns in their published order."""
    return with_processing_time(spark, source_dir).select(*SILVER_COLUMNS)


def titled_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """CustomerId, Title, FullName and the titled name shown in gold."""
    run_time = resolve_run_time(spark)
    silver = build_silver(_bronze(spark, source_dir), run_time)
    return silver.select(CUSTOMER_KEY, "Title", "FullName",
                         F.concat_ws(" ", F.col("Title"), F.col("FullName")).alias("Master_full_name"))


def extract_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the customer extract."""
    return Q.row_count(read_customer_extract(spark, source_dir))


def extract_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every extract column, in one row."""
    return Q.null_counts(read_customer_extract(spark, source_dir))


def extract_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct whole extract rows."""
    return Q.distinct_row_count(read_customer_extract(spark, source_dir))


def null_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract row with ``null_columns``: the names of its columns that are null, in order."""
    extract = read_customer_extract(spark, source_dir)
    marks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in extract.columns])
    return extract.withColumn("null_columns", F.filter(marks, lambda x: x.isNotNull()))


def gold_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of gold customers in key order (a bounded preview)."""
    run_time = resolve_run_time(spark)
    gold = build_gold(build_silver(_bronze(spark, source_dir), run_time))
    ranked = top_k(gold, PREVIEW_ROWS, [F.col(CUSTOMER_KEY).asc_nulls_first()], rank_col="row")
    return ranked.select("row", *gold.columns)
