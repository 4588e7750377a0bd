"""The customer master load: source extract -> bronze -> silver -> gold.

* Bronze keeps every extracted row unchanged and stamps it with the text
  ingestion date of the run and the source label.
* Silver keeps one row per customer key (the latest version), trims and
  title-cases the name parts, builds a full name, keeps only the digits of
  the phone and stamps the processing time.
* Gold adds the titled full name and an active status; it aggregates nothing.

Each layer is published as a snapshot of the run and registered as an
external table (see ``tierline.sources.layers``), and each layer after bronze
reads the previous one back from storage. Bronze and gold are pure
projections (no shuffle); silver needs exactly one shuffle, on the key.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.audit import ingestion_date_text, resolve_run_time, run_timestamp
from tierline.functions.text import digits_only, space_trim, title_case
from tierline.operators.dedupe import keep_latest
from tierline.operators.quality import quality_report
from tierline.sources.extract import CUSTOMER_EXTRACT_COLUMNS, read_source
from tierline.sources.jdbc import JdbcConnection, read_table
from tierline.sources import storage
from tierline.sources.layers import (
    CURRENT,
    publish_layer,
    read_layer,
    read_table_by_name,
    remove_replaced_snapshots,
    write_layer,
)
from tierline.sources.workspace import new_run_folder

CUSTOMER_KEY = "CustomerId"
DEFAULT_SOURCE_LABEL = "crm"

SILVER_COLUMNS = ["CustomerId", "Title", "FullName", "CompanyName", "phone",
                  "ingestion_date", "processed_timestamp", "source_system"]
GOLD_COLUMNS = ["CustomerId", "Title", "Master_full_name", "CompanyName", "phone",
                "ingestion_date", "processed_timestamp", "source_system", "record_status"]

_TRIMMED = ["Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone"]
_TITLE_CASED = ["Title", "FirstName", "MiddleName", "LastName"]
_NAME_PARTS = ["FirstName", "MiddleName", "LastName"]


def run_id_of(run_time: str) -> str:
    """A folder-safe id for a run time: its digits."""
    return re.sub(r"[^0-9]", "", run_time)


def stamp_bronze(extract: DataFrame, run_time: str, source_label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Append ``ingestion_date`` ('dd-MM-yyyy' of the run time) and ``source_system``."""
    return extract.withColumns({
        "ingestion_date": ingestion_date_text(run_time),
        "source_system": F.lit(source_label),
    })


def full_name(parts: list[str], skip_blank: bool = False) -> Column:
    """Join name parts with single spaces, a null part counting as empty.

    The result is never null; a missing middle name leaves two spaces. With
    ``skip_blank`` empty parts are left out instead.
    """
    if skip_blank:
        cleaned = [F.when(F.col(p) != "", F.col(p)) for p in parts]
        return F.concat_ws(" ", *cleaned)
    return F.concat_ws(" ", *[F.coalesce(F.col(p), F.lit("")) for p in parts])


def cleanse_customers(latest: DataFrame, run_time: str, skip_blank: bool = False) -> DataFrame:
    """The silver cleansing of one-row-per-key customers (no survivor choice)."""
    trimmed = latest.withColumns({c: space_trim(c) for c in _TRIMMED})
    cased = trimmed.withColumns({c: title_case(c) for c in _TITLE_CASED})
    return cased.select(
        "CustomerId", "Title",
        full_name(_NAME_PARTS, skip_blank).alias("FullName"),
        "CompanyName",
        digits_only("Phone").alias("phone"),
        "ingestion_date",
        run_timestamp(run_time).alias("processed_timestamp"),
        "source_system",
    )


def build_silver(bronze: DataFrame, run_time: str, skip_blank: bool = False) -> DataFrame:
    """One row per key (latest ModifiedDate, then greatest remaining columns), cleansed."""
    latest = keep_latest(bronze, [CUSTOMER_KEY], ["ModifiedDate"])
    return cleanse_customers(latest, run_time, skip_blank)


def build_gold(silver: DataFrame) -> DataFrame:
    """Titled full name and active status; one row per silver row."""
    return silver.select(
        "CustomerId", "Title",
        F.concat_ws(" ", F.col("Title"), F.col("FullName")).alias("Master_full_name"),
        "CompanyName", "phone", "ingestion_date", "processed_timestamp", "source_system",
        F.lit("Active").alias("record_status"),
    )


@dataclass(frozen=True)
class LayerTargets:
    """Locations and table names of the three layers of one table."""

    bronze_location: str
    silver_location: str
    gold_location: str
    bronze_table: str | None = None
    silver_table: str | None = None
    gold_table: str | None = None
    report_location: str | None = None
    fmt: str = "parquet"

    @classmethod
    def under(cls, folder: str, entity: str, namespace_prefix: str = "") -> "LayerTargets":
        return cls(
            bronze_location=f"{folder}/bronze/{entity}",
            silver_location=f"{folder}/silver/{entity}",
            gold_location=f"{folder}/gold/{entity}",
            bronze_table=f"{namespace_prefix}bronze.{entity}",
            silver_table=f"{namespace_prefix}silver.{entity}",
            gold_table=f"{namespace_prefix}gold.{entity}",
            report_location=f"{folder}/reports/{entity}",
        )


@dataclass
class CustomerLoad:
    """What a customer load produced: the report, layer snapshots and reconciliation.

    ``gold`` is the last layer the load built, read back: gold through its
    registered name, or bronze/silver when ``upto`` stopped the load earlier.
    """

    report: DataFrame | None
    bronze_snapshot: str
    silver_snapshot: str
    gold_snapshot: str
    reconciliation: DataFrame | None
    gold: DataFrame


def expected_layer_counts(extract: DataFrame) -> dict[str, int]:
    """Rows expected per layer: all source rows in bronze, distinct keys (null once) in silver and gold.

    One aggregate over the key column only.
    """
    key = F.col(CUSTOMER_KEY)
    r = extract.select(key).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(key) + F.coalesce(F.max(key.isNull().cast("int")), F.lit(0))).alias("keys"),
    ).first()
    return {"bronze": int(r["rows"]), "silver": int(r["keys"]), "gold": int(r["keys"])}


def reconcile_layer(stored: DataFrame, layer: str, expected: int) -> DataFrame:
    """One row (layer, expected, actual, difference, ok) for a stored layer."""
    return stored.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit(layer).alias("layer"), F.lit(expected).cast("bigint").alias("expected"),
        F.col("actual").cast("bigint").alias("actual"),
        (F.col("actual") - F.lit(expected)).cast("bigint").alias("difference"),
        (F.col("actual") == F.lit(expected)).alias("ok"))


def run_customer_load(spark: SparkSession, extract: DataFrame, targets: LayerTargets,
                      run_time: str, source_label: str = DEFAULT_SOURCE_LABEL,
                      with_report: bool = True, upto: str = "gold",
                      check_stored_bronze: bool = False) -> CustomerLoad:
    """Run the layered customer load for one run time.

    ``extract`` is the eight-column source extract (from Parquet or JDBC).
    The quality report is written next to the layers before the curated
    layers are built and never stops the load. Each layer is published as the
    snapshot of this run and, right after its write, its stored row count is
    reconciled with the count the source implies; the reconciliation rows are
    kept with the run. A rerun writes every layer again, so a stopped run followed
    by a rerun ends in the same state as one clean run. ``upto`` stops after
    'bronze' or 'silver'. What a load replaced stays stored until ``remove_replaced_loads``.

    With ``check_stored_bronze`` the source is read once: bronze is landed
    first and the report and expected counts are taken from the stored bronze
    rows. Use it for live databases, where two reads of a changing table would
    see different rows.
    """
    rid = run_id_of(run_time)
    # Each attempt keeps its own folders, which its name ties together; a rerun never rewrites an earlier attempt's files.
    attempt = uuid.uuid4().hex[:12]
    report_root = f"{targets.report_location}/run={rid}.{attempt}" if targets.report_location else None
    report = None
    expected = None

    def land_bronze():
        w = publish_layer(spark, stamp_bronze(extract, run_time, source_label),
                          targets.bronze_location, targets.bronze_table, rid, targets.fmt, attempt=attempt)
        return w, read_layer(spark, w.snapshot, targets.fmt)

    bronze_w = bronze = None
    checked = extract
    if check_stored_bronze:
        bronze_w, bronze = land_bronze()
        checked = bronze.select(*extract.columns)
    if with_report:
        stats = quality_report(checked, [CUSTOMER_KEY], with_key_count=True)
        if report_root:
            write_layer(stats.coalesce(1), f"{report_root}/quality", mode="errorifexists")
            stats = read_layer(spark, f"{report_root}/quality")
        report = stats.where(F.col("check") != "distinct_keys")
        if upto == "gold":
            # The report pass already counted rows and keys; reuse them instead of rescanning the source.
            found = {r["check"]: int(r["value"]) for r in
                     stats.where(F.col("check").isin("rows", "distinct_keys")).collect()}
            expected = {"bronze": found["rows"], "silver": found["distinct_keys"], "gold": found["distinct_keys"]}
    elif upto == "gold":
        expected = expected_layer_counts(checked)
    checks: list[DataFrame] = []

    def reconcile(layer: str, stored: DataFrame) -> None:
        if expected is None:
            return
        row = reconcile_layer(stored, layer, expected[layer])
        if report_root:
            write_layer(row.coalesce(1), f"{report_root}/reconciliation/layer={layer}", mode="errorifexists")
            row = read_layer(spark, f"{report_root}/reconciliation/layer={layer}").select(
                F.lit(layer).alias("layer"), "expected", "actual", "difference", "ok")
        checks.append(row)

    if bronze_w is None:
        bronze_w, bronze = land_bronze()
    if upto == "bronze":
        return CustomerLoad(report, bronze_w.snapshot, "", "", None, bronze)
    reconcile("bronze", bronze)

    silver_w = publish_layer(spark, build_silver(bronze, run_time), targets.silver_location,
                             targets.silver_table, rid, targets.fmt, attempt=attempt)
    silver = read_layer(spark, silver_w.snapshot, targets.fmt)
    if upto == "silver":
        return CustomerLoad(report, bronze_w.snapshot, silver_w.snapshot, "", None, silver)
    reconcile("silver", silver)

    gold_w = publish_layer(spark, build_gold(silver), targets.gold_location,
                           targets.gold_table, rid, targets.fmt, attempt=attempt)
    gold_stored = read_layer(spark, gold_w.snapshot, targets.fmt)
    reconcile("gold", gold_stored)
    recon = checks[0].unionByName(checks[1]).unionByName(checks[2])

    gold = read_table_by_name(spark, targets.gold_table) if targets.gold_table else gold_stored
    return CustomerLoad(report, bronze_w.snapshot, silver_w.snapshot, gold_w.snapshot, recon, gold)


def remove_replaced_loads(spark: SparkSession, targets: LayerTargets) -> list[str]:
    """Remove the stored layers of loads that the newest complete load replaced; return their folders.

    A load is complete with its gold layer, the last it writes. Its bronze and silver stay too, also when a
    later load stopped after writing newer ones. Only layers written by this process are removed.
    """
    current = storage.read_text_file(spark, f"{targets.gold_location}/{CURRENT}")
    if current is None:
        return []
    layers = [(targets.bronze_location, targets.bronze_table), (targets.silver_location, targets.silver_table),
              (targets.gold_location, targets.gold_table)]
    return [folder for location, name in layers
            for folder in remove_replaced_snapshots(spark, location, f"{location.rstrip('/')}/{current}", name)]


def stored_layer_counts(spark: SparkSession, targets: LayerTargets) -> DataFrame:
    """Rows stored under each layer's location, whatever snapshot holds them: layer, source_system, rows."""
    parts = []
    for layer, location in (("bronze", targets.bronze_location), ("silver", targets.silver_location), ("gold", targets.gold_location)):
        rows = spark.read.format(targets.fmt).option("recursiveFileLookup", "true").load(location)
        parts.append(rows.groupBy("source_system").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), "source_system", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_customers_from_database(spark: SparkSession, conn: JdbcConnection, table: str, targets: LayerTargets,
                                 run_time: str | None = None, source_label: str = DEFAULT_SOURCE_LABEL,
                                 num_partitions: int = 8) -> CustomerLoad:
    """Load the customer table of a database into bronze, silver and gold.

    The eight columns of the extract are read in ``num_partitions`` parallel ranges of the
    customer id; rows with a null id come with the first range. The database is read once:
    report and counts come from the stored bronze rows. ``run_time`` is the session's by default.
    """
    extract = read_table(spark, conn, table, CUSTOMER_EXTRACT_COLUMNS, CUSTOMER_KEY, num_partitions)
    return run_customer_load(spark, extract, targets, run_time or resolve_run_time(spark), source_label,
                             check_stored_bronze=True)


# ---------------------------------------------------------------------------
# Jobs over a source folder: each call loads into a fresh folder of the
# session's work area and registers the layers under bronze/silver/gold.


def read_customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight columns a customer load fetches; the scan reads only these."""
    return read_source(spark, source_dir, "crm_customers", CUSTOMER_EXTRACT_COLUMNS)


def _job_targets(spark: SparkSession) -> LayerTargets:
    return LayerTargets.under(new_run_folder(spark, "customer-load"), "customer")


def customer_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the customer extract as bronze and return bronze read back from storage."""
    load = run_customer_load(spark, read_customer_extract(spark, source_dir), _job_targets(spark),
                             resolve_run_time(spark), with_report=False, upto="bronze")
    return load.gold


def customer_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build bronze then silver customers; return silver read back from storage."""
    load = run_customer_load(spark, read_customer_extract(spark, source_dir), _job_targets(spark),
                             resolve_run_time(spark), with_report=False, upto="silver")
    return load.gold


def customer_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all three customer layers; return gold read through its registered name."""
    load = run_customer_load(spark, read_customer_extract(spark, source_dir), _job_targets(spark),
                             resolve_run_time(spark), with_report=False)
    return load.gold


def customer_layered_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole customer load with its quality report; gold read back by name."""
    load = run_customer_load(spark, read_customer_extract(spark, source_dir), _job_targets(spark),
                             resolve_run_time(spark))
    return load.gold


def customer_gold_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customers computed in one plan without writing layers, for joins in reports."""
    run_time = resolve_run_time(spark)
    bronze = stamp_bronze(read_customer_extract(spark, source_dir), run_time)
    return build_gold(build_silver(bronze, run_time))


def customer_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality checks of the customer extract before loading."""
    return quality_report(read_customer_extract(spark, source_dir), [CUSTOMER_KEY])


def load_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the layered load and return its stored count reconciliation per layer."""
    load = run_customer_load(spark, read_customer_extract(spark, source_dir), _job_targets(spark),
                             resolve_run_time(spark), with_report=False)
    return load.reconciliation
