"""Layer management jobs: partitioned layers, schema replacement, registration,
the order header layered load and watermark-based incremental extracts."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.audit import ingestion_date_text, resolve_run_time, run_timestamp
from tierline.functions.text import space_trim
from tierline.operators.relational import current_orders, month_text
from tierline.plans.customers import (
    LayerTargets,
    read_customer_extract,
    reconcile_layer,
    run_customer_load,
    run_id_of,
    stamp_bronze,
)
from tierline.sources import storage
from tierline.sources.extract import CUSTOMER_EXTRACT_COLUMNS, read_source
from tierline.sources.layers import (
    publish_layer,
    read_layer,
    read_table_by_name,
    register_external_table,
    write_layer,
)
from tierline.sources.workspace import new_run_folder

# Month the packaged partitioned-layer job reads back.
DEFAULT_MONTH = "2024-03"


def write_lines_by_month(lines: DataFrame, location: str, only_listed_months: bool = False) -> None:
    """Write order lines partitioned by ``modified_month`` ('yyyy-MM' of ModifiedDate).

    With ``only_listed_months`` the write replaces just the months present in
    ``lines`` and leaves every other month's folder as it was.
    """
    by_month = lines.withColumn("modified_month", month_text(F.col("ModifiedDate")))
    write_layer(by_month, location, partition_by=["modified_month"], replace_partitions_only=only_listed_months)


def read_month(spark: SparkSession, location: str, month: str) -> DataFrame:
    """Rows of one month; the filter on the partition column prunes all other folders."""
    return read_layer(spark, location).where(F.col("modified_month") == F.lit(month))


def partitioned_layer_write(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Write order lines partitioned by month and read one month back, pruning the others."""
    location = f"{new_run_folder(spark, 'lines-by-month')}/bronze/order_lines"
    write_lines_by_month(read_source(spark, source_dir, "order_lines"), location)
    return read_month(spark, location, month)


def layer_schema_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write addresses as a layer, then overwrite it with a changed schema; read it back by name."""
    run_time = resolve_run_time(spark)
    location = f"{new_run_folder(spark, 'schema-replace')}/bronze/addresses"
    name = "bronze.addresses"
    addresses = read_source(spark, source_dir, "crm_addresses")
    write_layer(addresses, location)
    register_external_table(spark, name, location)
    replaced = addresses.drop("AddressLine2").withColumn("ingestion_date", ingestion_date_text(run_time))
    write_layer(replaced, location)
    register_external_table(spark, name, location)
    return read_table_by_name(spark, name)


def register_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the customer load, register its layers again (idempotent) and count each through its name."""
    targets = LayerTargets.under(new_run_folder(spark, "register-layers"), "customer")
    load = run_customer_load(spark, read_customer_extract(spark, source_dir), targets, resolve_run_time(spark),
                             with_report=False)
    parts = []
    for label, table, snapshot in [("bronze", targets.bronze_table, load.bronze_snapshot),
                                   ("silver", targets.silver_table, load.silver_snapshot),
                                   ("gold", targets.gold_table, load.gold_snapshot)]:
        register_external_table(spark, table, snapshot)
        parts.append(read_table_by_name(spark, table).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(label).alias("table_name"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Order header text columns that lose outer spaces in silver.
ORDER_TEXT_COLUMNS = ["ShipMethod", "PurchaseOrderNumber", "AccountNumber", "Comment"]


def build_order_silver(bronze: DataFrame, run_time: str) -> DataFrame:
    """One current row per SalesOrderId with trimmed text columns and the processing time."""
    cur = current_orders(bronze)
    return cur.withColumns({c: space_trim(c) for c in ORDER_TEXT_COLUMNS}).withColumn(
        "processed_timestamp", run_timestamp(run_time))


def run_order_headers_load(spark: SparkSession, headers: DataFrame, targets: LayerTargets, run_time: str,
                           source_label: str = "crm") -> DataFrame:
    """Bronze, silver and gold order header layers, each read back from storage; returns gold.

    After each layer write its stored row count is reconciled with what the
    source implies (all rows for bronze, distinct SalesOrderId for silver and
    gold) and the row is kept under the report location of the run.
    """
    rid = run_id_of(run_time)
    counts = headers.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("SalesOrderId").alias("orders")).first()
    expected = {"bronze": int(counts["rows"]), "silver": int(counts["orders"]), "gold": int(counts["orders"])}
    report_root = (f"{targets.report_location}/run={rid}.{uuid.uuid4().hex[:12]}"
                   if targets.report_location else None)

    def reconcile(layer: str, stored: DataFrame) -> None:
        if report_root:
            write_layer(reconcile_layer(stored, layer, expected[layer]).coalesce(1),
                        f"{report_root}/reconciliation/layer={layer}", mode="errorifexists")

    bronze_w = publish_layer(spark, stamp_bronze(headers, run_time, source_label), targets.bronze_location,
                             targets.bronze_table, rid)
    bronze = read_layer(spark, bronze_w.snapshot)
    reconcile("bronze", bronze)
    silver_w = publish_layer(spark, build_order_silver(bronze, run_time), targets.silver_location,
                             targets.silver_table, rid)
    silver = read_layer(spark, silver_w.snapshot)
    reconcile("silver", silver)
    gold = silver.select(*headers.columns, "ingestion_date", "processed_timestamp", "source_system",
                         F.lit("Active").alias("record_status"))
    gold_w = publish_layer(spark, gold, targets.gold_location, targets.gold_table, rid)
    stored_gold = read_layer(spark, gold_w.snapshot)
    reconcile("gold", stored_gold)
    return stored_gold


def order_headers_layered_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver (current revision) and gold order header layers; returns gold."""
    targets = LayerTargets.under(new_run_folder(spark, "order-load"), "order_headers")
    return run_order_headers_load(spark, read_source(spark, source_dir, "order_headers"), targets,
                                  resolve_run_time(spark))


def _load_state(spark: SparkSession, bronze_location: str) -> dict:
    text = storage.read_text_file(spark, f"{bronze_location}/_watermark.json")
    return json.loads(text) if text else {"watermark": None, "committed": []}


def read_incremental_bronze(spark: SparkSession, bronze_location: str) -> DataFrame | None:
    """All rows appended by committed incremental runs (None before the first run)."""
    committed = _load_state(spark, bronze_location)["committed"]
    if not committed:
        return None
    return spark.read.parquet(*[f"{bronze_location}/{name}" for name in committed])


def incremental_customer_extract(spark: SparkSession, source: DataFrame, bronze_location: str, run_time: str,
                                 source_label: str = "crm") -> DataFrame:
    """Append customer rows changed since the stored watermark to bronze; advance the watermark.

    The state file ``_watermark.json`` holds the watermark and the folders of
    committed appends. Each run writes its rows to a folder of its own and then
    rewrites the state file in one write; a run that stops before that leaves
    the watermark and the committed set unchanged, so its folder is never read
    and the rerun appends each row exactly once. Rows with a null
    ModifiedDate are never extracted.
    """
    state = _load_state(spark, bronze_location)
    mark = state["watermark"]
    rows = source.select(*CUSTOMER_EXTRACT_COLUMNS).where(F.col("ModifiedDate").isNotNull())
    if mark is not None:
        rows = rows.where(F.col("ModifiedDate") > F.lit(mark).cast("timestamp_ntz"))
    name = f"append={run_id_of(run_time)}.{uuid.uuid4().hex[:12]}"
    write_layer(stamp_bronze(rows, run_time, source_label), f"{bronze_location}/{name}", mode="errorifexists")
    appended = read_layer(spark, f"{bronze_location}/{name}")
    top = appended.agg(F.max("ModifiedDate").alias("m")).collect()[0]["m"]
    new_state = {"watermark": top.strftime("%Y-%m-%d %H:%M:%S.%f") if top is not None else mark,
                 "committed": state["committed"] + [name]}
    storage.write_text_file(spark, f"{bronze_location}/_watermark.json", json.dumps(new_state))
    return appended


def watermark_incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental extract of changed customers into a fresh bronze location."""
    location = f"{new_run_folder(spark, 'incremental')}/bronze/customer"
    return incremental_customer_extract(spark, read_source(spark, source_dir, "crm_customers"), location,
                                        resolve_run_time(spark))
