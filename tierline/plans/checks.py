"""Quality, conformance and reconciliation jobs over the order database extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.audit import resolve_run_time
from tierline.operators import quality as Q
from tierline.operators.dedupe import dedupe_by_key
from tierline.operators.sketches import approx_distinct_profile, frequent_items
from tierline.plans.customers import (
    CUSTOMER_KEY,
    LayerTargets,
    read_customer_extract,
    run_customer_load,
    run_id_of,
    stamp_bronze,
)
from tierline.sources.extract import CUSTOMER_EXTRACT_COLUMNS, ORDER_DATABASE_TABLES, read_source
from tierline.sources.layers import publish_layer, read_layer, read_table_by_name, register_external_table
from tierline.sources.workspace import new_run_folder

# Contract of the customer extract: names and Spark SQL types, in load order.
CUSTOMER_CONTRACT = [
    ("CustomerId", "bigint"), ("Title", "string"), ("FirstName", "string"), ("MiddleName", "string"),
    ("LastName", "string"), ("CompanyName", "string"), ("Phone", "string"), ("ModifiedDate", "timestamp_ntz"),
]

# Types that downstream consumers expect of customer columns; Region is not in the extract.
EXPECTED_CUSTOMER_TYPES = [
    ("CustomerId", "int"), ("Title", "string"), ("FirstName", "string"), ("LastName", "string"),
    ("Phone", "bigint"), ("ModifiedDate", "date"), ("Region", "string"),
]

# Defaults for mandatory customer columns.
CUSTOMER_DEFAULTS = {"CompanyName": "Unknown", "Phone": "n/a", "ModifiedDate": "1900-01-01 00:00:00"}

# Child-to-parent references of the order database: (child table, child column, parent table, parent column).
REFERENCES = [
    ("order_headers", "CustomerId", "crm_customers", "CustomerId"),
    ("order_headers", "ShipToAddressId", "crm_addresses", "AddressId"),
    ("order_lines", "SalesOrderId", "order_headers", "SalesOrderId"),
    ("order_lines", "ProductId", "catalog_products", "ProductId"),
    ("payments", "SalesOrderId", "order_headers", "SalesOrderId"),
    ("payments", "CustomerId", "crm_customers", "CustomerId"),
    ("crm_addresses", "CustomerId", "crm_customers", "CustomerId"),
]


def duplicate_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys found on more than one extract row, with their row counts."""
    return Q.duplicate_keys(read_source(spark, source_dir, "crm_customers", [CUSTOMER_KEY]), [CUSTOMER_KEY])


def duplicate_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole rows of the eight-column extract that occur more than once, with their counts."""
    return Q.duplicate_rows(read_customer_extract(spark, source_dir))


def customer_schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type, declared nullability and null count of every customer column."""
    return Q.schema_profile(read_source(spark, source_dir, "crm_customers"))


def customer_type_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer values that do not convert to the types downstream consumers expect."""
    return Q.type_conformance(read_source(spark, source_dir, "crm_customers"), EXPECTED_CUSTOMER_TYPES)


def enforced_customer_bronze(spark: SparkSession, source: DataFrame, bronze_location: str,
                             run_time: str) -> DataFrame:
    """Validate ``source`` against the customer contract, then write it as bronze.

    A breach raises ``SchemaBreach`` before anything is written, so the
    previous bronze snapshot and its name stay as they were.
    """
    conforming = Q.enforce_schema(source, CUSTOMER_CONTRACT)
    w = publish_layer(spark, conforming, bronze_location, None, run_id_of(run_time))
    return read_layer(spark, w.snapshot)


def schema_enforced_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the customer extract against its contract, then land it as bronze, converted and ordered."""
    folder = new_run_folder(spark, "enforced-load")
    return enforced_customer_bronze(spark, read_source(spark, source_dir, "crm_customers"),
                                    f"{folder}/bronze/customer", resolve_run_time(spark))


def fill_mandatory_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with nulls in mandatory columns replaced by their declared defaults."""
    return Q.fill_defaults(read_source(spark, source_dir, "crm_customers"), CUSTOMER_DEFAULTS)


def source_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality report of each order database table, keyed by its first column."""
    parts = []
    for table in ORDER_DATABASE_TABLES:
        df = read_source(spark, source_dir, table)
        parts.append(Q.quality_report(df, [df.columns[0]]).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct, null and row counts for every order header column."""
    return Q.cardinality_profile(read_source(spark, source_dir, "order_headers"))


def source_target_row_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose counts differ between the customer extract and its stored bronze copy."""
    extract = read_customer_extract(spark, source_dir)
    folder = new_run_folder(spark, "row-diff")
    load = run_customer_load(spark, extract, LayerTargets.under(folder, "customer"), resolve_run_time(spark),
                             with_report=False, upto="bronze")
    target = load.gold.select(*CUSTOMER_EXTRACT_COLUMNS)
    return Q.row_count_diff(extract, target)


def orphan_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference and missing parent id: child rows carrying it (null references are not orphans).

    The child side is counted per id before the anti join, so each join sees
    one row per distinct id.
    """
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        refs = (read_source(spark, source_dir, child, [ccol]).where(F.col(ccol).isNotNull())
                .groupBy(F.col(ccol).alias("missing_id")).agg(F.count(F.lit(1)).alias("references")))
        parents = read_source(spark, source_dir, parent, [pcol]).where(F.col(pcol).isNotNull()) \
            .select(F.col(pcol).alias("missing_id"))
        parts.append(refs.join(parents, "missing_id", "left_anti")
                     .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                             F.col("missing_id").cast("bigint"), "references"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def billable_rule():
    """Billable-line rule: a positive quantity, a price and a product."""
    return (F.col("OrderQty") > 0) & F.col("UnitPrice").isNotNull() & F.col("ProductId").isNotNull()


def billable_line_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines passing the rule; false and unknown rows are dropped, repeats kept."""
    return read_source(spark, source_dir, "order_lines").where(billable_rule())


def order_line_exact_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with re-sent copies removed: one row per SalesOrderDetailId."""
    return dedupe_by_key(read_source(spark, source_dir, "order_lines"), ["SalesOrderDetailId"])


# Quarantine rules in reporting order.
QUARANTINE_RULES = ["null_product", "unknown_product", "null_price", "bad_quantity", "unknown_order", "repeat"]


def tag_line_rules(lines: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines with ``failed_rules``: the names of every rule each row breaks, in rule order.

    Exact copies are first collapsed into one row with their count (a grouped
    count with map-side combining, so a line re-sent very often never forms a
    large group), and the parent checks run on the collapsed rows, joined
    against the distinct parent ids. Each collapsed row is then expanded back
    to its count: the first copy carries the rules it breaks, every further
    copy also carries 'repeat'. The result is deterministic, whatever the
    input's partitioning or order.
    """
    cols = lines.columns
    copies = lines.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("__copies"))
    known_products = products.select("ProductId").distinct().withColumn("__known_product", F.lit(True))
    known_orders = headers.select("SalesOrderId").distinct().withColumn("__known_order", F.lit(True))
    checked = copies.join(known_products, "ProductId", "left").join(known_orders, "SalesOrderId", "left")
    expanded = checked.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    conditions = {
        "null_product": F.col("ProductId").isNull(),
        "unknown_product": F.col("ProductId").isNotNull() & F.col("__known_product").isNull(),
        "null_price": F.col("UnitPrice").isNull(),
        "bad_quantity": F.col("OrderQty") <= 0,
        "unknown_order": F.col("__known_order").isNull(),
        "repeat": F.col("__copy") > 1,
    }
    rules = F.filter(F.array(*[F.when(conditions[name], F.lit(name)) for name in QUARANTINE_RULES]),
                     lambda x: x.isNotNull())
    return expanded.select(*cols, rules.alias("failed_rules"))


def order_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean and quarantined order lines as layers; return the quarantine read back."""
    lines = read_source(spark, source_dir, "order_lines")
    tagged = tag_line_rules(lines, read_source(spark, source_dir, "catalog_products", ["ProductId"]),
                            read_source(spark, source_dir, "order_headers", ["SalesOrderId"]))
    folder = new_run_folder(spark, "line-quarantine")
    staged = f"{folder}/tagged"
    tagged.write.mode("errorifexists").parquet(staged)
    stored = spark.read.parquet(staged)
    rid = run_id_of(resolve_run_time(spark))
    clean = publish_layer(spark, stored.where(F.size("failed_rules") == 0).drop("failed_rules"),
                          f"{folder}/silver/order_lines", None, rid)
    quarantine = publish_layer(spark, stored.where(F.size("failed_rules") > 0),
                               f"{folder}/quarantine/order_lines", None, rid)
    check_split(lines, read_layer(spark, clean.snapshot), read_layer(spark, quarantine.snapshot))
    return read_layer(spark, quarantine.snapshot)


class SplitMismatch(RuntimeError):
    """Clean and quarantined rows do not add up to the input."""


def check_split(source: DataFrame, clean: DataFrame, quarantine: DataFrame) -> None:
    """Raise unless clean plus quarantine hold as many rows as the input (one small aggregate each)."""
    counts = Q.count_rows_by("part", [("input", "n", source.select(F.lit(1))),
                                      ("clean", "n", clean.select(F.lit(1))),
                                      ("quarantine", "n", quarantine.select(F.lit(1)))]).collect()
    n = {r["part"]: r["n"] for r in counts}
    if n["clean"] + n["quarantine"] != n["input"]:
        raise SplitMismatch(f"input {n['input']} rows, clean {n['clean']}, quarantine {n['quarantine']}")


def approx_distinct_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every order line column, in one pass with bounded memory."""
    return approx_distinct_profile(read_source(spark, source_dir, "order_lines"))


def approx_top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The most frequent products on order lines, from a bounded-memory frequent-items sketch."""
    lines = read_source(spark, source_dir, "order_lines", ["ProductId"]).where(F.col("ProductId").isNotNull())
    return (frequent_items(lines, "ProductId", k)
            .select(F.col("rank"), F.col("item").cast("bigint").alias("ProductId"),
                    F.col("estimate").cast("bigint").alias("approx_lines")))


def land_tables(spark: SparkSession, sources: dict[str, DataFrame], folder: str, run_time: str,
                source_label: str = "crm", namespace: str = "bronze", max_parallel: int = 4) -> dict[str, str]:
    """Land several tables as bronze layers at once; returns each table's snapshot folder.

    The writes are independent Spark jobs submitted from up to
    ``max_parallel`` driver threads, so small tables do not wait behind the
    largest one and the cluster stays busy. Catalog registration then runs
    in order on the calling thread.
    """
    from concurrent.futures import ThreadPoolExecutor

    rid = run_id_of(run_time)

    def land(table: str) -> str:
        return publish_layer(spark, stamp_bronze(sources[table], run_time, source_label),
                             f"{folder}/{namespace}/{table}", None, rid).snapshot

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(sources)))) as pool:
        snapshots = dict(zip(sources, pool.map(land, list(sources))))
    for table, snapshot in snapshots.items():
        register_external_table(spark, f"{namespace}.{table}", snapshot)
    return snapshots


def source_tables_bronze_landing(spark: SparkSession, source_dir: str, source_label: str = "crm") -> DataFrame:
    """Land each order database table as its own bronze layer and reconcile its count with the source.

    The comparison is stored beside the layers; a table whose counts differ stops the job.
    """
    run_time = resolve_run_time(spark)
    folder = new_run_folder(spark, "bronze-landing")
    sources = {table: read_source(spark, source_dir, table) for table in ORDER_DATABASE_TABLES}
    land_tables(spark, sources, folder, run_time, source_label)
    parts = []
    for table in ORDER_DATABASE_TABLES:
        src = sources[table]
        stored = read_table_by_name(spark, f"bronze.{table}")
        counts = Q.reconcile_counts(Q.count_rows_by("table_name", [
            (table, "expected", src.select(src.columns[0])), (table, "actual", stored.select(stored.columns[0]))]),
            "table_name")
        parts.append(counts.withColumn("columns", F.lit(len(stored.columns)).cast("int")))
    compared = parts[0]
    for p in parts[1:]:
        compared = compared.unionByName(p)
    return landed_counts(compared, f"{folder}/reconciliation")


def landed_counts(compared: DataFrame, location: str) -> DataFrame:
    """Store the comparison (table_name, expected, actual, columns); raise when a count differs."""
    compared.write.parquet(location)
    compared = compared.sparkSession.read.parquet(location)
    lost = [r["table_name"] for r in compared.where(~F.col("expected").eqNullSafe(F.col("actual"))).collect()]
    if lost:
        raise ValueError(f"bronze and source differ in {', '.join(sorted(lost))}; see {location}")
    return compared.select("table_name", F.col("actual").alias("rows"), "columns")
