"""Jobs over the customer change feed: merge, history, as-of state, refresh and delay report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.audit import ingestion_date_text, resolve_run_time
from tierline.operators.cdc import apply_changes, extend_history, snapshot_changes, state_as_of, version_history
from tierline.operators.dedupe import dedupe_by_key, keep_latest
from tierline.operators.relational import month_text, whole_seconds_between
from tierline.plans.customers import build_gold, cleanse_customers
from tierline.sources import storage
from tierline.sources.buckets import buckets_of, create_buckets, read_buckets, register_buckets, replace_buckets
from tierline.sources.extract import read_source
from tierline.sources.layers import publish_layer, read_layer, read_table_by_name
from tierline.sources.workspace import new_run_folder, stored

CUSTOMER_VALUES = ["Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone",
                   "EmailAddress", "ModifiedDate"]
HISTORY_VALUES = ["Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone", "EmailAddress"]
# Instant at which the packaged as-of job reconstructs customer state.
DEFAULT_AS_OF = "2024-01-01 00:00:00"


def feed_once(cdc: DataFrame) -> DataFrame:
    """Each ChangeSeq once (redelivered copies are identical)."""
    return dedupe_by_key(cdc, ["ChangeSeq"])


def customer_start_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per non-null CustomerId its latest crm_customers row, not yet touched by a change."""
    c = read_source(spark, source_dir, "crm_customers").where(F.col("CustomerId").isNotNull())
    # The survivor is chosen over all columns, in source order, and only then cut to the kept ones.
    return keep_latest(c, ["CustomerId"], ["ModifiedDate"]).select(
        "CustomerId", *CUSTOMER_VALUES, F.lit(None).cast("bigint").alias("last_change_seq"))


def merge_customer_changes(state: DataFrame, cdc: DataFrame) -> DataFrame:
    """The customer state after applying every change of the feed once."""
    return apply_changes(state, feed_once(cdc), "CustomerId", CUSTOMER_VALUES)


def merge_into_target(spark: SparkSession, target_location: str, table_name: str | None, cdc: DataFrame) -> DataFrame:
    """Merge ``cdc`` into the bucketed target; only buckets with a changed key are rewritten.

    Deleted keys stay in the target as marked rows, which readers don't see. A change counts when its
    ChangeSeq is above its own key's last one, so changes may arrive late and copies change nothing.
    A merge that stopped is simply repeated.
    """
    known = read_buckets(spark, target_location, buckets_of(spark, target_location, cdc))
    newer = F.col("last_change_seq").isNull() | (F.col("ChangeSeq") > F.col("last_change_seq"))
    fresh = stored(cdc.join(known.select("CustomerId", "last_change_seq"), "CustomerId", "left").where(newer).select(*cdc.columns), "new-changes")
    touched = buckets_of(spark, target_location, fresh)
    if touched:
        merged = apply_changes(read_buckets(spark, target_location, touched), fresh, "CustomerId", CUSTOMER_VALUES, deleted_col="is_deleted")
        replace_buckets(spark, merged, target_location, touched, table_name)
    elif table_name:
        register_buckets(spark, target_location, table_name)
    return _live(read_buckets(spark, target_location))


def _live(state: DataFrame) -> DataFrame:
    return state.where("NOT is_deleted").drop("is_deleted")


def init_target(spark: SparkSession, start: DataFrame, target_location: str, table_name: str | None) -> None:
    """Write the start state of a merge target."""
    create_buckets(spark, start.withColumn("is_deleted", F.lit(False)), target_location, "CustomerId", table_name, hidden="is_deleted")


def customer_cdc_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start from the latest customer rows, merge the whole change feed into the target table."""
    folder = new_run_folder(spark, "cdc-upsert")
    target = f"{folder}/silver/customer_current"
    init_target(spark, customer_start_state(spark, source_dir), target, "silver.customer_current")
    return merge_into_target(spark, target, "silver.customer_current",
                             read_source(spark, source_dir, "customer_cdc"))


def customer_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted, updated and deleted customers between the extract and its state after the change feed."""
    earlier = customer_start_state(spark, source_dir)
    later = merge_customer_changes(earlier, read_source(spark, source_dir, "customer_cdc"))
    return snapshot_changes(earlier, later, "CustomerId", CUSTOMER_VALUES)


def record_history(spark: SparkSession, location: str, table_name: str | None, changes: DataFrame,
                   delivery: str) -> DataFrame:
    """Bring the version history kept at ``location`` up to date with one delivery of changes.

    ``location`` holds the history and a log of all changes seen. Only customers in the
    delivery get their versions rebuilt, from their log and the new changes, so changes may
    arrive late or again. The log grows last: a delivery that stopped halfway is simply
    delivered again.
    """
    log, versions = f"{location}/changes", f"{location}/versions"
    columns = ["ChangeSeq", "Operation", "CommitTime", "CustomerId", *HISTORY_VALUES]
    new = stored(feed_once(changes.select(*columns)), "new-changes")
    if storage.path_exists(spark, f"{log}/_SUCCESS"):
        history = extend_history(read_layer(spark, versions), spark.read.schema(new.schema).parquet(log), new,
                                 "CustomerId", HISTORY_VALUES)
    else:
        history = version_history(new, "CustomerId", HISTORY_VALUES)
    snapshot = publish_layer(spark, history, versions, table_name, delivery).snapshot
    new.write.mode("append").parquet(log)
    return read_layer(spark, snapshot)


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every insert or update of the change feed as a version with its validity interval.

    The history is a stored layer that later deliveries extend (``record_history``).
    """
    return record_history(spark, f"{new_run_folder(spark, 'version-history')}/silver/customer_versions",
                          "silver.customer_versions", read_source(spark, source_dir, "customer_cdc"), "first")


def customer_state_as_of(spark: SparkSession, source_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer values as they stood at ``instant``, from the version history."""
    hist = version_history(feed_once(read_source(spark, source_dir, "customer_cdc")), "CustomerId", HISTORY_VALUES)
    return state_as_of(hist, instant).select("CustomerId", "ChangeSeq", *HISTORY_VALUES)


def cdc_capture_delay_report(spark: SparkSession, source_dir: str, late_after_seconds: int = 86_400) -> DataFrame:
    """Per commit month: changes, changes captured more than a day late, and the greatest delay."""
    c = feed_once(read_source(spark, source_dir, "customer_cdc", ["ChangeSeq", "CommitTime", "ModifiedDate"]))
    delay = whole_seconds_between(F.col("ModifiedDate"), F.col("CommitTime"))
    return (c.select(month_text(F.col("CommitTime")).alias("month"), delay.alias("delay"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(F.col("delay") > late_after_seconds).alias("late_changes"),
                 F.max("delay").alias("max_delay_seconds")))


def _silver_of_state(state: DataFrame, run_time: str, source_label: str) -> DataFrame:
    """Silver rows of one-row-per-key customer state (no survivor choice needed)."""
    prepared = state.select("CustomerId", "Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone",
                            ingestion_date_text(run_time).alias("ingestion_date"),
                            F.lit(source_label).alias("source_system"))
    return cleanse_customers(prepared, run_time)


@dataclass
class CuratedCustomers:
    """Locations and names of the bucketed current-state, silver and gold customer tables."""

    state: str
    silver: str
    gold: str
    names: tuple[str | None, str | None, str | None] = (None, None, None)


def build_curated_customers(spark: SparkSession, state: DataFrame, folder: str, run_time: str,
                            source_label: str = "crm", names: tuple[str, str, str] | None = None) -> CuratedCustomers:
    """Write the customer state and its silver and gold layers for the first time."""
    tables = CuratedCustomers(f"{folder}/state", f"{folder}/silver", f"{folder}/gold", names or (None, None, None))
    init_target(spark, state, tables.state, tables.names[0])
    silver = _silver_of_state(_live(read_buckets(spark, tables.state)), run_time, source_label)
    create_buckets(spark, silver, tables.silver, "CustomerId", tables.names[1])
    create_buckets(spark, build_gold(read_buckets(spark, tables.silver)), tables.gold, "CustomerId", tables.names[2])
    return tables


def refresh_curated_customers(spark: SparkSession, tables: CuratedCustomers, changes: DataFrame, run_time: str,
                              source_label: str = "crm") -> CuratedCustomers:
    """Apply ``changes`` to state, silver and gold, re-deriving only the keys they touch.

    Buckets without a changed key keep their files in all three tables. In the others, rows of
    untouched keys are carried over; deleted keys disappear. State comes last: a refresh that
    stopped is repeated in full, as its changes still count as new.
    """
    keys = stored(changes.select("CustomerId").distinct(), "touched-keys")
    touched = buckets_of(spark, tables.state, keys)
    if not touched:
        return tables
    state = stored(apply_changes(read_buckets(spark, tables.state, touched), changes, "CustomerId", CUSTOMER_VALUES,
                                 deleted_col="is_deleted"), "merged")
    silver_new = stored(_silver_of_state(_live(state).join(keys, "CustomerId", "left_semi"), run_time, source_label), "new-silver")
    for location, name, new in ((tables.silver, tables.names[1], silver_new), (tables.gold, tables.names[2], build_gold(silver_new))):
        kept = read_buckets(spark, location, touched).join(keys, "CustomerId", "left_anti")
        replace_buckets(spark, kept.unionByName(new), location, touched, name)
    replace_buckets(spark, state, tables.state, touched, tables.names[0])
    return tables


def customer_gold_incremental_refresh(spark: SparkSession, source_dir: str, source_label: str = "crm") -> DataFrame:
    """Build state, silver and gold from the latest customer rows, then refresh them from the change feed."""
    run_time = resolve_run_time(spark)
    names = ("silver.customer_state", "silver.customer_refreshed", "gold.customer_refreshed")
    tables = build_curated_customers(spark, customer_start_state(spark, source_dir), new_run_folder(spark, "gold-refresh"), run_time,
                                     source_label, names)
    refresh_curated_customers(spark, tables, read_source(spark, source_dir, "customer_cdc"), run_time, source_label)
    return read_table_by_name(spark, names[2])
