"""Layer writes, catalog registration, partition pruning and restart after a stopped write."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tierline.plans.customers import (
    LayerTargets,
    build_silver,
    read_customer_extract,
    remove_replaced_loads,
    run_customer_load,
    run_id_of,
    stamp_bronze,
    stored_layer_counts,
)
from tierline.plans.layers_jobs import (
    incremental_customer_extract,
    read_incremental_bronze,
    read_month,
    write_lines_by_month,
)
from tierline.sources.layers import (
    complete_snapshot,
    layer_is_complete,
    publish_layer,
    read_layer,
    read_table_by_name,
    register_external_table,
    snapshot_location,
    write_layer,
)

RUN = "2024-07-03 12:00:00"


def test_register_idempotent_and_schema_replace(spark, scratch):
    loc = f"{scratch}/layer"
    write_layer(spark.createDataFrame([(1, "a")], "id INT, old STRING"), loc)
    register_external_table(spark, "lt_ns.things", loc)
    register_external_table(spark, "lt_ns.things", loc)
    assert read_table_by_name(spark, "lt_ns.things").count() == 1
    write_layer(spark.createDataFrame([(1, "x"), (2, "y")], "id INT, new STRING"), loc)
    register_external_table(spark, "lt_ns.things", loc)
    t = read_table_by_name(spark, "lt_ns.things")
    assert t.columns == ["id", "new"]
    assert t.count() == 2


def test_partition_pruning_and_single_month_overwrite(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    loc = f"{scratch}/lines"
    write_lines_by_month(lines, loc)
    month = read_month(spark, loc, "2024-03")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(modified_month" in plan
    want = lines.where(F.date_format("ModifiedDate", "yyyy-MM") == "2024-03")
    assert month.drop("modified_month").exceptAll(want).count() == 0
    assert want.exceptAll(month.drop("modified_month")).count() == 0
    before_other = read_month(spark, loc, "2024-04").count()
    write_lines_by_month(want.limit(3), loc, only_listed_months=True)
    assert read_month(spark, loc, "2024-03").count() == 3
    assert read_month(spark, loc, "2024-04").count() == before_other


def test_restart_after_partial_silver(spark, sf0001, scratch):
    extract = spark.read.parquet(f"{sf0001}/crm_customers.parquet").select(
        "CustomerId", "Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone", "ModifiedDate")
    clean = run_customer_load(spark, extract, LayerTargets.under(f"{scratch}/clean", "c", "clean_"), RUN)
    targets = LayerTargets.under(f"{scratch}/stopped", "c", "stopped_")
    first = run_customer_load(spark, extract, targets, RUN, with_report=False, upto="bronze")
    silver_snap = snapshot_location(targets.silver_location, run_id_of(RUN))
    # A stopped attempt: a few silver rows written without the commit marker.
    (build_silver(spark.read.parquet(first.bronze_snapshot), RUN).limit(5).write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(silver_snap))
    assert not layer_is_complete(spark, silver_snap)
    rerun = run_customer_load(spark, extract, targets, RUN)
    finished = complete_snapshot(spark, targets.silver_location, run_id_of(RUN))
    assert finished is not None and finished.rstrip("/").endswith(silver_snap.rsplit("/", 1)[1]) is False
    assert layer_is_complete(spark, finished) and not layer_is_complete(spark, silver_snap)
    assert sorted(rerun.gold.collect()) == sorted(clean.gold.collect())
    assert read_table_by_name(spark, targets.silver_table).count() == clean.gold.count()


def test_a_repeated_run_time_writes_the_new_rows(spark, scratch):
    df = spark.createDataFrame([(1,)], "x INT")
    publish_layer(spark, df, f"{scratch}/p", "pub_ns.p", "r1")
    publish_layer(spark, df.union(df), f"{scratch}/p", "pub_ns.p", "r1")
    assert read_table_by_name(spark, "pub_ns.p").count() == 2
    assert read_layer(spark, f"{scratch}/p").count() == 2


def test_an_emptied_state_file_is_an_error(spark, sf0001, scratch):
    import pytest

    src = spark.read.parquet(f"{sf0001}/crm_customers.parquet")
    incremental_customer_extract(spark, src, f"{scratch}/inc", RUN)
    with open(f"{scratch}/inc/_watermark.json", "w"):
        pass
    checksum = Path(f"{scratch}/inc/._watermark.json.crc")
    checksum.unlink(missing_ok=True)
    with pytest.raises(ValueError, match="empty"):
        read_incremental_bronze(spark, f"{scratch}/inc")


def test_watermark_extract_runs(spark, sf0001, scratch):
    src = spark.read.parquet(f"{sf0001}/crm_customers.parquet")
    loc = f"{scratch}/bronze"
    first = incremental_customer_extract(spark, src, loc, RUN)
    assert first.count() == src.where("ModifiedDate IS NOT NULL").count()
    assert incremental_customer_extract(spark, src, loc, RUN).count() == 0
    newer = src.limit(2).withColumn("ModifiedDate", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    assert incremental_customer_extract(spark, src.unionByName(newer), loc, RUN).count() == 2
    assert read_incremental_bronze(spark, loc).count() == first.count() + 2


def test_bronze_stamps(spark):
    df = spark.createDataFrame([(1,)], "CustomerId INT")
    r = stamp_bronze(df, "2024-01-09 23:59:59", "erp").first()
    assert (r.ingestion_date, r.source_system) == ("09-01-2024", "erp")


def test_register_refuses_to_repoint_managed_table(spark, scratch):
    import pytest

    spark.sql("CREATE NAMESPACE IF NOT EXISTS managed_ns")
    spark.createDataFrame([(1,)], "x INT").write.mode("overwrite").saveAsTable("managed_ns.kept")
    write_layer(spark.createDataFrame([(2,)], "x INT"), f"{scratch}/other")
    with pytest.raises(ValueError):
        register_external_table(spark, "managed_ns.kept", f"{scratch}/other")
    assert [r.x for r in spark.table("managed_ns.kept").collect()] == [1]


def test_repointing_partitioned_table_leaves_no_stale_partitions(spark, scratch):
    write_layer(spark.createDataFrame([(1, "a"), (2, "b")], "x INT, p STRING"), f"{scratch}/A", partition_by=["p"])
    register_external_table(spark, "part_ns.t", f"{scratch}/A")
    write_layer(spark.createDataFrame([(10, "a"), (30, "c")], "x INT, p STRING"), f"{scratch}/B", partition_by=["p"])
    register_external_table(spark, "part_ns.t", f"{scratch}/B")
    assert sorted(tuple(r) for r in read_table_by_name(spark, "part_ns.t").collect()) == [(10, "a"), (30, "c")]
    register_external_table(spark, "part_ns.t", f"{scratch}/B")
    assert read_table_by_name(spark, "part_ns.t").count() == 2


def test_bucketed_layers_join_without_shuffle(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from tierline.sources.layers import publish_bucketed_layer

    heads = spark.read.parquet(f"{sf0001}/order_headers.parquet").select("SalesOrderId", "Status")
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet").select("SalesOrderId", "OrderQty")
    publish_bucketed_layer(spark, heads, f"{scratch}/h", "bk_ns.heads", "r1", 8, ["SalesOrderId"])
    publish_bucketed_layer(spark, lines, f"{scratch}/l", "bk_ns.lines", "r1", 8, ["SalesOrderId"])
    publish_bucketed_layer(spark, lines, f"{scratch}/l", "bk_ns.lines", "r1", 8, ["SalesOrderId"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = read_table_by_name(spark, "bk_ns.lines").join(read_table_by_name(spark, "bk_ns.heads"), "SalesOrderId")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == lines.join(heads, "SalesOrderId").count()
        per_order = read_table_by_name(spark, "bk_ns.lines").groupBy("SalesOrderId").agg(F.sum("OrderQty"))
        assert "Exchange" not in per_order._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_order_headers_load_reconciles_each_layer(spark, sf0001, scratch):
    from tierline.plans.customers import LayerTargets as Targets
    from tierline.plans.layers_jobs import run_order_headers_load

    heads = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    targets = Targets.under(scratch, "order_headers", "oh_")
    gold = run_order_headers_load(spark, heads, targets, RUN)
    assert gold.count() == heads.select("SalesOrderId").distinct().count()
    recon = spark.read.parquet(f"{targets.report_location}/*/reconciliation")
    assert sorted((r.layer, r.ok) for r in recon.collect()) == [("bronze", True), ("gold", True), ("silver", True)]


def test_a_location_whose_first_write_stopped_is_not_served(spark, scratch):
    loc = f"{scratch}/first"
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(snapshot_location(loc, "r1"))
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        read_layer(spark, loc)
    publish_layer(spark, spark.range(9), loc, None, "r1")
    assert read_layer(spark, loc).count() == 9


def test_replaced_loads_are_removed_and_the_newest_complete_one_stays(spark, sf0001, scratch):
    extract = read_customer_extract(spark, sf0001)
    targets = LayerTargets.under(f"{scratch}/replaced", "c", "replaced_")
    assert remove_replaced_loads(spark, targets) == []
    foreign = snapshot_location(targets.bronze_location, "old")  # as if another process had written it
    stamp_bronze(extract.limit(3), RUN, "other").write.parquet(foreign)
    for label in ("a", "b"):
        load = run_customer_load(spark, extract, targets, RUN, label, with_report=False)
    run_customer_load(spark, extract, targets, RUN, "stopped", with_report=False, upto="silver")
    shown = sorted(read_table_by_name(spark, targets.gold_table).collect())
    assert len(remove_replaced_loads(spark, targets)) == 3
    assert remove_replaced_loads(spark, targets) == []
    assert sorted(read_table_by_name(spark, targets.gold_table).collect()) == shown
    assert all(layer_is_complete(spark, s) for s in (load.bronze_snapshot, load.silver_snapshot, load.gold_snapshot))
    found = {(r.layer, r.source_system) for r in stored_layer_counts(spark, targets).collect()}
    assert found == {("bronze", "other"), ("bronze", "b"), ("silver", "b"), ("gold", "b"), ("bronze", "stopped"), ("silver", "stopped")}
