"""Physical plan shape: pruned scans, one shuffle for silver, no Python evaluation, no pair-everything joins."""

from __future__ import annotations

import pytest

from tierline.plans import catalog, changes, checks, customers, identity, orders
from tierline.plans.customers import build_gold, build_silver, read_customer_extract, stamp_bronze

RUN = "2024-07-03 12:00:00"


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_reads_eight_columns_without_shuffle(spark, sf0001):
    bronze = stamp_bronze(read_customer_extract(spark, sf0001), RUN)
    plan = plan_text(bronze)
    assert ("ReadSchema: struct<CustomerId:bigint,Title:string,FirstName:string,MiddleName:string,"
            "LastName:string,CompanyName:string,Phone:string,ModifiedDate:timestamp_ntz>") in plan
    assert "Exchange" not in plan


def test_silver_has_one_shuffle_and_gold_none(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        bronze = stamp_bronze(read_customer_extract(spark, sf0001), RUN)
        silver = build_silver(bronze, RUN)
        assert plan_text(silver).count("Exchange hashpartitioning") == 1
        assert "Exchange" not in plan_text(build_gold(spark.read.parquet(f"{sf0001}/crm_customers.parquet")
                                                      .selectExpr("CustomerId", "Title", "'x' AS FullName",
                                                                  "CompanyName", "Phone AS phone",
                                                                  "'d' AS ingestion_date",
                                                                  "current_timestamp() AS processed_timestamp",
                                                                  "'s' AS source_system")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


JOBS = [
    catalog.address_standardize, catalog.payment_reconciliation, catalog.payment_method_monthly_mix,
    identity.customer_contact_standardize, identity.customer_duplicate_candidates, identity.fuzzy_customer_matching,
    orders.late_line_report, orders.customer_lifetime_value, orders.category_monthly_revenue,
    orders.order_total_consistency, orders.sales_person_performance, orders.customer_order_enrichment,
    changes.customer_version_history, changes.cdc_capture_delay_report, checks.orphan_reference_check,
    checks.source_quality_scorecard, checks.column_cardinality_profile, customers.customer_quality_report_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_and_no_pairing_joins(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_current_orders_scan_only_needed_columns(spark, sf0001):
    plan = plan_text(orders.top_orders_by_subtotal(spark, sf0001))
    assert "ReadSchema: struct<SalesOrderId:bigint,RevisionNumber:int,OrderDate:timestamp_ntz,CustomerId:bigint," \
           "SubTotal:decimal(19,4)>" in plan


def test_lines_shuffled_once_for_per_order_totals(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(orders.order_total_consistency(spark, sf0001))
        # One exchange for the headers and one for the lines; dedupe, totals and join reuse them.
        assert plan.count("Exchange") == 2
        assert plan.count("Exchange hashpartitioning(SalesOrderId") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
