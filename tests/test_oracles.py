"""Library jobs against DuckDB SQL that states their results, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_over, rows_of_duck, rows_of_spark
from tierline.plans import (
    accounts,
    catalog,
    changes,
    checks,
    customer_steps,
    customers,
    deliveries,
    dimensions,
    identity,
    layers_jobs,
    masters,
    orders,
    reports,
)
from tierline.plans.oracles import ORACLE_SQL

JOBS = {
    "address_standardize": catalog.address_standardize,
    "current_address_per_customer": catalog.current_address_per_customer,
    "product_catalog_cleanse": catalog.product_catalog_cleanse,
    "payments_silver_build": catalog.payments_silver_build,
    "payment_method_monthly_mix": catalog.payment_method_monthly_mix,
    "payment_reconciliation": catalog.payment_reconciliation,
    "customer_contact_standardize": identity.customer_contact_standardize,
    "customer_duplicate_candidates": identity.customer_duplicate_candidates,
    "customer_identity_clusters": identity.customer_identity_clusters,
    "late_line_report": orders.late_line_report,
    "cdc_capture_delay_report": changes.cdc_capture_delay_report,
    "customer_version_history": changes.customer_version_history,
    "customer_state_as_of": changes.customer_state_as_of,
    "customer_cdc_upsert": changes.customer_cdc_upsert,
    "customer_gold_incremental_refresh": changes.customer_gold_incremental_refresh,
    "duplicate_customer_keys": checks.duplicate_customer_keys,
    "duplicate_customer_rows": checks.duplicate_customer_rows,
    "order_revision_changes": orders.order_revision_changes,
    "layer_schema_replace": layers_jobs.layer_schema_replace,
    "partitioned_layer_write": layers_jobs.partitioned_layer_write,
    "schema_profile": checks.customer_schema_profile,
    "type_conformance": checks.customer_type_conformance,
    "top_orders_by_subtotal": orders.top_orders_by_subtotal,
    "schema_enforced_load": checks.schema_enforced_load,
    "customer_layered_load": customers.customer_layered_load_job,
    "customer_bronze_load": customers.customer_bronze_job,
    "customer_silver_build": customers.customer_silver_job,
    "customer_gold_build": customers.customer_gold_job,
    "customer_source_quality_report": customers.customer_quality_report_job,
    "source_tables_bronze_landing": checks.source_tables_bronze_landing,
    "order_headers_layered_load": layers_jobs.order_headers_layered_load,
    "register_layer_tables": layers_jobs.register_layer_tables,
    "watermark_incremental_extract": layers_jobs.watermark_incremental_extract,
    "fill_mandatory_defaults": checks.fill_mandatory_defaults,
    "load_count_reconciliation": customers.load_reconciliation_job,
    "billable_line_filter": checks.billable_line_filter,
    "order_line_quarantine": checks.order_line_quarantine,
    "source_quality_scorecard": checks.source_quality_scorecard,
    "column_cardinality_profile": checks.column_cardinality_profile,
    "source_target_row_diff": checks.source_target_row_diff,
    "orphan_reference_check": checks.orphan_reference_check,
    "order_total_consistency": orders.order_total_consistency,
    "order_line_exact_dedupe": checks.order_line_exact_dedupe,
    "customer_order_enrichment": orders.customer_order_enrichment,
    "yearly_order_measures": orders.yearly_order_measures,
    "top_customers_sql_report": reports.top_customers_sql_report,
    "customer_lifetime_value": orders.customer_lifetime_value,
    "category_monthly_revenue": orders.category_monthly_revenue,
    "customers_without_orders": orders.customers_without_orders,
    "sales_person_performance": orders.sales_person_performance,
    "order_sales_fact": orders.order_sales_fact,
    "customer_dimension_history": dimensions.customer_dimension_history,
    "order_customer_as_of": dimensions.order_customer_as_of,
    "customer_delivery_load": deliveries.customer_delivery_load,
    "customer_master_merge": masters.customer_master_merge,
    "customer_snapshot_changes": changes.customer_snapshot_changes,
    "payment_duplicate_report": catalog.payment_duplicate_report,
    "products_bought_together": orders.products_bought_together,
    "customer_account_statement": accounts.customer_account_statement,
    "customer_cohort_retention": orders.customer_cohort_retention,
    "source_column_pruning": customers.read_customer_extract,
    "select_reorder": customer_steps.reordered,
    "derive_columns": customer_steps.with_derived_columns,
    "null_flags": customer_steps.null_flags,
    "row_count": customer_steps.extract_row_count,
    "null_counts": customer_steps.extract_null_counts,
    "distinct_row_count": customer_steps.extract_distinct_rows,
    "dedupe_by_key": customer_steps.deduplicated,
    "sort_by_key": customer_steps.sorted_by_key,
    "preview_rows": customer_steps.gold_preview,
    "trim_columns": customer_steps.trimmed,
    "title_case_columns": customer_steps.title_cased,
    "null_to_empty": customer_steps.name_parts_filled,
    "full_name": customer_steps.with_full_name,
    "titled_name": customer_steps.titled_names,
    "digits_only": customer_steps.with_digits_only_phone,
    "processing_timestamp": customer_steps.with_processing_time,
}

CASES = [(name, folder) for folder in ("sf0.01", "odd") for name in sorted(JOBS) if name in ORACLE_SQL]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_sql(spark, name, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    df = JOBS[name](spark, source)
    rel = duck_over(source).sql(ORACLE_SQL[name])
    assert df.columns == rel.columns
    got = rows_of_spark(df)
    want = rows_of_duck(rel)
    problem = diff(got, want)
    assert not problem, problem
