"""Order reports and facts over the order database extract.

Shared rules:

* The current order is the header with the highest RevisionNumber per
  SalesOrderId; order lines count once per SalesOrderDetailId.
* Line amount = OrderQty x UnitPrice x (1 - UnitPriceDiscount), exact decimal,
  rounded to 4 places half away from zero.

Lines are aggregated per order before they meet the headers wherever a
report needs only per-order totals, so the join sees one row per order on
both sides, and both sides arrive hash-partitioned on SalesOrderId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.audit import resolve_run_time
from tierline.functions.money import line_amount
from tierline.functions.text import strip_ws
from tierline.operators.relational import (
    current_orders,
    distinct_lines,
    month_text,
    top_k,
    whole_days_between,
)
from tierline.operators.dedupe import keep_latest
from tierline.plans.customers import customer_gold_frame, run_id_of
from tierline.sources.extract import read_source
from tierline.sources.layers import publish_layer, read_table_by_name
from tierline.sources.workspace import new_run_folder, stored

# So many pairs of products are counted in a few hundred MB.
PAIRS_PER_TASK = 2_000_000


def _headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_headers")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_lines")


def _gold_customers(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Gold customers by id, stored, so that a join shuffles them for itself.

    Adaptive execution then splits a customer who owns a large share of the orders; it could
    not next to a grouped result that is already partitioned on the customer.
    """
    gold = customer_gold_frame(spark, source_dir).where(F.col("CustomerId").isNotNull())
    return stored(gold.select("CustomerId", *columns), "gold-customers")


def top_orders_by_subtotal(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` current orders with the greatest SubTotal, ties by smaller SalesOrderId."""
    cur = current_orders(_headers(spark, source_dir), ["CustomerId", "OrderDate", "SubTotal"])
    ranked = top_k(cur, k, [F.col("SubTotal").desc(), F.col("SalesOrderId").asc()])
    return ranked.select("rank", "SalesOrderId", "CustomerId", "OrderDate", "SubTotal")


def yearly_order_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (order_year, Status) of current orders: orders, customers and exact money sums."""
    cur = current_orders(_headers(spark, source_dir), ["OrderDate", "Status", "CustomerId", "SubTotal", "TaxAmt",
                                                      "Freight"])
    return (cur.groupBy(F.year("OrderDate").cast("int").alias("order_year"), "Status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("CustomerId").alias("customers"),
                 F.sum("SubTotal").alias("subtotal"),
                 F.sum("TaxAmt").alias("tax"),
                 F.sum("Freight").alias("freight")))


def approx_subtotal_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of current SubTotal per order year.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    whose rank error is at most 1/accuracy of the group size, and returns
    values that occur in the data.
    """
    cur = current_orders(_headers(spark, source_dir), ["OrderDate", "SubTotal"])
    q = F.percentile_approx(F.col("SubTotal").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy(F.year("OrderDate").cast("int").alias("order_year"))
            .agg(q.alias("q"))
            .select("order_year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def order_revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lowest and highest revisions differ in Status."""
    h = _headers(spark, source_dir)
    rev = F.struct("RevisionNumber", "Status", "ModifiedDate")
    per_order = h.groupBy("SalesOrderId").agg(F.min(rev).alias("first"), F.max(rev).alias("last"))
    return (per_order
            .where((F.col("first.RevisionNumber") != F.col("last.RevisionNumber"))
                   & (F.col("first.Status") != F.col("last.Status")))
            .select("SalesOrderId",
                    F.col("first.RevisionNumber").alias("first_revision"),
                    F.col("last.RevisionNumber").alias("last_revision"),
                    F.col("first.Status").alias("first_status"),
                    F.col("last.Status").alias("last_status"),
                    whole_days_between(F.col("first.ModifiedDate"), F.col("last.ModifiedDate"))
                    .alias("changed_days")))


def lines_with_current_header(spark: SparkSession, source_dir: str, header_cols: list[str]) -> DataFrame:
    """Distinct lines joined (inner) to their current header's ``header_cols``."""
    cur = current_orders(_headers(spark, source_dir), header_cols).select("SalesOrderId", *header_cols)
    return distinct_lines(_lines(spark, source_dir)).join(cur, "SalesOrderId", "inner")


def late_line_report(spark: SparkSession, source_dir: str, late_after_days: int = 1) -> DataFrame:
    """Per order month: lines, lines modified more than ``late_after_days`` after the order, max lag."""
    joined = lines_with_current_header(spark, source_dir, ["OrderDate"])
    lag = whole_days_between(F.col("OrderDate"), F.col("ModifiedDate"))
    return (joined.select(month_text(F.col("OrderDate")).alias("month"), lag.alias("lag_days"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("lag_days") > late_after_days).alias("late_lines"),
                 F.max("lag_days").alias("max_lag_days")))


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue per (order month, normalized category)."""
    joined = lines_with_current_header(spark, source_dir, ["OrderDate"])
    products = read_source(spark, source_dir, "catalog_products", ["ProductId", "CategoryName"])
    with_cat = joined.join(products, "ProductId", "left")
    return (with_cat.select(month_text(F.col("OrderDate")).alias("month"),
                            F.lower(strip_ws("CategoryName")).alias("category"),
                            "OrderQty", line_amount().alias("amount"))
            .groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("OrderQty").cast("bigint").alias("units"),
                 F.sum("amount").cast("decimal(38,4)").alias("revenue")))


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per SalesOrderId of distinct lines: sum of non-null amounts and lines without a price."""
    return (distinct_lines(lines)
            .select("SalesOrderId", line_amount().alias("amount"), F.col("UnitPrice").isNull().alias("no_price"))
            .groupBy("SalesOrderId")
            .agg(F.sum("amount").cast("decimal(38,4)").alias("line_subtotal"),
                 F.count_if("no_price").alias("null_price_lines")))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with kept orders: order count, first and last order date, net revenue."""
    cur = (current_orders(_headers(spark, source_dir), ["Status", "CustomerId", "OrderDate"])
           .where(~F.col("Status").isin(4, 6) & F.col("CustomerId").isNotNull())
           .select("SalesOrderId", "CustomerId", "OrderDate"))
    totals = order_line_totals(_lines(spark, source_dir)).select("SalesOrderId", "line_subtotal")
    return (cur.join(totals, "SalesOrderId", "left")
            .groupBy("CustomerId")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("OrderDate").alias("first_order"),
                 F.max("OrderDate").alias("last_order"),
                 F.coalesce(F.sum("line_subtotal"), F.lit(0)).cast("decimal(38,4)").alias("revenue")))


def order_total_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose SubTotal differs from the sum of their distinct lines (or have none)."""
    cur = current_orders(_headers(spark, source_dir), ["SubTotal"]).select("SalesOrderId", "SubTotal")
    totals = order_line_totals(_lines(spark, source_dir))
    joined = cur.join(totals, "SalesOrderId", "left")
    return (joined.where(F.col("line_subtotal").isNull() | (F.col("line_subtotal") != F.col("SubTotal")))
            .select("SalesOrderId",
                    F.col("SubTotal").alias("header_subtotal"),
                    "line_subtotal",
                    (F.col("SubTotal") - F.col("line_subtotal")).cast("decimal(38,4)").alias("difference"),
                    F.coalesce(F.col("null_price_lines"), F.lit(0)).cast("bigint").alias("null_price_lines")))


def customer_order_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order with its customer's gold record; unknown customers keep null columns."""
    cur = current_orders(_headers(spark, source_dir), ["OrderDate", "Status", "SubTotal", "CustomerId"]).select(
        "SalesOrderId", "OrderDate", "Status", "SubTotal", "CustomerId")
    gold = _gold_customers(spark, source_dir, "Master_full_name", "CompanyName", "phone")
    return cur.join(gold, "CustomerId", "left").select(
        "SalesOrderId", "OrderDate", "Status", "SubTotal", "CustomerId", "Master_full_name",
        "CompanyName", "phone")


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customers that no order header of any revision refers to."""
    gold = customer_gold_frame(spark, source_dir).where(F.col("CustomerId").isNotNull())
    # Distinct ids first: a guest account with very many orders reaches the join as one row.
    ordering = _headers(spark, source_dir).select("CustomerId").where(F.col("CustomerId").isNotNull()).distinct()
    return gold.join(ordering, "CustomerId", "left_anti").select("CustomerId", "Master_full_name",
                                                                 "CompanyName")


def sales_person_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped revenue per (sales person of the customer's latest row, order year)."""
    shipped = current_orders(_headers(spark, source_dir), ["Status", "CustomerId", "OrderDate", "SubTotal"]) \
        .where(F.col("Status") == 5)
    customers = keep_latest(read_source(spark, source_dir, "crm_customers").where(F.col("CustomerId").isNotNull()),
                            ["CustomerId"], ["ModifiedDate"]).select("CustomerId", "SalesPerson")
    # One row per customer and year reaches the join, however many orders a guest account has.
    yearly = shipped.groupBy("CustomerId", F.year("OrderDate").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("SubTotal").alias("revenue"))
    return (yearly.join(customers, "CustomerId", "left")
            .groupBy(F.col("SalesPerson").alias("sales_person"), "order_year")
            .agg(F.sum("orders").alias("orders"), F.count("CustomerId").alias("customers"),
                 F.sum("revenue").cast(yearly.schema["revenue"].dataType).alias("revenue")))


def order_sales_fact_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines with their current order, gold customer name and product attributes.

    Headers are enriched with the customer first, so the order lines, the
    largest input, are shuffled only once (by SalesOrderId) for the whole fact.
    """
    gold = _gold_customers(spark, source_dir, "Master_full_name")
    headers = (current_orders(_headers(spark, source_dir), ["OrderDate", "CustomerId"])
               .select("SalesOrderId", "OrderDate", "CustomerId")
               .join(gold, "CustomerId", "left"))
    products = read_source(spark, source_dir, "catalog_products", ["ProductId", "Name", "CategoryName"])
    out = distinct_lines(_lines(spark, source_dir)).join(headers, "SalesOrderId", "inner") \
        .join(products, "ProductId", "left")
    return out.select(
        "SalesOrderDetailId", "SalesOrderId", "OrderDate", "CustomerId", "Master_full_name", "ProductId",
        strip_ws("Name").alias("product_name"), strip_ws("CategoryName").alias("category"),
        "OrderQty", "UnitPrice", "UnitPriceDiscount", line_amount().alias("line_amount"))


def order_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales fact as a gold layer partitioned by order month, register it, read it back."""
    fact = order_sales_fact_frame(spark, source_dir).withColumn("order_month", month_text(F.col("OrderDate")))
    folder = new_run_folder(spark, "sales-fact")
    publish_layer(spark, fact, f"{folder}/gold/order_sales_fact", "gold.order_sales_fact",
                  run_id_of(resolve_run_time(spark)), partition_by=["order_month"])
    return read_table_by_name(spark, "gold.order_sales_fact").drop("order_month")


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Every two products of an order, smaller id first, from a stored table of distinct orders and products.

    An order of n products makes n * (n - 1) / 2 pairs, so tasks are dealt out by the number of pairs:
    by the size of the baskets, Spark would give a task far more pairs than it can count in memory.
    """
    sizes = baskets.where("SalesOrderId IS NOT NULL").groupBy("SalesOrderId").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    dealt = baskets.repartition(1 + total // PAIRS_PER_TASK, "SalesOrderId")
    other = dealt.select("SalesOrderId", F.col("ProductId").alias("other"))
    return dealt.join(other, "SalesOrderId").where("ProductId < other").select("ProductId", "other")


def bought_together(lines: DataFrame, k: int) -> DataFrame:
    """For each product the ``k`` others found in the most of its orders: ProductId, rank, other_product_id, orders, share.

    An order holds a product once, however many lines name it. Pairs are formed inside an order only and
    counted before they are shuffled, so neither a product on very many orders nor a bulk order gathers
    rows in one task. Ties go to the smaller id.
    """
    baskets = stored(lines.where("ProductId IS NOT NULL").select("SalesOrderId", "ProductId").distinct(), "baskets")
    pairs = product_pairs(baskets).groupBy("ProductId", "other").agg(F.count(F.lit(1)).alias("orders"))
    both = pairs.select("ProductId", F.inline(F.array(
        F.struct(F.col("ProductId").alias("product"), F.col("other").alias("other_product_id"), "orders"),
        F.struct(F.col("other").alias("product"), F.col("ProductId").alias("other_product_id"), "orders")))).drop("ProductId")
    best = Window.partitionBy("product").orderBy(F.desc("orders"), "other_product_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(baskets.groupBy("ProductId").agg(F.count(F.lit(1)).alias("all_orders")), F.col("product") == F.col("ProductId")).select(
        "ProductId", "rank", "other_product_id", "orders", (F.col("orders") / F.col("all_orders")).alias("share"))


def products_bought_together(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products most often bought in the same order, for every product."""
    return bought_together(_lines(spark, source_dir), k)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month order again, by months after it."""
    orders = current_orders(_headers(spark, source_dir), ["OrderDate", "Status", "CustomerId"]).where(
        (~F.col("Status").isin(4, 6)) & F.col("CustomerId").isNotNull())
    month = F.year("OrderDate") * 12 + F.month("OrderDate") - 1
    # One row per customer and month, so a customer with very many orders is small before it meets its first month.
    monthly = stored(orders.groupBy("CustomerId", month.alias("month")).agg(F.count(F.lit(1)).alias("n")), "customer-months")
    first = monthly.groupBy("CustomerId").agg(F.min("month").alias("first"))
    active = monthly.join(first, "CustomerId").groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").alias("orders"))
    sizes = first.groupBy("first").agg(F.count(F.lit(1)).alias("cohort_customers"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.join(sizes, "first").select(cohort.alias("cohort"), F.col("months_after").cast("int").alias("months_after"), "cohort_customers",
                                              "customers", "orders", (F.col("customers") / F.col("cohort_customers")).alias("retention"))
