"""When did each order become fully paid? Orders and payments are matched as both stream in.

Both streams feed one streaming aggregate per order, kept in Spark's state store: the header with
the highest revision, and the distinct payments that count. Both grow only by values that copies
leave unchanged, so neither arrival order, batch split nor repeated deliveries matter. No watermark
drops a late row; a late payment or revision brings out the order's row again, corrected.
State grows with the orders and their payments (use the RocksDB state store provider for many).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierline.plans.catalog import normalize_payments
from tierline.streaming.jobs import PAYMENT_SCHEMA, _read_batches, _run, _write_attempt, read_json_stream

HEADER_SCHEMA = T.StructType([
    T.StructField("SalesOrderId", T.LongType()),
    T.StructField("RevisionNumber", T.IntegerType()),
    T.StructField("SubTotal", T.DecimalType(19, 4)),
    T.StructField("TaxAmt", T.DecimalType(19, 4)),
    T.StructField("Freight", T.DecimalType(19, 4)),
])
_MONEY = "decimal(38,4)"
SETTLEMENT_SCHEMA = T.StructType([
    T.StructField("SalesOrderId", T.LongType()),
    T.StructField("owed", T.DecimalType(38, 4)),
    T.StructField("paid", T.DecimalType(38, 4)),
    T.StructField("payments", T.LongType()),
    T.StructField("settled_at", T.TimestampNTZType()),
])


def settlement(owed: Column, payments: Column) -> Column:
    """Struct (paid, payments, settled_at) at the first payment with which the running sum covers ``owed``.

    ``payments`` is an array of (PaidAt, PaymentId, Amount). All fields are null until the order is covered.
    """
    start = F.struct(F.lit(0).cast(_MONEY).alias("sum"), F.lit(0).cast("long").alias("n"),
                     F.lit(None).cast(f"struct<paid: {_MONEY}, payments: bigint, settled_at: timestamp_ntz>").alias("done"))

    def add(seen: Column, payment: Column) -> Column:
        total, n = (seen["sum"] + payment["Amount"]).cast(_MONEY), seen["n"] + 1
        reached = F.struct(total.alias("paid"), n.alias("payments"), payment["PaidAt"].alias("settled_at"))
        return F.struct(total.alias("sum"), n.alias("n"),
                        F.when(seen["done"].isNotNull(), seen["done"]).when(total >= owed, reached).alias("done"))

    return F.aggregate(F.sort_array(payments), start, add, lambda seen: seen["done"])


def order_settlements(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order whose header is known, streaming or not; see ``settlement`` for its values.

    What an order owes is rounded down to whole cents, as payments are made in cents. Captured and
    refunded payments in USD count, once per PaymentId.
    """
    owed = F.floor((F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")) * 100).cast("decimal(36,0)") / 100
    orders = headers.select("SalesOrderId", F.struct("RevisionNumber", owed.cast(_MONEY).alias("owed")).alias("header"),
                            F.lit(None).cast("struct<PaidAt: timestamp_ntz, PaymentId: bigint, Amount: decimal(19,4)>").alias("payment"))
    counted = normalize_payments(payments).where(F.col("Status").isin("captured", "refunded") & (F.col("Currency") == "USD"))
    paid = counted.select("SalesOrderId", F.lit(None).cast(orders.schema["header"].dataType).alias("header"),
                          F.struct("PaidAt", "PaymentId", "Amount").alias("payment"))
    state = orders.unionByName(paid).groupBy("SalesOrderId").agg(
        F.max("header").alias("header"), F.collect_set("payment").alias("payments"))
    return state.where("header IS NOT NULL").select(
        "SalesOrderId", F.col("header.owed").alias("owed"), settlement(F.col("header.owed"), F.col("payments")).alias("s")).select(
        "SalesOrderId", "owed", "s.paid", "s.payments", "s.settled_at")


def start_order_settlements(spark: SparkSession, headers_dir: str, payments_dir: str, updates_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Match arriving headers and payments; write the orders that each batch changed, with their new result."""
    settled = order_settlements(read_json_stream(spark, headers_dir, HEADER_SCHEMA, max_files_per_trigger),
                                read_json_stream(spark, payments_dir, PAYMENT_SCHEMA, max_files_per_trigger))
    query = (settled.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(lambda batch, batch_id: _write_attempt(batch, updates_dir, batch_id))
             .trigger(availableNow=True).start())
    return _run(query, wait)


def read_settlements(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The orders that are fully paid, by the latest result of each."""
    updates = _read_batches(spark, updates_dir, SETTLEMENT_SCHEMA)
    latest = updates.groupBy("SalesOrderId").agg(F.max(F.struct("batch", "owed", "paid", "payments", "settled_at")).alias("r"))
    return latest.where("r.settled_at IS NOT NULL").select("SalesOrderId", "r.owed", "r.paid", "r.payments", "r.settled_at")
