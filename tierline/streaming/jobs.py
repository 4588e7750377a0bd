"""Structured Streaming jobs over folders of arriving JSON-lines files.

Every stream reads with a declared schema (no inference) and keeps its
progress in a checkpoint folder, so a stopped query resumes where it left off
and never re-reads a committed file. Outputs are exactly-once:

* file sinks (``format("parquet")``) commit each micro-batch in their own
  metadata log, which readers of the sink folder honour;
* ``foreachBatch`` sinks write each micro-batch attempt to a folder of its
  own under the batch id; readers take one complete attempt per batch, so a
  batch replayed after a failure is neither lost nor counted twice, and no
  earlier output is ever overwritten.

Deduplication state (ids already seen) lives in the state store and is
checkpointed with the query. It has no watermark, because copies and first
deliveries may arrive arbitrarily late, so the state grows with the number of
distinct ids (use the RocksDB state store provider for large state).
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.audit import ingestion_date_text
from tierline.functions.money import line_amount
from tierline.operators.cdc import apply_changes
from tierline.plans.catalog import normalize_payments
from tierline.sources import storage

CORRUPT = "_corrupt_record"

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("SalesOrderDetailId", T.LongType()),
    T.StructField("SalesOrderId", T.LongType()),
    T.StructField("ProductId", T.LongType()),
    T.StructField("OrderQty", T.IntegerType()),
    T.StructField("UnitPrice", T.DecimalType(19, 4)),
    T.StructField("UnitPriceDiscount", T.DecimalType(19, 4)),
    T.StructField("ModifiedDate", T.TimestampNTZType()),
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("PaymentId", T.LongType()),
    T.StructField("SalesOrderId", T.LongType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("Method", T.StringType()),
    T.StructField("Amount", T.DecimalType(19, 4)),
    T.StructField("Currency", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("PaidAt", T.TimestampNTZType()),
    T.StructField("Reference", T.StringType()),
    T.StructField("ModifiedDate", T.TimestampNTZType()),
])

CDC_SCHEMA = T.StructType([
    T.StructField("ChangeSeq", T.LongType()),
    T.StructField("Operation", T.StringType()),
    T.StructField("CommitTime", T.TimestampNTZType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("MiddleName", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("CompanyName", T.StringType()),
    T.StructField("Phone", T.StringType()),
    T.StructField("EmailAddress", T.StringType()),
    T.StructField("ModifiedDate", T.TimestampNTZType()),
])


def read_json_stream(spark: SparkSession, input_dir: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None, keep_corrupt: bool = False) -> DataFrame:
    """A stream of the JSON-lines files arriving in ``input_dir`` under a declared schema."""
    if keep_corrupt:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    # Spark's default timestamp parsing accepts ISO text with or without a fraction of up to six digits.
    r = spark.readStream.format("json").schema(schema).option("mode", "PERMISSIVE")
    if keep_corrupt:
        r = r.option("columnNameOfCorruptRecord", CORRUPT)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(input_dir)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# ---------------------------------------------------------------------------
# Order lines -> bronze (exactly-once append, rejected rows apart)


def start_order_lines_bronze(spark: SparkSession, input_dir: str, bronze_dir: str, rejected_dir: str,
                             checkpoint_dir: str, run_time: str, source_label: str,
                             max_files_per_trigger: int | None = None,
                             wait: bool = True) -> list[StreamingQuery]:
    """Append arriving order lines to bronze with audit columns; rows that do not fit go to ``rejected_dir``.

    Two file-sink queries share the source definition: one appends the rows
    that parsed, one the raw text of the rows that did not. Both run until
    the files present at start are consumed (``availableNow``).
    """
    stream = read_json_stream(spark, input_dir, ORDER_LINE_SCHEMA, max_files_per_trigger, keep_corrupt=True)
    good = (stream.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
            .withColumns({"ingestion_date": ingestion_date_text(run_time), "source_system": F.lit(source_label)}))
    bad = stream.where(F.col(CORRUPT).isNotNull()).select(
        *ORDER_LINE_SCHEMA.fieldNames(), F.col(CORRUPT).alias("raw_record"),
        F.lit(source_label).alias("source_system"))
    q1 = (good.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint_dir}/bronze").trigger(availableNow=True).start(bronze_dir))
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint_dir}/rejected").trigger(availableNow=True).start(rejected_dir))
    return [_run(q1, wait), _run(q2, wait)]


# ---------------------------------------------------------------------------
# Payments -> silver (stateful dedupe, append)


def start_payments_silver(spark: SparkSession, input_dir: str, silver_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Deduplicate payment notifications by PaymentId across all batches; append normalized rows."""
    stream = read_json_stream(spark, input_dir, PAYMENT_SCHEMA, max_files_per_trigger)
    unique = normalize_payments(stream.dropDuplicates(["PaymentId"]))
    q = (unique.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(silver_dir))
    return _run(q, wait)


# ---------------------------------------------------------------------------
# Batch outputs of foreachBatch sinks
#
# Each micro-batch is written to a folder of its own attempt,
# ``<location>/batch=<id>/attempt=<uuid>``. A batch replayed after a failure
# writes a new attempt instead of replacing files; readers take one complete
# attempt (Spark's ``_SUCCESS`` marker) per batch, and complete attempts of the
# same batch hold the same rows.


def _write_attempt(df: DataFrame, location: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(f"{location}/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}")


def _committed_batches(spark: SparkSession, location: str, after: int | None = None,
                       upto: int | None = None) -> list[str]:
    """Folders of one complete attempt per batch id in (after, upto], in batch order."""
    chosen: dict[int, str] = {}
    for marker in storage.glob(spark, f"{location}/batch=*/attempt=*/_SUCCESS"):
        folder = marker.rsplit("/", 1)[0]
        batch = int(re.search(r"batch=(\d+)", folder).group(1))
        if (after is None or batch > after) and (upto is None or batch <= upto):
            chosen.setdefault(batch, folder)
    return [chosen[b] for b in sorted(chosen)]


def _read_batches(spark: SparkSession, location: str, schema: T.StructType, after: int | None = None,
                  upto: int | None = None) -> DataFrame:
    """Rows of the committed batches with their ``batch`` id; empty with ``schema`` when there are none."""
    folders = _committed_batches(spark, location, after, upto)
    if not folders:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    return (spark.read.schema(schema).option("basePath", location).parquet(*folders)
            .withColumn("batch", F.regexp_extract(F.input_file_name(), r"batch=(\d+)", 1).cast("bigint"))
            .drop("attempt"))


# ---------------------------------------------------------------------------
# Order lines -> daily totals (stateful dedupe + running aggregate)

DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 4)),
])


def start_daily_line_totals(spark: SparkSession, input_dir: str, updates_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep per-day totals of distinct order lines; write each batch's updated days.

    Copies of a SalesOrderDetailId are dropped against the whole history in
    the state store; late rows count in their own day (no watermark drops
    them). Each micro-batch writes the new totals of the days it changed.
    """
    stream = read_json_stream(spark, input_dir, ORDER_LINE_SCHEMA, max_files_per_trigger)
    unique = stream.dropDuplicates(["SalesOrderDetailId"])
    totals = (unique.groupBy(F.to_date("ModifiedDate").alias("day"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("OrderQty").cast("bigint").alias("units"),
                   F.sum(line_amount()).cast("decimal(38,4)").alias("amount")))
    q = (totals.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: _write_attempt(batch, updates_dir, batch_id))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _run(q, wait)


def read_daily_totals(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Current totals per day: the latest batch's values for each day."""
    updates = _read_batches(spark, updates_dir, DAILY_TOTALS_SCHEMA)
    latest = (updates.groupBy("day")
              .agg(F.max(F.struct("batch", "lines", "units", "amount")).alias("p")))
    return latest.select("day", "p.lines", "p.units",
                         F.coalesce(F.col("p.amount"), F.lit(0)).cast("decimal(38,4)").alias("amount"))


# ---------------------------------------------------------------------------
# Customer change feed -> current customer table (merge per micro-batch)

CDC_VALUES = ["Title", "FirstName", "MiddleName", "LastName", "CompanyName", "Phone", "EmailAddress",
              "ModifiedDate"]
WINNER_SCHEMA = T.StructType([CDC_SCHEMA["CustomerId"], CDC_SCHEMA["ChangeSeq"], CDC_SCHEMA["Operation"]]
                             + [CDC_SCHEMA[c] for c in CDC_VALUES])


def start_customer_cdc_upsert(spark: SparkSession, input_dir: str, changes_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None, wait: bool = True,
                              compact_every: int = 20) -> StreamingQuery:
    """Merge each micro-batch of changes into the target's change log (merge on read).

    A batch is reduced to the winning change per key (highest ChangeSeq) and
    written as an attempt of its batch id. Every ``compact_every`` batches the
    log up to that batch is folded into one winning row per key, so readers
    scan at most one row per key plus the batches since.
    ``read_current_customers`` folds the start state and the log with the
    same max-by-sequence merge, so redelivered or out-of-order changes never
    override a later change.
    """
    stream = read_json_stream(spark, input_dir, CDC_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(_winners(batch), changes_dir, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            _compact(batch.sparkSession, changes_dir, batch_id)

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    return _run(q, wait)


def _winners(changes: DataFrame) -> DataFrame:
    packed = F.struct("ChangeSeq", "Operation", *CDC_VALUES)
    return changes.groupBy("CustomerId").agg(F.max(packed).alias("p")).select("CustomerId", "p.*")


def _compaction(spark: SparkSession, changes_dir: str) -> tuple[int | None, str | None]:
    text = storage.read_text_file(spark, f"{changes_dir}/_compacted.json")
    if not text:
        return None, None
    state = json.loads(text)
    return int(state["upto"]), state["folder"]


def _compact(spark: SparkSession, changes_dir: str, batch_id: int) -> None:
    """Fold the log up to ``batch_id`` into one winning change per key; a replay does nothing twice."""
    done, folder = _compaction(spark, changes_dir)
    if done is not None and done >= batch_id:
        return
    parts = _read_batches(spark, changes_dir, WINNER_SCHEMA, done, batch_id).drop("batch")
    if folder is not None:
        parts = parts.unionByName(spark.read.schema(WINNER_SCHEMA).parquet(folder))
    target = f"{changes_dir}/_compacted/upto={batch_id:012d}.{uuid.uuid4().hex[:12]}"
    _winners(parts).write.mode("errorifexists").parquet(target)
    storage.write_text_file(spark, f"{changes_dir}/_compacted.json", json.dumps({"upto": batch_id, "folder": target}))


def read_current_customers(spark: SparkSession, start: DataFrame, changes_dir: str) -> DataFrame:
    """The current customer table: start state with the compacted log and later batches merged in."""
    done, folder = _compaction(spark, changes_dir)
    changes = _read_batches(spark, changes_dir, WINNER_SCHEMA, done).drop("batch")
    if folder is not None:
        changes = changes.unionByName(spark.read.schema(WINNER_SCHEMA).parquet(folder))
    return apply_changes(start, changes, "CustomerId", CDC_VALUES)
