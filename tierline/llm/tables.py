"""How the corpus operators read their tables and number rows that have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources.workspace import stored


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table of the source folder."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_ids(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Store the rows with a unique id each, and tell the id column's name; rows that repeat get ids of their own."""
    name = free_name(df, "__row")
    return stored(df.withColumn(name, F.monotonically_increasing_id()), label), name


def mark_rows(rows: DataFrame, number: str, chosen: DataFrame, name: str) -> DataFrame:
    """Tell in column ``name`` whether a row's ``number`` is in ``chosen``, a table of one column, without moving the row.

    The numbers must lie close together, as row ids do within a task. One bit for each is
    then small enough for every executor.
    """
    chosen = chosen.toDF("__number")
    bits = chosen.groupBy(F.bitmap_bucket_number("__number").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__number")).alias("__bits"))
    bucket, bitmap = free_name(rows, "__bucket"), free_name(rows, "__bits")
    at = F.bitmap_bit_position(F.col(number)).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, at % 8).bitwiseAND(F.lit(1))
    return rows.join(F.broadcast(bits.toDF(bucket, bitmap)), F.bitmap_bucket_number(F.col(number)) == F.col(bucket), "left").select(
        *[F.col(f"`{c}`") for c in rows.columns], F.coalesce(bit == 1, F.lit(False)).alias(name))
