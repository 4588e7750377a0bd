"""Reproducible shuffling of a corpus into equal shards by a computable permutation.

Rows are numbered in key order. A Feistel network permutes the numbers, and a
number that lands beyond the last row walks on through the permutation until it
is back in range. Shard and slot follow from the permuted number, so the place
of any row can be computed from its number alone, without a shuffle table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.row_numbers import numbered
from tierline.llm.tables import read_table

ROUNDS = 4
MAX_WALK = 200  # a step stays outside with a chance under 3/4, so this many never all do


def _feistel(number: Column, half_bits: int, seed: int) -> Column:
    """One pass of a balanced Feistel network over numbers of 2 * half_bits bits."""
    mask = (1 << half_bits) - 1
    pair = F.struct(F.shiftright(number, half_bits).alias("l"), number.bitwiseAND(mask).alias("r"))

    def step(halves: Column, turn: Column) -> Column:
        mixed = F.xxhash64(halves["r"], turn, F.lit(seed)).bitwiseAND(mask)
        return F.struct(halves["r"].alias("l"), halves["l"].bitwiseXOR(mixed).alias("r"))

    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.reduce(turns, pair, step, lambda h: F.shiftleft(h["l"], half_bits).bitwiseOR(h["r"]))


def permuted(number: Column, size: int, seed: int) -> Column:
    """The place of a row number from 0 to ``size`` - 1 in the shuffled order."""
    half_bits = max((max(size - 1, 1).bit_length() + 1) // 2, 1)
    walk = F.reduce(F.sequence(F.lit(1), F.lit(MAX_WALK)), _feistel(number, half_bits, seed),
                    lambda at, _: F.when(at < size, at).otherwise(_feistel(at, half_bits, seed)))
    return F.when(walk < size, walk).otherwise(F.raise_error(F.lit("the permutation did not come back in range")))


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps) to every row.

    Shard sizes differ by one row at most. The result depends on the rows, their
    ``order`` columns and the seed, not on how the input is partitioned. Null keys
    come first; repeated rows get places of their own. An empty table stays empty. Columns of
    the table named ``shard`` or ``slot`` are replaced.
    """
    number = numbered(rows, order, "__number")
    place = permuted(F.col("__number"), number.count(), seed)
    return (number.withColumn("__place", place)
            .withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards))
            .drop("__number", "__place"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows as one folder per shard, in slot order within each file."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with its size and checksum for an audit of written shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
