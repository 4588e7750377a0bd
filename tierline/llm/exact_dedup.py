"""Exact duplicates found through an extendible-hash index on shared files.

Every distinct text gets one index entry under a 64-bit key. Entries live in
buckets, and a bucket covers one range of keys. A directory maps the leading
bits of a key to its bucket: where a bucket overflows, it is split by one more
bit, and the directory doubles when it needs that bit. The directory is grown from
the keys alone; then it leads every document to its bucket, where copies are grouped
and later looked up. One task owns and writes each bucket. Different texts under one key form a chain; they are told apart by
comparing their bytes, never by the key alone.

All of this is DataFrame work. Copies are combined before every shuffle, so a
text that makes up a third of all rows arrives as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import read_table
from tierline.sources.workspace import new_run_folder, stored

BUCKET_ENTRIES = 1_000_000
SPLIT_BITS = 4  # how far below an even spread the first histogram looks for overfull buckets


def _leading(key: Column, bits: int) -> Column:
    """The leading bits of a 64-bit key as a number from 0."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def grow_directory(sizes: dict[int, int], depth: int, capacity: int) -> tuple[int, dict[int, int]]:
    """Split overfull buckets until each holds ``capacity`` entries or has no more bits.

    ``sizes`` counts the entries under each value of the ``depth`` leading key bits.
    Returns the directory's depth in bits and the bucket of each of its slots.
    A bucket is named by its first slot among the 2**depth finest ones.
    """
    local: dict[int, int] = {}  # bucket -> its own depth

    def place(first: int, bits: int) -> None:
        width = 1 << (depth - bits)
        held = sum(sizes.get(s, 0) for s in range(first, first + width)) if width <= len(sizes) else sum(
            n for s, n in sizes.items() if first <= s < first + width)
        if held > capacity and bits < depth:
            place(first, bits + 1)
            place(first + width // 2, bits + 1)
        else:
            local[first] = bits

    place(0, 0)
    doubled = max(local.values())
    slots = {}
    for first, bits in local.items():
        step = 1 << (depth - doubled)
        for slot in range(first, first + (1 << (depth - bits)), step):
            slots[slot // step] = first
    return doubled, slots


def build_directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[int, dict[int, int]]:
    """The directory's depth and slots for the distinct values of the column key."""
    keys = stored(keys.select("key").distinct(), "text-keys")
    depth = max(keys.count() // bucket_entries, 1).bit_length() + SPLIT_BITS
    # At most 2**(SPLIT_BITS + 1) rows for each bucket_entries keys.
    sizes = {r["slot"]: r["n"] for r in keys.groupBy(_leading(F.col("key"), depth).alias("slot"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    return grow_directory(sizes, depth, bucket_entries)


def with_bucket(rows: DataFrame, depth: int, slots: dict[int, int]) -> DataFrame:
    """Add the bucket that the directory has for each row's key."""
    if not depth:
        return rows.withColumn("bucket", F.lit(0).cast("long"))
    directory = rows.sparkSession.createDataFrame(sorted(slots.items()), "slot long, bucket long")
    return rows.withColumn("slot", _leading(F.col("key"), depth)).join(F.broadcast(directory), "slot").drop("slot")


def build_index(rows: DataFrame) -> DataFrame:
    """Write the index of all distinct texts to shared files and return it.

    ``rows`` has the columns id, text, key and bucket; the index has key,
    text_sha256, keep_id (the largest id), group_size and bucket.
    """
    spark = rows.sparkSession
    # Grouping by text within a bucket and key compares the bytes of texts that share a key.
    chains = (rows.groupBy("bucket", "key", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size", "bucket"))
    path = new_run_folder(spark, "text-index")
    chains.repartition("bucket").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path)
    return spark.read.schema("key long, text_sha256 string, keep_id long, group_size long, bucket long").parquet(path)


def text_key(text: Column, key_bits: int = 64) -> Column:
    """The index key of a text: the leading bits of a 64-bit hash."""
    key = F.xxhash64(text)
    return key if key_bits == 64 else F.shiftleft(F.shiftrightunsigned(key, 64 - key_bits), 64 - key_bits)


def mark_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      bucket_entries: int = BUCKET_ENTRIES, key_bits: int = 64) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their bytes are; null counts as empty. Of equal texts
    the row with the largest id is kept. Rows that repeat an id and its text stand
    for one document, so all of them are kept or dropped together. A null id is
    never kept beside a known one; where all ids of a group are null, keep_id is
    null and its rows are kept. An empty table gives no rows. ``key_bits`` below 64
    makes keys collide, to exercise the chains.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "key", text_key(F.col("text"), key_bits))
    rows = with_bucket(rows, *build_directory(rows, bucket_entries))
    index = build_index(rows)
    # The digest names the entry within a key's chain.
    digests = rows.select(F.col("id").alias("doc_id"), "bucket", "key", F.sha2("text", 256).alias("text_sha256"))
    return digests.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return mark_exact_copies(read_table(spark, source_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
