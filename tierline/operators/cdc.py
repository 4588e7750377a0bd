"""Change-feed operators: merge changes into a keyed table, and version history.

``apply_changes`` relies on one property of the feed: an insert or update
sets every attribute of the key, and a delete removes it. The state of a key
after all changes is therefore decided by its change with the highest
sequence number alone (or by the start row when it has none). The merge is a
single grouped ``max`` over (sequence, operation, values), so

* it is one shuffle on the key with map-side pre-aggregation, which keeps a
  key that changes very often from landing in one task as a huge group;
* it is idempotent: re-applying the same changes, redelivered copies, or
  changes that arrive out of order give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.sources.extract import quote


def apply_changes(start: DataFrame, changes: DataFrame, key: str, value_cols: Sequence[str],
                  seq_col: str = "ChangeSeq", op_col: str = "Operation", delete_op: str = "D",
                  out_seq_col: str = "last_change_seq", deleted_col: str | None = None) -> DataFrame:
    """The keyed table after applying ``changes`` to ``start``.

    ``start`` holds ``key``, ``value_cols`` and ``out_seq_col`` (null for rows
    that no change has touched yet). Changes carry ``key``, ``seq_col``,
    ``op_col`` and ``value_cols``; only changes with a sequence above the key's
    current ``out_seq_col`` can win. Deleted keys are absent from the result,
    unless ``deleted_col`` is given: then they stay as rows marked in that column,
    and ``start`` may hold such rows. Their sequence keeps an older change that is
    delivered again from bringing the key back.
    """
    value_cols = list(value_cols)
    packed_names = ["seq", "op"] + [f"v{i}" for i in range(len(value_cols))]

    def pack(seq, op, values):
        return F.struct(*[c.alias(n) for c, n in zip([seq, op] + values, packed_names)])

    was = F.when(F.col(quote(deleted_col)), F.lit(delete_op)).otherwise(F.lit("S")) if deleted_col else F.lit("S")
    base = start.select(F.col(quote(key)).alias("__k"),
                        pack(F.col(quote(out_seq_col)).cast("bigint"), was,
                             [F.col(quote(c)) for c in value_cols]).alias("__p"))
    moves = changes.select(F.col(quote(key)).alias("__k"),
                           pack(F.col(quote(seq_col)).cast("bigint"), F.col(quote(op_col)),
                                [F.col(quote(c)) for c in value_cols]).alias("__p"))
    merged = base.unionByName(moves).groupBy("__k").agg(F.max("__p").alias("__p"))
    gone = F.col("__p.op") == F.lit(delete_op)
    return (merged if deleted_col else merged.where(~gone)).select(
        F.col("__k").alias(key), *[F.col(f"__p.v{i}").alias(c) for i, c in enumerate(value_cols)],
        F.col("__p.seq").alias(out_seq_col), *([gone.alias(deleted_col)] if deleted_col else []))


# Bucket id for rows whose ordering value is null; they sort first.
_NULL_BUCKET = -(2 ** 62)


def sequence_within_key(df: DataFrame, key: str, bucket: Column, order_cols: Sequence[str], next_value: Column,
                        counted: Column | None = None, next_col: str = "__next",
                        number_col: str = "__number", has_next_col: str | None = None) -> DataFrame:
    """Per key, in ascending order of ``order_cols`` (nulls first): the ``next_value`` of the
    following row (``next_col``) and a running 1-based count of ``counted`` rows (``number_col``).
    With ``has_next_col`` a boolean column tells whether a following row exists.

    A key may own a large share of all rows, so no window spans a whole key.
    ``bucket`` must be non-decreasing in the row order (for example a
    sequence number or a day divided into ranges). Windows run per (key,
    bucket); the link across buckets (the first value of the key's next
    non-empty bucket and the count in earlier buckets) comes from a small
    per-bucket summary joined back on (key, bucket).
    """
    counted = counted if counted is not None else F.lit(True)
    b = (df.withColumn("__b", F.coalesce(bucket.cast("bigint"), F.lit(_NULL_BUCKET)))
         .withColumn("__c", counted.cast("int")).withColumn("__v", next_value))
    in_bucket = Window.partitionBy(quote(key), "__b").orderBy(*[F.col(quote(c)).asc_nulls_first() for c in order_cols])
    local = (b.withColumn(next_col, F.lead("__v").over(in_bucket))
             .withColumn("__has_next", F.lead(F.lit(True), 1, False).over(in_bucket))
             .withColumn("__local", F.sum("__c").over(in_bucket.rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow))))
    first = F.min(F.struct(*[F.col(quote(c)) for c in order_cols], F.col("__v").alias("__fv")))
    # Summarize the windowed rows: they are already partitioned by (key, bucket), so no new shuffle.
    summary = local.groupBy(quote(key), "__b").agg(first.getField("__fv").alias("__first"),
                                                   F.max("__local").alias("__count"))
    across = Window.partitionBy(quote(key)).orderBy("__b")
    links = summary.select(
        quote(key), "__b",
        F.lead("__first").over(across).alias("__next_first"),
        F.coalesce(F.sum("__count").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__before"))
    links = links.withColumn("__later_bucket", F.lead(F.lit(True), 1, False).over(across))
    joined = local.join(links, [key, "__b"])
    if has_next_col:
        joined = joined.withColumn(has_next_col, F.col("__has_next") | F.col("__later_bucket"))
    return (joined.withColumn(next_col, F.when(F.col("__has_next"), F.col(next_col))
                              .otherwise(F.col("__next_first")))
            .withColumn(number_col, F.col("__before") + F.col("__local"))
            .drop("__b", "__c", "__v", "__local", "__has_next", "__next_first", "__before", "__later_bucket"))


def version_history(changes: DataFrame, key: str, value_cols: Sequence[str], seq_col: str = "ChangeSeq",
                    op_col: str = "Operation", time_col: str = "CommitTime", delete_op: str = "D",
                    seq_bucket_width: int = 1_000_000) -> DataFrame:
    """One row per insert/update: its values, valid_from/valid_to and a 1-based version number.

    ``valid_to`` is the commit time of the key's next change of any kind, so a
    delete closes the version before it; ``is_current`` marks open versions.
    Changes are ordered within a key through buckets of ``seq_bucket_width``
    sequence numbers (see ``sequence_within_key``), so a key that changes very
    often is never sorted in one task.
    """
    seq, op, t = F.col(quote(seq_col)), F.col(quote(op_col)), F.col(quote(time_col))
    ordered = sequence_within_key(changes, key, F.floor(seq / F.lit(seq_bucket_width)), [seq_col], t,
                                  counted=op != F.lit(delete_op))
    versions = ordered.where(op != F.lit(delete_op))
    return versions.select(
        quote(key), F.col("__number").cast("int").alias("version"), seq, op, *[F.col(quote(c)) for c in value_cols],
        t.alias("valid_from"), F.col("__next").alias("valid_to"), F.col("__next").isNull().alias("is_current"))


def state_as_of(history: DataFrame, instant, key: str = "CustomerId") -> DataFrame:
    """Versions valid at ``instant``: valid_from at or before it, valid_to null or after it."""
    at = F.lit(str(instant)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def extend_history(history: DataFrame, change_log: DataFrame, new_changes: DataFrame, key: str,
                   value_cols: Sequence[str], seq_col: str = "ChangeSeq", **kwargs) -> DataFrame:
    """The history after ``new_changes`` arrive, recomputing only the keys they touch.

    ``change_log`` holds every change applied so far (once per sequence
    number); a late change may fall between earlier versions of its key, so
    a touched key's versions are rebuilt from its full log plus the new
    changes. Versions of untouched keys are kept as they are.
    """
    touched = new_changes.select(F.col(quote(key)).alias("__touched")).distinct()
    is_touched = F.col(quote(key)).eqNullSafe(F.col("__touched"))
    log = change_log.join(touched, is_touched, "left_semi").unionByName(new_changes).dropDuplicates([seq_col])
    rebuilt = version_history(log, key, value_cols, seq_col=seq_col, **kwargs)
    return history.join(touched, is_touched, "left_anti").unionByName(rebuilt)


def snapshot_changes(earlier: DataFrame, later: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """What turned one full extract into a later one, for sources without a change feed.

    Both extracts hold one row per non-null ``key``. A key that differs gets one row: Operation 'I',
    'U' or 'D', for updates the names of the changed columns in ``changed_columns``, and the later
    values (null for 'D'). Null equals null, and text is compared exactly.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(quote(key)).alias(f"{name}_key"), F.struct(*[F.col(quote(c)) for c in value_cols]).alias(name))

    both = side(earlier, "old").join(side(later, "new"), F.col("old_key") == F.col("new_key"), "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in value_cols]))
    operation = F.when(F.col("old_key").isNull(), "I").when(F.col("new_key").isNull(), "D").when(F.size(changed) > 0, "U")
    return both.select(
        F.coalesce("new_key", "old_key").alias(key), operation.alias("Operation"),
        F.when(operation == "U", changed).alias("changed_columns"), *[F.col("new")[c].alias(c) for c in value_cols],
    ).where(F.col("Operation").isNotNull())
