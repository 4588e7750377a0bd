"""Global row numbers without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.sources.workspace import stored


def numbered(df: DataFrame, order: list[str | Column], number: str = "row_number") -> DataFrame:
    """Add gapless numbers from 0 in the given order; same rows, same numbers.

    Rows equal in ``order`` are ordered by a hash of all their columns. Rows equal
    in every column are interchangeable; a random tail lets them spread over many
    tasks. Each task numbers its own key range, and the ranges' row counts (one
    small row per task) give where each range starts.
    """
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]) if df.columns else F.lit(0)
    keyed = df.select("*", whole.alias("__whole"), F.rand(7).alias("__tail"))
    keys = [*order, "__whole", "__tail"]
    ranged = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The high bits of this id name the task and the low 33 bits count its rows.
    placed = stored(ranged.drop("__whole", "__tail").withColumn("__at", F.monotonically_increasing_id()), "numbered-rows")
    task = F.shiftright("__at", 33).alias("__task")
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(task).agg(F.count(F.lit(1)).alias("__n")).select(
        "__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return (placed.withColumn("__task", task).join(F.broadcast(starts), "__task")
            .withColumn(number, F.col("__start") + F.col("__at").bitwiseAND((1 << 33) - 1))
            .drop("__at", "__task", "__start"))
