"""Approximate aggregates with bounded memory per task.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  sketches merge across partitions; memory per column is fixed by the
  requested relative standard error.
* Frequent items use Spark's ``approx_top_k`` aggregate, a mergeable
  frequent-items sketch with a fixed number of tracked items, so the
  memory per task does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.relational import top_k
from tierline.sources.extract import quote


def approx_distinct_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per column: an estimate of its distinct non-null values, in one pass."""
    aggs = [F.approx_count_distinct(F.col(quote(c)), rsd).alias(f"__d{i}") for i, c in enumerate(df.columns)]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"__d{i}").cast("double").alias("approx_distinct"))
            for i, c in enumerate(df.columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def frequent_items(df: DataFrame, column: str, k: int, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with estimated counts and a 1-based rank.

    Ties in the estimate are ranked by the smaller value. Every value whose
    share exceeds roughly 3.5 / ``max_items_tracked`` of the rows is tracked,
    and estimates are within that share of the exact count.
    """
    sketch = F.call_function("approx_top_k", F.col(quote(column)), F.lit(max_items_tracked),
                             F.lit(max_items_tracked))
    items = df.agg(sketch.alias("top")).select(F.posexplode("top").alias("pos", "entry"))
    ordered = items.select(F.col("entry.item").alias("item"), F.col("entry.count").alias("estimate"))
    return top_k(ordered, k, [F.col("estimate").desc(), F.col("item").asc()])
