"""Small relational helpers: current versions, ranking and time arithmetic.

Joins are left to Catalyst and adaptive execution: no side is broadcast by
hint, so a side is broadcast only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join shuffles. AQE splits
a hot key at run time where both sides are shuffled for the join, which a grouped
side that is already partitioned on the key is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.dedupe import keep_latest

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def current_orders(headers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per SalesOrderId the header with the highest RevisionNumber.

    (SalesOrderId, RevisionNumber) fixes a whole header row, so naming the
    ``columns`` a job needs lets the scan and the shuffle carry only those.
    """
    if columns is not None:
        keep = ["SalesOrderId", "RevisionNumber"] + [c for c in columns if c not in ("SalesOrderId", "RevisionNumber")]
        headers = headers.select(*keep)
    return keep_latest(headers, ["SalesOrderId"], ["RevisionNumber"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines once per SalesOrderDetailId (copies sharing an id are identical).

    Copies of a line share their SalesOrderId, so the lines are hash-partitioned
    by SalesOrderId and deduplicated on (SalesOrderId, SalesOrderDetailId)
    within those partitions. The result stays partitioned by SalesOrderId:
    per-order aggregates and joins with headers on SalesOrderId reuse that one
    shuffle instead of adding a second one.
    """
    return lines.repartition("SalesOrderId").dropDuplicates(["SalesOrderId", "SalesOrderDetailId"])


def _floor_div(x: Column, d: int) -> Column:
    """Integer division rounding down, exact for longs."""
    return ((x - F.pmod(x, F.lit(d))).cast("decimal(38,0)") / F.lit(d)).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return _floor_div(F.timestamp_diff("MICROSECOND", start, end), _MICROS_PER_DAY)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return _floor_div(F.timestamp_diff("MICROSECOND", start, end), _MICROS_PER_SECOND)


def month_text(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    Spark runs ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no full sort or shuffle of
    the input happens; the rank is numbered over those ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, nulls first (a range shuffle)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
