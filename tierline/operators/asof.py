"""Point-in-time joins: each event with the version of its key that was valid at its time.

Events and versions are put in one time order, and the last version is carried forward. So no
event is ever paired with all versions of its key. A key may own a large share of all rows;
windows therefore span only one key and one range of days, and a small summary with one row for
each range hands the last version on to later ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.sources.extract import quote

_EPOCH = "1970-01-01 00:00:00"


def latest_version_at(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str,
                      order: Sequence[str], out: str = "version", range_days: int = 30) -> DataFrame:
    """The events with a struct ``out``: the last version of their key at or before their time.

    Versions without a time count as the earliest. ``order`` decides between versions of the same
    time; the last one counts. ``out`` is null before the first version, for unknown keys, and
    for events whose key or time is null. Both times have no time zone.
    """
    def placed(df: DataFrame, time: str, kind: int) -> DataFrame:
        at = F.col(quote(time)).cast("timestamp_ntz")
        days = F.floor(F.timestamp_diff("DAY", F.lit(_EPOCH).cast("timestamp_ntz"), at) / range_days)
        whole = F.struct(*[F.col(quote(c)) for c in df.columns])
        rank = F.struct(*[F.col(quote(c)) for c in order]) if kind == 0 else F.lit(None)
        return df.select(F.col(quote(key)).alias("k"), F.coalesce(days, F.lit(-(2**62))).alias("days"), at.alias("at"),
                         F.lit(kind).alias("kind"), rank.alias("rank"), (F.lit(None) if kind else whole).alias("v"),
                         (whole if kind else F.lit(None)).alias("e"))

    timed = F.col(quote(key)).isNotNull() & F.col(quote(event_time)).isNotNull()
    rows = placed(versions.where(F.col(quote(key)).isNotNull()), version_time, 0).unionByName(placed(events.where(timed), event_time, 1))
    near = Window.partitionBy("k", "days").orderBy(F.col("at").asc_nulls_first(), "kind", "rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = rows.withColumn("near", F.last("v", ignorenulls=True).over(near))
    ends = carried.groupBy("k", "days").agg(F.max(F.when(F.col("v").isNotNull(), F.struct("at", "rank", "v"))).alias("end"))
    before = Window.partitionBy("k").orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.select("k", "days", F.last("end", ignorenulls=True).over(before).getField("v").alias("earlier"))
    found = carried.where("kind = 1").join(earlier, ["k", "days"]).select("e.*", F.coalesce("near", "earlier").alias(out))
    kind = found.schema[out].dataType
    return found.unionByName(events.where(~timed).withColumn(out, F.lit(None).cast(kind)))
