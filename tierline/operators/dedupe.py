"""Deduplication operators.

``keep_latest`` chooses one survivor per key with a ``max`` over a struct of
the ordering columns followed by the remaining columns. This is a plain
grouped aggregate, so Spark combines rows map-side before the shuffle: a hot
key that holds a third of all rows reaches the reducer as one row per map
task, not as one huge group. Struct ordering puts null fields lowest and
compares text by code point, which is the survivor rule the loads use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.sources.extract import quote

_PICK = "__survivor"


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct key: the greatest by ``order_by``, then by the remaining columns.

    Ordering is ascending-null-first on every column, so a null ``order_by``
    value counts as the earliest. All-null keys form one group. Columns keep
    their input order.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(quote(c)).alias(f"f{i}") for i, c in enumerate(order_by + rest)])
    picked = df.groupBy(*[F.col(quote(k)) for k in keys]).agg(F.max(packed).alias(_PICK))
    names = order_by + rest
    out_cols = []
    for c in df.columns:
        if c in keys:
            out_cols.append(F.col(quote(c)))
        else:
            out_cols.append(F.col(_PICK).getField(f"f{names.index(c)}").alias(c))
    return picked.select(*out_cols)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One unspecified row per key, for keys whose rows are exact copies.

    Spark runs this as a grouped ``first`` aggregate with a map-side partial
    step, so re-sent copies are collapsed before they are shuffled.
    """
    return df.dropDuplicates(list(keys))
