"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, int):
        return ("n", str(Decimal(value)))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        d = Decimal(repr(value))
        if d == d.to_integral_value():
            return ("n", str(d.quantize(Decimal(1))))
        return ("f", round(value, 9))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    if not only_spark and not only_duck:
        return ""
    return (f"spark rows {sum(a.values())}, oracle rows {sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in oracle: {only_duck}")


def duck_over(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for p in Path(source_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con
