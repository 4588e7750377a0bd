"""Keyed tables kept in buckets, so that a merge rewrites only the buckets whose keys changed.

A row's bucket follows from a hash of its key. A write puts the new contents of some buckets in a
folder of its own, and then one small file, ``_buckets.json``, says for every bucket which folder
holds it now. Untouched buckets keep their files. A write that stops earlier changes nothing.

A registered name is a view over an external table ``<name>_buckets``, whose partitions point at the
same folders; a reader of the name may see some buckets newer than others while they are moved.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.sources import storage
from tierline.sources.extract import quote

BUCKETS = 32  # of a new table; one bucket should hold about a gigabyte
BUCKET = "__bucket"


def _state(spark: SparkSession, location: str) -> dict:
    text = storage.read_text_file(spark, f"{location}/_buckets.json")
    if text is None:
        raise FileNotFoundError(f"{location} holds no bucketed table")
    return json.loads(text)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(quote(key)), F.lit(buckets)).cast("int")


def buckets_of(spark: SparkSession, location: str, rows: DataFrame) -> list[int]:
    """The buckets of the table that the keys of ``rows`` fall into; at most as many numbers as it has buckets."""
    state = _state(spark, location)
    return sorted(r[0] for r in rows.select(_bucket(state["key"], state["buckets"])).distinct().collect())


def read_buckets(spark: SparkSession, location: str, only: Iterable[int] | None = None) -> DataFrame:
    """The current rows of a bucketed table, or those of some buckets; other buckets' files are not opened."""
    state = _state(spark, location)
    wanted = None if only is None else {str(b) for b in only}
    folders = [f"{location}/{f}" for b, f in state["folders"].items() if wanted is None or b in wanted]
    schema = _schema(state)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _schema(state: dict) -> StructType:
    return StructType.fromJson(state["schema"])


def create_buckets(spark: SparkSession, rows: DataFrame, location: str, key: str, table_name: str | None = None,
                   hidden: str | None = None, buckets: int = BUCKETS) -> None:
    """Write a new bucketed table. Readers of ``table_name`` see neither the boolean column ``hidden`` nor the rows it marks."""
    state = {"key": key, "buckets": buckets, "folders": {}, "schema": rows.schema.jsonValue(), "hidden": hidden}
    _write(spark, rows, location, state, range(buckets), table_name, new=True)


def replace_buckets(spark: SparkSession, rows: DataFrame, location: str, touched: Iterable[int], table_name: str | None = None) -> None:
    """Give the ``touched`` buckets new contents: ``rows``, which must all fall into them."""
    _write(spark, rows, location, _state(spark, location), touched, table_name, new=False)


def _write(spark: SparkSession, rows: DataFrame, location: str, state: dict, touched: Iterable[int],
           table_name: str | None, new: bool) -> None:
    folder = f"write={uuid.uuid4().hex[:12]}"
    (rows.withColumn(BUCKET, _bucket(state["key"], state["buckets"])).hint("rebalance", BUCKET)
     .write.partitionBy(BUCKET).parquet(f"{location}/{folder}"))
    found = {re.search(rf"{BUCKET}=(\d+)$", p)[1] for p in storage.glob(spark, f"{location}/{folder}/{BUCKET}=*")}
    touched = {str(b) for b in touched}
    if not found <= touched:
        raise ValueError("rows fall into buckets that are not to be replaced")
    kept = {b: f for b, f in state["folders"].items() if b not in touched}
    state["folders"] = kept | {b: f"{folder}/{BUCKET}={b}" for b in found}
    storage.write_text_file(spark, f"{location}/_buckets.json", json.dumps(state))
    if table_name:
        register_buckets(spark, location, table_name, None if new else touched)


def register_buckets(spark: SparkSession, location: str, table_name: str, touched: Iterable[str] | None = None) -> None:
    """Point the name at the current folders of all buckets, or only of the ``touched`` ones."""
    state = _state(spark, location)
    name, schema = f"{table_name}_buckets", _schema(state)
    if "." in table_name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {table_name.rsplit('.', 1)[0]}")
    place = lambda b: "'" + storage.qualified(spark, f"{location}/{state['folders'][b]}").replace("'", "\\'") + "'"
    if touched is None:
        # Dropping the entry of an external table keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema)
        root = storage.qualified(spark, location).replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) LOCATION '{root}'")
        if state["folders"]:
            spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION ({BUCKET}={b}) LOCATION {place(b)}" for b in state["folders"]))
        shown = [f.name for f in schema if f.name != state["hidden"]]
        rule = f" WHERE NOT {quote(state['hidden'])}" if state["hidden"] else ""
        spark.sql(f"CREATE OR REPLACE VIEW {table_name} AS SELECT {', '.join(map(quote, shown))} FROM {name}{rule}")
        return
    for b in touched:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({BUCKET}={b})" if b not in state["folders"] else
                  f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({BUCKET}={b}) LOCATION {place(b)}")
        if b in state["folders"]:
            spark.sql(f"ALTER TABLE {name} PARTITION ({BUCKET}={b}) SET LOCATION {place(b)}")
    spark.sql(f"REFRESH TABLE {name}")
