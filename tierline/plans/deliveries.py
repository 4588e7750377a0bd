"""Loading a change feed delivery by delivery, so that reruns skip what is loaded.

A source sends changes in numbered deliveries and may send one again, as a whole or in part.
The change log keeps each change once, with the delivery that first brought it.

Each run writes the changes of all new deliveries, the deliveries themselves and the changes that
the feed lacks to a folder of its own. Then one small file, ``_runs.json``, takes the folder up
among the loaded ones. A run that stops earlier leaves nothing that a reader or a later run sees,
and its deliveries are loaded in full by the next run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.changes import feed_once
from tierline.sources import storage
from tierline.sources.extract import read_source
from tierline.sources.workspace import new_run_folder

PARTS = {"changes", "deliveries", "missing"}


def _runs(spark: SparkSession, location: str) -> list[str]:
    text = storage.read_text_file(spark, f"{location}/_runs.json")
    return json.loads(text) if text else []


def read_deliveries(spark: SparkSession, location: str, part: str = "changes") -> DataFrame | None:
    """What the finished runs loaded; None before the first.

    ``changes`` is the change log. ``deliveries`` lists each loaded DeliveryId with its number of new
    changes. ``missing`` lists delivered changes (DeliveryId, ChangeSeq) that the feed didn't have.
    """
    if part not in PARTS:
        raise ValueError(f"part must be one of {sorted(PARTS)}")
    runs = _runs(spark, location)
    return spark.read.parquet(*[f"{location}/{run}/{part}" for run in runs]) if runs else None


def load_deliveries(spark: SparkSession, location: str, deliveries: DataFrame, feed: DataFrame) -> tuple[int, int]:
    """Load the deliveries that no finished run has loaded; return the number of new deliveries and of new changes.

    ``deliveries`` tells which DeliveryId brought which ChangeSeq; rows may repeat. A change goes to
    the smallest DeliveryId that brought it. Changes that no delivery names are not loaded.
    """
    named = deliveries.select("DeliveryId", "ChangeSeq")
    known = read_deliveries(spark, location, "deliveries")
    if known is not None:
        named = named.join(known.select("DeliveryId"), "DeliveryId", "left_anti")
    run = f"run={uuid.uuid4().hex[:12]}"
    place = f"{location}/{run}"
    first = named.groupBy("ChangeSeq").agg(F.min("DeliveryId").alias("DeliveryId"))
    log = read_deliveries(spark, location)
    if log is not None:
        first = first.join(log.select("ChangeSeq"), "ChangeSeq", "left_anti")
    once = feed_once(feed)
    first.join(once, "ChangeSeq").select("ChangeSeq", "DeliveryId", *[c for c in feed.columns if c != "ChangeSeq"]).write.parquet(f"{place}/changes")
    first.join(once.select("ChangeSeq"), "ChangeSeq", "left_anti").select("DeliveryId", "ChangeSeq").write.parquet(f"{place}/missing")
    counts = spark.read.parquet(f"{place}/changes").groupBy("DeliveryId").agg(F.count(F.lit(1)).alias("changes"))
    named.select("DeliveryId").distinct().join(counts, "DeliveryId", "left").select(
        "DeliveryId", F.coalesce("changes", F.lit(0)).alias("changes")).write.parquet(f"{place}/deliveries")
    done = spark.read.parquet(f"{place}/deliveries").agg(F.count(F.lit(1)), F.coalesce(F.sum("changes"), F.lit(0))).first()
    if done[0]:
        storage.write_text_file(spark, f"{location}/_runs.json", json.dumps([*_runs(spark, location), run]))
    return int(done[0]), int(done[1])


def customer_delivery_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer change log after all deliveries, each change with the delivery that first brought it."""
    location = f"{new_run_folder(spark, 'deliveries')}/bronze/customer_changes"
    load_deliveries(spark, location, read_source(spark, source_dir, "customer_cdc_deliveries"),
                    read_source(spark, source_dir, "customer_cdc"))
    log = read_deliveries(spark, location)
    return log if log is not None else read_source(spark, source_dir, "customer_cdc").limit(0)
